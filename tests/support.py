"""Helpers for building small tables and comparing results."""

import importlib
import io
import re
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.defaults import CUTOFF
from shelfcast.queries.catalog import QUERIES
from shelfcast.schemas import Table


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


def day(offset: int) -> date:
    """Return the date ``offset`` days after the cutoff. Positive offsets fall in the test period."""
    return CUTOFF + timedelta(days=offset)


def make_series_rows(
    sales: Sequence[float | None], test_days: int = 0, **overrides
) -> list[dict]:
    """Build consecutive daily sales rows for one series, with the last ``test_days`` rows after the cutoff."""
    start_offset = test_days - len(sales) + 1
    return [
        {"store_id": 1, "product_id": 1, "sale_date": day(offset), "qty_sold": qty_sold}
        | overrides
        for offset, qty_sold in enumerate(sales, start_offset)
    ]


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the input table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_table(folder: Path, table: Table, rows: list[dict]) -> str:
    path = folder / f"{table.name}.parquet"
    folder.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)
    return str(path)


def values(
    df: DataFrame, column: str, order_by=("store_id", "product_id", "sale_date")
) -> list:
    """Collect a column's values, sorted by the ``order_by`` columns present in the DataFrame."""
    return [
        row[column]
        for row in df.orderBy(
            [name for name in order_by if name in df.columns]
        ).collect()
    ]


@contextmanager
def run_ahead(
    spark: SparkSession, cases: Iterable[tuple[str, str]]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run (query name, data directory) cases concurrently, since each mostly waits on small Spark jobs."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    try:
        yield {case: pool.submit(run_query, *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def counting_rows_read(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the number of rows each stage in the block read from files."""
    spark_context = spark.sparkContext._jsc.sc()
    counts = []
    first_job_id = spark_context.dagScheduler().numTotalJobs()
    yield counts
    spark_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, spark_context.dagScheduler().numTotalJobs()),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # In a long session, Spark evicts skipped stages (which read no rows) from the status store before executed ones.
    retained_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    counts.extend(
        spark_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in retained_stage_ids
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, using the final adaptive plan if the query has been executed."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    # Strip the initial plan that Spark prints below each final plan, including in subqueries.
    return re.sub(
        r"^(.*)\+- == Initial Plan ==\n(\1   .*\n)*",
        "",
        output.getvalue(),
        flags=re.MULTILINE,
    )


def load_reference_sql(query_name: str) -> str | None:
    """Return the query's DuckDB reference SQL from its companion ``_sql`` module, or None if not defined."""
    return getattr(
        importlib.import_module(f"{QUERIES[query_name].__module__}_sql"),
        query_name.upper(),
        None,
    )


def run_sql(
    sql: str, data_dir: str | None = None, **tables: DataFrame | pa.Table
) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in ``data_dir`` and any additional ``tables``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet") if data_dir else []:
            connection.read_parquet(str(path)).create_view(path.stem)
        for name, table in tables.items():
            connection.register(name, _to_arrow(table))
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats may differ by ``tolerance``."""
    actual = _sort_rows(_to_arrow(actual))
    expected = _sort_rows(_to_arrow(expected))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{len(mismatches)} values differ in {name}, first {mismatches[:5]}"
            )


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _sort_rows(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [
            (field.name, "ascending")
            for field in fields_floats_last
            if not pa.types.is_nested(field.type)
        ]
    )
