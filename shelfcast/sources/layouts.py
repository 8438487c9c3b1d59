"""Storage layouts: bucketed by series for per-series processing, or partitioned by month for date-range queries."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, year
from pyspark.sql.types import StructType

from shelfcast.schemas import SERIES, SERIES_DAY
from shelfcast.sources.folders import Folder

# Partition column for month-partitioned tables.
MONTH_COLUMN = "sale_month"


def to_month_key(day: Column | date) -> Column:
    """Return the month as an integer such as 202208. A literal date folds to a constant, enabling partition pruning."""
    return year(lit(day)) * 100 + F.month(lit(day))


def list_month_partitions(
    table_folder: Folder, start: date | None, end: date | None
) -> list[Folder]:
    """List the month partition directories that overlap the date range from ``start`` to ``end``."""
    first_month, last_month = (
        (day.year, day.month) for day in (start or date.min, end or date.max)
    )
    return [
        table_folder / f"{MONTH_COLUMN}={month}"
        for month in table_folder.numbers(MONTH_COLUMN)
        if first_month <= divmod(month, 100) <= last_month
    ]


def write_bucketed(df: DataFrame, folder: Folder, buckets: int) -> None:
    """Write Parquet bucketed by series and sorted by series and date.

    Input already hash-partitioned by series into ``buckets`` partitions yields one file per bucket, with no
    extra shuffle.
    """
    writer = df.write.bucketBy(buckets, *SERIES).sortBy(
        *[name for name in SERIES_DAY if name in df.columns]
    )
    with _temporary_table_name(df.sparkSession) as name:
        writer.saveAsTable(name, "parquet", path=folder.absolute)


def read_bucketed(folder: Folder, schema: StructType, buckets: int) -> DataFrame:
    """Read the output of `write_bucketed`. Windows, aggregations and joins by series need no shuffle on the result."""
    bucket_columns = ", ".join(SERIES)
    sort_columns = ", ".join(name for name in SERIES_DAY if name in schema.fieldNames())
    location = folder.absolute.replace("\\", "\\\\").replace("'", "\\'")
    schema_ddl = schema.toNullable().toDDL()
    with _temporary_table_name(folder.spark) as name:
        folder.spark.sql(
            f"CREATE TABLE {name} ({schema_ddl}) USING parquet "
            f"CLUSTERED BY ({bucket_columns}) SORTED BY ({sort_columns}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return folder.spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since Spark tracks bucketing only in its catalog.

    The table is dropped on exit. It is external, so its data files are kept.
    """
    name = f"shelfcast_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
