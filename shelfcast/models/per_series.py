"""Shared partitioning and fitting utilities for per-series models."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, first, inline, sort_array, struct

from shelfcast.operators.cleaning import MAX_COLOCATED_ROWS
from shelfcast.schemas import SERIES
from shelfcast.session import (
    SHUFFLE_PARTITIONS_KEY,
    limit_task_size,
    get_fixed_partition_count,
    get_partition_count_for_rows,
    scoped_settings,
)

Fitted = TypeVar("Fitted")

# Multiple tasks per core balance the load when series differ in fitting cost.
_TASKS_PER_CORE = 2

_SERIES_SETTINGS = {
    # Read, group and join data that is already bucketed and sorted by series without another sort or shuffle.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.execution.replaceHashWithSortAgg": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # HotSpot does not JIT-compile methods above this size, which generated code for wide rows can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


@contextmanager
def series_tasks(upload: DataFrame, earlier_buckets: int = 0) -> Iterator[int | None]:
    """Scale the task and bucket counts with the upload size inside a ``with`` block, so that their sizes stay bounded.

    Counts the rows per series first. Yields the partition count, or None if any series has too many rows to be sent
    to a single task before deduplication.

    A previous run's bucket count is reused until more than twice as many are needed, to avoid shuffling its forests.
    """
    spark = upload.sparkSession
    total_rows, max_series_rows = (
        upload.groupBy(*SERIES)
        .count()
        .agg(F.sum("count"), F.max("count"))
        .fillna(0)
        .first()
    )
    num_partitions = max(
        get_series_partition_count(spark),
        get_partition_count_for_rows(spark, total_rows),
    )
    if (
        get_series_partition_count(spark) <= earlier_buckets
        and num_partitions <= 2 * earlier_buckets
    ):
        num_partitions = earlier_buckets
    with limit_task_size(spark, total_rows), series_settings(spark, num_partitions):
        yield num_partitions if max_series_rows <= MAX_COLOCATED_ROWS else None


def series_settings(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Set the shuffle partition count and let per-series operations share one sort, inside a ``with`` block."""
    return scoped_settings(
        spark, _SERIES_SETTINGS | {SHUFFLE_PARTITIONS_KEY: str(num_partitions)}
    )


def repartition_by_series(history: DataFrame) -> DataFrame:
    """Repartition by series into a fixed number of partitions, which the window functions and the fit then reuse.

    Fitting is expensive relative to a series' few kilobytes of data. Without a fixed count, adaptive query execution
    would coalesce partitions by size and leave cores idle. A table with a matching bucket count is not reshuffled.
    """
    return history.repartition(
        get_series_partition_count(history.sparkSession), *SERIES
    )


def get_series_partition_count(spark: SparkSession) -> int:
    """Return the number of partitions to distribute the series across."""
    return max(
        get_fixed_partition_count(spark),
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def collect_series_days(
    rows: DataFrame,
    keys: Sequence[str],
    *columns: Column | str,
    shared: Sequence[str] = (),
) -> DataFrame:
    """Collect each series into one row with a date-ordered ``days`` array of ``sale_date`` and ``columns`` structs.

    ``shared`` columns are constant within a series and are stored once per series.
    """
    days = rows.select(*keys, *shared, struct("sale_date", *columns).alias("day"))
    shared_aggs = [first(name).alias(name) for name in shared]
    return days.groupBy(*keys).agg(
        *shared_aggs, sort_array(collect_list("day")).alias("days")
    )


def with_fit_columns(series: DataFrame, **fits: Column) -> DataFrame:
    """Add expensive columns through a generator, so that Spark does not recompute them for each filter on them."""
    return series.select(
        "*", inline(array(struct(*[fit.alias(name) for name, fit in fits.items()])))
    )


def try_fit(fit_fn: Callable[[], Fitted]) -> tuple[Fitted | None, str | None]:
    """Fit one series and return ``(result, None)``, or ``(None, reason)`` on a data error so other series continue.

    The reason is reported through `shelfcast.models.failures`. Infrastructure errors, such as running out of
    memory, still fail the task and are retried by Spark.
    """
    try:
        return fit_fn(), None
    except (ArithmeticError, ValueError) as error:
        return None, f"{type(error).__name__}: {error}"
