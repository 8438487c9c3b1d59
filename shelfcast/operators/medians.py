"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, log1p, signum

# Buckets per unit of log(1 + |value|). Each is about 0.1% wide, and 1.5 million of them cover all doubles.
_BUCKETS_PER_UNIT = 1024


def compute_exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact median of ``column`` per group, under the same name, ignoring null keys and values.

    Spark's built-in ``median`` holds all distinct values of a group in one task's memory. This instead builds a
    histogram with a bounded number of narrow buckets per group, finds the buckets that contain the two middle ranks,
    and sorts only the distinct values in those buckets.
    """
    value = col(column)
    bucket = floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_UNIT).alias(
        "band"
    )
    bucketed_df = df.filter(reduce(and_, map(isnotnull, [*keys, column]))).select(
        *keys, value, bucket
    )
    values_df = bucketed_df.groupBy(*keys, "band", column).count()
    buckets_df = bucketed_df.groupBy(*keys, "band").count()
    group_size = F.sum("count").over(Window.partitionBy(*keys))
    buckets_df = buckets_df.withColumns(
        {"low_rank": floor((group_size - 1) / 2), "high_rank": floor(group_size / 2)}
    )
    median_buckets_df = _filter_median_ranks(buckets_df, keys, "band").drop("count")
    median_values_df = _filter_median_ranks(
        values_df.join(median_buckets_df, [*keys, "band"]), [*keys, "band"], column
    )
    return median_values_df.groupBy(*keys).agg(
        (F.min(value) / 2 + F.max(value) / 2).alias(column)
    )


def _filter_median_ranks(
    counts_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Keep the rows whose rank range contains ``low_rank`` or ``high_rank``, making both ranks relative to that row."""
    preceding_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(order_col)
    ) - col("count")
    ranks = {name: col(name) - preceding_count for name in ("low_rank", "high_rank")}
    return counts_df.withColumns(ranks).filter(
        (col("high_rank") >= 0) & (col("low_rank") < col("count"))
    )
