"""Assign consecutive row numbers within arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from shelfcast.llm.frames import enrich_rows, unique_column_names, stage


def add_group_row_numbers(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    position_col: str,
    size_col: str,
) -> DataFrame:
    """Add each row's zero-based position within its group as ``position_col``, and the group size as ``size_col``.

    Rows are grouped by ``group_col`` and ordered by ``order_cols``, with nulls first.

    A window function would send each group through a single task. Instead, rows are range-partitioned and numbered
    within each partition, then offset using the row counts per partition and group. Input order breaks ties, so even
    identical rows are spread across partitions. The input is read twice, so it should be materialized.
    """
    tiebreaker_col, partition_col, row_id_col = unique_column_names(
        df, "tie", "span", "serial"
    )
    sort_keys = [group_col, *order_cols, tiebreaker_col]
    sorted_df = (
        df.withColumn(tiebreaker_col, monotonically_increasing_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    # Range boundaries are sampled and can change on recomputation, so materialize the partitions before counting.
    id_columns = {
        partition_col: spark_partition_id(),
        row_id_col: monotonically_increasing_id(),
    }
    staged_df = stage(
        sorted_df.drop(tiebreaker_col).withColumns(id_columns), "sorted-ranges"
    )

    join_keys = {"span": col(partition_col), "group": col(group_col)}
    partition_counts = staged_df.groupBy(
        *[column.alias(name) for name, column in join_keys.items()]
    ).agg(count("*").alias("rows"), F.max(row_id_col).alias("last_serial"))
    group_window = Window.partitionBy("group")
    offset = F.sum("rows").over(group_window.orderBy("span")) - 1 - col("last_serial")
    offsets_df = stage(
        partition_counts.select(
            *join_keys,
            offset.alias("shift"),
            F.sum("rows").over(group_window).alias("size")
        ),
        "range-shifts",
    )

    def build_numbering_columns(offset_row: Column) -> dict[str, Column]:
        return {
            position_col: col(row_id_col) + offset_row["shift"],
            size_col: offset_row["size"],
        }

    return enrich_rows(staged_df, offsets_df, join_keys, build_numbering_columns).drop(
        partition_col, row_id_col
    )
