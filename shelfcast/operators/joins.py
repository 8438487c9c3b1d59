"""Join helpers for skewed or nullable join keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    map_from_entries,
    pmod,
    rint,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelfcast.session import get_fixed_partition_count

# A hot key's output is split into slices of 1 / SLICES of the total output, or MIN_SLICE_ROWS rows if that is larger.
SLICES, MIN_SLICE_ROWS = 4096, 1000

# A key is hot if its output exceeds TIMES_TYPICAL times a typical key's, or TIMES_FAIR times the average per task.
TIMES_TYPICAL, TIMES_FAIR = 8, 2

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Equi-join in a way that lets adaptive query execution (AQE) split skewed partitions.

    AQE cannot split them when one side comes directly from an aggregation on the join keys. A null-safe comparison
    forces a separate shuffle on each side. Null keys still never match.
    """
    return null_safe_join(df, lookup_df.dropna(subset=list(on)), on, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    *,
    spread_by: Sequence[str] = (),
    nulls_match: bool = False,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a smaller ``lookup_df``, salting hot keys to distribute their rows across tasks.

    Unlike `skew_join`, which detects skew by size in bytes, this also handles keys with few rows but high fan-out.
    Each key's salt count depends on its output size (see `compute_salt_counts`), and its lookup rows are replicated
    once per salt. To reuse existing key counts, pass them as ``sizes`` with the schema of `count_rows_per_key`.

    The salt is a hash of the ``spread_by`` columns. If no columns distinguish the rows of a key, omit them to salt by
    input partition ID instead. Either way, a retried task sends each row to the same partition.
    """
    hot_keys_df = compute_salt_counts(
        count_rows_per_key(df, lookup_df, on) if sizes is None else sizes, on
    )
    salts_by_hash = hot_keys_df.agg(
        map_from_entries(collect_list(struct("hash", "salts")))
    ).scalar()
    num_salts = coalesce(salts_by_hash[_hash_join_key(on)], lit(1))
    salted_df = df.withColumn(
        "_salt",
        pmod(F.hash(*spread_by) if spread_by else spark_partition_id(), num_salts),
    )
    replicated_df = lookup_df.withColumn("_salt", num_salts - 1).withColumn(
        "_salt", explode(sequence(lit(0), "_salt"))
    )
    keys = [*on, "_salt"]
    joined_df = (
        null_safe_join(salted_df, replicated_df, keys, how)
        if nulls_match
        else salted_df.join(replicated_df, keys, how)
    )
    return joined_df.drop("_salt")


def count_rows_per_key(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Count the rows per join key in ``df`` (``rows``) and in ``lookup_df`` (``matches``)."""
    keys_df = df.select(*on, lit(True).alias("_is_row")).union(
        lookup_df.select(*on, lit(False))
    )
    return keys_df.groupBy(*on).agg(
        count_if("_is_row").alias("rows"), count_if(~col("_is_row")).alias("matches")
    )


def compute_salt_counts(sizes: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return each hot key's ``hash`` and number of ``salts`` (one per output slice), given `count_rows_per_key` output.

    Uniformly distributed data has no hot keys, regardless of volume. A hot key produces more than one slice, so there
    are fewer than `SLICES` of them and the result is small enough to send to every task.
    """
    output = col("output")
    is_total = isnull("hash")
    # Count each key under its own hash and under null for the grand total. Unmatched rows still cost work.
    hash_and_null = explode(array(_hash_join_key(on), lit(None))).alias("hash")
    keys_df = sizes.select(
        hash_and_null, "rows", expr("rows * greatest(matches, 1)").alias("output")
    )
    # Typical output is the geometric mean. Rounded logarithms sum exactly, so both join sides get the same value.
    geometric_mean = F.pow(2, avg(rint(log2(output)))).alias("typical")
    totals_df = keys_df.groupBy("hash").agg(
        F.sum("rows").alias("rows"), F.sum(output).alias("output"), geometric_mean
    )
    top_keys_df = (
        totals_df.filter(output > MIN_SLICE_ROWS)
        .orderBy(desc(output), "hash")
        .limit(SLICES + 1)
        .agg(
            F.max(when(is_total, struct(output, "typical"))).alias("all"),
            collect_list(when(~is_total, struct("hash", "rows", output))).alias("keys"),
        )
    )
    total = col("all.output")
    hot_threshold = least(
        TIMES_TYPICAL * col("all.typical"),
        TIMES_FAIR * total / get_fixed_partition_count(sizes.sparkSession),
    )
    num_salts = least(
        ceil(output / greatest(total / SLICES, lit(MIN_SLICE_ROWS))), "rows"
    ).cast("int")
    hot_keys_df = top_keys_df.select("all", inline("keys")).filter(
        (output > hot_threshold) & (num_salts > 1)
    )
    return hot_keys_df.select("hash", num_salts.alias("salts"))


def replicate_rows(df: DataFrame, column: str, copies: int) -> DataFrame:
    """Replicate each row ``copies`` times, with a zero-based replica index in ``column``.

    Spark's size estimate accounts for rows added by an unpivot but not by an explode, which could cause it to
    broadcast a table many times larger than the broadcast threshold.
    """
    index_cols = [lit(index).alias(f"_{index}") for index in range(copies)]
    return df.unpivot(df.columns, index_cols, "_copy", column).drop("_copy")


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on the named columns, treating nulls as equal. The output key columns come from ``left_df``."""
    renamed = {name: f"_other_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(right_name)) for name, right_name in renamed.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(renamed), conditions, how).drop(
        *renamed.values()
    )


def _hash_join_key(on: Sequence[str]) -> Column:
    """Hash the key columns as strings, so that both sides match even if one stores an ID as a narrower integer."""
    return xxhash64(*[col(name).cast("string") for name in on])
