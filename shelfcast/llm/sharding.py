"""Shuffle rows uniformly into shards of exact sizes, using a hypergeometric communication matrix.

The rows are hashed into about sqrt(N) partitions, and the shards are split into a similar number of cells, each a
contiguous range of slots. Under a uniform permutation, the row counts sent from each partition to each cell are
multivariate hypergeometric. Sampling that matrix, permuting each partition, exchanging rows and permuting each cell
therefore gives a uniform permutation (Gustedt, "Randomized permutations in a coarse grained parallel environment",
2003). No task holds a whole shard, and the full matrix is never materialised.
"""

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from shelfcast.llm.frames import unique_column_names, stage
from shelfcast.llm.numbering import add_group_row_numbers


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a ``slot`` within that shard, contiguous from 0.

    Shard sizes differ by at most one row, with the extra rows in the lowest-numbered shards. Any schema is supported,
    and nulls, long texts and duplicate rows are assigned like any other row. The result depends only on the seed and
    the row contents, not on the physical layout of the input.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    partition_col, hash_col, rank_col, cell_col, salt_col, group_size_col = (
        unique_column_names(docs, "partition", "draw", "rank", "cell", "copy", "copies")
    )
    num_partitions = math.isqrt(docs.count()) + 1
    hashed_df = docs.withColumn(
        hash_col, xxhash64(lit(seed), struct("*").cast("string"))
    )
    hash_counts_df = stage(hashed_df.groupBy(hash_col).count(), "row-tallies")

    # Duplicate rows share a partition unless they would overflow it, in which case they are salted across partitions.
    # There are fewer than sqrt(N) such hot keys, so they are small enough to broadcast.
    is_hot_key = col("count") > num_partitions
    base_partition = pmod(hash_col, lit(num_partitions))
    hot_keys_df = broadcast(hash_counts_df.filter(is_hot_key).select(hash_col))
    numbered_df = add_group_row_numbers(
        hashed_df.join(hot_keys_df, hash_col, "left_semi"),
        hash_col,
        [],
        salt_col,
        group_size_col,
    )
    salted_df = numbered_df.withColumn(
        partition_col, (base_partition + col(salt_col)) % num_partitions
    ).drop(salt_col, group_size_col)
    partitioned_df = (
        hashed_df.join(hot_keys_df, hash_col, "left_anti")
        .withColumn(partition_col, base_partition)
        .union(salted_df)
    )
    row_counts_df = (
        hash_counts_df.filter(~is_hot_key)
        .select(base_partition, "count")
        .union(salted_df.select(partition_col, lit(1)))
    )
    partition_sizes = _collect_partition_sizes(
        row_counts_df.toDF("partition", "rows"), num_partitions
    )

    ranked_df = partitioned_df.withColumn(
        rank_col,
        row_number().over(Window.partitionBy(partition_col).orderBy(hash_col)) - 1,
    )
    routed_df = ranked_df.withColumn(
        cell_col,
        _make_shard_router(partition_sizes, num_shards, seed)(partition_col, rank_col),
    )
    sharded_df = routed_df.withColumns(
        {"shard": col(cell_col)["shard"], "slot": col(cell_col)["first_slot"]}
    )
    cell_window = Window.partitionBy("shard", "slot").orderBy(
        xxhash64(lit(seed), partition_col, rank_col), partition_col, rank_col
    )
    return sharded_df.withColumn(
        "slot", col("slot") + row_number().over(cell_window) - 1
    ).drop(partition_col, hash_col, rank_col, cell_col)


def sample_allocation_row(
    partition: int, partition_sizes: np.ndarray, capacities: np.ndarray, seed: int
) -> np.ndarray:
    """Sample how many of a partition's rows go to each cell, given all partition sizes and the cell capacities.

    The partition range is bisected repeatedly, sampling the first half's share of the capacities at each step. Each
    sample is seeded by the range being split, so all tasks get the same result without coordination.
    """
    low, high = 0, len(partition_sizes)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed % 2**64, low, high])
        first_half = draw_hypergeometric(
            capacities, int(partition_sizes[low:middle].sum()), rng
        )
        if partition < middle:
            high, capacities = middle, first_half
        else:
            low, capacities = middle, capacities - first_half
    return capacities


def draw_hypergeometric(
    category_sizes: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the per-category counts of ``sample_size`` items drawn without replacement.

    NumPy's multivariate hypergeometric sampler is limited to a billion items. This uses Bernoulli sampling instead, and
    corrects any shortfall or excess the same way until the total is exact. Each step treats all items symmetrically,
    so every subset of that size is equally likely.
    """
    sample_counts = np.zeros_like(category_sizes)
    while shortfall := sample_size - int(sample_counts.sum()):
        pool = category_sizes - sample_counts if shortfall > 0 else sample_counts
        sample_counts = sample_counts + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sample_counts


def _collect_partition_sizes(
    row_counts_df: DataFrame, num_partitions: int
) -> np.ndarray:
    counts = dict(row_counts_df.groupBy("partition").sum("rows").collect())
    return np.array(
        [counts.get(partition, 0) for partition in range(num_partitions)], np.int64
    )


def _make_shard_router(partition_sizes: np.ndarray, num_shards: int, seed: int):
    """Build an Arrow UDF that maps a row's partition and rank within it to the shard and first slot of its cell."""
    total_rows = int(partition_sizes.sum())
    cells_per_shard = math.ceil(len(partition_sizes) / num_shards)
    shard_sizes = total_rows // num_shards + (
        np.arange(num_shards) < total_rows % num_shards
    )
    cell_bounds = (
        shard_sizes[:, None] * np.arange(cells_per_shard + 1) // cells_per_shard
    )
    first_slots = cell_bounds[:, :-1].ravel()
    capacities = np.diff(cell_bounds).ravel()

    def assign_cells(partition: int) -> np.ndarray:
        """Return the target cell of each row in a partition. This local permutation also scatters duplicate rows."""
        cells = np.repeat(
            np.arange(len(capacities)),
            sample_allocation_row(partition, partition_sizes, capacities, seed),
        )
        return np.random.default_rng(
            [seed % 2**64, partition, partition]
        ).permutation(cells)

    @arrow_udf("shard int, first_slot long")
    def route(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        cached_assign_cells = lru_cache(1)(assign_cells)
        for batch in batches:
            partitions, ranks = (column.to_numpy() for column in batch)
            cells = np.empty(len(ranks), np.int64)
            for partition in np.unique(partitions).tolist():
                mask = partitions == partition
                cells[mask] = cached_assign_cells(partition)[ranks[mask]]
            columns = [(cells // cells_per_shard).astype(np.int32), first_slots[cells]]
            yield pa.StructArray.from_arrays(columns, ["shard", "first_slot"])

    return route
