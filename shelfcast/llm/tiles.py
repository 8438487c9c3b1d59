"""Connected components within groups, without materialising all pairs or loading a large group into one task.

Each group is partitioned into slices of bounded size, and a few members, the pivots, are replicated to every slice.
Members that connect to the largest pivot cluster (the core) are connected across all slices, which resolves a large
group of near-duplicates in one linear pass. Only the remaining members (outsiders) are then compared with the other
slices, one pair of slices per tile.

Within a tile, members already in the same cluster are not compared, and only edges that merge two clusters are
kept. Every other pair is tested in some tile, so the components are identical to those of an all-pairs comparison.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)

from shelfcast.llm.frames import map_groups, stage

NUM_PIVOTS = 16

# Match predicate: given the index of one tile member and an array of candidate indices, returns which ones match.
Test = Callable[[int, np.ndarray], np.ndarray]


def find_spanning_edges(
    memberships: DataFrame, payloads: DataFrame, tester: Callable[[list], Test]
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as all matching pairs within groups.

    ``memberships`` has columns ``group``, ``node`` and ``load``, the fraction of a slice that the node occupies.
    ``payloads`` has one row per ``node`` with the columns that the match predicate needs. ``tester`` builds that
    predicate from a tile's rows.
    """
    size_aggs = count("*").alias("members"), ceil(F.sum(least("load", lit(1.0)))).alias(
        "slices"
    )
    groups = stage(
        memberships.groupBy("group").agg(*size_aggs).filter("members > 1"),
        "shared-groups",
    )
    members = (
        memberships.select("group", "node").join(groups, "group").join(payloads, "node")
    )
    schema = "group long, node long, other long, outsider boolean"
    sort_cols = [desc("pivot"), "node"]
    slice_results = map_groups(
        _assign_slices(members),
        ["group", "tile"],
        sort_cols,
        partial(_link_slice, tester),
        schema,
    )
    slice_results = stage(slice_results, "slice-links")
    edges = slice_results.select("node", "other")
    if slice_results.filter("outsider").isEmpty():
        return edges

    outsider_counts = (
        slice_results.filter("outsider")
        .groupBy("group")
        .agg(count("*").alias("outsiders"))
    )
    unresolved_groups = stage(outsider_counts.join(groups, "group"), "crowded-groups")
    members_to_tile = (
        slice_results.filter("outsider IS NOT NULL")
        .join(unresolved_groups, "group")
        .join(payloads, "node")
    )
    tiles = _assign_tiles(members_to_tile)
    link_tile = partial(_link_tile, tester)
    return edges.union(
        map_groups(
            tiles, ["group", "tile"], ["node"], link_tile, "node long, other long"
        )
    )


def _assign_slices(members: DataFrame) -> DataFrame:
    group_size = col("members")
    num_slices = col("slices")
    own_slice = pmod(xxhash64("node"), num_slices)
    # The hash excludes the group, so heavily overlapping groups pick the same pivots and emit the same edges.
    uniform_hash = shiftrightunsigned(xxhash64("node"), 11) / float(2**53)
    is_pivot = (num_slices > 1) & (
        uniform_hash * group_size < least(lit(NUM_PIVOTS), group_size / num_slices)
    )
    target_slices = when(is_pivot, sequence(lit(0), num_slices - 1)).otherwise(
        array(own_slice)
    )
    flags = {
        "pivot": is_pivot,
        "reports": (num_slices > 1) & (col("tile") == own_slice),
    }
    return (
        members.withColumn("tile", explode(target_slices))
        .withColumns(flags)
        .drop("members", "slices")
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign outsiders to the first slices, then pair each of those slices with itself and every later slice."""
    is_outsider = col("outsider")
    outsider_ratio = col("outsiders") / col("members")
    outsider_slices = ceil(col("slices") * outsider_ratio)
    core_slices = ceil(col("slices") * (1 - outsider_ratio))
    own_slice = when(is_outsider, pmod(xxhash64("node"), outsider_slices)).otherwise(
        outsider_slices + pmod(xxhash64("node"), core_slices)
    )
    paired_slices = sequence(
        lit(0),
        when(is_outsider, outsider_slices + core_slices).otherwise(outsider_slices) - 1,
    )
    tile_ids = transform(
        paired_slices,
        lambda other: least(own_slice, other) * (outsider_slices + core_slices)
        + greatest(own_slice, other),
    )
    tiled = members.withColumn(
        "known_class", when(is_outsider, col("other"))
    ).withColumn("tile", explode(tile_ids))
    return tiled.drop("other", "outsider", "outsiders", "members", "slices")


def _link_slice(tester: Callable[[list], Test], tile: Iterator) -> Iterator[tuple]:
    members = list(tile)
    is_match = tester(members)
    cluster_ids = np.arange(len(members))
    anchor = None
    # Every slice has the same pivots, sorted first, so every slice picks the same anchor.
    if num_pivots := sum(member.pivot for member in members):
        _merge_clusters(cluster_ids[:num_pivots], is_match)
        anchor = np.bincount(cluster_ids[:num_pivots]).argmax()
    _merge_clusters(cluster_ids, is_match)
    core_root = None if anchor is None else int(cluster_ids[anchor])
    for idx, (member, root) in enumerate(zip(members, cluster_ids.tolist())):
        if member.reports or root != idx:
            yield member.group, member.node, members[root].node, (
                root != core_root if member.reports else None
            )


def _link_tile(tester: Callable[[list], Test], tile: Iterator) -> Iterator[tuple]:
    members, initial_roots = list(tile), {}
    cluster_ids = np.array(
        [
            initial_roots.setdefault(member.known_class, idx)
            for idx, member in enumerate(members)
        ]
    )
    _merge_clusters(cluster_ids, tester(members))
    for idx in initial_roots.values():
        if cluster_ids[idx] != idx:
            yield members[idx].node, members[cluster_ids[idx]].node


def _merge_clusters(cluster_ids: np.ndarray, is_match: Test) -> None:
    """Merge the clusters of matching members in place. A cluster's id is the index of its first member."""
    for idx in range(len(cluster_ids) - 1):
        candidates = idx + 1 + (cluster_ids[idx + 1 :] != cluster_ids[idx]).nonzero()[0]
        if len(candidates) and len(matches := candidates[is_match(idx, candidates)]):
            merge_mask = np.zeros(len(cluster_ids), bool)
            merge_mask[cluster_ids[matches]] = merge_mask[cluster_ids[idx]] = True
            cluster_ids[merge_mask[cluster_ids]] = merge_mask.argmax()
