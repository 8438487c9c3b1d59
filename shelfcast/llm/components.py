"""Distributed union-find implemented with the DataFrame API only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    greatest,
    inline,
    least,
    min_by,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.frames import stage

# Most input edges form stars centred on their smallest node, which ranking by id contracts in one round. Later
# rounds rank by hash, because a path of ascending ids would otherwise shrink by only one node per round.
ROUNDS_BY_ID = 3


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to an ``other`` node with its ``component``, a representative node id.

    Each round merges every node into the best-ranked node among itself and its neighbours, then rewrites the edges
    to connect those parents. The graph shrinks geometrically and fully contracted components drop out. Parents are
    computed with map-side partial aggregation, so nodes may have any degree. Every round is materialized.
    """
    edges = _stage_symmetric_edges(input_edges)
    parents_by_round = []
    while not edges.isEmpty():
        parents = _select_parents(edges, by_id=len(parents_by_round) < ROUNDS_BY_ID)
        parents_by_round.append(parents)
        by_edge = edges.join(parents, "node").groupBy(
            least("node", "other"), greatest("node", "other")
        )
        edges = _stage_symmetric_edges(
            by_edge.agg(
                F.min("component").alias("node"), F.max("component").alias("other")
            )
        )

    components = (
        parents_by_round.pop() if parents_by_round else edges.toDF("node", "component")
    )
    for parents in reversed(parents_by_round):
        components = relabel_components(parents, components)
    return stage(components, "components")


def relabel_components(labelled_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Remap ``component`` using the ``node`` to ``component`` mapping in ``mapping_df``, keeping unmatched values."""
    lookup_df = mapping_df.select(
        col("node").alias("component"), col("component").alias("merged")
    )
    joined_df = labelled_df.join(lookup_df, "component", "left")
    return joined_df.withColumn("component", coalesce("merged", "component")).select(
        labelled_df.columns
    )


def _select_parents(edges: DataFrame, by_id: bool) -> DataFrame:
    def rank(node: Column) -> Column:
        return node if by_id else xxhash64(node)

    node, other = col("node"), col("other")
    candidate = when(rank(other) < rank(node), other).otherwise(node)
    # Group by the bitwise complement to force a new shuffle for the downstream join on node. Without that shuffle,
    # the join cannot split the skewed partition of a high-degree node.
    parents = edges.groupBy(bitwise_not(node).alias("key")).agg(
        min_by(candidate, rank(candidate))
    )
    return parents.toDF("node", "component").withColumn("node", bitwise_not(node))


def _stage_symmetric_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate, and materialize each edge once in each direction."""
    canonical_edges = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    reverse_edge = struct(col("other").alias("node"), col("node").alias("other"))
    both_directions = inline(array(struct("node", "other"), reverse_edge))
    return stage(
        canonical_edges.filter("node != other").distinct().select(both_directions),
        "edges",
    )
