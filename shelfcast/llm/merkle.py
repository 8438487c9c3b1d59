"""Merkle manifests: a root hash that commits to an entire dataset, plus a short inclusion proof for each row.

Each group of rows has its own subtree, and a top-level tree combines the subtree roots. Trees are built level by
level. The children of one parent form a sibling group, identified by the ``run`` column. Each node reads its siblings
with lag and lead at fixed offsets, masked by its index in the sibling group and that group's size, and the first child
computes the parent hash. Windows are partitioned into blocks of complete sibling groups, so no task has to hold an
entire subtree. Proofs are then propagated down from the root by joining each parent to its direct children.

All hashes are SHA-256 in lowercase hex, and parent hashes are computed over those hex strings.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    lag,
    lead,
    least,
    lit,
    octet_length,
    sha2,
    struct,
    to_json,
    transform,
    when,
)

from shelfcast.llm.frames import stage
from shelfcast.llm.numbering import add_group_row_numbers
from shelfcast.sources.folders import Folder
from shelfcast.sources.outputs import (
    publish,
    read_attached,
    read_published,
    read_publish_metadata,
)

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SIBLING_GROUPS_PER_BLOCK = 16

# One step per level, from leaf to root: the concatenated digests of the left siblings and of the right siblings.
PROOF_SCHEMA = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class Manifest:
    """The materialized Merkle trees of a dataset; see `build_manifest`.

    ``leaves`` holds each row's ``doc_id``, ``tree``, ``position``, ``hash`` and first proof ``step``. ``runs`` holds
    the remaining ``proof``, the ``subroot`` and the ``root`` for each group of sibling leaves, keyed by ``tree`` and
    ``run``.
    """

    leaves: DataFrame
    runs: DataFrame
    fields: Sequence[str]
    group: str
    arity: int

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest saved by `write`."""
        table = Folder(spark, path)
        metadata = read_publish_metadata(table)
        return cls(
            read_published(table),
            read_attached(table, "runs"),
            metadata["fields"],
            metadata["group"],
            metadata["arity"],
        )

    def write(self, path: str) -> None:
        """Write the manifest atomically to a new directory."""
        metadata = {"fields": self.fields, "group": self.group, "arity": self.arity}
        publish(
            self.leaves,
            Folder(self.leaves.sparkSession, path),
            attached={"runs": self.runs},
            **metadata,
        )

    def root(self) -> str | None:
        """Return the root hash, or None if the dataset is empty."""
        first_row = self.runs.select("root").first()
        return first_row and first_row["root"]

    def is_authentic(self, root: str | None) -> bool:
        """Check that the manifest is complete and unmodified, given a trusted ``root`` that was stored separately.

        `verify` and `discrepancies` trust the manifest, so they miss tampering that changes both a row and the
        manifest. This method rebuilds the trees from the leaves and checks that they reproduce the root and the stored
        proofs, without reading any document text. A ``doc_id`` is only committed to through its leaf hash, so a
        changed ID is not detected until its row is verified.
        """
        rebuilt = self._of_leaves(self._recorded())
        stored_hashes, rebuilt_hashes = (
            manifest.entries().select(_hash(to_json(struct("*"))))
            for manifest in (self, rebuilt)
        )
        return (
            rebuilt.root() == root and stored_hashes.exceptAll(rebuilt_hashes).isEmpty()
        )

    def updated(
        self, docs: DataFrame | None = None, removed: DataFrame | None = None
    ) -> "Manifest":
        """Return a new manifest with the IDs in ``removed`` deleted and ``docs`` upserted by ``doc_id``.

        The result equals `build_manifest` on the updated dataset, but only ``docs`` is read and hashed; other rows
        reuse their stored leaf hashes. An upsert replaces all existing rows with that ID. Null is treated as a regular
        ID, removing an unknown ID is a no-op, and duplicate rows in ``docs`` each get a leaf. This manifest is not
        modified.
        """
        retained_leaves = self._recorded()
        new_leaves = self._recorded().limit(0)
        if docs is not None:
            new_leaves = stage(
                _hash_leaves(docs, self.fields, self.group), "merkle-new-leaves"
            )
        stale_ids = (
            new_leaves.select("doc_id")
            if removed is None
            else new_leaves.select("doc_id").union(removed.select("doc_id"))
        )
        retained_leaves = retained_leaves.join(
            stale_ids.distinct().toDF("gone"),
            col("doc_id").eqNullSafe(col("gone")),
            "left_anti",
        )
        return self._of_leaves(
            stage(retained_leaves.union(new_leaves), "merkle-leaves")
        )

    def entries(self) -> DataFrame:
        """Return each row's ``doc_id``, ``group``, ``position``, ``leaf``, ``subroot``, ``root`` and ``proof``."""
        group = col("tree.group")
        leaf = col("hash").alias("leaf")
        return _extend_parent_proofs(self.runs, self.leaves).select(
            "doc_id", group, "position", leaf, "subroot", "root", "proof"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of ``docs`` against its inclusion proof.

        Returns one row per input row, with the recorded ``leaf``, ``subroot``, ``root`` and ``proof`` for its
        ``doc_id``, the ``folded_root`` recomputed from the row's current contents, and a ``verified`` flag.

        If an ID has multiple entries, the row is compared to the entry with the same hash, falling back to the first.
        A row with an unknown ID gets nulls and is not verified. Text is hashed during the scan and never shuffled.
        """
        first_location = F.min(struct("tree", "position")).alias("place")
        locations_by_leaf = self.leaves.groupBy(
            struct("doc_id", "hash").alias("claim")
        ).agg(first_location)
        locations_by_id = self.leaves.groupBy(struct("doc_id").alias("id")).agg(
            first_location.alias("first_place")
        )
        leaf_key = struct("doc_id", leaf_hash(self.fields).alias("hash")).alias("claim")
        doc_locations = (
            docs.select(struct("doc_id").alias("id"), leaf_key)
            .join(stage(locations_by_leaf, "merkle-leaf-places"), "claim", "left")
            .join(stage(locations_by_id, "merkle-id-places"), "id", "left")
            .select("claim", coalesce("place", "first_place").alias("place"))
            .select("claim", "place.*")
        )
        # Proofs are large, so join them last to avoid shuffling a copy per leaf.
        with_proofs = _extend_parent_proofs(
            self.runs, doc_locations.join(self.leaves, ["tree", "position"], "left")
        )
        computed_root = compute_root_from_proof(col("claim.hash"), col("proof")).alias(
            "folded_root"
        )
        results = with_proofs.select(
            "claim.doc_id",
            col("hash").alias("leaf"),
            "subroot",
            "root",
            "proof",
            computed_root,
        )
        return results.withColumn(
            "verified", coalesce(col("folded_root") == col("root"), lit(False))
        )

    def discrepancies(self, docs: DataFrame) -> DataFrame:
        """Reconcile ``docs`` with the manifest, returning one row per mismatched ``doc_id`` and none for an exact copy.

        Inclusion proofs show that each row was recorded, but cannot detect missing or duplicated rows. For each ID,
        this counts the rows in the manifest (``recorded``), in ``docs`` (``found``) and in both (``intact``). The
        ``status`` is 'missing' if rows were only removed, 'unknown' if the ID was never recorded, 'extra' if rows were
        only added, and 'altered' otherwise.

        Null is treated as a regular ID, and other columns are ignored. Only per-hash counts are shuffled.
        """
        recorded_hashes = self.leaves.select(
            "doc_id", "hash", lit(True).alias("is_recorded")
        )
        all_hashes = recorded_hashes.union(
            docs.select("doc_id", leaf_hash(self.fields), lit(False))
        )
        counts_by_leaf = all_hashes.groupBy("doc_id", "hash").agg(
            count_if("is_recorded").alias("recorded"),
            count_if(~col("is_recorded")).alias("found"),
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("recorded", "found", "intact")
        ]
        counts_by_id = (
            counts_by_leaf.withColumn("intact", least("recorded", "found"))
            .groupBy("doc_id")
            .agg(*sum_exprs)
        )
        has_missing = col("intact") < col("recorded")
        has_extra = col("intact") < col("found")
        status = (
            when(~has_extra, "missing")
            .when(col("recorded") == 0, "unknown")
            .when(~has_missing, "extra")
        )
        return counts_by_id.filter(has_missing | has_extra).withColumn(
            "status", status.otherwise("altered")
        )

    def _recorded(self) -> DataFrame:
        return self.leaves.select("tree", "doc_id", "hash")

    def _of_leaves(self, leaf_hashes: DataFrame) -> "Manifest":
        return Manifest(
            *_build_trees(leaf_hashes, self.arity), self.fields, self.group, self.arity
        )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group: str = "lang",
    arity: int = 8,
) -> Manifest:
    """Build a Merkle manifest with one leaf per row, the `leaf_hash` of its untruncated ``fields``.

    Leaves are sorted by ``doc_id`` within each ``group``. At each level, every ``arity`` consecutive nodes are hashed
    into a parent, as is a final partial sibling group, even one with a single node. This repeats until only the group's
    subroot remains. The subroots are then sorted by group and combined into the root in the same way.

    Null is treated as a regular group or ID and sorts first. Rows with the same ID are ordered by hash, and duplicate
    rows each get a leaf. Other columns are ignored, regardless of name. An empty input has no entries and no root.
    """
    if arity < 2:
        raise ValueError("A parent needs room for at least two children.")
    leaf_hashes = stage(_hash_leaves(docs, fields, group), "merkle-leaves")
    return Manifest(*_build_trees(leaf_hashes, arity), tuple(fields), group, arity)


def leaf_hash(fields: Sequence[str]) -> Column:
    """Hash a row's fields in order, encoding each as ``<UTF-8 byte length>:<value>``, or as ``-`` if null."""
    values = [col(name).cast("string") for name in fields]
    encoded = [
        coalesce(concat(octet_length(value).cast("string"), lit(":"), value), lit("-"))
        for value in values
    ]
    return _hash(*encoded)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf hash and its proof; see `PROOF_SCHEMA`."""
    return aggregate(
        proof, leaf, lambda acc, step: _hash(step["before"], acc, step["after"])
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, from leaf to root and left to right; see `PROOF_SCHEMA`."""
    return _hash(
        array_join(
            transform(proof, lambda step: concat(step["before"], step["after"])), ""
        )
    )


def _hash(*parts: Column) -> Column:
    return sha2(concat(*parts), 256)


def _hash_leaves(docs: DataFrame, fields: Sequence[str], group: str) -> DataFrame:
    # Wrap the group in a struct to make it a null-safe join key.
    tree_key = struct(col(group).alias("group")).alias("tree")
    return docs.select(tree_key, "doc_id", leaf_hash(fields).alias("hash"))


def _build_trees(leaf_hashes: DataFrame, arity: int) -> tuple[DataFrame, DataFrame]:
    """Build the ``leaves`` and ``runs`` of a `Manifest` from the materialized output of `_hash_leaves`."""
    (leaves, *inner_levels), subroots = _build_levels(
        leaf_hashes, ["doc_id", "hash"], arity
    )
    top_leaves = subroots.select(
        lit(0).alias("tree"), col("tree").alias("member"), "hash"
    )
    top_levels, roots = _build_levels(
        stage(top_leaves, "merkle-subroots"), ["member"], arity
    )
    root_proof = roots.select(
        "tree",
        "position",
        col("hash").alias("root"),
        array().cast(PROOF_SCHEMA).alias("proof"),
    )
    subroot_proofs = _propagate_proofs(root_proof, top_levels).selectExpr(
        "member AS tree", "0L AS position", "hash AS subroot", "root", "proof"
    )
    return leaves, _parents_to_sibling_groups(
        _propagate_proofs(stage(subroot_proofs, "merkle-top"), inner_levels)
    )


def _build_levels(
    leaves: DataFrame, order_cols: Sequence[str], arity: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return all trees' materialized levels, bottom-up, and their roots. Shorter trees carry their root up as is."""
    nodes = add_group_row_numbers(leaves, "tree", order_cols, "position", "width")
    max_width = leaves.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    levels = []
    while not levels or arity ** len(levels) < max_width:
        levels.append(stage(_with_siblings(nodes, arity), "merkle-level"))
        nodes = (
            levels[-1]
            .filter(col("position") % arity == 0)
            .select(
                "tree",
                col("run").alias("position"),
                expr(f"(width - 1) DIV {arity} + 1").alias("width"),
                coalesce(_hash(col("hash"), col("step.after")), "hash").alias("hash"),
            )
        )
    return levels, nodes


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add each node's sibling group (``run``) and proof ``step``, which is null for the root of a tree."""
    window = Window.partitionBy(
        "tree", expr(f"position DIV {arity * SIBLING_GROUPS_PER_BLOCK}")
    ).orderBy("position")
    child_index = col("position") % arity
    num_children = least(lit(arity), col("width") - (col("position") - child_index))
    left_siblings = [
        when(child_index >= offset, lag("hash", offset).over(window))
        for offset in range(arity - 1, 0, -1)
    ]
    right_siblings = [
        when(child_index + offset < num_children, lead("hash", offset).over(window))
        for offset in range(1, arity)
    ]
    step = struct(
        concat_ws("", *left_siblings).alias("before"),
        concat_ws("", *right_siblings).alias("after"),
    )
    return nodes.withColumns(
        {"run": expr(f"position DIV {arity}"), "step": when(col("width") > 1, step)}
    )


def _propagate_proofs(proofs: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Propagate ``proofs`` from the parents of the highest level downward, and return the lowest level with proofs."""
    for level in reversed(levels):
        proofs = _extend_parent_proofs(_parents_to_sibling_groups(proofs), level)
    return proofs


def _parents_to_sibling_groups(parents: DataFrame) -> DataFrame:
    inherited_cols = [
        name for name in ("subroot", "root", "proof") if name in parents.columns
    ]
    return parents.select("tree", col("position").alias("run"), *inherited_cols)


def _extend_parent_proofs(sibling_groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each node to its parent's proof and prepend the node's own step."""
    proof = concat(array_compact(array("step")), "proof")
    return nodes.join(sibling_groups, ["tree", "run"], "left").withColumn(
        "proof", proof
    )
