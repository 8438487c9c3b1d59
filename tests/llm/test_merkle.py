"""Test the manifest against Merkle trees built in plain Python. All test rows are synthetic."""

import hashlib
from dataclasses import replace
from itertools import batched, groupby

import pytest

from shelfcast.llm.merkle import DOCUMENT_FIELDS, Manifest, build_manifest, proof_digest
from shelfcast.llm.queries import document_manifest
from tests.llm.support import generate_text, collect_records, with_conflicting_columns
from tests.support import run_sql

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def tree(nodes: list[str], arity: int) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root and an inclusion proof for each input node."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = list(batched(nodes, arity))
    root, parent_proofs = tree([sha256_hex(*run) for run in runs], arity)
    return root, [
        [{"before": "".join(run[:slot]), "after": "".join(run[slot + 1 :])}, *proof]
        for run, proof in zip(runs, parent_proofs)
        for slot in range(len(run))
    ]


def reference_entries(rows: list[tuple], arity: int = 8) -> list[dict]:
    def nulls_first(value) -> tuple:
        return (
            ()
            if value is None
            else (value.encode() if isinstance(value, str) else value,)
        )

    sorted_rows = sorted(
        rows, key=lambda row: (nulls_first(row[2]), nulls_first(row[0]), leaf(row))
    )
    groups = [list(members) for _, members in groupby(sorted_rows, lambda row: row[2])]
    subtrees = [tree(list(map(leaf, members)), arity) for members in groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], arity)
    return [
        dict(
            doc_id=row[0],
            group=row[2],
            position=i,
            leaf=leaf(row),
            subroot=subroot,
            root=root,
            proof=leaf_proofs[i] + subroot_proof,
        )
        for members, (subroot, leaf_proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for i, row in enumerate(members)
    ]


def index_by_position(entries: list[dict]) -> dict:
    assert len({(entry["group"], entry["position"]) for entry in entries}) == len(
        entries
    )
    return {(entry["group"], entry["position"]): entry for entry in entries}


@pytest.mark.parametrize("arity", [8, 3])
def test_manifest_matches_reference_for_varied_tree_shapes_and_edge_case_rows(
    spark, arity
):
    sizes = {
        None: 2,
        "": 1,
        "en": 521,
        "de": 64,
        "fr": 65,
        "zh": 8,
        "é": 9,
        "～": 7,
        "\U0001f600": 1,
        "Z": 3,
    }
    rows = [
        (key * 37 % 1009 - 500, "web", lang, key, generate_text(key, 3))
        for lang, n in sizes.items()
        for key in range(n)
    ]
    rows += [
        (None,) * 5,
        (None, "", "en", 0, ""),
        (4, "a", "en", 1, "ü" * 500_000),
        (4, "b", "en", 1, None),
    ]
    rows += [(7, "web", "en", 4, "copy")] * 300
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA).repartition(5)
    ).selectExpr("*", "1 AS hash")
    manifest = build_manifest(docs, arity=arity)
    expected = reference_entries(rows, arity)
    assert index_by_position(collect_records(manifest.entries())) == index_by_position(
        expected
    )
    assert manifest.root() == expected[0]["root"]
    assert [row["verified"] for row in collect_records(manifest.verify(docs))] == [
        True
    ] * len(rows)


def test_saved_manifest_detects_modified_rows(spark, tmp_path):
    rows = [(key, "web", "en", 2, "ab") for key in range(20)] + [
        (3, "web", "de", 2, "other")
    ]
    changed = [
        (0, "web", "en", 2, "aB"),
        (1, "web", "de", 2, "ab"),
        (2, "we", "ben", 2, "ab"),
        (3, "web", "en", 2, ""),
    ]
    changed += [(4, "web", "en", None, "ab"), (99, "web", "en", 2, "ab")]
    build_manifest(spark.createDataFrame(rows, SCHEMA)).write(f"{tmp_path}/manifest")
    result_df = Manifest.read(spark, f"{tmp_path}/manifest").verify(
        spark.createDataFrame(changed + rows[5:7], SCHEMA)
    )
    actual = {
        row["doc_id"]: row
        for row in collect_records(
            result_df.withColumn("digest", proof_digest(result_df["proof"]))
        )
    }
    assert [key for key in sorted(actual) if actual[key]["verified"]] == [5, 6]
    assert set(actual.pop(99).values()) == {99, None, False}
    for row in changed[:5]:
        entry, node = next(
            entry for entry in reference_entries(rows) if entry["doc_id"] == row[0]
        ), leaf(row)
        for step in entry["proof"]:
            node = sha256_hex(step["before"], node, step["after"])
        siblings_digest = sha256_hex(
            *(step["before"] + step["after"] for step in entry["proof"])
        )
        assert [actual[row[0]][name] for name in ("leaf", "folded_root", "digest")] == [
            entry["leaf"],
            node,
            siblings_digest,
        ]


def test_detects_missing_and_duplicated_rows_despite_valid_proofs(spark):
    rows = [(key, "web", "en", 2, "ab") for key in (0, 1, 2, 3, 3, None)] + [
        (4, None, None, None, None)
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    manifest = build_manifest(docs)
    assert (
        manifest.discrepancies(
            with_conflicting_columns(docs).selectExpr("*", "1 AS hash")
        ).collect()
        == []
    )
    corrupted_rows = [
        rows[1],
        rows[1],
        (2, "web", "en", 2, "aB"),
        rows[3],
        rows[-1],
        (9, "web", "en", 0, ""),
    ]
    actual = manifest.discrepancies(
        spark.createDataFrame(corrupted_rows, SCHEMA)
    ).collect()
    assert {row.doc_id: tuple(row)[1:] for row in actual} == {
        None: (1, 0, 0, "missing"),
        0: (1, 0, 0, "missing"),
        1: (1, 2, 1, "extra"),
        2: (1, 1, 0, "altered"),
        3: (2, 1, 1, "missing"),
        9: (0, 1, 0, "unknown"),
    }
    assert [row.status for row in manifest.discrepancies(docs.limit(0)).collect()] == [
        "missing"
    ] * 6


def test_incremental_update_matches_full_rebuild_without_original_texts(
    spark, tmp_path
):
    rows = [(key, "web", "en", 2, "ab") for key in (0, 1, 2, 3, 3, None)] + [
        (4, None, None, None, None)
    ]
    build_manifest(spark.createDataFrame(rows, SCHEMA), arity=3).write(
        f"{tmp_path}/manifest"
    )
    upserts = [(3, "web", "de", 0, ""), *[(9, None, "en", 1, "ü" * 100_000)] * 2]
    docs = with_conflicting_columns(spark.createDataFrame(upserts, SCHEMA)).selectExpr(
        "*", "1 AS gone"
    )
    removed = spark.createDataFrame([(None,), (4,), (4,), (9,), (77,)], "doc_id long")
    updated = Manifest.read(spark, f"{tmp_path}/manifest").updated(docs, removed)
    assert index_by_position(collect_records(updated.entries())) == index_by_position(
        reference_entries(rows[:3] + upserts, 3)
    )
    assert updated.updated(removed=updated.entries()).root() is None


def test_manifest_tampered_to_match_its_rows_is_not_authentic(spark):
    rows = [(key, "web", "en", 2, "ab") for key in range(5)]
    docs = spark.createDataFrame(rows, SCHEMA)
    root = reference_entries(rows)[0]["root"]
    manifest = build_manifest(docs)
    assert manifest.is_authentic(root)
    pruned = replace(manifest, leaves=manifest.leaves.filter("doc_id != 4"))
    assert (
        pruned.root() == root
        and pruned.discrepancies(docs.filter("doc_id != 4")).isEmpty()
    )
    assert not pruned.is_authentic(root)
    assert not replace(
        manifest, runs=manifest.runs.replace(root, sha256_hex("forged"), "subroot")
    ).is_authentic(root)


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark):
    docs = spark.createDataFrame([(1, None, "en", 2, "né")], SCHEMA)
    (entry,) = collect_records(build_manifest(docs).verify(docs))
    assert (
        entry["root"]
        == entry["folded_root"]
        == sha256_hex("1:1", "-", "2:en", "1:2", "3:né")
        and entry["proof"] == []
    )
    empty = build_manifest(docs.limit(0))
    assert empty.root() is None and empty.entries().collect() == []
    assert [row.verified for row in empty.verify(docs).collect()] == [False]


def test_query_matches_reference_for_full_table(spark, tiny_dir):
    rows = run_sql(
        f"SELECT {', '.join(DOCUMENT_FIELDS)} FROM documents", tiny_dir
    ).to_pylist()
    expected = reference_entries([tuple(row.values()) for row in rows])
    assert index_by_position(
        collect_records(document_manifest(spark, tiny_dir))
    ) == index_by_position(expected)
