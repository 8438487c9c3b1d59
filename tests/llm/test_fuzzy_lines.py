"""Test fuzzy line deduplication against a brute-force reference."""

import random

import pytest

from shelfcast.llm import frames, fuzzy_lines
from shelfcast.llm.fuzzy_lines import (
    MAX_BANDS,
    compute_lsh_buckets,
    remove_repeated_lines,
)
from shelfcast.llm.queries import documents_without_repeated_lines
from shelfcast.session import scoped_settings
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    collect_records,
    uses_python_udf,
    reference_similarity_clusters,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def character_shingles(line: str) -> set[str]:
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def brute_force_deduplicate_lines(rows: list[tuple]) -> dict[tuple, list[str]]:
    """Return the lines that remain after deduplication, keyed by (doc_id, text)."""
    sorted_rows = sorted(
        {row for row in rows if row[1] is not None},
        key=lambda row: (row[0] is None, row[0]),
    )
    lines_by_doc = [text.split("\n") for _, text in sorted_rows]
    lines = {
        (doc, pos): line
        for doc, doc_lines in enumerate(lines_by_doc)
        for pos, line in enumerate(doc_lines)
        if line.strip()
    }
    canonical = reference_similarity_clusters(lines, character_shingles)
    return {
        row: [
            line
            for pos, line in enumerate(lines_by_doc[doc])
            if canonical.get((doc, pos), (doc, pos)) == (doc, pos)
        ]
        for doc, row in enumerate(sorted_rows)
    }


def test_keeps_one_line_per_cluster(spark):
    base = generate_text(1, 50)
    window_text = generate_text(2, 200)
    passage = generate_text(3, 40)
    long_text = generate_text(4, 20_000)
    lines = [replace_random_words(base, 1 + seed % 3, seed) for seed in range(70)] + [
        "All rights reserved."
    ] * 30
    lines += [window_text[start : start + 300] for start in range(0, 200, 20)]
    lines += [
        f"{passage} {generate_text(100 + extra, extra)}" for extra in range(1, 25)
    ]
    lines += [generate_text(seed, 12) for seed in range(200, 230)] + [
        long_text,
        replace_random_words(long_text, 20, 0),
    ]
    lines += ["ok", "ok", "OK", "😀" * 9, "😀" * 12, "😀" * 3, "", "", " \t", "\r"]
    random.Random(0).shuffle(lines)
    rows = [
        (start, "\n".join(lines[start : start + 4]))
        for start in range(0, len(lines), 4)
    ]
    rows += [
        rows[0],
        (None, "ok\nwithout an id"),
        (900, None),
        (901, ""),
        (902, "ok"),
        (903, "echo\n\necho\n"),
    ]

    cleaned = collect_records(
        remove_repeated_lines(
            with_conflicting_columns(documents(spark, rows)), slice_lines=7
        )
    )

    expected = brute_force_deduplicate_lines(rows)
    originals = dict(rows)
    assert len(cleaned) == len(rows)
    for row in cleaned:
        original = originals[row["doc_id"]]
        if original is None:
            assert (row["text"], row["n_lines"], row["n_removed"]) == (None, 0, 0)
        else:
            kept_lines = expected[row["doc_id"], original]
            n_lines = original.count("\n") + 1
            assert (row["text"], row["n_lines"], row["n_removed"]) == (
                "\n".join(kept_lines),
                n_lines,
                n_lines - len(kept_lines),
            )
    assert {
        row["doc_id"]: row["text"] for row in cleaned if row["doc_id"] in (902, 903)
    } == {902: "", 903: "echo\n\n"}
    assert_conflicting_columns_preserved(cleaned)


@pytest.mark.parametrize(
    "hashed_lines, join", [(1, "ShuffledHashJoin"), (0, "SortMergeJoin")]
)
def test_falls_back_to_sort_merge_join_above_hash_join_limit(
    spark, monkeypatch, hashed_lines, join
):
    monkeypatch.setattr(fuzzy_lines, "HASHED_LINES", hashed_lines)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        cleaned = remove_repeated_lines(
            documents(spark, [(1, "first\nshared"), (2, "shared\nlast")])
        )
        assert join in get_physical_plan(cleaned)
        assert {row["doc_id"]: row["text"] for row in collect_records(cleaned)} == {
            1: "first\nshared",
            2: "last",
        }


@pytest.mark.parametrize("shingles", [5, 20, 60, 500])
def test_pairs_at_threshold_share_a_bucket_and_unrelated_lines_do_not(spark, shingles):
    rng, n_pairs = random.Random(shingles), 3000
    full_lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéü語😀", k=shingles + 7))
        for _ in range(n_pairs)
    ]
    rows = enumerate(full_lines + [line[shingles // 5 :] for line in full_lines])
    lines = documents(spark, rows).selectExpr("doc_id", "text AS line")

    buckets = {
        row["doc_id"]: set(row["buckets"])
        for row in collect_records(compute_lsh_buckets(lines, 8, 12))
    }

    assert (
        sum(
            buckets[pair].isdisjoint(buckets[n_pairs + pair]) for pair in range(n_pairs)
        )
        <= 0.006 * n_pairs
    )
    assert len(set().union(*(buckets[pair] for pair in range(n_pairs)))) == 12 * n_pairs


def test_threshold_is_exact_even_with_repeated_shingles(spark):
    letters = "abcdefghijklmnopqrstuvwxyzé"
    digits = "0123456789"
    rows = [
        (1, letters),
        (2, letters[4:]),
        (3, letters.upper()),
        (4, letters.upper()[5:]),
    ]
    rows += [
        (5, digits * 2),
        (6, digits * 90),
        (7, digits * 90 + "xyz"),
        (8, "\x0b\x0c\n\x0b\x0c\n\xa0\n\xa0"),
    ]

    cleaned = collect_records(remove_repeated_lines(documents(spark, rows)))

    assert {row["doc_id"]: row["text"] for row in cleaned} == dict(rows) | {
        2: "",
        6: "",
        8: "\x0b\x0c\n\x0b\x0c\n\xa0",
    }


def test_rejects_too_many_bands(spark):
    with pytest.raises(ValueError, match="bands"):
        remove_repeated_lines(documents(spark, []), bands=MAX_BANDS + 1)


def test_handles_empty_input_and_uses_no_python_udfs(spark, monkeypatch):
    def checked_stage(df, label):
        assert not uses_python_udf(df)
        return frames.stage(df, label)

    monkeypatch.setattr(fuzzy_lines, "stage", checked_stage)
    cleaned = remove_repeated_lines(documents(spark, []))
    assert not uses_python_udf(cleaned)
    assert cleaned.collect() == []


def test_query_deduplicates_lines_in_parquet_table(spark, tmp_path):
    rows = [
        (
            key,
            f"{generate_text(key, 20)}\n{replace_random_words(generate_text(99, 60), 1, key)}\nSubscribe",
        )
        for key in range(12)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = {
        row.doc_id: row.text
        for row in documents_without_repeated_lines(spark, str(tmp_path)).collect()
    }
    assert actual == {
        doc_id: "\n".join(lines)
        for (doc_id, _), lines in brute_force_deduplicate_lines(rows).items()
    }
