"""Tests for benchmark contamination search, using brute force and injected passages. All items are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import decontamination
from shelfcast.llm.decontamination import (
    find_benchmark_items,
    weighted_similarity,
    window_size,
)
from shelfcast.llm.queries import benchmark_contamination
from shelfcast.llm.simhash import (
    HammingIndex,
    cumulative_bit_counts,
    window_fingerprints,
)
from shelfcast.llm.words import split_normalised_words
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    collect_records,
    with_conflicting_columns,
)
from tests.support import run_sql

BENCHMARK_ITEMS = {
    length: generate_text(length, length) for length in (5, 9, 14, 33, 60, 700)
}


def benchmark(spark, rows):
    return documents(spark, rows, partitions=1).selectExpr("doc_id AS item_id", "text")


def assert_equals_brute_force(spark, texts, items, threshold=0.6, shingle_words=2):
    expected = {}
    for doc_id, words in enumerate(map(str.split, texts)):
        for item_id, item in enumerate(map(str.split, items)):
            scores = [
                weighted_similarity(words[i : i + len(item)], item, shingle_words)
                for i in range(len(words))
            ]
            if (best_score := max(scores, default=0)) >= threshold:
                expected[doc_id, item_id] = best_score, scores.index(best_score)
    docs_df = documents(spark, enumerate(texts))
    items_df = benchmark(spark, enumerate(items))
    rows = find_benchmark_items(
        docs_df, items_df, threshold, shingle_words=shingle_words
    ).collect()
    actual = {
        (row.doc_id, match.item_id): (match.similarity, match.first_word)
        for row in rows
        for match in row.matches
    }
    assert actual == expected != {}


def test_tokenization_ignores_case_and_punctuation_in_any_script():
    words = split_normalised_words(pa.array(["“Don’t!” ÉTÉ—42", "", "你好, a_b"]))
    assert [words.of_text(i) for i in range(3)] == [
        ["don", "t", "été", "42"],
        [],
        ["你", "好", "a", "b"],
    ]


@pytest.mark.parametrize("size", [1, 13, 255])
def test_window_fingerprints_match_bitwise_majority(size):
    hashes = np.random.default_rng(0).integers(0, 2**64, 900, np.uint64)
    bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1
    majority_bits = (
        np.lib.stride_tricks.sliding_window_view(bits, size, axis=0).sum(axis=2)
        > size // 2
    )
    expected = (majority_bits.astype(np.uint64) << np.arange(64, dtype=np.uint64)).sum(
        axis=1
    )
    assert (
        window_fingerprints(cumulative_bit_counts(hashes), size).tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_finds_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    entries = rng.integers(0, 2**64, 50, np.uint64)
    noise = np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)) / 4).view(
        np.uint64
    )
    probes = rng.choice(entries, 3000) ^ noise
    distances = np.bitwise_count(probes[:, None] ^ entries)
    expected = {
        (probe, entry, distances[probe, entry])
        for probe, entry in np.argwhere(distances <= radius)
    }
    assert HammingIndex(entries, radius).search(probes) == expected


def test_window_size_is_close_to_item_length():
    assert all(
        0.75 * num_shingles <= window_size(num_shingles) <= num_shingles
        for num_shingles in range(1, 300)
    )


def test_similarity_weights_shingles_by_length():
    assert weighted_similarity("a b cccc".split(), "x b cccc".split(), 2) == 6 / 12
    assert weighted_similarity("a a a".split(), "a a".split(), 2) == 3 / 6


@pytest.mark.parametrize("radius", [None, 11])
@pytest.mark.parametrize("batch_bytes", [1 << 20, 2500])
def test_finds_injected_items_without_false_positives(spark, batch_bytes, radius):
    injected_texts = {
        length: f"{generate_text(1, 20)} {item} {generate_text(2, 20)}"
        for length, item in BENCHMARK_ITEMS.items()
    }
    edge_cases = {
        1001: generate_text(3, 150_000) + " " + BENCHMARK_ITEMS[33],
        1002: BENCHMARK_ITEMS[14].upper().replace(" ", "!!\n")
        + " | "
        + BENCHMARK_ITEMS[9],
        1003: generate_text(4, 9)
        + " "
        + replace_random_words(BENCHMARK_ITEMS[60], 1, 0),
        1004: " ".join(BENCHMARK_ITEMS[33].split()[:-2]),
        1005: " ".join(BENCHMARK_ITEMS[60].split()[:20]),
        1006: " ".join(BENCHMARK_ITEMS[60].split()[20:][::-1]),
        1007: "yes it is",
        1008: "",
        None: None,
    }
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*injected_texts.items(), *edge_cases.items(), (5, injected_texts[5])],
        )
    )
    items_df = benchmark(
        spark,
        [
            *BENCHMARK_ITEMS.items(),
            (5, BENCHMARK_ITEMS[5]),
            (1, "yes"),
            (2, None),
            (None, ""),
        ],
    )

    rows = collect_records(
        find_benchmark_items(docs_df, items_df, radius=radius, batch_bytes=batch_bytes)
    )

    actual = {
        row["doc_id"]: [tuple(match.values()) for match in row["matches"]]
        for row in rows
        if row["contaminated"]
    }
    assert actual == {length: [(1.0, length, 20)] for length in BENCHMARK_ITEMS} | {
        1001: [(1.0, 33, 150_000)],
        1002: [(1.0, 14, 0), (1.0, 9, 14)],
        1003: [
            (
                weighted_similarity(
                    replace_random_words(BENCHMARK_ITEMS[60], 1, 0).split(),
                    BENCHMARK_ITEMS[60].split(),
                    2,
                ),
                60,
                9,
            )
        ],
        1004: [
            (
                weighted_similarity(
                    edge_cases[1004].split(), BENCHMARK_ITEMS[33].split(), 2
                ),
                33,
                0,
            )
        ],
    } | ({} if radius else {1007: [(1.0, 1, 0)]})
    assert len(rows) == len(injected_texts) + len(edge_cases) + 1
    assert_conflicting_columns_preserved(rows)


def test_finds_all_edited_items_that_meet_threshold(spark):
    items = [generate_text(length, length) for length in (8, 12, 15, 18, 24, 38)]
    variants = [
        replace_random_words(item, num_edits, seed)
        for item in items
        for num_edits in range(1, 5)
        for seed in range(8)
    ]
    texts = [
        f"{generate_text(100 + n, n % 5)} {variant} {generate_text(400 + n, n % 7)}"
        for n, variant in enumerate(variants)
    ]
    assert_equals_brute_force(spark, texts, items)


@pytest.mark.parametrize(
    "threshold, shingle_words", [(0.6, 2), (0.3, 3), (0.8, 1), (1.0, 6)]
)
def test_matches_brute_force_on_repetitive_and_short_texts(
    spark, threshold, shingle_words
):
    rng = np.random.default_rng(0)
    texts = [
        " ".join(rng.choice(["a", "éé", "ccccc"], length))
        for length in [*range(5, 15), *range(60)]
    ]
    assert_equals_brute_force(spark, texts[10:], texts[:10], threshold, shingle_words)


def test_finds_all_items_sharing_a_frequent_phrase(spark):
    phrase = "which of the following is"
    items = [f"{phrase} {generate_text(seed, 15)}" for seed in range(40)]
    docs_df = documents(spark, [(1, " ".join([phrase] * 5000 + items))])
    (row,) = find_benchmark_items(docs_df, benchmark(spark, enumerate(items))).collect()
    assert sorted(row.matches) == [
        (1.0, item_id, 25_000 + 20 * item_id) for item_id in range(40)
    ]


def test_handles_short_items_and_empty_corpus(spark):
    assert_equals_brute_force(
        spark,
        ["who wrote this play", "so who wrote it", "none"],
        ["who wrote this play", "it"],
    )
    assert (
        find_benchmark_items(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS.items())
        ).collect()
        == []
    )


def test_additional_batches_stage_matches_without_text(spark, monkeypatch):
    staged_columns = []
    monkeypatch.setattr(
        decontamination, "stage", lambda df, _: staged_columns.extend(df.columns) or df
    )
    find_benchmark_items(
        documents(spark, [(1, BENCHMARK_ITEMS[9])]),
        benchmark(spark, BENCHMARK_ITEMS.items()),
        batch_bytes=2500,
    )
    assert set(staged_columns) == {"digest", "match", "matches"}


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_benchmark_items(
        documents(spark, [(1, BENCHMARK_ITEMS[9])]), benchmark(spark, [])
    )
    assert result_df.select("matches", "contaminated").collect() == [([], False)]


def test_contamination_query_matches_substring_search(spark, sample_dir):
    normalised_expr = r"' ' || trim(regexp_replace(lower(text), '[^\pL\pN]+', ' ', 'g')) || ' ' AS plain"
    expected_sql = f"""SELECT DISTINCT doc_id FROM (SELECT doc_id, {normalised_expr} FROM documents) d
                  JOIN (SELECT {normalised_expr} FROM benchmark) b ON contains(d.plain, b.plain)"""
    rows = benchmark_contamination(spark, sample_dir).filter("contaminated").collect()
    assert (
        {row.doc_id for row in rows}
        == set(run_sql(expected_sql, sample_dir)["doc_id"].to_pylist())
        != set()
    )


def test_contamination_query_lists_all_matches_per_document(spark, tmp_path):
    edited_item = replace_random_words(BENCHMARK_ITEMS[33], 1, 0)
    texts = [
        (1, f"{edited_item} {BENCHMARK_ITEMS[9]} {BENCHMARK_ITEMS[14]}"),
        (2, generate_text(1, 20)),
        (3, None),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark(spark, BENCHMARK_ITEMS.items()).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    contaminated, *clean_rows = sorted(
        benchmark_contamination(spark, str(tmp_path)).collect()
    )

    similarity = weighted_similarity(
        edited_item.split(), BENCHMARK_ITEMS[33].split(), 2
    )
    assert contaminated.matches == [(1.0, 14, 42), (1.0, 9, 33), (similarity, 33, 0)]
    assert (
        contaminated.n_items,
        contaminated.item_id,
        contaminated.similarity,
        contaminated.first_word,
    ) == (3, 14, 1.0, 42)
    assert [row.matches for row in clean_rows] == [[], []]
