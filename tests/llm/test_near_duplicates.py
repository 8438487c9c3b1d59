"""Test near-duplicate detection and its graph algorithms against brute-force references."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.components import connected_components
from shelfcast.llm.near_duplicates import (
    CHUNK_SYMBOLS,
    MAX_HAMMING_DISTANCE,
    SYMBOLS,
    explode_signature_buckets,
    drop_near_duplicates,
    mark_near_duplicates,
    shingle_set,
    signatures,
)
from shelfcast.llm.queries import near_duplicate_components
from shelfcast.llm.queries_sql import NEAR_DUPLICATE_COMPONENTS
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    collect_records,
    reference_similarity_clusters,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql


def test_shingling_uses_ascii_case_and_whitespace_rules():
    assert shingle_set(" A\tb\nÉ a\N{NO-BREAK SPACE}b ", 3) == {
        "a b É".encode(),
        "b É a\N{NO-BREAK SPACE}b".encode(),
    }
    assert shingle_set("Two words", 5) == {b"two words"}
    assert shingle_set(" \r\n", 5) == set()


@settings(deadline=None)
@given(
    st.lists(st.text("aAé \n\x00\x1c\x85", max_size=30), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_vectorized_shingle_counts_match_shingle_sets(texts, size):
    counts, _ = signatures(pa.array(texts), size)
    assert counts.tolist() == [len(shingle_set(text, size)) for text in texts]


def test_signature_distances_are_consistent_with_independent_minhashes():
    texts = [[f"w{pair}.{word}" for word in range(100)] for pair in range(400)]
    _, left = signatures(pa.array([" ".join(words[:90]) for words in texts]), 1)
    _, right = signatures(pa.array([" ".join(words[10:]) for words in texts]), 1)
    distances = (left != right).sum(axis=1)
    assert distances.mean() == pytest.approx(20, abs=1)
    assert distances.std() == pytest.approx(4, abs=0.6)


def test_unrelated_single_shingle_texts_share_no_bucket():
    _, symbols = signatures(
        pa.array([f"a b c {number}" for number in range(300_000)]), 4
    )
    for bucket_keys in (symbols[:, :4], symbols[:, [0, 1, 2, 4]], symbols[:, 6:10]):
        assert len(np.unique(np.ascontiguousarray(bucket_keys).view(np.uint64))) == len(
            symbols
        )


def test_signatures_at_max_hamming_distance_share_a_bucket_for_any_mismatch_position(
    spark,
):
    variants = np.zeros((SYMBOLS + 1, SYMBOLS), np.uint16)
    for mismatch_idx, variant in enumerate(variants[1:]):
        chunks = variant.reshape(-1, CHUNK_SYMBOLS)
        chunks[:, :2] = 7
        chunks[mismatch_idx // CHUNK_SYMBOLS] = 0
        variant[mismatch_idx] = 9
    assert set(np.count_nonzero(variants[1:], axis=1)) == {MAX_HAMMING_DISTANCE}
    signature_table = pa.table(
        {
            "node": range(len(variants)),
            "signature": [variant.tobytes() for variant in variants],
        }
    )
    buckets = defaultdict(set)
    for row in collect_records(
        explode_signature_buckets(spark.createDataFrame(signature_table))
    ):
        buckets[row["node"]].add(row["group"])
    assert {len(buckets[0] & buckets[node]) for node in range(1, len(variants))} == {1}


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(900, leaf) for leaf in range(800, 1000)]
        + [(5000, 5000)]
    )
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(90)]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "node long, other long").coalesce(2)
        ).collect()
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert set(actual) == {
        node for edge in edges if edge[0] != edge[1] for node in edge
    }
    assert all(
        expected[component] == expected[node] for node, component in actual.items()
    )
    assert len(set(actual.values())) == len({expected[node] for node in actual})


def test_clusters_match_brute_force_when_groups_span_many_slices(spark):
    base = generate_text(1, 150)
    words = generate_text(2, 400).split()
    passage = generate_text(3, 60)
    long_text = generate_text(4, 60_000)
    texts = (
        [replace_random_words(base, 1 + seed % 4, seed) for seed in range(90)]
        + [base] * 20
        + [base.replace("a", "A")]
    )
    texts += [" ".join(words[start : start + 104]) for start in range(0, 120, 10)]
    texts += [
        f"{passage} {generate_text(100 + extra, extra)}" for extra in range(5, 45)
    ]
    texts += [
        " ".join(words[300:312]),
        " ".join(words[300:314]),
        long_text,
        replace_random_words(long_text, 50, 0),
        "a b",
        "A\nb",
        "a b c",
    ]
    texts += ["", "", " ", None]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, base),
        (None, "no id"),
        (None, None),
    ]

    marked = collect_records(
        mark_near_duplicates(
            with_conflicting_columns(documents(spark, rows)), slice_rows=12
        )
    )

    expected = reference_similarity_clusters(
        {key: text or "" for key, text in enumerate(texts)},
        lambda text: shingle_set(text, 5),
    )
    assert len(marked) == len(rows)
    for row in marked:
        null_id_component = expected[texts.index(base)] if row["text"] == base else None
        assert row["component_id"] == expected.get(row["doc_id"], null_id_component)
        assert row["kept"] == (row["component_id"] == row["doc_id"])
        assert row["n_shingles"] == len(shingle_set(row["text"] or "", 5))
    assert_conflicting_columns_preserved(marked)


def test_keeps_smallest_row_on_id_and_text_tie_and_handles_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "the same", source) for source in "cabd"])
    )
    assert [row.source for row in drop_near_duplicates(docs).collect()] == ["a"]
    assert mark_near_duplicates(docs.limit(0)).collect() == []


def test_rejects_threshold_below_supported_minimum(spark):
    with pytest.raises(ValueError, match="thresholds"):
        mark_near_duplicates(documents(spark, []), threshold=0.5)


def test_query_matches_sql(spark, sample_dir):
    assert_same_rows(
        near_duplicate_components(spark, sample_dir),
        run_sql(NEAR_DUPLICATE_COMPONENTS, sample_dir),
    )
