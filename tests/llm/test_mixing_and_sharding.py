"""Test Poisson mixing and uniform random sharding against their expected distributions."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from shelfcast.llm.mixing import (
    fixed_weights,
    mix_sources,
    poisson_quantile,
    compute_sampling_rates,
    tempered_weights,
)
from shelfcast.llm.queries import mixed_documents, shard_manifest
from shelfcast.llm.sharding import (
    assign_shards,
    draw_hypergeometric,
    sample_allocation_row,
)
from shelfcast.llm.tables import load
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    collect_records,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import run_sql

EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (None, "no id", "a"),
    (3, "twice", "b"),
    (3, "twice", "b"),
]


def exact_quantile(uniform: float, mean: float) -> int:
    count, cdf = 0, math.exp(-mean)
    while cdf <= uniform:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


def assert_exact_shards(rows: list[dict], shards: int) -> None:
    sizes = [len(range(shard, len(rows), shards)) for shard in range(shards)]
    expected_slots = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected_slots


def test_poisson_quantile_matches_exact_inverse_cdf(spark):
    cases = [
        (uniform, mean)
        for uniform in (1e-9, 0.1, 0.37, 0.5, 0.999999)
        for mean in (0.0, 0.01, 1.0, 30.5, 5e3)
    ]
    quantiles = spark.createDataFrame(cases, "u double, mean double").select(
        poisson_quantile(col("u"), col("mean"))
    )
    assert [row[0] for row in quantiles.collect()] == [
        exact_quantile(*case) for case in cases
    ]


def test_mix_matches_target_weights_regardless_of_partitioning(spark):
    source_expr = "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 8 THEN 'books' WHEN id % 10 = 8 THEN 'spam' END AS source"
    text_expr = "repeat('x', if(id % 10 < 6, 10, 40)) AS text"
    docs = spark.range(20_000, numPartitions=2).selectExpr(
        "id AS doc_id", text_expr, source_expr
    )
    weighting = fixed_weights({"web": 1, "books": 5, None: 4})
    mixed_df = mix_sources(docs, weighting, epochs=2)
    rows = collect_records(mixed_df)
    char_counts = Counter()
    for row in rows:
        char_counts[row["source"]] += len(row["text"])
    assert char_counts == pytest.approx(
        {"web": 88_000, "books": 440_000, None: 352_000}, rel=0.04
    )
    assert (
        abs(np.corrcoef([row["doc_id"] for row in rows], range(len(rows)))[0, 1]) < 0.03
    )
    assert Counter(row["doc_id"] for row in rows) == {
        row["doc_id"]: row["copies"] for row in rows
    }
    repartitioned_rows = collect_records(
        mix_sources(docs.repartition(5), weighting, epochs=2)
    )
    assert sorted(row["shuffle_key"] for row in repartitioned_rows) == sorted(
        {row["shuffle_key"] for row in rows}
    )
    assert not uses_python_udf(mixed_df)


def test_query_copy_counts_match_reference(spark, tiny_dir):
    docs = collect_records(
        load(spark, tiny_dir, "documents").withColumn(
            "hash", xxhash64(lit(0), "doc_id", "text")
        )
    )
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(doc["text"])
    rates = {
        source: sizes.total()
        / sum(map(math.sqrt, sizes.values()))
        / math.sqrt(sizes[source])
        for source in sizes
    }
    expected = Counter(
        {
            doc["doc_id"]: exact_quantile(doc["hash"] / 2**64 % 1, rates[doc["source"]])
            for doc in docs
        }
    )
    assert (
        Counter(
            row["doc_id"] for row in collect_records(mixed_documents(spark, tiny_dir))
        )
        == expected
    )


def test_tempered_sampling_rates(spark):
    docs = documents(spark, [(1, "x" * 1_000_000, "large"), (2, "x" * 10_000, "small")])
    rates = {
        row.source: row.rate
        for row in compute_sampling_rates(docs, tempered_weights(0.5)).collect()
    }
    assert rates == pytest.approx({"large": 1.01 * 10 / 11, "small": 101 / 11})


def test_mix_handles_edge_case_rows(spark):
    rows = collect_records(
        mix_sources(
            with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)),
            tempered_weights(1),
            epochs=40,
        )
    )
    assert {(row["doc_id"], row["text"], row["source"]) for row in rows} == set(
        EDGE_CASE_ROWS
    )
    assert set(Counter(row["copy"] for row in rows if row["doc_id"] == 3).values()) == {
        2
    }
    assert_conflicting_columns_preserved(rows)


def test_mix_is_empty_without_documents_or_weights(spark):
    assert mix_sources(documents(spark, []), tempered_weights(0.5)).collect() == []
    assert (
        mix_sources(documents(spark, EDGE_CASE_ROWS), fixed_weights({})).collect() == []
    )


def test_allocation_matrix_matches_marginals_for_counts_above_one_billion():
    sizes = np.array([0, 3, 5, 1, 7, 4]) * 10**10
    capacities = np.array([8, 0, 6, 6]) * 10**10
    matrix = np.array(
        [
            sample_allocation_row(partition, sizes, capacities, seed=1)
            for partition in range(len(sizes))
        ]
    )
    assert (matrix >= 0).all()
    assert matrix.sum(axis=1).tolist() == sizes.tolist()
    assert matrix.sum(axis=0).tolist() == capacities.tolist()


def test_draws_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    category_sizes = (3, 2, 4)
    observed = Counter(
        tuple(draw_hypergeometric(np.array(category_sizes), 4, rng).tolist())
        for _ in range(6000)
    )
    for sample, count in observed.items():
        probability = math.prod(map(math.comb, category_sizes, sample)) / math.comb(
            9, 4
        )
        assert count / 6000 == pytest.approx(probability, abs=0.02)


def test_sharding_is_balanced_shuffled_and_deterministic(spark):
    docs = spark.range(5003, numPartitions=2).toDF("doc_id")

    def collect_assignments(df, seed):
        return sorted(
            collect_records(assign_shards(df, 7, seed)), key=lambda row: row["doc_id"]
        )

    rows = collect_assignments(docs, 0)
    assert_exact_shards(rows, 7)
    for name in ("shard", "slot"):
        assert (
            abs(np.corrcoef([row[name] for row in rows], range(len(rows)))[0, 1]) < 0.05
        )
    assert rows == collect_assignments(docs.repartition(5), 0)
    same_shard_rate = np.mean(
        [
            left["shard"] == right["shard"]
            for left, right in zip(rows, collect_assignments(docs, 1))
        ]
    )
    assert same_shard_rate == pytest.approx(1 / 7, abs=0.02)


@pytest.mark.parametrize("copies, shards", [(0, 40), (300, 4)])
def test_edge_case_and_heavily_duplicated_rows_get_unique_slots(spark, copies, shards):
    input_rows = [*EDGE_CASE_ROWS, (4, "long " * 300_000, "a")] + [
        (5, "same", "a")
    ] * copies
    docs = with_conflicting_columns(documents(spark, input_rows)).selectExpr(
        "*", "map(1, 2) AS tags", "'old' AS shard"
    )
    rows = collect_records(assign_shards(docs, shards))
    assert_exact_shards(rows, shards)
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in rows
    ) == Counter(input_rows)
    assert_conflicting_columns_preserved(rows)


def test_duplicates_are_spread_across_shards_regardless_of_partitioning(spark):
    input_rows = (
        [(key, "alone", "a") for key in range(1000)]
        + [(5, "crowd", "a")] * 300
        + [(6, "few", "a")] * 30
    )
    first, second = (
        sorted(assign_shards(documents(spark, input_rows, n_partitions), 4).collect())
        for n_partitions in (2, 7)
    )
    assert first == second
    assert all(
        len({row.shard for row in first if row.text == text}) == 4
        for text in ("crowd", "few")
    )


def test_sharding_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []


def test_shard_manifest_records_size_and_checksum_of_every_document(spark, tiny_dir):
    rows = collect_records(shard_manifest(spark, tiny_dir))
    assert_exact_shards(rows, 40)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in run_sql("FROM documents", tiny_dir).to_pylist()
    }
    expected = {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == expected
