"""Test the source audit against plain Python and SQL references. All test texts are synthetic."""

import re
from collections import Counter, defaultdict

import pytest

from shelfcast.llm import divergence
from shelfcast.llm.divergence import (
    audit_counts,
    audit_sources,
    combine_counts,
    term_counts,
)
from shelfcast.llm.queries import source_divergences
from shelfcast.llm.queries_sql import SOURCE_DIVERGENCES
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, run_sql

SCHEMA = "lang string, source string, text string"


def reference_audit(
    rows: list[tuple], min_documents: int, smoothing: int, top_terms: int
) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = re.findall("[a-z\x80-\U0010ffff]+", text.encode().lower().decode())
        counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))

    def build_unigram_model(term_freqs: Counter, vocab: list[str]) -> dict[str, int]:
        total = sum(term_freqs[term] + smoothing for term in vocab)
        return {
            term: 1 + 10**9 * (term_freqs[term] + smoothing) // total for term in vocab
        }

    findings = []
    for lang, sources in counts.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        q = build_unigram_model(sum(sources.values(), Counter()), vocab)
        models = {
            source: build_unigram_model(term_freqs, vocab)
            for source, term_freqs in sources.items()
        }
        for source, p in models.items():
            pairs = {
                other: sum(abs(p[t] - models[other][t]) for t in vocab)
                for other in models
                if other != source
            }
            terms = {
                term: p[term] - q[term]
                for term in vocab
                if sources[source][term] and p[term] > q[term]
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                findings += [
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sorted(findings)


@pytest.mark.parametrize(
    "smoothing, tiles",
    [(5, {}), (10**12, {"shard_terms": 16, "block_sources": 3})],
    ids=["one tile", "beyond 64 bits"],
)
def test_edge_case_rows_match_reference_regardless_of_tiling(
    spark, monkeypatch, smoothing, tiles
):
    monkeypatch.setattr(divergence, "PARTIAL_BYTES", 1000)
    rows = [
        ("en", f"site{key % 9}", generate_text(key, 40).title()) for key in range(90)
    ]
    rows += [("en", "copies", "ÉÉ_éé1b\x7fa b ～ \U0001f600")] * 40 + [
        ("en", "long", generate_text(1, 300_000))
    ]
    rows += [
        ("en", None, None),
        ("en", "", "12 ..."),
        ("en", "silent", ""),
        (None, "a", "x x"),
        ("", "b", "x"),
    ] * 2
    rows += [
        ("rare", "a", "once"),
        ("rare", "b", "twice twice"),
        *[("alone", "a", "the same")] * 3,
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA).repartition(3)
    ).selectExpr("*", "1 AS term")
    actual = audit_sources(
        docs, min_documents=3, smoothing=smoothing, top_terms=7, **tiles
    ).collect()
    assert sorted(map(tuple, actual)) == reference_audit(rows, 3, smoothing, 7)
    assert ("rare", "a", "pair", "b", 0, 1) in actual


def test_incremental_counts_match_audit_of_remaining_rows(spark):
    def count_terms(rows: list[tuple]):
        return term_counts(spark.createDataFrame(rows, SCHEMA).coalesce(2))

    first = [("en", f"site{key % 3}", generate_text(key, 40)) for key in range(20)] + [
        ("en", "gone", None),
        ("de", "a", "x"),
    ]
    second = first[:4] + [("en", None, generate_text(99, 200)), ("en", "silent", "")]
    net_counts = combine_counts(
        [count_terms(first), count_terms(second), count_terms([])],
        [count_terms(first[15:])],
    )
    actual = audit_counts(net_counts, min_documents=3, top_terms=7).collect()
    assert sorted(map(tuple, actual)) == reference_audit(first[:15] + second, 3, 5, 7)
    with pytest.raises(
        Exception, match="More was removed than added in the source silent"
    ):
        combine_counts([count_terms(first)], [count_terms(second[-1:])]).collect()


def test_empty_input_returns_no_findings(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_query_matches_sql(spark, sample_dir):
    actual = source_divergences(spark, sample_dir)
    assert_same_rows(actual, run_sql(SOURCE_DIVERGENCES, sample_dir))
    assert "WindowGroupLimit" in actual._jdf.queryExecution().executedPlan().toString()
