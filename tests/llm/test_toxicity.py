"""Test the toxicity classifier's accuracy on held-out data. The insults and misspellings are synthetic."""

import random
import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from shelfcast.llm import toxicity
from shelfcast.llm.queries import toxicity_scores
from shelfcast.llm.toxicity import fit_toxicity, score_toxicity
from shelfcast.llm.words import mix64
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    collect_records,
    with_conflicting_columns,
)
from tests.support import run_sql

INSULTS = ["blockhead", "nincompoop", "scoundrel"]
MISSPELLED_INSULTS = ["BLOCKHEADZ", "nincompooop", "sc0undrel"]
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed: int, insults: list[str]) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        (
            seed,
            generate_text(seed, 80) if seed % 5 else generate_toxic_text(seed, INSULTS),
        )
        for seed in range(300)
    ]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(303)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
    ]
    docs = documents(spark, [*texts, texts[0], (301, None), (302, ""), (None, "no id")])
    return docs, spark.createDataFrame(labels, LABEL_SCHEMA).coalesce(1)


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples)


def test_generalises_to_unseen_texts_and_misspellings(model):
    unseen_seeds = range(1000, 1100)
    assert (
        model.scores(pa.array([generate_text(seed, 80) for seed in unseen_seeds])).max()
        < 0.5
    )
    assert (
        model.scores(
            pa.array([generate_toxic_text(seed, INSULTS) for seed in unseen_seeds])
        ).min()
        > 0.5
    )
    assert (
        model.scores(
            pa.array(
                [generate_toxic_text(seed, MISSPELLED_INSULTS) for seed in unseen_seeds]
            )
        )
        > 0.5
    ).mean() > 0.9


def test_scores_match_softmax_of_mean_embedding(model):
    def hash_to_buckets(word: str) -> list[int]:
        padded_word = f"<{word}>"
        hashes = [xxhash.xxh3_64_intdigest(word.encode())]
        for ngram in (
            padded_word[start : start + size]
            for size in range(3, 7)
            for start in range(len(padded_word) - size + 1)
        ):
            hashes.append(
                int(
                    reduce(
                        lambda acc, char: mix64(acc + ord(char)),
                        ngram,
                        np.zeros(1, np.uint64),
                    )[0]
                )
            )
        return [value % toxicity.BUCKETS for value in hashes]

    texts = [
        generate_toxic_text(1, MISSPELLED_INSULTS),
        "scoundrel né",
        generate_text(2, 9),
    ]
    embedding_by_bucket = dict(zip(model.buckets, model.embeddings))
    zero_vector = np.zeros(toxicity.DIMENSIONS)
    for text, score in zip(texts, model.scores(pa.array(texts))):
        embeddings = [
            embedding_by_bucket.get(bucket, zero_vector)
            for word in text.lower().split()
            for bucket in hash_to_buckets(word)
        ]
        exp_logits = np.exp(
            sum(embeddings) / (len(embeddings) + toxicity.PADDING) @ model.output
            + model.bias
        )
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum())


def test_word_repeated_in_single_training_document_does_not_affect_score():
    texts = pa.array(
        [generate_text(seed, 80) for seed in range(20)]
        + ["rhubarb " * 50_000 + generate_text(20, 400)]
    )
    model = toxicity.train(texts, np.array([0] * 20 + [1]), np.ones(21))
    assert model.scores(pa.array(["rhubarb " * 100])) == model.scores(pa.array([""]))


def test_scores_edge_case_rows_without_truncation(spark, model):
    text_with_toxic_suffix = generate_text(0, 200_000) + " scoundrel" * 20_000
    docs = with_conflicting_columns(
        documents(
            spark,
            [(1, None), (2, ""), (2, ""), (None, "?!"), (3, text_with_toxic_suffix)],
        )
    )
    rows = collect_records(score_toxicity(docs, model))
    assert [row["doc_id"] for row in rows if row["is_toxic"]] == [3]
    assert len(rows) == 5
    assert all(0 <= row["toxicity"] <= 1 for row in rows)
    assert_conflicting_columns_preserved(rows)
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(
    examples, monkeypatch
):
    monkeypatch.setattr(toxicity, "train", lambda *sample: sample)
    docs, labels = examples
    texts, classes, weights = fit_toxicity(
        docs, labels, rows_per_class=20, bytes_per_class=5000
    )
    sizes = np.array([len(text.encode()) for text in texts.to_pylist()])
    assert all(4000 < size <= 5000 for size in np.bincount(classes, sizes))
    assert np.bincount(classes, weights) == pytest.approx([242, 60])
    assert (
        fit_toxicity(
            docs.repartition(5), labels, rows_per_class=20, bytes_per_class=5000
        )[0]
        == texts
    )


def test_flags_no_documents_when_labels_are_empty(spark, examples):
    docs, labels = examples
    assert (
        score_toxicity(docs, fit_toxicity(docs, labels.limit(0)))
        .filter("is_toxic")
        .isEmpty()
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in run_sql("FROM labels", sample_dir).to_pylist()
    }
    rows = collect_records(toxicity_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in rows)
    held_out_results = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert np.mean([predicted for label, predicted in held_out_results if label]) > 0.8
    assert (
        np.mean([predicted for label, predicted in held_out_results if not label])
        < 0.03
    )
