"""A fastText-style toxicity classifier (Joulin et al., "Bag of tricks for efficient text classification", 2017).

Each text is represented as a bag of words and character n-grams. Their embeddings are averaged and fed to a linear
softmax layer, and both are trained jointly. Unseen misspellings still share n-grams with the original word.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from shelfcast.llm.frames import stage, text_or_empty
from shelfcast.llm.words import (
    iter_text_chunks,
    mix64,
    offsets,
    split_normalised_words,
    concat_ranges,
)

BUCKETS = 1 << 21
SHORTEST_GRAM, LONGEST_GRAM = 3, 6
DIMENSIONS = 8
# Pad every bag with zero vectors (about 25 words' worth) so that one n-gram cannot dominate a very short text.
PADDING = 500

# Feature selection: a subword gets an embedding only if its toxic-to-clean frequency ratio and its significance, in
# standard deviations, exceed these thresholds. The rest stay zero, as that many parameters would overfit any sample.
MIN_RATIO, MIN_DEVIATIONS = 6, 4
STEPS, LEARNING_RATE, PENALTY = 150, 0.3, 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """Model weights. Row ``i`` of ``embeddings`` is for the subwords that hash to ``buckets[i]``. Class 1 is toxic."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, without truncating it."""
        embedding_lookup = _build_embedding_lookup(self.buckets)
        return np.concatenate(
            [
                self.probabilities(_build_subword_bags(chunk).within(embedding_lookup))[
                    :, 1
                ]
                for chunk in iter_text_chunks(texts)
            ]
        )

    def probabilities(self, bags: "_Bags") -> np.ndarray:
        # The output layer is linear, so applying it before averaging gives the same result at much lower cost.
        logits = (
            np.stack(
                [bags.mean(column) for column in (self.embeddings @ self.output).T],
                axis=1,
            )
            + self.bias
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 5000,
    bytes_per_class: int = 24 << 20,
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Training uses a deterministic sample, selected by id hash, of at most ``rows_per_class`` untruncated texts and
    ``bytes_per_class`` bytes per class. The sample is reweighted to the true class proportions.

    Null labels and ids are ignored. Conflicting labels resolve to toxic, and duplicate ids to the lexicographically
    greatest text. If either class has no examples, the score is constant, and below 0.5 unless all examples are toxic.
    """
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .dropna()
        .filter("toxic IN (0, 1)")
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels = stage(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id"), "toxicity-labels"
    )
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    texts, sample_labels = _sample_training_data(
        docs, doc_labels, rows_per_class, bytes_per_class
    )
    # Collecting and sorting allocates several times the sample's size, which Arrow would retain during training.
    pa.default_memory_pool().release_unused()
    sample_counts = np.bincount(sample_labels, minlength=2)
    class_weights = np.array(
        [class_counts.get(label, 0) / max(sample_counts[label], 1) for label in (0, 1)]
    )
    return train(texts, sample_labels, class_weights[sample_labels])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and an ``is_toxic`` flag for scores at or above ``threshold``.

    The score depends only on the full text. Null and empty texts score the same as a text with no known subwords.
    """

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return docs.withColumn("toxicity", toxicity("text")).withColumn(
        "is_toxic", col("toxicity") >= threshold
    )


def train(texts: pa.Array, labels: np.ndarray, weights: np.ndarray) -> ToxicityModel:
    """Jointly train the embeddings, output layer and bias with full-batch Adam on weighted cross-entropy."""
    chunks = list(iter_text_chunks(texts))
    split_points = np.cumsum([len(chunk) for chunk in chunks])[:-1]
    buckets = _select_significant_buckets(chunks, np.split(labels, split_points))
    log_prior = np.log(np.bincount(labels, weights, 2) + [1.5, 0.5])
    output = np.random.default_rng(0).normal(size=(DIMENSIONS, 2))
    model = ToxicityModel(
        buckets, np.zeros((len(buckets), DIMENSIONS)), output, log_prior
    )
    if not len(buckets):
        return model

    embedding_lookup = _build_embedding_lookup(buckets)
    targets = np.split(np.eye(2)[labels], split_points)
    weights = np.split(weights / weights.mean(), split_points)
    batches = list(
        zip(
            (_build_subword_bags(chunk).within(embedding_lookup) for chunk in chunks),
            targets,
            weights,
        )
    )
    parameters = model.embeddings, model.output, model.bias
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, STEPS + 1):
        for param, gradient, m, v in zip(
            parameters,
            _compute_gradients(model, batches),
            first_moments,
            second_moments,
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= (
                LEARNING_RATE
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
            )
    return model


def _compute_gradients(
    model: ToxicityModel, batches: list
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    subword_grad, bias_grad = np.zeros((len(model.buckets), 2)), np.zeros(2)
    for bags, targets, weights in batches:
        errors = (model.probabilities(bags) - targets) * weights[:, None]
        subword_grad += np.stack(
            [
                bags.totals(column / bags.sizes, len(subword_grad))
                for column in errors.T
            ],
            axis=1,
        )
        bias_grad += errors.sum(axis=0)
    embedding_grad = subword_grad @ model.output.T + PENALTY * model.embeddings
    return (
        embedding_grad,
        model.embeddings.T @ subword_grad + PENALTY * model.output,
        bias_grad,
    )


@dataclass(frozen=True)
class _Bags:
    """Sparse bags of subwords for a batch of texts, stored as text-to-word and word-to-subword mappings."""

    sizes: np.ndarray
    n_words: int
    token_texts: np.ndarray
    token_words: np.ndarray
    subword_words: np.ndarray
    subwords: np.ndarray

    def mean(self, subword_values: np.ndarray) -> np.ndarray:
        """Return the mean subword value of each text."""
        word_sums = np.bincount(
            self.subword_words, subword_values[self.subwords], self.n_words
        )
        return (
            np.bincount(self.token_texts, word_sums[self.token_words], len(self.sizes))
            / self.sizes
        )

    def totals(self, text_values: np.ndarray, n_subwords: int) -> np.ndarray:
        """Sum ``text_values`` over all occurrences of each subword."""
        word_sums = np.bincount(
            self.token_words, text_values[self.token_texts], self.n_words
        )
        return np.bincount(self.subwords, word_sums[self.subword_words], n_subwords)

    def text_counts(self, n_subwords: int) -> np.ndarray:
        """Return each subword's document frequency: the number of texts that contain it."""
        text_ids, word_ids = np.divmod(
            np.unique(self.token_texts * self.n_words + self.token_words),
            max(self.n_words, 1),
        )
        lengths = np.bincount(self.subword_words, minlength=self.n_words)
        subword_ids = self.subwords[np.argsort(self.subword_words)][
            concat_ranges(offsets(lengths)[word_ids], lengths[word_ids])
        ]
        return np.bincount(
            np.unique(np.repeat(text_ids * BUCKETS, lengths[word_ids]) + subword_ids)
            % BUCKETS,
            minlength=n_subwords,
        )

    def within(self, embedding_lookup: np.ndarray) -> "_Bags":
        """Keep subwords that have an embedding, reindexed by embedding row. ``sizes`` still counts the dropped ones."""
        embedding_rows = embedding_lookup[self.subwords]
        has_embedding = embedding_rows >= 0
        token_mask = (
            np.bincount(self.subword_words[has_embedding], minlength=self.n_words)[
                self.token_words
            ]
            > 0
        )
        token_fields = {
            "token_texts": self.token_texts[token_mask],
            "token_words": self.token_words[token_mask],
        }
        return replace(
            self,
            **token_fields,
            subword_words=self.subword_words[has_embedding],
            subwords=embedding_rows[has_embedding],
        )


def _build_subword_bags(texts: pa.Array) -> _Bags:
    words = split_normalised_words(texts)
    delimited_words = [
        f"<{word}>" for word in words.vocabulary.to_numpy(zero_copy_only=False)
    ]
    chars = np.frombuffer(
        "".join(delimited_words).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    word_ids = np.arange(len(delimited_words), dtype=np.int32)
    char_words = np.repeat(
        word_ids, np.fromiter(map(len, delimited_words), np.int64, len(delimited_words))
    )
    parent_words = [word_ids]
    hashes = [words.vocabulary_hashes()]
    ngram_hashes = mix64(chars)
    for length in range(2, LONGEST_GRAM + 1):
        ngram_hashes = mix64(ngram_hashes[:-1] + chars[length - 1 :])
        if length >= SHORTEST_GRAM:
            within_word = char_words[: len(ngram_hashes)] == char_words[length - 1 :]
            parent_words.append(char_words[length - 1 :][within_word])
            hashes.append(ngram_hashes[within_word])
    subword_words = np.concatenate(parent_words)
    subwords = (np.concatenate(hashes) & (BUCKETS - 1)).view(np.int64)
    token_texts = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    sizes = (
        np.bincount(token_texts, np.bincount(subword_words)[words.codes], len(texts))
        + PADDING
    )
    return _Bags(
        sizes, len(delimited_words), token_texts, words.codes, subword_words, subwords
    )


def _build_embedding_lookup(buckets: np.ndarray) -> np.ndarray:
    lookup = np.full(BUCKETS, -1, np.int32)
    lookup[buckets] = np.arange(len(buckets))
    return lookup


def _select_significant_buckets(
    text_chunks: list[pa.Array], label_chunks: list[np.ndarray]
) -> np.ndarray:
    """Select the buckets that are significantly more frequent in toxic texts, using a likelihood-ratio test.

    The test counts every occurrence, so a subword must also appear in at least two toxic texts. This excludes terms
    that are only frequent within a single text.
    """
    counts = np.zeros((2, BUCKETS))
    for chunk, labels in zip(text_chunks, label_chunks):
        bags = _build_subword_bags(chunk)
        for label in np.unique(labels):
            counts[label] += bags.totals(labels == label, BUCKETS)
    class_ratios = counts.sum(axis=1, keepdims=True) / max(counts.sum(), 1)
    buckets = np.flatnonzero(
        counts[1] * class_ratios[0] > MIN_RATIO * counts[0] * class_ratios[1]
    )
    observed = counts[:, buckets]
    g_statistic = 2 * (
        observed
        * np.log(np.maximum(observed, 1e-9) / (observed.sum(axis=0) * class_ratios))
    ).sum(axis=0)
    buckets = buckets[g_statistic > MIN_DEVIATIONS**2]

    embedding_lookup = _build_embedding_lookup(buckets)
    toxic_doc_freq = np.zeros(len(buckets), np.int64)
    for chunk, labels in zip(text_chunks, label_chunks):
        if labels.any():
            toxic_doc_freq += (
                _build_subword_bags(chunk.filter(labels == 1))
                .within(embedding_lookup)
                .text_counts(len(buckets))
            )
    return buckets[toxic_doc_freq > 1]


def _sample_training_data(
    docs: DataFrame, doc_labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Sample texts and labels within the per-class row and byte limits, ordered by class and id hash."""
    hashed_labels = doc_labels.withColumn("draw", xxhash64("doc_id"))
    clean, toxic = (
        hashed_labels.filter(col("toxic") == label).orderBy("draw").limit(max_rows)
        for label in (0, 1)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(clean.union(toxic)), "doc_id"
    )
    examples = stage(
        sampled_docs.groupBy("toxic", "draw").agg(F.max(text_or_empty()).alias("text")),
        "toxicity-sample",
    )
    examples = examples.filter(octet_length("text") <= max_bytes)

    total_bytes, hash_cutoffs = [0, 0], [None, None]
    for label, id_hash, num_bytes in sorted(
        examples.select("toxic", "draw", octet_length("text")).collect()
    ):
        total_bytes[label] += num_bytes
        if total_bytes[label] <= max_bytes:
            hash_cutoffs[label] = id_hash
    sample = examples.filter(
        col("draw") <= lit(hash_cutoffs).cast("array<long>")[col("toxic")]
    ).toArrow()
    sample = sample.sort_by([("toxic", "ascending"), ("draw", "ascending")])
    return sample["text"].combine_chunks(), sample["toxic"].to_numpy()
