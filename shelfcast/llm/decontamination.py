"""Detect verbatim or lightly edited benchmark items inside documents.

Item-sized windows slide over each document one word at a time. An index of the items' shingle hashes selects the
best candidate window per item, which is then verified with exact weighted shingle similarity. Items are sent to the
executors in size-bounded batches. With multiple batches, only their matches are materialized, and these are joined
back to the documents once.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    unhex,
    xxhash64,
)

from shelfcast.llm.frames import enrich_rows, stage
from shelfcast.llm.shingle_index import ShingleIndex
from shelfcast.llm.simhash import (
    MAX_WINDOW,
    HammingIndex,
    fingerprint,
    cumulative_bit_counts,
    window_fingerprints,
)
from shelfcast.llm.words import (
    TokenizedTexts,
    iter_text_chunks,
    split_normalised_words,
    shingle_hashes,
)

# Number of windows fingerprinted at a time, chosen so that their bit counts fit in the CPU cache.
SPAN = 1 << 14
# Minimum size counted per item when sizing batches, to account for the index overhead of short items.
MIN_ITEM_BYTES = 400

MATCHES = "array<struct<similarity: double, item_id: long, first_word: long>>"
_ARROW_MATCH = pa.struct(
    [("similarity", pa.float64()), ("item_id", pa.int64()), ("first_word", pa.int64())]
)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.6,
    radius: int | None = None,
    shingle_words: int = 2,
    batch_bytes: int = 16 << 20,
) -> DataFrame:
    """Add each row's ``matches`` against ``benchmark`` (``item_id``, ``text``) and a ``contaminated`` flag.

    Each match contains the ``similarity`` (see `weighted_similarity`) of an item-length passage, the ``item_id`` and
    the passage's word offset ``first_word``. Matches are sorted best first. Case and punctuation are ignored. Every
    item with a passage that meets ``threshold`` is reported at its most similar passage, with ties going to the
    earliest. A passage can start at any word and may be truncated by the end of the text.

    Setting ``radius`` switches to an approximate search that only checks windows whose 64-bit SimHash is within that
    Hamming distance of an item's. It finds verbatim copies, but recall for edited copies drops near the threshold.

    The full text is searched for every item with at least one word. Null or empty texts and items never match, and
    duplicate items are deduplicated. The documents are scanned once per ``batch_bytes`` of items.
    """
    items_df = (
        benchmark.select(col("item_id").cast("long"), "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    total_bytes = items_df.agg(
        F.sum(greatest(octet_length("text"), lit(MIN_ITEM_BYTES)))
    ).first()[0]
    num_batches = math.ceil((total_bytes or 1) / batch_bytes)

    def match_batch(batch_id: int) -> Column:
        batch = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_batches)) == batch_id
        ).toArrow()
        return _match_benchmark_items(
            _BenchmarkMatcher(batch, threshold, radius, shingle_words)
        )

    result_df = docs.withColumn("matches", match_batch(0))
    digest = unhex(sha2("text", 256)).alias("digest")
    match_dfs = [
        stage(docs.select(digest, explode(match_batch(i)).alias("match")), "matches")
        for i in range(1, num_batches)
    ]
    if match_dfs:
        lookup_df = (
            reduce(DataFrame.union, match_dfs)
            .groupBy("digest")
            .agg(collect_set("match").alias("matches"))
        )

        def merge_matches(lookup_row: Column) -> dict[str, Column]:
            return {
                "matches": concat("matches", coalesce(lookup_row["matches"], array()))
            }

        result_df = enrich_rows(
            result_df,
            stage(lookup_df, "matches-by-text"),
            {"digest": digest},
            merge_matches,
        )
    sorted_matches = sort_array("matches", asc=False)
    return result_df.withColumns(
        {"matches": sorted_matches, "contaminated": F.size("matches") > 0}
    )


def weighted_similarity(
    first: Sequence[str], second: Sequence[str], shingle_words: int
) -> float:
    """Return the weighted Jaccard similarity between the shingle multisets of two word sequences.

    Shingles are weighted by character length so that short, common words contribute little.
    """
    left, right = (
        Counter(
            " ".join(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, 1))
        )
        for words in (first, second)
    )
    intersection, union = (
        sum(len(shingle) * n for shingle, n in bag.items())
        for bag in (left & right, left | right)
    )
    return intersection / union


def window_size(num_shingles: int) -> int:
    """Return the window size used to search for an item with ``num_shingles`` shingles.

    Each distinct size costs a pass over the text, so similar lengths are bucketed to one size (7, 9, 11, 13, 15, 19,
    23 and so on) that covers at least three quarters of the item. Sizes are odd to avoid ties in SimHash bit votes.
    """
    shift = max((num_shingles + 1).bit_length() - 3, 0)
    return min(((num_shingles + 1) >> shift << shift) - 1, MAX_WINDOW)


class _BenchmarkMatcher:
    """Matches texts against one batch of benchmark items, using indexes to generate candidate passages."""

    def __init__(
        self, items: pa.Table, threshold: float, radius: int | None, shingle_words: int
    ):
        self.threshold = threshold
        self.shingle_words = shingle_words
        self.item_words = words = split_normalised_words(items["text"].combine_chunks())
        self.item_ids = items["item_id"].to_pylist()
        lengths = np.diff(words.bounds)
        nonempty = np.flatnonzero(lengths)
        if radius is None:
            # An item shorter than the shingle size is indexed as a single shingle of its own length.
            sizes = np.minimum(lengths[nonempty], shingle_words)
            self.indexes = [
                ShingleIndex(words, nonempty[sizes == size], size, threshold)
                for size in set(sizes.tolist())
            ]
        else:
            self.indexes = [_WindowIndex(words, nonempty, shingle_words, radius)]

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        words = split_normalised_words(texts)
        best_matches = {}
        for text_idx, item_idx, start in (
            candidate for index in self.indexes for candidate in index.candidates(words)
        ):
            best_similarity, _ = best_matches.get((text_idx, item_idx), (-1.0, None))
            if best_similarity < 1:
                item_words = self.item_words.of_text(item_idx)
                passage = words.of_text(text_idx, slice(start, start + len(item_words)))
                if (
                    similarity := weighted_similarity(
                        passage, item_words, self.shingle_words
                    )
                ) > best_similarity:
                    best_matches[text_idx, item_idx] = similarity, start
        matches_by_text = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), (best_similarity, start) in best_matches.items():
            if best_similarity >= self.threshold:
                matches_by_text[text_idx].append(
                    (best_similarity, self.item_ids[item_idx], start)
                )
        return matches_by_text


class _WindowIndex:
    """SimHash index over windows that fully cover each item, with one Hamming index per window size."""

    def __init__(
        self,
        words: TokenizedTexts,
        item_indices: np.ndarray,
        shingle_words: int,
        radius: int,
    ):
        self.shingle_words = shingle_words
        hashes, bounds = shingle_hashes(words, shingle_words)
        self.windows = defaultdict(list)
        fingerprints = defaultdict(list)
        for item_idx in item_indices.tolist():
            shingles = hashes[bounds[item_idx] : bounds[item_idx + 1]]
            size = window_size(len(shingles))
            for start in [*range(0, len(shingles) - size, size), len(shingles) - size]:
                self.windows[size].append((item_idx, start))
                fingerprints[size].append(fingerprint(shingles[start : start + size]))
        self.indexes = {
            size: HammingIndex(np.array(values), radius)
            for size, values in fingerprints.items()
        }

    def candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, word offset) for each candidate passage, by ascending Hamming distance."""
        return (
            hit[1:]
            for hit in sorted(
                set(self._near_windows(*shingle_hashes(words, self.shingle_words)))
            )
        )

    def _near_windows(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (distance, text index, item index, implied item start offset) for each window within the radius."""
        for offset in range(0, len(hashes), SPAN):
            bit_counts = cumulative_bit_counts(
                hashes[offset : offset + SPAN + MAX_WINDOW]
            )
            for size, index in self.indexes.items():
                for probe, entry, distance in index.search(
                    window_fingerprints(bit_counts[: SPAN + size], size)
                ):
                    text_idx = (
                        int(np.searchsorted(bounds, offset + probe, side="right")) - 1
                    )
                    if offset + probe + size <= bounds[text_idx + 1]:
                        item_idx, start = self.windows[size][entry]
                        yield distance, text_idx, item_idx, max(
                            int(offset + probe - bounds[text_idx]) - start, 0
                        )

        # Treat a text shorter than the window size as a single window.
        lengths = np.diff(bounds)
        short_indices = np.flatnonzero(
            (lengths > 0) & (lengths < max(self.indexes, default=0))
        )
        fingerprints = np.array(
            [fingerprint(hashes[bounds[i] : bounds[i + 1]]) for i in short_indices],
            np.uint64,
        )
        for size, index in self.indexes.items():
            for probe, entry, distance in index.search(fingerprints):
                if lengths[short_indices[probe]] < size:
                    yield distance, int(short_indices[probe]), self.windows[size][
                        entry
                    ][0], 0


def _match_benchmark_items(matcher: _BenchmarkMatcher) -> Column:
    @arrow_udf(MATCHES)
    def find_matches(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                matches
                for chunk in iter_text_chunks(texts)
                for matches in matcher.matches(chunk)
            ],
            pa.list_(_ARROW_MATCH),
        )

    return find_matches("text")
