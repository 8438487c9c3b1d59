"""Shingle index that finds the most similar passage to each indexed item in every text of a batch.

Each occurrence of an item's shingle adds its weight to a contiguous range of passages. A prefix sum over the range
endpoints gives every passage's weighted overlap with the item. The search is exhaustive, but its cost scales with
the number of shared shingles rather than with passages times items.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc

from shelfcast.llm.words import TokenizedTexts, offsets, concat_ranges, shingle_hashes

# Items are processed in groups with about this many shingle hits, so that common phrases don't exhaust memory.
MAX_HITS_PER_GROUP = 1 << 17
# A prefilter on the low hash bits rejects most of a text's shingles without a binary search.
NUM_HASH_SLOTS = 1 << 20


class ShingleIndex:
    """Index over the texts in ``words`` selected by ``item_ids``.

    ``item_ids`` must be ascending, and each selected text must have at least ``size`` words. The index stores one
    entry per distinct (item, shingle) pair, along with the shingle's frequency in that item.
    """

    def __init__(
        self, words: TokenizedTexts, item_ids: np.ndarray, size: int, threshold: float
    ):
        self.size, self.threshold = size, threshold
        hashes, bounds = shingle_hashes(words, size)
        weights = _shingle_weights(words, bounds, size)
        self.item_lengths = np.diff(bounds)
        self.item_weights = np.diff(offsets(weights)[bounds])
        positions = concat_ranges(bounds[item_ids], self.item_lengths[item_ids])
        self.hashes, shingle_ids = np.unique(hashes[positions], return_inverse=True)
        shingle_items = np.repeat(item_ids, self.item_lengths[item_ids])
        _, entries, self.repeats = np.unique(
            shingle_items * len(hashes) + shingle_ids,
            return_index=True,
            return_counts=True,
        )
        self.items = shingle_items[entries]
        self.shingles = shingle_ids[entries]
        self.weights = weights[positions[entries]]
        self.first_entries = np.searchsorted(self.items, item_ids)
        self.filled = np.zeros(NUM_HASH_SLOTS, bool)
        self.filled[self.hashes & (NUM_HASH_SLOTS - 1)] = True

    def candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield (text, item, start word) for the best passage per text and item, if it meets the threshold.

        Ties go to the earliest passage.
        """
        hashes, bounds = shingle_hashes(words, self.size)
        weight_prefix = offsets(_shingle_weights(words, bounds, self.size))
        for item, start, overlap in self._overlaps(hashes, bounds):
            text = np.searchsorted(bounds, start, side="right") - 1
            end = np.minimum(start + self.item_lengths[item], bounds[text + 1])
            similarity = overlap / (
                weight_prefix[end]
                - weight_prefix[start]
                + self.item_weights[item]
                - overlap
            )
            ranked = np.argsort(-similarity, kind="stable")[
                : np.count_nonzero(similarity >= self.threshold)
            ]
            best = ranked[
                np.unique((item * len(bounds) + text)[ranked], return_index=True)[1]
            ]
            yield from zip(
                text[best].tolist(),
                item[best].tolist(),
                (start - bounds[text])[best].tolist(),
            )

    def _overlaps(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (item, start, overlap) arrays for passages containing at least ``threshold`` of an item's weight."""
        stride = len(hashes) + 1
        for entry, first_start, last_start in self._runs(hashes, bounds):
            item_offset = self.items[entry] * stride
            weight = self.weights[entry]
            endpoints = np.concatenate(
                [item_offset + first_start, item_offset + last_start + 1]
            )
            order = np.argsort(endpoints)
            endpoints = endpoints[order]
            overlap = np.cumsum(np.concatenate([weight, -weight])[order])
            matches = np.flatnonzero(
                (overlap > 0)
                & (overlap / self.item_weights[endpoints // stride] >= self.threshold)
            )
            counts = endpoints[matches + 1] - endpoints[matches]
            yield *np.divmod(
                concat_ranges(endpoints[matches], counts), stride
            ), np.repeat(overlap[matches], counts)

    def _runs(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (entry, first start, last start) arrays giving the range of passages that each hit contributes to."""
        positions, shingle_bounds = self._occurrences(hashes)
        text_starts = bounds[np.searchsorted(bounds, positions, side="right") - 1]
        first_hits = shingle_bounds[self.shingles]
        counts = np.diff(shingle_bounds)[self.shingles]
        _, group_starts = np.unique(
            offsets(counts)[self.first_entries] // MAX_HITS_PER_GROUP, return_index=True
        )
        for low, high in pairwise([*self.first_entries[group_starts], len(counts)]):
            entry = np.repeat(np.arange(low, high), counts[low:high])
            hit = concat_ranges(first_hits[low:high], counts[low:high])
            first_start = np.maximum(
                positions[hit] - self.item_lengths[self.items[entry]] + 1,
                text_starts[hit],
            )
            # Skip passages that already contain the shingle as many times as the item does.
            earlier_hit = hit - self.repeats[entry]
            min_start = np.where(
                earlier_hit >= first_hits[entry],
                positions.take(earlier_hit, mode="clip") + 1,
                0,
            )
            yield entry, np.maximum(first_start, min_start), positions[hit]

    def _occurrences(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of indexed shingles, sorted by shingle and position, and each shingle's offset."""
        positions = np.flatnonzero(self.filled[hashes & (NUM_HASH_SLOTS - 1)])
        shingle_ids = np.searchsorted(self.hashes, hashes[positions])
        is_indexed = self.hashes.take(shingle_ids, mode="clip") == hashes[positions]
        positions = positions[is_indexed]
        shingle_ids = shingle_ids[is_indexed]
        return positions[np.argsort(shingle_ids, kind="stable")], offsets(
            np.bincount(shingle_ids, minlength=len(self.hashes))
        )


def _shingle_weights(
    words: TokenizedTexts, bounds: np.ndarray, size: int
) -> np.ndarray:
    """Return the character length of each shingle from `shingle_hashes`, counting one space between words."""
    char_offsets = offsets(pc.utf8_length(words.vocabulary).to_numpy()[words.codes] + 1)
    counts = np.diff(bounds)
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = np.minimum(starts + size, np.repeat(words.bounds[1:], counts))
    return char_offsets[ends] - char_offsets[starts] - 1
