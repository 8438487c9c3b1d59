"""SimHash fingerprints of sliding windows, and an index that finds all fingerprints within a Hamming radius."""

from collections.abc import Iterator

import numpy as np

from shelfcast.llm.words import offsets, concat_ranges

BLOCKS, BLOCK_VALUES = 4, 1 << 16
# Each per-bit count must fit in one byte.
MAX_WINDOW = 255


def cumulative_bit_counts(hashes: np.ndarray) -> np.ndarray:
    """Return cumulative counts for each of the 64 hash bits, packed eight counters per uint64.

    Counters overflow into their neighbours, but this cancels when subtracting rows at most `MAX_WINDOW` apart.
    """
    bit_counts = np.zeros((len(hashes) + 1, 8), np.uint64)
    np.cumsum(
        np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8),
        axis=0,
        out=bit_counts[1:],
    )
    return bit_counts


def window_fingerprints(bit_counts: np.ndarray, window_size: int) -> np.ndarray:
    """Return the SimHash (bitwise majority) of every sliding window of ``window_size`` hashes."""
    return np.packbits(
        (bit_counts[window_size:] - bit_counts[:-window_size]).view(np.uint8)
        > window_size // 2
    ).view(np.uint64)


def fingerprint(hashes: np.ndarray) -> np.uint64:
    return window_fingerprints(cumulative_bit_counts(hashes), len(hashes))[0]


class HammingIndex:
    """Multi-index hashing of 64-bit fingerprints (Norouzi, Punjani and Fleet, 2012).

    Two fingerprints within ``radius`` differ in at most ``radius // 4`` bits of one of their four blocks. Each entry
    is indexed under all such variants of each block, so four lookups find every entry within the radius.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        self.tables = []
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(BLOCK_VALUES)) <= radius // BLOCKS
        )
        for block in _split_into_blocks(fingerprints):
            variants = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(variants, minlength=BLOCK_VALUES)
            entries = np.argsort(variants.astype(np.uint16), kind="stable") // len(
                flip_masks
            )
            self.tables.append(
                (counts > 0, offsets(counts).astype(np.int32), entries.astype(np.int32))
            )

    def search(self, queries: np.ndarray) -> set[tuple[int, int, int]]:
        """Return (query index, entry index, Hamming distance) for all pairs within the radius."""
        matches = set()
        for block, (is_occupied, bounds, entries) in zip(
            _split_into_blocks(queries), self.tables
        ):
            hits = np.flatnonzero(is_occupied[block])
            starts = bounds[block[hits]]
            counts = bounds[block[hits] + 1] - starts
            query_idx = np.repeat(hits, counts)
            entry_idx = entries[concat_ranges(starts, counts)]
            distance = np.bitwise_count(
                queries[query_idx] ^ self.fingerprints[entry_idx]
            )
            in_radius = np.flatnonzero(distance <= self.radius)
            matches.update(
                zip(
                    query_idx[in_radius].tolist(),
                    entry_idx[in_radius].tolist(),
                    distance[in_radius].tolist(),
                )
            )
        return matches


def _split_into_blocks(fingerprints: np.ndarray) -> Iterator[np.ndarray]:
    return (
        block.astype(np.intp)
        for block in fingerprints.view(np.uint16).reshape(-1, BLOCKS).T
    )
