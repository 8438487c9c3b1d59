"""Bin-pack tokenised documents into training sequences, splitting only documents that exceed the sequence capacity.

A sequence holds at most two pieces longer than a third of its capacity, so those pieces are paired by greedy matching.
The smaller pieces are then placed using best-fit decreasing.

Pieces of equal length are interchangeable, so both steps run on the length histogram, whose size is bounded by the
capacity, and process all sequences with the same pattern at once. The result matches a single pass over the whole
corpus, with no space wasted at partition boundaries. Spark assigns row numbers within each length, and a piece's row
number determines its sequence and offset.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from shelfcast.llm.frames import unique_column_names, stage
from shelfcast.llm.numbering import add_group_row_numbers
from shelfcast.llm.tokens import ID_TYPE, Encoder
from shelfcast.llm.words import iter_text_chunks, offsets, concat_ranges

CAPACITY = 2048
# Approximate bytes of text per encoding chunk. Larger chunks have more words in common between texts.
ENCODED_BYTES = 8 << 20
# Approximate number of tokens per padding batch.
PADDED_TOKENS = 1 << 19

_PIECES = {
    "doc_id": "long",
    "piece": "int",
    "start": "long",
    "length": "long",
    "ids": "binary",
}
_TRAINING_ARRAYS = ("input_ids", "position_ids", "segment_ids")
# Slot table schema. Pieces of ``length`` with row numbers in [``first``, ``end``) are assigned, ``each`` per sequence,
# to consecutive sequences starting at ``sequence``, and are stored contiguously from ``offset``.
_BERTHS = pa.schema(
    dict.fromkeys(("length", "first", "end", "each", "sequence", "offset"), pa.int64())
)


class PackingPattern(NamedTuple):
    """A layout shared by ``sequences`` sequences. ``contents`` holds (piece length, pieces per sequence) pairs."""

    sequences: int
    contents: tuple[tuple[int, int], ...]

    @property
    def used(self) -> int:
        return sum(length * per_sequence for length, per_sequence in self.contents)


def tokenize_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenise each full text, append ``end_id`` and split the result into pieces of ``capacity`` tokens.

    The last piece of a document may be shorter. Each output row has the ``doc_id``, the zero-based ``piece`` index, the
    ``start`` token offset in the document, the ``length`` and the token ``ids`` as bytes of `ID_TYPE`. A null or empty
    text yields only the end id. Rows are processed independently, even if ``doc_id`` is null or duplicated. All other
    columns are dropped, regardless of name.
    """
    if capacity < 1:
        raise ValueError("A sequence must have room for a token.")
    get_encoder = encoder.broadcast(docs.sparkSession)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in iter_text_chunks(batch["text"], ENCODED_BYTES):
                ids, bounds = get_encoder().encode(texts)
                terminated_ids = np.insert(ids, bounds[1:], end_id)
                yield _split_into_pieces(
                    batch["doc_id"][start : start + len(texts)],
                    terminated_ids,
                    np.diff(bounds) + 1,
                    capacity,
                )
                start += len(texts)

    schema = ", ".join(map(" ".join, _PIECES.items()))
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, schema
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both contiguous from 0.

    The packing depends only on ``length``, which must be between 1 and ``capacity``. Pieces of equal length are ordered
    by ``doc_id`` and ``piece``, nulls first. Rows that tie on all three columns get distinct slots in arbitrary order.
    Other columns pass through, and empty input produces empty output.
    """
    pieces = stage(pieces, "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )
    row_number_col, group_size_col, slot_col = unique_column_names(
        pieces, "number", "size", "berth"
    )
    numbered_df = add_group_row_numbers(
        pieces, "length", ["doc_id", "piece"], row_number_col, group_size_col
    )

    # Each length adds at most a few patterns, so this table's size is bounded by the capacity, not the corpus size.
    slots_df = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_packing_patterns(histogram, capacity))
    )
    slot = col(slot_col)
    join_condition = (
        (col("length") == slot["length"])
        & (col(row_number_col) >= slot["first"])
        & (col(row_number_col) < slot["end"])
    )
    joined_df = numbered_df.join(
        broadcast(slots_df.select(struct("*").alias(slot_col))), join_condition
    )
    index_in_range = col(row_number_col) - slot["first"]
    placement_columns = {
        "sequence_id": slot["sequence"]
        + call_function("div", index_in_range, slot["each"]),
        "offset": slot["offset"] + index_in_range % slot["each"] * slot["length"],
    }
    return joined_df.withColumns(placement_columns).drop(
        row_number_col, group_size_col, slot_col
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and the ``segments`` that bound attention."""
    segment_fields = ["offset", "length", "doc_id", "piece"]
    sorted_pieces = sort_array(collect_list(struct(*segment_fields, "ids")))
    return packed_df.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece["ids"])
        ).alias("ids"),
        transform(sorted_pieces, lambda piece: piece.dropFields("ids")).alias(
            "segments"
        ),
    )


def pad_sequences(
    sequences: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Convert each sequence from `assemble_sequences` into three training arrays of exactly ``capacity`` ints.

    ``input_ids`` is padded with ``pad_id``. ``position_ids`` restarts at 0 for each piece, and ``segment_ids`` numbers
    the pieces from 1. Both are 0 in the padding, which distinguishes padding from an end token with the same id. A
    sequence longer than ``capacity`` fails the job. Input columns other than ``sequence_id`` are dropped, and empty
    input produces empty output.
    """
    batch_size = max(1, PADDED_TOKENS // capacity)

    def pad_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                yield _pad_batch(batch.slice(start, batch_size), capacity, pad_id)

    schema = ", ".join(
        ["sequence_id long", *[f"{name} array<int>" for name in _TRAINING_ARRAYS]]
    )
    return sequences.select(
        "sequence_id", "ids", col("segments.length").alias("lengths")
    ).mapInArrow(pad_batches, schema)


def plan_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Compute the packing patterns for a histogram of piece lengths."""
    free_space_index = _FreeSpaceIndex(capacity)
    for pattern in _pair_large_pieces(
        {length: count for length, count in histogram.items() if 3 * length > capacity},
        capacity,
    ):
        free_space_index.add(pattern)
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        free_space_index.fill(length, histogram[length])
    return free_space_index.patterns()


def _pair_large_pieces(
    large: dict[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Greedily pair the longest remaining piece with the longest one that fits, which yields a maximum matching."""
    lengths = sorted(large)
    while lengths:
        longest = lengths[-1]
        num_candidates = bisect_right(
            lengths, capacity - longest, hi=len(lengths) - (large[longest] == 1)
        )
        contents = Counter(
            [longest, lengths[num_candidates - 1]] if num_candidates else [longest]
        )
        num_sequences = min(
            large[length] // per_sequence for length, per_sequence in contents.items()
        )
        for length, per_sequence in contents.items():
            large[length] -= num_sequences * per_sequence
            if not large[length]:
                lengths.pop(bisect_left(lengths, length))
        yield PackingPattern(num_sequences, tuple(contents.items()))


class _FreeSpaceIndex:
    """Packing patterns indexed by the free space remaining in their sequences."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sizes = []
        self.by_size = defaultdict(list)

    def add(self, pattern: PackingPattern) -> None:
        if pattern.sequences:
            free_space = self.capacity - pattern.used
            insort(self.sizes, free_space)
            self.by_size[free_space].append(pattern)

    def fill(self, length: int, count: int) -> None:
        """Place ``count`` pieces of ``length`` using best fit.

        A sequence that receives a piece remains the best fit until it has no room for another.
        """
        while count:
            num_sequences, contents = best_fit = self._take(length) or PackingPattern(
                count, ()
            )
            per_sequence = min((self.capacity - best_fit.used) // length, count)
            num_filled = min(num_sequences, count // per_sequence)
            self.add(PackingPattern(num_filled, (*contents, (length, per_sequence))))
            if contents:
                self.add(PackingPattern(num_sequences - num_filled, contents))
            count -= num_filled * per_sequence

    def patterns(self) -> list[PackingPattern]:
        return [
            pattern
            for free_space in sorted(self.by_size)
            for pattern in self.by_size[free_space]
        ]

    def _take(self, length: int) -> PackingPattern | None:
        index = bisect_left(self.sizes, length)
        return (
            self.by_size[self.sizes.pop(index)].pop()
            if index < len(self.sizes)
            else None
        )


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for num_sequences, contents in patterns:
        offset = 0
        for length, per_sequence in contents:
            rows.append(
                (
                    length,
                    assigned_counts[length],
                    assigned_counts[length] + num_sequences * per_sequence,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += num_sequences * per_sequence
            offset += length * per_sequence
        sequence_id += num_sequences
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(_BERTHS)).T), _BERTHS)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split documents into pieces, given their concatenated token ``ids`` and per-document token counts ``sizes``."""
    piece_counts = -(-sizes // capacity)
    doc_indices = np.repeat(np.arange(len(sizes)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(sizes[doc_indices] - piece_indices * capacity, capacity)
    buffers = [
        None,
        pa.py_buffer(offsets(lengths) * ID_TYPE.itemsize),
        pa.py_buffer(ids),
    ]
    token_bytes = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        piece_indices * capacity,
        lengths,
        token_bytes,
    ]
    return pa.record_batch(columns, list(_PIECES))


def _pad_batch(sequences: pa.RecordBatch, capacity: int, pad_id: int) -> pa.RecordBatch:
    input_ids, position_ids, segment_ids = arrays = np.zeros(
        (len(_TRAINING_ARRAYS), len(sequences), capacity), np.int32
    )
    input_ids[:] = pad_id
    for row, sequence in enumerate(sequences.to_pylist()):
        ids = np.frombuffer(sequence["ids"], ID_TYPE)
        lengths = np.array(sequence["lengths"])
        if len(ids) > capacity:
            raise ValueError(
                f"Sequence {sequence['sequence_id']} has {len(ids)} tokens, but only {capacity} fit."
            )
        input_ids[row, : len(ids)] = ids
        position_ids[row, : len(ids)] = concat_ranges(np.zeros_like(lengths), lengths)
        segment_ids[row, : len(ids)] = np.repeat(
            np.arange(1, len(lengths) + 1), lengths
        )
    list_offsets = np.arange(len(sequences) + 1, dtype=np.int32) * capacity
    list_arrays = [
        pa.ListArray.from_arrays(list_offsets, values.ravel()) for values in arrays
    ]
    return pa.record_batch(
        [sequences["sequence_id"], *list_arrays], ["sequence_id", *_TRAINING_ARRAYS]
    )
