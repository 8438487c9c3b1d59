"""Test packing against a sequential reference and check that token ids round-trip exactly. All texts are synthetic."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import packing, tokens
from shelfcast.llm.packing import (
    CAPACITY,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    pad_sequences,
    plan_packing_patterns,
)
from shelfcast.llm.queries import TOKENIZER_FILE, packing_layout, training_sequences
from shelfcast.llm.tokens import Encoder
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    collect_records,
    with_conflicting_columns,
)
from tests.support import run_sql

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0\u2003\u0301'.1Σİé梨😀\0",
    "'s",
    "'ll",
    "Word",
    "Éß",
    "J\u030c",
    "?!",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "<|"]


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(tokenizer_path(), by_word=True)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def reference_fill_levels(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted sequence fill levels from pairing large pieces, then placing the rest by best-fit decreasing."""
    large = sorted(length for length in lengths if 3 * length > capacity)
    fills = []
    while large:
        fills.append(large.pop())
        if candidates := [length for length in large if fills[-1] + length <= capacity]:
            large.remove(candidates[-1])
            fills[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fit = max((fill for fill in fills if fill + length <= capacity), default=0)
        if best_fit:
            fills.remove(best_fit)
        fills.append(best_fit + length)
    return sorted(fills)


def validate_and_get_fill_levels(pieces: list[dict]) -> list[int]:
    """Assert that sequence ids and offsets are contiguous, then return the sorted sequence fill levels."""
    fills = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == fills[piece["sequence_id"]]
        fills[piece["sequence_id"]] += piece["length"]
    assert sorted(fills) == list(range(len(fills)))
    return sorted(fills.values())


@settings(deadline=None, max_examples=400)
@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n), max_size=80))
    )
)
def test_packing_plan_matches_sequential_reference(case):
    capacity, lengths = case
    patterns = plan_packing_patterns(Counter(lengths), capacity)
    assert sorted(
        p.used for p in patterns for _ in range(p.sequences)
    ) == reference_fill_levels(lengths, capacity)
    packed_lengths = [
        length
        for p in patterns
        for length, count in p.contents
        for _ in range(count * p.sequences)
    ]
    assert sorted(packed_lengths) == sorted(lengths)


def test_packing_plan_for_trillions_of_pieces_is_compact_and_near_optimal():
    histogram = {length: 10**12 // (length + 50) for length in range(1, CAPACITY + 1)}
    patterns = plan_packing_patterns(histogram, CAPACITY)
    assert sum(len(pattern.contents) for pattern in patterns) < 16 * CAPACITY
    min_sequences = (
        sum(length * count for length, count in histogram.items()) / CAPACITY
    )
    assert sum(pattern.sequences for pattern in patterns) < 1.0001 * min_sequences


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=12
        ).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [[*ids[offsets[i] : offsets[i + 1]], 0] for i in range(len(texts))] == list(
        map(plain_ids, texts)
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch, plain_ids):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 1000)
    encoder = Encoder(tokenizer_path(), by_word=True)
    for text in (generate_text(seed, 50) for seed in range(4)):
        assert [*encoder.encode(pa.array([text]))[0], 0] == plain_ids(text) and len(
            encoder.cache
        ) < 60


def test_whitespace_preserving_tokenizer_only_supports_full_text_encoding():
    path = tokenizer_path("byte_bpe_50k.json")
    text = "two  words\n"
    with pytest.raises(ValueError, match="white space"):
        Encoder(path, by_word=True)
    assert (
        Encoder(path).encode(pa.array(["", text]))[0].tolist()
        == Tokenizer.from_file(path).encode(text).ids
    )


def test_edge_case_documents_round_trip_through_packing(spark, encoder, plain_ids):
    rows = [(key, generate_text(key, key % 23)) for key in range(120)] + [
        (200, None),
        (None, "no id"),
        (201, "a " * 63),
    ]
    rows += [(202, "a " * 64), (203, generate_text(1, 20_000)), (204, "x" * 5000)] + [
        (7, "one of many copies")
    ] * 100
    pieces = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, rows)).selectExpr("*", "1 AS ids"),
        encoder,
        64,
    )
    packed = pack_pieces(
        with_conflicting_columns(pieces).selectExpr("*", "1 AS _number", "1 AS _span"),
        64,
    )
    packed_rows = collect_records(packed)
    assert_conflicting_columns_preserved(packed_rows)
    assert validate_and_get_fill_levels(packed_rows) == reference_fill_levels(
        [piece["length"] for piece in packed_rows], 64
    )

    actual = Counter()
    for sequence in collect_records(assemble_sequences(packed)):
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        actual.update(
            (seg["doc_id"], seg["piece"], *ids[seg["offset"] :][: seg["length"]])
            for seg in sequence["segments"]
        )
    encoded_docs = [(key, plain_ids(text)) for key, text in rows]
    assert actual == Counter(
        (key, i // 64, *ids[i : i + 64])
        for key, ids in encoded_docs
        for i in range(0, len(ids), 64)
    )


def test_segment_and_position_ids_distinguish_pieces_and_padding(
    spark, encoder, plain_ids, monkeypatch
):
    monkeypatch.setattr(packing, "PADDED_TOKENS", 50)
    rows = [(key, generate_text(key, key)) for key in range(12)] + [
        (20, None),
        (None, ""),
        (21, generate_text(1, 500)),
    ] * 2
    sequences = assemble_sequences(
        pack_pieces(tokenize_into_pieces(documents(spark, rows), encoder, 16), 16)
    )
    actual = Counter()
    for row in collect_records(
        pad_sequences(with_conflicting_columns(sequences), 20, pad_id=-1)
    ):
        pieces = defaultdict(list)
        for token, segment in zip(row["input_ids"], row["segment_ids"], strict=True):
            pieces[segment].append(token)
        padding = [0] * (
            20 - sum(len(ids) for segment, ids in pieces.items() if segment)
        )
        assert pieces.pop(0) == [-1] * len(padding)
        assert (
            row["position_ids"]
            == [pos for ids in pieces.values() for pos in range(len(ids))] + padding
        )
        assert (
            row["segment_ids"]
            == [
                segment_id
                for segment_id, ids in enumerate(pieces.values(), 1)
                for _ in ids
            ]
            + padding
        )
        actual.update(map(tuple, pieces.values()))
    encoded_docs = [plain_ids(text) for _, text in rows]
    assert actual == Counter(
        tuple(ids[i : i + 16]) for ids in encoded_docs for i in range(0, len(ids), 16)
    )
    assert pad_sequences(sequences.limit(0)).collect() == []
    with pytest.raises(Exception, match="has 16 tokens, but only 15 fit"):
        pad_sequences(sequences, 15).collect()


def test_handles_empty_input_and_rejects_oversized_piece(spark, encoder):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_into_pieces(documents(spark, []), encoder))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="1 pieces have no length from 1 to 4"):
        pack_pieces(
            tokenize_into_pieces(documents(spark, [(1, "a b c d e")]), encoder), 4
        )


def test_queries_match_reference_for_full_table(spark, sample_dir, plain_ids):
    pieces = collect_records(packing_layout(spark, sample_dir))
    expected = []
    for row in run_sql("SELECT doc_id, text FROM documents", sample_dir).to_pylist():
        ids = np.array(plain_ids(row["text"]), "<u4")
        for piece_idx, piece_ids in enumerate(
            np.split(ids, range(CAPACITY, len(ids), CAPACITY))
        ):
            expected.append(
                (
                    row["doc_id"],
                    piece_idx,
                    piece_idx * CAPACITY,
                    len(piece_ids),
                    zlib.crc32(piece_ids),
                )
            )
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == sorted(expected)
    fills = reference_fill_levels([piece["length"] for piece in pieces], CAPACITY)
    assert validate_and_get_fill_levels(pieces) == fills
    assert (
        sorted(
            len(row["ids"]) // 4
            for row in collect_records(training_sequences(spark, sample_dir))
        )
        == fills
    )
