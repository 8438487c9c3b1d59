"""Words and word shingles of many texts at once, as arrays, for use inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20

# Either a character of a script that is written without spaces, or a sign outside ASCII.
_UNSPACED_SCRIPT_OR_SYMBOL = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7f\pL\pN\pM]"
)
_ASCII_SYMBOLS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
# The shifts and multipliers of the SplitMix64 finaliser.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of text ``i`` are ``vocabulary[codes[bounds[i] : bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash for each distinct word."""
        distinct = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )

    def of_text(self, text: int, part: slice = slice(None)) -> list[str]:
        """The words of one text, or a part of them."""
        codes = self.codes[self.bounds[text] : self.bounds[text + 1]][part]
        return self.vocabulary.take(codes).to_pylist()


def iter_text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Runs of whole texts of about ``size`` bytes, so that arrays made from them stay small. Null becomes empty."""
    texts = texts.fill_null("")
    numbers = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // size
    for start, end in pairwise([0, *np.flatnonzero(np.diff(numbers)) + 1, len(texts)]):
        yield texts[start:end]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Words as they stand between ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    words = pieces.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(filled).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets(filled)[pieces.offsets.to_numpy()],
    )


def split_normalised_words(texts: pa.Array) -> TokenizedTexts:
    """Lower-cased runs of letters and digits. In scripts without spaces, each character is a word."""
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNSPACED_SCRIPT_OR_SYMBOL, r" \1 "
    )
    validity, starts, data = spaced.buffers()
    blanked = pa.py_buffer(bytes(data or b"").translate(_ASCII_SYMBOLS_TO_SPACES))
    return split_words(
        pa.Array.from_buffers(spaced.type, len(spaced), [validity, starts, blanked])
    )


def shingle_hashes(words: TokenizedTexts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of ``size`` words, and where each text's runs begin and end among them.

    A text with fewer words has its whole sequence as its one shingle, and a text without words has none.
    """
    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    # Zeros after each text fill up the shingle of a short one.
    starts = offsets(lengths + size)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = words.vocabulary_hashes()[words.codes]
    firsts = concat_ranges(starts[:-1], counts)
    hashes = np.zeros(len(firsts), np.uint64)
    for step in range(size):
        hashes = mix64(hashes + padded[step:][firsts])
    return hashes, offsets(counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that each bit of the result depends on all of theirs."""
    for shift, multiplier in _MIX_STEPS:
        values = (values ^ (values >> shift)) * np.uint64(multiplier)
    return values ^ (values >> 31)


def offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each start, that many consecutive integers from it, all in one array."""
    bounds = offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])
