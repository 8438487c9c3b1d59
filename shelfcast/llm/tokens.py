"""Batch encoding of texts to token ids, for use inside Spark tasks."""

from collections.abc import Callable
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfcast.llm.words import offsets, split_words

# Ids use the same format as token files: little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

CACHE_BYTES = 192 << 20
# Python memory overhead per cache entry, excluding the word's characters and ids.
_ENTRY_BYTES = 130
_WORDS_PER_CALL = 2048
# Most words are Latin letters with optional trailing punctuation. Unicode normalisation leaves them unchanged.
_PLAIN_WORD = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<signs>[[:punct:]]*)$"
_PROBE = " One  TWO,\tthree?!\r\nfour's \n\n5 "


class Encoder:
    """Encode texts with a tokenizer loaded from a ``tokenizers`` file, without adding special tokens.

    Re-encoding repeated words dominates tokenization cost. Set ``by_word`` if the tokenizer lower-cases, discards
    whitespace and splits punctuation from words. A text's ids are then the concatenated ids of its words, each of
    which is encoded once and stored in a cache of about `CACHE_BYTES`. Both modes produce the same ids.
    """

    def __init__(self, path: str, by_word: bool = False):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.by_word = by_word
        self.cache, self.cached_bytes = {}, 0
        if self.encode(pa.array([_PROBE]))[0].tobytes() != self._ids(_PROBE):
            raise ValueError(
                f"{path} heeds case, white space or the signs after a word, so it cannot encode by word."
            )

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "tokenizer"
        }

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def broadcast(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Broadcast the encoder and return a getter for the worker-local instance, whose cache is reused by tasks."""
        # A plain broadcast would pickle the class by reference, and executors may not have this package installed.
        broadcast_var = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(self)}
        )

        def get_worker_encoder() -> Encoder:
            if "encoder" not in broadcast_var.value:
                broadcast_var.value["encoder"] = cloudpickle.loads(
                    broadcast_var.value["pickled"]
                )
            return broadcast_var.value["encoder"]

        return get_worker_encoder

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets into them. ``texts`` must not contain nulls."""
        if self.by_word:
            words = split_words(texts)
            id_bytes = self._vocabulary_ids(words.vocabulary).take(words.codes)
            bounds = words.bounds
        else:
            id_bytes = pa.array(map(self._ids, texts.to_pylist()), pa.large_binary())
            bounds = np.arange(len(texts) + 1)
        id_offsets = offsets(pc.binary_length(id_bytes).to_numpy()) // ID_TYPE.itemsize
        return (
            np.frombuffer(id_bytes.buffers()[2] or b"", ID_TYPE, id_offsets[-1]),
            id_offsets[bounds],
        )

    def _ids(self, text: str) -> bytes:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        ).tobytes()

    def _word_ids(self, words: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoded.ids, ID_TYPE).tobytes()
        byte_offsets = (
            np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
            * ID_TYPE.itemsize
        )
        return [ids[start:end] for start, end in pairwise(byte_offsets.tolist())]

    def _vocabulary_ids(self, words: pa.Array) -> pa.Array:
        """Encode distinct words. `_PLAIN_WORD` matches are looked up as lower-cased letters plus punctuation."""
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
        parts = pa.concat_arrays(
            [pc.coalesce(pc.ascii_lower(letters), words), punctuation.fill_null("")]
        ).dictionary_encode()
        ids = self._look_up(parts.dictionary).take(parts.indices)
        return pc.binary_join_element_wise(
            ids[: len(words)], ids[len(words) :], pa.scalar(b"", ids.type)
        )

    def _look_up(self, vocabulary: pa.Array) -> pa.Array:
        if self.cached_bytes > CACHE_BYTES:
            self.cache, self.cached_bytes = {}, 0
        words = vocabulary.to_numpy(zero_copy_only=False).tolist()
        ids_per_word = list(map(self.cache.get, words))
        for cache_misses in batched(
            [idx for idx, ids in enumerate(ids_per_word) if ids is None],
            _WORDS_PER_CALL,
        ):
            for idx, ids in zip(
                cache_misses, self._word_ids([words[idx] for idx in cache_misses])
            ):
                ids_per_word[idx] = self.cache[words[idx]] = ids
                self.cached_bytes += _ENTRY_BYTES + len(words[idx]) + len(ids)
        return pa.array(ids_per_word, pa.large_binary())
