"""Detect near-duplicate documents with a multi-index Hamming join on b-bit MinHash signatures.

A signature has 100 16-bit symbols, split into 20 chunks. Two signatures differ at each position with probability
1 - J, where J is the Jaccard similarity. By the pigeonhole principle, signatures that differ in at most 39 symbols have
a chunk with at most one mismatch. Each chunk is indexed once per possible mismatch position, so every such pair shares
a bucket. A pair with similarity 0.8 differs in 20 symbols on average, and in more than 39 with a probability of 4 in a
million; at 0.85 that drops to 1 in a billion.

Signatures within the Hamming distance limit form candidate clusters. Only the texts in those clusters are shuffled,
once, and candidate pairs are then verified against the full shingle sets.
"""

from fractions import Fraction
from functools import partial
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    first,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    struct,
    substr,
    substring,
    unhex,
    when,
    xxhash64,
)

from shelfcast.llm.components import connected_components
from shelfcast.llm.frames import (
    enrich_rows,
    filter_rows_with,
    lane,
    explode_salts,
    stage,
    text_or_empty,
    collect_salt_mask,
)
from shelfcast.llm.tiles import Test, find_spanning_edges
from shelfcast.llm.words import iter_text_chunks, mix64, shingle_hashes, split_words

SYMBOLS, SYMBOL_BYTES, CHUNK_SYMBOLS = 100, 2, 5
MAX_HAMMING_DISTANCE = 2 * (SYMBOLS // CHUNK_SYMBOLS) - 1
MIN_THRESHOLD = 0.8

_HASH_MULTIPLIERS = (
    mix64(np.arange(1, SYMBOLS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    slice_rows: int = 1024,
    slice_bytes: int = 2 << 20,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and a ``kept`` flag to every row.

    Two documents share an edge if the Jaccard similarity of their shingle sets (see `shingle_set`) is at least
    ``threshold``. The component ID is the minimum ``doc_id`` in the connected component, and rows with that ID are
    kept. Text that is null or has no words has no shingles and no edges. The component ID is null only if the component
    has no non-null ID. Texts are never truncated.

    Each task compares at most two slices of roughly ``slice_rows`` texts and ``slice_bytes`` bytes. These settings do
    not affect the result.
    """
    if not MIN_THRESHOLD <= threshold <= 1 or shingle_words < 1:
        raise ValueError(
            f"The signatures serve thresholds from {MIN_THRESHOLD} to 1, and a shingle needs a word."
        )
    digest = unhex(sha2(text_or_empty(), 256))
    hashed_docs = docs.select(
        "doc_id", digest.alias("digest"), text_or_empty().alias("text")
    )
    unique_texts = _deduplicate_texts(hashed_docs, shingle_words)

    node_signatures = unique_texts.filter("n_shingles > 0").select("node", "signature")
    buckets = explode_signature_buckets(node_signatures).withColumn(
        "load", lit(1 / slice_rows)
    )
    candidate_clusters = connected_components(
        find_spanning_edges(buckets, node_signatures, _make_hamming_predicate)
    )

    candidates = _join_texts(unique_texts.join(candidate_clusters, "node"), hashed_docs)
    load = greatest(lit(1 / slice_rows), col("bytes") / slice_bytes)
    members = candidates.select(
        col("component").alias("group"), "node", load.alias("load")
    )
    make_predicate = partial(
        _make_jaccard_predicate, shingle_words, Fraction(str(threshold))
    )
    components = connected_components(
        find_spanning_edges(
            members, candidates.select("node", "signature", "text"), make_predicate
        )
    )

    def build_dedup_columns(text_info: Column) -> dict[str, Column]:
        min_doc_id = when(
            text_info["n_shingles"] > 0,
            coalesce(text_info["smallest"], text_info["first_id"]),
        )
        component_id = coalesce(min_doc_id, "doc_id")
        is_kept = component_id.eqNullSafe(col("doc_id"))
        return {
            "n_shingles": text_info["n_shingles"],
            "component_id": component_id,
            "kept": is_kept,
        }

    text_lookup = unique_texts.join(
        _get_min_doc_ids(components, candidates), "node", "left"
    )
    text_lookup = text_lookup.select(
        "digest", "lanes", "n_shingles", "first_id", "smallest"
    )
    return enrich_rows(
        docs,
        explode_salts(text_lookup),
        {"digest": digest, "lane": lane()},
        build_dedup_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows that `mark_near_duplicates` keeps, with their original columns.

    Rows with the same ID and text are deduplicated by keeping the one that sorts first when the row is cast to string.
    """
    mark_duplicates = partial(
        mark_near_duplicates, shingle_words=shingle_words, threshold=threshold
    )
    kept_docs = filter_rows_with(
        docs, ["doc_id", "text"], lambda df: mark_duplicates(df).filter("kept")
    )
    # Check the IDs alone first, to avoid a second shuffle of the text when they are unique.
    has_duplicate_ids = not docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
    first_row = min_by(struct("*"), struct("*").cast("string")).alias("row")
    return (
        kept_docs.groupBy("doc_id", "text").agg(first_row).select("row.*")
        if has_duplicate_ids
        else kept_docs
    )


def shingle_set(text: str, size: int) -> set[bytes]:
    """Return the distinct word n-grams of length ``size``, or a single shingle of all words if there are fewer.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    words = text.encode().lower().split()
    return set(
        map(
            b" ".join, zip(*(words[offset:] for offset in range(min(size, len(words)))))
        )
    )


def signatures(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute each text's distinct shingle count and its MinHash signature, with 16 bits per hash function.

    The hash functions alternate between the low and high halves of a shingle's hash, and each minimum is mixed before
    truncation. As a result, even a single-shingle signature depends on all 64 bits of the hash.
    """
    hashes, offsets = shingle_hashes(split_words(pc.ascii_lower(texts)), shingle_words)
    has_shingles = np.diff(offsets) > 0
    counts = [
        np.count_nonzero(np.diff(np.sort(hashes[start:end])))
        for start, end in pairwise(offsets.tolist())
    ]
    halves = cycle([hashes.astype(np.uint32), (hashes >> 32).astype(np.uint32)])
    starts = offsets[:-1][has_shingles]
    min_hashes = [
        np.minimum.reduceat(half * multiplier, starts)
        for half, multiplier in zip(halves, _HASH_MULTIPLIERS)
    ]
    symbols = np.zeros((len(texts), SYMBOLS), np.uint16)
    symbols[has_shingles] = mix64(np.stack(min_hashes, axis=1).astype(np.uint64))
    return np.array(counts, np.int64) + has_shingles, symbols


def explode_signature_buckets(node_signatures: DataFrame) -> DataFrame:
    """Emit one bucket key (``group``) per ``node`` and symbol, by hashing the symbol's chunk without that symbol."""
    mismatch_index = col("error")
    chunk_offset = mismatch_index % CHUNK_SYMBOLS
    chunk = substring(
        "signature",
        (mismatch_index - chunk_offset) * SYMBOL_BYTES + 1,
        CHUNK_SYMBOLS * SYMBOL_BYTES,
    )
    prefix = substring(chunk, 1, chunk_offset * SYMBOL_BYTES)
    suffix = substr(chunk, (chunk_offset + 1) * SYMBOL_BYTES + 1)
    variants = node_signatures.withColumn(
        "error", explode(sequence(lit(0), lit(SYMBOLS - 1)))
    )
    return variants.select(
        xxhash64(mismatch_index, prefix, suffix).alias("group"), "node"
    )


def _deduplicate_texts(hashed_docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per distinct text, with a unique ``node`` ID. Exact duplicates are combined before the shuffle."""

    @arrow_udf("n_shingles long, signature binary")
    def compute_sketch(texts: pa.Array) -> pa.Array:
        counts, symbols = map(
            np.concatenate,
            zip(
                *(signatures(chunk, shingle_words) for chunk in iter_text_chunks(texts))
            ),
        )
        packed = pa.array([row.tobytes() for row in symbols], pa.binary())
        return pa.StructArray.from_arrays([counts, packed], ["n_shingles", "signature"])

    sketches = hashed_docs.select(
        "doc_id",
        "digest",
        octet_length("text").alias("bytes"),
        compute_sketch("text").alias("sketch"),
    )
    first_values = [first(name).alias(name) for name in ("bytes", "sketch")]
    unique_texts = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), collect_salt_mask(), *first_values
    )
    node_id = monotonically_increasing_id().alias("node")
    return stage(
        unique_texts.select(
            node_id, "digest", "first_id", "lanes", "bytes", "sketch.*"
        ),
        "signatures",
    )


def _join_texts(nodes: DataFrame, hashed_docs: DataFrame) -> DataFrame:
    """Join each node to its first document's text. Including the ID in the join key avoids skew from duplicates."""
    join_key = struct("digest", col("first_id").alias("doc_id")).alias("source")
    keyed_nodes = nodes.select(
        join_key, "node", "component", "first_id", "bytes", "signature"
    )
    keyed_texts = hashed_docs.select(struct("digest", "doc_id").alias("source"), "text")
    return stage(
        keyed_nodes.join(keyed_texts, "source").drop("source").distinct(), "suspects"
    )


def _get_min_doc_ids(components: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each connected ``node`` with the minimum document ID in its component, as ``smallest``."""
    members = components.join(texts.select("node", "first_id"), "node")
    min_doc_ids = stage(
        members.groupBy("component").agg(F.min("first_id").alias("smallest")),
        "smallest-ids",
    )
    return components.join(min_doc_ids, "component").select("node", "smallest")


def _make_hamming_predicate(members: list) -> Test:
    symbols = np.frombuffer(
        b"".join(member.signature for member in members), np.uint16
    ).reshape(-1, SYMBOLS)
    return (
        lambda index, other_indices: (symbols[other_indices] != symbols[index]).sum(
            axis=1, dtype=np.uint8
        )
        <= MAX_HAMMING_DISTANCE
    )


def _make_jaccard_predicate(
    shingle_words: int, threshold: Fraction, members: list
) -> Test:
    hamming_predicate = _make_hamming_predicate(members)
    shingle_sets = [shingle_set(member.text, shingle_words) for member in members]
    numerator, denominator = threshold.as_integer_ratio()

    def meets_threshold(left: set, right: set) -> bool:
        left_only_count = len(left - right)
        return denominator * (len(left) - left_only_count) >= numerator * (
            len(right) + left_only_count
        )

    def predicate(index: int, other_indices: np.ndarray) -> np.ndarray:
        is_match = hamming_predicate(index, other_indices)
        candidate_positions = is_match.nonzero()[0]
        is_match[candidate_positions] = [
            meets_threshold(shingle_sets[index], shingle_sets[other])
            for other in other_indices[candidate_positions].tolist()
        ]
        return is_match

    return predicate
