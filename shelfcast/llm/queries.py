"""Predefined queries that apply each corpus operator, with production settings, to a full table in a data directory."""

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, get, length, lit, size

from shelfcast.llm.chat import turns_to_events, render_conversations
from shelfcast.llm.decontamination import find_benchmark_items
from shelfcast.llm.divergence import audit_sources
from shelfcast.llm.exact_duplicates import mark_exact_duplicates
from shelfcast.llm.frames import text_or_empty
from shelfcast.llm.fuzzy_lines import remove_repeated_lines
from shelfcast.llm.html_text import extract_text
from shelfcast.llm.merkle import build_manifest
from shelfcast.llm.mixing import mix_sources, tempered_weights
from shelfcast.llm.near_duplicates import mark_near_duplicates
from shelfcast.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from shelfcast.llm.pseudonyms import pseudonymise
from shelfcast.llm.sharding import assign_shards
from shelfcast.llm.tables import load
from shelfcast.llm.tokens import Encoder
from shelfcast.llm.toxicity import fit_toxicity, score_toxicity

SECRET_CONFIG_KEY = "spark.shelfcast.pseudonyms.secret"
# This secret is public, so anyone can reverse its pseudonyms. It exists only so the query can run on sample data.
SAMPLE_SECRET = "sample data only"
SOURCE_WEIGHTS = tempered_weights(0.5)
NUM_SHARDS = 40
RECORD_HEADER_BYTES = 16
NUM_FOLDS = 5
TOKENIZER_FILE = "word_bpe_49k.json"


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document, using the secret in the session config under `SECRET_CONFIG_KEY`."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, SAMPLE_SECRET)
    if secret == SAMPLE_SECRET:
        warnings.warn(
            f"{SECRET_CONFIG_KEY} is not set, so anyone can restore these pseudonyms.",
            stacklevel=2,
        )
    pseudonymised_df = pseudonymise(load(spark, data_dir, "documents"), secret)
    return pseudonymised_df.select(
        "doc_id", "text", size("pii_kinds").alias("n_replaced"), "pii_kinds"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as training text, with the spans written by the assistant."""
    return render_conversations(turns_to_events(load(spark, data_dir, "conversations")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled mixture the size of the corpus, weighting each source by the square root of its size."""
    return mix_sources(load(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, balanced by row count, with its size and checksum after the shuffle."""
    text_bytes = text_or_empty().cast("binary")
    return assign_shards(
        load(spark, data_dir, "documents").select("doc_id", "text"), NUM_SHARDS
    ).select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, linking pairs with 4-word shingle Jaccard similarity >= 0.8."""
    marked_df = mark_near_duplicates(
        load(spark, data_dir, "documents"), shingle_words=4
    )
    return marked_df.select("doc_id", "n_shingles", "component_id", "kept")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the document retained from that group."""
    marked_df = mark_exact_duplicates(load(spark, data_dir, "documents"))
    return marked_df.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page."""
    return extract_text(load(spark, data_dir, "pages")).select("page_id", "url", "text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% ``held_out`` fold."""
    is_held_out = (
        crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    ).eqNullSafe(0)
    docs = load(spark, data_dir, "documents")
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, load(spark, data_dir, "labels").filter(~is_held_out))
    )
    predicted = col("is_toxic").cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        predicted,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count, best match and full list of ``matches``."""
    matches_df = find_benchmark_items(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    best_match_columns = [
        get("matches", 0)[name].alias(name)
        for name in ("item_id", "similarity", "first_word")
    ]
    return matches_df.select(
        "doc_id",
        "contaminated",
        size("matches").alias("n_items"),
        *best_match_columns,
        "matches",
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return remove_repeated_lines(load(spark, data_dir, "documents")).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hash with a Merkle proof linking it to its language's subroot and the corpus root."""
    return build_manifest(load(spark, data_dir, "documents")).entries()


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum in place of its token ids."""
    pieces = _load_document_pieces(spark, data_dir, tokenizer_dir)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the token ids of all documents into sequences, using the same layout as `packing_layout`."""
    return assemble_sequences(
        pack_pieces(_load_document_pieces(spark, data_dir, tokenizer_dir))
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from other sources in its language and its 50 most overrepresented terms."""
    return audit_sources(load(spark, data_dir, "documents"))


def _load_document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None
) -> DataFrame:
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_into_pieces(
        load(spark, data_dir, "documents"), Encoder(path, by_word=True)
    )
