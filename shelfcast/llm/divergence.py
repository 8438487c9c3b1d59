"""Audit the divergence between the term distributions of each language's sources.

Arrow kernels pre-aggregate each task's texts into partial counts, so no text is shuffled. Spark merges the counts and
computes the probabilities. The vocabulary is then partitioned into shards and the sources into blocks. Each task
handles one tile: it computes one shard's contribution to the distances between two blocks, on a matrix of bounded size.
All arithmetic uses integers and is exact.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    when,
    xxhash64,
)

from shelfcast.llm.frames import stage
from shelfcast.llm.words import iter_text_chunks

# Fixed-point scale: probabilities are stored as integer multiples of 1 / SCALE.
SCALE = 1_000_000_000
# Matches runs of non-letter ASCII characters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
# A task merges and flushes its buffered partial counts once they exceed this size.
PARTIAL_BYTES = 64 << 20

_GROUP = ["lang", "source"]
_TERM = ["lang", "term"]
_GROUP_TERM = [*_GROUP, "term"]
_TILE = ["lang", "shard", "low_block", "high_block"]


def audit_sources(docs: DataFrame, **settings: int) -> DataFrame:
    """Compute the divergence between document sources. See `audit_counts` for the output and settings.

    A null text, language or source is treated as an empty string. Every row is counted in full, including duplicates.
    Other columns are ignored regardless of their names, and empty input produces no rows.
    """
    return audit_counts(term_counts(docs), **settings)


def audit_counts(
    counts: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    shard_terms: int = 1024,
    block_sources: int = 256,
) -> DataFrame:
    """Compute each source's distance to the other sources of its language, and its most distinctive terms.

    Text is tokenized on `SEPARATORS`, with A to Z lower-cased. A language's vocabulary is the V terms that occur in at
    least ``min_documents`` of its documents. For each source, and for the language overall, a term has the probability
    1 + floor(`SCALE` * (count + ``smoothing``) / (N + ``smoothing`` * V)), where N is the total count of vocabulary
    terms in that source or language.

    Output rows are grouped by ``lang`` and ``source``. Where ``part`` is 'pair', ``item`` is another source and
    ``value`` is the L1 distance between their probabilities. Where it is 'term', ``item`` is one of the ``top_terms``
    most overrepresented terms that occur in the source, and ``value`` is its excess over the language's probability.
    ``rank`` starts at 1 and orders by descending value, with ties broken by the item's byte order.

    A source without terms is still compared, with a distance of 0 if the vocabulary is empty. ``counts`` is the output
    of `term_counts` or `combine_counts`. Persist it to rerun the audit with other settings without rereading the text.
    """
    if min(min_documents, smoothing, shard_terms, block_sources) < 1:
        raise ValueError(
            "The least number of documents, the smoothing and the sizes of a tile must be positive."
        )
    total = F.sum("count").alias("count")
    counts = stage(counts, "term-counts")
    terms = (
        counts.filter(col("term") != "")
        .groupBy(*_TERM)
        .agg(total, F.sum("documents").alias("documents"))
    )
    terms = terms.filter(col("documents") >= min_documents).select(
        *_TERM, col("count").alias("lang_count")
    )
    vocabulary = stage(terms, "vocabulary")
    vocab_counts = stage(
        counts.drop("documents").join(vocabulary, _TERM), "kept-counts"
    )
    sources = stage(
        _compute_source_totals(counts, vocab_counts, vocabulary), "source-totals"
    )

    def smoothed_prob(count: Column, total_col: str) -> Column:
        scaled = (count + smoothing).cast("decimal(20)") * SCALE
        return 1 + call_function(
            "div", scaled, greatest(col(total_col) + smoothing * col("terms"), lit(1))
        )

    term_probs = vocab_counts.join(sources, _GROUP).withColumn(
        "p", smoothed_prob(col("count"), "occurrences")
    )
    excess = col("p") - smoothed_prob(col("lang_count"), "lang_occurrences")
    distinctive = term_probs.select(
        *_GROUP, col("term").alias("item"), excess.alias("value")
    ).filter("value > 0")
    unseen_probs = sources.withColumn("p", smoothed_prob(lit(0), "occurrences"))
    pairs = _compute_pairwise_distances(
        term_probs, unseen_probs, shard_terms, block_sources
    )
    # Spark also applies the rank limit before the shuffle, so no task receives a source's entire vocabulary.
    return _rank_items(pairs, "pair").union(
        _rank_items(distinctive, "term").filter(col("rank") <= top_terms)
    )


def term_counts(docs: DataFrame) -> DataFrame:
    """Return the frequency (``count``) and document frequency (``documents``) per ``lang``, ``source`` and ``term``.

    Texts that are empty, or that begin or end with a separator, produce the empty term, so every source has a row.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = []
        for batch in batches:
            offset = 0
            for texts in iter_text_chunks(batch["text"]):
                partials.append(
                    _count_terms_per_document(batch.slice(offset, len(texts)))
                )
                offset += len(texts)
                if sum(partial.nbytes for partial in partials) > PARTIAL_BYTES:
                    yield from _merge_partial_counts(partials)
                    partials = []
        if partials:
            yield from _merge_partial_counts(partials)

    df = docs.select(
        *[
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in (*_GROUP, "text")
        ]
    )
    partials = df.mapInArrow(
        count_partition,
        "lang string, source string, term string, count long, documents long",
    )
    # Arrow has already pre-aggregated each task's rows, so repartition first to avoid a redundant map-side combine.
    grouped = partials.repartition(*_GROUP_TERM).groupBy(*_GROUP_TERM)
    return grouped.agg(*[F.sum(name).alias(name) for name in ("count", "documents")])


def combine_counts(
    added: Sequence[DataFrame], removed: Sequence[DataFrame] = ()
) -> DataFrame:
    """Compute the `term_counts` of a corpus incrementally from the counts of ``added`` and ``removed`` batches.

    A corpus that grows or is filtered can then be re-audited by counting only the added or removed documents. Terms
    and sources with no remaining documents are dropped. A negative count fails the job, because it means that
    something was removed that had never been added.
    """
    if not added:
        raise ValueError("At least one batch must have been added.")
    metrics = ("count", "documents")

    def apply_sign(batch: DataFrame, sign: int) -> DataFrame:
        return batch.select(
            *_GROUP_TERM, *[(sign * col(name)).alias(name) for name in metrics]
        )

    deltas = [apply_sign(batch, 1) for batch in added] + [
        apply_sign(batch, -1) for batch in removed
    ]
    totals = (
        reduce(DataFrame.union, deltas)
        .groupBy(*_GROUP_TERM)
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )
    error = raise_error(
        concat(lit("More was removed than added in the source "), "source")
    )
    return totals.filter(
        when(least(*metrics) < 0, error).otherwise(col("documents") > 0)
    )


def _count_terms_per_document(docs: pa.RecordBatch) -> pa.Table:
    token_lists = pc.split_pattern_regex(pc.ascii_lower(docs["text"]), SEPARATORS)
    terms = token_lists.flatten().dictionary_encode()
    tokens = pa.table(
        {"document": pc.list_parent_indices(token_lists), "code": terms.indices}
    )
    counts = tokens.group_by(tokens.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    group_cols = {name: docs[name].take(counts["document"]) for name in _GROUP}
    return pa.table(
        group_cols
        | {"term": terms.dictionary.take(counts["code"]), "count": counts["count_all"]}
    )


def _merge_partial_counts(partials: list[pa.Table]) -> list[pa.RecordBatch]:
    """Aggregate per-document term counts into per-source counts."""
    grouped = pa.concat_tables(partials).group_by(_GROUP_TERM, use_threads=False)
    merged = grouped.aggregate([("count", "sum"), ([], "count_all")])
    return merged.rename_columns(
        {"count_sum": "count", "count_all": "documents"}
    ).to_batches()


def _compute_source_totals(
    counts: DataFrame, kept: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return each source's ``occurrences`` of vocabulary terms, with the totals for its language.

    The language totals are ``terms`` (the vocabulary size), ``sources`` and ``lang_occurrences``.
    """
    source_totals = kept.groupBy(*_GROUP).agg(F.sum("count").alias("occurrences"))
    sources = stage(
        counts.select(*_GROUP).distinct().join(source_totals, _GROUP, "left"), "sources"
    )
    sizes = vocabulary.groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("lang_count").alias("lang_occurrences")
    )
    lang_totals = (
        sources.groupBy("lang")
        .agg(F.count("*").alias("sources"))
        .join(sizes, "lang", "left")
    )
    return sources.join(lang_totals, "lang").fillna(0)


def _compute_pairwise_distances(
    seen: DataFrame, unseen: DataFrame, shard_terms: int, block_sources: int
) -> DataFrame:
    """Compute the L1 distance between every pair of sources within a language.

    ``seen`` holds the probability ``p`` of each term that occurs in a source. ``unseen`` holds each source's baseline
    probability for a term with a count of zero.
    """
    num_shards = greatest(ceil(col("terms") / shard_terms), lit(1))
    num_blocks = ceil(col("sources") / block_sources)
    entries = seen.withColumn("shard", pmod(xxhash64("term"), num_shards))
    baselines = unseen.withColumn("shard", explode(sequence(lit(0), num_shards - 1)))
    tiled = (
        entries.unionByName(baselines, allowMissingColumns=True)
        .withColumn("block", pmod(xxhash64("source"), num_blocks))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
        .select(*_TILE, "block", "source", "term", "terms", "p")
    )
    partials = tiled.groupBy(*_TILE).applyInArrow(
        _compute_tile_distances, "lang string, source string, item string, value long"
    )
    return partials.groupBy(*_GROUP, "item").agg(F.sum("value").alias("value"))


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    """Compute one shard's contribution to the distances between two blocks of sources, in both directions.

    Shard 0 counts every vocabulary term as unseen in both sources, and each shard corrects that for its own terms.
    """
    sources = tile.filter(pc.is_null(tile["term"]))
    entries = tile.drop_null()
    names = sources["source"].combine_chunks()
    baselines = sources["p"].to_numpy()
    blocks = sources["block"].to_numpy()
    terms = entries["term"].combine_chunks().dictionary_encode()
    matrix = np.repeat(baselines[:, None], len(terms.dictionary), axis=1)
    matrix[
        pc.index_in(entries["source"], names).to_numpy(), terms.indices.to_numpy()
    ] = entries["p"].to_numpy()

    lang, shard, low_block, high_block, vocab_size = (
        tile[name][0].as_py() for name in (*_TILE, "terms")
    )
    pair_mask = np.outer(blocks == low_block, blocks == high_block)
    left, right = np.nonzero(
        np.triu(pair_mask, 1) if low_block == high_block else pair_mask
    )
    distances = np.abs(baselines[left] - baselines[right]) * (
        vocab_size * (shard == 0) - matrix.shape[1]
    )
    for source_idx in np.unique(left):
        source_mask = left == source_idx
        distances[source_mask] += np.abs(
            matrix[right[source_mask]] - matrix[source_idx]
        ).sum(axis=1)
    pair_cols = {
        "source": names.take(np.append(left, right)),
        "item": names.take(np.append(right, left)),
    }
    return pa.table(
        {
            "lang": pa.repeat(lang, 2 * len(distances)),
            **pair_cols,
            "value": np.tile(distances, 2),
        }
    )


def _rank_items(df: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*_GROUP).orderBy(desc("value"), "item"))
    return df.select(
        *_GROUP, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
