"""Remove exact and near-duplicate lines across a corpus, using only DataFrame functions.

Each distinct line gets a MinHash signature of its character shingles, and lines that match in a band share an LSH
bucket. Signatures use one permutation hashing (Li, Owen and Zhang, 2012) with optimal densification
(Shrivastava, 2017).

Comparing all pairs in a bucket would be quadratic, so each line is first compared with the leaders of its buckets.
Candidate pairs are then generated only between lines of a bucket that are still in different clusters, and only where
an upper bound on their similarity allows a match. The resulting connected components are the same as if all pairs that
share a bucket had been compared.
"""

import operator
import random
from fractions import Fraction
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_size,
    array_union,
    arrays_overlap,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    encode,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    ltrim,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.llm.components import connected_components, relabel_components
from shelfcast.llm.frames import enrich_rows, let, bit_mask, unique_column_names, stage
from shelfcast.session import SHUFFLE_PARTITIONS_KEY, scoped_settings

BAND_ROWS = 4
# Non-empty bins are tracked in a bitmask, which must fit in one long.
MAX_BANDS = 64 // BAND_ROWS
# Shingles hashed per row. Batching amortizes the cost of looking up the line's running minima.
RUN = 8
BITMAP_WORDS = 16
# Approximate limit on the lines in one task's hash table, at up to about 300 bytes each.
HASHED_LINES = 250_000
_CHAR_BYTES = 4
# Number of low bits of a shingle hash that hold its rank. The higher bits hold its bin.
_RANK_BITS = 48
_BLANKS = " \t\x0b\x0c\r"
_SETTINGS = {
    # Use a shuffled hash join, which avoids a sort, when no partition of the smaller side exceeds this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Arithmetic on shingle offsets and hashes cannot overflow, and overflow checks would slow down the inner loop.
    "spark.sql.ansi.enabled": "false",
}


def remove_repeated_lines(
    docs: DataFrame,
    shingle_chars: int = 8,
    threshold: float = 0.8,
    bands: int = 12,
    slice_lines: int = 1024,
) -> DataFrame:
    """Keep one line per near-duplicate cluster in the documents' ``text``, and add ``n_lines`` and ``n_removed``.

    Two lines match if the Jaccard similarity of their shingle sets is at least ``threshold``. A shingle is
    ``shingle_chars`` code points long, and a shorter line is a single shingle. Each connected component keeps its first
    line in the document with the smallest id, with null ids last. Twelve bands give 99.8% recall for pairs at exactly
    0.8 (99.6% for very short lines). A task compares at most two slices of about ``slice_lines`` lines; this setting
    does not affect the result.

    Text is split on line feeds, and blank lines are always kept. No rows are dropped: a null text stays null and has no
    lines, and a text that loses all its lines becomes empty. Rows with the same id and text count as one document.
    """
    similarity = _LineSimilarity(shingle_chars, Fraction(str(threshold)))
    with scoped_settings(docs.sparkSession, _SETTINGS):
        lines = _deduplicate_lines(docs, shingle_chars, bands)
        members = _get_bucket_members(lines)
        use_hash_join = _fits_hash_join(lines)
        node_buckets = members.groupBy("node").agg(
            sort_array(collect_list("bucket")).alias("buckets")
        )
        candidates = _join_line_texts(
            lines.select("node", "place").join(node_buckets, "node"),
            docs,
            use_hash_join,
        )

        followers = _assign_bucket_leaders(members)
        edges = _verify_candidate_pairs(
            followers.select("node", col("leader").alias("other")),
            candidates,
            similarity,
        )
        singletons = candidates.select("node", "place", col("node").alias("component"))
        clusters = stage(
            relabel_components(singletons, connected_components(edges)), "line-classes"
        )

        pairs = _find_cross_cluster_pairs(
            followers, clusters, candidates, similarity, slice_lines
        )
        cluster_edges = _verify_candidate_pairs(pairs, candidates, similarity).select(
            "component", "other_component"
        )
        clusters = relabel_components(
            clusters, connected_components(cluster_edges.toDF("node", "other"))
        )

    canonical = (
        clusters.groupBy("component").agg(F.min("place").alias("place")).select("place")
    )
    return _filter_document_lines(
        docs, _get_retained_line_numbers(lines, candidates, canonical, use_hash_join)
    )


def compute_lsh_buckets(lines: DataFrame, shingle_chars: int, bands: int) -> DataFrame:
    """Replace ``line`` with its LSH ``buckets``, one per band. The other columns must uniquely identify a line.

    Each shingle is hashed once, which assigns it to one bin, and the signature is the minimum hash of each bin. An
    empty bin takes the value of the first non-empty bin in a random probe order, which is specific to that bin but the
    same for all lines.
    """
    if not 1 <= bands <= MAX_BANDS:
        raise ValueError(f"A signature has from 1 to {MAX_BANDS} bands.")
    keys = lines.drop("line").columns
    bins = [f"min_{bin_idx}" for bin_idx in range(bands * BAND_ROWS)]
    encoded = lines.select(*keys, _encode_fixed_width(col("line")).alias("wide"))
    encoded = encoded.withColumn(
        "last", _last_shingle_offset(col("wide"), shingle_chars)
    )
    batches = encoded.withColumn(
        "start", explode(sequence(lit(1), "last", lit(RUN * _CHAR_BYTES)))
    )

    def binned_hash(step: int) -> Column:
        start = least(col("start") + step * _CHAR_BYTES, col("last"))
        return shiftrightunsigned(
            _shingle_hash(col("wide"), start, shingle_chars), 64 - _RANK_BITS
        ) * len(bins)

    hashes = {f"hash_{step}": binned_hash(step) for step in range(RUN)}
    filled_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({name}, {_RANK_BITS})))" for name in hashes
        )
    )

    def min_hash(bin_idx: int) -> Column:
        # The XOR clears the high bits only for shingles in this bin, so their ranks sort below all other hashes.
        ranks = ", ".join(f"{name} ^ {bin_idx << _RANK_BITS}L" for name in hashes)
        return expr(
            f"min(least({ranks})) FILTER (WHERE filled & shiftleft(1L, {bin_idx}) != 0)"
        )

    minima = [min_hash(bin_idx).alias(name) for bin_idx, name in enumerate(bins)]
    signatures = (
        batches.withColumns(hashes)
        .withColumn("filled", filled_mask)
        .groupBy(*keys)
        .agg(*minima)
    )
    rng = random.Random(0)

    def densify_bin(name: str) -> Column:
        # Spark interprets lambdas, which keeps the long and rarely needed fallback lists out of the generated code.
        first, *rest = rng.sample(bins, len(bins))
        fallback = f"transform(array({first}), lender -> coalesce(lender, {', '.join(rest)}))[0]"
        return expr(f"coalesce({name}, {fallback})").alias(name)

    buckets = array(
        *[
            xxhash64(lit(band), *cols)
            for band, cols in enumerate(batched(bins, BAND_ROWS))
        ]
    )
    return signatures.select(*keys, *map(densify_bin, bins)).select(
        *keys, buckets.alias("buckets")
    )


class _LineSimilarity:
    """An exact Jaccard similarity test for two lines, with a cheap prefilter that has no false negatives."""

    def __init__(self, shingle_chars: int, threshold: Fraction):
        self.shingle_chars = shingle_chars
        self.part, self.whole = (
            lit(value).cast("long") for value in threshold.as_integer_ratio()
        )

    def shingles(self, line: Column) -> Column:
        """Return the line's shingles as 64-bit hashes, including duplicates."""

        def hash_shingles(encoded: Column) -> Column:
            offsets = sequence(
                lit(1),
                _last_shingle_offset(encoded, self.shingle_chars),
                lit(_CHAR_BYTES),
            )
            return transform(
                offsets, lambda start: _shingle_hash(encoded, start, self.shingle_chars)
            )

        return let(_encode_fixed_width(line), hash_shingles)

    def holds(self, left: Column, right: Column) -> Column:
        """Check whether the Jaccard similarity of two shingle arrays meets the threshold.

        The union size gives an upper bound on the intersection size, so most dissimilar pairs skip the intersection.
        """
        union = size(array_union(left, right))
        upper_bound = size(left) - union + size(right)
        intersection = size(array_intersect(left, right))
        return (upper_bound * self.whole >= union * self.part) & (
            intersection * self.whole >= union * self.part
        )

    def sketches(self, lines: DataFrame) -> DataFrame:
        """Build a ``sketch`` per ``node``: its distinct shingle count, then a bitmap where each shingle flips a bit."""
        shingle = col("shingle")
        shingles = lines.select(
            "node", explode(array_distinct(self.shingles(col("line")))).alias("shingle")
        )
        bit_cols = {
            "word": shingle.bitwiseAND(BITMAP_WORDS - 1),
            "bit": bit_mask(shiftrightunsigned(shingle, 58)),
        }
        words = [
            expr(f"bit_xor(bit) FILTER (WHERE word = {word})")
            for word in range(BITMAP_WORDS)
        ]
        sketch = array(count("*"), *map(zeroifnull, words))
        return (
            shingles.withColumns(bit_cols).groupBy("node").agg(sketch.alias("sketch"))
        )

    def is_possible(self, left: Column, right: Column) -> Column:
        """Check whether two sketches could belong to similar lines.

        This never rejects a similar pair, because the Hamming distance between the bitmaps is a lower bound on the
        size of the symmetric difference between the shingle sets.
        """
        bit_diffs = [
            bit_count(get(left, i).bitwiseXOR(get(right, i)))
            for i in range(1, BITMAP_WORDS + 1)
        ]
        min_difference = greatest(
            reduce(operator.add, bit_diffs), F.abs(left[0] - right[0])
        )
        return min_difference * (self.whole + self.part) <= (left[0] + right[0]) * (
            self.whole - self.part
        )


def _document_key() -> Column:
    """Return a key that sorts by document id and identifies a document even if its id is null or duplicated."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(_BLANKS)) == ""


def _encode_fixed_width(line: Column) -> Column:
    """Encode the line as fixed-width UTF-32, so a shingle can be extracted without scanning from the start."""
    return coalesce(encode(line, "UTF-32"), lit(b""))


def _last_shingle_offset(encoded: Column, shingle_chars: int) -> Column:
    """Return the 1-based byte offset of the last shingle."""
    return greatest(octet_length(encoded) - (shingle_chars * _CHAR_BYTES - 1), lit(1))


def _shingle_hash(encoded: Column, start: Column, shingle_chars: int) -> Column:
    return xxhash64(substring(encoded, start, shingle_chars * _CHAR_BYTES))


def _deduplicate_lines(docs: DataFrame, shingle_chars: int, bands: int) -> DataFrame:
    """Return each distinct non-blank line's ``node`` id, first location (``place``), length, copies and ``buckets``."""
    exploded = posexplode(split("text", "\n")).alias("number", "line")
    lines = docs.select(_document_key().alias("document"), "text").select(
        "document", exploded
    )
    # Two hashes make collisions negligible at any corpus size, and are much cheaper to group by than the text.
    digests = {"digest": xxhash64("line"), "second_digest": xxhash64(lit(1), "line")}
    deduped = (
        lines.filter(~_is_blank(col("line")))
        .withColumns(digests)
        .groupBy(*digests)
        .agg(
            F.min(struct("document.*", "number")).alias("first"),
            F.first("line").alias("line"),
            count("*").alias("copies"),
        )
    )
    # The signature aggregation reuses that shuffle. It groups by flat columns, which Spark looks up fastest.
    flattened = deduped.select(
        *digests, "first.*", "copies", octet_length("line").alias("length"), "line"
    )
    location = struct(
        struct(*lines.schema["document"].dataType.names).alias("document"), "number"
    ).alias("place")
    bucketed = compute_lsh_buckets(flattened, shingle_chars, bands).select(
        location, "length", "copies", "buckets"
    )
    return stage(bucketed.withColumn("node", monotonically_increasing_id()), "lines")


def _get_bucket_members(lines: DataFrame) -> DataFrame:
    """Return the lines of each ``bucket`` with ``size`` above one, with the sum of a line's sizes as ``company``."""
    members = lines.select(
        "node", "copies", "length", explode("buckets").alias("bucket")
    )
    sizes = stage(
        members.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1"),
        "line-buckets",
    )
    total_size = F.sum("size").over(Window.partitionBy("node"))
    return stage(
        members.join(sizes, "bucket").withColumn("company", total_size), "bucket-lines"
    )


def _assign_bucket_leaders(members: DataFrame) -> DataFrame:
    """Select a ``leader`` for each bucket and return the remaining members paired with it.

    The leader is the line with the largest total bucket size (``company``). It is the centre of a group of edited
    copies, or of lines that extend the same passage, and so is similar to most of the others.
    """
    leader = max_by("node", struct("company", "copies", -col("length"), "node")).alias(
        "leader"
    )
    leaders = stage(members.groupBy("bucket").agg(leader), "bucket-leaders")
    return (
        members.join(leaders, "bucket")
        .filter("node != leader")
        .select("bucket", "size", "node", "leader")
    )


def _fits_hash_join(lines: DataFrame) -> bool:
    """Check whether the staged lines per shuffle partition are few enough for a hash join, which cannot spill."""
    return lines.count() <= HASHED_LINES * int(
        lines.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)
    )


def _aggregate_by_document(
    lines: DataFrame, agg_expr: Column, use_hash_join: bool
) -> DataFrame:
    """Aggregate lines per ``document``. ``use_hash_join`` adds a shuffle hash join hint to avoid sorting the texts."""
    # Flat keys that start with a long sort much faster than the equivalent struct.
    keys = ["text_hash", "unnamed", "doc_id"]
    grouped = (
        lines.select("*", "place.document.*")
        .repartition(*keys)
        .groupBy(*keys)
        .agg(agg_expr)
    )
    lookup = grouped.withColumn(
        "document", struct("unnamed", "doc_id", "text_hash")
    ).drop(*keys)
    return lookup.hint("shuffle_hash") if use_hash_join else lookup


def _join_line_texts(
    lines: DataFrame, docs: DataFrame, use_hash_join: bool
) -> DataFrame:
    """Look up the text at each line's ``place`` in ``docs`` and add it as ``line``."""
    lookup = _aggregate_by_document(
        lines, collect_list(struct(*lines.columns)).alias("wanted"), use_hash_join
    )
    keyed_docs = docs.select(_document_key().alias("document"), "text")

    def extract_lines(document: Column) -> dict[str, Column]:
        def attach_text(texts: Column) -> Column:
            return transform(
                document["wanted"],
                lambda line: line.withField("line", texts[line["place"]["number"]]),
            )

        return {
            "found": when(document.isNotNull(), let(split("text", "\n"), attach_text))
        }

    joined = enrich_rows(
        keyed_docs, lookup, {"document": col("document")}, extract_lines
    )
    return stage(joined.select(inline("found")).distinct(), "suspect-lines")


def _verify_candidate_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: _LineSimilarity
) -> DataFrame:
    """Return the distinct (``node``, ``other``) pairs whose lines meet the similarity threshold."""
    texts = candidates.select("node", "line")
    joined = (
        pairs.distinct()
        .join(texts, "node")
        .join(texts.toDF("other", "other_line"), "other")
    )
    # Outside filters and lambdas, the set operations use code generation and each line is shingled only once.
    shingled = joined.withColumns(
        {name: similarity.shingles(col(name)) for name in ("line", "other_line")}
    )
    tested = shingled.select(
        *pairs.columns,
        similarity.holds(col("line"), col("other_line")).alias("similar"),
    )
    return stage(tested, "tested-pairs").filter("similar").drop("similar")


def _find_cross_cluster_pairs(
    followers: DataFrame,
    clusters: DataFrame,
    candidates: DataFrame,
    similarity: _LineSimilarity,
    slice_lines: int,
) -> DataFrame:
    """Return potentially similar pairs of lines that share a bucket but not a cluster, with their cluster ids.

    A bucket's largest cluster is its ``core``. Every such pair includes a non-core line, so slices of the non-core
    lines are joined with slices of the whole bucket. The leader is skipped, as it was already compared with every line.
    """
    followers = (
        followers.filter("size > 2")
        .select("bucket", "node")
        .join(clusters.select("node", "component"), "node")
    )
    bucket_size = F.sum("count")
    bucket_stats = (
        followers.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("component", "count").alias("core"),
            ceil(bucket_size / slice_lines).alias("slices"),
            ceil((bucket_size - F.max("count")) / slice_lines).alias("outsider_slices"),
        )
    )
    unresolved = followers.join(
        stage(bucket_stats.filter("outsider_slices > 0"), "open-buckets"), "bucket"
    )
    sketches = similarity.sketches(candidates.join(unresolved, "node", "left_semi"))
    sketches = sketches.join(candidates.select("node", "buckets"), "node")
    earlier = F.slice(
        "buckets", 1, array_position("buckets", col("bucket")).cast("int") - 1
    )
    lines = stage(
        unresolved.join(sketches, "node")
        .withColumn("earlier", earlier)
        .drop("buckets"),
        "sketched-lines",
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = df.withColumn(salt_col, pmod(xxhash64("node"), col(salt_col)))
        return salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )

    non_core = salt_and_replicate(
        lines.filter("component != core").drop("core"), "outsider_slices", "slices"
    )
    renames = {"node": "other"} | {
        name: f"other_{name}" for name in ("component", "sketch", "earlier")
    }
    all_lines = salt_and_replicate(
        lines, "slices", "outsider_slices"
    ).withColumnsRenamed(renames)
    is_ordered = (col("other_component") == col("core")) | (
        col("component") < col("other_component")
    )
    may_match = similarity.is_possible(col("sketch"), col("other_sketch"))
    is_first_bucket = ~arrays_overlap("earlier", "other_earlier")
    pairs = non_core.join(
        all_lines.hint("merge"), ["bucket", "slices", "outsider_slices"]
    )
    return pairs.filter(is_ordered & may_match & is_first_bucket).select(
        "node", "other", "component", "other_component"
    )


def _get_retained_line_numbers(
    lines: DataFrame, candidates: DataFrame, canonical: DataFrame, use_hash_join: bool
) -> DataFrame:
    """Return the line ``numbers`` to keep per ``document``: non-candidates and the canonical line of each cluster."""
    roles = {"line": lines, "suspect": candidates, "winner": canonical}
    locations = reduce(
        DataFrame.union,
        [df.select("place", lit(role).alias("role")) for role, df in roles.items()],
    )
    line_nums, candidate_nums, canonical_nums = (
        collect_list(when(col("role") == role, col("place.number"))) for role in roles
    )
    return _aggregate_by_document(
        locations,
        concat(array_except(line_nums, candidate_nums), canonical_nums).alias(
            "numbers"
        ),
        use_hash_join,
    )


def _filter_document_lines(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rebuild each document's text from its blank lines and the line ``numbers`` listed in ``kept``."""
    temp_cols = unique_column_names(docs, "lines", "numbers")
    lines, line_nums = map(col, temp_cols)

    def build_temp_columns(document: Column) -> dict[str, Column]:
        return dict(
            zip(
                temp_cols, (split("text", "\n"), coalesce(document["numbers"], array()))
            )
        )

    blank_nums = array_compact(
        transform(lines, lambda line, line_num: when(_is_blank(line), line_num))
    )
    joined = enrich_rows(docs, kept, {"document": _document_key()}, build_temp_columns)
    joined = joined.withColumn(temp_cols[1], sort_array(concat(blank_nums, line_nums)))
    output_cols = {
        "text": array_join(
            transform(line_nums, lambda line_num: lines[line_num]), "\n"
        ),
        "n_lines": zeroifnull(array_size(lines)),
        "n_removed": zeroifnull(array_size(lines) - array_size(line_nums)),
    }
    return joined.withColumns(output_cols).drop(*temp_cols)
