"""Exact deduplication using a salted three-stage aggregation, so no single task processes every copy of a text."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    isnull,
    length,
    lit,
    replace,
    sha2,
    spark_partition_id,
    struct,
)

from shelfcast.llm.frames import (
    enrich_rows,
    lane,
    explode_salts,
    stage,
    text_or_empty,
    collect_salt_mask,
)

WHITE_SPACE = " \t\n\v\f\r"


def without_white_space(text: Column) -> Column:
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def mark_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    digest: Callable[[Column], Column] = sha256,
    salts: int = 256,
) -> DataFrame:
    """Annotate every row with ``keep_id``, ``group_size``, ``kept`` and the ``digest`` of its normalised text.

    Rows are duplicates when their normalised texts are identical, with null treated as empty. Each group keeps the row
    with the most code points in its original text, breaking ties by smallest id with nulls last. Rows that tie on both
    length and id are indistinguishable, so all of them count towards ``group_size`` and are marked ``kept``.

    The digest is only used to route rows. Equality is always decided on the full content, so a weak digest is safe.
    """
    content = normalise(text_or_empty())
    rank = struct(
        (-length(text_or_empty())).alias("shortness"),
        isnull("doc_id").alias("unnamed"),
        "doc_id",
    )
    salt = spark_partition_id() % salts
    salted = docs.select(
        "doc_id", content.alias("content"), rank.alias("rank"), salt.alias("salt")
    )
    groups = _aggregate_duplicate_groups(
        salted.withColumn("digest", digest(col("content")))
    )

    # Join back on the digest to avoid shuffling the content again. On a hash collision, add the content to the key.
    lookup = stage(groups.drop("content"), "duplicate-groups")
    join_keys = {"digest": digest(content), "lane": lane()}
    if not lookup.groupBy("digest").count().filter("count > 1").isEmpty():
        lookup = groups
        join_keys = join_keys | {"content": content}

    def build_columns(group: Column) -> dict[str, Column]:
        return {
            "keep_id": group["rank"]["doc_id"],
            "group_size": group["size"],
            "kept": col("kept") == group["rank"],
            "digest": group["shared_digest"],
        }

    # Carry the rank through the join in the `kept` column, so Spark can prune the text if it is unused downstream.
    ranked = docs.withColumn("kept", rank)
    return enrich_rows(
        ranked,
        explode_salts(lookup.withColumn("shared_digest", col("digest"))),
        join_keys,
        build_columns,
    )


def _aggregate_duplicate_groups(df: DataFrame) -> DataFrame:
    """Return the minimum rank and the size of each duplicate group.

    The map side of the first aggregation deduplicates each partition, its reduce side merges the partitions that share
    a salt, and the second aggregation sees at most one row per group and salt. All three include the content in the key.
    """
    min_rank = F.min("rank").alias("rank")
    per_salt = df.groupBy("digest", "salt", "content").agg(
        min_rank, count("*").alias("size"), collect_salt_mask()
    )
    totals = F.sum("size").alias("size"), bit_or("lanes").alias("lanes")
    return per_salt.groupBy("digest", "content").agg(min_rank, *totals)
