"""Test exact deduplication against hand-computed cases and a SQL reference."""

import hashlib
import random

import pytest
from pyspark.sql.functions import length

from shelfcast.llm.exact_duplicates import mark_exact_duplicates, sha256
from shelfcast.llm.queries import exact_duplicate_groups
from shelfcast.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    collect_records,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql

LONG_TEXT = "word " * 200_000
# Each case is (doc_id, text) followed by the expected (keep_id, group_size, kept).
CASES = [
    (1, "ab c", 3, 4, False),
    (3, "a\tb\vc\r\n", 3, 4, True),
    (4, " a b c ", 3, 4, False),
    (None, "a  b  c", 3, 4, False),
    (5, "a\N{NO-BREAK SPACE}bc", 5, 1, True),
    (6, None, 8, 3, False),
    (7, "", 8, 3, False),
    (8, " ", 8, 3, True),
    (9, "twice", 9, 2, True),
    (9, "twice", 9, 2, True),
    (9, "other", 9, 1, True),
    (None, "alone", None, 1, True),
    (11, LONG_TEXT + "a", 10, 2, False),
    (10, LONG_TEXT + "a", 10, 2, True),
    (12, LONG_TEXT + "b", 12, 1, True),
]


@pytest.mark.parametrize(
    "digest", [sha256, lambda content: length(content) % 2], ids=["sha256", "colliding"]
)
def test_groups_by_full_content_despite_hash_collisions(spark, digest):
    docs = with_conflicting_columns(documents(spark, [case[:2] for case in CASES]))
    rows = collect_records(mark_exact_duplicates(docs, digest=digest, salts=2))
    actual = [
        tuple(row[name] for name in ("doc_id", "text", "keep_id", "group_size", "kept"))
        for row in rows
    ]
    assert sorted(actual, key=str) == sorted(CASES, key=str)
    assert_conflicting_columns_preserved(rows)


def test_skewed_group_is_counted_across_partitions_and_salts(spark):
    docs = spark.range(3000, numPartitions=7).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'é 😀', string(id)) AS text"
    )
    hot_key_df = mark_exact_duplicates(docs, salts=3).filter("doc_id % 3 = 1")
    digest = hashlib.sha256("é😀".encode()).hexdigest()
    assert hot_key_df.groupBy("keep_id", "group_size", "digest").count().collect() == [
        (1, 1000, digest, 1000)
    ]


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_sql(spark, sample_dir):
    assert_same_rows(
        exact_duplicate_groups(spark, sample_dir),
        run_sql(EXACT_DUPLICATE_GROUPS, sample_dir),
    )


def test_random_text_groups_match_pairwise_comparison(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aé \t\n", k=rng.randrange(7))) for _ in range(400)]
    for row in collect_records(
        mark_exact_duplicates(documents(spark, enumerate(texts)))
    ):
        group_ids = [
            key
            for key, text in enumerate(texts)
            if "".join(text.split()) == "".join(row["text"].split())
        ]
        keep_id = max(group_ids, key=lambda key: len(texts[key]))
        assert (row["keep_id"], row["group_size"], row["kept"]) == (
            keep_id,
            len(group_ids),
            keep_id == row["doc_id"],
        )
