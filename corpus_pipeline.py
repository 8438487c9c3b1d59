"""Pipeline that turns raw documents into shuffled training shards.

Removes toxic, near-duplicate and benchmark-contaminated documents, resamples the rest to the target source weights
and assigns them to shards. Each stage takes the session, the previous stage's output and the data directory, and
its result is materialized before the next stage reads it.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.decontamination import find_benchmark_items
from shelfcast.llm.frames import filter_rows_with, run_staged_steps
from shelfcast.llm.mixing import mix_sources
from shelfcast.llm.near_duplicates import drop_near_duplicates
from shelfcast.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS
from shelfcast.llm.sharding import assign_shards
from shelfcast.llm.tables import load
from shelfcast.llm.toxicity import fit_toxicity, score_toxicity
from shelfcast.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``.

    Null or empty text is scored like text with only out-of-vocabulary words, and long text is not truncated.
    Duplicate rows are kept or dropped together. All columns are preserved regardless of name, and empty input
    produces empty output.
    """
    model = fit_toxicity(
        load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels")
    )
    return filter_rows_with(
        docs, ["text"], lambda df: score_toxicity(df, model).filter("NOT is_toxic")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on the full text, keeping the row with the smallest id in each near-duplicate cluster.

    Null text and text with no words never count as duplicates. Ties on id and text keep the row that sorts first.
    All columns are preserved regardless of name, and empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir`` anywhere in their full text.

    Rows with null or empty text are kept, and duplicate rows are kept or dropped together. All columns are preserved
    regardless of name, and empty input produces empty output.
    """
    benchmark = load(spark, sf_dir, "benchmark")
    return filter_rows_with(
        docs,
        ["text"],
        lambda df: find_benchmark_items(df, benchmark).filter("NOT contaminated"),
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target source weights. Each document appears zero or more times.

    A null source is treated as its own source, and documents are weighted by full text length. Duplicate rows are
    sampled identically. All columns are preserved regardless of name, and empty input produces empty output.
    """
    return filter_rows_with(
        docs, ["doc_id", "text", "source"], lambda df: mix_sources(df, SOURCE_WEIGHTS)
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (``shard``, ``slot``) pair to every row, including duplicates and rows without text.

    Existing columns with those names are overwritten, all others pass through, and empty input produces empty output.
    """
    return assign_shards(docs, NUM_SHARDS)


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces empty output.

    Intermediate tables are removed from the shared checkpoint directory; only the final result is retained.
    """
    steps = [
        (name, partial(stage_fn, spark, sf_dir=sf_dir))
        for name, stage_fn in PIPELINE_STAGES
    ]
    return run_staged_steps(load(spark, sf_dir, "documents"), steps)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shuffled training shards."
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder, which gets one subfolder per shard")
    args = parser.parse_args()
    sharded_df = run(build_session(), args.data)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        args.output
    )


if __name__ == "__main__":
    main()
