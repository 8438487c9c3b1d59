"""Streaming readers for input tables."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from shelfcast.schemas import Table
from shelfcast.session import new_run_folder
from shelfcast.sources.tables import nan_to_null


def read_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, using the table's declared schema."""
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return nan_to_null(reader.parquet(path))


def replay_as_stream(
    spark: SparkSession, path: str, table: Table, num_batches: int = 3
) -> DataFrame:
    """Replay a Parquet table as a stream of about ``num_batches`` micro-batches, to backfill a live table.

    A table with enough files is streamed in place. Otherwise it is first repartitioned into the shared directory.
    """
    source_df = spark.read.schema(table.schema).parquet(path)
    if len(source_df.inputFiles()) < num_batches:
        path = new_run_folder(spark, table.name)
        num_partitions = num_batches * spark.sparkContext.defaultParallelism
        source_df.repartition(
            num_partitions, monotonically_increasing_id()
        ).write.parquet(path)
    num_files = len(spark.read.schema(table.schema).parquet(path).inputFiles())
    return read_stream(spark, path, table, math.ceil(num_files / num_batches))
