"""Shared streaming utilities: deduplication and exactly-once upserts."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfcast.session import (
    SHUFFLE_PARTITIONS_KEY,
    get_fixed_partition_count,
    scoped_settings,
)
from shelfcast.sources.folders import Folder
from shelfcast.sources.keyed_table import KeyedTable

# State grows with the data, so store it in RocksDB rather than on the heap, unless the session overrides this.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass
class LiveTable:
    """A table and the streaming queries that update it. ``working`` lists internal columns used only by later batches."""

    table: KeyedTable
    queries: list[StreamingQuery]
    working: Sequence[str] = ()

    def result(self) -> DataFrame:
        """Wait for the queries to terminate, then read the table. If one query fails, the others are stopped."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.table.read().drop(*self.working)

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start_upsert_stream(
    updates_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    interval: str | None = None,
    transform_batch: Callable[[DataFrame, KeyedTable, int], DataFrame] | None = None,
) -> LiveTable:
    """Upsert a stream's updated rows into ``table`` in the output directory.

    When restarted on the same directory, the stream resumes from its checkpoint. The batch ID is used as the table
    version, so replaying a batch after a restart is idempotent. For operations that streaming DataFrames don't
    support, ``transform_batch`` computes the rows to upsert from the micro-batch, the current table and the batch ID.
    """
    folder = Folder(updates_df.sparkSession, output_dir)
    table = KeyedTable(folder / "table", keys)

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.versions():
            # The batch must still be computed, because that is what commits the stream's state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(
                (
                    transform_batch(batch_df, table, batch_id)
                    if transform_batch
                    else batch_df
                ),
                batch_id,
            )

    writer = updates_df.writeStream.outputMode("update").foreachBatch(upsert)
    return LiveTable(table, [start(writer, folder / "checkpoint", interval)])


def start(
    writer: DataStreamWriter, checkpoint: Folder, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, such as '5 minutes', or with ``availableNow`` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    spark = checkpoint.spark
    settings = {
        name: spark.conf.get(name, value) for name, value in _STATE_STORE_CONFIG.items()
    }
    with scoped_settings(
        spark,
        settings | {SHUFFLE_PARTITIONS_KEY: str(get_fixed_partition_count(spark))},
    ):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint.path)
            .start()
        )


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``, no matter how far apart the duplicates arrive.

    Spark's streaming deduplication has no partial aggregation before its shuffle, so a heavily duplicated row would
    skew a single task. Exact duplicates are therefore dropped first, within each Arrow batch of the scan.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )
