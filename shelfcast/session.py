"""Spark session configuration and the shared checkpoint directory for intermediate results."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# A task can sort and group this many sales rows in a few hundred megabytes of memory.
ROWS_PER_TASK = 250_000

# Spark sizes tasks by compressed bytes, but daily rows are 10-100x larger in memory.
_TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
}

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Buckets are written sorted, but Spark only uses that ordering when this is enabled.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # HotSpot does not JIT-compile methods above this size, and parsing twenty fields in one stage exceeds it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A job compiles several hundred small classes, and every streaming micro-batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Let Python workers reuse memory from temporary NumPy arrays instead of reallocating it from the OS.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(64 << 20),
}

LOCAL_SETTINGS = {
    # Local tasks are small, so allocating full-size memory pages would dominate their runtime.
    "spark.buffer.pageSize": "2m",
    # Daily sales compress so well that the default minimum partition size would leave cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which affect performance but not results."""
    conf = (
        RECOMMENDED_SETTINGS
        | (LOCAL_SETTINGS if master and _is_local_master(master) else {})
        | dict(settings or {})
    )
    builder = SparkSession.builder.appName("shelfcast").config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def alongside(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> Iterator[None]:
    """Run independent actions concurrently with the body of a ``with`` block to use otherwise idle cores.

    The actions inherit the caller's job group. On exit, the block waits for all of them and raises if any failed.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        yield
    for future in futures:
        future.result()


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for work that adaptive execution doesn't size: model fitting and streaming state.

    Uses the session's shuffle partition count if set explicitly. Spark's default of 200 is too high for one machine
    and too low for a large cluster.
    """
    configured = spark.conf.get(SHUFFLE_PARTITIONS_KEY, None)
    cores = spark.sparkContext.defaultParallelism
    if configured:
        return int(configured)
    return (
        cores
        if _is_local_master(spark.sparkContext.master)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))
    )


def get_partition_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return `get_fixed_partition_count`, increased if partitions would average more than `ROWS_PER_TASK` rows."""
    return max(get_fixed_partition_count(spark), math.ceil(row_count / ROWS_PER_TASK))


def limit_task_size(
    spark: SparkSession, row_count: int = 0
) -> AbstractContextManager[None]:
    """Cap task size within a ``with`` block, adding partitions as ``row_count`` grows. Stricter settings are kept."""
    overrides = {
        name: min(max_bytes, _parse_byte_size(spark.conf.get(name)))
        for name, max_bytes in _TASK_SIZE_SETTINGS.items()
    }
    min_partitions = math.ceil(row_count / ROWS_PER_TASK)
    if min_partitions > int(
        spark.conf.get(INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    ):
        overrides |= {
            SHUFFLE_PARTITIONS_KEY: min_partitions,
            INITIAL_PARTITIONS_KEY: min_partitions,
        }
    return scoped_settings(
        spark, {name: str(value) for name, value in overrides.items()}
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A local session without one gets a temporary folder. A cluster must name its own, because files on one
    machine are invisible to the others and are lost with it.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local_master(spark.sparkContext.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
    return spark.sparkContext.getCheckpointDir()


def new_run_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path for this run under the shared checkpoint directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, preserving its partitioning and ordering."""
    spark = df.sparkSession
    checkpoint_dir = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def _parse_byte_size(size: str) -> int:
    """Convert a size string such as ``64MB`` to bytes."""
    number, unit = re.match(r"(\d+)([kmgtp])?", size.strip().lower()).groups("b")
    return int(number) << 10 * "bkmgtp".index(unit)


def _is_local_master(master: str) -> bool:
    return master.partition("[")[0] == "local"
