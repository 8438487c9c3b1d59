"""DataFrame utilities shared by the corpus operators."""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import batched, groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.session import new_run_folder, scoped_settings

SALT_BUCKETS = 64
OUTPUT_BATCH_ROWS = 512

_STAGING_SETTINGS = {
    # Split skewed join partitions across multiple tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# Folders created by `stage` during this thread's current `run_staged_steps` step, if any.
_STEP_FOLDERS: ContextVar[list[str]] = ContextVar("step_folders")


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder, truncating its lineage and preventing recomputation."""
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    _STEP_FOLDERS.get([]).append(path)
    with scoped_settings(spark, _STAGING_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_staged_steps(
    df: DataFrame, steps: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]
) -> DataFrame:
    """Run named steps in sequence, each on the staged output of the previous one, and keep only the final output.

    Once a step's output is staged, or the step fails, its intermediate tables and the previous step's output are
    deleted, so at most two copies of the data are stored at a time. Only folders created by `stage` during this call
    are deleted, never the one that ``df`` was read from.
    """
    spark, folders = df.sparkSession, []
    for name, step in steps:
        with _cleanup_staged_folders(spark, folders):
            df = stage(step(df), name)
            output_folder = folders.pop()
        folders = [output_folder]
    return df


@contextmanager
def _cleanup_staged_folders(spark: SparkSession, folders: list[str]) -> Iterator[None]:
    """Track the paths that `stage` creates in ``folders``, and delete any that are still listed on exit."""
    token = _STEP_FOLDERS.set(folders)
    try:
        yield
    finally:
        _STEP_FOLDERS.reset(token)
        for folder in map(getattr(spark._jvm, "org.apache.hadoop.fs.Path"), folders):
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside lambdas, Spark would re-evaluate it on every use."""
    return transform(array(value), body)[0]


def unique_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``df``."""
    existing, prefix = {name.lower() for name in df.columns}, "_"
    while any(prefix + name in existing for name in names):
        prefix += "_"
    return [prefix + name for name in names]


def filter_rows_with(
    df: DataFrame,
    input_cols: Sequence[str],
    filter_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``filter_fn`` to the ``input_cols`` of ``df`` and return the selected rows with all columns unchanged."""
    (row_col,) = unique_column_names(df, "row")
    return filter_fn(df.select(*input_cols, struct("*").alias(row_col))).select(
        f"{row_col}.*"
    )


def enrich_rows(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Mapping[str, Column],
    build_cols: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``df`` to ``lookup`` and add the columns that ``build_cols`` derives from each match, given as a struct.

    ``join_keys`` maps the key columns of ``lookup`` to expressions on ``df``, and the join is null-safe. Unmatched rows
    get a null struct. Column names in ``lookup`` cannot collide with those in ``df``.
    """
    key_col, match_col = unique_column_names(df, "key", "fact")
    keyed = df.withColumn(
        key_col, struct(*[column.alias(name) for name, column in join_keys.items()])
    )
    value_cols = [name for name in lookup.columns if name not in join_keys]
    keyed_lookup = lookup.select(
        struct(*join_keys).alias(key_col), struct(*value_cols).alias(match_col)
    )
    return (
        keyed.join(keyed_lookup, key_col, "left")
        .withColumns(build_cols(col(match_col)))
        .drop(key_col, match_col)
    )


def lane() -> Column:
    """Return a document's salt for a salted join with its group's aggregates.

    During aggregation, `collect_salt_mask` records which salts the group uses, and `explode_salts` then replicates the
    aggregate row to only those salts. A skewed group is thus spread over `SALT_BUCKETS` tasks, while a single-document
    group adds no overhead.
    """
    return pmod(xxhash64("doc_id"), lit(SALT_BUCKETS)).cast("int")


def collect_salt_mask() -> Column:
    """Aggregate the salts of a group's documents into the ``lanes`` bitmask, with one bit per salt."""
    return bit_or(bit_mask(lane())).alias("lanes")


def explode_salts(df: DataFrame) -> DataFrame:
    """Replicate each row once per salt in its ``lanes`` bitmask, storing the salt in ``lane``."""
    salts = F.filter(
        sequence(lit(0), lit(SALT_BUCKETS - 1)), lambda salt: getbit("lanes", salt) == 1
    )
    return df.withColumn("lane", explode(salts)).drop("lanes")


def bit_mask(position: Column) -> Column:
    """Return a long with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    func: Callable[[Iterator], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each group's sorted rows as named tuples through ``func``, which yields output tuples.

    Unlike ``applyInArrow``, this never loads a whole group into memory and has negligible per-group overhead.
    """
    column_names = df.columns
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        record_type = namedtuple("record", column_names)
        records = (
            row
            for batch in batches
            for row in map(record_type, *map(_to_python_list, batch.columns))
        )
        output_rows = (
            row
            for _, group in groupby(records, attrgetter(*keys))
            for row in func(group)
        )
        for chunk in batched(output_rows, OUTPUT_BATCH_ROWS):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )


def _to_python_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list, using NumPy when lossless as it is several times faster than ``to_pylist``."""
    if column.null_count or pa.types.is_nested(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()
