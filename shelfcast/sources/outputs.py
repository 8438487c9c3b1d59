"""Atomic writes of output tables, and readers for the published tables.

A table is written to a hidden staging directory and then renamed, so a failed job never leaves partial output at
the target path. Nothing is overwritten or deleted. As with streaming checkpoints, the file system must support
atomic directory renames.
"""

import logging
import uuid
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from typing import Any, Literal

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from shelfcast.functions.dates import within_dates
from shelfcast.session import alongside, new_run_folder
from shelfcast.sources.csv_files import read_written_csv, write_csv
from shelfcast.sources.folders import Folder
from shelfcast.sources.layouts import (
    MONTH_COLUMN,
    list_month_partitions,
    to_month_key,
    read_bucketed,
    write_bucketed,
)

log = logging.getLogger(__name__)

FileFormat = Literal["parquet", "csv"]

# Spark ignores paths that start with an underscore, so the metadata file and attached tables can sit next to the data.
RECEIPT, ATTACHED = "_receipt.json", "_attached"


def publish(
    rows: DataFrame,
    target: Folder,
    file_format: FileFormat = "parquet",
    partition_by: Sequence[str] = (),
    *,
    by_month: bool = False,
    buckets: int | None = None,
    compression: str | None = None,
    attached: Mapping[str, DataFrame] | None = None,
    **notes: Any,
) -> None:
    """Atomically write a new table and a metadata file with its row count, schema, format, layout and ``notes``.

    Parquet can be partitioned ``by_month`` or bucketed by series into ``buckets``; see `shelfcast.sources.layouts`.
    CSV files are uncompressed unless ``compression`` is set.
    ``attached`` tables are committed in the same rename. If there is a ``failure`` column, the metadata also records
    its non-null count.
    """
    if target.exists():
        raise FileExistsError(f"{target.path} already exists and is never overwritten.")
    if attached and (buckets or file_format == "csv"):
        raise ValueError("Only Parquet without buckets can have attached tables.")
    staging_dir = target.sibling(f"_draft-{uuid.uuid4().hex}")
    observation = Observation()
    failure_aggs = (
        [count("failure").alias("failures")] if "failure" in rows.columns else []
    )
    observed_df = rows.observe(observation, count("*").alias("rows"), *failure_aggs)
    attached_writes = [
        partial(publish, df, staging_dir / ATTACHED / name)
        for name, df in (attached or {}).items()
    ]
    if file_format == "csv":
        notes["multiline"] = write_csv(observed_df, staging_dir.path, compression)
    elif buckets:
        notes["buckets"] = buckets
        write_bucketed(observed_df, staging_dir, buckets)
    else:
        if by_month:
            notes["by_month"] = True
            observed_df = observed_df.withColumn(
                MONTH_COLUMN, to_month_key(col("sale_date"))
            )
            partition_by = [MONTH_COLUMN]
        with alongside(rows.sparkSession, attached_writes):
            observed_df.write.partitionBy(*partition_by).parquet(
                staging_dir.path, mode="append"
            )
    staging_dir.write_note(
        RECEIPT,
        {
            **observation.get,
            "format": file_format,
            "schema": rows.schema.jsonValue(),
            **notes,
        },
    )
    staging_dir.rename_to(target)
    log.info("Wrote %s: %d rows", target.path, observation.get["rows"])


def publish_if_absent(rows: DataFrame, target: Folder) -> DataFrame:
    """Return the Parquet table at ``target``, computing and publishing ``rows`` only if it doesn't exist yet."""
    if not target.exists():
        publish(rows, target)
    return read_published(target)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, so joins are planned with accurate size statistics."""
    return publish_if_absent(
        rows, Folder(rows.sparkSession, new_run_folder(rows.sparkSession, label))
    )


def materialize_all(dfs_by_label: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Materialize several DataFrames concurrently; see `materialize`."""
    spark = next(iter(dfs_by_label.values())).sparkSession
    folders = [Folder(spark, new_run_folder(spark, label)) for label in dfs_by_label]
    first_write, *other_writes = (
        partial(publish, df, folder)
        for df, folder in zip(dfs_by_label.values(), folders)
    )
    with alongside(spark, other_writes):
        first_write()
    return [read_published(folder) for folder in folders]


def read_publish_metadata(table_dir: Folder) -> dict[str, Any]:
    """Return the metadata that `publish` recorded for a table."""
    if not (table_dir / RECEIPT).exists():
        raise FileNotFoundError(
            f"{table_dir.path} is not a table that this package wrote: it has no {RECEIPT}."
        )
    return table_dir.read_note(RECEIPT)


def read_published(
    table_dir: Folder, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Read a published table with its recorded schema, optionally filtered from ``start`` to ``end`` inclusive.

    If the table is partitioned by month, only the partitions in that date range are listed and read.
    """
    metadata = read_publish_metadata(table_dir)
    schema = StructType.fromJson(metadata["schema"])
    if metadata["format"] == "csv":
        df = read_written_csv(
            table_dir.spark, table_dir.path, schema, metadata.get("multiline", True)
        )
    elif metadata.get("buckets"):
        df = read_bucketed(table_dir, schema, metadata["buckets"])
    else:
        folders = (
            list_month_partitions(table_dir, start, end)
            if metadata.get("by_month")
            else [table_dir]
        )
        df = table_dir.spark.read.schema(schema).parquet(
            *[folder.path for folder in folders]
        )
    return df.filter(within_dates(start, end)) if start or end else df


def read_attached(table_dir: Folder, name: str) -> DataFrame:
    """Read the attached table ``name`` that was published with the table at ``table_dir``."""
    return read_published(table_dir / ATTACHED / name)


def read_numbered_partitions(
    base_dir: Folder, column: str, numbers: Sequence[int]
) -> DataFrame:
    """Read the published Parquet partitions ``<column>=<number>`` as one DataFrame, including the partition column."""
    if not numbers:
        raise FileNotFoundError(f"Nothing has been written to {base_dir.path} yet.")
    folders = [base_dir / f"{column}={number}" for number in numbers]
    schema = StructType.fromJson(read_publish_metadata(folders[-1])["schema"]).add(
        column, "long"
    )
    return (
        base_dir.spark.read.schema(schema)
        .option("basePath", base_dir.path)
        .parquet(*[folder.path for folder in folders])
    )
