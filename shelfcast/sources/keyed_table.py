"""A versioned Parquet table that supports upserts and deletes by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, isnull, lead, lit, struct

from shelfcast.session import get_partition_count_for_rows
from shelfcast.sources.folders import Folder
from shelfcast.sources.outputs import (
    publish,
    read_numbered_partitions,
    read_publish_metadata,
)

_IS_DELETED_COLUMN = "is_deleted"
# Snapshot interval, in versions, for append-mostly tables: a year of daily loads.
INFREQUENT_INTERVAL = 366


class KeyedTable:
    """A merge-on-read table of versioned change sets, where the latest version of each key wins.

    A merge atomically writes only the changed rows. Every
    ``snapshot_every``-th version is a full snapshot, which bounds both the versions that a read opens and
    the rows that it scans per key. Versions before the latest snapshot are no longer read.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        snapshot_every: int = 16,
        partition_by: Sequence[str] = (),
    ):
        self.folder = folder
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.partition_by = partition_by

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open an existing table, reading its key columns from the latest version's metadata."""
        folder = Folder(spark, path)
        return cls(
            folder,
            read_publish_metadata(
                folder / f"version={max(folder.numbers('version'), default=0)}"
            )["keys"],
        )

    def versions(self) -> list[int]:
        return self.folder.numbers("version")

    def merge(self, changes: DataFrame, version: int, **attached: DataFrame) -> None:
        """Commit ``changes`` as a new version, along with any ``attached`` tables.

        ``changes`` must have one row per key. Rows are upserts unless marked as deletes, as by `build_merge_changes`.
        """
        base_versions = self._live_versions()
        if base_versions and version <= base_versions[-1]:
            raise ValueError(
                f"{self.folder.path} is already at version {base_versions[-1]}."
            )
        if _IS_DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(_IS_DELETED_COLUMN, lit(False))
        if len(base_versions) >= self.snapshot_every:
            existing_df = read_numbered_partitions(
                self.folder, "version", base_versions
            )
            changes = _latest(
                existing_df.unionByName(changes.withColumn("version", lit(version))),
                self.keys,
            )
            base_versions = []
        metadata = {"keys": self.keys, "live_versions": [*base_versions, version]}
        publish(
            changes,
            self.at(version),
            partition_by=self.partition_by,
            attached=attached,
            **metadata,
        )

    def read(
        self,
        only: DataFrame | None = None,
        version: int | None = None,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Read the table as of ``version`` (latest by default), optionally semi-joined to the key columns in ``only``.

        If ``by`` names a subset of the keys, versions are repartitioned on it before merging, so that downstream
        steps can reuse the shuffle.
        """
        versions = self._live_versions(version)
        df = read_numbered_partitions(self.folder, "version", versions)
        if only is not None:
            df = df.join(only, only.columns, "left_semi")
        if by and len(versions) > 1:
            df = df.repartition(
                get_partition_count_for_rows(
                    self.folder.spark, self.stored_rows(version)
                ),
                *by,
            )
        current_df = (
            _latest(df, self.keys)
            if len(versions) > 1
            else df.filter(~col(_IS_DELETED_COLUMN))
        )
        return current_df.drop("version", _IS_DELETED_COLUMN)

    def stored_rows(self, version: int | None = None) -> int:
        """Return the number of rows that `read` scans, including superseded ones, based on the publish metadata."""
        return sum(
            read_publish_metadata(self.at(live_version))["rows"]
            for live_version in self._live_versions(version)
        )

    def at(self, version: int) -> Folder:
        return self.folder / f"version={version}"

    def _live_versions(self, version: int | None = None) -> list[int]:
        versions = self.versions() if version is None else [version]
        return (
            read_publish_metadata(self.at(versions[-1]))["live_versions"]
            if versions
            else []
        )


def build_merge_changes(upserts: DataFrame, deleted_keys: DataFrame) -> DataFrame:
    """Combine upserts and deleted keys into a change set for `KeyedTable.merge`."""
    deletes = deleted_keys.withColumn(_IS_DELETED_COLUMN, lit(True))
    return upserts.withColumn(_IS_DELETED_COLUMN, lit(False)).unionByName(
        deletes, allowMissingColumns=True
    )


def compute_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the minimal change set that turns ``old_df`` into ``new_df``, for `KeyedTable.merge`."""
    values = struct(*new_df.drop(*keys).columns)
    joined_df = new_df.select(*keys, values.alias("_new")).join(
        old_df.select(*keys, values.alias("_old")), list(keys), "full"
    )
    changed_df = joined_df.filter(~col("_new").eqNullSafe(col("_old")))
    return changed_df.select(*keys, "_new.*", isnull("_new").alias(_IS_DELETED_COLUMN))


def _latest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``version`` for each key, dropping keys whose latest row is a tombstone."""
    is_latest = (
        lead("version").over(Window.partitionBy(*keys).orderBy("version")).isNull()
    )
    return (
        df.withColumn("_latest", is_latest)
        .filter(col("_latest") & ~col(_IS_DELETED_COLUMN))
        .drop("version", "_latest")
    )
