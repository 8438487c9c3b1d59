"""Idempotent ingestion of extract files into a typed table, with invalid lines quarantined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, xxhash64

from shelfcast.sources.deliveries import Delivery, Manifest
from shelfcast.sources.extracts import (
    EXTRACT_FIELDS,
    OUTCOMES,
    parse_lines,
    read_extract_files,
)
from shelfcast.sources.folders import Folder
from shelfcast.sources.keyed_table import (
    INFREQUENT_INTERVAL,
    KeyedTable,
    build_merge_changes,
)
from shelfcast.sources.outputs import read_attached

_LINE_KEYS = ["file_name", "line_id"]


class ExtractStore:
    """Stores the lines of each file's latest delivery, partitioned by outcome, and the manifest of those files.

    A load commits its accepted, rejected and skipped lines and the manifest atomically. They therefore always
    reconcile with the latest version of each file, and an interrupted load leaves no partial state.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            Folder(spark, path),
            _LINE_KEYS,
            INFREQUENT_INTERVAL,
            partition_by=["outcome"],
        )

    def load(self, lines: DataFrame) -> "ExtractStore":
        """Build a delivery from the files referenced by ``lines`` and pass it to `deliver`."""
        return self.deliver(Delivery.of_rows(lines))

    def deliver(self, delivery: Delivery) -> "ExtractStore":
        """Merge a delivery of complete files, each of which supersedes its previous version.

        Only new and changed lines are parsed and upserted, and lines no longer in a file are deleted. So a
        corrected line leaves the quarantine and is loaded once, and an emptied file has all its lines deleted. New
        files are loaded without reading the stored lines, and a delivery of unchanged files writes nothing.
        """
        prev_manifest = self.manifest()
        lines = delivery.rows
        if "line_number" not in lines.columns:
            lines = lines.withColumn("line_number", lit(None).cast("long"))
        lines = lines.withColumn(
            "digest", xxhash64("file_layout", coalesce("line_text", lit("")))
        )
        manifest = Manifest.after(
            prev_manifest, Delivery(delivery.files, lines), ["line_id", "digest"]
        )
        if prev_manifest:
            if manifest.changed().isEmpty():
                return self
            lines = lines.join(manifest.changed(), "file_name", "left_semi").select(
                lines.columns
            )
        lines = lines.withColumn("changed_in", lit(manifest.number))
        is_redelivery = prev_manifest and manifest.superseded_deliveries()
        changes = (
            self._changes(lines, manifest.changed())
            if is_redelivery
            else parse_lines(lines)
        )
        self._table.merge(changes, manifest.number, files=manifest.files)
        return self

    def manifest(self) -> Manifest | None:
        """Return the manifest of each file's current version, or None before the first load."""
        latest_version = max(self._table.versions(), default=None)
        return latest_version and Manifest(
            read_attached(self._table.at(latest_version), "files"), latest_version
        )

    def lines(self) -> DataFrame:
        """Return every line as parsed by `parse_lines`, plus ``changed_in``, the number of the last load to change it."""
        return self._table.read().drop("digest")

    def accepted(self) -> DataFrame:
        """Return the typed, accepted rows of all layouts, aligned by column name."""
        return (
            self.lines()
            .filter(col("outcome") == "accepted")
            .select("file_layout", *EXTRACT_FIELDS)
        )

    def quarantine(self) -> DataFrame:
        """Return the raw rejected lines with their rejection reason."""
        rejected = self.lines().filter(col("outcome") == "rejected")
        return rejected.select(
            "line_id", "file_name", "line_number", "line_text", "reason"
        )

    def file_report(self) -> DataFrame:
        """Count the accepted, rejected and skipped lines of each file in the manifest, including empty files."""
        count_exprs = [
            count_if(col("outcome") == outcome).alias(f"{outcome}_lines")
            for outcome in OUTCOMES
        ]
        outcome_counts = self.lines().groupBy("file_name").agg(*count_exprs)
        files = self.manifest().files.select(
            "file_name", col("row_count").alias("line_count")
        )
        return files.join(outcome_counts, "file_name", "left").fillna(0)

    def _changes(self, lines: DataFrame, changed_files: DataFrame) -> DataFrame:
        stored_lines = self._table.read(only=changed_files.select("file_name"))
        changed_lines = lines.join(stored_lines, [*_LINE_KEYS, "digest"], "left_anti")
        return build_merge_changes(
            parse_lines(changed_lines),
            stored_lines.select(_LINE_KEYS).join(lines, _LINE_KEYS, "left_anti"),
        )


def ingest_files(
    spark: SparkSession, files_path: str, store_dir: str, layout: str = "current"
) -> ExtractStore:
    """Load new, appended, corrected or emptied extract files, quarantining invalid lines.

    Downstream jobs read the accepted rows from the location ``extracts@<store_dir>``.
    """
    return ExtractStore(spark, store_dir).deliver(
        read_extract_files(spark, files_path, layout)
    )
