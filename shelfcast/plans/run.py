"""A job's output folder, which also serves as the checkpoint of its completed stages."""

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import alongside
from shelfcast.sources.folders import Folder
from shelfcast.sources.outputs import (
    FileFormat,
    publish,
    read_published,
    read_publish_metadata,
)
from shelfcast.sources.tables import split_location

log = logging.getLogger(__name__)


class StaleOutputError(RuntimeError):
    """Raised when the output folder contains tables built from different inputs or settings."""


class JobRun:
    """Writes each stage of a job as a table in the output folder, skipping stages completed by an earlier attempt.

    Each table's publish metadata records the inputs and settings it was built from, so a rerun never reuses stale
    tables from a different run.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        inputs: Sequence[str],
        **settings: Any,
    ):
        self.folder = Folder(spark, output_dir)
        self.made_from = {
            "inputs": [
                Folder(spark, path).fingerprint()
                for _, path in map(split_location, inputs)
            ],
            "settings": {name: str(value) for name, value in settings.items()},
        }
        self.tables: dict[str, DataFrame] = {}
        self.row_counts: dict[str, int] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def stage(
        self,
        name: str,
        df: DataFrame,
        file_format: FileFormat = "parquet",
        **options: Any,
    ) -> DataFrame:
        """Write ``df`` unless the stage's table already exists, then read the table back. See `publish` for options."""
        table_folder = self.folder / name
        if table_folder.exists():
            log.info("Found %s from an earlier attempt", table_folder.path)
        else:
            publish(df, table_folder, file_format, made_from=self.made_from, **options)
        metadata = read_publish_metadata(table_folder)
        if metadata.get("made_from") != self.made_from:
            raise StaleOutputError(
                f"{table_folder.path} was made from other inputs or settings. Use a new output folder."
            )
        self.tables[name], self.row_counts[name] = (
            read_published(table_folder),
            metadata["rows"],
        )
        return self.tables[name]

    def insist_on_settings_of(self, table_folder: Folder) -> None:
        """Raise `StaleOutputError` if another run's table was built with different settings from this run's."""
        if (
            read_publish_metadata(table_folder)["made_from"]["settings"]
            != self.made_from["settings"]
        ):
            raise StaleOutputError(
                f"{table_folder.path} was made with other settings. Give the same ones, or start anew."
            )

    def meanwhile(self, **stages: DataFrame) -> AbstractContextManager[None]:
        """Run independent stages, such as reports, concurrently with a ``with`` block that doesn't read them."""
        return alongside(
            self.folder.spark,
            [partial(self.stage, name, df) for name, df in stages.items()],
        )
