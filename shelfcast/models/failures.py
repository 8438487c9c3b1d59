"""Reporting of series that could not be fitted, including for results that have no status column.

Fits are written with a ``failure`` column, and failures are counted during the write. If there are any, the caller
gets a `FailedSeriesWarning` that holds all of them as a DataFrame. This avoids collecting the series to the driver,
prevents duplicate reports on task retries, and lets callers fail fast by turning the warning into an error.
"""

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from shelfcast.schemas import SERIES
from shelfcast.session import new_run_folder
from shelfcast.sources.folders import Folder
from shelfcast.sources.outputs import (
    publish_if_absent,
    read_published,
    read_publish_metadata,
)


class FailedSeriesWarning(UserWarning):
    """Some series failed to fit; the rest were unaffected. ``failures`` holds the failed series' keys and reasons."""

    def __init__(self, message: str, failures: DataFrame):
        super().__init__(message)
        self.failures = failures


def store_fits(fits: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame with a ``failure`` column to the shared folder, and warn if any series failed."""
    table = Folder(fits.sparkSession, new_run_folder(fits.sparkSession, label))
    published = publish_if_absent(fits, table)
    warn_of_failures(table)
    return published


def warn_of_failures(table: Folder) -> None:
    """Warn if a published table contains failed series. If it has none, only the publish metadata is read."""
    if read_publish_metadata(table).get("failures"):
        failures = failed_series(read_published(table))
        store, product, reason = failures.orderBy(*SERIES).first()
        example = f"store {store}, product {product} ({reason})"
        message = f"{failures.count()} series could not be fitted, such as {example}. All are marked in {table.path}."
        warnings.warn(FailedSeriesWarning(message, failures), stacklevel=3)


def failed_series(fits: DataFrame) -> DataFrame:
    """Return one row per failed series with its ``failure`` reason."""
    return (
        fits.filter(isnotnull("failure"))
        .groupBy(*SERIES)
        .agg(F.min("failure").alias("failure"))
    )
