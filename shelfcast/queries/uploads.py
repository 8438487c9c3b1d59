"""Queries that load an uploaded history and let a planner explore it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.operators import ordering, profiling, series, views
from shelfcast.queries.features import series_status
from shelfcast.schemas import CHART_PICKS, MODEL_INPUT, SCENARIOS, Table
from shelfcast.session import new_run_folder
from shelfcast.sources.csv_files import (
    read_csv_header,
    reject_nul_characters,
    write_csv,
)
from shelfcast.sources.tables import load, load_history

# Default date range for a view: the last quarter of the training period.
VIEW_START = date(2022, 4, 1)
VIEW_END = date(2022, 6, 30)


def load_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history to CSV with a header and read it back losslessly using its declared schema."""
    return _round_trip_csv(spark, data_dir, MODEL_INPUT)


def infer_upload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history CSV with schema inference, taking column names from the header and types from all values."""
    return _round_trip_csv(spark, data_dir, None)


def upload_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the upload's date range and size in a single row."""
    return profiling.summarize_dataset(load(spark, data_dir, MODEL_INPUT))


def date_range_view(
    spark: SparkSession, data_dir: str, start: date = VIEW_START, end: date = VIEW_END
) -> DataFrame:
    """Return the upload's rows between ``start`` and ``end`` inclusive, numbered in date order."""
    return ordering.date_range_view(load(spark, data_dir, MODEL_INPUT), start, end)


def series_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history, with row numbers, of every series referenced by a scenario."""
    return series.series_lookup(
        load(spark, data_dir, MODEL_INPUT), load(spark, data_dir, SCENARIOS)
    )


def store_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stores selectable in a view, with the number of forecastable products in each."""
    return views.get_store_choices(_get_forecastable_series(spark, data_dir))


def view_product_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the forecastable products available in each saved view, filtered by its selected stores."""
    return views.view_product_choices(
        _get_forecastable_series(spark, data_dir), load(spark, data_dir, CHART_PICKS)
    )


def series_sales_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each series' distinct sales values as options for last week's sales in a what-if form."""
    return views.get_series_sales_choices(load_history(spark, data_dir))


def _get_forecastable_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_status(spark, data_dir).filter(col("status") == "ok")


def _round_trip_csv(
    spark: SparkSession, data_dir: str, read_as: Table | None
) -> DataFrame:
    path = new_run_folder(spark, "upload")
    multiline = write_csv(
        reject_nul_characters(load(spark, data_dir, MODEL_INPUT)), path
    )
    return read_csv_header(spark, path, read_as, multiline)
