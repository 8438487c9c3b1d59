"""Queries that replay a stored table as a stream of micro-batches and return the resulting live table's rows."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans.forecasting import load_or_fit_forests
from shelfcast.queries.weather import match_city_stations
from shelfcast.schemas import (
    MODEL_INPUT,
    RAW_SALES,
    STATION_WEATHER,
    VENDOR_INFO,
    Table,
)
from shelfcast.session import new_run_folder
from shelfcast.sources.streams import replay_as_stream
from shelfcast.sources.tables import table_path
from shelfcast.streaming.forecast_errors import track_forecast_errors
from shelfcast.streaming.sales import (
    track_daily_sales,
    track_vendor_conflicts,
    track_zero_sales_streaks,
)
from shelfcast.streaming.weather import track_city_weather


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily sales per store and product from a stream of extract rows."""
    sales_stream = _replay_table(spark, data_dir, RAW_SALES)
    return track_daily_sales(
        sales_stream, new_run_folder(spark, "daily-sales")
    ).result()


def stream_vendor_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with conflicting vendors, emitting each conflict as soon as a second vendor is reported."""
    vendor_stream = _replay_table(spark, data_dir, VENDOR_INFO)
    return track_vendor_conflicts(
        vendor_stream, new_run_folder(spark, "vendor-conflicts")
    ).result()


def stream_city_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each store city's daily weather as station observations arrive."""
    weather_stream = _replay_table(spark, data_dir, STATION_WEATHER)
    city_stations_df = match_city_stations(spark, data_dir)
    return track_city_weather(
        weather_stream, city_stations_df, new_run_folder(spark, "city-weather")
    ).result()


def stream_zero_sales_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each series' current zero-sales streak as daily records arrive."""
    history_stream = _replay_table(spark, data_dir, MODEL_INPUT)
    return track_zero_sales_streaks(
        history_stream, new_run_folder(spark, "zero-sales-streaks")
    ).result()


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each series' running forecast error by scoring incoming daily records with saved random forests."""
    models = load_or_fit_forests(
        spark, table_path(data_dir, MODEL_INPUT), new_run_folder(spark, "forests")
    )
    history_stream = _replay_table(spark, data_dir, MODEL_INPUT)
    return track_forecast_errors(
        history_stream, models, new_run_folder(spark, "forecast-errors")
    ).result()


def _replay_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return replay_as_stream(spark, table_path(data_dir, table), table)
