"""Streaming jobs. Each reads Parquet files from an inbox and incrementally updates ``table`` in its output folder.

With a trigger ``interval``, such as '5 minutes', a job runs until it is stopped. Without one it processes all
available data and exits.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.defaults import COUNTRY, CUTOFF
from shelfcast.operators.city_weather import match_city_stations, store_cities
from shelfcast.operators.weather import station_catalog
from shelfcast.plans.forecasting import load_or_fit_forests
from shelfcast.schemas import (
    MODEL_INPUT,
    RAW_SALES,
    STATION_WEATHER,
    STATIONS,
    VENDOR_INFO,
)
from shelfcast.sources.streams import read_stream
from shelfcast.sources.tables import read_table
from shelfcast.streaming.forecast_errors import track_forecast_errors
from shelfcast.streaming.sales import (
    track_daily_sales,
    track_vendor_conflicts,
    track_zero_sales_streaks,
)
from shelfcast.streaming.weather import track_city_weather


def follow_sales(
    spark: SparkSession, inbox: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Update daily sales from a stream of extract rows."""
    return track_daily_sales(
        read_stream(spark, inbox, RAW_SALES), output_dir, interval
    ).result()


def follow_vendors(
    spark: SparkSession, inbox: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Update vendor conflicts (days with two vendors) from a stream of vendor rows."""
    return track_vendor_conflicts(
        read_stream(spark, inbox, VENDOR_INFO), output_dir, interval
    ).result()


def follow_streaks(
    spark: SparkSession, inbox: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Update each series' zero-sales streak from a stream of history rows."""
    return track_zero_sales_streaks(
        read_stream(spark, inbox, MODEL_INPUT), output_dir, interval
    ).result()


def follow_weather(
    spark: SparkSession,
    inbox: str,
    raw_path: str,
    stations_path: str,
    output_dir: str,
    country: str = COUNTRY,
    interval: str | None = None,
) -> DataFrame:
    """Update the daily weather of an extract's cities from a stream of station observations."""
    stations = station_catalog(read_table(spark, stations_path, STATIONS), country)
    city_stations = match_city_stations(
        store_cities(read_table(spark, raw_path, RAW_SALES)), stations
    )
    return track_city_weather(
        read_stream(spark, inbox, STATION_WEATHER), city_stations, output_dir, interval
    ).result()


def follow_errors(
    spark: SparkSession,
    inbox: str,
    upload_path: str,
    output_dir: str,
    cutoff: date = CUTOFF,
    interval: str | None = None,
) -> DataFrame:
    """Fit an upload's forests once, then update their forecast errors from a stream of history rows."""
    forests = load_or_fit_forests(spark, upload_path, f"{output_dir}/models", cutoff)
    return track_forecast_errors(
        read_stream(spark, inbox, MODEL_INPUT), forests, output_dir, interval
    ).result()
