"""Queries on weather stations and the weather of store cities and states."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.defaults import COUNTRY, WEATHER_END, WEATHER_START
from shelfcast.operators import city_weather, neighbours, profiling, weather
from shelfcast.operators.cleaning import coalesce_keys
from shelfcast.plans.weather import (
    STATE_TABLES,
    build_state_tables,
    export_station_weather,
)
from shelfcast.schemas import RAW_SALES, STATION_WEATHER, STATIONS
from shelfcast.session import new_run_folder
from shelfcast.sources.tables import load, load_history, table_path


def station_weather_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily US station weather to CSV in long format and imperial units, then read it back."""
    input_paths = [table_path(data_dir, table) for table in (STATIONS, STATION_WEATHER)]
    return export_station_weather(
        spark, *input_paths, new_run_folder(spark, "station-weather")
    )["weather"]


def state_weather_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the day-by-state median temperature and precipitation tables to CSV, then read them back unpivoted."""
    input_paths = [table_path(data_dir, table) for table in (STATIONS, STATION_WEATHER)]
    outputs = build_state_tables(
        spark, *input_paths, new_run_folder(spark, "state-weather")
    )
    temperature, precipitation = (
        weather.region_table_cells(outputs[name]) for name in STATE_TABLES
    )
    return temperature.unionByName(precipitation)


def region_daily_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily median temperature and precipitation per country and region, in metric units."""
    return weather.combine_region_measures(
        weather.region_daily_median(_load_all_weather(spark, data_dir))
    )


def approx_state_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily median temperature and precipitation per country and region, in metric units."""
    return weather.approx_region_medians(_load_all_weather(spark, data_dir))


def state_sales_and_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily units sold per state with that state's median temperature and precipitation."""
    observations = load(spark, data_dir, STATION_WEATHER)
    stations = load(spark, data_dir, STATIONS)
    domestic_weather = weather.country_weather(observations, stations, COUNTRY)
    return weather.state_sales_and_weather(
        load_history(spark, data_dir), domestic_weather
    )


def match_city_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the US stations whose name contains the name of a store city."""
    stations = _load_domestic_stations(spark, data_dir).select(
        "station_id", "station_name", "region_code"
    )
    return (
        _load_city_station_matches(spark, data_dir)
        .join(stations, "station_id")
        .select("city", *stations.columns)
    )


def city_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the ten daily weather measures over the stations that match each store city."""
    daily_weather = weather.to_imperial(_load_period_weather(spark, data_dir))
    return city_weather.city_daily_weather(
        daily_weather, _load_city_station_matches(spark, data_dir)
    )


def city_weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which store cities have missing or incomplete weather data, or match stations in several states."""
    sales = coalesce_keys(load(spark, data_dir, RAW_SALES))
    stations = _load_domestic_stations(spark, data_dir)
    daily_weather = _load_period_weather(spark, data_dir)
    return city_weather.city_weather_coverage(
        sales, stations, daily_weather, WEATHER_START, WEATHER_END
    )


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbours used to impute each US station's weather, ranked by distance."""
    return neighbours.find_nearest_stations(
        _load_domestic_stations(spark, data_dir), load(spark, data_dir, STATIONS)
    )


def weather_at_station_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather at each US station's coordinates, imputing missing values from up to three nearest neighbours."""
    targets = _load_domestic_stations(spark, data_dir)
    stations = load(spark, data_dir, STATIONS)
    return neighbours.impute_weather_from_neighbours(
        targets, stations, _load_period_weather(spark, data_dir)
    )


def weather_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each series' sales and each weather measure."""
    return profiling.compute_sales_correlation(load_history(spark, data_dir))


def _load_city_station_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    cities = city_weather.store_cities(load(spark, data_dir, RAW_SALES))
    return city_weather.match_city_stations(
        cities, _load_domestic_stations(spark, data_dir)
    )


def _load_domestic_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.station_catalog(load(spark, data_dir, STATIONS), COUNTRY)


def _load_all_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    daily_weather = weather.station_daily(load(spark, data_dir, STATION_WEATHER))
    return weather.attach_station_meta(daily_weather, load(spark, data_dir, STATIONS))


def _load_period_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.station_daily(
        load(spark, data_dir, STATION_WEATHER), WEATHER_START, WEATHER_END
    )
