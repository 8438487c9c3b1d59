"""Weather jobs that turn the station catalogue and observations into CSV tables in imperial units."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.defaults import COUNTRY, WEATHER_END, WEATHER_START
from shelfcast.operators.neighbours import (
    find_stations_near_coordinates,
    get_weather_at_coordinates,
)
from shelfcast.operators.weather import (
    country_weather,
    pivot_regions,
    region_daily_median,
    station_daily,
    to_imperial,
)
from shelfcast.plans.run import JobRun
from shelfcast.schemas import POINTS, STATION_WEATHER, STATIONS
from shelfcast.session import limit_task_size, scoped_settings
from shelfcast.sources.tables import read_table

# Maps each day-by-state pivot table to its measure column.
STATE_TABLES = {"temperature": "tavg", "precipitation": "prcp"}


def export_station_weather(
    spark: SparkSession,
    stations_path: str,
    observations_path: str,
    output_dir: str,
    country: str = COUNTRY,
    start: date = WEATHER_START,
    end: date = WEATHER_END,
) -> JobRun:
    """Write ``weather``: one row per station in the country and day from ``start`` to ``end``."""
    run, weather_df = _init_weather_run(
        spark, stations_path, observations_path, output_dir, country, start, end
    )
    run.stage("weather", weather_df, "csv")
    return run


def export_point_weather(
    spark: SparkSession,
    points_path: str,
    stations_path: str,
    observations_path: str,
    output_dir: str,
    start: date = WEATHER_START,
    end: date = WEATHER_END,
    stations_per_point: int = 4,
) -> JobRun:
    """Write ``weather``: one row per point and day, derived from the nearest stations within 35 km.

    ``sources`` lists those stations. ``unserved_points`` lists points with no station in range, whose weather is null.
    """
    points_df = read_table(spark, points_path, POINTS)
    stations_df = read_table(spark, stations_path, STATIONS)
    observations_df = read_table(spark, observations_path, STATION_WEATHER)
    weather_df = to_imperial(station_daily(observations_df, start, end))
    inputs = [points_path, stations_path, observations_path]
    run = JobRun(
        spark,
        output_dir,
        inputs,
        start=start,
        end=end,
        stations_per_point=stations_per_point,
    )
    nearby_stations_df = run.stage(
        "sources",
        find_stations_near_coordinates(points_df, stations_df, stations_per_point),
    )
    run.stage(
        "unserved_points",
        points_df.join(
            nearby_stations_df, ["latitude", "longitude"], "left_anti"
        ).select(POINTS.columns),
    )
    # The joins fan out to one row per day for each source or point, far more than Spark estimates from the input size.
    estimated_row_count = (
        run.row_counts["sources"] + run.row_counts["unserved_points"]
    ) * ((end - start).days + 1)
    with limit_task_size(spark, max(estimated_row_count, observations_df.count())):
        run.stage(
            "weather",
            get_weather_at_coordinates(
                points_df, nearby_stations_df, weather_df, start, end
            ),
        )
    return run


def build_state_tables(
    spark: SparkSession,
    stations_path: str,
    observations_path: str,
    output_dir: str,
    country: str = COUNTRY,
    start: date = WEATHER_START,
    end: date = WEATHER_END,
) -> JobRun:
    """Write ``temperature`` and ``precipitation``: daily medians pivoted to one row per day and one column per state."""
    run, weather_df = _init_weather_run(
        spark, stations_path, observations_path, output_dir, country, start, end
    )
    medians_df = run.stage("state_medians", region_daily_median(weather_df))
    # Region codes that differ only in case are distinct regions, so they must pivot to separate columns.
    with scoped_settings(spark, {"spark.sql.caseSensitive": "true"}):
        for table_name, measure in STATE_TABLES.items():
            run.stage(
                table_name,
                pivot_regions(medians_df, measure).sortWithinPartitions("obs_date"),
                "csv",
            )
    return run


def _init_weather_run(
    spark: SparkSession,
    stations_path: str,
    observations_path: str,
    output_dir: str,
    country: str,
    start: date,
    end: date,
) -> tuple[JobRun, DataFrame]:
    stations_df = read_table(spark, stations_path, STATIONS)
    observations_df = read_table(spark, observations_path, STATION_WEATHER)
    run = JobRun(
        spark,
        output_dir,
        [stations_path, observations_path],
        country=country,
        start=start,
        end=end,
    )
    return run, country_weather(observations_df, stations_df, country, start, end)
