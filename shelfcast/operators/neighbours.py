"""Nearest-neighbour search over weather stations, and weather imputation from those neighbours."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    radians,
    row_number,
    sequence,
    sin,
    sqrt,
    struct,
    when,
)

from shelfcast.operators.joins import replicate_rows, salted_join, skew_join
from shelfcast.schemas import STATION_DAY, STATION_MEASURES

EARTH_RADIUS_KM = 6371.0

# Weather is imputed from at most this many stations within this distance.
DEFAULT_NEIGHBOUR_COUNT = 3
DEFAULT_RADIUS_KM = 35.0

_COORDINATE_COLUMNS = ["latitude", "longitude"]
_AXES = ["x", "y", "z"]
_GRID_CELL_KEYS = ["level", *_AXES]

# The cell size halves at each level, from the search radius down to a few centimetres.
_GRID_LEVELS = 21


def find_nearest_stations(
    targets: DataFrame,
    stations: DataFrame,
    count: int = DEFAULT_NEIGHBOUR_COUNT,
    radius_km: float = DEFAULT_RADIUS_KM,
) -> DataFrame:
    """Return up to ``count`` other stations within the radius of each target, as ``source_id`` and 1-based ``rank``.

    ``targets`` must have a ``station_id`` and coordinates. See `find_stations_near_coordinates` for the algorithm.
    """
    nearest_with_self = find_stations_near_coordinates(
        targets, stations, count + 1, radius_km
    )
    pairs = skew_join(
        targets.select("station_id", *_COORDINATE_COLUMNS),
        nearest_with_self,
        _COORDINATE_COLUMNS,
    )
    neighbours = pairs.filter(col("source_id") != col("station_id"))
    return _top_n_per_group(neighbours, ["station_id"], ["rank"], count).select(
        "station_id", "source_id", "rank"
    )


def find_stations_near_coordinates(
    points: DataFrame,
    stations: DataFrame,
    count: int,
    radius_km: float = DEFAULT_RADIUS_KM,
) -> DataFrame:
    """Return up to ``count`` stations within the radius of each distinct location in ``points``, with their ``rank``.

    Stations are ranked by great-circle distance, with ties broken by the lower id.

    A fixed grid would cross join all stations in a dense cell, so the resolution is chosen per location. If its
    cell at some level contains ``count`` stations, the nearest ones lie within that cell's diagonal, and so within
    the 27 surrounding cells one level coarser. Using the finest such level limits the candidate pairs while keeping
    the result exact.
    """
    # Ties are broken by id, so among co-located stations only the lowest ids can appear in a result.
    candidates = _top_n_per_group(
        stations.select("station_id", *_COORDINATE_COLUMNS),
        _COORDINATE_COLUMNS,
        ["station_id"],
        count,
    )
    station_cells = _assign_grid_cells(
        replicate_rows(candidates, "level", _GRID_LEVELS), radius_km
    )
    dense_cells = (
        station_cells.groupBy(*_GRID_CELL_KEYS).count().filter(col("count") >= count)
    )
    search_level = greatest(F.max(when(isnotnull("count"), col("level") - 1)), lit(0))
    point_cells = _assign_grid_cells(
        replicate_rows(
            points.select(*_COORDINATE_COLUMNS).distinct(), "level", _GRID_LEVELS
        ),
        radius_km,
    )
    point_levels = (
        skew_join(point_cells, dense_cells, _GRID_CELL_KEYS, "left")
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(search_level.alias("level"))
    )
    sources = station_cells.select(
        *_GRID_CELL_KEYS,
        col("station_id").alias("source_id"),
        struct(*_COORDINATE_COLUMNS).alias("source")
    )
    pairs_within_radius = (
        _expand_to_adjacent_cells(_assign_grid_cells(point_levels, radius_km))
        .join(sources, _GRID_CELL_KEYS)
        .select(
            *_COORDINATE_COLUMNS,
            "source_id",
            _haversine_distance_km(col("source")).alias("distance")
        )
        .filter(col("distance") <= radius_km)
    )
    return _top_n_per_group(
        pairs_within_radius, _COORDINATE_COLUMNS, ["distance", "source_id"], count
    ).drop("distance")


def get_weather_at_coordinates(
    points: DataFrame, sources: DataFrame, weather: DataFrame, start: date, end: date
) -> DataFrame:
    """Return one row per point and day, taking each measure from the nearest source station with a non-null value.

    ``sources`` is the output of `find_stations_near_coordinates`, and ``weather`` has one row per station and day.
    Measures are computed once per distinct location and shared by all points at that location.
    """
    readings = weather.withColumnRenamed("station_id", "source_id")
    location_weather = (
        salted_join(sources, readings, ["source_id"], spread_by=_COORDINATE_COLUMNS)
        .groupBy(*_COORDINATE_COLUMNS, "obs_date")
        .agg(
            F.count("*").alias("source_count"),
            *_first_non_null_by_rank(STATION_MEASURES)
        )
    )
    nearest = sources.filter("rank = 1").select(
        *_COORDINATE_COLUMNS, col("source_id").alias("nearest_station_id")
    )
    date_range = when(lit(start <= end), sequence(lit(start), lit(end)))
    date_spine = skew_join(points, nearest, _COORDINATE_COLUMNS, "left").withColumn(
        "obs_date", explode(date_range)
    )
    point_weather = skew_join(
        date_spine, location_weather, [*_COORDINATE_COLUMNS, "obs_date"], "left"
    ).fillna(0, ["source_count"])
    return point_weather.select(
        "point_id",
        "obs_date",
        *_COORDINATE_COLUMNS,
        "nearest_station_id",
        "source_count",
        *STATION_MEASURES
    )


def impute_weather_from_neighbours(
    targets: DataFrame,
    stations: DataFrame,
    weather: DataFrame,
    measures: Sequence[str] = ("tavg", "prcp", "wspd"),
    neighbour_count: int = DEFAULT_NEIGHBOUR_COUNT,
    radius_km: float = DEFAULT_RADIUS_KM,
) -> DataFrame:
    """Return daily weather for each target, filling missing values from the nearest neighbour that has one.

    ``weather`` has one row per station and day. Imputed values are never used to impute other stations.
    """
    self_pairs = targets.select(
        "station_id", col("station_id").alias("source_id"), lit(0).alias("rank")
    )
    sources = self_pairs.unionByName(
        find_nearest_stations(targets, stations, neighbour_count, radius_km)
    )
    readings = weather.select(
        col("station_id").alias("source_id"), "obs_date", *measures
    )
    return (
        salted_join(readings, sources, ["source_id"], spread_by=["obs_date"])
        .groupBy(*STATION_DAY)
        .agg(F.count("*").alias("source_count"), *_first_non_null_by_rank(measures))
    )


def _first_non_null_by_rank(measures: Sequence[str]) -> list[Column]:
    return [
        min_by(name, when(isnotnull(name), col("rank"))).alias(name)
        for name in measures
    ]


def _top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group with their ``rank``. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= count)


def _assign_grid_cells(locations: DataFrame, radius_km: float) -> DataFrame:
    """Add each location's cell at its ``level``. A 3D grid avoids discontinuities at the poles and the date line."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    unit_vector = [
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    ]
    cells_per_radius = F.pow(2.0, "level") * (EARTH_RADIUS_KM / radius_km)
    return locations.withColumns(
        {
            axis: floor(coord * cells_per_radius)
            for axis, coord in zip(_AXES, unit_vector)
        }
    )


def _expand_to_adjacent_cells(cells: DataFrame) -> DataFrame:
    """Explode each row into its own cell and the 26 adjacent cells."""
    for axis in _AXES:
        cells = cells.withColumn(axis, explode(sequence(col(axis) - 1, col(axis) + 1)))
    return cells


def _haversine_distance_km(other: Column) -> Column:
    """Return the haversine distance from the row's coordinates to those in the ``other`` struct."""
    lat_term = sin(radians(other["latitude"] - col("latitude")) / 2)
    lon_term = sin(radians(other["longitude"] - col("longitude")) / 2)
    haversine = (
        lat_term * lat_term
        + cos(radians("latitude"))
        * cos(radians(other["latitude"]))
        * lon_term
        * lon_term
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))
