"""Tests for the weather tables' spatial joins and medians, compared with brute-force results on dense inputs."""

import random
import statistics

import pytest
from shelfcast.operators.medians import compute_exact_median
from shelfcast.operators.neighbours import find_nearest_stations
from shelfcast.plans.weather import export_point_weather
from shelfcast.queries.weather_sql import NEAREST_STATIONS
from shelfcast.schemas import POINTS, STATION_WEATHER, STATIONS
from tests.support import assert_same_rows, day, make_df, run_sql, write_table


def test_nearest_stations_are_exact_in_clusters_near_pole_and_across_antimeridian(
    spark,
):
    rng = random.Random(4)
    centres = [(40.0, -74.0), (40.2, -74.1), (0.0, 180.0), (89.0, 0.0)]
    rows = []
    for station_id in range(1500):
        (latitude, longitude), jitter = rng.choice(centres), rng.choice(
            [0, 1e-8, 1e-5, 1e-3, 0.1, 1, 1]
        )
        coordinates = {
            "latitude": latitude + rng.uniform(-jitter, jitter),
            "longitude": (longitude + 5 * rng.uniform(-jitter, jitter) + 180) % 360
            - 180,
        }
        rows.append(
            {"station_id": station_id, "country": rng.choice(["US", "US", "CA"])}
            | coordinates
        )
    stations_df = make_df(spark, STATIONS, rows)
    nearest_df = find_nearest_stations(
        stations_df.filter("country = 'US'"), stations_df, count=3, radius_km=35
    )
    assert_same_rows(nearest_df, run_sql(NEAREST_STATIONS, stations=stations_df))


def test_medians_are_exact_across_value_distributions(spark):
    rng = random.Random(5)
    samplers = [
        lambda: rng.uniform(-1e-9, 1e-9),
        lambda: float(rng.randint(-2, 2)),
        lambda: 70 + rng.random() / 1000,
        lambda: rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300),
    ]
    groups = [
        [sampler() for _ in range(size)]
        for sampler in samplers
        for size in (1, 2, 3, 4, 101, 1000)
    ]
    rows = [
        (key, value) for key, group in enumerate(groups) for value in [*group, None]
    ]
    medians_df = compute_exact_median(
        spark.createDataFrame([*rows, (-1, None)], "key int, value double"),
        ["key"],
        "value",
    )
    expected = {
        key: pytest.approx(statistics.median(group), rel=1e-15, abs=0)
        for key, group in enumerate(groups)
    }
    assert dict(medians_df.collect()) == expected


def test_point_weather_uses_nearest_non_null_value_per_measure(spark, tmp_path):
    def make_location(latitude: float, **columns) -> dict:
        return {"latitude": latitude, "longitude": 0.0, "country": "US"} | columns

    readings = [(1, 10.0, None), (2, 20.0, 25.4), (3, 30.0, 50.8)]
    observations = [
        dict(zip(("station_id", "tavg", "prcp"), row), obs_date=day(0))
        for row in readings
    ]
    input_paths = [
        write_table(
            tmp_path,
            POINTS,
            [make_location(40.0, point_id=1), make_location(60.0, point_id=2)],
        ),
        # The stations are 11, 22 and 44 km from the first point.
        write_table(
            tmp_path,
            STATIONS,
            [
                make_location(40.1, station_id=1),
                make_location(39.8, station_id=2),
                make_location(40.4, station_id=3),
            ],
        ),
        write_table(tmp_path, STATION_WEATHER, observations),
    ]
    run = export_point_weather(spark, *input_paths, str(tmp_path), day(0), day(1))
    weather_df = run["weather"].select(
        "point_id", "obs_date", "nearest_station_id", "source_count", "tavg", "prcp"
    )
    assert sorted(weather_df.collect()) == [
        (1, day(0), 1, 2, 50.0, 1.0),
        (1, day(1), 1, 0, None, None),
        (2, day(0), None, 0, None, None),
        (2, day(1), None, 0, None, None),
    ]
    assert run["unserved_points"].collect() == [(2, 60.0, 0.0)]
