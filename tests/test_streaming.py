"""Tests for streaming tables with late data, duplicate rows and mid-batch failures."""

import random
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.defaults import CUTOFF
from shelfcast.models import forest
from shelfcast.operators.metrics import METRICS
from shelfcast.plans.forecasting import load_or_fit_forests
from shelfcast.queries.streams_sql import STREAM_ZERO_SALES_STREAK
from shelfcast.schemas import (
    MODEL_INPUT,
    RAW_SALES,
    STATION_WEATHER,
    VENDOR_INFO,
    Table,
)
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.streams import read_stream, replay_as_stream
from shelfcast.sources.tables import table_path
from shelfcast.streaming import sales
from shelfcast.streaming.forecast_errors import track_forecast_errors
from shelfcast.streaming.weather import track_city_weather
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    counting_rows_read,
    day,
    make_df,
    run_sql,
    make_series_rows,
    values,
    write_table,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that writes rows to a new file in the input directory and reads that directory as a stream."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def append_batch(table: Table, rows: list[dict]):
        pq.write_table(
            make_arrow_table(table, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        return read_stream(spark, str(input_dir), table, files_per_batch=1)

    return append_batch


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "live")


@pytest.mark.parametrize("merged_before_stop", [False, True])
def test_rows_are_applied_exactly_once_after_merge_failure(
    spark, arrive, output_dir, monkeypatch, merged_before_stop
):
    sales.track_daily_sales(
        arrive(RAW_SALES, [*make_series_rows([2]), {"store_id": 1}]), output_dir
    ).result()
    original_merge = KeyedTable.merge

    def failing_merge(table, changes, version):
        if merged_before_stop:
            original_merge(table, changes, version)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "merge", failing_merge)
        sales.track_daily_sales(
            arrive(RAW_SALES, make_series_rows([3])), output_dir
        ).result()
    overlapping_rows = (
        make_series_rows([2]) + make_series_rows([3]) + make_series_rows([4])
    )
    totals_df = sales.track_daily_sales(
        arrive(RAW_SALES, overlapping_rows), output_dir
    ).result()
    assert totals_df.select("row_count", "qty_sold").collect() == [(3, 9)]
    assert spark.read.parquet(f"{output_dir}/quarantine").count() == 1


def test_late_rows_extend_or_break_zero_sales_streak(arrive, output_dir):
    rows = make_series_rows([0, 0, 5, 0, 0])
    for batch_rows, expected_streak in [
        ([rows[1], rows[4]], 2),
        ([rows[0], rows[3], rows[4]], 4),
        ([rows[2]], 2),
    ]:
        live_table = sales.track_zero_sales_streaks(
            arrive(MODEL_INPUT, batch_rows), output_dir
        )
        assert values(live_table.result(), "consecutive_zero_sales") == [
            expected_streak
        ]
    assert sorted(live_table.table.read().first().zero_days) == [day(-1), day(0)]


def test_second_distinct_vendor_triggers_conflict(arrive, output_dir):
    def append_vendor_rows(*vendor_ids):
        return arrive(
            VENDOR_INFO,
            [make_series_rows([0], vendor_id=vendor_id)[0] for vendor_id in vendor_ids],
        )

    live_table = sales.track_vendor_conflicts(
        append_vendor_rows(8, 8, None), output_dir, interval="100 milliseconds"
    )
    try:
        live_table.queries[0].processAllAvailable()
        assert live_table.table.read().count() == 0
        append_vendor_rows(8, 7)
        live_table.queries[0].processAllAvailable()
        assert live_table.table.read().collect() == [(1, 1, CUTOFF, 2, 7, 8)]
    finally:
        live_table.stop()


def test_day_with_many_vendors_keeps_one_state_row_per_vendor(arrive, output_dir):
    (row,) = make_series_rows([0])
    for vendor_ids, total_count, new_count in [
        (range(3000), 3000, 3000),
        (range(2000, 5000), 5000, 2000),
    ]:
        stream_df = arrive(
            VENDOR_INFO,
            [row | {"vendor_id": vendor_id} for vendor_id in vendor_ids] * 2,
        )
        live_table = sales.track_vendor_conflicts(stream_df, output_dir)
        assert live_table.result().collect() == [
            (1, 1, CUTOFF, total_count, 0, total_count - 1)
        ]
        assert sorted(
            state.numRowsUpdated
            for state in live_table.queries[0].lastProgress.stateOperators
        ) == [1, new_count]


def test_station_observations_are_deduplicated_across_restarts(
    spark, arrive, output_dir
):
    city_stations_df = spark.createDataFrame(
        [("york", 1), ("york", 2)], "city string, station_id long"
    )
    first_obs, second_obs = (
        {"station_id": station_id, "obs_date": day(0), "tavg": 10.0 * station_id}
        for station_id in (1, 2)
    )
    for batch_rows, expected in [
        ([first_obs], (1, 50, 0)),
        ([first_obs, second_obs], (2, 59, 0)),
    ]:
        weather_df = track_city_weather(
            arrive(STATION_WEATHER, batch_rows), city_stations_df, output_dir
        ).result()
        assert weather_df.select("station_count", "tavg", "snow").collect() == [
            expected
        ]


def test_forecast_errors_match_backtest_when_earlier_days_arrive_late(
    spark, arrive, output_dir, tmp_path
):
    rng = random.Random(1)
    rows = make_series_rows([rng.randint(0, 20) for _ in range(90)], test_days=20)
    upload_path = write_table(tmp_path, MODEL_INPUT, rows)
    for batch_rows, scored_count in [
        (rows[-9:], 9),
        (rows[:72] + rows[73:-5], 19),
        (rows[72:73], 20),
    ]:
        forests = load_or_fit_forests(spark, upload_path, str(tmp_path / "forests"))
        errors_df = track_forecast_errors(
            arrive(MODEL_INPUT, batch_rows), forests, output_dir
        ).result()
        assert values(errors_df, "scored_rows") == [scored_count]
    assert pq.read_table(f"{output_dir}/days/version=2").num_rows == 8
    backtest_df = forest.series_report(
        forest.backtest(make_df(spark, MODEL_INPUT, rows), forests.model, CUTOFF)
    )
    assert_same_rows(
        errors_df.select("pred_units", *METRICS),
        backtest_df.select("pred_units", *METRICS),
    )


def test_forecast_errors_match_backtest_with_out_of_order_duplicate_and_missing_days(
    spark, arrive, output_dir, tmp_path
):
    rng = random.Random(2)
    rows = [
        row
        for store_id in (1, 2, 3)
        for row in make_series_rows(
            rng.choices(range(20), k=200), 70, store_id=store_id
        )
    ]
    rows = [row for row in rows if rng.random() < 0.8] + make_series_rows(
        [0] * 60, 10, store_id=4
    )
    forests = load_or_fit_forests(
        spark, write_table(tmp_path, MODEL_INPUT, rows), str(tmp_path / "forests")
    )
    max_delay_by_store = {1: 0, 2: 12, 3: 200, 4: 5}
    arrival_days = [
        (row["sale_date"] - CUTOFF).days
        + rng.randint(0, max_delay_by_store[row["store_id"]])
        for row in rows
    ]
    for start, end in pairwise([-999, 5, 45, 60, 999]):
        batch_rows = [
            row
            for row, arrival_day in zip(rows, arrival_days)
            if start < arrival_day <= end
        ]
        duplicate_rows = [
            row
            for row, arrival_day in zip(rows, arrival_days)
            if arrival_day == start and row["store_id"] > 1
        ]
        stream_df = arrive(MODEL_INPUT, batch_rows + duplicate_rows)
    errors_df = track_forecast_errors(stream_df, forests, output_dir).result()
    columns = ["store_id", "pred_units", *METRICS]
    backtest_df = forest.series_report(
        forest.backtest(make_df(spark, MODEL_INPUT, rows), forests.model, CUTOFF)
    )
    assert_same_rows(errors_df.select(columns), backtest_df.select(columns))


def test_rows_read_per_batch_do_not_grow_with_scored_history(spark, tmp_path):
    rows = make_series_rows([i % 9 for i in range(700)], test_days=301)
    read_totals = []
    forests = load_or_fit_forests(
        spark, write_table(tmp_path, MODEL_INPUT, rows), str(tmp_path / "forests")
    )
    for scored_count in (30, 300):
        input_dir = tmp_path / f"inbox{scored_count}"
        input_dir.mkdir()
        for batch_name, batch_rows in (
            ("earlier", rows[399 : 399 + scored_count]),
            ("next", [rows[399 + scored_count]]),
        ):
            pq.write_table(
                make_arrow_table(MODEL_INPUT, batch_rows),
                input_dir / f"{batch_name}.parquet",
            )
            with counting_rows_read(spark) as rows_read:
                live_table = track_forecast_errors(
                    read_stream(spark, str(input_dir), MODEL_INPUT),
                    forests,
                    f"{input_dir}-live",
                )
                errors_df = live_table.result()
        assert values(errors_df, "scored_rows") == [scored_count + 1]
        read_totals.append(sum(rows_read))
    assert 0 < read_totals[0] == read_totals[1] < 30


@pytest.mark.parametrize("batches", [3, 18])
def test_replay_matches_reference_sql_with_and_without_snapshot(
    spark, tiny_dir, output_dir, batches
):
    stream_df = replay_as_stream(
        spark, table_path(tiny_dir, MODEL_INPUT), MODEL_INPUT, batches
    )
    live_table = sales.track_zero_sales_streaks(stream_df, output_dir)
    assert_same_rows(live_table.result(), run_sql(STREAM_ZERO_SALES_STREAK, tiny_dir))
    assert live_table.table.versions() == list(range(batches))
