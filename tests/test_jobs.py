"""End-to-end job tests: interruption, resumption and per-series failure isolation."""

import logging
from dataclasses import replace

import pandas as pd
import pytest

from shelfcast import cli
from shelfcast.defaults import CUTOFF
from shelfcast.models.forest import SEASONAL_FOREST
from shelfcast.operators.panel import daily_panel
from shelfcast.plans import forecasting, selections
from shelfcast.plans.refresh import PanelStore
from shelfcast.plans.run import JobRun, StaleOutputError
from shelfcast.schemas import (
    CHART_PICKS,
    MODEL_INPUT,
    RAW_SALES,
    SCENARIOS,
    SERIES_LIST,
    STATION_WEATHER,
    STATIONS,
    VENDOR_INFO,
)
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.tables import load, table_path
from tests.odd_tables import make_extract_line
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    day,
    make_df,
    make_series_rows,
    values,
    write_table,
)


def get_file_mtimes(directory) -> dict:
    return {path: path.stat().st_mtime_ns for path in directory.glob("[!_]*/*")}


def test_concurrent_stage_failure_aborts_job_and_preserves_completed_tables(
    spark, tmp_path
):
    run = JobRun(spark, str(tmp_path), [])
    with pytest.raises(Exception, match="stopped"):
        with run.meanwhile(
            side=spark.range(3).where("assert_true(id < 2, 'stopped') IS NULL")
        ):
            run.stage("main", spark.range(3))
    assert run.row_counts == {"main": 3} and not (tmp_path / "side").exists()


def test_forecast_reports_skipped_and_failed_series_and_reuses_output_unless_stale(
    spark, upload, tmp_path
):
    output_dir = str(tmp_path / "out")
    run = forecasting.forecast_upload(spark, upload, output_dir)
    assert values(run["series_report"], "status") == ["ok", "failed", "too_short"]
    assert "infinite" in values(run["series_report"], "failure")[1]
    assert values(run["forecast"], "store_id") == [1] * 40
    assert run.row_counts["predictions"] == 3 and run.row_counts["preview"] == 10

    original_mtimes = get_file_mtimes(tmp_path / "out")
    forecasting.forecast_upload(spark, upload, output_dir)
    assert get_file_mtimes(tmp_path / "out") == original_mtimes
    with pytest.raises(StaleOutputError):
        forecasting.forecast_upload(
            spark, upload, output_dir, model=replace(SEASONAL_FOREST, trees=5)
        )
    write_table(tmp_path, MODEL_INPUT, make_series_rows([1]))
    with pytest.raises(StaleOutputError):
        forecasting.forecast_upload(spark, upload, output_dir)


@pytest.mark.parametrize(
    "job, report, studied",
    [
        (forecasting.study_inventory_forest, "series_report", {1, 3}),
        (forecasting.study_additive_model, "failed_series", {1}),
    ],
)
def test_study_continues_after_series_failure(
    spark, upload, tmp_path, job, report, studied
):
    run = job(
        spark, upload, write_table(tmp_path, VENDOR_INFO, []), str(tmp_path / "out")
    )
    assert values(run[report].where("failure IS NOT NULL"), "store_id") == [2]
    assert set(values(run["study"], "store_id")) == studied


def test_panel_store_loads_are_incremental_resumable_and_idempotent(
    spark, tmp_path, stop_at_write
):
    def make_sale(store_id: int, offset: int, **columns) -> dict:
        defaults = {
            "product_id": 1,
            "store_zip": "01207",
            "vendor_id": 7,
            "qty_sold": 2.0,
        }
        return defaults | {"store_id": store_id, "sale_date": day(offset)} | columns

    loads = {
        "first": [
            make_sale(1, -2),
            make_sale(1, 2),
            make_sale(2, -1),
            make_sale(3, 1),
            make_sale(4, 1, store_zip="99999"),
        ],
        "activates and repeats": [
            make_sale(2, 3),
            make_sale(1, 2),
            make_sale(1, 0, inv_eod=5),
            {"store_id": 1},
        ],
        "brings a second vendor": [
            make_sale(3, 1, vendor_id=8),
            make_sale(1, -2, vendor_id=8),
        ],
    }
    panel_store = PanelStore(spark, str(tmp_path))
    loaded_rows = []
    for write_number, (name, rows) in enumerate(loads.items(), 1):
        stop_at_write(write_number)
        with pytest.raises(SimulatedJobFailure):
            panel_store.apply(name, make_df(spark, RAW_SALES, rows))
        assert name not in panel_store.applied_loads()
        panel_store = PanelStore(spark, str(tmp_path)).apply(
            name, make_df(spark, RAW_SALES, rows)
        )
        loaded_rows += rows
        assert_same_rows(
            panel_store.panel(),
            daily_panel(make_df(spark, RAW_SALES, loaded_rows), CUTOFF),
        )
    assert panel_store.apply(
        "first", make_df(spark, RAW_SALES, loads["first"])
    ).applied_loads() == list(loads)
    assert values(panel_store.quarantine(), "load") == [2]
    assert set(pd.read_parquet(tmp_path / "panel" / "version=3").store_id) == {1, 3}
    late_rows = [
        make_sale(2, 1, store_zip="01207"),
        make_sale(2, 1, store_zip="00001", qty_sold=50.0),
    ]
    panel_store.apply("one late day", make_df(spark, RAW_SALES, late_rows))
    assert list(
        pd.read_parquet(tmp_path / "panel" / "version=4").sale_date.sort_values()
    ) == [day(1), day(2)]
    assert_same_rows(
        panel_store.panel(),
        daily_panel(make_df(spark, RAW_SALES, loaded_rows + late_rows), CUTOFF),
    )
    with pytest.raises(StaleOutputError):
        PanelStore(spark, str(tmp_path), cutoff=day(1)).apply(
            "more", make_df(spark, RAW_SALES, [])
        )


def test_cli_forwards_options_to_job(spark, odd_dir, tmp_path):
    input_paths = [table_path(odd_dir, table) for table in (STATIONS, STATION_WEATHER)]
    options = ["--country", "CA", "--start", "2022-06-20", "--end", "2022-06-30"]
    cli.main(["state-weather", *input_paths, str(tmp_path), *options])
    temperature_pdf = pd.concat(
        map(pd.read_csv, (tmp_path / "temperature").glob("*.csv"))
    )
    assert list(temperature_pdf.columns) == ["obs_date", "TX-T"]
    assert (
        len(temperature_pdf)
        and temperature_pdf.obs_date.between("2022-06-20", "2022-06-30").all()
    )


def test_cli_commands_read_upstream_output(spark, tiny_dir, tmp_path):
    # Synthetic extract lines; the last one has a malformed price and must be rejected.
    lines = [
        make_extract_line(formatted_date=str(day(offset))) for offset in range(-30, 3)
    ] + [make_extract_line(retail_price="$1")]
    (tmp_path / "extract.csv").write_text("\n".join(lines))
    weather_paths = [
        table_path(tiny_dir, table) for table in (STATIONS, STATION_WEATHER)
    ]
    accepted_source = f"extracts@{tmp_path}/lines"
    cli.main(["ingest", f"{tmp_path}/extract.csv", f"{tmp_path}/lines"])
    cli.main(["prepare", accepted_source, *weather_paths, f"{tmp_path}/prepared"])
    cli.main(["forecast", f"csv@{tmp_path}/prepared/history", f"{tmp_path}/backtest"])
    chart_picks_path = write_table(tmp_path, CHART_PICKS, [{"view_id": 1}])
    cli.main(
        [
            "charts",
            f"{tmp_path}/backtest/forecast",
            chart_picks_path,
            f"{tmp_path}/charts",
        ]
    )
    assert list(pd.read_parquet(tmp_path / "charts" / "view_totals").pred) == [1] * 33
    scenarios_path = write_table(
        tmp_path, SCENARIOS, make_series_rows([0], scenario_id=1, product_id=2)
    )
    cli.main(
        [
            "scenarios",
            f"csv@{tmp_path}/prepared/history",
            scenarios_path,
            f"{tmp_path}/what-if",
        ]
    )
    assert list(pd.read_parquet(tmp_path / "what-if" / "answers").pred) == [1]


def test_directory_with_new_files_is_treated_as_new_load(spark, tmp_path):
    for offset in (1, 3, None):
        if offset:
            rows = [*make_series_rows([2], offset), {"store_id": offset}]
            make_df(spark, RAW_SALES, rows).write.mode("append").parquet(
                f"{tmp_path}/raw"
            )
        cli.main(["refresh-panel", f"{tmp_path}/raw", f"{tmp_path}/store"])
    panel_store = PanelStore(spark, f"{tmp_path}/store")
    assert values(panel_store.panel(), "qty_sold") == [2, 0, 2]
    assert len(panel_store.applied_loads()) == 2
    assert values(panel_store.quarantine(), "store_id") == [1, 3]


@pytest.mark.parametrize(
    "command, arriving, others",
    [
        ("follow-sales", RAW_SALES, []),
        ("follow-vendors", VENDOR_INFO, []),
        ("follow-streaks", MODEL_INPUT, []),
        ("follow-weather", STATION_WEATHER, [RAW_SALES, STATIONS]),
        ("follow-errors", MODEL_INPUT, [MODEL_INPUT]),
    ],
)
def test_streaming_command_processes_available_input_files(
    spark, tiny_dir, tmp_path, command, arriving, others
):
    load(spark, tiny_dir, arriving).write.parquet(f"{tmp_path}/inbox")
    cli.main(
        [
            command,
            f"{tmp_path}/inbox",
            *[table_path(tiny_dir, table) for table in others],
            f"{tmp_path}/live",
        ]
    )
    assert KeyedTable.open(spark, f"{tmp_path}/live/table").read().count() > 0


def test_cli_logs_first_ten_forecast_rows(spark, upload, tmp_path, caplog):
    caplog.set_level(logging.INFO, "shelfcast")
    cli.main(["forecast", upload, str(tmp_path / "out"), "--trees", "3"])
    assert (
        str(day(-34)) in caplog.text
        and str(day(-25)) in caplog.text
        and str(day(-24)) not in caplog.text
    )


def test_cli_reports_input_schema_mismatch(spark, tiny_dir, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["forecast", table_path(tiny_dir, STATIONS), str(tmp_path)])
    assert "qty_sold should be double but is missing" in capsys.readouterr().err


def test_cli_filters_by_date_store_and_product(spark, upload, tmp_path):
    filter_args = ["--start", str(day(4)), "--stores", "1", "9", "--products", "1"]
    cli.main(["view", upload, str(tmp_path), *filter_args])
    assert sorted(pd.read_parquet(tmp_path / "view").qty_sold) == [38, 39]
    cli.main(["forecast", upload, str(tmp_path), "--trees", "3"])
    cli.main(["accuracy", f"{tmp_path}/forecast", f"{tmp_path}/scored", *filter_args])
    assert list(pd.read_parquet(tmp_path / "scored" / "accuracy").actual_units) == [77]
    vendors_path = write_table(tmp_path, VENDOR_INFO, [])
    cli.main(
        [
            "series",
            upload,
            vendors_path,
            f"{tmp_path}/one",
            "--store",
            "3",
            "--product",
            "1",
            "--history-only",
        ]
    )
    assert [
        (path.name, len(pd.read_parquet(path))) for path in (tmp_path / "one").iterdir()
    ] == [("history", 6)]


def test_named_series_study_reports_unknown_skipped_and_failed_series(
    spark, upload, tmp_path
):
    series_path = write_table(
        tmp_path,
        SERIES_LIST,
        [{"store_id": store, "product_id": 1} for store in (2, 3, 3, 9)],
    )
    vendors_path = write_table(tmp_path, VENDOR_INFO, [])
    run = selections.study_named_series(
        spark, upload, vendors_path, f"{tmp_path}/out", series_path=series_path
    )
    assert values(run["series_report"], "forest_status") == ["failed", "ok", "unknown"]
    assert values(run["series_report"], "additive_status") == [
        "failed",
        "left_out",
        "unknown",
    ]
    assert values(run["study"], "store_id") == [2] * 40 + [3] * 6


def test_single_month_selection_prunes_other_forecast_partitions(
    spark, upload, tmp_path
):
    forecasting.forecast_upload(spark, upload, str(tmp_path))
    # Corrupt the June partition so that any attempt to read it fails.
    june_files = list((tmp_path / "forecast" / "sale_month=202206").glob("*.parquet"))
    assert june_files and all(path.write_text("unreadable") for path in june_files)
    july_range = {"start": day(1), "end": day(31)}
    scoring_run = selections.score_selections(
        spark, f"{tmp_path}/forecast", f"{tmp_path}/scored", **july_range, chart=True
    )
    assert (
        scoring_run["accuracy"].first().scored_rows
        == scoring_run.row_counts["view_totals"]
        == 5
    )
    view_run = selections.view_upload(
        spark, f"{tmp_path}/forecast", f"{tmp_path}/viewed", **july_range
    )
    assert values(view_run["view"], "qty_sold") == [35, 36, 37, 38, 39]
