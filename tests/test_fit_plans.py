"""Test that every job fits each forest exactly once, in the executor JVM. All rows are synthetic."""

import pytest

from shelfcast.plans import forecasting
from shelfcast.queries.catalog import QUERIES
from shelfcast.schemas import CHART_PICKS, MODEL_INPUT, SCENARIOS, VENDOR_INFO
from tests.support import day, get_physical_plan, make_series_rows, write_table

SALES = make_series_rows(range(40), test_days=5, tavg=3.0)


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of each published table."""
    captured_plans = []
    original_observe = type(spark.range(0)).observe

    def capture_plan_and_observe(df, *args):
        captured_plans.append(get_physical_plan(df))
        return original_observe(df, *args)

    monkeypatch.setattr(type(spark.range(0)), "observe", capture_plan_and_observe)
    return captured_plans


def count_model_fits(plans: list[str]) -> int:
    return "".join(plans).count("shelfcast_series_forest(")


@pytest.mark.parametrize(
    "name, fits",
    [
        ("rolling_origin_backtest", 1),
        ("recursive_forest_forecast", 1),
        ("forest_feature_importance", 1),
        ("score_scenarios", 1),
        ("model_comparison", 2),
        ("inventory_forest_study", 1),
        ("selection_accuracy", 1),
        ("error_by_calendar", 1),
        ("daily_actual_vs_forecast", 1),
        ("forecast_all_series", 1),
        ("named_series_study", 1),
        ("stream_forecast_errors", 1),
        ("weather_value_study", 2),
        ("forest_bias_report", 1),
    ],
)
def test_query_fits_each_forest_once_in_jvm(spark, tmp_path, plans, name, fits):
    scenario = {
        "scenario_id": 1,
        "store_id": 1,
        "product_id": 1,
        "sale_date": day(1),
        "inv_eod": 4.0,
    }
    tables = (
        (MODEL_INPUT, SALES),
        (VENDOR_INFO, []),
        (CHART_PICKS, [{"view_id": 1}]),
        (SCENARIOS, [scenario]),
    )
    for table, rows in tables:
        write_table(tmp_path, table, rows)
    plans.append(get_physical_plan(QUERIES[name](spark, str(tmp_path))))
    assert count_model_fits(plans) == fits


@pytest.mark.parametrize("keep_models", [True, False])
def test_update_forecast_fits_and_predicts_in_jvm(spark, tmp_path, plans, keep_models):
    initial_upload = write_table(tmp_path / "first", MODEL_INPUT, SALES[:-2])
    forecasting.forecast_upload(
        spark, initial_upload, f"{tmp_path}/earlier", keep_models=keep_models
    )
    plans.clear()
    updated_upload = write_table(tmp_path / "second", MODEL_INPUT, SALES)
    forecasting.update_forecast(
        spark,
        updated_upload,
        f"{tmp_path}/earlier",
        f"{tmp_path}/later",
        keep_models=keep_models,
    )
    assert count_model_fits(plans) == 1 and "InArrow" not in "".join(plans)
