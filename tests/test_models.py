"""Model tests on synthetic series: pattern recovery, determinism and data leakage."""

import math
import random
from dataclasses import replace

import pytest

from shelfcast.defaults import CUTOFF
from shelfcast.models import additive, experiments, forest
from shelfcast.models.forest import INVENTORY_FOREST, SEASONAL_FOREST
from shelfcast.models.importance import feature_importance
from shelfcast.models.pooled import pooled_forecast
from shelfcast.models.scenarios import score_scenarios
from shelfcast.schemas import MODEL_INPUT, SCENARIOS
from tests.support import assert_same_rows, day, make_df, make_series_rows, values

WEEKLY_SALES_PATTERN = [4, 4, 5, 6, 8, 11, 9]


def make_noisy_rows(
    seed: int, days: int = 150, test_days: int = 20, **columns
) -> list[dict]:
    rng = random.Random(seed)
    rows = make_series_rows(
        [WEEKLY_SALES_PATTERN[step % 7] + rng.randint(0, 5) for step in range(days)],
        test_days,
        **columns
    )
    return [
        row | {"tavg": rng.uniform(20, 90), "inv_eod": rng.randint(0, 40)}
        for row in rows
    ]


def replace_test_sales(rows: list[dict]) -> list[dict]:
    return [
        row | {"qty_sold": 500.0} if row["sale_date"] > CUTOFF else row for row in rows
    ]


@pytest.mark.parametrize("model", [SEASONAL_FOREST, INVENTORY_FOREST])
def test_forest_recovers_weekly_seasonality(spark, model):
    history_df = make_df(
        spark, MODEL_INPUT, make_series_rows(WEEKLY_SALES_PATTERN * 20, test_days=14)
    )
    assert (
        values(
            forest.backtest(history_df, model, CUTOFF).where("is_test"), "prediction"
        )
        == WEEKLY_SALES_PATTERN * 2
    )


def test_forest_depends_on_seed_but_not_row_order_or_other_series(spark):
    rows = make_noisy_rows(1)
    shuffled_rows = random.Random(2).sample(rows + make_noisy_rows(2, store_id=2), 300)
    single_series_df = forest.backtest(
        make_df(spark, MODEL_INPUT, rows), SEASONAL_FOREST, CUTOFF
    )
    multi_series_df = forest.backtest(
        make_df(spark, MODEL_INPUT, shuffled_rows).repartition(5),
        SEASONAL_FOREST,
        CUTOFF,
    )
    reseeded_df = forest.backtest(
        make_df(spark, MODEL_INPUT, rows), replace(SEASONAL_FOREST, seed=1), CUTOFF
    )
    assert_same_rows(
        multi_series_df.where("store_id = 1"), single_series_df, tolerance=0
    )
    assert values(reseeded_df, "pred") != values(single_series_df, "pred")


def test_holdout_sales_do_not_leak_into_recursive_or_additive_forecast(spark):
    def run_forecasts(rows):
        history_df = make_df(spark, MODEL_INPUT, rows)
        additive_df = additive.additive_forecast(
            history_df, additive.fit_backtest_models(history_df, CUTOFF)
        )
        return values(
            experiments.recursive_forecast(history_df, CUTOFF), "pred"
        ), values(additive_df, "yhat")

    assert run_forecasts(make_noisy_rows(3)) == run_forecasts(
        replace_test_sales(make_noisy_rows(3))
    )


def test_recursive_forecast_matches_backtest_with_predictions_as_actuals(spark):
    rows = make_noisy_rows(4)
    predictions = values(
        experiments.recursive_forecast(make_df(spark, MODEL_INPUT, rows), CUTOFF),
        "pred",
    )
    rows_with_predictions = rows[:-20] + [
        row | {"qty_sold": units} for row, units in zip(rows[-20:], predictions)
    ]
    backtest_df = forest.backtest(
        make_df(spark, MODEL_INPUT, rows_with_predictions), SEASONAL_FOREST, CUTOFF
    )
    assert values(backtest_df.where("is_test"), "pred") == predictions


def test_pooled_forest_forecasts_short_series_without_holdout_leakage(spark):
    rows = make_noisy_rows(5, test_days=7) + make_series_rows(
        WEEKLY_SALES_PATTERN * 2 + [5], test_days=7, store_id=2
    )
    baseline_df = pooled_forecast(make_df(spark, MODEL_INPUT, rows), CUTOFF)
    perturbed_df = pooled_forecast(
        make_df(spark, MODEL_INPUT, replace_test_sales(rows)), CUTOFF
    )
    assert values(baseline_df, "store_id") == [1] * 7 + [2] * 7
    assert values(baseline_df, "pred") == values(perturbed_df, "pred")


def test_weather_features_reduce_error_when_weather_drives_sales(spark):
    weather_driven_rows = [
        row | {"qty_sold": row["tavg"] // 5} for row in make_noisy_rows(6)
    ]
    no_weather_rows = [row | {"tavg": None} for row in make_noisy_rows(7, store_id=2)]
    gains = values(
        experiments.weather_value(
            make_df(spark, MODEL_INPUT, weather_driven_rows + no_weather_rows), CUTOFF
        ),
        "weather_gain",
    )
    assert gains[0] > 2 and gains[1] == 0


def test_scenario_predictions_are_independent_of_batch_size(spark):
    rows = make_noisy_rows(8)
    stock_driven_rows = [
        row | {"qty_sold": lagged_row["inv_eod"] // 2}
        for row, lagged_row in zip(rows[7:], rows)
    ]
    scenario_rows = [
        {
            "scenario_id": scenario_id,
            "store_id": 1,
            "product_id": 1,
            "sale_date": day(40),
            "inv_eod": scenario_id % 40,
        }
        for scenario_id in range(400)
    ]
    history_df = make_df(spark, MODEL_INPUT, stock_driven_rows)
    scenarios_df = make_df(spark, SCENARIOS, scenario_rows)
    single_batch_preds, multi_batch_preds = (
        values(
            score_scenarios(history_df, scenarios_df, CUTOFF, batch_size=size),
            "pred",
            ["scenario_id"],
        )
        for size in (400, 30)
    )
    assert single_batch_preds == multi_batch_preds == single_batch_preds[:40] * 10
    assert single_batch_preds[:40] == pytest.approx(
        [stock // 2 for stock in range(40)], abs=4
    )


def test_additive_model_fits_trend_changepoint(spark):
    sales = [
        40
        - 0.1 * min(step, 150)
        + 0.2 * max(step - 150, 0)
        + WEEKLY_SALES_PATTERN[step % 7]
        for step in range(430)
    ]
    history_df = make_df(spark, MODEL_INPUT, make_series_rows(sales, test_days=60))
    forecast_df = additive.additive_forecast(
        history_df, additive.fit_backtest_models(history_df, CUTOFF)
    )
    assert values(forecast_df, "yhat") == [None] * 370 + [
        pytest.approx(units, abs=0.5) for units in sales[370:]
    ]


@pytest.mark.parametrize("days, has_yearly", [(730, False), (731, True)])
def test_yearly_seasonality_requires_two_years_of_history(spark, days, has_yearly):
    sales = [
        30 + 10 * math.sin(2 * math.pi * step / 365.25 + 1) for step in range(days + 92)
    ]
    future_df = additive.future_forecast(
        make_df(spark, MODEL_INPUT, make_series_rows(sales[:days], test_days=1)),
        CUTOFF,
        92,
    )
    seasonal = values(future_df, "seasonal")
    assert (seasonal[7:] != seasonal[:-7]) == has_yearly
    assert (
        values(future_df, "yhat") == pytest.approx(sales[days:], abs=0.1)
    ) == has_yearly


def test_future_forecast_preserves_constant_sales_and_clips_at_zero(spark):
    rows = make_series_rows([3, 3], test_days=1) + make_series_rows(
        range(30, 0, -1), test_days=1, store_id=2
    )
    future_df = additive.future_forecast(make_df(spark, MODEL_INPUT, rows), CUTOFF, 5)
    assert values(future_df, "pred") == [3] * 5 + [0] * 5


def test_additive_model_fits_weekly_seasonality_on_short_series(spark):
    rows = [
        row
        for days in (2, 8, 13, 14)
        for row in make_series_rows(
            (WEEKLY_SALES_PATTERN * 3)[: days + 7], test_days=7, store_id=days
        )
    ]
    history_df = make_df(spark, MODEL_INPUT, rows)
    forecast_df = additive.additive_forecast(
        history_df, additive.fit_backtest_models(history_df, CUTOFF)
    )
    residuals = values(forecast_df.where("yhat IS NOT NULL"), "residual")
    assert all(map(math.isfinite, residuals[:7]))
    assert residuals[7:] == pytest.approx([0] * 21, abs=0.01)


def test_feature_importance_ranks_predictive_feature_first(spark):
    rows = [
        row | {"qty_sold": 9.0 if row["tavg"] > 55 else 1.0}
        for row in make_noisy_rows(9)
    ]
    history_df = make_df(
        spark, MODEL_INPUT, rows + make_series_rows([3] * 40, test_days=5, store_id=2)
    )
    top_features_df = (
        feature_importance(history_df, CUTOFF)
        .where("importance_rank = 1")
        .orderBy("store_id")
    )
    assert top_features_df.select("feature_name", "importance").collect() == [
        ("tavg", 1),
        ("day_of_week_friday", 0),
    ]


def test_prediction_intervals_are_calibrated_widen_with_volatile_trend_and_ignore_holdout_sales(
    spark,
):
    def compute_intervals(rows):
        history_df = make_df(spark, MODEL_INPUT, rows)
        return additive.forecast_intervals(
            history_df, additive.fit_backtest_models(history_df, CUTOFF)
        ).toPandas()

    rng = random.Random(0)
    stationary_rows = make_series_rows(
        [50 + rng.gauss(0, 5) for _ in range(700)], test_days=200
    )
    volatile_rows = make_series_rows(
        [500 + abs(step % 160 - 80) + rng.random() for step in range(500)],
        100,
        store_id=2,
    )
    intervals_pdf = compute_intervals(
        stationary_rows + volatile_rows + make_series_rows([3] * 9, 2, store_id=3)
    ).sort_values("sale_date")
    widths = (
        (intervals_pdf.yhat_upper - intervals_pdf.yhat_lower)
        .groupby(intervals_pdf.store_id)
        .agg(list)
    )
    assert widths[1][0] == pytest.approx(2 * 1.28 * 5, rel=0.15) and widths[3] == [0, 0]
    assert intervals_pdf.groupby("store_id").coverage.first()[[1, 3]].tolist() == [
        pytest.approx(0.8, abs=0.07),
        1,
    ]
    assert widths[2] == sorted(widths[2]) and widths[2][-1] > 5 * widths[2][0]
    assert sorted(
        compute_intervals(replace_test_sales(stationary_rows)).yhat_upper
    ) == sorted(intervals_pdf[intervals_pdf.store_id == 1].yhat_upper)
