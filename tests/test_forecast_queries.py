"""Tests for model queries: holdout accuracy and SQL checks of values derived from the predictions."""

from dataclasses import dataclass
from itertools import product

import pytest

from shelfcast.queries import (
    features_sql,
    forecasts,
    forecasts_sql,
    sales_sql,
    uploads_sql,
    vendors_sql,
)
from shelfcast.queries.catalog import QUERIES
from shelfcast.queries.shared_sql import (
    DATE_ASC_WINDOW,
    HISTORY,
    IS_TEST,
    FULL_SERIES_WINDOW,
)
from tests.support import assert_same_rows, run_ahead, run_sql, load_reference_sql

MODEL_QUERIES = [
    name
    for name in QUERIES
    if hasattr(forecasts, name) and not load_reference_sql(name)
]
MODEL_QUERIES.append("stream_forecast_errors")

SERIES = "store_id, product_id"
USING_SERIES = f"USING ({SERIES})"
USING_SERIES_DAY = f"USING ({SERIES}, sale_date)"
OK_SERIES = f"(FROM ({features_sql.SERIES_STATUS}) WHERE status = 'ok')"
LABELS = f"""(
    SELECT {SERIES}, sale_date, day_of_week, holiday::TEXT AS holiday, season FROM ({features_sql.CALENDAR_FEATURES})
)"""
STREAKS = f"""(
    SELECT {SERIES}, sale_date,
        count(*) FILTER (qty_sold = 0) OVER (PARTITION BY {SERIES}, sales ORDER BY sale_date) AS consecutive_zero_sales
    FROM (SELECT *, count(*) FILTER (qty_sold <> 0) OVER {DATE_ASC_WINDOW} AS sales FROM ({HISTORY}))
)"""


def error_ratio_sql(
    prediction: str, row_filter: str = IS_TEST, infinite: str = "'inf'::DOUBLE"
) -> str:
    total_error = f"sum(abs({prediction} - qty_sold)) FILTER ({row_filter}) OVER {FULL_SERIES_WINDOW}"
    total_sold = f"sum(qty_sold) FILTER ({row_filter}) OVER {FULL_SERIES_WINDOW}"
    return f"CASE WHEN {total_sold} <> 0 THEN {total_error} / {total_sold} WHEN {total_error} > 0 THEN {infinite} END"


def rmse_and_mae_sql(prediction: str) -> str:
    test_window = f"FILTER ({IS_TEST}) OVER {FULL_SERIES_WINDOW}"
    error = f"({prediction} - qty_sold)"
    return f"sqrt(avg({error} ** 2) {test_window}) AS rmse, avg(abs{error}) {test_window} AS mae"


@dataclass
class ModelQueryResults:
    """Model query results for one data directory, exposed to SQL as tables named after each query."""

    running: dict
    data_dir: str

    def of(self, name: str):
        return self.running[name, self.data_dir].result()

    def sql(self, sql: str):
        return run_sql(
            sql,
            self.data_dir,
            **{name: self.of(name) for name in MODEL_QUERIES if name in sql},
        )

    def assert_equal(self, name: str, expected_sql: str) -> None:
        assert self.of(name).num_rows > 0
        assert_same_rows(self.of(name), self.sql(expected_sql))

    def assert_always(self, condition: str, from_clause: str) -> None:
        assert self.sql(
            f"SELECT DISTINCT {condition} AS holds FROM {from_clause}"
        ).to_pylist() == [{"holds": True}]


@pytest.fixture(scope="module")
def running(spark, sample_dir, odd_dir):
    with run_ahead(spark, product(MODEL_QUERIES, [sample_dir, odd_dir])) as futures:
        yield futures


@pytest.fixture
def sample(running, sample_dir):
    return ModelQueryResults(running, sample_dir)


@pytest.fixture
def odd(running, odd_dir):
    return ModelQueryResults(running, odd_dir)


@pytest.fixture(params=["sample", "odd"])
def results(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "name, prediction, series, limit",
    [
        ("forecast_all_series", "pred", "true", 1.0),
        ("inventory_forest_study", "pred", "true", 1.0),
        ("recursive_forest_forecast", "pred", "true", 1.0),
        ("pooled_forest_forecast", "pred", "status = 'ok'", 1.0),
        ("additive_forecast_study", "yhat", "train_rows >= 365", 1.2),
    ],
)
def test_holdout_error_is_within_limit_of_last_week_baseline(
    sample, name, prediction, series, limit
):
    sample.assert_always(
        f"sum(abs(model.{prediction} - model.qty_sold)) < {limit} * sum(abs(residual))",
        f"""{name} AS model JOIN ({forecasts_sql.LAST_WEEK_BACKTEST}) {USING_SERIES_DAY}
        JOIN ({features_sql.SERIES_STATUS}) {USING_SERIES} WHERE {IS_TEST} AND {series}""",
    )


@pytest.mark.parametrize(
    "name, training",
    [
        ("forecast_all_series", features_sql.TRAINING_SET),
        ("recursive_forest_forecast", features_sql.TRAINING_SET),
        ("inventory_forest_study", features_sql.INVENTORY_TRAINING_SET),
        ("score_scenarios", features_sql.INVENTORY_TRAINING_SET),
    ],
    ids=["seasonal", "recursive", "inventory", "scenarios"],
)
def test_predictions_are_integers_within_training_label_range(results, name, training):
    label_bounds_sql = f"(SELECT {SERIES}, min(qty_sold) AS low, max(qty_sold) AS high FROM ({training}) GROUP BY ALL)"
    results.assert_always(
        "pred = floor(pred) AND pred BETWEEN round_even(low, 0) AND round_even(high, 0)",
        f"{name} JOIN {label_bounds_sql} {USING_SERIES} WHERE {IS_TEST}",
    )


def test_forecast_table(results):
    supplier_columns = "vendor_id, vendor_name, retailer_id, retailer_name"
    results.assert_equal(
        "forecast_all_series",
        f"""
        SELECT history.*, {supplier_columns}, day_of_week, holiday, season, lag(inv_eod) OVER {DATE_ASC_WINDOW} AS inv_eod_lag_1,
            CASE WHEN {IS_TEST} THEN units ELSE qty_sold END AS pred, {rmse_and_mae_sql("units")},
            {error_ratio_sql("units", infinite="100")} AS wmape, consecutive_zero_sales,
            'RF_with_Season_No_invmorn_previnv_outliers_removed' AS model
        FROM (SELECT * EXCLUDE ({supplier_columns}) FROM ({HISTORY})) AS history SEMI JOIN {OK_SERIES} {USING_SERIES}
        JOIN (SELECT {SERIES}, sale_date, {supplier_columns} FROM ({features_sql.CALENDAR_FEATURES})) {USING_SERIES_DAY}
        JOIN {LABELS} {USING_SERIES_DAY} JOIN {STREAKS} {USING_SERIES_DAY}
        LEFT JOIN (SELECT {SERIES}, sale_date, pred AS units FROM forecast_all_series) {USING_SERIES_DAY}
        """,
    )


def test_inventory_study_table(results):
    results.assert_equal(
        "inventory_forest_study",
        f"""
        SELECT history.*, day_of_week, holiday, CASE WHEN {IS_TEST} THEN units ELSE qty_sold END AS pred,
            CASE WHEN {IS_TEST} OR learned THEN units ELSE qty_sold END AS pred_all,
            {error_ratio_sql("units", "learned")} AS wmape_train, {error_ratio_sql("units")} AS wmape_test, consecutive_zero_sales
        FROM ({vendors_sql.VENDOR_ENRICHED_INPUT}) AS history JOIN {LABELS} {USING_SERIES_DAY} JOIN {STREAKS} {USING_SERIES_DAY}
        LEFT JOIN (SELECT {SERIES}, sale_date, true AS learned FROM ({features_sql.INVENTORY_TRAINING_SET})) {USING_SERIES_DAY}
        LEFT JOIN (SELECT {SERIES}, sale_date, pred_all AS units FROM inventory_forest_study) {USING_SERIES_DAY}
        QUALIFY bool_or(learned) OVER {FULL_SERIES_WINDOW} AND bool_or({IS_TEST}) OVER {FULL_SERIES_WINDOW}
        """,
    )


def test_bias_report(results):
    results.assert_equal(
        "forest_bias_report",
        f"""
        SELECT {SERIES}, count(*) AS row_count, sum(qty_sold) AS total_units, sum(label) AS train_units,
            sum(qty_sold) FILTER ({IS_TEST}) AS test_units, train_units + test_units AS modelled_units,
            sum(pred) FILTER ({IS_TEST}) AS test_pred_units, sum(label - pred_all) AS train_gap,
            sum(pred) - total_units AS bias_units, bias_units / nullif(sum(pred), 0) AS bias_ratio,
            avg(pred) AS mean_pred
        FROM inventory_forest_study
        LEFT JOIN (SELECT {SERIES}, sale_date, qty_sold AS label FROM ({features_sql.INVENTORY_TRAINING_SET}))
            {USING_SERIES_DAY}
        GROUP BY {SERIES}
        """,
    )


def test_additive_study_table(results):
    results.assert_equal(
        "additive_forecast_study",
        f"""
        SELECT history.*, day_of_week, holiday, season, CASE WHEN {IS_TEST} THEN greatest(units, 0) END AS yhat,
            coalesce(round_even(yhat, 0), qty_sold) AS pred, {rmse_and_mae_sql("units")}, {error_ratio_sql("units")} AS wmape
        FROM ({vendors_sql.VENDOR_ENRICHED_INPUT}) AS history JOIN {LABELS} {USING_SERIES_DAY}
        SEMI JOIN (FROM ({features_sql.SPLIT_COUNTS}) WHERE train_rows > 1 AND test_rows > 0) {USING_SERIES}
        LEFT JOIN (SELECT {SERIES}, sale_date, yhat AS units FROM additive_forecast_study) {USING_SERIES_DAY}
        """,
    )


def test_future_forecast_is_linear_trend_plus_weekly_seasonality(results):
    results.assert_equal(
        "additive_future_forecast",
        f"""
        SELECT {SERIES}, last_date + step AS sale_date, step AS horizon_step,
            trends[1] + (step - 1) * (trends[92] - trends[1]) / 91 AS trend, week[(step - 1) % 7 + 1] AS seasonal,
            greatest(trend + seasonal, 0) AS yhat, round_even(yhats[step], 0) AS pred
        FROM (
            SELECT {SERIES}, max(sale_date) AS last_date, unnest(range(1, 93))::INT AS step
            FROM ({HISTORY}) GROUP BY {SERIES} HAVING count(*) > 1 AND bool_or({IS_TEST})
        ) LEFT JOIN (
            SELECT {SERIES}, list(trend ORDER BY sale_date) AS trends, list(seasonal ORDER BY sale_date) AS week,
                list(yhat ORDER BY sale_date) AS yhats
            FROM additive_future_forecast GROUP BY ALL
        ) {USING_SERIES}
        """,
    )
    results.assert_always(
        "isfinite(trend + seasonal + yhat + pred)", "additive_future_forecast"
    )


def test_pooled_forecast_covers_the_holdout_set(results):
    results.assert_equal(
        "pooled_forest_forecast",
        f"""
        SELECT {SERIES}, sale_date, qty_sold, coalesce(floor(units), -1) AS pred,
            avg(abs(units - qty_sold)) OVER {FULL_SERIES_WINDOW} AS mae
        FROM ({features_sql.HOLDOUT_SET})
        LEFT JOIN (SELECT {SERIES}, sale_date, pred AS units FROM pooled_forest_forecast) {USING_SERIES_DAY}
        """,
    )


def test_recursive_forecast_matches_backtest_for_first_week_then_uses_predicted_lags(
    results,
):
    results.assert_equal(
        "recursive_forest_forecast",
        f"""
        SELECT {SERIES}, sale_date, (count(*) FILTER ({IS_TEST}) OVER {DATE_ASC_WINDOW})::INT AS horizon_step, qty_sold,
            lag(coalesce(units, qty_sold), 7) OVER {DATE_ASC_WINDOW} AS lag_used,
            CASE WHEN horizon_step <= 7 THEN pred ELSE units END AS pred
        FROM forecast_all_series
        LEFT JOIN (SELECT {SERIES}, sale_date, pred AS units FROM recursive_forest_forecast) {USING_SERIES_DAY}
        QUALIFY {IS_TEST}
        """,
    )


def test_preview_and_unfiltered_chart(odd):
    odd.assert_equal(
        "forecast_preview",
        f"FROM forecast_all_series ORDER BY {SERIES}, sale_date LIMIT 10",
    )
    odd.assert_equal(
        "daily_actual_vs_forecast",
        """SELECT sale_date, count(*) AS series_count, sum(qty_sold) AS qty_sold, sum(pred) AS pred
        FROM forecast_all_series GROUP BY ALL""",
    )


def test_chart_totals(results):
    results.assert_equal(
        "forecast_chart_totals",
        f"""
        SELECT view_id, sale_date, count(*) AS series_count, sum(qty_sold) AS qty_sold, sum(pred) AS pred
        FROM ({uploads_sql.VIEW_LISTS}) JOIN forecast_all_series
            ON coalesce(list_contains(stores, store_id), true) AND coalesce(list_contains(products, product_id), true)
        GROUP BY ALL
        """,
    )


def test_error_by_calendar(results):
    results.assert_equal(
        "error_by_calendar",
        f"""
        SELECT season, day_of_week, holiday, count(*) AS test_rows, sum(qty_sold) AS actual_units,
            sum(pred) AS pred_units, avg(abs(pred - qty_sold)) AS mae, sqrt(avg((pred - qty_sold) ** 2)) AS rmse,
            avg(pred - qty_sold) AS mean_residual
        FROM forecast_all_series WHERE {IS_TEST} GROUP BY ALL
        """,
    )


def test_final_streaming_errors_match_backtest(results):
    results.assert_equal(
        "stream_forecast_errors",
        f"""
        SELECT {SERIES}, count(*) AS scored_rows, max(sale_date) AS last_date, sum(qty_sold) AS actual_units,
            sum(pred) AS pred_units, rmse, mae, wmape
        FROM forecast_all_series WHERE {IS_TEST} GROUP BY ALL
        """,
    )


def test_model_comparison(results):
    results.assert_equal(
        "model_comparison",
        f"""
        SELECT * EXCLUDE (errors),
            ['last_week', 'forest', 'inventory_forest', 'additive'][list_position(errors, list_min(errors))]
                AS best_model
        FROM (
            SELECT {SERIES}, test_rows, test_units, mae_last_week, mae_forest, mae_inventory_forest, mae_additive,
                [mae_last_week, mae_forest, mae_inventory_forest, mae_additive] AS errors
            FROM (
                SELECT {SERIES}, count(*) AS test_rows, sum(qty_sold) AS test_units, mae AS mae_forest
                FROM forecast_all_series WHERE {IS_TEST} GROUP BY ALL
            )
            JOIN (SELECT DISTINCT {SERIES}, mae AS mae_last_week FROM ({forecasts_sql.LAST_WEEK_BACKTEST}))
                {USING_SERIES}
            LEFT JOIN (SELECT DISTINCT {SERIES}, mae AS mae_additive FROM additive_forecast_study) {USING_SERIES}
            LEFT JOIN (
                SELECT {SERIES}, avg(abs(pred - qty_sold)) AS mae_inventory_forest
                FROM inventory_forest_study WHERE {IS_TEST} GROUP BY ALL
            ) {USING_SERIES}
        )
        """,
    )


def test_weather_value(results):
    results.assert_equal(
        "weather_value_study",
        f"""
        SELECT {SERIES}, count(*) FILTER ({IS_TEST}) AS test_rows, count(tavg) + count(wspd) > 0 AS has_weather,
            mae AS mae_with, CASE WHEN has_weather THEN blind ELSE mae END AS mae_without,
            coalesce(mae_without - mae, -1) AS weather_gain
        FROM forecast_all_series
        LEFT JOIN (SELECT {SERIES}, mae_without AS blind FROM weather_value_study) {USING_SERIES}
        GROUP BY {SERIES}, mae, blind
        """,
    )


def test_all_scenarios_are_returned_and_identical_inputs_get_same_prediction(results):
    results.assert_equal(
        "score_scenarios",
        f"""
        SELECT scenario_id, {SERIES}, sale_date,
            CASE WHEN ({SERIES}) IN (SELECT ({SERIES}) FROM ({features_sql.INVENTORY_TRAINING_SET})) THEN 'ok'
                WHEN ({SERIES}) IN (SELECT ({SERIES}) FROM model_input) THEN 'no_training_rows'
                ELSE 'unknown_series' END AS status,
            max(pred) OVER (PARTITION BY {SERIES}, sale_date, nullif(sale_lw, 'nan'), inv_eod) AS pred
        FROM scenarios LEFT JOIN (SELECT scenario_id, pred FROM score_scenarios) USING (scenario_id)
        """,
    )
    results.assert_always("(status = 'ok') = (pred IS NOT NULL)", "score_scenarios")


@pytest.mark.parametrize(
    "cutoff, end",
    [
        ("2021-12-31", "2022-03-31"),
        ("2022-03-31", "2022-06-30"),
        ("2022-06-30", "2022-09-30"),
    ],
)
def test_rolling_origin_excludes_data_after_its_test_quarter(results, cutoff, end):
    filtered_input_sql = f"(FROM model_input WHERE sale_date <= DATE '{end}')"
    status_sql = features_sql.SERIES_STATUS.replace("2022-06-30", cutoff).replace(
        "model_input", filtered_input_sql
    )
    columns = f"{SERIES}, status, clean_train_rows, test_rows"
    assert_same_rows(
        results.sql(
            f"SELECT {columns} FROM rolling_origin_backtest WHERE cutoff = DATE '{cutoff}'"
        ),
        results.sql(f"SELECT {columns} FROM ({status_sql})"),
    )


def test_last_rolling_origin_matches_standard_backtest(results):
    columns = f"{SERIES}, rmse, mae, wmape"
    assert_same_rows(
        results.sql(
            f"SELECT {columns} FROM rolling_origin_backtest WHERE cutoff = DATE '2022-06-30' AND mae >= 0"
        ),
        results.sql(f"SELECT DISTINCT {columns} FROM forecast_all_series"),
    )


def test_end_to_end_run_reports_every_prepared_series(results):
    status_sql = features_sql.SERIES_STATUS.replace("model_input", "prepared")
    columns = f"{SERIES}, status, clean_train_rows, test_rows"
    assert_same_rows(
        results.sql(f"SELECT {columns} FROM extract_to_forecast_run"),
        results.sql(
            f"WITH prepared AS ({sales_sql.PREPARE_SALES_HISTORY}) SELECT {columns} FROM ({status_sql})"
        ),
    )
    results.assert_always(
        """CASE status WHEN 'ok' THEN rmse >= mae AND pred_units = abs(floor(pred_units))
            ELSE coalesce(pred_units, rmse, mae, wmape) IS NULL END""",
        "extract_to_forecast_run",
    )


def test_stored_panel_forecast_matches_raw_extract_forecast(results):
    totals_sql = f"""
    SELECT {SERIES}, count(*) AS test_rows, sum(qty_sold) AS test_units, sum(pred) AS pred_units
    FROM stored_panel_forecast WHERE {IS_TEST} GROUP BY ALL
    """
    expected_sql = f"SELECT {SERIES}, test_rows, test_units, pred_units FROM extract_to_forecast_run WHERE status = 'ok'"
    assert_same_rows(results.sql(totals_sql), results.sql(expected_sql))


def test_named_series_study_matches_full_studies(results):
    results.assert_equal(
        "named_series_study",
        f"""
        SELECT {SERIES}, sale_date, own.vendor_id, own.vendor_name, own.inv_eod, own.qty_sold, pred_all AS forest_pred,
            wmape_train AS forest_wmape_train, wmape_test AS forest_wmape_test,
            by_trend.pred AS additive_pred, wmape AS additive_wmape
        FROM ({vendors_sql.VENDOR_ENRICHED_INPUT}) AS own SEMI JOIN scenarios {USING_SERIES}
        LEFT JOIN inventory_forest_study {USING_SERIES_DAY} LEFT JOIN additive_forecast_study AS by_trend {USING_SERIES_DAY}
        """,
    )


def test_selection_accuracy(results):
    results.assert_equal(
        "selection_accuracy",
        f"""
        WITH views AS (
            SELECT view_id, list_distinct(list(store_id)) AS stores, list_distinct(list(product_id)) AS products
            FROM chart_picks GROUP BY ALL
        ), series AS (
            SELECT {SERIES}, count(*) AS days, sum(qty_sold) AS sold, sum(pred) AS predicted,
                sum(abs(pred - qty_sold)) AS error, sum((pred - qty_sold) ** 2) AS squares
            FROM forecast_all_series WHERE sale_date BETWEEN '2022-08-01' AND '2022-08-31' GROUP BY ALL
        )
        SELECT view_id, count(days) AS series_count, coalesce(sum(days), 0)::BIGINT AS scored_rows,
            coalesce(sum(sold), 0) AS actual_units, coalesce(sum(predicted), 0) AS pred_units,
            sum(error) / sum(days) AS mae, sqrt(sum(squares) / sum(days)) AS rmse,
            CASE WHEN sum(sold) <> 0 THEN sum(error) / sum(sold) WHEN sum(error) > 0 THEN 100 END AS wmape,
            first(store_id ORDER BY error DESC, {SERIES}) AS worst_store_id,
            first(product_id ORDER BY error DESC, {SERIES}) AS worst_product_id
        FROM views LEFT JOIN series
            ON (stores = [] OR store_id IN stores) AND (products = [] OR product_id IN products)
        GROUP BY view_id
        """,
    )


def test_feature_importances_are_normalized(results):
    totals_sql = f"""(
        SELECT count(*) AS features, max(importance_rank) AS ranks, round(sum(importance), 9) AS total
        FROM forest_feature_importance FULL JOIN {OK_SERIES} {USING_SERIES} GROUP BY {SERIES}
    )"""
    results.assert_always(
        "features = 16 AND ranks = 16 AND total IN (0, 1)", totals_sql
    )


def test_stock_runout_uses_future_forecast(results):
    demand_sql = f"(SELECT {SERIES}, sum(pred) AS units FROM additive_future_forecast GROUP BY ALL)"
    results.assert_always(
        "demand_92 = units AND (shortfall_7 > 0) IS NOT DISTINCT FROM (days_covered < 7)",
        f"stock_runout_forecast FULL JOIN {demand_sql} {USING_SERIES}",
    )


def test_what_if_predictions_use_stored_forecast(results):
    def value_or_median_sql(feature: str) -> str:
        return f"if(days.sale_date IS NULL, medians.{feature}, days.{feature})"

    results.assert_equal(
        "what_if_from_stored_forecast",
        f"""
        SELECT scenario_id, {SERIES}, sale_date, coalesce(status, 'unknown_series') AS status,
            answers.* EXCLUDE (scenario_id)
        FROM scenarios LEFT JOIN ({features_sql.SERIES_STATUS}) {USING_SERIES} LEFT JOIN (
            SELECT scenario_id, {value_or_median_sql("tavg")} AS tavg_used, {value_or_median_sql("wspd")} AS wspd_used,
                if(isnan(sale_lw) IS false AND medians.sales_lag_7 NOT NULL, sale_lw, {value_or_median_sql("sales_lag_7")})
                    AS lag_used,
                if(days.sale_date NOT NULL AND lag_used IS NOT DISTINCT FROM days.sales_lag_7, stored, answered)
                    AS pred,
                inv_eod >= pred AS stock_suffices, stored AS forecast_pred, wmape
            FROM scenarios JOIN (SELECT DISTINCT {SERIES}, wmape FROM forecast_all_series) {USING_SERIES}
            JOIN (SELECT scenario_id, pred AS answered FROM what_if_from_stored_forecast WHERE pred NOT NULL)
                USING (scenario_id)
            JOIN (
                SELECT {SERIES}, median(COLUMNS('^(tavg|wspd|sales_lag_7)$'))
                FROM ({features_sql.TRAINING_SET}) GROUP BY ALL
            ) AS medians {USING_SERIES}
            LEFT JOIN ({features_sql.HOLDOUT_SET}) AS days {USING_SERIES_DAY}
            LEFT JOIN (SELECT {SERIES}, sale_date, pred AS stored FROM forecast_all_series WHERE {IS_TEST}) {USING_SERIES_DAY}
        ) AS answers USING (scenario_id)
        """,
    )


def test_prediction_intervals_contain_additive_forecast(results):
    results.assert_equal(
        "forecast_intervals",
        f"""
        SELECT {SERIES}, sale_date, study.qty_sold, study.yhat, yhat_lower, yhat_upper,
            study.qty_sold BETWEEN yhat_lower AND yhat_upper AS covered,
            avg(covered::INT) OVER {FULL_SERIES_WINDOW} AS coverage
        FROM additive_forecast_study AS study LEFT JOIN forecast_intervals {USING_SERIES_DAY} WHERE {IS_TEST}
        """,
    )
    has_valid_bounds = (
        "yhat_lower BETWEEN 0 AND yhat AND yhat <= yhat_upper AND isfinite(yhat_upper)"
    )
    results.assert_always(has_valid_bounds, "forecast_intervals")


def test_prediction_intervals_have_about_80_percent_coverage_and_bounded_pinball_loss(
    sample,
):
    def pinball_loss_sql(lower: str, upper: str) -> str:
        return f"""sum(greatest(0.1 * (qty_sold - {lower}), 0.9 * ({lower} - qty_sold))
            + greatest(0.9 * (qty_sold - {upper}), 0.1 * ({upper} - qty_sold)))"""

    (metrics,) = sample.sql(f"""
        SELECT avg(covered::INT) AS coverage,
            {pinball_loss_sql("yhat_lower", "yhat_upper")} / {pinball_loss_sql("own[1]", "own[2]")} AS loss
        FROM forecast_intervals JOIN (
            SELECT {SERIES}, quantile_cont(qty_sold, [0.1, 0.9]) AS own
            FROM ({HISTORY}) WHERE NOT {IS_TEST} GROUP BY ALL HAVING count(*) >= 365
        ) {USING_SERIES}
        """).to_pylist()
    assert 0.65 <= metrics["coverage"] <= 0.92 and metrics["loss"] <= 1.2
