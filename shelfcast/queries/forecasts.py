"""Queries for demand forecasting and forecast evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from shelfcast.defaults import CUTOFF
from shelfcast.models import additive, experiments, forest, reports, scenarios
from shelfcast.models.baseline import last_week_forecast
from shelfcast.models.failures import store_fits
from shelfcast.models.forest import INVENTORY_FOREST, SEASONAL_FOREST
from shelfcast.models.importance import feature_importance
from shelfcast.models.per_series import series_tasks
from shelfcast.models.pooled import pooled_forecast
from shelfcast.models.stationarity import compute_stationarity
from shelfcast.operators import metrics, views
from shelfcast.operators.metrics import METRICS
from shelfcast.operators.ordering import preview
from shelfcast.operators.restocking import QUARTER_DAYS
from shelfcast.operators.training import add_train_test_split
from shelfcast.plans import forecasting, selections
from shelfcast.plans.end_to_end import extract_to_forecast, panel_to_forecast
from shelfcast.plans.refresh import refresh_panel
from shelfcast.schemas import (
    CHART_PICKS,
    MODEL_INPUT,
    RAW_SALES,
    SCENARIOS,
    SERIES,
    SERIES_DAY,
    STATION_WEATHER,
    STATIONS,
    VENDOR_INFO,
)
from shelfcast.session import new_run_folder
from shelfcast.sources.tables import deduplicate_history, load, load_history, table_path

# Quarter-end cutoff dates for the rolling-origin backtest.
ROLLING_CUTOFFS = [date(2021, 12, 31), date(2022, 3, 31), date(2022, 6, 30)]

# The month of the test period used to evaluate saved views.
SCORED_START = date(2022, 8, 1)
SCORED_END = date(2022, 8, 31)


def last_week_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the seasonal naive (same day last week) forecast per series as a baseline for trained models."""
    metrics_df = metrics.add_series_metrics(
        last_week_forecast(
            add_train_test_split(load_history(spark, data_dir), CUTOFF), CUTOFF
        )
    )
    return metrics_df.select(
        *SERIES_DAY, "rec_type", "qty_sold", "pred", "residual", *METRICS
    )


def error_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the seasonal naive forecast's error and bias overall and by state, store and product."""
    return metrics.compute_error_rollup(
        last_week_forecast(load_history(spark, data_dir), CUTOFF)
    )


def forecast_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecasting pipeline: a random forest backtest of every eligible series in the upload."""
    output_dir = new_run_folder(spark, "forecast")
    return forecasting.forecast_upload(
        spark, table_path(data_dir, MODEL_INPUT), output_dir
    )["forecast"]


def forecast_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten forecast rows, ordered by store, product and date, as a quick sanity check."""
    return preview(forecast_all_series(spark, data_dir))


def daily_actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily actual and forecast units across all forecast series, for the unfiltered chart."""
    return views.daily_actual_vs_forecast(_load_seasonal_forecast(spark, data_dir))


def forecast_chart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily actual and forecast totals for every saved view from a single persisted forecast."""
    return views.view_totals(
        _load_seasonal_forecast(spark, data_dir), load(spark, data_dir, CHART_PICKS)
    )


def error_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the random forest's error and bias by weekday, season and holiday."""
    return metrics.error_by_calendar(_load_seasonal_forecast(spark, data_dir))


def inventory_forest_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the inventory study: fit an inventory-aware random forest per series and report train and test error."""
    input_paths = [table_path(data_dir, table) for table in (MODEL_INPUT, VENDOR_INFO)]
    return forecasting.study_inventory_forest(
        spark, *input_paths, new_run_folder(spark, "inventory-study")
    )["study"]


def forest_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the inventory-aware random forest's totals with actual sales to measure forecast bias."""
    upload_df = load(spark, data_dir, MODEL_INPUT)
    with series_tasks(upload_df) as num_partitions:
        predictions_df = forest.backtest(
            deduplicate_history(upload_df, num_partitions),
            INVENTORY_FOREST,
            CUTOFF,
            in_sample=True,
        )
        return reports.forecast_bias(predictions_df)


def additive_forecast_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the additive (trend plus seasonality) study: forecast each series from dates alone and evaluate it."""
    input_paths = [table_path(data_dir, table) for table in (MODEL_INPUT, VENDOR_INFO)]
    return forecasting.study_additive_model(
        spark, *input_paths, new_run_folder(spark, "additive-study")
    )["study"]


def additive_future_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next quarter for every active series, decomposed into trend and seasonality."""
    return additive.future_forecast(load_history(spark, data_dir), CUTOFF, QUARTER_DAYS)


def pooled_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the test period with a single random forest trained on all series, including short ones."""
    metrics_df = metrics.add_series_metrics(
        pooled_forecast(load_history(spark, data_dir), CUTOFF)
    )
    return metrics_df.select(*SERIES_DAY, "qty_sold", "pred", "mae")


def recursive_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the test period recursively from the cutoff, feeding predictions back in place of actual sales."""
    with series_tasks(load(spark, data_dir, MODEL_INPUT)):
        return experiments.recursive_forecast(load_history(spark, data_dir), CUTOFF)


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the random forest at three quarter-end cutoffs to check that accuracy is stable over time."""
    with series_tasks(load(spark, data_dir, MODEL_INPUT)):
        return experiments.rolling_origin_backtest(
            load_history(spark, data_dir), ROLLING_CUTOFFS
        )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both random forests, the additive model and the baseline on the same test days and report the best."""
    with series_tasks(load(spark, data_dir, MODEL_INPUT)):
        return experiments.compare_models(load_history(spark, data_dir), CUTOFF)


def weather_value_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much temperature and wind features improve the random forest forecast for each series."""
    with series_tasks(load(spark, data_dir, MODEL_INPUT)):
        return experiments.weather_value(load_history(spark, data_dir), CUTOFF)


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict demand for each what-if scenario's store, product and date, given last week's sales and stock."""
    with series_tasks(load(spark, data_dir, MODEL_INPUT)):
        return scenarios.score_scenarios(
            load(spark, data_dir, MODEL_INPUT), load(spark, data_dir, SCENARIOS), CUTOFF
        )


def extract_to_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run weather, preparation and forecasting as one restartable job and return a summary row per series."""
    input_paths = [
        table_path(data_dir, table) for table in (RAW_SALES, STATIONS, STATION_WEATHER)
    ]
    report_df = extract_to_forecast(
        spark, *input_paths, new_run_folder(spark, "extract-to-forecast")
    )["series_report"]
    return report_df.select(
        *SERIES,
        "status",
        "clean_train_rows",
        "test_rows",
        "test_units",
        "pred_units",
        *METRICS,
    )


def stored_panel_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract's files into a persisted panel and return the daily forecast built from it."""
    run_dir = new_run_folder(spark, "panel-to-forecast")
    raw_path, *weather_paths = (
        table_path(data_dir, table) for table in (RAW_SALES, STATIONS, STATION_WEATHER)
    )
    refresh_panel(spark, raw_path, f"{run_dir}/store")
    return panel_to_forecast(
        spark, f"{run_dir}/store", *weather_paths, f"{run_dir}/output"
    )["forecast"]


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute random forest feature importances per series to guide feature selection."""
    with series_tasks(load(spark, data_dir, MODEL_INPUT)):
        return feature_importance(load_history(spark, data_dir), CUTOFF)


def named_series_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine history, vendors and both studies' forecasts for only the series referenced by the scenarios."""
    upload_path, vendors_path, scenarios_path = (
        table_path(data_dir, table) for table in (MODEL_INPUT, VENDOR_INFO, SCENARIOS)
    )
    output_dir = new_run_folder(spark, "named-series")
    return selections.study_named_series(
        spark, upload_path, vendors_path, output_dir, series_path=scenarios_path
    )["study"]


def selection_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the persisted forecast's August error and the worst-performing series for every saved view."""
    run_dir = new_run_folder(spark, "selections")
    forecasting.forecast_upload(spark, table_path(data_dir, MODEL_INPUT), run_dir)
    filters = {
        "start": SCORED_START,
        "end": SCORED_END,
        "picks_path": table_path(data_dir, CHART_PICKS),
    }
    return selections.score_selections(
        spark, f"{run_dir}/forecast", f"{run_dir}/views", **filters
    )["accuracy"]


def stock_runout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the restocking list: each active series' projected stockout date and next week's unit shortfall."""
    output_dir = new_run_folder(spark, "restocking")
    return forecasting.plan_restocking(
        spark, table_path(data_dir, MODEL_INPUT), output_dir
    )["restocking"]


def what_if_from_stored_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each scenario with a forecast run's saved models, adding that day's forecast and the series' error."""
    run_dir = new_run_folder(spark, "what-if")
    scenarios_path = table_path(data_dir, SCENARIOS)
    forecasting.forecast_upload(
        spark, table_path(data_dir, MODEL_INPUT), run_dir, keep_models=True
    )
    return forecasting.answer_from_forecast(
        spark, run_dir, scenarios_path, f"{run_dir}/asked"
    )["answers"]


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additive model's 80% prediction intervals per test day and their coverage, to size safety stock."""
    output_dir = new_run_folder(spark, "intervals")
    return forecasting.forecast_ranges(
        spark, table_path(data_dir, MODEL_INPUT), output_dir
    )["intervals"]


def sales_stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each series' sales for stationarity to determine whether its model needs a trend."""
    return compute_stationarity(load_history(spark, data_dir))


def _load_seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    upload_df = load(spark, data_dir, MODEL_INPUT)
    with series_tasks(upload_df) as num_partitions:
        predictions_df = forest.backtest(
            deduplicate_history(upload_df, num_partitions), SEASONAL_FOREST, CUTOFF
        )
        eligible_df = predictions_df.filter(col("status").isin("ok", "failed"))
        persisted_df = store_fits(
            eligible_df.select(*SERIES_DAY, "qty_sold", "pred", "residual", "failure"),
            "seasonal-forecast",
        )
    return persisted_df.filter(isnull("failure"))
