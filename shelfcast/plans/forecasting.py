"""Forecasting jobs that turn an uploaded history into per-series backtests, chart data and what-if predictions."""

import logging
import math
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.defaults import CUTOFF
from shelfcast.models import additive, forest, reports, what_if
from shelfcast.models.failures import failed_series, warn_of_failures
from shelfcast.models.forest import INVENTORY_FOREST, SEASONAL_FOREST, ForestModel
from shelfcast.models.per_series import (
    get_series_partition_count,
    series_tasks,
    repartition_by_series,
)
from shelfcast.models.scenarios import score_scenarios
from shelfcast.models.stored import FittedForests
from shelfcast.operators.cleaning import gather_series
from shelfcast.operators.ordering import first_stores, preview
from shelfcast.operators.restocking import (
    QUARTER_DAYS,
    build_restocking_list,
    compute_stock_on_hand,
)
from shelfcast.operators.revisions import series_changes
from shelfcast.operators.series import fill_attributes, filter_active_series
from shelfcast.operators.training import FeatureSet
from shelfcast.operators.vendors import join_daily_suppliers
from shelfcast.operators.views import view_totals
from shelfcast.plans.run import JobRun
from shelfcast.schemas import (
    CHART_PICKS,
    MODEL_INPUT,
    SCENARIOS,
    SERIES,
    SERIES_DAY,
    SUPPLIERS,
    VENDOR_INFO,
)
from shelfcast.session import scoped_settings
from shelfcast.sources.folders import Folder
from shelfcast.sources.outputs import read_published, read_publish_metadata
from shelfcast.sources.tables import deduplicate_history, read_table

log = logging.getLogger(__name__)

# Each task writes one file per forecast month, so small buckets are coalesced up to this many series per task.
_SERIES_PER_WRITER = 160

# A task keeps this many monthly partition files open, and falls back to sorting by month only if there are more.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "26"}


def forecast_upload(
    spark: SparkSession,
    upload_path: str,
    output_dir: str,
    cutoff: date = CUTOFF,
    model: ForestModel = SEASONAL_FOREST,
    keep_models: bool = False,
) -> JobRun:
    """Write ``forecast``, the forest backtest of every eligible series, and its first ten rows as ``preview``.

    ``series_report`` lists each series' status and error metrics, or the reason it was skipped or failed. With
    ``keep_models`` the forests are also persisted, at about 70 kB each, for scoring what-if scenarios later.
    """
    upload = read_table(spark, upload_path, MODEL_INPUT)
    run = JobRun(
        spark,
        output_dir,
        [upload_path],
        cutoff=cutoff,
        model=model,
        keep_models=keep_models,
    )
    with series_tasks(upload) as num_partitions:
        run_forecast_stages(
            run,
            stage_by_series(run, deduplicate_history(upload, num_partitions)),
            cutoff,
            model,
            keep_models,
        )
    return run


def update_forecast(
    spark: SparkSession,
    upload_path: str,
    earlier_dir: str,
    output_dir: str,
    cutoff: date = CUTOFF,
    model: ForestModel = SEASONAL_FOREST,
    keep_models: bool = False,
) -> JobRun:
    """Write the tables of `forecast_upload` for a corrected upload, refitting only the series that changed.

    ``earlier_dir`` is the output folder of a forecast or an update with the same settings. A series reuses its
    previous fit if its model inputs are unchanged, and ``series_changes`` records which series changed. If the models
    were persisted, a series that differs only in its test period also reuses its forest, so an append-only upload
    needs no refitting. Series are fitted independently, so the tables match those of a full recompute.
    """
    upload = read_table(spark, upload_path, MODEL_INPUT)
    prev_history_dir, prev_fits_dir = (
        Folder(spark, earlier_dir) / name for name in ("series_history", "predictions")
    )
    run = JobRun(
        spark,
        output_dir,
        [upload_path, prev_fits_dir.path],
        cutoff=cutoff,
        model=model,
        keep_models=keep_models,
    )
    run.insist_on_settings_of(prev_fits_dir)
    with series_tasks(
        upload, read_publish_metadata(prev_fits_dir)["buckets"]
    ) as num_partitions:
        history = stage_by_series(run, deduplicate_history(upload, num_partitions))
        fits = refit_changed_series(
            run, history, prev_history_dir, prev_fits_dir, cutoff, model, keep_models
        )
        run_forecast_stages(run, history, cutoff, model, keep_models, fits)
    return run


def refit_changed_series(
    run: JobRun,
    history: DataFrame,
    prev_history_dir: Folder,
    prev_fits_dir: Folder,
    cutoff: date,
    model: ForestModel,
    keep_models: bool,
) -> DataFrame:
    """Write ``series_changes`` and return the history's `series_backtests`, reusing previous fits where possible."""
    changes = series_changes(
        read_published(prev_history_dir), history, model.features.sources
    )
    unchanged = stage_by_series(run, changes, "series_changes").where(
        col("change") == "unchanged"
    )
    changed_history = history.join(unchanged, SERIES, "left_anti")
    prev_fits = read_published(prev_fits_dir)
    prev_forests = (
        prev_fits.join(unchanged, SERIES, "left_anti") if keep_models else None
    )
    new_fits = forest.series_backtests(
        changed_history, model, cutoff, keep_forests=keep_models, earlier=prev_forests
    )
    return new_fits.unionByName(prev_fits.join(unchanged, SERIES, "left_semi"))


def stage_by_series(
    run: JobRun, history: DataFrame, table_name: str = "series_history"
) -> DataFrame:
    """Write a history bucketed by series and sorted by date.

    This way the upload is read and deduplicated only once. Feature computation, model fitting and the join of the
    results back to the daily rows all run per bucket, without a shuffle.
    """
    return run.stage(
        table_name,
        repartition_by_series(history),
        buckets=get_series_partition_count(history.sparkSession),
    )


def run_forecast_stages(
    run: JobRun,
    history: DataFrame,
    cutoff: date,
    model: ForestModel,
    keep_models: bool = False,
    fits: DataFrame | None = None,
) -> DataFrame:
    """Run the stages of `forecast_upload` on a table from `stage_by_series`, and return the forecast.

    Every series is fitted unless precomputed `series_backtests` are passed as ``fits``.
    """
    if fits is None:
        fits = forest.series_backtests(history, model, cutoff, keep_forests=keep_models)
    backtests = _stage_fits(run, "predictions", fits)
    num_writers = math.ceil(max(run.row_counts["predictions"], 1) / _SERIES_PER_WRITER)
    report = forest.backtest_report(backtests)
    with scoped_settings(
        history.sparkSession, _CONCURRENT_WRITER_SETTINGS
    ), run.meanwhile(series_report=report):
        forecast_table = reports.seasonal_forest_table(history, backtests)
        forecast = run.stage(
            "forecast", forecast_table.coalesce(num_writers), by_month=True
        )
    _log_status_counts(run)
    if keep_models:
        profiles = what_if.series_profiles(history, backtests, model.features, cutoff)
        run.stage("series_profiles", profiles, features=asdict(model.features))
    preview_pdf = (
        run.stage("preview", preview(first_stores(forecast))).toArrow().to_pandas()
    )
    log.info(
        "The forecast begins:\n%s", preview_pdf.to_string(index=False, max_colwidth=24)
    )
    return forecast


def study_inventory_forest(
    spark: SparkSession,
    history_path: str,
    vendors_path: str,
    output_dir: str,
    cutoff: date = CUTOFF,
    model: ForestModel = INVENTORY_FOREST,
) -> JobRun:
    """Write ``study``, which compares the inventory forest's training and test errors, and ``series_report``."""
    upload = read_table(spark, history_path, MODEL_INPUT)
    vendors = read_table(spark, vendors_path, VENDOR_INFO)
    run = JobRun(
        spark, output_dir, [history_path, vendors_path], cutoff=cutoff, model=model
    )
    with series_tasks(upload) as num_partitions:
        history = _stage_vendor_enriched_history(
            run, deduplicate_history(upload, num_partitions), vendors
        )
        backtests = _stage_fits(
            run,
            "predictions",
            forest.series_backtests(history, model, cutoff, in_sample=True),
        )
        with run.meanwhile(series_report=forest.backtest_report(backtests)):
            run.stage("study", reports.inventory_forest_table(history, backtests))
    _log_status_counts(run)
    return run


def study_additive_model(
    spark: SparkSession,
    history_path: str,
    vendors_path: str,
    output_dir: str,
    cutoff: date = CUTOFF,
) -> JobRun:
    """Write ``study``, the trend-plus-seasonality backtest, with the fitted ``models`` and ``failed_series``."""
    upload = read_table(spark, history_path, MODEL_INPUT)
    vendors = read_table(spark, vendors_path, VENDOR_INFO)
    run = JobRun(
        spark, output_dir, [history_path, vendors_path], cutoff=cutoff, model="additive"
    )
    with series_tasks(upload) as num_partitions:
        history = _stage_vendor_enriched_history(
            run, deduplicate_history(upload, num_partitions), vendors
        )
        models = _stage_fits(
            run, "models", additive.fit_backtest_models(history, cutoff)
        )
        with run.meanwhile(failed_series=failed_series(models)):
            run.stage("study", reports.additive_table(history, models))
    return run


def forecast_ranges(
    spark: SparkSession,
    upload_path: str,
    output_dir: str,
    cutoff: date = CUTOFF,
    width: float = additive.INTERVAL_WIDTH,
) -> JobRun:
    """Write ``intervals``: the additive model's prediction interval for each test day, and the observed coverage.

    ``width`` is the target coverage, as a fraction of days. Also writes ``models`` and ``failed_series``.
    """
    sales = read_table(spark, upload_path, MODEL_INPUT).select(*SERIES_DAY, "qty_sold")
    run = JobRun(
        spark, output_dir, [upload_path], cutoff=cutoff, model="additive", width=width
    )
    history = stage_by_series(run, deduplicate_history(sales))
    models = _stage_fits(
        run, "models", additive.fit_backtest_models(history, cutoff, width)
    )
    run.stage("failed_series", failed_series(models))
    run.stage("intervals", additive.forecast_intervals(history, models))
    return run


def plan_restocking(
    spark: SparkSession, upload_path: str, output_dir: str, cutoff: date = CUTOFF
) -> JobRun:
    """Write ``restocking``: each active series' projected stockout and its unit shortfall for the coming week.

    Demand comes from the additive model. Also writes the fitted ``models`` and ``failed_series``.
    """
    history = deduplicate_history(read_table(spark, upload_path, MODEL_INPUT))
    run = JobRun(
        spark,
        output_dir,
        [upload_path],
        cutoff=cutoff,
        model="additive on the whole history",
    )
    history = stage_by_series(run, history.select(*SERIES_DAY, "qty_sold", "inv_eod"))
    models = _stage_fits(
        run, "models", additive.fit_additive(filter_active_series(history, cutoff))
    )
    run.stage("failed_series", failed_series(models))
    run.stage(
        "restocking",
        build_restocking_list(
            compute_stock_on_hand(history),
            additive.forecast_days_ahead(models, QUARTER_DAYS),
        ),
    )
    return run


def chart_views(
    spark: SparkSession, forecast_path: str, picks_path: str, output_dir: str
) -> JobRun:
    """Write ``view_totals``: daily actual and forecast units for every saved view, from a stored forecast."""
    selections = read_table(spark, picks_path, CHART_PICKS)
    run = JobRun(spark, output_dir, [forecast_path, picks_path])
    run.stage(
        "view_totals",
        view_totals(read_published(Folder(spark, forecast_path)), selections),
    )
    return run


def answer_scenarios(
    spark: SparkSession,
    upload_path: str,
    scenarios_path: str,
    output_dir: str,
    cutoff: date = CUTOFF,
    model: ForestModel = INVENTORY_FOREST,
) -> JobRun:
    """Write ``answers``: the predicted demand for every what-if scenario, or the reason it could not be scored."""
    upload = read_table(spark, upload_path, MODEL_INPUT)
    scenarios = read_table(spark, scenarios_path, SCENARIOS)
    run = JobRun(
        spark, output_dir, [upload_path, scenarios_path], cutoff=cutoff, model=model
    )
    run.stage("answers", score_scenarios(upload, scenarios, cutoff, model))
    return run


def answer_from_forecast(
    spark: SparkSession, forecast_dir: str, scenarios_path: str, output_dir: str
) -> JobRun:
    """Write ``answers``: every what-if scenario scored by a completed forecast's forests, alongside that forecast.

    ``forecast_dir`` is the output folder of a forecast run with ``keep_models``. No models are refitted.
    """
    profiles_dir, forests_dir = (
        Folder(spark, forecast_dir) / name
        for name in ("series_profiles", "predictions")
    )
    # The profiles are written after the forecast, so they serve as its completion marker.
    if not profiles_dir.exists():
        raise FileNotFoundError(
            f"{forecast_dir} holds no finished forecast with models. Forecast with --keep-models."
        )
    scenarios = read_table(spark, scenarios_path, SCENARIOS)
    features = FeatureSet(**read_publish_metadata(profiles_dir)["features"])
    run = JobRun(spark, output_dir, [profiles_dir.path, scenarios_path])
    answers = what_if.answer_from_forests(
        scenarios, read_published(profiles_dir), read_published(forests_dir), features
    )
    run.stage("answers", answers)
    return run


def load_or_fit_forests(
    spark: SparkSession,
    upload_path: str,
    output_dir: str,
    cutoff: date = CUTOFF,
    model: ForestModel = SEASONAL_FOREST,
) -> FittedForests:
    """Load the forests of `forecast_upload` from the output folder, fitting them first if they don't exist yet."""
    upload = read_table(spark, upload_path, MODEL_INPUT)
    run = JobRun(spark, output_dir, [upload_path], cutoff=cutoff, model=model)
    with series_tasks(upload) as num_partitions:
        fitted = FittedForests.fit(
            deduplicate_history(upload, num_partitions), model, cutoff
        )
        forests = _stage_fits(run, "forests", fitted.forests)
        failed = run.stage("failed_series", failed_series(forests))
        contexts = run.stage(
            "contexts", fitted.contexts.join(failed, SERIES, "left_anti")
        )
    return FittedForests(
        forests,
        contexts,
        model,
        cutoff,
        read_publish_metadata(run.folder / "forests")["buckets"],
    )


def _stage_vendor_enriched_history(
    run: JobRun, history: DataFrame, vendors: DataFrame
) -> DataFrame:
    """Enrich like `enrich_vendor` and write bucketed by series. Gaps are filled on read, which needs no shuffle."""
    return fill_attributes(
        stage_by_series(run, join_daily_suppliers(history, gather_series(vendors))),
        SUPPLIERS,
    )


def _stage_fits(run: JobRun, table_name: str, fits: DataFrame) -> DataFrame:
    """Write one row per series, bucketed like the history, and warn the caller if any fit failed."""
    staged = run.stage(
        table_name, fits, buckets=get_series_partition_count(fits.sparkSession)
    )
    warn_of_failures(run.folder / table_name)
    return staged


def _log_status_counts(run: JobRun) -> None:
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Series by status: %s",
            dict(run["series_report"].groupBy("status").count().collect()),
        )
