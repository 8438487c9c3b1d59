"""Jobs filtered to a planner's selected dates, stores and products. An empty list or omitted date means no filter."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exists, isnotnull, isnull, lit, when

from shelfcast.defaults import CUTOFF
from shelfcast.models import additive, forest, reports
from shelfcast.models.failures import warn_of_failures
from shelfcast.models.forest import INVENTORY_FOREST, ForestModel
from shelfcast.models.per_series import (
    get_series_partition_count,
    series_tasks,
    repartition_by_series,
)
from shelfcast.operators.cleaning import gather_series
from shelfcast.operators.ordering import sort_rows
from shelfcast.operators.series import is_after, get_requested_history
from shelfcast.operators.vendors import enrich_vendor
from shelfcast.operators.views import (
    filter_selection,
    compute_view_accuracy,
    view_totals,
)
from shelfcast.plans.run import JobRun
from shelfcast.schemas import (
    CHART_PICKS,
    MODEL_INPUT,
    SERIES,
    SERIES_DAY,
    SERIES_LIST,
    VENDOR_INFO,
)
from shelfcast.sources.csv_files import SchemaError
from shelfcast.sources.folders import Folder
from shelfcast.sources.outputs import read_published
from shelfcast.sources.tables import read_date_range, read_table


def view_upload(
    spark: SparkSession,
    upload_path: str,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
    stores: Sequence[int] = (),
    products: Sequence[int] = (),
) -> JobRun:
    """Write ``view``: the upload filtered to the selected dates, stores and products, numbered in date order."""
    selected_df = filter_selection(
        read_date_range(spark, upload_path, MODEL_INPUT, start, end), stores, products
    )
    run = JobRun(
        spark,
        output_dir,
        [upload_path],
        start=start,
        end=end,
        stores=stores,
        products=products,
    )
    run.stage("view", sort_rows(selected_df, ["sale_date", *SERIES]))
    return run


def score_selections(
    spark: SparkSession,
    forecast_path: str,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
    stores: Sequence[int] = (),
    products: Sequence[int] = (),
    picks_path: str | None = None,
    cutoff: date = CUTOFF,
    chart: bool = False,
) -> JobRun:
    """Write ``accuracy``: a stored forecast's error on the selected test days, and the series with the largest error.

    The table has one row per saved view in ``picks_path``, or otherwise a single row for the given stores and
    products. With ``chart``, their daily actual and forecast units are written to ``view_totals``. No models are
    refitted, and only the selected months of the forecast are read.
    """
    forecast_df = filter_selection(
        read_published(Folder(spark, forecast_path), start, end), stores, products
    )
    unfiltered_view_df = spark.range(1).toDF("view_id").to(CHART_PICKS.schema)
    views_df = (
        read_table(spark, picks_path, CHART_PICKS) if picks_path else unfiltered_view_df
    )
    inputs = [forecast_path, picks_path] if picks_path else [forecast_path]
    run = JobRun(
        spark,
        output_dir,
        inputs,
        start=start,
        end=end,
        stores=stores,
        products=products,
        cutoff=cutoff,
    )
    run.stage(
        "accuracy",
        compute_view_accuracy(forecast_df.filter(is_after(cutoff)), views_df),
    )
    if chart:
        run.stage("view_totals", view_totals(forecast_df, views_df))
    return run


def study_named_series(
    spark: SparkSession,
    upload_path: str,
    vendors_path: str,
    output_dir: str,
    store: int | None = None,
    product: int | None = None,
    series_path: str | None = None,
    history_only: bool = False,
    cutoff: date = CUTOFF,
    model: ForestModel = INVENTORY_FOREST,
) -> JobRun:
    """Write ``history`` and both models' backtests (``study``) for one store-product pair or a table of pairs.

    Only the requested series are fitted, and ``history_only`` skips fitting. ``series_report`` gives each series'
    status per model: 'unknown' if the series was not found, otherwise 'ok', 'failed' or 'left_out'.
    """
    upload_df, vendors_df = read_table(spark, upload_path, MODEL_INPUT), read_table(
        spark, vendors_path, VENDOR_INFO
    )
    inputs = [upload_path, vendors_path]
    if series_path and store is None and product is None:
        requested_df = read_table(spark, series_path, SERIES_LIST).distinct()
        inputs.append(series_path)
    elif not series_path and None not in (store, product):
        requested_df = (
            spark.range(1)
            .select(lit(store).cast("long"), lit(product).cast("long"))
            .toDF(*SERIES)
        )
        upload_df, vendors_df = (
            filter_selection(df, [store], [product]) for df in (upload_df, vendors_df)
        )
    else:
        raise SchemaError(
            "Name either one store and one product, or a table of series."
        )
    run = JobRun(
        spark,
        output_dir,
        inputs,
        store=store,
        product=product,
        cutoff=cutoff,
        model=model,
    )
    matched_vendors_df = vendors_df.join(requested_df, SERIES, "left_semi")
    with series_tasks(
        upload_df.join(requested_df, SERIES, "left_semi")
    ) as num_partitions:
        run_bucketed_stage = partial(
            run.stage, buckets=get_series_partition_count(spark)
        )
        history_df = get_requested_history(upload_df, requested_df, num_partitions)
        history_df = run_bucketed_stage(
            "history",
            repartition_by_series(
                enrich_vendor(history_df, gather_series(matched_vendors_df))
            ),
        )
        if not history_only:
            backtests_df = run_bucketed_stage(
                "predictions",
                forest.series_backtests(history_df, model, cutoff, in_sample=True),
            )
            models_df = run_bucketed_stage(
                "models", additive.fit_backtest_models(history_df, cutoff)
            )
            for stage_name in ("predictions", "models"):
                warn_of_failures(run.folder / stage_name)
            run.stage(
                "series_report",
                _build_requested_series_report(requested_df, backtests_df, models_df),
            )
            run.stage(
                "study", _join_model_forecasts(history_df, backtests_df, models_df)
            )
    return run


def _join_model_forecasts(
    history_df: DataFrame, backtests_df: DataFrame, models_df: DataFrame
) -> DataFrame:
    forest_df = reports.inventory_forest_table(history_df, backtests_df).selectExpr(
        *SERIES_DAY,
        "pred_all AS forest_pred",
        "wmape_train AS forest_wmape_train",
        "wmape_test AS forest_wmape_test",
    )
    additive_df = reports.additive_table(history_df, models_df)
    additive_df = additive_df.selectExpr(
        *SERIES_DAY, "pred AS additive_pred", "wmape AS additive_wmape"
    )
    actuals_df = history_df.select(
        *SERIES_DAY, "vendor_id", "vendor_name", "inv_eod", "qty_sold"
    )
    return actuals_df.join(forest_df, SERIES_DAY, "left").join(
        additive_df, SERIES_DAY, "left"
    )


def _build_requested_series_report(
    requested_df: DataFrame, backtests_df: DataFrame, models_df: DataFrame
) -> DataFrame:
    has_predictions = exists("predictions", lambda value: value.isNotNull())
    for model_name, results_df, is_fitted in (
        ("forest", backtests_df, has_predictions),
        ("additive", models_df, lit(True)),
    ):
        status = (
            when(isnotnull("failure"), "failed")
            .when(is_fitted, "ok")
            .otherwise("left_out")
        )
        status_df = results_df.select(
            *SERIES,
            status.alias(f"{model_name}_status"),
            col("failure").alias(f"{model_name}_failure"),
        )
        requested_df = requested_df.join(status_df, SERIES, "left")
    default_status = when(isnull("forest_status"), "unknown").otherwise("left_out")
    return requested_df.withColumns(
        {
            column: coalesce(column, default_status)
            for column in ("forest_status", "additive_status")
        }
    )
