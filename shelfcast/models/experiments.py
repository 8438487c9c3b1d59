"""Backtests of forecast reliability: rolling origin, recursive forecast, weather ablation and model comparison.

A failed fit is reported either in the series' status or through a `FailedSeriesWarning`.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lag,
    least,
    lit,
    struct,
    trunc,
    when,
)

from shelfcast.functions.quantities import round_units
from shelfcast.models import additive, forest
from shelfcast.models.baseline import last_week_forecast
from shelfcast.models.failures import store_fits
from shelfcast.models.forest import INVENTORY_FOREST, SEASONAL_FOREST, ForestModel
from shelfcast.models.per_series import collect_series_days, repartition_by_series
from shelfcast.operators.metrics import METRICS, mae
from shelfcast.operators.series import (
    LAGS,
    date_ordered_window,
    is_after,
    cumulative_window,
    full_series_window,
)
from shelfcast.schemas import SERIES, SERIES_DAY, STORE_MEASURES


def rolling_origin_backtest(
    history: DataFrame, cutoffs: Sequence[date], model: ForestModel = SEASONAL_FOREST
) -> DataFrame:
    """Return backtest status and error metrics per cutoff and series, testing to the end of the following quarter.

    Rows are replicated per cutoff after repartitioning by series, so the history is read and shuffled only once.
    """
    keys = [*SERIES, "cutoff"]
    horizon_end = add_months(trunc("cutoff", "quarter"), 6)
    exploded = repartition_by_series(history).withColumn(
        "cutoff", explode(lit(sorted(set(cutoffs))))
    )
    rows = forest.prepare_model_rows(
        exploded.filter(col("sale_date") < horizon_end),
        model.features,
        col("cutoff"),
        keys,
    )
    report = forest.series_report(forest.predict_rows(rows, model, keys), keys)
    return report.select(
        "cutoff",
        *SERIES,
        "status",
        "clean_train_rows",
        "test_rows",
        "test_units",
        *METRICS,
    )


def recursive_forecast(
    history: DataFrame, cutoff: date, model: ForestModel = SEASONAL_FOREST
) -> DataFrame:
    """Forecast the test period recursively, without using any sales after the cutoff."""
    rows = forest.prepare_model_rows(
        repartition_by_series(history), model.features, cutoff
    )
    predictions = forest.predict_rows(rows, model, recursive=True)
    _, lag_offset = LAGS[forest.FEEDBACK_LAG]
    step_columns = {
        "horizon_step": count_if("is_test").over(cumulative_window()).cast("int"),
        "lag_used": lag("pred", lag_offset).over(date_ordered_window()),
    }
    forecast = (
        predictions.filter(col("status").isin("ok", "failed"))
        .withColumns(step_columns)
        .filter("is_test")
    )
    days = forecast.select(
        *SERIES_DAY, "horizon_step", "qty_sold", "lag_used", "pred", "failure"
    )
    return (
        store_fits(days, "recursive-forecast").filter(isnull("failure")).drop("failure")
    )


def weather_value(
    history: DataFrame, cutoff: date, model: ForestModel = SEASONAL_FOREST
) -> DataFrame:
    """Compare each forecast series' MAE with and without weather features, on exactly the same rows.

    A series with no weather data is fitted only once, since both forests would be identical.
    """
    weather_measures = [
        name for name in model.features.measures if name in STORE_MEASURES
    ]
    other_measures = tuple(
        name for name in model.features.measures if name not in weather_measures
    )
    ablated_model = replace(
        model, features=replace(model.features, measures=other_measures)
    )
    has_weather = count(coalesce(*weather_measures)).over(full_series_window()) > 0
    rows = forest.prepare_model_rows(
        repartition_by_series(history).withColumn("has_weather", has_weather),
        model.features,
        cutoff,
    )
    inputs = [
        model.backtest_inputs().alias("informed"),
        ablated_model.backtest_inputs(only_if=col("has_weather")).alias("blind"),
    ]
    eligible = collect_series_days(
        rows.filter("status = 'ok'"), SERIES, *SERIES, "qty_sold", "is_test", *inputs
    )
    days = forest.predict_days(
        eligible.select("days"), {"informed": model, "blind": ablated_model}
    ).filter("is_test")
    mae_with = _forest_mae("informed")
    mae_ablated = _forest_mae("blind")
    mae_without = coalesce(mae_ablated, mae_with)
    series_metrics = days.groupBy(*SERIES).agg(
        count("*").alias("test_rows"),
        mae_ablated.isNotNull().alias("has_weather"),
        mae_with.alias("mae_with"),
        mae_without.alias("mae_without"),
        (mae_without - mae_with).alias("weather_gain"),
        F.max("failure").alias("failure"),
    )
    return (
        store_fits(series_metrics, "weather-value")
        .filter(isnull("failure"))
        .drop("failure")
    )


def compare_models(history: DataFrame, cutoff: date) -> DataFrame:
    """Return the MAE of four models and the best model for each forecastable series; ties go to the first model.

    The history is read and shuffled once, and a single task fits all models for a series. If a model fails on a
    series, its MAE for that series is null.
    """
    forests = {"forest": SEASONAL_FOREST, "inventory_forest": INVENTORY_FOREST}
    inputs = history.select(*SERIES_DAY, "qty_sold", "inv_eod", "tavg", "wspd")
    rows = last_week_forecast(repartition_by_series(inputs), cutoff)
    # Each forest flags and imputes rows differently, so its prepared inputs go in a separate struct column.
    for name, model in forests.items():
        model_struct = struct("status", model.backtest_inputs().alias("inputs")).alias(
            name
        )
        with_originals = rows.withColumn(
            "unimputed", struct(*rows.drop(*SERIES_DAY).columns)
        )
        rows = forest.prepare_model_rows(with_originals, model.features, cutoff).select(
            *SERIES_DAY, "unimputed.*", model_struct
        )

    def with_additive_fit(series: pa.Table) -> pa.Table:
        fitted = additive.fit_series(
            series.filter(pc.invert(series["is_test"]))
        ).to_struct_array()
        test_rows = series.filter(series["is_test"]).drop_columns("is_test")
        return test_rows.append_column(
            "additive", fitted.take(pa.repeat(0, len(test_rows)))
        )

    forest_inputs = [col(f"{name}.inputs").alias(name) for name in forests]
    passthrough_columns = ["qty_sold", "residual", is_after(cutoff).alias("is_test")]
    eligible = collect_series_days(
        rows.filter(col("forest.status") == "ok"),
        SERIES,
        *passthrough_columns,
        *forest_inputs,
    )
    days = forest.predict_days(eligible, forests).withColumnRenamed(
        "failure", "forest_failure"
    )
    schema = (
        days.drop("is_test")
        .schema.toNullable()
        .add("additive", additive.PARAMETERS_SCHEMA)
    )
    days = (
        days.groupBy(*SERIES)
        .applyInArrow(with_additive_fit, schema)
        .drop(*SERIES)
        .select("*", "additive.*")
    )
    mae_by_model = {
        "last_week": mae(col("residual")),
        **{name: _forest_mae(name) for name in forests},
        "additive": mae(col("yhat") - col("qty_sold")),
    }
    best_model = coalesce(
        *[
            when(error == least(*mae_by_model.values()), name)
            for name, error in mae_by_model.items()
        ]
    )
    series_metrics = (
        additive.with_components(days)
        .groupBy(*SERIES)
        .agg(
            count("*").alias("test_rows"),
            F.sum("qty_sold").alias("test_units"),
            *[error.alias(f"mae_{name}") for name, error in mae_by_model.items()],
            best_model.alias("best_model"),
            F.max(coalesce("forest_failure", "failure")).alias("failure"),
        )
    )
    return store_fits(series_metrics, "model-comparison").drop("failure")


def _forest_mae(prediction: str) -> Column:
    return mae(round_units(col(prediction)) - col("qty_sold"))
