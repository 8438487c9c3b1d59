"""Per-series random forest models.

MLlib fits one model per job, which does not scale to millions of series. Instead, Spark prepares all series
together and passes each one, a few hundred numeric rows, to `fit_series_forest` for the fitting step only.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    count_if,
    datediff,
    exists,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    size,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, StructType

from shelfcast.functions.quantities import round_units
from shelfcast.models.per_series import (
    collect_series_days,
    repartition_by_series,
    with_fit_columns,
)
from shelfcast.models.series_fit import pack_day_inputs, fit_series_forest
from shelfcast.models.trees import Forest
from shelfcast.operators.calendar_features import indicators
from shelfcast.operators.metrics import error_metrics, add_predictions_and_residuals
from shelfcast.operators.series import LAGS, full_series_window
from shelfcast.operators.training import (
    INVENTORY_FEATURES,
    SEASONAL_FEATURES,
    FeatureSet,
    impute_measures,
    flag_training_rows,
    backtest_status,
    add_indicators,
)
from shelfcast.schemas import NUMBER, SERIES, build_schema


@dataclass(frozen=True)
class ForestModel:
    """Random forest configuration. Every series starts from the same seed, so fits are independent of each other.

    ``fits_short_series`` also backtests series that have training rows, but no more training rows than test rows.
    """

    features: FeatureSet
    trees: int = 100
    max_depth: int | None = None
    feature_share: float = 1.0
    seed: int = 475
    fits_short_series: bool = False

    def __post_init__(self) -> None:
        if (
            self.trees < 1
            or not 0 < self.feature_share <= 1
            or (self.max_depth or 0) < 0
        ):
            raise ValueError(
                "A forest needs at least one tree, a feature share in (0, 1] and no negative depth."
            )

    def inputs(self, is_training: Column, needs_prediction: Column) -> Column:
        """Build the input struct for `fit` from a row that has all feature columns."""
        return pack_day_inputs(
            self.features.measures,
            list(indicators(self.features.calendar)),
            is_training,
            needs_prediction,
        )

    def backtest_inputs(
        self, *, in_sample: bool = False, only_if: Column | bool = True
    ) -> Column:
        """Build the `inputs` for a row from `prepare_model_rows`. Ineligible series get no training rows."""
        eligible_statuses = ("ok", "too_short") if self.fits_short_series else ("ok",)
        is_training = col("is_training")
        is_eligible = col("status").isin(*eligible_statuses) & only_if
        return self.inputs(
            is_training & is_eligible, col("is_test") | (is_training & in_sample)
        )

    def fit(self, spark: SparkSession, days: str, **options: Any) -> Column:
        """Apply `fit_series_forest` to an array column that holds one series' `inputs` in date order."""
        hyperparams = dict(
            trees=self.trees,
            seed=self.seed,
            feature_share=self.feature_share,
            max_depth=self.max_depth,
        )
        return fit_series_forest(
            spark,
            col(days),
            indicators=len(indicators(self.features.calendar)),
            **hyperparams,
            **options,
        )


SEASONAL_FOREST = ForestModel(SEASONAL_FEATURES)
INVENTORY_FOREST = ForestModel(
    INVENTORY_FEATURES, feature_share=0.5, fits_short_series=True
)

# Columns from `prepare_model_rows` that a backtest returns in addition to the keys and date.
MARKS = ["qty_sold", "is_training", "is_test", "status"]

# The lag feature that a recursive forecast fills with its own predictions.
FEEDBACK_LAG = "sales_lag_7"


def backtest(
    history: DataFrame, model: ForestModel, cutoff: date, *, in_sample: bool = False
) -> DataFrame:
    """Fit on the rows up to the cutoff and predict the later ones; see `predict_rows` for the output columns.

    Lags are computed before the train/test split, so test rows use actual sales from a week earlier and actual weather.
    """
    return predict_rows(
        prepare_model_rows(repartition_by_series(history), model.features, cutoff),
        model,
        in_sample=in_sample,
    )


def prepare_model_rows(
    history: DataFrame,
    features: FeatureSet,
    cutoff: date | Column,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Return every history row with train/test flags, imputed measures, all features and its series' ``status``."""
    series_window = full_series_window(keys)
    status = backtest_status(
        count_if("is_training").over(series_window),
        count_if("is_test").over(series_window),
    )
    # This order lets Spark compute the counts and the medians in the same window pass.
    imputed = impute_measures(
        flag_training_rows(history, features, cutoff, keys), features, keys
    )
    return add_indicators(imputed.withColumn("status", status), features)


def predict_rows(
    rows: DataFrame,
    model: ForestModel,
    keys: Sequence[str] = SERIES,
    *,
    in_sample: bool = False,
    recursive: bool = False,
) -> DataFrame:
    """Fit every eligible series from `prepare_model_rows` and return all rows with their keys, sales and flags, plus:

    ``prediction``: whole units for the test rows of fitted series and, with ``in_sample``, for their training rows.
    ``pred`` and ``residual``: the test predictions merged with the actual sales, and their residuals.
    ``status``: the series' status, or 'failed' with the reason in ``failure``.

    After the first week, a ``recursive`` forecast uses its own predictions as the previous week's sales.
    """
    options = (
        {
            "feedback": (
                model.features.columns.index(FEEDBACK_LAG),
                LAGS[FEEDBACK_LAG][1],
            )
        }
        if recursive
        else {}
    )
    series = collect_series_days(
        rows,
        keys,
        *keys,
        *MARKS,
        model.backtest_inputs(in_sample=in_sample).alias("prediction"),
    )
    days = predict_days(series.select("days"), {"prediction": model}, **options)
    predicted = days.select(*keys, "sale_date", *MARKS, "prediction", "failure")
    rounded = predicted.withColumns(
        {"prediction": round_units(col("prediction")), "status": _final_status()}
    )
    return add_predictions_and_residuals(
        rounded, when(col("is_test"), col("prediction"))
    )


def predict_days(
    series: DataFrame, models: Mapping[str, ForestModel], **options: Any
) -> DataFrame:
    """Fit each model to the series from `collect_series_days`, and explode the result back to one row per day.

    Each day struct holds a model's `ForestModel.inputs` in a field named after the model. In the output, that column
    holds the unrounded prediction instead. Rows also include the series' other columns and its first ``failure``.
    """
    fits = {
        name: model.fit(series.sparkSession, f"days.{name}", **options)
        for name, model in models.items()
    }
    series_columns = series.drop("days").columns
    day_fields = series.schema["days"].dataType.elementType.fieldNames()
    failure = coalesce(*[f"{name}.failure" for name in models]).alias("failure")
    zipped = inline(
        arrays_zip("days", *[col(f"{name}.predictions").alias(name) for name in models])
    )
    days = with_fit_columns(series, **fits).select(
        *series_columns, failure, zipped.alias("day", *models)
    )
    return days.select(
        *series_columns,
        *[f"day.{name}" for name in day_fields if name not in models],
        *models,
        "failure",
    )


def series_backtests(
    history: DataFrame,
    model: ForestModel,
    cutoff: date,
    *,
    in_sample: bool = False,
    keep_forests: bool = False,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Run `backtest` with one output row per series, which is much cheaper to store and join than daily rows.

    ``predictions`` has one element per calendar day starting at ``first_date``, null for days without a prediction.
    ``test_sales`` holds the test rows' sales at the same indices. With ``keep_forests``, ``forest`` holds the
    serialized model and ``trained_on`` a digest of its training rows.

    ``earlier`` is a previous result for the same model. A series whose training rows are unchanged reuses its stored
    forest instead of being refitted, so new and corrected test days only need scoring.
    """
    rows = prepare_model_rows(repartition_by_series(history), model.features, cutoff)
    inputs = model.backtest_inputs(in_sample=in_sample).alias("inputs")
    series = collect_series_days(
        rows, SERIES, "is_training", "is_test", inputs, shared=["status"]
    )
    options = {"keep": keep_forests}
    if earlier is not None:
        stored_forests = earlier.filter(isnotnull("forest")).select(
            *SERIES, "forest", "trained_on"
        )
        series, options["stored"] = series.join(stored_forests, SERIES, "left"), (
            col("forest"),
            col("trained_on"),
        )
    fitted = with_fit_columns(
        series, fit=model.fit(rows.sparkSession, "days.inputs", **options)
    )

    def is_output_day(day: Column, index: Column) -> Column:
        return (
            day["is_test"]
            | day["predictions"].isNotNull()
            | (index == size("days") - 1)
        )

    days = arrays_zip(
        "days.sale_date", "days.is_test", "days.inputs.qty_sold", "predictions"
    )
    with_output_days = fitted.select(*SERIES, "status", "days", "fit.*").withColumn(
        "shown", F.filter(days, is_output_day)
    )
    return with_output_days.select(
        *SERIES,
        _final_status().alias("status"),
        "failure",
        size(F.filter("days.is_training", lambda is_training: is_training))
        .cast("long")
        .alias("clean_train_rows"),
        get("shown", 0)["sale_date"].alias("first_date"),
        _reindex_by_calendar_day("shown", lambda day: day["predictions"]).alias(
            "predictions"
        ),
        _reindex_by_calendar_day(
            "shown", lambda day: when(day["is_test"], day["qty_sold"])
        ).alias("test_sales"),
        "forest",
        "trained_on",
    )


def with_predictions(history: DataFrame, backtests: DataFrame) -> DataFrame:
    """Return the history of series fitted by `series_backtests`, with ``prediction``, ``pred`` and ``residual``."""
    fitted = backtests.filter(exists("predictions", lambda value: value.isNotNull()))
    day_index = datediff("sale_date", "first_date")
    # Unlike a sort-merge join, a hash join preserves row order. Its build side holds one row per series in a partition.
    rows = history.join(fitted.hint("shuffle_hash"), SERIES)
    rows = rows.withColumn("prediction", round_units(get("predictions", day_index)))
    scored = add_predictions_and_residuals(
        rows, when(get("test_sales", day_index).isNotNull(), col("prediction"))
    )
    return scored.select(*history.columns, "prediction", "pred", "residual")


def backtest_report(backtests: DataFrame) -> DataFrame:
    """Build the equivalent of `series_report` from the output of `series_backtests`."""
    days = backtests.select(
        "*",
        inline(arrays_zip("predictions", "test_sales")).alias("prediction", "qty_sold"),
    )
    days = days.withColumns(
        {"prediction": round_units(col("prediction")), "is_test": isnotnull("qty_sold")}
    )
    return _build_report(
        add_predictions_and_residuals(days, col("prediction")),
        SERIES,
        F.max("clean_train_rows"),
    )


def series_report(predictions: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Aggregate `predict_rows` output to one row per series. Skipped and failed series have null error metrics."""
    return _build_report(predictions, keys, count_if("is_training"))


def _build_report(
    predictions: DataFrame, keys: Sequence[str], clean_train_rows: Column
) -> DataFrame:
    is_test = col("is_test")
    return predictions.groupBy(*keys, "status", "failure").agg(
        clean_train_rows.alias("clean_train_rows"),
        count_if(is_test).alias("test_rows"),
        F.sum(when(is_test, col("qty_sold")).otherwise(0.0)).alias("test_units"),
        F.sum(when(is_test, col("prediction"))).alias("pred_units"),
        *error_metrics(),
    )


def fit_forests(
    training: DataFrame, model: ForestModel, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Fit each series in a training set and return one row with its serialized ``forest`` or its ``failure``."""
    series = collect_series_days(
        training, keys, model.inputs(lit(True), lit(False)).alias("inputs")
    )
    fitted = with_fit_columns(
        series, fit=model.fit(training.sparkSession, "days.inputs", keep=True)
    )
    return fitted.select(*keys, "fit.forest", "fit.failure")


def apply_forests(
    rows: DataFrame,
    forests: DataFrame,
    model: ForestModel,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Score ``rows`` with forests from `fit_forests`, replacing the feature columns with a whole-unit ``prediction``.

    The prediction is null for series without a forest. Uses a cogroup because a join would copy a forest of about
    70 kB onto every row.
    """
    features = model.features.columns
    passthrough_columns = rows.drop(*features).columns

    def predict_group(group: pa.Table, stored_forest: pa.Table) -> pa.Table:
        prediction = pa.nulls(len(group), pa.float64())
        if len(group) and len(stored_forest):
            feature_matrix = np.column_stack(
                [group[name].to_numpy() for name in features]
            ).astype(float)
            prediction = pa.array(
                Forest.from_bytes(stored_forest["forest"][0].as_py()).predict(
                    feature_matrix
                )
            )
        return group.select(passthrough_columns).append_column("prediction", prediction)

    fitted = forests.filter(isnotnull("forest")).select(*keys, "forest")
    cogrouped = rows.groupBy(*keys).cogroup(fitted.groupBy(*keys))
    predicted = cogrouped.applyInArrow(
        predict_group,
        _build_output_schema(rows, passthrough_columns, prediction=NUMBER),
    )
    return predicted.withColumn("prediction", round_units(col("prediction")))


def _final_status() -> Column:
    return when(isnotnull("failure"), "failed").otherwise(col("status"))


def _reindex_by_calendar_day(days: str, value: Callable[[Column], Column]) -> Column:
    """Map ``value`` over a date-ordered array of days, inserting a null for each missing calendar day between them."""

    def pad_gap(day: Column, index: Column) -> Column:
        gap_days = zeroifnull(
            datediff(day["sale_date"], get(days, index - 1)["sale_date"]) - 1
        )
        return concat(array_repeat(lit(None).cast(NUMBER), gap_days), array(value(day)))

    return flatten(transform(days, pad_gap))


def _build_output_schema(
    rows: DataFrame, kept: Sequence[str], **added: DataType
) -> StructType:
    return build_schema(**{name: rows.schema[name].dataType for name in kept}, **added)
