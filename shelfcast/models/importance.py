"""Feature importance for the per-series forests."""

from datetime import date
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    desc,
    get,
    inline,
    isnull,
    lit,
    rank,
    size,
    struct,
    try_divide,
    zeroifnull,
)

from shelfcast.models.failures import store_fits
from shelfcast.models.forest import SEASONAL_FOREST, ForestModel, prepare_model_rows
from shelfcast.models.per_series import (
    collect_series_days,
    repartition_by_series,
    with_fit_columns,
)
from shelfcast.schemas import SERIES


def feature_importance(
    history: DataFrame, cutoff: date, model: ForestModel = SEASONAL_FOREST
) -> DataFrame:
    """Return each feature's share of the forest's total squared error reduction, per forecastable series.

    All importances are 0 if no split reduces the error. Features are ranked by descending importance, with ties
    broken by name. Failed series are excluded and reported through a `FailedSeriesWarning`.
    """
    feature_names = model.features.columns

    def build_feature_stats(index: int, name: str) -> Column:
        distinct_count = (
            size(array_distinct(array_compact(f"days.{name}")))
            .cast("long")
            .alias("distinct_values")
        )
        return struct(
            lit(name).alias("feature_name"),
            distinct_count,
            get("fit.gains", index).alias("gain"),
        )

    rows = prepare_model_rows(
        repartition_by_series(history), model.features, cutoff
    ).filter("is_training AND status = 'ok'")
    # Adding 0 normalizes -0.0 to 0.0.
    features = [(col(name) + 0).alias(name) for name in feature_names]
    training = collect_series_days(
        rows, SERIES, *features, model.inputs(lit(True), lit(False)).alias("inputs")
    )
    fitted = with_fit_columns(
        training, fit=model.fit(history.sparkSession, "days.inputs", weigh=True)
    )
    gains = fitted.select(
        *SERIES,
        inline(array(*starmap(build_feature_stats, enumerate(feature_names)))),
        "fit.failure",
    )
    gains = store_fits(gains, "feature-gains").filter(isnull("failure")).drop("failure")
    series_window = Window.partitionBy(*SERIES)
    importances = gains.withColumn(
        "importance", zeroifnull(try_divide("gain", F.sum("gain").over(series_window)))
    ).drop("gain")
    return importances.withColumn(
        "importance_rank",
        rank().over(series_window.orderBy(desc("importance"), "feature_name")),
    )
