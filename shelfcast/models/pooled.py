"""A single distributed MLlib forest trained on all series, including those too short for a per-series model."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, isnotnull, lit, when

from shelfcast.functions.quantities import round_units
from shelfcast.models.forest import ForestModel, prepare_model_rows
from shelfcast.operators.metrics import add_predictions_and_residuals
from shelfcast.operators.series import full_series_window
from shelfcast.operators.training import SEASONAL_FEATURES
from shelfcast.schemas import SERIES, SERIES_DAY
from shelfcast.session import checkpoint, get_fixed_partition_count

# Tree count and depth bound the size of the model that MLlib sends to every executor, regardless of data volume.
POOLED_FOREST = ForestModel(SEASONAL_FEATURES, trees=20, max_depth=8)

# Enough bins to separate the few best-selling series, which have the largest errors.
_MAX_BINS = 128

# Fills measures that are missing for a series. It is below any real value, so one split can isolate these rows.
_MISSING_VALUE_SENTINEL = -1e9


def pooled_forecast(
    history: DataFrame, cutoff: date, model: ForestModel = POOLED_FOREST
) -> DataFrame:
    """Return the test rows of every series that has training rows, with ``pred`` and ``residual``.

    Each series is encoded by its mean training sales; its ids are never used as features.
    """
    # MLlib samples per partition, so fixed partitioning makes the fit reproducible.
    num_partitions = get_fixed_partition_count(history.sparkSession)
    series_mean = avg(when(col("is_training"), col("qty_sold"))).over(
        full_series_window()
    )
    feature_columns = [*model.features.columns, "series_mean"]
    rows = checkpoint(
        prepare_model_rows(
            history.repartition(num_partitions, *SERIES), model.features, cutoff
        )
        .withColumn("series_mean", series_mean)
        .filter(col("is_training") | (col("is_test") & isnotnull("series_mean")))
        .select(*SERIES_DAY, "qty_sold", "is_test", *feature_columns)
        .fillna(_MISSING_VALUE_SENTINEL, list(model.features.measures))
    )
    assembled = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(rows)
    test_rows = assembled.filter("is_test")
    if test_rows.isEmpty():
        predicted = test_rows.withColumn("prediction", lit(0.0))
    else:
        predicted = (
            _build_regressor(model)
            .fit(assembled.filter(~col("is_test")))
            .transform(test_rows)
        )
    scored = add_predictions_and_residuals(predicted, round_units(col("prediction")))
    return scored.select(*SERIES_DAY, "qty_sold", "pred", "residual")


def _build_regressor(model: ForestModel) -> RandomForestRegressor:
    if model.max_depth is None:
        raise ValueError(
            "A pooled forest needs a max_depth; without one it would grow with the data."
        )
    return RandomForestRegressor(
        labelCol="qty_sold",
        numTrees=model.trees,
        maxDepth=model.max_depth,
        featureSubsetStrategy=str(float(model.feature_share)),
        maxBins=_MAX_BINS,
        seed=model.seed,
    )
