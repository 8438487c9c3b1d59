"""Compare forests trained on executors with `train_forest`. All data is synthetic."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql.functions import col, lit

from shelfcast.models.per_series import collect_series_days
from shelfcast.models.series_fit import pack_day_inputs, fit_series_forest
from shelfcast.models.trees import Forest, train_forest
from tests.support import day

MEASURES = ["unused", "smooth", "steps", "lag"]
INDICATORS = [f"weekday_{i}" for i in range(7)]
NEW_DAYS = 17


def make_features_and_labels(num_training_rows: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(num_training_rows)
    num_rows = num_training_rows + NEW_DAYS
    weekday = rng.integers(7, size=num_rows)
    continuous = rng.normal(size=num_rows)
    discrete = rng.normal(size=num_rows).round()
    labels = np.round(
        continuous**2 + discrete + 3 * (weekday > 4) + rng.random(num_rows), 1
    )
    return (
        np.column_stack(
            [
                np.full(num_rows, np.nan),
                continuous,
                discrete,
                np.roll(labels, 7),
                np.eye(7)[weekday],
            ]
        ),
        labels,
    )


def fit(spark, features: np.ndarray, labels: np.ndarray, **options) -> Row:
    """Train on all but the last `NEW_DAYS` rows, predict the held-out rows, and return the fit result."""
    dates = [day(offset) for offset in range(NEW_DAYS - len(labels) + 1, NEW_DAYS + 1)]
    columns = dict(zip(MEASURES, features.T)) | dict(
        zip(INDICATORS, features.T[len(MEASURES) :].astype("int32"))
    )
    input_df = spark.createDataFrame(
        pa.table(columns | {"sale_date": dates, "qty_sold": labels})
    ).repartition(3)
    is_holdout = col("sale_date") > day(0)
    series_df = collect_series_days(
        input_df,
        [],
        pack_day_inputs(MEASURES, INDICATORS, ~is_holdout, is_holdout).alias("inputs"),
    )
    return series_df.select(
        fit_series_forest(
            spark, col("days.inputs"), indicators=len(INDICATORS), **options
        )
    ).first()[0]


@pytest.mark.parametrize(
    "rows, settings",
    [
        (300, {"trees": 100, "seed": 475}),
        (301, {"trees": 100, "seed": 475, "feature_share": 0.5}),
        (40, {"trees": 301, "seed": 1, "feature_share": 0.01, "max_depth": 3}),
        (2601, {"trees": 30, "seed": 2}),
        (9, {"trees": 7, "seed": 3, "max_depth": 0}),
        (1, {"trees": 9, "seed": 4}),
    ],
)
def test_forests_and_predictions_match_reference_exactly(spark, rows, settings):
    features, labels = make_features_and_labels(rows)
    gains = np.zeros(features.shape[1])
    expected = train_forest(features[:rows], labels[:rows], gains=gains, **settings)
    pruned_fit, full_fit = (
        fit(spark, features, labels, keep=keep, weigh=keep, **settings)
        for keep in (False, True)
    )
    assert all(map(np.array_equal, Forest.from_bytes(bytes(full_fit.forest)), expected))
    assert (
        pruned_fit.predictions
        == full_fit.predictions
        == [None] * rows + list(expected.predict(features[rows:]))
    )
    assert full_fit.gains == pytest.approx(list(gains), rel=1e-12)
    assert (
        pruned_fit.forest,
        pruned_fit.trained_on,
        pruned_fit.gains,
        pruned_fit.failure,
    ) == (None,) * 4


def test_recursive_forecast_uses_rounded_predictions_as_weekly_lag(spark):
    features, labels = make_features_and_labels(80)
    predictions = fit(
        spark, features, labels, trees=20, seed=1, feedback=(MEASURES.index("lag"), 7)
    ).predictions[80:]
    features[87:, MEASURES.index("lag")] = np.rint(predictions[:-7])
    assert predictions == list(
        train_forest(features[:80], labels[:80], trees=20, seed=1).predict(
            features[80:]
        )
    )


def test_python_serialized_forests_are_reused_only_when_digest_matches(spark):
    features, labels = make_features_and_labels(50)
    stored_forest, retrained_forest = (
        train_forest(features[:50], labels[:50], trees=5, seed=seed) for seed in (1, 2)
    )
    legacy_bytes = zlib.compress(
        stored_forest.value.astype("<f8").tobytes()
        + stored_forest.feature.astype("<i2").tobytes()
    )
    digest = hashlib.sha256(features[:50].tobytes() + labels[:50].tobytes()).digest()
    for serialized, stored_digest, expected_forest in (
        (stored_forest.to_bytes(), digest, stored_forest),
        (legacy_bytes, digest, stored_forest),
        (legacy_bytes, b"other", retrained_forest),
    ):
        result = fit(
            spark,
            features,
            labels,
            trees=5,
            seed=2,
            stored=(lit(serialized), lit(stored_digest)),
        )
        assert result.predictions[50:] == list(expected_forest.predict(features[50:]))


@pytest.mark.parametrize("value", [np.inf, np.nan])
def test_non_finite_feature_reports_failure_without_raising(spark, value):
    features, labels = make_features_and_labels(20)
    features[3, 1] = value
    result = fit(spark, features, labels, trees=2, seed=1)
    assert "missing or infinite" in result.failure and result.predictions == [
        None
    ] * len(labels)
