"""Training and holdout set preparation for the random forest models.

Every step is a column expression or a window over the series. Rows are flagged rather than filtered, so training
rows, test rows and each series' status all come from one shuffle and one sort.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    first,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile,
    struct,
    when,
)

from shelfcast.functions.quantities import sum_where, yes_no
from shelfcast.operators.calendar_features import (
    indicators,
    one_hot_encode,
    add_calendar_features,
)
from shelfcast.operators.outliers import FENCE_COLUMNS, add_iqr_fences, is_within_fences
from shelfcast.operators.series import (
    LAGS,
    is_after,
    add_lag_features,
    full_series_window,
)
from shelfcast.schemas import SERIES, SERIES_DAY


@dataclass(frozen=True)
class FeatureSet:
    """A model's input features: numeric ``measures`` (history columns or lags) and one-hot ``calendar`` columns.

    If both quartiles of a slow-moving product are 0, every sale is an outlier and the model learns to
    predict 0. Set ``drop_outliers`` to false to keep those sales.
    """

    measures: tuple[str, ...]
    calendar: tuple[str, ...]
    drop_outliers: bool = True

    @property
    def columns(self) -> list[str]:
        return [*self.measures, *indicators(self.calendar)]

    @property
    def sources(self) -> list[str]:
        """The history columns, other than the date, needed to derive the label and features."""
        return sorted(
            {
                "qty_sold",
                *(LAGS[name][0] if name in LAGS else name for name in self.measures),
            }
        )


SEASONAL_FEATURES = FeatureSet(
    ("tavg", "wspd", "sales_lag_7"), ("day_of_week", "holiday", "season")
)
INVENTORY_FEATURES = FeatureSet(
    ("tavg", "wspd", "sales_lag_7", "inv_eod_lag_7"), ("day_of_week", "holiday")
)


def add_train_test_split(history: DataFrame, cutoff: date) -> DataFrame:
    """Add ``rec_type``: 'Train' up to and including the cutoff, 'Test' after it."""
    return history.withColumn(
        "rec_type", when(is_after(cutoff), "Test").otherwise("Train")
    )


def count_train_test_rows(history: DataFrame, cutoff: date) -> DataFrame:
    """Count training and test rows, before any cleaning, for each series that has training rows.

    ``more_train`` indicates whether the series has test rows and its training rows outnumber them.
    """
    train_rows = col("train_rows")
    test_rows = col("test_rows")
    return (
        history.groupBy(*SERIES)
        .agg(
            count_if(~is_after(cutoff)).alias("train_rows"),
            count_if(is_after(cutoff)).alias("test_rows"),
        )
        .filter(train_rows > 0)
        .withColumn("more_train", yes_no((test_rows > 0) & (train_rows > test_rows)))
    )


def add_lags(
    history: DataFrame, features: FeatureSet, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Add the feature set's lag features."""
    return add_lag_features(
        history, [name for name in features.measures if name in LAGS], keys
    )


def add_indicators(df: DataFrame, features: FeatureSet) -> DataFrame:
    """Add the feature set's one-hot encoded calendar features."""
    return one_hot_encode(add_calendar_features(df), features.calendar)


def flag_training_rows(
    history: DataFrame,
    features: FeatureSet,
    cutoff: date | Column,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Add lag features, per-series outlier fences and three flags to every history row.

    ``is_test``: the row is after the cutoff. ``is_complete``: it is not a test row and has no null measures.
    Measures that are null for the whole series are ignored, so a series without weather loses features rather than
    rows. ``is_training``: it is complete and, with ``drop_outliers``, its sales lie within the fences computed from
    the complete rows.
    """
    present_or_unused = [
        isnotnull(name) | (count(name).over(full_series_window(keys)) == 0)
        for name in features.measures
    ]
    flags = {
        "is_test": is_after(cutoff),
        "is_complete": reduce(and_, present_or_unused, ~is_after(cutoff)),
    }
    flagged = add_lags(history, features, keys).withColumns(flags)
    is_complete = col("is_complete")
    with_fences = add_iqr_fences(flagged, when(is_complete, col("qty_sold")), keys)
    return with_fences.withColumn(
        "is_training",
        is_complete & is_within_fences() if features.drop_outliers else is_complete,
    )


def training_median(measure: str) -> Column:
    """Return an aggregate expression for the exact median of a measure over rows flagged ``is_training``."""
    return percentile(when(col("is_training"), col(measure)), 0.5)


def impute_measures(
    flagged: DataFrame, features: FeatureSet, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Fill null measures with the series' training medians, flagging the affected rows as ``imputed``.

    A measure that is null for the whole series has no median and stays null.
    """
    medians = {
        f"median_{name}": training_median(name).over(full_series_window(keys))
        for name in features.measures
    }
    filled = {name: coalesce(name, f"median_{name}") for name in features.measures}
    is_imputed = reduce(
        or_, (isnull(name) & isnotnull(f"median_{name}") for name in features.measures)
    )
    return (
        flagged.withColumns(medians)
        .withColumns(filled | {"imputed": is_imputed})
        .drop(*medians)
    )


def build_training_set(flagged: DataFrame, features: FeatureSet) -> DataFrame:
    """Return the label and features of the training rows."""
    training_rows = add_indicators(flagged.filter("is_training"), features)
    return training_rows.select(*SERIES_DAY, "qty_sold", *features.columns)


def holdout_set(flagged: DataFrame, features: FeatureSet) -> DataFrame:
    """Return all test rows of the series that have training rows, with missing measures imputed."""
    with_trained_flag = flagged.withColumn(
        "is_trained", bool_or("is_training").over(full_series_window())
    )
    holdout_rows = impute_measures(with_trained_flag, features).filter(
        col("is_test") & col("is_trained")
    )
    return add_indicators(holdout_rows, features).select(
        *SERIES_DAY, "qty_sold", *features.columns, "imputed"
    )


def backtest_status(clean_train_rows: Column, test_rows: Column) -> Column:
    """Return 'ok' if the series can be backtested, otherwise the reason: 'no_test_rows' or 'too_short'."""
    return (
        when(test_rows == 0, "no_test_rows")
        .when(clean_train_rows <= test_rows, "too_short")
        .otherwise("ok")
    )


def compute_series_status(flagged: DataFrame) -> DataFrame:
    """Compute the row counts and backtest status of each series."""
    clean_train_rows = count_if("is_training")
    test_rows = count_if("is_test")
    return flagged.groupBy(*SERIES).agg(
        count_if(~col("is_test")).alias("train_rows"),
        clean_train_rows.alias("clean_train_rows"),
        test_rows.alias("test_rows"),
        backtest_status(clean_train_rows, test_rows).alias("status"),
    )


def build_outlier_report(flagged: DataFrame) -> DataFrame:
    """Report each series' fences, with the count and total units of the outliers among its complete rows."""
    return (
        flagged.filter("is_complete")
        .groupBy(*SERIES)
        .agg(
            count("*").alias("complete_rows"),
            *[first(name).alias(name) for name in FENCE_COLUMNS],
            count_if(~is_within_fences()).alias("outlier_rows"),
            sum_where(~is_within_fences(), col("qty_sold")).alias("outlier_units"),
        )
    )


def compute_feature_availability(
    history: DataFrame, features: FeatureSet, cutoff: date
) -> DataFrame:
    """Count non-null training and test values per series and measure. A measure is usable if it has at least one."""
    counts = [
        struct(
            lit(name).alias("feature"),
            count_if(isnotnull(name) & ~is_after(cutoff)).alias("train_values"),
            count_if(isnotnull(name) & is_after(cutoff)).alias("test_values"),
            (count(name) > 0).alias("usable"),
        )
        for name in features.measures
    ]
    per_series = (
        add_lags(history, features)
        .groupBy(*SERIES)
        .agg(array(*counts).alias("features"))
    )
    return per_series.select(*SERIES, inline("features"))
