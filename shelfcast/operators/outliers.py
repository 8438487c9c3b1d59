"""Outlier detection with Tukey's fences: values more than 1.5 interquartile ranges (IQR) beyond the quartiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, percentile, when

from shelfcast.operators.series import full_series_window
from shelfcast.schemas import SERIES

QUARTILES = [0.25, 0.75]
IQR_MULTIPLIER = 1.5
FENCE_COLUMNS = ["q1", "q3", "lower_fence", "upper_fence"]


def compute_fences_from_quartiles(
    df: DataFrame, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Replace the two-element array ``quartiles`` with ``q1``, ``q3``, ``lower_fence`` and ``upper_fence``."""
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]
    fences = [q1, q3, q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)]
    return df.withColumns(dict(zip(FENCE_COLUMNS, fences))).drop("quartiles")


def add_iqr_fences(
    history: DataFrame,
    value: Column,
    keys: Sequence[str] = SERIES,
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Add the exact, linearly interpolated quartiles and fences of each series' non-null values to all of its rows."""
    quartiles = percentile(value, QUARTILES).over(full_series_window(keys))
    return compute_fences_from_quartiles(
        history.withColumn("quartiles", quartiles), multiplier
    )


def is_within_fences(column: str = "qty_sold") -> Column:
    """Return whether the value lies between the lower and upper fences, inclusive."""
    return col(column).between(col("lower_fence"), col("upper_fence"))


def replace_outliers_with_zero(
    history: DataFrame, column: str = "qty_sold", output_column: str = "qty_treated"
) -> DataFrame:
    """Add ``is_outlier`` and ``output_column``, a copy of ``column`` with outliers set to 0. No rows are dropped."""
    is_outlier = ~is_within_fences(column)
    new_columns = {
        "is_outlier": is_outlier,
        output_column: when(is_outlier, 0.0).otherwise(col(column)),
    }
    return (
        add_iqr_fences(history, col(column))
        .withColumns(new_columns)
        .drop(*FENCE_COLUMNS)
    )
