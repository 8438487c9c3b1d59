"""Arithmetic on quantities that propagates nulls and never raises on division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    percentile_approx,
    rint,
    try_divide,
    when,
)

# Sentinel for an infinite error ratio (nonzero error with zero sales) in published forecasts.
INFINITE_RATIO = 100.0

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# Scale factors of the two binary fixed-point grids that reproducible_mean sums on.
_COARSE_GRID = 2.0**20
_FINE_GRID = 2.0**54


def clamp_nonnegative(value: Column) -> Column:
    """Replace negative values with 0. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)


def floor_at_sales(value: Column, units_sold: Column) -> Column:
    """Clamp ``value`` to at least ``units_sold``, preserving nulls."""
    return when(value < units_sold, units_sold).otherwise(value)


def zip_share(units_sold: Column, zip_units: Column) -> Column:
    """Return ``units_sold`` as a share of the zip code's units, capped at 1, or null if there are no units."""
    return try_divide(units_sold, floor_at_sales(zip_units, units_sold))


def round_units(prediction: Column) -> Column:
    """Round to whole units using round-half-to-even so that totals are not biased upward."""
    return rint(prediction)


def error_ratio(error: Column, actual: Column) -> Column:
    """Return the error per unit sold: infinity for a positive error with zero sales, null if both are zero."""
    return when((actual == 0) & (error > 0), math.inf).otherwise(
        try_divide(error, actual)
    )


def cap_infinite(ratio: Column, replacement: float = INFINITE_RATIO) -> Column:
    """Replace positive or negative infinity with ``replacement``."""
    return when(F.abs(ratio) == math.inf, replacement).otherwise(ratio)


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is finite, or null if it is null. NaN is false because Spark sorts it above infinity."""
    return F.abs(value) < math.inf


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def yes_no(condition: Column) -> Column:
    """Return 'Yes' if the condition is true and 'No' if it is false or null."""
    return when(condition, "Yes").otherwise("No")


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that match the condition, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, value)), lit(0.0))


def approx_quantile(value: Column, probabilities: float | list[float]) -> Column:
    """Compute one or more approximate quantiles using a sketch that stays small regardless of group size."""
    return percentile_approx(value, probabilities, _QUANTILE_ACCURACY)


def reproducible_mean(value: Column) -> Column:
    """Compute the mean of the non-null values, with a bitwise identical result for any row order.

    A plain sum of doubles depends on row order after a shuffle, and a last-bit difference in a feature can
    change a decision tree split. Each value is therefore split into two parts on fixed binary grids, whose
    sums are exact (Demmel and Nguyen, *Fast Reproducible Floating-Point Summation*, 2013). This holds for up
    to a million values of the magnitude found in weather data; beyond that, it is as accurate as a plain mean.
    """
    fraction = value % 1.0
    residual = fraction - rint(fraction * _COARSE_GRID) / _COARSE_GRID
    total = F.sum(value - residual) + F.sum(rint(residual * _FINE_GRID)) / _FINE_GRID
    return try_divide(total, count(value))
