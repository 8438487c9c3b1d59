"""Autocorrelation of each series' sales, used to choose the lags for a model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    avg,
    col,
    concat,
    count,
    element_at,
    greatest,
    lit,
    posexplode,
    reverse,
    size,
    transform,
    try_divide,
    when,
    zip_with,
)

from shelfcast.operators.series import date_ordered_window, full_series_window
from shelfcast.schemas import SERIES

# Correlations below this magnitude are floating-point noise.
EPSILON = 1e-9


def compute_autocorrelation(history_df: DataFrame, max_lag: int = 28) -> DataFrame:
    """Compute the autocorrelation (``acf``) and partial autocorrelation (``pacf``) of sales per series and lag.

    Lags are measured in rows. Both values are null if sales are constant or the series is too short for the lag.
    """
    lags = range(1, max_lag + 1)
    deviation = col("deviation")
    products = {
        f"product_{lag}": deviation
        * F.lag(deviation, lag, 0.0).over(date_ordered_window())
        for lag in lags
    }
    correlations = array(
        *[try_divide(F.sum(name), F.sum(deviation * deviation)) for name in products]
    )
    has_variance = F.min("qty_sold") < F.max("qty_sold")
    series_df = (
        history_df.withColumn(
            "deviation", col("qty_sold") - avg("qty_sold").over(full_series_window())
        )
        .withColumns(products)
        .groupBy(*SERIES)
        .agg(
            count("*").alias("rows"),
            has_variance.alias("varies"),
            correlations.alias("acf"),
        )
        .withColumn("pacf", _compute_pacf(col("acf")))
    )
    lag = col("place") + 1
    pair_count = greatest(col("rows") - lag, lit(0))

    def clean_corr(name: str) -> Column:
        value = when(F.abs(col("at")[name]) < EPSILON, 0.0).otherwise(col("at")[name])
        return when(col("varies") & (pair_count > 0), value).alias(name)

    lags_df = series_df.select(
        *SERIES,
        "rows",
        "varies",
        posexplode(arrays_zip("acf", "pacf")).alias("place", "at"),
    )
    return lags_df.select(
        *SERIES,
        lag.alias("lag_rows"),
        pair_count.alias("pair_count"),
        clean_corr("acf"),
        clean_corr("pacf"),
    )


def _compute_pacf(acf: Column) -> Column:
    """Compute the PACF, the last Yule-Walker coefficient of each order, with the Durbin-Levinson recursion."""

    def dot(weights: Column, values: Column) -> Column:
        return aggregate(
            zip_with(weights, values, lambda a, b: a * b),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    def solve_next_order(solutions: Column, correlation: Column) -> Column:
        coeffs = element_at(solutions, -1)
        acf_prefix = F.slice(acf, 1, size(coeffs))
        last_coeff = try_divide(
            correlation - dot(coeffs, reverse(acf_prefix)), 1 - dot(coeffs, acf_prefix)
        )

        def update_coeffs(last_coeff: Column) -> Column:
            updated = zip_with(
                coeffs,
                reverse(coeffs),
                lambda coeff, rev_coeff: coeff - last_coeff * rev_coeff,
            )
            return array_append(updated, last_coeff)

        return concat(solutions, transform(array(last_coeff), update_coeffs))

    solutions = aggregate(
        acf, array(array()).cast("array<array<double>>"), solve_next_order
    )
    return transform(
        F.slice(solutions, 2, size(acf)), lambda coeffs: element_at(coeffs, -1)
    )
