"""Forecast error metrics. Only *scored* rows, those with a non-null ``residual``, contribute to them."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    grouping,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    when,
)

from shelfcast.functions.quantities import cap_infinite, error_ratio
from shelfcast.operators.calendar_features import add_calendar_labels
from shelfcast.operators.series import full_series_window

METRICS = ["rmse", "mae", "wmape"]

# Sufficient statistics for the metrics. Unlike the metrics, they are additive and can be updated incrementally.
ERROR_SUMS = [
    "scored_rows",
    "actual_units",
    "pred_units",
    "missed_rows",
    "absolute_error",
    "squared_error",
]

# The levels of compute_error_rollup below the total, mapped to their grouping columns.
ROLLUP_LEVELS = {"state": "store_state", "store": "store_id", "product": "product_id"}


def add_predictions_and_residuals(df: DataFrame, prediction: Column) -> DataFrame:
    """Add ``pred`` (the prediction, falling back to actual sales) and ``residual`` (prediction minus sales or null)."""
    return df.withColumns(
        {
            "pred": coalesce(prediction, col("qty_sold")),
            "residual": prediction - col("qty_sold"),
        }
    )


def mae(residual: Column, window: WindowSpec | None = None) -> Column:
    """Return the mean absolute error, as an aggregate or over a window."""
    return _apply_window(avg(F.abs(residual)), window)


def rmse(residual: Column, window: WindowSpec | None = None) -> Column:
    """Return the root mean squared error, clamped so that rounding cannot put it below the MAE for equal errors."""
    return greatest(
        sqrt(_apply_window(avg(residual * residual), window)), mae(residual, window)
    )


def wmape(residual: Column, window: WindowSpec | None = None) -> Column:
    """Return the absolute error per unit sold as a ratio, not a percentage; infinite if there is error but no sales."""
    scored_sales = when(residual.isNotNull(), col("qty_sold"))
    return error_ratio(
        _apply_window(F.sum(F.abs(residual)), window),
        _apply_window(F.sum(scored_sales), window),
    )


def error_metrics(
    window: WindowSpec | None = None, *, finite: bool = True
) -> list[Column]:
    """Return ``rmse``, ``mae`` and ``wmape`` of the ``residual`` column. With ``finite``, an infinite WMAPE is 100."""
    residual = col("residual")
    wmape_col = (
        cap_infinite(wmape(residual, window)) if finite else wmape(residual, window)
    )
    return [
        rmse(residual, window).alias("rmse"),
        mae(residual, window).alias("mae"),
        wmape_col.alias("wmape"),
    ]


def row_error_terms(prediction: Column) -> dict[str, Column]:
    """Return a row's contribution to each of the `ERROR_SUMS`, or zeros if the prediction is null."""
    abs_error = F.abs(prediction - col("qty_sold"))
    terms = [
        lit(1),
        col("qty_sold"),
        prediction,
        (abs_error > 0).cast("int"),
        abs_error,
        abs_error * abs_error,
    ]
    return {
        name: when(prediction.isNotNull(), term).otherwise(0)
        for name, term in zip(ERROR_SUMS, terms)
    }


def error_metrics_from_sums() -> list[Column]:
    """Compute the `error_metrics` from the `ERROR_SUMS` columns.

    Subtracting from the sums can leave floating-point residue, so the error is set to zero when ``missed_rows`` is 0.
    """
    abs_error, squared_error = (
        when(col("missed_rows") > 0, F.abs(name)).otherwise(0.0)
        for name in ("absolute_error", "squared_error")
    )
    mae_col = try_divide(abs_error, "scored_rows")
    rmse_col = greatest(sqrt(try_divide(squared_error, "scored_rows")), mae_col)
    wmape_col = cap_infinite(error_ratio(abs_error, col("actual_units")))
    return [rmse_col.alias("rmse"), mae_col.alias("mae"), wmape_col.alias("wmape")]


def add_series_metrics(history: DataFrame, *, finite: bool = True) -> DataFrame:
    """Add each series' metrics to all of its rows, including unscored ones."""
    return history.select("*", *error_metrics(full_series_window(), finite=finite))


def error_by_calendar(df: DataFrame) -> DataFrame:
    """Aggregate error and bias by season, weekday and holiday across all series."""
    residual = col("residual")
    return (
        add_calendar_labels(df.filter(residual.isNotNull()))
        .groupBy("season", "day_of_week", "holiday")
        .agg(
            count("*").alias("test_rows"),
            F.sum("qty_sold").alias("actual_units"),
            F.sum("pred").alias("pred_units"),
            mae(residual).alias("mae"),
            rmse(residual).alias("rmse"),
            avg(residual).alias("mean_residual"),
        )
    )


def compute_error_rollup(df: DataFrame) -> DataFrame:
    """Compute error and bias overall and per state, store and product.

    ``daily_wmape`` lets the errors of a group's series offset each other within a day, as they do with pooled stock.
    """
    group_columns = list(ROLLUP_LEVELS.values())
    level_labels = [
        when(grouping(column) == 0, level) for level, column in ROLLUP_LEVELS.items()
    ]
    daily_totals = (
        df.filter(isnotnull("residual"))
        .groupingSets(
            [["sale_date"], *[[column, "sale_date"] for column in group_columns]],
            *group_columns,
            "sale_date"
        )
        .agg(
            coalesce(*level_labels, lit("total")).alias("group_level"),
            count("*").alias("rows"),
            F.sum("qty_sold").alias("actual"),
            F.sum("pred").alias("forecast"),
            F.sum(F.abs("residual")).alias("error"),
        )
    )
    actual = F.sum("actual")
    forecast = F.sum("forecast")
    daily_error = F.sum(F.abs(col("forecast") - col("actual")))
    return daily_totals.groupBy("group_level", *group_columns).agg(
        F.sum("rows").alias("scored_rows"),
        actual.alias("actual_units"),
        forecast.alias("forecast_units"),
        cap_infinite(error_ratio(F.sum("error"), actual)).alias("wmape"),
        cap_infinite(error_ratio(daily_error, actual)).alias("daily_wmape"),
        try_divide(forecast - actual, forecast).alias("bias_ratio"),
    )


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)
