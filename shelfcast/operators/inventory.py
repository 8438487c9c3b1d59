"""Derive morning stock, and audit and repair inconsistent inventory. All transformations take a daily history."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, when

from shelfcast.functions.keys import series_key
from shelfcast.functions.quantities import floor_at_sales, holds, yes_no
from shelfcast.operators.series import date_ordered_window
from shelfcast.schemas import MOVEMENTS, SERIES, SERIES_DAY

_SETTLED_SCHEMA = (
    "store_id long, product_id long, sale_date date, qty_sold double, "
    "inv_eod_recorded double, inv_morn double, inv_eod double"
)


def add_morning_inventory(days: DataFrame) -> DataFrame:
    """Add ``inv_morn``: the previous closing stock (initially 0) plus deliveries minus returns. Can be negative."""
    return days.withColumn(
        "inv_morn", _opening_stock_before_returns() - col("qty_returned")
    )


def add_morning_stock_fallback(panel_df: DataFrame) -> DataFrame:
    """Add ``inv_morn_adjusted``, which ignores the day's returns when morning stock is negative."""
    is_negative = col("inv_morn") < 0
    adjusted = when(is_negative, _opening_stock_before_returns()).otherwise(
        col("inv_morn")
    )
    return panel_df.withColumns(
        {"inv_morn_adjusted": adjusted, "used_fallback": holds(is_negative)}
    )


def flag_stock_covers_sales(history_df: DataFrame) -> DataFrame:
    """Add ``stock_covers_sales``: 'Yes' if sales are at most the morning stock, 'No' if not or if either is null."""
    return history_df.withColumn(
        "stock_covers_sales", yes_no(col("qty_sold") <= col("inv_morn"))
    )


def flag_closing_consistent(history_df: DataFrame) -> DataFrame:
    """Add ``closing_consistent``: whether closing stock is at most the morning stock; false if either is null."""
    return history_df.withColumn(
        "closing_consistent", holds(col("inv_eod") <= col("inv_morn"))
    )


def find_oversold_series(panel_df: DataFrame) -> DataFrame:
    """Return the series whose sales ever exceeded morning stock, with day counts, date range and total shortfall."""
    is_oversold = col("qty_sold") > col("inv_morn")
    oversold_date = when(is_oversold, col("sale_date"))
    return (
        panel_df.groupBy(*SERIES)
        .agg(
            series_key(),
            count("*").alias("panel_days"),
            count_if(is_oversold).alias("oversold_days"),
            F.min(oversold_date).alias("first_oversold"),
            F.max(oversold_date).alias("last_oversold"),
            F.sum(when(is_oversold, col("qty_sold") - col("inv_morn"))).alias(
                "shortfall_units"
            ),
        )
        .filter(col("oversold_days") > 0)
    )


def repair_closing_stock(
    history_df: DataFrame, available_col: str = "inv_morn"
) -> DataFrame:
    """Where closing stock exceeds ``available_col``, reset it to that value minus sales and flag it ``repaired``.

    Each day is repaired independently: the result can be negative, and the next morning's stock is not recomputed.
    """
    needs_repair = col("inv_eod") > col(available_col)
    closing = when(needs_repair, col(available_col) - col("qty_sold")).otherwise(
        col("inv_eod")
    )
    return history_df.withColumns(
        {
            "inv_eod_recorded": col("inv_eod"),
            "inv_eod": closing,
            "repaired": holds(needs_repair),
        }
    )


def repair_closing_floored(history_df: DataFrame) -> DataFrame:
    """Repair closing stock against ``inv_available`` (morning stock floored at sales), so no repair is negative."""
    floored_df = history_df.withColumn(
        "inv_available", floor_at_sales(col("inv_morn"), col("qty_sold"))
    )
    return repair_closing_stock(floored_df, "inv_available")


def settle_inventory(panel_df: DataFrame) -> DataFrame:
    """Apply floored repairs sequentially, propagating each one to all later days it affects.

    Whether a day needs repair depends on the previous day's repaired value, which a window function cannot express.
    Iterating a window to convergence would take one pass per day of the longest repair chain. Instead, each series
    is scanned once, reusing the panel's existing partitioning.
    """
    daily_df = panel_df.select(
        *SERIES_DAY, *MOVEMENTS, col("inv_eod").alias("inv_eod_recorded")
    )
    settled_df = daily_df.groupBy(*SERIES).applyInArrow(_settle_series, _SETTLED_SCHEMA)
    return settled_df.withColumn("repaired", col("inv_eod") != col("inv_eod_recorded"))


def _opening_stock_before_returns() -> Column:
    return lag("inv_eod", 1, 0.0).over(date_ordered_window()) + col("qty_delivered")


def _settle_series(days: pa.Table) -> pa.Table:
    days = days.sort_by("sale_date")
    quantities = (
        days[name].to_numpy().tolist() for name in (*MOVEMENTS, "inv_eod_recorded")
    )
    morning_stocks = []
    closing_stocks = []
    closing = 0.0
    for delivered, returned, sold, recorded in zip(*quantities):
        morning = max(closing + delivered - returned, sold)
        closing = morning - sold if recorded > morning else recorded
        morning_stocks.append(morning)
        closing_stocks.append(closing)
    result = days.drop_columns(["qty_delivered", "qty_returned"])
    return result.append_column("inv_morn", pa.array(morning_stocks)).append_column(
        "inv_eod", pa.array(closing_stocks)
    )
