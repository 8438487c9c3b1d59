"""Stockout projections from forecast demand, assuming no deliveries or returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from shelfcast.functions.quantities import clamp_nonnegative, sum_where
from shelfcast.operators.series import is_after, cumulative_window, full_series_window
from shelfcast.schemas import SERIES

WEEK_DAYS, QUARTER_DAYS = 7, 92


def compute_stock_on_hand(history: DataFrame) -> DataFrame:
    """Compute each series' latest stock count minus subsequent sales; null if stock was never counted."""
    last_count_date = F.max(when(isnotnull("inv_eod"), col("sale_date"))).over(
        full_series_window()
    )
    last_count = F.max(when(col("sale_date") == col("stock_date"), col("inv_eod")))
    sold_since_count = sum_where(is_after(col("stock_date")), col("qty_sold"))
    return (
        history.withColumn("stock_date", last_count_date)
        .groupBy(*SERIES)
        .agg(
            F.max("sale_date").alias("last_date"),
            F.max("stock_date").alias("stock_date"),
            clamp_nonnegative(last_count - sold_since_count).alias("on_hand"),
        )
    )


def build_restocking_list(stock: DataFrame, forecast: DataFrame) -> DataFrame:
    """Compute each series' days of cover, stockout date and first-week shortfall.

    ``stock`` is the output of `compute_stock_on_hand`, and ``forecast`` holds a quarter of daily predictions.
    """
    is_short = F.sum("pred").over(cumulative_window()) > col("on_hand")
    first_week_demand = sum_where(col("horizon_step") <= WEEK_DAYS, col("pred"))
    return (
        forecast.join(stock, SERIES)
        .withColumn("is_short", is_short)
        .groupBy(*stock.columns)
        .agg(
            first_week_demand.alias("demand_7"),
            F.sum("pred").alias("demand_92"),
            F.min(when(col("is_short"), col("sale_date"))).alias("runout_date"),
            F.sum((~col("is_short")).cast("int")).cast("int").alias("days_covered"),
            clamp_nonnegative(first_week_demand - col("on_hand")).alias("shortfall_7"),
        )
    )
