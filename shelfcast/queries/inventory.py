"""Queries that audit and repair inventory data."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.defaults import CUTOFF
from shelfcast.operators import inventory, series
from shelfcast.operators.panel import build_stock_panel
from shelfcast.schemas import RAW_SALES, SERIES_DAY
from shelfcast.sources.tables import load, load_history


def stock_audit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each day's sales and closing stock are within its morning stock."""
    history_df = load_history(spark, data_dir).select(
        *SERIES_DAY, "qty_sold", "inv_morn", "inv_eod"
    )
    return inventory.flag_closing_consistent(
        inventory.flag_stock_covers_sales(history_df)
    )


def repair_closing_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace closing stock that exceeds morning stock with morning stock minus sales, keeping the recorded value."""
    repaired_df = inventory.repair_closing_stock(load_history(spark, data_dir))
    return repaired_df.select(
        *SERIES_DAY, "qty_sold", "inv_morn", "inv_eod_recorded", "inv_eod", "repaired"
    )


def repair_closing_floored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair closing stock using morning stock floored at units sold, so repaired values are never negative."""
    stock_columns = ["inv_morn", "inv_available", "inv_eod_recorded", "inv_eod"]
    repaired_df = inventory.repair_closing_floored(load_history(spark, data_dir))
    return repaired_df.select(*SERIES_DAY, "qty_sold", *stock_columns, "repaired")


def last_known_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill closing stock and price, with no backward fill, to avoid look-ahead bias."""
    fill_columns = ["inv_eod", "retail_price"]
    return series.forward_fill(load_history(spark, data_dir), fill_columns).select(
        *SERIES_DAY, *fill_columns
    )


def zero_sales_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every streak of zero-sales days, distinguishing stockouts from lack of demand."""
    return series.zero_sales_spells(load_history(spark, data_dir))


def oversold_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the series in the raw extract whose sales ever exceeded morning stock, and report the shortfall."""
    return inventory.find_oversold_series(_load_stock_panel(spark, data_dir))


def morning_stock_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the panel's morning stock excluding returns on days when returns made it negative."""
    adjusted_df = inventory.add_morning_stock_fallback(
        _load_stock_panel(spark, data_dir)
    )
    return adjusted_df.select(
        *SERIES_DAY,
        "qty_delivered",
        "qty_returned",
        "inv_morn",
        "inv_morn_adjusted",
        "used_fallback"
    )


def settled_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the panel's inventory by propagating each repair to later days until all days are consistent."""
    return inventory.settle_inventory(_load_stock_panel(spark, data_dir))


def _load_stock_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stock_panel(load(spark, data_dir, RAW_SALES), CUTOFF)
