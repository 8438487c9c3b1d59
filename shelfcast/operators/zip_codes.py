"""Product sales totals per zip code, used as a baseline for the stores in that zip code."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    collect_set,
    count,
    isnotnull,
    isnull,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from shelfcast.functions.quantities import floor_at_sales, zip_share
from shelfcast.operators.joins import null_safe_join
from shelfcast.operators.series import full_series_window
from shelfcast.schemas import SERIES

ZIP_PRODUCT_KEYS = ["store_zip", "product_id"]


def add_zip_units(series_units: DataFrame) -> DataFrame:
    """Add ``zip_units``, the total ``qty_sold`` per zip code and product, to an input with one row per series and zip.

    The total is null for rows without a zip code. Those rows are also keyed by store, so null is not a hot key.
    """
    join_keys = [*ZIP_PRODUCT_KEYS, "_store_without_zip"]
    keyed = series_units.withColumn(
        join_keys[-1], when(isnull("store_zip"), col("store_id"))
    )
    totals = keyed.groupBy(*join_keys).agg(_masked_zip_units().alias("zip_units"))
    return null_safe_join(keyed, totals, join_keys, "left").drop(join_keys[-1])


def collect_day_zip_codes() -> Column:
    """Aggregate a day's rows into ``zip_codes``, a sorted array of distinct zip codes, or null if there are none."""
    return when(count("store_zip") > 0, sort_array(collect_set("store_zip"))).alias(
        "zip_codes"
    )


def add_max_zip_units(daily_sales: DataFrame, series_units: DataFrame) -> DataFrame:
    """Replace ``zip_codes`` (see `collect_day_zip_codes`) with ``zip_units``, the largest total among those zip codes.

    Only ``series_units``, with one row per series and zip code, is shuffled by zip and product. Its totals are unioned
    with the daily rows to reuse the shuffle by series that a panel needs anyway, then collected into a small map from
    zip code to total.
    """
    return (
        daily_sales.unionByName(
            _compute_zip_totals(series_units), allowMissingColumns=True
        )
        .withColumn(
            "_totals",
            map_from_entries(collect_list("_total").over(full_series_window())),
        )
        .filter(isnotnull("sale_date"))
        .withColumn("zip_units", max_zip_units(col("_totals")))
        .drop("zip_codes", "_total", "_totals")
    )


def build_series_zip_totals(series_units: DataFrame) -> DataFrame:
    """Return one row per series with ``zip_totals``, a map from each of its zip codes to that zip code's total."""
    return (
        _compute_zip_totals(series_units)
        .groupBy(*SERIES)
        .agg(map_from_entries(collect_list("_total")).alias("zip_totals"))
    )


def max_zip_units(totals_by_zip: Column) -> Column:
    """Return the largest total among a day's ``zip_codes``, given a map from zip code to total."""
    return array_max(transform("zip_codes", lambda zip_code: totals_by_zip[zip_code]))


def add_zip_share(panel: DataFrame) -> DataFrame:
    """Floor ``zip_units`` at the day's sales and add ``proportion_sale``, the ratio of sales to ``zip_units``.

    Zip totals include the test period, so using this share as a backtest feature would leak test data.
    """
    qty_sold = col("qty_sold")
    zip_units = col("zip_units")
    return panel.withColumns(
        {
            "zip_units": floor_at_sales(zip_units, qty_sold),
            "proportion_sale": zip_share(qty_sold, zip_units),
        }
    )


def compute_store_zip_share(sales: DataFrame) -> DataFrame:
    """Compute each store's share of a product's all-time sales within its zip code."""
    sales_with_zip = sales.filter(isnotnull("store_zip"))
    store_totals = sales_with_zip.groupBy(*ZIP_PRODUCT_KEYS, "store_id").agg(
        F.sum("qty_sold").alias("store_units")
    )
    zip_totals = store_totals.groupBy(*ZIP_PRODUCT_KEYS).agg(
        F.sum("store_units").alias("zip_units"), count("*").alias("store_count")
    )
    joined = null_safe_join(store_totals, zip_totals, ZIP_PRODUCT_KEYS)
    return joined.withColumn("zip_share", try_divide("store_units", "zip_units"))


def add_daily_zip_units(panel: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``zip_units_day``, the product's sales that day across all stores in the row's zip code, defaulting to 0.

    Including the date in the join key reduces skew from large zip codes. Both sides go through a plain
    shuffle, whose partitions adaptive query execution can split further.
    """
    join_keys = [*ZIP_PRODUCT_KEYS, "sale_date"]
    daily_totals = sales.groupBy(*join_keys).agg(
        _masked_zip_units().alias("zip_units_day")
    )
    return null_safe_join(panel, daily_totals, join_keys, "left").fillna(
        0.0, ["zip_units_day"]
    )


def _compute_zip_totals(series_units: DataFrame) -> DataFrame:
    """Return each series' zip codes with their totals. Using a window evaluates ``series_units`` only once."""
    zip_window = Window.partitionBy(
        *ZIP_PRODUCT_KEYS, when(isnull("store_zip"), col("store_id"))
    )
    total_entry = when(isnotnull("store_zip"), struct("store_zip", "zip_units")).alias(
        "_total"
    )
    return series_units.withColumn(
        "zip_units", _masked_zip_units().over(zip_window)
    ).select(*SERIES, total_entry)


def _masked_zip_units() -> Column:
    """Sum ``qty_sold``, masking rows without a zip code instead of filtering them out.

    A null filter would be pushed down to the scan on the totals side of a join. With masking and null-safe joins,
    both sides have the same input, so Spark reads and deduplicates the extract only once.
    """
    return F.sum(when(isnotnull("store_zip"), col("qty_sold")))
