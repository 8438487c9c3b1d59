"""Clean the raw sales extract into deduplicated, single-vendor rows of active series with valid keys.

The number of raw rows per series, or even per day, is unbounded, so no window function here runs over raw rows.
They are first reduced to one row per day, or per day and zip code, using partial aggregation before the shuffle.
"""

from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    isnotnull,
    lit,
    when,
)

from shelfcast.functions.keys import INVENTORY_KEY_COLUMNS, has_keys, series_key
from shelfcast.functions.quantities import clamp_nonnegative
from shelfcast.operators.joins import salted_join
from shelfcast.operators.series import date_ordered_window, is_after, full_series_window
from shelfcast.operators.vendors import has_single_vendor
from shelfcast.operators.zip_codes import add_zip_units
from shelfcast.schemas import DESCRIPTIONS, MOVEMENTS, SERIES, SERIES_DAY, SUPPLIERS
from shelfcast.session import get_partition_count_for_rows

CLEAN_COLUMNS = [
    *SERIES_DAY,
    "series_id",
    *DESCRIPTIONS,
    *SUPPLIERS,
    "inv_eod",
    *MOVEMENTS,
    "zip_units",
]
SERIES_ZIP_KEYS = [*SERIES, "store_zip"]

# Maximum raw rows of one series to colocate in a single task; a small fraction of a task's capacity.
MAX_COLOCATED_ROWS = 20_000


def coalesce_keys(raw: DataFrame) -> DataFrame:
    """Coalesce the store, product and date keys, preferring the inventory value over the point-of-sale (POS) value."""
    keys = {
        pos_key: coalesce(inv_key, pos_key)
        for pos_key, inv_key in INVENTORY_KEY_COLUMNS.items()
    }
    return raw.withColumns(keys).drop(*INVENTORY_KEY_COLUMNS.values())


def filter_valid_keys(raw: DataFrame) -> DataFrame:
    """Keep the rows that have all three keys and coalesce their key columns."""
    return coalesce_keys(raw.filter(has_keys()))


def gather_series(keyed_df: DataFrame) -> DataFrame:
    """Repartition `filter_valid_keys` output by series so that deduplication and daily aggregation share a shuffle.

    Eagerly counts the rows per series, reading only the key columns. If any series is too large for one task, the
    input is returned unchanged and each later step partially aggregates before its own shuffle.
    """
    total_rows, max_series_rows = (
        keyed_df.groupBy(*SERIES).count().agg(F.sum("count"), F.max("count")).first()
    )
    if not total_rows or max_series_rows > MAX_COLOCATED_ROWS:
        return keyed_df
    return keyed_df.repartition(
        get_partition_count_for_rows(keyed_df.sparkSession, total_rows), *SERIES
    )


def get_missing_key_rows(raw: DataFrame) -> DataFrame:
    """Return the rows to quarantine, unchanged except for a ``reason`` column listing their missing keys."""
    missing = [
        when(coalesce(inv_key, pos_key).isNull(), pos_key)
        for pos_key, inv_key in INVENTORY_KEY_COLUMNS.items()
    ]
    return raw.filter(~has_keys()).withColumn(
        "reason", concat(lit("no "), concat_ws(", no ", *missing))
    )


def clean_amounts(df: DataFrame) -> DataFrame:
    """Fill missing quantities with 0 and clamp negative sales and stock. Deliveries and returns keep their sign."""
    clamped = {name: clamp_nonnegative(col(name)) for name in ("qty_sold", "inv_eod")}
    return df.fillna(0.0, ["inv_eod", *MOVEMENTS]).withColumns(clamped)


def deduplicate_sales(keyed_df: DataFrame) -> DataFrame:
    """Drop exact duplicates, then clean the quantities. Rows that differ only by null versus 0 are both kept."""
    return clean_amounts(keyed_df.distinct())


def classify_days(df: DataFrame, cutoff: date, *aggregates: Column) -> DataFrame:
    """Return one row per series and day with the given aggregates and a ``fate`` status column.

    The status is 'multi_vendor' if the day has more than one vendor; else 'inactive' if its series has no
    single-vendor day after the cutoff, with or without sales; else 'kept'.
    """
    single_vendor = col("single_vendor")
    is_active = bool_or(single_vendor & is_after(cutoff)).over(full_series_window())
    status = (
        when(~single_vendor, "multi_vendor")
        .when(~is_active, "inactive")
        .otherwise("kept")
    )
    daily_df = df.groupBy(*SERIES_DAY).agg(
        has_single_vendor().alias("single_vendor"), *aggregates
    )
    return daily_df.withColumn("fate", status).drop("single_vendor")


def aggregate_valid_days(df: DataFrame, cutoff: date, *aggregates: Column) -> DataFrame:
    """Return one row with the given aggregates for each single-vendor day of an active series."""
    return (
        classify_days(df, cutoff, *aggregates)
        .filter(col("fate") == "kept")
        .drop("fate")
    )


def aggregate_series_units(sales_df: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate `deduplicate_sales` output to one row per series and zip code.

    ``rows`` is the row count, ``is_kept`` is whether any row is valid, ``qty_sold`` is the total over the valid
    rows, and ``dropped_days`` lists the multi-vendor days.
    """
    daily_df = sales_df.groupBy(*SERIES_DAY, "store_zip").agg(
        F.count("*").alias("rows"),
        F.sum("qty_sold").alias("qty_sold"),
        F.min("vendor_id").alias("lowest"),
        F.max("vendor_id").alias("highest"),
    )
    day_window = date_ordered_window().rangeBetween(
        Window.currentRow, Window.currentRow
    )
    single_vendor = col("single_vendor")
    valid_rows, valid_qty = (
        F.sum(when(single_vendor & col("is_active"), col(name)))
        for name in ("rows", "qty_sold")
    )
    return (
        daily_df.withColumn(
            "single_vendor",
            F.min("lowest")
            .over(day_window)
            .eqNullSafe(F.max("highest").over(day_window)),
        )
        .withColumn(
            "is_active",
            bool_or(single_vendor & is_after(cutoff)).over(full_series_window()),
        )
        .groupBy(*SERIES_ZIP_KEYS)
        .agg(
            F.sum("rows").alias("rows"),
            valid_qty.alias("qty_sold"),
            collect_list(when(~single_vendor, col("sale_date"))).alias("dropped_days"),
            # Either sum would suffice. With both, all consumers need the same daily columns and can reuse the shuffles.
            (valid_rows.isNotNull() & valid_qty.isNotNull()).alias("is_kept"),
        )
    )


def get_valid_series_units(sales_df: DataFrame, cutoff: date) -> DataFrame:
    """Return `aggregate_series_units` for active series, limited to zip codes with a single-vendor day."""
    return aggregate_series_units(sales_df, cutoff).filter("is_kept")


def filter_valid_rows(
    keyed_df: DataFrame, cutoff: date, with_zip_units: bool = False
) -> DataFrame:
    """Deduplicate `filter_valid_keys` output and keep the single-vendor days of active series.

    ``with_zip_units`` adds each zip code's total units. Validity is determined on `aggregate_series_units`, so the
    full rows go through only one join, and the aggregate already provides the counts needed to detect its hot keys.
    """
    sales_df = deduplicate_sales(keyed_df)
    units_df = aggregate_series_units(sales_df, cutoff)
    key_counts_df = units_df.withColumn("matches", col("is_kept").cast("int"))
    valid_df = (
        add_zip_units(units_df.filter("is_kept"))
        if with_zip_units
        else units_df.filter("is_kept")
    )
    joined_df = salted_join(
        sales_df,
        valid_df.drop("rows", "qty_sold", "is_kept"),
        SERIES_ZIP_KEYS,
        nulls_match=True,
        sizes=key_counts_df,
    )
    return joined_df.filter(~array_contains("dropped_days", col("sale_date"))).drop(
        "dropped_days"
    )


def clean_sales(raw: DataFrame, cutoff: date) -> DataFrame:
    """Return valid rows with a recomputed ``series_id`` and their zip code's all-time units. Days can repeat."""
    sales_df = filter_valid_rows(filter_valid_keys(raw), cutoff, with_zip_units=True)
    return sales_df.withColumn("series_id", series_key()).select(CLEAN_COLUMNS)


def build_cleaning_audit(raw: DataFrame, cutoff: date) -> DataFrame:
    """Count, per store, the raw rows removed by each cleaning rule and those whose POS and inventory keys conflict."""
    keys_conflict = reduce(
        or_,
        (
            col(pos_key) != col(inv_key)
            for pos_key, inv_key in INVENTORY_KEY_COLUMNS.items()
        ),
    )
    coalesced_df = coalesce_keys(raw.withColumn("overridden", keys_conflict))
    distinct_df = coalesced_df.groupBy(*coalesced_df.drop("overridden").columns).agg(
        F.count("*").alias("rows"), count_if("overridden").alias("overridden")
    )
    daily_df = classify_days(
        distinct_df,
        cutoff,
        F.sum("rows").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.sum("overridden").alias("overridden"),
    )
    has_all_keys = reduce(and_, map(isnotnull, SERIES_DAY))

    def sum_if(condition: Column, count: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    return daily_df.groupBy("store_id").agg(
        F.sum("rows").alias("raw_rows"),
        sum_if(~has_all_keys, col("rows")).alias("missing_key_rows"),
        sum_if(has_all_keys, col("rows") - col("distinct_rows")).alias("repeated_rows"),
        *[
            sum_if(has_all_keys & (col("fate") == status), col("distinct_rows")).alias(
                f"{status}_rows"
            )
            for status in ("multi_vendor", "inactive", "kept")
        ],
        F.sum("overridden").alias("overridden_rows"),
    )
