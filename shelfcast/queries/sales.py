"""Queries that profile and clean the raw extract and transform it into a daily history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull

from shelfcast.defaults import CUTOFF, WARMUP_END
from shelfcast.operators import cleaning, panel, profiling, series, zip_codes
from shelfcast.plans import preparation
from shelfcast.plans.refresh import PanelStore
from shelfcast.schemas import RAW_SALES, SERIES_DAY, STATION_WEATHER, STATIONS
from shelfcast.session import new_run_folder
from shelfcast.sources.outputs import read_published
from shelfcast.sources.tables import load, table_path

# Number of series included in a trial run of the panel.
TRIAL_SERIES = 100

# Last inventory date in the extract's first batch.
FIRST_DELIVERY_END = date(2022, 7, 31)

# The month read back from the persisted panel.
VIEWED_START = date(2022, 7, 1)
VIEWED_END = date(2022, 7, 31)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each column of the raw extract."""
    return profiling.profile_nulls(load(spark, data_dir, RAW_SALES))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw series' date range, row count, missing days and active status."""
    return series.compute_series_coverage(
        cleaning.filter_valid_keys(load(spark, data_dir, RAW_SALES)), CUTOFF
    )


def approx_distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct store, product and series counts per month and overall, to size a forecast run."""
    return profiling.estimate_distinct_counts(
        cleaning.filter_valid_keys(load(spark, data_dir, RAW_SALES))
    )


def approx_product_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales quartiles and outlier fences per product across all stores, for screening the extract."""
    return profiling.estimate_product_fences(
        cleaning.coalesce_keys(load(spark, data_dir, RAW_SALES))
    )


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows quarantined for a missing store, product or date, with the rejection reason."""
    return cleaning.get_missing_key_rows(load(spark, data_dir, RAW_SALES))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, single-vendor rows with valid keys for active series, with all-time zip code totals."""
    output_dir = new_run_folder(spark, "cleaning")
    return preparation.clean_extract(
        spark, table_path(data_dir, RAW_SALES), output_dir
    )["clean_sales"]


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that cleaning keeps or drops for each store."""
    return cleaning.build_cleaning_audit(load(spark, data_dir, RAW_SALES), CUTOFF)


def fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each raw series to one row per calendar day, zero-filling stock movements on missing days."""
    filled_df = panel.fill_missing_days(load(spark, data_dir, RAW_SALES))
    return filled_df.select(
        *SERIES_DAY, "qty_sold", "qty_delivered", "qty_returned", "inv_eod", "added"
    )


def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap-free daily panel of all active series, with filled attributes and morning stock."""
    output_dir = new_run_folder(spark, "panel")
    return preparation.build_panel(spark, table_path(data_dir, RAW_SALES), output_dir)[
        "panel"
    ]


def first_series_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a trial panel for the first 100 series, with the same values as the full run."""
    return panel.build_trial_panel(
        load(spark, data_dir, RAW_SALES), CUTOFF, TRIAL_SERIES
    )


def refresh_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persisted panel after three incremental loads, the last with late-arriving point-of-sale records."""
    raw_df = load(spark, data_dir, RAW_SALES)
    inventory_date = col("formatted_date")
    panel_store = PanelStore(spark, new_run_folder(spark, "panel-store"))
    panel_store.apply(
        "first delivery", raw_df.filter(inventory_date <= FIRST_DELIVERY_END)
    )
    panel_store.apply(
        "second delivery", raw_df.filter(inventory_date > FIRST_DELIVERY_END)
    )
    panel_store.apply("late till records", raw_df.filter(inventory_date.isNull()))
    return panel_store.panel()


def series_closings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' closing stock and total sales after appending later days to a persisted panel."""
    raw_df = load(spark, data_dir, RAW_SALES)
    record_date = coalesce("formatted_date", "sale_date")
    panel_store = PanelStore(spark, new_run_folder(spark, "panel-store"))
    panel_store.apply("history", raw_df.filter(record_date <= FIRST_DELIVERY_END))
    return panel_store.apply(
        "new days", raw_df.filter(record_date > FIRST_DELIVERY_END)
    ).closings()


def late_record_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel rows added, removed or changed by late-arriving point-of-sale records, with prior values."""
    raw_df = load(spark, data_dir, RAW_SALES)
    is_late = isnull("formatted_date")
    panel_store = PanelStore(spark, new_run_folder(spark, "panel-store")).apply(
        "stock records", raw_df.filter(~is_late)
    )
    return panel_store.apply("late till records", raw_df.filter(is_late)).revisions()


def stored_panel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read July from a panel partitioned by month, scanning only that month's files."""
    run = preparation.build_panel(
        spark,
        table_path(data_dir, RAW_SALES),
        new_run_folder(spark, "panel"),
        by_month=True,
    )
    return read_published(run.folder / "panel", VIEWED_START, VIEWED_END)


def store_zip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's share of a product's all-time sales within its zip code."""
    valid_keys_df = cleaning.filter_valid_keys(load(spark, data_dir, RAW_SALES))
    return zip_codes.compute_store_zip_share(
        cleaning.filter_valid_rows(valid_keys_df, CUTOFF)
    )


def daily_zip_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each panel row with that day's sales of the product in the store's zip code."""
    raw_df = load(spark, data_dir, RAW_SALES)
    panel_df = panel.build_stock_panel(raw_df, CUTOFF).select(
        *SERIES_DAY, "store_zip", "qty_sold"
    )
    return zip_codes.add_daily_zip_units(
        panel_df, cleaning.filter_valid_rows(cleaning.filter_valid_keys(raw_df), CUTOFF)
    )


def zip_share_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' share of its zip code's sales, with one- and two-week lags."""
    panel_df = series.trim_warmup(
        panel.daily_panel(load(spark, data_dir, RAW_SALES), CUTOFF), WARMUP_END
    )
    lag_columns = ["share_lag_7", "share_lag_14"]
    return series.add_lag_features(
        zip_codes.add_zip_share(panel_df), lag_columns
    ).select(*SERIES_DAY, "proportion_sale", *lag_columns)


def prepare_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation pipeline: build a gap-free history with repaired stock, city weather and zip share."""
    input_paths = [
        table_path(data_dir, table) for table in (RAW_SALES, STATIONS, STATION_WEATHER)
    ]
    return preparation.prepare_history(
        spark, *input_paths, new_run_folder(spark, "preparation")
    )["history"]
