"""Time series operations: null filling, lags, densification, streaks and forecast horizons.

Unless noted otherwise, functions take a history with at most one row per series and day. The date range then
bounds the size of each window partition, and all windows in a query plan share a single shuffle by series.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    first,
    greatest,
    lag,
    last,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from shelfcast.functions.keys import series_key
from shelfcast.schemas import SERIES, SERIES_DAY
from shelfcast.sources.tables import deduplicate_history

# Maps each lag feature to its source column and offset in rows.
LAGS = {
    "sales_lag_7": ("qty_sold", 7),
    "inv_eod_lag_1": ("inv_eod", 1),
    "inv_eod_lag_7": ("inv_eod", 7),
    "inv_morn_lag_1": ("inv_morn", 1),
    "inv_morn_lag_7": ("inv_morn", 7),
    "share_lag_7": ("proportion_sale", 7),
    "share_lag_14": ("proportion_sale", 14),
}


def date_ordered_window(keys: Sequence[str] = SERIES) -> WindowSpec:
    """Return a window partitioned by series and ordered by ascending date."""
    return Window.partitionBy(*keys).orderBy("sale_date")


def cumulative_window() -> WindowSpec:
    """Return a window from the start of the series through the current row."""
    return date_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def full_series_window(keys: Sequence[str] = SERIES) -> WindowSpec:
    """Return a window over the whole series, ordered to share a pass with other windows and keep sums deterministic."""
    return date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def is_after(day: date | Column) -> Column:
    """Return whether the row's date is strictly after ``day``."""
    return col("sale_date") > lit(day)


def trim_warmup(panel: DataFrame, warmup_end: date) -> DataFrame:
    """Drop the warm-up period. Apply this last, so that fills and morning stock can still use the warm-up rows."""
    return panel.filter(is_after(warmup_end))


def filter_active_series(history: DataFrame, cutoff: date) -> DataFrame:
    """Keep all rows of series that have at least one row after the cutoff, with or without sales."""
    is_active = bool_or(is_after(cutoff)).over(full_series_window())
    return (
        history.withColumn("_is_active", is_active)
        .filter("_is_active")
        .drop("_is_active")
    )


def forward_fill(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the previous non-null value in the series."""
    return history.withColumns(
        {
            name: last(name, ignorenulls=True).over(cumulative_window())
            for name in columns
        }
    )


def backward_fill(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the next non-null value in the series."""
    # lead() needs one pass in date order, whereas an unbounded following frame would be recomputed for each row.
    next_values = {
        name: expr(f"lead(`{name}`) IGNORE NULLS").over(date_ordered_window())
        for name in columns
    }
    return history.withColumns(
        {name: coalesce(name, value) for name, value in next_values.items()}
    )


def fill_attributes(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Forward-fill nulls within each series, then backfill any that remain.

    Only leading nulls remain after the forward fill, and they take the series' first non-null value, so a single
    sort covers both directions.
    """
    preceding_window = cumulative_window()
    series_window = full_series_window()
    return history.withColumns(
        {
            name: coalesce(
                last(name, ignorenulls=True).over(preceding_window),
                first(name, ignorenulls=True).over(series_window),
            )
            for name in columns
        }
    )


def add_lag_features(
    history: DataFrame, names: Sequence[str], keys: Sequence[str] = SERIES
) -> DataFrame:
    """Add the named `LAGS`. Offsets are in rows, so a lag spans more calendar days when dates are missing."""
    return history.withColumns(
        {name: lag(*LAGS[name]).over(date_ordered_window(keys)) for name in names}
    )


def densify_daily(
    history: DataFrame, fill_values: Mapping[str, Column | float | None]
) -> DataFrame:
    """Return one row per calendar day between each series' first and last date, flagging new rows as ``added``.

    Each row is exploded over the gap that follows it, which avoids a join to a date spine. Added rows copy that
    row's values, except for the columns in ``fill_values``.
    """
    gap_end = coalesce(
        date_sub(lead("sale_date").over(date_ordered_window()), 1), col("sale_date")
    )
    is_added = col("_days_later") > 0
    return (
        history.withColumn("_gap", datediff(gap_end, "sale_date"))
        .withColumn("_days_later", explode(sequence(lit(0), "_gap")))
        .withColumns(
            {
                name: when(is_added, value).otherwise(col(name))
                for name, value in fill_values.items()
            }
            | {"sale_date": date_add("sale_date", "_days_later"), "added": is_added}
        )
        .drop("_gap", "_days_later")
    )


def add_zero_sales_streak(history: DataFrame) -> DataFrame:
    """Add ``consecutive_zero_sales``, a running count of consecutive zero-sales rows that is 0 on any other row."""
    last_reset = F.max(when(~col("qty_sold").eqNullSafe(0), col("_position"))).over(
        cumulative_window()
    )
    return (
        history.withColumn(
            "_position", row_number().over(date_ordered_window()).cast("long")
        )
        .withColumn(
            "consecutive_zero_sales", col("_position") - coalesce(last_reset, lit(0))
        )
        .drop("_position")
    )


def zero_sales_spells(history: DataFrame) -> DataFrame:
    """Return one row per streak of zero-sales rows, with the number of days in it that started out of stock."""
    is_zero_sales = col("qty_sold").eqNullSafe(0)
    spell_columns = {
        "spell": count_if(~is_zero_sales).over(cumulative_window()),
        "is_last": lead("sale_date").over(date_ordered_window()).isNull(),
    }
    return (
        history.withColumns(spell_columns)
        .filter(is_zero_sales)
        .groupBy(*SERIES, "spell")
        .agg(
            F.min("sale_date").alias("start_date"),
            F.max("sale_date").alias("end_date"),
            F.count("*").alias("zero_rows"),
            count_if(col("inv_morn") <= 0).alias("out_of_stock_rows"),
            bool_or("is_last").alias("ongoing"),
        )
        .drop("spell")
    )


def compute_series_coverage(df: DataFrame, cutoff: date) -> DataFrame:
    """Compute each series' date range, row count and missing days. ``df`` may have multiple rows per series and day."""
    daily_counts = df.groupBy(*SERIES_DAY).count()
    gap = coalesce(
        datediff("sale_date", lag("sale_date").over(date_ordered_window())) - 1, lit(0)
    )
    return (
        daily_counts.withColumn("gap", gap.cast("long"))
        .groupBy(*SERIES)
        .agg(
            series_key(),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            F.sum("count").alias("row_count"),
            F.count("*").alias("observed_days"),
            F.sum("gap").alias("missing_days"),
            F.max("gap").alias("longest_gap"),
            bool_or(is_after(cutoff)).alias("active"),
        )
    )


def select_first_n_series(df: DataFrame, count: int) -> DataFrame:
    """Return the keys of the first ``count`` series, ordered by store and product id."""
    return df.select(*SERIES).distinct().orderBy(*SERIES).limit(count)


def get_requested_history(
    df: DataFrame, requests: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Apply `deduplicate_history` to the series in ``requests``, filtering first so only those are deduplicated."""
    return deduplicate_history(
        df.join(requests.select(*SERIES).distinct(), SERIES, "left_semi"), partitions
    )


def series_lookup(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the deduplicated rows of each series in ``requests``, with the series key and a row number by date."""
    position = (
        row_number().over(date_ordered_window()).cast("long").alias("row_position")
    )
    return get_requested_history(df, requests).select(
        series_key(), position, *df.columns
    )


def future_dates(history: DataFrame, cutoff: date) -> DataFrame:
    """Return each series' training dates (``horizon_step`` 0), followed by one consecutive calendar day per test row.

    ``qty_sold`` is the actual value for that date, or null if the date is missing from the history.
    """
    last_training_day = F.max(when(~is_after(cutoff), col("sale_date"))).over(
        full_series_window()
    )
    horizon_columns = {
        "origin": last_training_day,
        "horizon": count_if(is_after(cutoff)).over(full_series_window()),
    }
    step = datediff("sale_date", "origin")
    return (
        densify_daily(
            history.select(*SERIES_DAY, "qty_sold").withColumns(horizon_columns),
            {"qty_sold": None},
        )
        .filter(when(step <= 0, ~col("added")).otherwise(step <= col("horizon")))
        .select(*SERIES_DAY, greatest(step, lit(0)).alias("horizon_step"), "qty_sold")
    )
