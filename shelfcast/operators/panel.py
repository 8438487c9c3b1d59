"""The daily panel: one row per series and calendar day, with filled attributes and morning stock."""

from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from shelfcast.functions.keys import series_key
from shelfcast.operators.cleaning import (
    CLEAN_COLUMNS,
    deduplicate_sales,
    gather_series,
    aggregate_valid_days,
    get_valid_series_units,
    filter_valid_keys,
)
from shelfcast.operators.inventory import add_morning_inventory
from shelfcast.operators.series import (
    densify_daily,
    fill_attributes,
    select_first_n_series,
    filter_active_series,
)
from shelfcast.operators.vendors import has_single_vendor
from shelfcast.operators.zip_codes import add_max_zip_units, collect_day_zip_codes
from shelfcast.schemas import DESCRIPTIONS, MOVEMENTS, SERIES, SERIES_DAY, SUPPLIERS
from shelfcast.session import get_partition_count_for_rows

PANEL_COLUMNS = [*CLEAN_COLUMNS, "inv_morn"]

# Non-additive columns: aggregated with max within a day and forward-filled across gaps.
ATTRIBUTE_COLUMNS = [*DESCRIPTIONS, *SUPPLIERS, "inv_eod", "zip_units"]

# The series keys of a trial run are broadcast, so their number is capped.
MAX_TRIAL_SERIES = 1_000_000

_ZERO_MOVEMENTS = dict.fromkeys(MOVEMENTS, 0.0)


def daily_panel(raw: DataFrame, cutoff: date, gather: bool = False) -> DataFrame:
    """Build the full panel from a raw extract. Setting ``gather`` scans the keys eagerly but saves three shuffles."""
    valid_sales = (
        gather_series(filter_valid_keys(raw)) if gather else filter_valid_keys(raw)
    )
    return build_daily_panel(
        valid_sales,
        cutoff,
        get_valid_series_units(deduplicate_sales(valid_sales), cutoff),
    )


def build_stock_panel(raw: DataFrame, cutoff: date) -> DataFrame:
    """Build the panel without ``zip_units``, the only cross-series column, using three shuffles and no join.

    The last shuffle is sized by row count. Its size in bytes is a poor guide, as missing days are only added after it.
    """
    return build_daily_panel(
        filter_valid_keys(raw),
        cutoff,
        partitions=get_partition_count_for_rows(raw.sparkSession, raw.count()),
    )


def build_trial_panel(raw: DataFrame, cutoff: date, count: int) -> DataFrame:
    """Build exactly the full panel's rows for its first ``count`` series, at a fraction of the cost.

    Other stores contribute to the zip totals, so their rows are cleaned too, but only for the selected products.
    """
    if count > MAX_TRIAL_SERIES:
        raise ValueError(
            f"A trial covers at most {MAX_TRIAL_SERIES} series; build the full panel for more."
        )
    valid_sales = filter_valid_keys(raw)
    trial_series = broadcast(
        select_first_n_series(aggregate_valid_days(valid_sales, cutoff), count)
    )
    units = get_valid_series_units(
        deduplicate_sales(valid_sales.join(trial_series, "product_id", "left_semi")),
        cutoff,
    )
    return build_daily_panel(
        valid_sales.join(trial_series, SERIES, "left_semi"), cutoff, units
    )


def build_daily_panel(
    valid_sales: DataFrame,
    cutoff: date,
    units: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Build the panel for the series in ``valid_sales``, the output of `filter_valid_keys`.

    ``zip_units`` is added if ``units``, the output of `get_valid_series_units` for their products, is given.

    A single aggregation both merges each day's rows and flags whether the day passes cleaning. The window functions
    then run before missing days are added, on about half as many rows.
    """
    deduplicated = deduplicate_sales(valid_sales)
    days = deduplicated.groupBy(*SERIES_DAY).agg(
        has_single_vendor().alias("is_kept"),
        collect_day_zip_codes(),
        *daily_aggregates(deduplicated),
    )
    days = (
        days.filter("is_kept")
        if units is None
        else add_max_zip_units(days.filter("is_kept"), units)
    )
    if partitions:
        days = days.repartition(partitions, *SERIES)
    panel = (
        filter_active_series(days, cutoff)
        .transform(
            fill_attributes,
            [name for name in ATTRIBUTE_COLUMNS if name in days.columns],
        )
        .withColumn("series_id", series_key())
        .transform(with_every_morning)
    )
    return panel.select([name for name in PANEL_COLUMNS if name in panel.columns])


def with_every_morning(days: DataFrame) -> DataFrame:
    """Add morning stock and fill date gaps. Added days have zero movements and carry forward the last closing stock."""
    return densify_daily(
        add_morning_inventory(days), _ZERO_MOVEMENTS | {"inv_morn": col("inv_eod")}
    )


def fill_missing_days(raw: DataFrame) -> DataFrame:
    """Fill date gaps in each raw series without further cleaning. Added days have zero movements and null stock."""
    quantities = (
        filter_valid_keys(raw.distinct())
        .select(*SERIES_DAY, "inv_eod", *MOVEMENTS)
        .fillna(_ZERO_MOVEMENTS)
    )
    days = quantities.groupBy(*SERIES_DAY).agg(*daily_aggregates(quantities))
    return densify_daily(days, _ZERO_MOVEMENTS | {"inv_eod": None})


def daily_aggregates(df: DataFrame, window: WindowSpec | None = None) -> list[Column]:
    """Return the aggregate expressions that merge one day's rows: sum for movements, max for attributes."""
    attribute_aggs = {
        name: F.max(name) for name in ATTRIBUTE_COLUMNS if name in df.columns
    }
    aggs = attribute_aggs | {name: F.sum(name) for name in MOVEMENTS}
    return [
        (agg.over(window) if window else agg).alias(name) for name, agg in aggs.items()
    ]
