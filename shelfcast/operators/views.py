"""Saved views of the forecast chart. A view selects stores and products, and an empty list means no filter.

All views are computed together. Each is resolved to *cells*, (store, product) pairs in which null means
"all", and joined to totals that are pre-aggregated once per cell. An unfiltered view therefore reads one row per day
rather than the whole forecast.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
)

from shelfcast.functions.dates import within_dates
from shelfcast.functions.quantities import cap_infinite, error_ratio
from shelfcast.operators.joins import null_safe_join, salted_join, skew_join
from shelfcast.schemas import SERIES, SERIES_DAY


def filter_selection(
    df: DataFrame, stores: Collection[int] = (), products: Collection[int] = ()
) -> DataFrame:
    """Filter rows to an ad-hoc selection of stores and products. Both filters are pushed down to the scan."""
    for column, selected_ids in zip(SERIES, (stores, products)):
        if selected_ids:
            df = df.filter(col(column).isin(list(selected_ids)))
    return df


def filter_dates(
    df: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Filter rows to the dates from ``start`` to ``end`` inclusive. An omitted bound leaves that side open."""
    return df.filter(within_dates(start, end))


def daily_actual_vs_forecast(
    forecast: DataFrame, stores: Collection[int] = (), products: Collection[int] = ()
) -> DataFrame:
    """Aggregate actual and forecast units per day for an ad-hoc selection."""
    return (
        filter_selection(forecast, stores, products)
        .groupBy("sale_date")
        .agg(*_chart_aggregates())
    )


def view_totals(forecast: DataFrame, selections: DataFrame) -> DataFrame:
    """Aggregate actual and forecast units per day for every saved view. A view that matches nothing has no rows."""
    subtotals = forecast.groupingSets(
        [["sale_date"], ["store_id", "sale_date"], ["product_id", "sale_date"]],
        *SERIES_DAY,
    ).agg(*_chart_aggregates())
    series_totals = forecast.select(
        *SERIES_DAY, lit(1).alias("series_count"), "qty_sold", "pred"
    )
    totals = subtotals.unionByName(series_totals)
    cells = _build_view_cells(selections, forecast.select(*SERIES).distinct())
    return (
        salted_join(totals, cells, SERIES, spread_by=["sale_date"], nulls_match=True)
        .groupBy("view_id", "sale_date")
        .agg(
            *[F.sum(name).alias(name) for name in ("series_count", "qty_sold", "pred")]
        )
    )


def compute_view_accuracy(scored: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute each view's error metrics over its ``scored`` rows, and find the series with the largest absolute error.

    Errors of different series never cancel out. A view without rows has counts of 0 and null error metrics.
    """
    residual = col("pred") - col("qty_sold")
    series_metrics = scored.groupBy(*SERIES).agg(
        lit(1).cast("long").alias("series_count"),
        count("*").alias("scored_rows"),
        F.sum("qty_sold").alias("actual_units"),
        F.sum("pred").alias("pred_units"),
        F.sum(F.abs(residual)).alias("error"),
        F.sum(residual * residual).alias("squared_error"),
        struct((-F.sum(F.abs(residual))).alias("accuracy"), *SERIES).alias("worst"),
    )
    count_cols = ["series_count", "scored_rows", "actual_units", "pred_units"]
    agg_exprs = [
        *(F.sum(name).alias(name) for name in (*count_cols, "error", "squared_error")),
        F.min("worst").alias("worst"),
    ]
    cells = _build_view_cells(selections, series_metrics.select(*SERIES))
    view_metrics = (
        null_safe_join(cells, series_metrics.cube(*SERIES).agg(*agg_exprs), SERIES)
        .groupBy("view_id")
        .agg(*agg_exprs)
    )
    mae = try_divide("error", "scored_rows")
    return (
        selections.select("view_id")
        .distinct()
        .join(view_metrics, "view_id", "left")
        .fillna(0, count_cols)
        .select(
            "view_id",
            *count_cols,
            mae.alias("mae"),
            greatest(sqrt(try_divide("squared_error", "scored_rows")), mae).alias(
                "rmse"
            ),
            cap_infinite(error_ratio(col("error"), col("actual_units"))).alias("wmape"),
            *[col("worst")[name].alias(f"worst_{name}") for name in SERIES],
        )
    )


def get_store_choices(series: DataFrame) -> DataFrame:
    """Return each store in ``series`` with its product count."""
    return series.groupBy("store_id").agg(count("*").alias("product_count"))


def view_product_choices(series: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the products of ``series`` available in each view's stores, flagging those that the view selected."""
    store_counts = series.groupingSets([SERIES, ["product_id"]], *SERIES).agg(
        count("*").alias("store_count")
    )
    all_store_views = (
        _get_view_filter_flags(selections).filter(~col("by_store")).select("view_id")
    )
    view_stores = _get_selected_values(selections, "store_id").unionByName(
        all_store_views, allowMissingColumns=True
    )
    return (
        salted_join(
            store_counts,
            view_stores,
            ["store_id"],
            spread_by=["product_id"],
            nulls_match=True,
        )
        .groupBy("view_id", "product_id")
        .agg(F.sum("store_count").alias("store_count"))
        .join(
            _get_selected_values(selections, "product_id").withColumn(
                "picked", lit(True)
            ),
            ["view_id", "product_id"],
            "left",
        )
        .fillna(False, ["picked"])
    )


def get_series_sales_choices(history: DataFrame) -> DataFrame:
    """Return the distinct sales values of each series, ranked by first occurrence."""
    distinct_sales = history.groupBy(*SERIES, "qty_sold").agg(
        F.min("sale_date").alias("first_seen"), count("*").alias("day_count")
    )
    return distinct_sales.withColumn(
        "choice_order",
        row_number().over(Window.partitionBy(*SERIES).orderBy("first_seen")),
    )


def _chart_aggregates() -> list[Column]:
    return [
        count("*").alias("series_count"),
        F.sum("qty_sold").alias("qty_sold"),
        F.sum("pred").alias("pred"),
    ]


def _get_selected_values(selections: DataFrame, column: str) -> DataFrame:
    return selections.select("view_id", column).dropna().distinct()


def _get_view_filter_flags(selections: DataFrame) -> DataFrame:
    """Flag whether each view filters by store and by product."""
    return selections.groupBy("view_id").agg(
        (count("store_id") > 0).alias("by_store"),
        (count("product_id") > 0).alias("by_product"),
    )


def _build_view_cells(selections: DataFrame, series: DataFrame) -> DataFrame:
    """Resolve every view to non-overlapping cells.

    A view with both filters resolves to the existing series that match both, not to the full cross product.
    """
    flagged = skew_join(
        selections.distinct(), _get_view_filter_flags(selections), ["view_id"]
    )
    has_both_filters = col("by_store") & col("by_product")
    # With at most one filter, each selection row is a cell. An all-null row only counts if the view is unfiltered.
    matches_flags = (isnotnull("store_id") == col("by_store")) & (
        isnotnull("product_id") == col("by_product")
    )
    subtotal_cells = flagged.filter(~has_both_filters & matches_flags).select(
        "view_id", *SERIES
    )
    return subtotal_cells.unionByName(
        _get_selected_series(flagged.filter(has_both_filters), series)
    )


def _get_selected_series(selections: DataFrame, series: DataFrame) -> DataFrame:
    """Intersect each selected store's assortment with the view's products, semi-joining the smaller to the larger."""
    products = _get_selected_values(selections, "product_id")
    stores = skew_join(
        _get_selected_values(selections, "store_id"),
        get_store_choices(series),
        ["store_id"],
    )
    stores = skew_join(stores, products.groupBy("view_id").count(), ["view_id"])
    is_selection_smaller = col("count") < col("product_count")
    from_selection = skew_join(
        stores.filter(is_selection_smaller), products, ["view_id"]
    ).join(series, SERIES, "left_semi")
    from_assortment = skew_join(
        series, stores.filter(~is_selection_smaller), ["store_id"]
    )
    from_assortment = from_assortment.join(
        products, ["view_id", "product_id"], "left_semi"
    )
    return from_selection.unionByName(from_assortment).select("view_id", *SERIES)
