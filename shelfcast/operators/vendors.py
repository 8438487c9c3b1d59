"""Vendor, retailer and delivery route enrichment for daily sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, isnull, struct

from shelfcast.operators.joins import salted_join, skew_join
from shelfcast.operators.series import fill_attributes
from shelfcast.schemas import SERIES, SERIES_DAY, SUPPLIERS

VENDOR_SERIES_KEYS = ["vendor_id", *SERIES]

# Sort order for picking one row per series and day, each column ascending with nulls last.
_TIEBREAK_COLUMNS = ["retailer_id", "vendor_name", "retailer_name", "vendor_id"]


def has_single_vendor() -> Column:
    """Return an aggregate expression for whether a group has at most one vendor. Cheaper than a distinct count."""
    return F.min("vendor_id").eqNullSafe(F.max("vendor_id"))


def compute_vendor_cardinality(vendor_rows: DataFrame) -> DataFrame:
    """Count distinct vendors and retailers per series and day, and flag whether the vendor is unambiguous."""
    valid_rows = vendor_rows.dropna(subset=SERIES_DAY)
    return valid_rows.groupBy(*SERIES_DAY).agg(
        count_distinct("vendor_id").alias("vendor_count"),
        count_distinct("retailer_id").alias("retailer_count"),
        (count_distinct("vendor_id") < 2).alias("single_vendor"),
    )


def get_daily_suppliers(vendor_rows: DataFrame) -> DataFrame:
    """Deduplicate vendor rows to one per series and day, dropping days with more than one vendor."""
    sort_keys = [
        key
        for name in _TIEBREAK_COLUMNS
        for key in (isnull(name).alias(f"no_{name}"), col(name))
    ]
    return (
        vendor_rows.groupBy(*SERIES_DAY)
        .agg(
            F.min(struct(*sort_keys)).alias("preferred"),
            has_single_vendor().alias("single_vendor"),
        )
        .filter("single_vendor")
        .select(*SERIES_DAY, *[f"preferred.{name}" for name in SUPPLIERS])
    )


def enrich_vendor(history: DataFrame, vendor_rows: DataFrame) -> DataFrame:
    """Join vendor and retailer from the vendor file, filling ambiguous and missing days from the same series."""
    return fill_attributes(join_daily_suppliers(history, vendor_rows), SUPPLIERS)


def join_daily_suppliers(history: DataFrame, vendor_rows: DataFrame) -> DataFrame:
    """Replace each day's vendor and retailer with those in the vendor file, or null if ambiguous or missing.

    The file is first deduplicated to one row per series and day, so the join cannot fan out sales rows.
    """
    sales = history.drop(*SUPPLIERS)
    return sales.join(get_daily_suppliers(vendor_rows), SERIES_DAY, "left").select(
        *sales.columns, *SUPPLIERS
    )


def enrich_route(history: DataFrame, routes: DataFrame) -> DataFrame:
    """Left join the history to distinct route listings on vendor and series, giving one row per matching listing."""
    listings = routes.distinct().withColumnRenamed("vendor_name", "route_vendor_name")
    return salted_join(
        history, listings, VENDOR_SERIES_KEYS, "left", spread_by=["sale_date"]
    )


def aggregate_route_daily_demand(history: DataFrame, routes: DataFrame) -> DataFrame:
    """Sum units sold per vendor, route and day. A series counts in full for every route that serves it."""
    series_routes = routes.select(*VENDOR_SERIES_KEYS, "route_id").dropna().distinct()
    route_sales = salted_join(
        history, series_routes, VENDOR_SERIES_KEYS, spread_by=["sale_date"]
    )
    return route_sales.groupBy("vendor_id", "route_id", "sale_date").agg(
        count_distinct("store_id").alias("store_count"),
        count("*").alias("series_count"),
        F.sum("qty_sold").alias("qty_sold"),
    )


def routes_by_vendor_name(history: DataFrame, routes: DataFrame) -> DataFrame:
    """Join each vendor's sales totals to its routes on exact vendor name, keeping vendors with no route.

    Both sides are aggregated first to avoid a many-to-many join between a vendor's sales and its route listings.
    """
    vendor_sales = (
        history.filter(isnotnull("vendor_name"))
        .groupBy("vendor_name")
        .agg(
            count_distinct(*SERIES).alias("series_count"),
            F.sum("qty_sold").alias("qty_sold"),
        )
    )
    vendor_routes = (
        routes.dropna(subset=["vendor_name", "route_id"])
        .groupBy("vendor_name", "route_id")
        .agg(count_distinct("store_id").alias("route_stores"))
    )
    matched = skew_join(vendor_routes, vendor_sales, ["vendor_name"])
    unmatched = vendor_sales.join(
        vendor_routes.select("vendor_name").distinct(), "vendor_name", "left_anti"
    )
    return (
        matched.unionByName(unmatched, allowMissingColumns=True)
        .fillna(0, ["route_stores"])
        .select("vendor_name", "route_id", "series_count", "qty_sold", "route_stores")
    )
