"""Queries on vendors and their delivery routes."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import vendors
from shelfcast.schemas import SERIES_DAY, VENDOR_INFO, VENDOR_ROUTE
from shelfcast.sources.tables import load, load_history


def vendor_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vendors and retailers per store, product and day to find days with an ambiguous supplier."""
    return vendors.compute_vendor_cardinality(load(spark, data_dir, VENDOR_INFO))


def vendor_enriched_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the history with vendor and retailer from the vendor file, filling in ambiguous and missing days."""
    return vendors.enrich_vendor(
        load_history(spark, data_dir), load(spark, data_dir, VENDOR_INFO)
    )


def enrich_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each history row with its vendor's delivery routes."""
    enriched_df = vendors.enrich_route(
        vendor_enriched_input(spark, data_dir), load(spark, data_dir, VENDOR_ROUTE)
    )
    return enriched_df.select(
        *SERIES_DAY, "vendor_id", "qty_sold", "route_id", "route_vendor_name"
    )


def route_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily units sold per delivery route, for planning truck loads."""
    return vendors.aggregate_route_daily_demand(
        vendor_enriched_input(spark, data_dir), load(spark, data_dir, VENDOR_ROUTE)
    )


def routes_by_vendor_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to routes on vendor name only, for use when vendor IDs are unreliable."""
    return vendors.routes_by_vendor_name(
        load_history(spark, data_dir), load(spark, data_dir, VENDOR_ROUTE)
    )
