"""Queries that ingest the lines of sales extract files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.plans.ingest import ExtractStore
from shelfcast.schemas import EXTRACT_LINES, RAW_SALES
from shelfcast.session import new_run_folder
from shelfcast.sources.tables import load


def ingest_sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of current-layout files into a typed sales table, quarantining invalid lines."""
    lines_df = load(spark, data_dir, EXTRACT_LINES).filter(
        col("file_layout") == "current"
    )
    return _load_extract_store(lines_df).accepted().select(RAW_SALES.columns)


def merge_extract_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid lines of current and legacy files into one table, aligning columns by name."""
    return _load_extract_store(load(spark, data_dir, EXTRACT_LINES)).accepted()


def extract_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected line with its rejection reason, so that the sender can correct it."""
    return (
        _load_extract_store(load(spark, data_dir, EXTRACT_LINES))
        .quarantine()
        .drop("line_number")
    )


def extract_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted, rejected and skipped lines per file, to reconcile a load against its source files."""
    return _load_extract_store(load(spark, data_dir, EXTRACT_LINES)).file_report()


def _load_extract_store(lines_df: DataFrame) -> ExtractStore:
    spark = lines_df.sparkSession
    return ExtractStore(spark, new_run_folder(spark, "extract")).load(lines_df)
