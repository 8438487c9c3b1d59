"""Read input tables with their declared schemas. NaN is converted to null here, so downstream steps don't handle it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import assert_true, col, isnotnull, isnull, lag, struct

from shelfcast.functions.dates import within_dates
from shelfcast.schemas import MODEL_INPUT, NUMBER, SERIES, SERIES_DAY, Table
from shelfcast.sources.csv_files import SchemaError, read_csv_header, read_csv_named
from shelfcast.sources.folders import Folder
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.layouts import list_month_partitions

# A location can have a format prefix, as in ``csv@uploads/june``. The default is Parquet, or CSV if it ends in ``.csv``.
# Only ``multiline-csv`` lets values span lines, and ``extracts`` reads the accepted rows of an extract store.
FILE_FORMATS = ("parquet", "csv", "multiline-csv")
FORMATS = (*FILE_FORMATS, "extracts")


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table.name}.parquet"


def load(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Load a table from a data directory. Unlike `read_table`, this opens no files until an action runs."""
    return _read_parquet(spark, table_path(data_dir, table), table)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the uploaded history in a data directory."""
    return deduplicate_history(load(spark, data_dir, MODEL_INPUT))


def deduplicate_history(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Deduplicate uploaded history to one row per series and day.

    Rows with the same series and day are duplicates. By default they are combined before the shuffle, so heavily
    duplicated keys cause no skew, and unused columns are still pruned from the scan.

    Pass ``num_partitions`` if every series fits in a single task. The rows are then repartitioned by series, and
    downstream per-series steps reuse that shuffle and its sort.
    """
    if num_partitions is None:
        return df.dropDuplicates(SERIES_DAY)
    date_key = struct("sale_date")
    is_duplicate = (
        lag(date_key)
        .over(Window.partitionBy(*SERIES).orderBy("sale_date"))
        .eqNullSafe(date_key)
    )
    return (
        df.repartition(num_partitions, *SERIES)
        .withColumn("_copy", is_duplicate)
        .filter("NOT _copy")
        .drop("_copy")
    )


def split_location(location: str) -> tuple[str, str]:
    """Split a location into its format and path; see `FORMATS`."""
    prefix, separator, path = location.partition("@")
    if separator and prefix in FORMATS:
        return prefix, path
    return "csv" if location.rstrip("/").endswith(".csv") else "parquet", location


def read_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read a table's declared columns from a location, raising `SchemaError` if any is missing or mistyped.

    A null in a required column fails the first action that reads the row, with a descriptive error.
    """
    file_format, path = split_location(location)
    if file_format in FILE_FORMATS:
        return read_files(spark, path, file_format, table)
    accepted_df = (
        KeyedTable.open(spark, path).read().filter(col("outcome") == "accepted")
    )
    check_schema(accepted_df, table)
    return accepted_df.select(table.columns)


def read_date_range(
    spark: SparkSession,
    location: str,
    table: Table,
    start: date | None,
    end: date | None,
) -> DataFrame:
    """Like `read_table`, filtered from ``start`` to ``end`` inclusive. Monthly Parquet partitions are pruned."""
    file_format, path = split_location(location)
    partitions = (
        list_month_partitions(Folder(spark, path), start, end)
        if file_format == "parquet"
        else []
    )
    paths = [partition.path for partition in partitions]
    df = (
        read_files(spark, paths, file_format, table)
        if paths
        else read_table(spark, location, table)
    )
    return df.filter(within_dates(start, end))


def read_files(
    spark: SparkSession, path: str | Sequence[str], file_format: str, table: Table
) -> DataFrame:
    """Like `read_table`, for a path or a list of files in one of the `FILE_FORMATS`."""
    if file_format not in FILE_FORMATS:
        raise SchemaError(
            f"{table.name} must be given as files here, in one of: {', '.join(FILE_FORMATS)}."
        )
    if file_format == "parquet":
        check_schema(spark.read.load(path, "parquet"), table)
        return _enforce_required_columns(_read_parquet(spark, path, table), table, path)
    read_csv = read_csv_header if table.csv_header else read_csv_named
    return nan_to_null(
        read_csv(spark, path, table, multiline=file_format == "multiline-csv")
    )


def check_schema(df: DataFrame, table: Table) -> None:
    """Raise `SchemaError` listing every declared column that is missing or mistyped. Extra columns are allowed."""
    actual_types = {
        name: table.schema[name].dataType.simpleString() for name in table.optional
    } | dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in table.schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(
            f"{table.name} does not match its declared schema: {'; '.join(mismatches)}."
        )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, because Spark treats NaN as greater than any other value."""
    numeric_columns = [field.name for field in df.schema if field.dataType == NUMBER]
    return df.replace(float("nan"), None, numeric_columns) if numeric_columns else df


def _read_parquet(
    spark: SparkSession, path: str | Sequence[str], table: Table
) -> DataFrame:
    return nan_to_null(
        spark.read.load(path, "parquet", table.schema).select(table.columns)
    )


def _enforce_required_columns(df: DataFrame, table: Table, path: str) -> DataFrame:
    for name in table.required:
        df = df.filter(
            isnull(
                assert_true(isnotnull(name), f"{path}: column {name} must not be empty")
            )
        )
    return df
