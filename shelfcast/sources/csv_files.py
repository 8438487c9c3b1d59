"""Lossless CSV I/O that preserves whitespace, quotes, line breaks, leading zeros and 64-bit ids."""

from collections import Counter
from collections.abc import Sequence
from itertools import compress

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    posexplode,
    raise_error,
    when,
)
from pyspark.sql.types import BooleanType, DataType, StructField, StructType

from shelfcast.functions.parsing import parse_as
from shelfcast.schemas import DAY, ID, NUMBER, TEXT, Table, build_schema

# RFC 4180 quoting. By default Spark escapes with a backslash and trims whitespace on write.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Strings that represent null in headerless database extracts.
NULL_MARKERS = ["", "NULL", "NaN"]

# The pattern that all values of an undeclared column must match to infer each type, narrowest type first.
# A leading zero indicates a code, such as a ZIP code, which stays a string.
_TYPE_INFERENCE_PATTERNS = {
    ID: r"\A-?(0|[1-9][0-9]*)\z",
    NUMBER: r"\A(-?(0|[1-9][0-9]{0,14}|(0|[1-9][0-9]*)?\.[0-9]+)([eE][-+]?[0-9]+)?|NaN)\z",
    DAY: r"\A[0-9/-]+( 00:00:00)?\z",
    BooleanType(): r"(?i)\A(true|false)\z",
}


class SchemaError(ValueError):
    """Raised when an input's columns or types do not match its declared schema."""


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> bool:
    """Write CSV files with headers to a new directory. Nulls become empty fields and empty strings become ``""``.

    Returns whether any value contains a line break, in which case the files must be read with ``multiline``.
    """
    concatenated_text = _concat_text_columns(df)
    observation = Observation()
    observed_df = df.observe(
        observation,
        count_if(
            concatenated_text.contains("\n") | concatenated_text.contains("\r")
        ).alias("spanning"),
    )
    observed_df.write.options(**CSV_DIALECT).csv(
        path, header=True, compression=compression
    )
    return observation.get["spanning"] > 0


def reject_nul_characters(df: DataFrame) -> DataFrame:
    """Fail the first action that encounters a NUL character, which Spark's CSV parser could silently drop."""
    message = "A text holds a NUL character, which would not survive being read from CSV. Use Parquet."
    return df.filter(
        isnull(assert_true(~_concat_text_columns(df).contains("\0"), message))
    )


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool
) -> DataFrame:
    """Read the output of `write_csv` losslessly, keeping empty strings distinct from nulls."""
    # Spark reads empty strings as null unless nullValue is set to something else.
    reader = spark.read.options(**CSV_DIALECT, nullValue="\0")
    # A scan cannot distinguish names that differ only in case, so such columns are read by position.
    name_counts = Counter(field.name.lower() for field in schema)
    scan_columns = {
        (
            field.name if name_counts[field.name.lower()] == 1 else f"_{position}"
        ): field.dataType
        for position, field in enumerate(schema)
    }
    df = reader.csv(
        path,
        schema=build_schema(**scan_columns),
        header=True,
        multiLine=multiline,
        mode="FAILFAST",
    )
    return df.toDF(*schema.fieldNames())


def read_csv_text(
    spark: SparkSession, path: str | Sequence[str], multiline: bool = False
) -> DataFrame:
    """Read CSV files with headers as string columns, with empty fields as null. Mismatched headers fail the job.

    Values may contain line breaks only with ``multiline``, which makes files unsplittable (one task reads each file).
    """
    reader = spark.read.options(**CSV_DIALECT)
    return reader.csv(
        path, header=True, multiLine=multiline, enforceSchema=False, mode="FAILFAST"
    )


def read_csv_header(
    spark: SparkSession,
    path: str | Sequence[str],
    table: Table | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with headers by column name, using the schema of ``table`` or inferring one if it is omitted.

    A missing column raises `SchemaError` immediately. An unparseable value, or a null in a required column,
    fails the first action that encounters it with a message naming the column and the value.
    """
    raw_df = read_csv_text(spark, path, multiline)
    table = table or Table(str(path), infer_schema(raw_df))
    raw_df = raw_df.toDF(
        *[table.csv_aliases.get(name, name) for name in raw_df.columns]
    )
    missing_columns = [name for name in table.columns if name not in raw_df.columns]
    missing_non_optional = [
        name for name in missing_columns if name not in table.optional
    ]
    if missing_non_optional:
        raise SchemaError(
            f"{path} lacks the column(s) {', '.join(missing_non_optional)}."
        )
    return _cast_to_schema(
        raw_df.withColumns({name: lit(None).cast(TEXT) for name in missing_columns}),
        table,
        path,
    )


def read_csv_named(
    spark: SparkSession,
    path: str | Sequence[str],
    table: Table,
    multiline: bool = False,
) -> DataFrame:
    """Read headerless CSV files, mapping columns by position and validating values as in `read_csv_header`."""
    raw_df = spark.read.options(**CSV_DIALECT).csv(
        path,
        schema=to_string_schema(table.schema),
        multiLine=multiline,
        mode="FAILFAST",
    )
    return _cast_to_schema(raw_df.replace(dict.fromkeys(NULL_MARKERS)), table, path)


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same columns, all typed as strings."""
    return build_schema(**dict.fromkeys(schema.fieldNames(), TEXT))


def infer_schema(raw_df: DataFrame) -> StructType:
    """Infer the narrowest type that fits all values of each string column, in a single full scan.

    Unlike Spark's built-in inference, this never turns ``01207`` into 1207. Values repeat often, so only each
    column's distinct values are checked.
    """
    cells = raw_df.select(
        posexplode(array(*map(_quoted_column, raw_df.columns))).alias("place", "value")
    )
    value = col("value")
    type_checks = [
        count_if(value.rlike(pattern) & _parse_value(value, data_type).isNotNull())
        == count(value)
        for data_type, pattern in _TYPE_INFERENCE_PATTERNS.items()
    ]
    matches_by_position = dict(
        cells.dropna().distinct().groupBy("place").agg(array(*type_checks)).collect()
    )
    data_types = [
        next(
            compress(_TYPE_INFERENCE_PATTERNS, matches_by_position.get(position, [])),
            TEXT,
        )
        for position in range(len(raw_df.columns))
    ]
    return build_schema(**dict(zip(raw_df.columns, data_types)))


def _quoted_column(name: str) -> Column:
    """Reference a column by its exact name, escaping it because header names may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def _concat_text_columns(df: DataFrame) -> Column:
    return concat_ws(
        "",
        *[_quoted_column(field.name) for field in df.schema if field.dataType == TEXT],
    )


def _parse_value(raw_value: Column, data_type: DataType) -> Column:
    """Parse a string column, accepting any notation for doubles since very large or small ones use an exponent."""
    return (
        raw_value.try_cast(data_type)
        if data_type == NUMBER
        else parse_as(raw_value, data_type)
    )


def _cast_to_schema(raw_df: DataFrame, table: Table, path: str) -> DataFrame:
    return raw_df.select(
        *[
            _cast_field(field, field.name in table.required, path)
            for field in table.schema
        ]
    )


def _cast_field(field: StructField, required: bool, path: str) -> Column:
    raw_value = _quoted_column(field.name)
    data_type = field.dataType
    error_prefix = f"{path}: column {field.name}"
    parse_error = raise_error(
        concat(
            lit(f"{error_prefix} holds no readable {data_type.simpleString()}: "),
            raw_value,
        )
    )
    value = (
        raw_value
        if data_type == TEXT
        else when(
            raw_value != "NaN",
            coalesce(_parse_value(raw_value, data_type), parse_error),
        )
    )
    return (
        coalesce(value, raise_error(f"{error_prefix} must not be empty"))
        if required
        else value
    ).alias(field.name)
