"""Read headerless sales extract files, then parse and validate each line according to its layout."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_csv,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from shelfcast.functions.keys import has_keys
from shelfcast.functions.parsing import parse_as
from shelfcast.schemas import EXTRACT_LAYOUTS, TEXT
from shelfcast.sources.csv_files import CSV_DIALECT, NULL_MARKERS, to_string_schema
from shelfcast.sources.deliveries import Delivery, file_name, list_files, scanned_file
from shelfcast.sources.folders import Folder
from shelfcast.sources.outputs import materialize

# Possible validation outcomes for a line.
OUTCOMES = ["accepted", "rejected", "skipped"]

# Field name to data type, across all layouts.
EXTRACT_FIELDS = {
    field.name: field.dataType
    for layout in EXTRACT_LAYOUTS.values()
    for field in layout
}

# Spark's CSV parser stores the raw line in this column when its field count doesn't match the schema.
_CORRUPT_RECORD_COLUMN = "miscounted_line"


def read_extract_files(
    spark: SparkSession, path: str, layout: str = "current"
) -> Delivery:
    """Return the extract files at ``path`` and their lines, ready for `parse_lines`. Large files are read in parallel.

    Files use the given ``layout`` unless a parent directory such as ``layout=legacy`` overrides it.
    ``line_number`` is 1-based within each file, and ``line_id`` is a hash of the file name and line number.
    """
    source = Folder(spark, path)
    layout_from_path = regexp_extract(
        file_name(scanned_file(), source), "(?:^|/)layout=([^/]+)", 1
    )
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        file_name(scanned_file(), source),
        struct(scanned_file(), "_metadata.file_block_start").alias("piece"),
        monotonically_increasing_id().alias("line_id"),
        when(layout_from_path != "", layout_from_path)
        .otherwise(layout)
        .alias("file_layout"),
        col("value").alias("line_text"),
    )
    # File splits may differ between scans, so materialize the lines before numbering them.
    numbered_df = add_line_numbers(
        materialize(lines, "extract-lines"), col("piece")
    ).drop("piece")
    lines_with_ids = numbered_df.withColumn(
        "line_id", xxhash64("file_name", "line_number")
    )
    return Delivery(list_files(source).drop("paths"), lines_with_ids)


def add_line_numbers(lines: DataFrame, split_key: Column | None = None) -> DataFrame:
    """Add a 1-based ``line_number`` within each file, ordered by ``split_key`` and then ``line_id``.

    Each split is numbered separately, so no task holds a whole file. By default a split is a range of 65,536 ids.
    """
    keys = ["file_name", "_piece"]
    split_df = lines.withColumn(
        "_piece", shiftright("line_id", 16) if split_key is None else split_key
    )
    offset = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("_piece")
    ) - col("count")
    offsets_df = split_df.groupBy(*keys).count().select(*keys, offset.alias("_earlier"))
    line_number = col("_earlier") + row_number().over(
        Window.partitionBy(*keys).orderBy("line_id")
    )
    return split_df.join(offsets_df, keys).select(
        *lines.columns, line_number.alias("line_number")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line and add its ``outcome``. Accepted lines get typed fields; rejected ones, raw text and ``reason``.

    Empty lines are 'skipped'. The rest are 'accepted' unless a rejection reason applies, checked in this order:
    'unknown_layout'; 'field_count'; 'bad_value' (a field cannot be parsed as its type); 'missing_key' (store,
    product or date is missing from both the point-of-sale and inventory fields). Fields absent from a layout are
    null. Malformed lines never raise an error.
    """
    typed_fields = [
        name for name, data_type in EXTRACT_FIELDS.items() if data_type != TEXT
    ]
    null_mask = array(*[isnull(name) for name in typed_fields])
    typed_df = _split_fields(lines).withColumns(
        {"written_nulls": null_mask}
        | {name: parse_as(col(name), EXTRACT_FIELDS[name]) for name in typed_fields}
    )
    is_empty = isnull("line_text") | (col("line_text") == "")
    reason = (
        when(is_empty, lit(None))
        .when(~col("file_layout").isin(list(EXTRACT_LAYOUTS)), "unknown_layout")
        .when(isnotnull(_CORRUPT_RECORD_COLUMN), "field_count")
        .when(null_mask != col("written_nulls"), "bad_value")
        .when(~has_keys(), "missing_key")
    )
    outcome = (
        when(is_empty, "skipped")
        .when(isnull("reason"), "accepted")
        .otherwise("rejected")
    )
    validated_df = (
        typed_df.withColumn("reason", reason)
        .withColumn("outcome", outcome)
        .drop(_CORRUPT_RECORD_COLUMN, "written_nulls")
    )
    is_rejected = isnotnull("reason")
    fields = {name: when(~is_rejected, col(name)) for name in EXTRACT_FIELDS}
    return validated_df.withColumns(
        fields | {"line_text": when(is_rejected, col("line_text"))}
    )


def _split_fields(lines: DataFrame) -> DataFrame:
    """Split each line into string fields using its layout's schema, aligning fields by name across layouts."""
    options = {**CSV_DIALECT, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    schemas = {
        layout: to_string_schema(schema).add(_CORRUPT_RECORD_COLUMN, TEXT)
        for layout, schema in EXTRACT_LAYOUTS.items()
    }
    records = {
        layout: when(
            col("file_layout") == layout,
            from_csv("line_text", schema.simpleString(), options),
        )
        for layout, schema in schemas.items()
    }

    def coalesce_field(name: str) -> Column:
        layouts = [
            layout for layout, schema in schemas.items() if name in schema.fieldNames()
        ]
        return coalesce(*[f"{layout}.{name}" for layout in layouts]).alias(name)

    return (
        lines.withColumns(records)
        .select(
            *lines.columns,
            *map(coalesce_field, [*EXTRACT_FIELDS, _CORRUPT_RECORD_COLUMN]),
        )
        .replace(dict.fromkeys(NULL_MARKERS), subset=list(EXTRACT_FIELDS))
    )
