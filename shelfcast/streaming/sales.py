"""Live tables of daily sales, zero-sales streaks and vendor conflicts."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from shelfcast.operators.cleaning import (
    filter_valid_keys,
    clean_amounts,
    get_missing_key_rows,
)
from shelfcast.schemas import MOVEMENTS, NUMBER, SERIES, SERIES_DAY
from shelfcast.sources.folders import Folder
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.streaming.live_table import (
    LiveTable,
    deduplicate_stream,
    start_upsert_stream,
    start,
)


def track_daily_sales(
    raw_df: DataFrame, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Maintain daily totals per series from a stream of extract rows.

    Rows without a store, product or date are appended to ``quarantine`` in the output directory.
    """
    valid_df = filter_valid_keys(raw_df.withColumn("digest", _hash_row(raw_df))).select(
        *SERIES_DAY, "inv_eod", *MOVEMENTS, "digest"
    )
    cleaned_df = clean_amounts(deduplicate_stream(valid_df, ["digest"]))
    daily_df = cleaned_df.groupBy(*SERIES_DAY).agg(
        count("*").alias("row_count"),
        *[
            F.sum(name).alias(name)
            for name in ("qty_sold", "qty_delivered", "qty_returned")
        ],
        F.max("inv_eod").alias("inv_eod"),
    )
    live_table = start_upsert_stream(daily_df, SERIES_DAY, output_dir, interval)
    folder = Folder(raw_df.sparkSession, output_dir)
    quarantine_writer = (
        get_missing_key_rows(raw_df)
        .writeStream.format("parquet")
        .option("path", (folder / "quarantine").path)
    )
    live_table.queries.append(
        start(quarantine_writer, folder / "quarantine_checkpoint", interval)
    )
    return live_table


def track_zero_sales_streaks(
    daily_df: DataFrame, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Maintain each series' current zero-sales streak from a stream of daily rows that may be out of order.

    A late-arriving sale can break a streak at any point, so the table also stores the streak's dates in ``zero_days``.
    Dates before the last sale can no longer affect the result and are dropped.
    """
    return replace(
        start_upsert_stream(daily_df, SERIES, output_dir, interval, _update_streaks),
        working=["zero_days"],
    )


def track_vendor_conflicts(
    vendor_df: DataFrame, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Record a conflict for a series and day in the micro-batch in which a second distinct vendor arrives.

    Each vendor has its own state row and the daily aggregate only counts them, so there is no limit on vendors per day.
    """
    reports_df = vendor_df.select(*SERIES_DAY, "vendor_id").dropna()
    daily_df = (
        deduplicate_stream(reports_df, reports_df.columns)
        .groupBy(*SERIES_DAY)
        .agg(
            count("*").alias("vendor_count"),
            F.min("vendor_id").alias("lowest_vendor_id"),
            F.max("vendor_id").alias("highest_vendor_id"),
        )
    )
    return start_upsert_stream(
        daily_df.filter(col("vendor_count") > 1), SERIES_DAY, output_dir, interval
    )


def _update_streaks(batch: DataFrame, table: KeyedTable, _: int) -> DataFrame:
    sale_date = col("sale_date")
    qty_sold = col("qty_sold")
    last_sale_date = col("last_sale_date")
    partials_df = batch.groupBy(*SERIES).agg(
        F.max(sale_date).alias("last_date"),
        F.max(when(qty_sold != 0, sale_date)).alias("last_sale_date"),
        collect_set(when(qty_sold == 0, sale_date)).alias("zero_days"),
    )
    if table.versions():
        partials_df = partials_df.union(
            table.read(only=batch.select(*SERIES).distinct()).select(
                partials_df.columns
            )
        )
    merged_df = partials_df.groupBy(*SERIES).agg(
        *[F.max(name).alias(name) for name in ("last_date", "last_sale_date")],
        array_distinct(flatten(collect_list("zero_days"))).alias("zero_days"),
    )
    streak_days = F.filter(
        "zero_days", lambda day: last_sale_date.isNull() | (day > last_sale_date)
    )
    streaks_df = merged_df.withColumn("zero_days", streak_days)
    return streaks_df.withColumn(
        "consecutive_zero_sales", size("zero_days").cast("long")
    )


def _hash_row(df: DataFrame) -> Column:
    """Return each row's SHA-256, a compact key for the unbounded deduplication state. Adding 0 turns -0.0 into 0.0."""
    values = [
        col(field.name) + 0.0 if field.dataType == NUMBER else field.name
        for field in df.schema
    ]
    return unhex(sha2(to_json(struct(*values)), 256))
