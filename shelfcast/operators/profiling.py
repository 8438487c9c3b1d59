"""Data profiling summaries for inspecting a table before forecasting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    date_format,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    row_number,
    signum,
    stddev_pop,
    struct,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from shelfcast.functions.quantities import approx_quantile, clamp_nonnegative
from shelfcast.operators.calendar_features import add_calendar_features
from shelfcast.operators.outliers import QUARTILES, compute_fences_from_quartiles
from shelfcast.schemas import SERIES, STORE_MEASURES

# Distinct counts use 2^14 HyperLogLog registers, for a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count, computed in a single pass."""
    null_counts = [
        struct(
            lit(name).alias("column_name"),
            count_if(isnull(name)).alias("missing_count"),
        )
        for name in df.columns
    ]
    counts = df.agg(count("*").alias("row_count"), array(*null_counts).alias("columns"))
    return counts.select("row_count", inline("columns")).select(
        "column_name",
        "row_count",
        "missing_count",
        (col("missing_count") > 0).alias("any_missing"),
        (col("missing_count") == col("row_count")).alias("all_missing"),
    )


def summarize_dataset(df: DataFrame) -> DataFrame:
    """Return one row with the date range and exact counts of rows, series-days, stores, products and series."""
    per_series = df.groupBy(*SERIES).agg(
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        count("*").alias("row_count"),
        count_distinct("sale_date").alias("distinct_rows"),
    )
    return per_series.agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("row_count").alias("row_count"),
        F.sum("distinct_rows").alias("distinct_rows"),
        count_distinct("store_id").alias("store_count"),
        count_distinct("product_id").alias("product_count"),
        count("*").alias("series_count"),
    ).fillna(0)


def value_counts(history: DataFrame, column: str) -> DataFrame:
    """Count each non-null value per series and rank by descending frequency, breaking ties by the lower value."""
    counts = (
        history.dropna(subset=[column])
        .groupBy(*SERIES, column)
        .agg(count("*").alias("row_count"))
    )
    frequency_window = Window.partitionBy(*SERIES).orderBy(desc("row_count"), column)
    return counts.withColumn("frequency_rank", row_number().over(frequency_window))


def profile_calendar_demand(history: DataFrame) -> DataFrame:
    """Compute each product's mean daily sales by season, weekday and holiday, and the ratio to its overall mean."""
    keys = ["product_id", "season", "day_of_week", "holiday"]
    aggs = [count("*").alias("row_count"), F.sum("qty_sold").alias("units")]
    group_totals = add_calendar_features(history).groupBy(*keys).agg(*aggs)
    # Each window partition has at most 4 x 7 x 2 rows, regardless of how many stores sell the product.
    product_window = Window.partitionBy("product_id")
    mean = col("units") / col("row_count")
    overall_mean = F.sum("units").over(product_window) / F.sum("row_count").over(
        product_window
    )
    return group_totals.select(
        *keys,
        "row_count",
        mean.alias("mean_units"),
        try_divide(mean, overall_mean).alias("demand_index"),
    )


def compute_sales_correlation(
    history: DataFrame, measures: Sequence[str] = STORE_MEASURES
) -> DataFrame:
    """Compute the Pearson correlation of each series' sales with each measure; null if either is constant."""

    def build_correlation_struct(name: str) -> Column:
        measure = col(name)
        sales = when(isnotnull(name), col("qty_sold"))
        both_vary = (F.min(measure) < F.max(measure)) & (F.min(sales) < F.max(sales))
        # In ANSI mode, Spark's corr() raises an error if either input is constant.
        pearson = try_divide(
            covar_pop(sales, measure), stddev_pop(sales) * stddev_pop(measure)
        )
        clamped = when(F.abs(pearson) > 1, signum(pearson)).otherwise(pearson)
        return struct(
            lit(name).alias("measure_name"),
            count(measure).alias("pair_count"),
            when(both_vary & ~isnan(pearson), clamped).alias("correlation"),
        )

    per_series = history.groupBy(*SERIES).agg(
        array(*map(build_correlation_struct, measures)).alias("measures")
    )
    return per_series.select(*SERIES, inline("measures"))


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Estimate the distinct stores, products and series in rows with valid keys, per month and overall ('all').

    HyperLogLog sketches are built once per month, then merged to get the overall counts.
    """
    sketch_inputs = {
        "store_count": "store_id",
        "product_count": "product_id",
        "series_count": xxhash64(*SERIES),
    }
    monthly_sketches = df.groupBy(trunc("sale_date", "month").alias("month")).agg(
        count("*").alias("rows"),
        *[
            hll_sketch_agg(value, _SKETCH_BITS).alias(name)
            for name, value in sketch_inputs.items()
        ],
    )
    periods = explode(array(date_format("month", "yyyy-MM"), lit("all")))
    return (
        monthly_sketches.withColumn("period_label", periods)
        .groupBy("period_label")
        .agg(
            F.sum("rows").alias("row_count"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ],
        )
    )


def estimate_product_fences(df: DataFrame) -> DataFrame:
    """Estimate each product's sales quartiles and outlier fences across all stores, using approximate quantiles."""
    sales = clamp_nonnegative(col("qty_sold"))
    quartiles = approx_quantile(sales, QUARTILES).alias("quartiles")
    non_null = df.dropna(subset=["product_id", "qty_sold"])
    return compute_fences_from_quartiles(
        non_null.groupBy("product_id").agg(count("*").alias("value_count"), quartiles)
    )
