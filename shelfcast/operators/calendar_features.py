"""Weekday, holiday and season features and their one-hot encoding."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    make_date,
    sequence,
    when,
    year,
)

from shelfcast.functions.dates import (
    SEASONS,
    WEEKDAYS,
    holiday_flag,
    observed_holiday,
    season,
    weekday_name,
)

# Allowed values of each calendar column. They are fixed, so the one-hot schema never depends on the input dates.
CALENDAR_DOMAINS = {"day_of_week": WEEKDAYS, "holiday": [0, 1], "season": SEASONS}
CALENDAR_COLUMNS = list(CALENDAR_DOMAINS)


def add_calendar_features(df: DataFrame) -> DataFrame:
    """Add ``day_of_week``, ``holiday`` and ``season`` columns derived from ``sale_date``."""
    day = col("sale_date")
    return df.withColumns(
        {
            "day_of_week": weekday_name(day),
            "holiday": holiday_flag(day),
            "season": season(day),
        }
    )


def add_calendar_labels(df: DataFrame) -> DataFrame:
    """Add the three calendar columns as strings, the format used in published forecasts."""
    return add_calendar_features(df).withColumn(
        "holiday", col("holiday").cast("string")
    )


def indicators(
    columns: Iterable[str] = CALENDAR_COLUMNS,
) -> dict[str, tuple[str, str | int]]:
    """Map each indicator name for the given calendar columns to the (column, value) pair it encodes."""
    return {
        f"{name}_{value}".lower(): (name, value)
        for name in columns
        for value in CALENDAR_DOMAINS[name]
    }


def one_hot_encode(
    df: DataFrame, columns: Iterable[str] = CALENDAR_COLUMNS
) -> DataFrame:
    """Add one 0/1 indicator per value of each calendar column, without dropping a reference category."""
    encodings = indicators(columns).items()
    return df.withColumns(
        {
            name: col(column).eqNullSafe(value).cast("int")
            for name, (column, value) in encodings
        }
    )


def decode_one_hot(
    df: DataFrame, columns: Iterable[str] = CALENDAR_COLUMNS
) -> DataFrame:
    """Replace each group of indicators with a string column holding the value of the first indicator set to 1."""
    for column in columns:
        column_indicators = indicators([column])
        values = [
            when(col(name) == 1, str(value))
            for name, (_, value) in column_indicators.items()
        ]
        df = df.withColumn(column, coalesce(*values)).drop(*column_indicators)
    return df


def build_us_federal_holidays(df: DataFrame) -> DataFrame:
    """Return the observed US federal holidays for every year in the ``sale_date`` range, including partial years."""
    years_df = df.agg(
        sequence(year(F.min("sale_date")), year(F.max("sale_date"))).alias("years")
    )
    dates = sequence(
        make_date("year", lit(1), lit(1)), make_date("year", lit(12), lit(31))
    )
    return (
        years_df.select(explode("years").alias("year"))
        .select(explode(dates).alias("holiday_date"))
        .withColumn("holiday", observed_holiday(col("holiday_date")))
        .filter(isnotnull("holiday"))
        .select(
            "holiday_date", "holiday.moved", col("holiday.name").alias("holiday_name")
        )
    )
