"""Weekday, season and observed US federal holiday expressions that work for any year and need no join."""

from calendar import FRIDAY, MONDAY, THURSDAY
from collections import defaultdict
from collections.abc import Iterator
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, expr, get, lit, try_element_at, when

WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

# Three months per season, starting in March.
SEASONS = ["Spring", "Summer", "Autumn", "Winter"]

# US federal holidays on a fixed date: name, month, day, first year.
FIXED_HOLIDAYS = [
    ("New Year's Day", 1, 1, None),
    ("Juneteenth", 6, 19, 2021),
    ("Independence Day", 7, 4, None),
    ("Veterans Day", 11, 11, None),
    ("Christmas Day", 12, 25, None),
]

# US federal holidays on a fixed weekday: name, month, earliest day, weekday, first year.
FLOATING_HOLIDAYS = [
    ("Martin Luther King Jr. Day", 1, 15, MONDAY, 1986),
    ("Washington's Birthday", 2, 15, MONDAY, None),
    ("Memorial Day", 5, 25, MONDAY, None),
    ("Labor Day", 9, 1, MONDAY, None),
    ("Columbus Day", 10, 8, MONDAY, None),
    ("Thanksgiving Day", 11, 22, THURSDAY, None),
]


def within_dates(start: date | None, end: date | None) -> Column:
    """Return whether ``sale_date`` is between ``start`` and ``end`` inclusive. A bound of None is ignored."""
    sale_date = col("sale_date")
    always_true = lit(True)
    return (sale_date >= start if start else always_true) & (
        sale_date <= end if end else always_true
    )


def weekday_name(date_col: Column) -> Column:
    """Return the full English weekday name."""
    return get(lit(WEEKDAYS), F.weekday(date_col))


def season(date_col: Column) -> Column:
    """Return the meteorological season in the northern hemisphere."""
    return get(lit(SEASONS), ((F.month(date_col) + 9) % 12 / 3).cast("int"))


def observed_holiday(date_col: Column) -> Column:
    """Return a struct with the observed holiday's ``name`` and whether it was ``moved``, or null on other days.

    Month, day of month and weekday determine the holiday, so the rules are expanded into a small map literal.
    """
    map_entries = ", ".join(
        f"{_encode_day(observed.month, observed.day, weekday)}, "
        f"named_struct('name', {_quote_sql_string(name)}, 'moved', {moved}, 'since', {first_year or date.min.year})"
        for name, first_year, observed, weekday, moved in _iter_holiday_observances()
    )
    day_key = _encode_day(F.month(date_col), dayofmonth(date_col), F.weekday(date_col))
    holiday = try_element_at(expr(f"map({map_entries})"), day_key)
    return when(F.year(date_col) >= holiday["since"], holiday)


def holiday_flag(date_col: Column) -> Column:
    """Return 1 on an observed holiday, otherwise 0."""
    # Use isin: Spark's set lookups take constant time, whereas its map lookups are linear scans.
    keys_by_year = defaultdict(list)
    for _, first_year, observed, weekday, _ in _iter_holiday_observances():
        keys_by_year[first_year or date.min.year].append(
            _encode_day(observed.month, observed.day, weekday)
        )
    day_key = _encode_day(F.month(date_col), dayofmonth(date_col), F.weekday(date_col))
    is_holiday = reduce(
        or_,
        (
            day_key.isin(keys) & (F.year(date_col) >= year)
            for year, keys in keys_by_year.items()
        ),
    )
    return when(is_holiday, 1).otherwise(0)


def _encode_day(
    month: Column | int, day: Column | int, weekday: Column | int
) -> Column | int:
    return month * 1000 + day * 10 + weekday


def _iter_holiday_observances() -> Iterator[tuple[str, int | None, date, int, bool]]:
    """Yield every possible holiday observance as (name, first year, date in a reference year, weekday, moved)."""
    reference_year, one_day = 2001, timedelta(days=1)
    for name, month, day, first_year in FIXED_HOLIDAYS:
        holiday_date = date(reference_year, month, day)
        for weekday in range(MONDAY, FRIDAY + 1):
            yield name, first_year, holiday_date, weekday, False
        yield name, first_year, holiday_date - one_day, FRIDAY, True
        yield name, first_year, holiday_date + one_day, MONDAY, True
    for name, month, earliest_day, weekday, first_year in FLOATING_HOLIDAYS:
        for day in range(earliest_day, earliest_day + 7):
            yield name, first_year, date(reference_year, month, day), weekday, False


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("'", r"\'") + "'"
