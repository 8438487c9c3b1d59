"""DuckDB reference SQL for the feature queries."""

from shelfcast.functions.dates import SEASONS, WEEKDAYS
from shelfcast.queries.shared_sql import (
    DATE_ASC_WINDOW,
    DATE_DESC_WINDOW,
    HISTORY,
    IS_TEST,
    FULL_SERIES_WINDOW,
)
from shelfcast.schemas import SUPPLIERS

HOLIDAY_CALENDAR = """
WITH span AS (SELECT year(min(sale_date)) AS first_year, year(max(sale_date)) AS last_year FROM model_input),
days AS (
    SELECT unnest(generate_series(make_date(first_year, 1, 1), make_date(last_year + 1, 1, 1), INTERVAL 1 DAY))::DATE
        AS own
    FROM span
),
named AS (
    SELECT own, strftime(own, '%b %d') AS fixed, (day(own) + 6) // 7 || strftime(own, ' %a %b') AS floating, CASE
        WHEN fixed = 'Jan 01' THEN 'New Year''s Day'
        WHEN floating = '3 Mon Jan' AND year(own) >= 1986 THEN 'Martin Luther King Jr. Day'
        WHEN floating = '3 Mon Feb' THEN 'Washington''s Birthday'
        WHEN floating LIKE '_ Mon May' AND month(own + 7) = 6 THEN 'Memorial Day'
        WHEN fixed = 'Jun 19' AND year(own) >= 2021 THEN 'Juneteenth'
        WHEN fixed = 'Jul 04' THEN 'Independence Day'
        WHEN floating = '1 Mon Sep' THEN 'Labor Day'
        WHEN floating = '2 Mon Oct' THEN 'Columbus Day'
        WHEN fixed = 'Nov 11' THEN 'Veterans Day'
        WHEN floating = '4 Thu Nov' THEN 'Thanksgiving Day'
        WHEN fixed = 'Dec 25' THEN 'Christmas Day' END AS holiday_name
    FROM days
)
SELECT own + CASE isodow(own) WHEN 6 THEN -1 WHEN 7 THEN 1 ELSE 0 END AS holiday_date,
    isodow(own) > 5 AS moved, holiday_name
FROM named, span
WHERE holiday_name IS NOT NULL AND year(holiday_date) BETWEEN first_year AND last_year
"""

_HISTORY_WITH_CALENDAR = f"""
SELECT history.*, dayname(sale_date) AS day_of_week, (holiday_date IS NOT NULL)::INT AS holiday,
    CASE WHEN month(sale_date) BETWEEN 3 AND 5 THEN 'Spring' WHEN month(sale_date) BETWEEN 6 AND 8 THEN 'Summer'
        WHEN month(sale_date) BETWEEN 9 AND 11 THEN 'Autumn' ELSE 'Winter' END AS season
FROM ({HISTORY}) AS history LEFT JOIN ({HOLIDAY_CALENDAR}) ON holiday_date = sale_date
"""

_INDICATORS = ", ".join(
    [
        f"(day_of_week = '{name}')::INT AS day_of_week_{name.lower()}"
        for name in WEEKDAYS
    ]
    + ["1 - holiday AS holiday_0", "holiday AS holiday_1"]
    + [f"(season = '{name}')::INT AS season_{name.lower()}" for name in SEASONS]
)

_HISTORY_WITH_LAGS = f"""
SELECT *, lag(qty_sold, 7) OVER {DATE_ASC_WINDOW} AS sales_lag_7, lag(inv_eod, 7) OVER {DATE_ASC_WINDOW} AS inv_eod_lag_7
FROM ({_HISTORY_WITH_CALENDAR})
"""

_SEASONAL_MEASURES = ["tavg", "wspd", "sales_lag_7"]


def _build_iqr_fences_sql(source_sql: str) -> str:
    return f"""
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
        qty_sold NOT BETWEEN lower_fence AND upper_fence AS is_outlier
    FROM (
        SELECT *, quantile_cont(qty_sold, 0.25) OVER {FULL_SERIES_WINDOW} AS q1,
            quantile_cont(qty_sold, 0.75) OVER {FULL_SERIES_WINDOW} AS q3
        FROM ({source_sql})
    )
    """


def _build_complete_rows_sql(measures: list[str]) -> str:
    is_complete = " AND ".join(
        f"({name} IS NOT NULL OR count({name}) OVER {FULL_SERIES_WINDOW} = 0)"
        for name in measures
    )
    return _build_iqr_fences_sql(
        f"FROM ({_HISTORY_WITH_LAGS}) QUALIFY NOT {IS_TEST} AND {is_complete}"
    )


CALENDAR_FEATURES = f"""
SELECT store_id, product_id, sale_date, qty_sold, day_of_week, holiday, season, {_INDICATORS},
    {", ".join(f"last_value({name} IGNORE NULLS) OVER {DATE_DESC_WINDOW} AS {name}" for name in SUPPLIERS)}
FROM ({_HISTORY_WITH_CALENDAR})
"""

CALENDAR_DEMAND_PROFILE = f"""
SELECT product_id, season, day_of_week, holiday, count(*) AS row_count, avg(qty_sold) AS mean_units,
    mean_units / nullif(any_value(overall), 0) AS demand_index
FROM (SELECT *, avg(qty_sold) OVER (PARTITION BY product_id) AS overall FROM ({_HISTORY_WITH_CALENDAR}))
GROUP BY product_id, season, day_of_week, holiday
"""

LAG_FEATURES = f"""
SELECT store_id, product_id, sale_date, qty_sold, sales_lag_7,
    lag(inv_eod) OVER {DATE_ASC_WINDOW} AS inv_eod_lag_1, inv_eod_lag_7,
    lag(inv_morn) OVER {DATE_ASC_WINDOW} AS inv_morn_lag_1, lag(inv_morn, 7) OVER {DATE_ASC_WINDOW} AS inv_morn_lag_7
FROM ({_HISTORY_WITH_LAGS})
"""

USABLE_FEATURES = f"""
SELECT store_id, product_id, feature, count(measure) FILTER (NOT {IS_TEST}) AS train_values,
    count(measure) FILTER ({IS_TEST}) AS test_values, count(measure) > 0 AS usable
FROM (
    SELECT *, unnest(['tavg', 'wspd', 'sales_lag_7', 'inv_eod_lag_7']) AS feature,
        unnest([tavg, wspd, sales_lag_7, inv_eod_lag_7]) AS measure
    FROM ({_HISTORY_WITH_LAGS})
)
GROUP BY store_id, product_id, feature
"""

_ROW_COUNTS = f"""
SELECT store_id, product_id, count(*) FILTER (NOT {IS_TEST}) AS train_rows, count(*) FILTER ({IS_TEST}) AS test_rows,
    max(sale_date) FILTER (NOT {IS_TEST}) AS last_training_day
FROM ({HISTORY}) GROUP BY ALL
"""

SPLIT_COUNTS = f"""
SELECT store_id, product_id, train_rows, test_rows,
    CASE WHEN test_rows BETWEEN 1 AND train_rows - 1 THEN 'Yes' ELSE 'No' END AS more_train
FROM ({_ROW_COUNTS}) WHERE train_rows > 0
"""

FUTURE_DATES = f"""
SELECT store_id, product_id, sale_date, horizon_step, qty_sold
FROM (
    SELECT store_id, product_id, sale_date, 0 AS horizon_step FROM ({HISTORY}) WHERE NOT {IS_TEST}
    UNION ALL
    SELECT store_id, product_id, last_training_day + step, step
    FROM (SELECT *, unnest(range(1, test_rows + 1))::INT AS step FROM ({_ROW_COUNTS}) WHERE train_rows > 0)
) LEFT JOIN ({HISTORY}) USING (store_id, product_id, sale_date)
"""

ZERO_OUTLIERS = f"""
SELECT store_id, product_id, sale_date, qty_sold, is_outlier,
    CASE WHEN is_outlier THEN 0 ELSE qty_sold END AS qty_treated
FROM ({_build_iqr_fences_sql(HISTORY)})
"""

OUTLIER_FENCES = f"""
SELECT store_id, product_id, count(*) AS complete_rows, q1, q3, lower_fence, upper_fence,
    count(*) FILTER (is_outlier) AS outlier_rows, coalesce(sum(qty_sold) FILTER (is_outlier), 0) AS outlier_units
FROM ({_build_complete_rows_sql(_SEASONAL_MEASURES)})
GROUP BY ALL
"""

TRAINING_SET = f"""
SELECT store_id, product_id, sale_date, qty_sold, tavg, wspd, sales_lag_7, {_INDICATORS}
FROM ({_build_complete_rows_sql(_SEASONAL_MEASURES)}) WHERE NOT is_outlier
"""

LABELLED_TRAINING_SET = f"""
SELECT store_id, product_id, sale_date, qty_sold, tavg, wspd, sales_lag_7, day_of_week, holiday::TEXT AS holiday, season
FROM ({_build_complete_rows_sql(_SEASONAL_MEASURES)}) WHERE NOT is_outlier
"""

INVENTORY_TRAINING_SET = f"""
SELECT * EXCLUDE (season_spring, season_summer, season_autumn, season_winter)
FROM (
    SELECT store_id, product_id, sale_date, qty_sold, tavg, wspd, sales_lag_7, inv_eod_lag_7, {_INDICATORS}
    FROM ({_build_complete_rows_sql([*_SEASONAL_MEASURES, "inv_eod_lag_7"])}) WHERE NOT is_outlier
)
"""

HOLDOUT_SET = f"""
SELECT store_id, product_id, sale_date, qty_sold,
    {", ".join(f"coalesce(own.{name}, medians.{name}) AS {name}" for name in _SEASONAL_MEASURES)}, {_INDICATORS},
    {" OR ".join(f"(own.{name} IS NULL AND medians.{name} IS NOT NULL)" for name in _SEASONAL_MEASURES)} AS imputed
FROM ({_HISTORY_WITH_LAGS}) AS own JOIN (
    SELECT store_id, product_id, {", ".join(f"median({name}) AS {name}" for name in _SEASONAL_MEASURES)}
    FROM ({TRAINING_SET}) GROUP BY ALL
) AS medians USING (store_id, product_id)
WHERE {IS_TEST}
"""

SERIES_STATUS = f"""
SELECT store_id, product_id, train_rows, count(qty_sold) AS clean_train_rows, test_rows, CASE
    WHEN test_rows = 0 THEN 'no_test_rows' WHEN clean_train_rows <= test_rows THEN 'too_short' ELSE 'ok' END AS status
FROM ({_ROW_COUNTS}) LEFT JOIN ({TRAINING_SET}) USING (store_id, product_id)
GROUP BY store_id, product_id, train_rows, test_rows
"""

TRAINING_LABEL_COUNTS = f"""
SELECT store_id, product_id, qty_sold, count(*) AS row_count,
    row_number() OVER (PARTITION BY store_id, product_id ORDER BY count(*) DESC, qty_sold)::INT AS frequency_rank
FROM ({TRAINING_SET})
GROUP BY store_id, product_id, qty_sold
"""
