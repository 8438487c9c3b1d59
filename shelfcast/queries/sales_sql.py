"""DuckDB SQL for the sales queries."""

from shelfcast.queries.shared_sql import (
    DATE_ASC_WINDOW,
    IS_TEST,
    RAW_ROWS,
    FULL_SERIES_WINDOW,
    build_forward_backward_fill_sql,
)
from shelfcast.queries.weather_sql import CITY_DAILY_WEATHER
from shelfcast.schemas import DESCRIPTIONS, RAW_SALES, SUPPLIERS

_COALESCED_KEY_COLUMNS = """* EXCLUDE (store_key, product_key, formatted_date) REPLACE (
    coalesce(store_key, store_id) AS store_id, coalesce(product_key, product_id) AS product_id,
    coalesce(formatted_date, sale_date) AS sale_date)"""
_HAS_KEYS = "store_id IS NOT NULL AND product_id IS NOT NULL AND sale_date IS NOT NULL"
_VALID_KEY_ROWS = (
    f"FROM (SELECT {_COALESCED_KEY_COLUMNS} FROM ({RAW_ROWS})) WHERE {_HAS_KEYS}"
)
_ATTRIBUTE_COLUMNS = ["series_id", *DESCRIPTIONS, *SUPPLIERS, "inv_eod"]

_DATE_SPINE = """
SELECT store_id, product_id,
    unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
FROM days GROUP BY store_id, product_id
"""

DISTINCT_KEYED_ROWS = f"FROM (SELECT {_COALESCED_KEY_COLUMNS} FROM (SELECT DISTINCT * FROM ({RAW_ROWS}))) WHERE {_HAS_KEYS}"

NULL_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS missing_count,
        count({name}) < count(*) AS any_missing, count({name}) = 0 AS all_missing
    FROM ({RAW_ROWS})
    """ for name in RAW_SALES.columns)

SERIES_COVERAGE = f"""
SELECT store_id, product_id, store_id || '-' || product_id AS series_id,
    min(sale_date) AS first_date, max(sale_date) AS last_date, count(*) AS row_count,
    count(DISTINCT sale_date) AS observed_days, last_date - first_date + 1 - observed_days AS missing_days,
    greatest(max(step) - 1, 0) AS longest_gap, bool_or({IS_TEST}) AS active
FROM (SELECT *, sale_date - lag(sale_date) OVER {DATE_ASC_WINDOW} AS step FROM ({_VALID_KEY_ROWS}))
GROUP BY store_id, product_id
"""

SALES_QUARANTINE = f"""
SELECT *, concat_ws(', ',
    CASE WHEN store_id IS NULL AND store_key IS NULL THEN 'no store_id' END,
    CASE WHEN product_id IS NULL AND product_key IS NULL THEN 'no product_id' END,
    CASE WHEN sale_date IS NULL AND formatted_date IS NULL THEN 'no sale_date' END) AS reason
FROM ({RAW_ROWS}) WHERE reason <> ''
"""

_SINGLE_VENDOR_ROWS = f"""
FROM (SELECT DISTINCT * FROM ({_VALID_KEY_ROWS}))
QUALIFY count(DISTINCT vendor_id) OVER (PARTITION BY store_id, product_id, sale_date) < 2
"""

CLEAN_SALES = f"""
SELECT *, CASE WHEN store_zip IS NOT NULL
    THEN sum(qty_sold) OVER (PARTITION BY store_zip, product_id) END AS zip_units
FROM (
    SELECT store_id, product_id, sale_date, store_id || '-' || product_id AS series_id,
        {", ".join(DESCRIPTIONS + SUPPLIERS)}, greatest(inv_eod, 0) AS inv_eod,
        coalesce(qty_delivered, 0) AS qty_delivered, coalesce(qty_returned, 0) AS qty_returned,
        greatest(qty_sold, 0) AS qty_sold
    FROM ({_SINGLE_VENDOR_ROWS})
    QUALIFY bool_or({IS_TEST}) OVER {FULL_SERIES_WINDOW}
)
"""

CLEANING_AUDIT = f"""
SELECT store_id, count(*) FILTER (step = 0) AS raw_rows,
    count(*) FILTER (step = 0) - count(*) FILTER (step = 1) AS missing_key_rows,
    count(*) FILTER (step = 1) - count(*) FILTER (step = 2) AS repeated_rows,
    count(*) FILTER (step = 2) - count(*) FILTER (step = 3) AS multi_vendor_rows,
    count(*) FILTER (step = 3) - count(*) FILTER (step = 4) AS inactive_rows,
    count(*) FILTER (step = 4) AS kept_rows, count(*) FILTER (step = 5) AS overridden_rows
FROM (
    SELECT coalesce(store_key, store_id) AS store_id, 0 AS step FROM raw_sales
    UNION ALL SELECT store_id, 1 FROM ({_VALID_KEY_ROWS})
    UNION ALL SELECT store_id, 2 FROM (SELECT DISTINCT * FROM ({_VALID_KEY_ROWS}))
    UNION ALL SELECT store_id, 3 FROM ({_SINGLE_VENDOR_ROWS})
    UNION ALL SELECT store_id, 4 FROM ({CLEAN_SALES})
    UNION ALL SELECT coalesce(store_key, store_id), 5 FROM raw_sales
    WHERE store_id <> store_key OR product_id <> product_key OR sale_date <> formatted_date
)
GROUP BY store_id
"""

FILL_MISSING_DAYS = f"""
WITH days AS ({DISTINCT_KEYED_ROWS})
SELECT store_id, product_id, sale_date, coalesce(sum(qty_sold), 0) AS qty_sold,
    coalesce(sum(qty_delivered), 0) AS qty_delivered, coalesce(sum(qty_returned), 0) AS qty_returned,
    max(inv_eod) AS inv_eod, count(days.sale_date) = 0 AS added
FROM ({_DATE_SPINE}) LEFT JOIN days USING (store_id, product_id, sale_date)
GROUP BY store_id, product_id, sale_date
"""

DAILY_PANEL = f"""
WITH days AS ({CLEAN_SALES}),
merged AS (
    SELECT store_id, product_id, sale_date, {", ".join(f"max({name}) AS {name}" for name in _ATTRIBUTE_COLUMNS)},
        coalesce(sum(qty_delivered), 0) AS qty_delivered, coalesce(sum(qty_returned), 0) AS qty_returned,
        coalesce(sum(qty_sold), 0) AS qty_sold, max(zip_units) AS zip_units
    FROM ({_DATE_SPINE}) LEFT JOIN days USING (store_id, product_id, sale_date)
    GROUP BY store_id, product_id, sale_date
)
SELECT *, lag(inv_eod, 1, 0) OVER {DATE_ASC_WINDOW} + qty_delivered - qty_returned AS inv_morn
FROM (
    SELECT store_id, product_id, sale_date, {build_forward_backward_fill_sql(*_ATTRIBUTE_COLUMNS)},
        qty_delivered, qty_returned, qty_sold, {build_forward_backward_fill_sql("zip_units")}
    FROM merged
)
"""

FIRST_SERIES_PANEL = f"FROM ({DAILY_PANEL}) QUALIFY dense_rank() OVER (ORDER BY store_id, product_id) <= 100"

REFRESH_DAILY_PANEL = DAILY_PANEL

_AMOUNT_COLUMNS = ["inv_morn", "qty_delivered", "qty_returned", "qty_sold", "inv_eod"]
_IS_REVISED = "abs(earlier.{0} - later.{0}) > 1e-9 * greatest(least(abs(earlier.{0}), abs(later.{0})), 1)"

# Row-level diff between two full panel snapshots, ``earlier`` and ``later``.
REVISED_DAYS = f"""
SELECT store_id, product_id, sale_date,
    CASE WHEN earlier.series_id IS NULL THEN 'added' WHEN later.series_id IS NULL THEN 'removed'
        WHEN {" OR ".join(map(_IS_REVISED.format, _AMOUNT_COLUMNS))} THEN 'changed' END AS revision,
    {", ".join(f"earlier.{name} AS old_{name}" for name in _AMOUNT_COLUMNS)},
    {", ".join(f"later.{name}" for name in _AMOUNT_COLUMNS)}
FROM earlier FULL JOIN later USING (store_id, product_id, sale_date) WHERE revision IS NOT NULL
"""

LATE_RECORD_REVISIONS = f"""
WITH stock_records AS MATERIALIZED (FROM raw_sales WHERE formatted_date IS NOT NULL),
    earlier AS (WITH raw_sales AS (FROM stock_records) FROM ({DAILY_PANEL})), later AS ({DAILY_PANEL})
{REVISED_DAYS}
"""

STORED_PANEL_MONTH = f"FROM ({DAILY_PANEL}) WHERE sale_date BETWEEN DATE '2022-07-01' AND DATE '2022-07-31'"

SERIES_CLOSINGS = f"""
SELECT store_id, product_id, min(sale_date) AS first_date, max(sale_date) AS last_date, bool_or({IS_TEST}) AS active,
    last(inv_eod ORDER BY sale_date) AS inv_eod,
    last(retail_price ORDER BY sale_date) FILTER (retail_price IS NOT NULL) AS retail_price,
    last(vendor_id ORDER BY sale_date) FILTER (vendor_id IS NOT NULL) AS vendor_id, sum(sold) AS total_units
FROM (
    SELECT store_id, product_id, sale_date, max(greatest(inv_eod, 0)) AS inv_eod, max(retail_price) AS retail_price,
        max(vendor_id) AS vendor_id, sum(greatest(qty_sold, 0)) AS sold
    FROM ({_SINGLE_VENDOR_ROWS}) GROUP BY store_id, product_id, sale_date
)
GROUP BY store_id, product_id
"""

STORE_ZIP_SHARE = f"""
SELECT store_zip, product_id, store_id, sum(qty_sold) AS store_units, zip_units,
    count(*) OVER (PARTITION BY store_zip, product_id) AS store_count,
    store_units / nullif(zip_units, 0) AS zip_share
FROM ({CLEAN_SALES}) WHERE store_zip IS NOT NULL
GROUP BY store_zip, product_id, store_id, zip_units
"""

DAILY_ZIP_UNITS = f"""
SELECT store_id, product_id, sale_date, store_zip, qty_sold, coalesce(units, 0) AS zip_units_day
FROM ({DAILY_PANEL}) LEFT JOIN (
    SELECT store_zip, product_id, sale_date, sum(qty_sold) AS units FROM ({CLEAN_SALES}) GROUP BY ALL
) USING (store_zip, product_id, sale_date)
"""

_PANEL_WITH_SHARE = f"""
SELECT *, qty_sold / nullif(zip_units, 0) AS proportion_sale
FROM (
    SELECT * REPLACE (CASE WHEN zip_units < qty_sold THEN qty_sold ELSE zip_units END AS zip_units)
    FROM ({DAILY_PANEL}) WHERE sale_date > DATE '2021-05-31'
)
"""

ZIP_SHARE_LAGS = f"""
SELECT store_id, product_id, sale_date, proportion_sale,
    lag(proportion_sale, 7) OVER {DATE_ASC_WINDOW} AS share_lag_7, lag(proportion_sale, 14) OVER {DATE_ASC_WINDOW} AS share_lag_14
FROM ({_PANEL_WITH_SHARE})
"""

PREPARE_SALES_HISTORY = f"""
SELECT sale_date, store_id, product_id, series_id, {", ".join(DESCRIPTIONS)}, inv_morn,
    CASE WHEN inv_eod > inv_morn THEN inv_morn - qty_sold ELSE inv_eod END AS inv_eod,
    qty_sold, zip_units, tavg, prcp, wspd, snow, proportion_sale
FROM ({_PANEL_WITH_SHARE}) LEFT JOIN ({CITY_DAILY_WEATHER}) ON city = lower(store_city) AND obs_date = sale_date
"""
