"""DuckDB SQL for the inventory queries."""

from shelfcast.queries.sales_sql import DAILY_PANEL
from shelfcast.queries.shared_sql import DATE_ASC_WINDOW, HISTORY, FULL_SERIES_WINDOW

STOCK_AUDIT_FLAGS = f"""
SELECT store_id, product_id, sale_date, qty_sold, inv_morn, inv_eod,
    CASE WHEN qty_sold <= inv_morn THEN 'Yes' ELSE 'No' END AS stock_covers_sales,
    (inv_eod <= inv_morn) IS TRUE AS closing_consistent
FROM ({HISTORY})
"""

REPAIR_CLOSING_STOCK = f"""
SELECT store_id, product_id, sale_date, qty_sold, inv_morn, inv_eod AS inv_eod_recorded,
    CASE WHEN inv_eod > inv_morn THEN inv_morn - qty_sold ELSE inv_eod END AS inv_eod,
    (inv_eod > inv_morn) IS TRUE AS repaired
FROM ({HISTORY})
"""

REPAIR_CLOSING_FLOORED = f"""
SELECT store_id, product_id, sale_date, qty_sold, inv_morn, inv_available, inv_eod AS inv_eod_recorded,
    CASE WHEN inv_eod > inv_available THEN inv_available - qty_sold ELSE inv_eod END AS inv_eod,
    (inv_eod > inv_available) IS TRUE AS repaired
FROM (SELECT *, CASE WHEN inv_morn < qty_sold THEN qty_sold ELSE inv_morn END AS inv_available FROM ({HISTORY}))
"""

LAST_KNOWN_STOCK = f"""
SELECT store_id, product_id, sale_date, last_value(inv_eod IGNORE NULLS) OVER {DATE_ASC_WINDOW} AS inv_eod,
    last_value(retail_price IGNORE NULLS) OVER {DATE_ASC_WINDOW} AS retail_price
FROM ({HISTORY})
"""

ZERO_SALES_SPELLS = f"""
SELECT store_id, product_id, min(sale_date) AS start_date, max(sale_date) AS end_date, count(*) AS zero_rows,
    count(*) FILTER (inv_morn <= 0) AS out_of_stock_rows, max(sale_date) = last_date AS ongoing
FROM (
    SELECT *, max(sale_date) OVER {FULL_SERIES_WINDOW} AS last_date,
        max(sale_date) FILTER (qty_sold <> 0) OVER {DATE_ASC_WINDOW} AS last_sale
    FROM ({HISTORY})
)
WHERE qty_sold = 0
GROUP BY store_id, product_id, last_sale, last_date
"""

OVERSOLD_SERIES = f"""
SELECT store_id, product_id, series_id, panel_days, count(*) AS oversold_days,
    min(sale_date) AS first_oversold, max(sale_date) AS last_oversold, sum(qty_sold - inv_morn) AS shortfall_units
FROM (SELECT *, count(*) OVER {FULL_SERIES_WINDOW} AS panel_days FROM ({DAILY_PANEL}))
WHERE qty_sold > inv_morn
GROUP BY ALL
"""

MORNING_STOCK_FALLBACK = f"""
SELECT store_id, product_id, sale_date, qty_delivered, qty_returned, inv_morn,
    CASE WHEN inv_morn < 0 THEN lag(inv_eod, 1, 0) OVER {DATE_ASC_WINDOW} + qty_delivered ELSE inv_morn END
        AS inv_morn_adjusted,
    inv_morn < 0 AS used_fallback
FROM ({DAILY_PANEL})
"""

SETTLED_INVENTORY = f"""
WITH RECURSIVE panel AS MATERIALIZED ({DAILY_PANEL}),
settled (store_id, product_id, sale_date, morning, closing) AS (
    SELECT store_id, product_id, min(sale_date) - 1, 0::DOUBLE, 0::DOUBLE FROM panel GROUP BY store_id, product_id
    UNION ALL
    SELECT today.store_id, today.product_id, today.sale_date,
        greatest(yesterday.closing + qty_delivered - qty_returned, qty_sold) AS available,
        CASE WHEN inv_eod > available THEN available - qty_sold ELSE inv_eod END
    FROM settled AS yesterday JOIN panel AS today ON today.store_id = yesterday.store_id
        AND today.product_id = yesterday.product_id AND today.sale_date = yesterday.sale_date + 1
)
SELECT store_id, product_id, sale_date, qty_sold, panel.inv_eod AS inv_eod_recorded,
    morning AS inv_morn, closing AS inv_eod, closing <> panel.inv_eod AS repaired
FROM panel JOIN settled USING (store_id, product_id, sale_date)
"""
