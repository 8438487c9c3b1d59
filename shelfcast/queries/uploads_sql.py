"""DuckDB SQL for the upload queries."""

from shelfcast.queries.features_sql import SERIES_STATUS
from shelfcast.queries.shared_sql import DATE_ASC_WINDOW, HISTORY, UPLOAD_ROWS
from shelfcast.schemas import MODEL_INPUT, TEXT

_TEXT_COLUMNS = [field.name for field in MODEL_INPUT.schema if field.dataType == TEXT]

LOAD_UPLOAD = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)}) FROM ({UPLOAD_ROWS})
"""

UPLOAD_SUMMARY = """
SELECT min(sale_date) AS first_date, max(sale_date) AS last_date, count(*) AS row_count,
    count(DISTINCT (store_id, product_id, sale_date)) AS distinct_rows, count(DISTINCT store_id) AS store_count,
    count(DISTINCT product_id) AS product_count, count(DISTINCT (store_id, product_id)) AS series_count
FROM model_input
"""

DATE_RANGE_VIEW = f"""
SELECT row_number() OVER (ORDER BY sale_date, store_id, product_id) AS row_position, *
FROM ({UPLOAD_ROWS}) WHERE sale_date BETWEEN DATE '2022-04-01' AND DATE '2022-06-30'
"""

SERIES_LOOKUP = f"""
SELECT store_id || '-' || product_id AS series_id, row_number() OVER {DATE_ASC_WINDOW} AS row_position, *
FROM ({HISTORY}) SEMI JOIN scenarios USING (store_id, product_id)
"""

STORE_CHOICES = f"SELECT store_id, count(*) AS product_count FROM ({SERIES_STATUS}) WHERE status = 'ok' GROUP BY ALL"

VIEW_LISTS = """
SELECT view_id, list(store_id) FILTER (store_id IS NOT NULL) AS stores,
    list(product_id) FILTER (product_id IS NOT NULL) AS products
FROM chart_picks GROUP BY view_id
"""

VIEW_PRODUCT_CHOICES = f"""
SELECT view_id, product_id, count(*) AS store_count, bool_or(list_contains(products, product_id)) IS TRUE AS picked
FROM ({VIEW_LISTS}) JOIN ({SERIES_STATUS}) ON status = 'ok' AND (stores IS NULL OR list_contains(stores, store_id))
GROUP BY view_id, product_id
"""

SERIES_SALES_CHOICES = f"""
SELECT store_id, product_id, qty_sold, min(sale_date) AS first_seen, count(*) AS day_count,
    row_number() OVER (PARTITION BY store_id, product_id ORDER BY min(sale_date))::INT AS choice_order
FROM ({HISTORY})
GROUP BY store_id, product_id, qty_sold
"""
