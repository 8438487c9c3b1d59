"""The vendor queries in DuckDB SQL."""

from shelfcast.queries.shared_sql import HISTORY, build_forward_backward_fill_sql
from shelfcast.schemas import SUPPLIERS

VENDOR_CARDINALITY = """
SELECT store_id, product_id, sale_date, count(DISTINCT vendor_id) AS vendor_count,
    count(DISTINCT retailer_id) AS retailer_count, vendor_count < 2 AS single_vendor
FROM vendor_info WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY store_id, product_id, sale_date
"""

VENDOR_ENRICHED_INPUT = f"""
SELECT history.*, {build_forward_backward_fill_sql(*SUPPLIERS)}
FROM (SELECT * EXCLUDE ({", ".join(SUPPLIERS)}) FROM ({HISTORY})) AS history
LEFT JOIN (
    FROM vendor_info
    WINDOW one_day AS (PARTITION BY store_id, product_id, sale_date)
    QUALIFY count(DISTINCT vendor_id) OVER one_day < 2
        AND row_number() OVER (one_day ORDER BY retailer_id, vendor_name, retailer_name, vendor_id) = 1
) USING (store_id, product_id, sale_date)
"""

ENRICH_ROUTE = f"""
SELECT store_id, product_id, sale_date, vendor_id, qty_sold, route_id, routes.vendor_name AS route_vendor_name
FROM ({VENDOR_ENRICHED_INPUT})
LEFT JOIN (SELECT DISTINCT * FROM vendor_route) AS routes USING (vendor_id, store_id, product_id)
"""

ROUTE_DAILY_DEMAND = f"""
SELECT vendor_id, route_id, sale_date, count(DISTINCT store_id) AS store_count, count(*) AS series_count,
    sum(qty_sold) AS qty_sold
FROM (SELECT DISTINCT * EXCLUDE (route_vendor_name) FROM ({ENRICH_ROUTE}) WHERE route_id IS NOT NULL)
GROUP BY ALL
"""

ROUTES_BY_VENDOR_NAME = f"""
SELECT vendor_name, route_id, series_count, qty_sold, count(DISTINCT store_id) AS route_stores
FROM (
    SELECT vendor_name, count(DISTINCT (store_id, product_id)) AS series_count, sum(qty_sold) AS qty_sold
    FROM ({HISTORY}) WHERE vendor_name IS NOT NULL GROUP BY ALL
) LEFT JOIN (FROM vendor_route WHERE route_id IS NOT NULL) USING (vendor_name)
GROUP BY ALL
"""
