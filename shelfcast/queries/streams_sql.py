"""DuckDB SQL for the final state of the live tables after all input rows have been processed."""

from shelfcast.queries.sales_sql import DISTINCT_KEYED_ROWS
from shelfcast.queries.shared_sql import HISTORY, FULL_SERIES_WINDOW
from shelfcast.queries.weather_sql import CITY_WEATHER_OF_ALL_DATES

STREAM_DAILY_SALES = f"""
SELECT store_id, product_id, sale_date, count(*) AS row_count, sum(greatest(qty_sold, 0)) AS qty_sold,
    sum(coalesce(qty_delivered, 0)) AS qty_delivered, sum(coalesce(qty_returned, 0)) AS qty_returned,
    max(greatest(inv_eod, 0)) AS inv_eod
FROM ({DISTINCT_KEYED_ROWS})
GROUP BY ALL
"""

STREAM_VENDOR_CONFLICTS = """
SELECT store_id, product_id, sale_date, count(DISTINCT vendor_id) AS vendor_count,
    min(vendor_id) AS lowest_vendor_id, max(vendor_id) AS highest_vendor_id
FROM vendor_info WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY ALL HAVING vendor_count > 1
"""

STREAM_CITY_WEATHER = f"""
SELECT city, obs_date, station_count, tavg, prcp, wspd, snow FROM ({CITY_WEATHER_OF_ALL_DATES})
"""

STREAM_ZERO_SALES_STREAK = f"""
SELECT store_id, product_id, max(sale_date) AS last_date, last_sale_date,
    count(*) FILTER (last_sale_date IS NULL OR sale_date > last_sale_date) AS consecutive_zero_sales
FROM (SELECT *, max(sale_date) FILTER (qty_sold <> 0) OVER {FULL_SERIES_WINDOW} AS last_sale_date FROM ({HISTORY}))
GROUP BY store_id, product_id, last_sale_date
"""
