"""The weather queries in DuckDB SQL. Name matching and nearest-neighbour search use brute-force pairwise joins."""

from shelfcast.queries.shared_sql import HISTORY, IN_WEATHER_PERIOD, OBSERVATIONS

_US_WEATHER = f"""
SELECT station_id, obs_date, tavg * 9 / 5 + 32 AS tavg, tmin * 9 / 5 + 32 AS tmin, tmax * 9 / 5 + 32 AS tmax,
    prcp / 25.4 AS prcp, snow / 25.4 AS snow, wdir, wspd / 1.609344 AS wspd, wpgt / 1.609344 AS wpgt, pres, tsun,
    station_name, country, region_code, latitude, longitude
FROM ({OBSERVATIONS}) JOIN stations USING (station_id) WHERE country = 'US'
"""

_STATE_MEDIANS = f"""
SELECT region_code, obs_date, median(tavg) AS tavg, median(prcp) AS prcp
FROM ({_US_WEATHER}) WHERE region_code IS NOT NULL GROUP BY ALL
"""

_CITIES = "SELECT DISTINCT lower(store_city) AS city FROM raw_sales WHERE trim(store_city, ' ') <> ''"

STATION_WEATHER_EXPORT = f"FROM ({_US_WEATHER}) WHERE obs_date {IN_WEATHER_PERIOD}"

STATE_WEATHER_TABLES = f"""
FROM (
    SELECT obs_date, region_code || unnest(['-T', '-P']) AS column_name, unnest([tavg, prcp]) AS median_value
    FROM ({_STATE_MEDIANS}) WHERE obs_date {IN_WEATHER_PERIOD}
)
WHERE median_value IS NOT NULL
"""

REGION_DAILY_MEDIANS = f"""
SELECT country, region_code, obs_date, median(tavg) AS tavg, median(prcp) AS prcp
FROM ({OBSERVATIONS}) JOIN stations USING (station_id)
WHERE region_code IS NOT NULL AND (tavg IS NOT NULL OR prcp IS NOT NULL)
GROUP BY ALL
"""

STATE_SALES_AND_WEATHER = f"""
SELECT store_state, sale_date, count(*) AS series_count, sum(qty_sold) AS qty_sold, medians.tavg, medians.prcp
FROM ({HISTORY}) LEFT JOIN ({_STATE_MEDIANS}) AS medians ON region_code = store_state AND obs_date = sale_date
WHERE store_state IS NOT NULL
GROUP BY ALL
"""

MATCH_CITY_STATIONS = f"""
SELECT city, station_id, station_name, region_code
FROM ({_CITIES}) JOIN stations ON country = 'US' AND contains(lower(station_name), city)
"""

CITY_WEATHER_OF_ALL_DATES = f"""
SELECT city, obs_date, count(*) AS station_count, avg(tavg) AS tavg, avg(tmin) AS tmin, avg(tmax) AS tmax,
    avg(prcp) AS prcp, coalesce(avg(snow), 0) AS snow, avg(wdir) AS wdir, avg(wspd) AS wspd, avg(wpgt) AS wpgt,
    avg(pres) AS pres, avg(tsun) AS tsun
FROM ({_US_WEATHER}) JOIN ({MATCH_CITY_STATIONS}) USING (station_id)
GROUP BY city, obs_date
"""

CITY_DAILY_WEATHER = (
    f"FROM ({CITY_WEATHER_OF_ALL_DATES}) WHERE obs_date {IN_WEATHER_PERIOD}"
)

CITY_WEATHER_COVERAGE = f"""
WITH sale_dates AS (
    SELECT DISTINCT lower(store_city) AS city, coalesce(formatted_date, sale_date) AS obs_date
    FROM raw_sales WHERE obs_date {IN_WEATHER_PERIOD}
)
SELECT *, covered_days / nullif(sale_days, 0) AS coverage
FROM (
    SELECT city, count(station_id) AS station_count, count(DISTINCT region_code) AS region_count
    FROM ({_CITIES}) LEFT JOIN ({MATCH_CITY_STATIONS}) USING (city) GROUP BY city
) JOIN (
    SELECT city, count(obs_date) AS sale_days, count(tavg) AS covered_days
    FROM ({_CITIES}) LEFT JOIN sale_dates USING (city) LEFT JOIN ({CITY_DAILY_WEATHER}) USING (city, obs_date)
    GROUP BY city
) USING (city)
"""

NEAREST_STATIONS = """
SELECT station_id, source_id, row_number() OVER (PARTITION BY station_id ORDER BY km, source_id)::INT AS rank
FROM (
    SELECT own.station_id, other.station_id AS source_id, 2 * 6371 * asin(sqrt(least(1,
        sin(radians(other.latitude - own.latitude) / 2) ** 2 + cos(radians(own.latitude))
        * cos(radians(other.latitude)) * sin(radians(other.longitude - own.longitude) / 2) ** 2))) AS km
    FROM stations AS own JOIN stations AS other ON own.station_id <> other.station_id
    WHERE own.country = 'US'
)
WHERE km <= 35
QUALIFY rank <= 3
"""

WEATHER_AT_STATION_POINTS = f"""
SELECT sources.station_id, obs_date, count(*) AS source_count,
    first(tavg ORDER BY rank) FILTER (tavg IS NOT NULL) AS tavg,
    first(prcp ORDER BY rank) FILTER (prcp IS NOT NULL) AS prcp,
    first(wspd ORDER BY rank) FILTER (wspd IS NOT NULL) AS wspd
FROM (({NEAREST_STATIONS}) UNION ALL SELECT station_id, station_id, 0 FROM stations WHERE country = 'US') AS sources
JOIN ({OBSERVATIONS}) AS readings ON readings.station_id = source_id
WHERE obs_date {IN_WEATHER_PERIOD}
GROUP BY ALL
"""

WEATHER_SALES_CORRELATION = f"""
SELECT store_id, product_id, measure_name, count(measure) AS pair_count,
    CASE WHEN count(DISTINCT measure) > 1 AND count(DISTINCT qty_sold) FILTER (measure IS NOT NULL) > 1
        THEN corr(qty_sold, measure) END AS correlation
FROM (
    SELECT store_id, product_id, qty_sold, unnest(['tavg', 'prcp', 'wspd', 'snow']) AS measure_name,
        unnest([tavg, prcp, wspd, snow]) AS measure
    FROM ({HISTORY})
)
GROUP BY store_id, product_id, measure_name
"""
