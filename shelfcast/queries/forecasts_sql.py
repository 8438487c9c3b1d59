"""DuckDB SQL for the seasonal naive forecast queries. Trained models have no SQL and are covered by property tests."""

from shelfcast.queries.shared_sql import (
    DATE_ASC_WINDOW,
    HISTORY,
    IS_TEST,
    FULL_SERIES_WINDOW,
)

_FORECAST = f"""
SELECT *, CASE WHEN {IS_TEST} THEN lag(qty_sold, 7) OVER {DATE_ASC_WINDOW} END AS forecast, forecast - qty_sold AS residual
FROM ({HISTORY})
"""


def _build_capped_ratio_sql(error_expr: str, actual_expr: str) -> str:
    return f"CASE WHEN {actual_expr} <> 0 THEN {error_expr} / {actual_expr} WHEN {error_expr} > 0 THEN 100 END"


LAST_WEEK_BACKTEST = f"""
SELECT store_id, product_id, sale_date, CASE WHEN {IS_TEST} THEN 'Test' ELSE 'Train' END AS rec_type, qty_sold,
    coalesce(forecast, qty_sold) AS pred, residual,
    sqrt(avg(residual * residual) OVER series) AS rmse, avg(abs(residual)) OVER series AS mae,
    {_build_capped_ratio_sql("sum(abs(residual)) OVER series", "sum(qty_sold) FILTER (forecast IS NOT NULL) OVER series")}
        AS wmape
FROM ({_FORECAST})
WINDOW series AS {FULL_SERIES_WINDOW}
"""

ERROR_ROLLUP = f"""
WITH leveled AS (
    SELECT *, unnest(['total', 'state', 'store', 'product']) AS group_level
    FROM ({_FORECAST}) WHERE forecast IS NOT NULL
),
days AS (
    SELECT group_level, CASE group_level WHEN 'state' THEN store_state END AS state,
        CASE group_level WHEN 'store' THEN store_id END AS store,
        CASE group_level WHEN 'product' THEN product_id END AS product, sale_date,
        count(*) AS scored, sum(qty_sold) AS actual, sum(forecast) AS predicted, sum(abs(residual)) AS missed
    FROM leveled GROUP BY ALL
)
SELECT group_level, state AS store_state, store AS store_id, product AS product_id,
    sum(scored)::BIGINT AS scored_rows, sum(actual) AS actual_units, sum(predicted) AS forecast_units,
    {_build_capped_ratio_sql("sum(missed)", "actual_units")} AS wmape,
    {_build_capped_ratio_sql("sum(abs(predicted - actual))", "actual_units")} AS daily_wmape,
    (forecast_units - actual_units) / nullif(forecast_units, 0) AS bias_ratio
FROM days GROUP BY group_level, state, store, product
"""
