"""Shared DuckDB SQL fragments, including the input tables with NaN converted to null."""

from shelfcast.schemas import MODEL_INPUT, NUMBER, RAW_SALES, STATION_WEATHER, Table


def _build_nan_to_null_sql(table: Table) -> str:
    numeric_columns = [field.name for field in table.schema if field.dataType == NUMBER]
    replace_exprs = ", ".join(
        f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}"
        for name in numeric_columns
    )
    return f"SELECT * REPLACE ({replace_exprs}) FROM {table.name}"


RAW_ROWS = _build_nan_to_null_sql(RAW_SALES)
UPLOAD_ROWS = _build_nan_to_null_sql(MODEL_INPUT)
HISTORY = f"SELECT DISTINCT * FROM ({UPLOAD_ROWS})"
OBSERVATIONS = f"SELECT DISTINCT * FROM ({_build_nan_to_null_sql(STATION_WEATHER)})"

IS_TEST = "(sale_date > DATE '2022-06-30')"
IN_WEATHER_PERIOD = "BETWEEN DATE '2021-06-01' AND DATE '2022-09-30'"

FULL_SERIES_WINDOW = "(PARTITION BY store_id, product_id)"
DATE_ASC_WINDOW = "(PARTITION BY store_id, product_id ORDER BY sale_date)"
DATE_DESC_WINDOW = "(PARTITION BY store_id, product_id ORDER BY sale_date DESC)"


def build_forward_backward_fill_sql(*columns: str) -> str:
    """Build SELECT expressions that forward-fill each column, then backward-fill any remaining nulls."""
    return ", ".join(
        f"coalesce(last_value({name} IGNORE NULLS) OVER {DATE_ASC_WINDOW}, "
        f"last_value({name} IGNORE NULLS) OVER {DATE_DESC_WINDOW}) AS {name}"
        for name in columns
    )
