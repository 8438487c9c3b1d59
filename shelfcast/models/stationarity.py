"""Per-series stationarity testing of sales with the augmented Dickey-Fuller (ADF) test."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    sort_array,
    struct,
)

from shelfcast.models.per_series import repartition_by_series
from shelfcast.schemas import SERIES

# The 5% critical value for a regression with a constant, as a polynomial in 1 / observations (MacKinnon, 2010).
CRITICAL_VALUE_COEFFICIENTS = (-2.86154, -2.8903, -4.234, -40.04)

# A column is collinear with the preceding columns if they leave at most this fraction of its norm unexplained.
_COLLINEARITY_TOLERANCE = 1e-11

_RESULT_TYPE = pa.struct({"lag_order": pa.int32(), "adf_statistic": pa.float64()})


def compute_stationarity(history: DataFrame) -> DataFrame:
    """Return the ``adf_statistic`` of each series' sales and whether the series is ``stationary`` at the 5% level.

    Regresses the first difference of sales on a constant, the lagged level and ``lag_order`` lagged differences,
    with the order selected by AIC. Missing days are ignored. All results except ``row_count`` are null for a series
    that is too short or too regular to test, such as one with constant sales.
    """

    @arrow_udf("lag_order int, adf_statistic double")
    def adf_udf(series: pa.Array) -> pa.Array:
        return pa.array(
            [
                dickey_fuller(sales.values.to_numpy(zero_copy_only=False))
                for sales in series
            ],
            _RESULT_TYPE,
        )

    ordered_sales = sort_array(collect_list(struct("sale_date", "qty_sold")))[
        "qty_sold"
    ]
    series = (
        repartition_by_series(history)
        .groupBy(*SERIES)
        .agg(count("*").alias("row_count"), ordered_sales.alias("sales"))
    )
    adf_results = series.withColumn("test", adf_udf("sales")).select(
        *SERIES, "row_count", "test.*"
    )
    num_observations = col("row_count") - 1 - col("lag_order")
    critical_value = sum(
        coef / F.pow(num_observations, power)
        for power, coef in enumerate(CRITICAL_VALUE_COEFFICIENTS)
    )
    return adf_results.withColumns(
        {
            "critical_value": critical_value,
            "stationary": col("adf_statistic") < critical_value,
        }
    )


def dickey_fuller(sales: np.ndarray) -> tuple[int, float] | tuple[None, None]:
    """Return the lag order and ADF statistic for one series' date-ordered sales."""
    max_lag = min(math.ceil(12 * (len(sales) / 100) ** 0.25), len(sales) // 2 - 2)
    if max_lag < 0 or not np.isfinite(sales).all():
        return None, None
    r_factor = _compute_qr_factor(sales, max_lag)
    if (
        np.abs(r_factor.diagonal())
        <= _COLLINEARITY_TOLERANCE * np.linalg.norm(r_factor, axis=0)
    ).any():
        return None, None
    # The models are nested, so the last column of a single R factor gives the residual sum of squares for every order.
    rss = np.cumsum(r_factor[:1:-1, -1] ** 2)[::-1]
    lag_order = int(
        np.argmin((len(sales) - 1 - max_lag) * np.log(rss) + 2 * np.arange(max_lag + 1))
    )

    r_factor = _compute_qr_factor(sales, lag_order)
    r_inv_level_row = np.linalg.inv(r_factor[:-1, :-1])[1]
    residual_std = abs(r_factor[-1, -1]) / math.sqrt(len(sales) - 2 * lag_order - 3)
    return lag_order, float(
        r_inv_level_row
        @ r_factor[:-1, -1]
        / (residual_std * np.linalg.norm(r_inv_level_row))
    )


def _compute_qr_factor(sales: np.ndarray, lag_order: int) -> np.ndarray:
    """Return R from the QR decomposition of [constant, lagged level, lagged differences, current difference]."""
    diffs = np.lib.stride_tricks.sliding_window_view(np.diff(sales), lag_order + 1)[
        :, ::-1
    ]
    level = sales[lag_order:-1] - np.median(sales)
    return np.linalg.qr(
        np.column_stack([np.ones(len(level)), level, diffs[:, 1:], diffs[:, 0]]),
        mode="r",
    )
