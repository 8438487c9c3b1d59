"""Check the augmented Dickey-Fuller test against independent OLS fits and synthetic series with known properties."""

import math

import numpy as np
import pytest

from shelfcast.models.stationarity import compute_stationarity
from shelfcast.queries.forecasts import sales_stationarity
from shelfcast.queries.shared_sql import HISTORY
from shelfcast.schemas import MODEL_INPUT
from tests.support import make_df, run_sql, make_series_rows, values


def reference_stationarity_test(sales: list[float]) -> tuple:
    num_obs, diffs = len(sales), np.diff(sales)
    max_lag = min(math.ceil(12 * (num_obs / 100) ** 0.25), num_obs // 2 - 2)

    def build_regression_matrix(lag_order: int, start: int) -> np.ndarray:
        lags = [*range(1, lag_order + 1), 0]
        return np.array(
            [
                [1, sales[t], *(diffs[t - lag] for lag in lags)]
                for t in range(start, num_obs - 1)
            ]
        )

    def fit_ols(matrix: np.ndarray) -> tuple[float, float]:
        coefs = np.linalg.lstsq(matrix[:, :-1], matrix[:, -1])[0]
        return coefs[1], np.sum((matrix[:, :-1] @ coefs - matrix[:, -1]) ** 2)

    if (
        max_lag < 0
        or np.linalg.matrix_rank(build_regression_matrix(max_lag, max_lag))
        < max_lag + 3
    ):
        return num_obs, None, None, None, None
    lag_order = min(
        range(max_lag + 1),
        key=lambda k: (num_obs - 1 - max_lag)
        * math.log(fit_ols(build_regression_matrix(k, max_lag))[1])
        + 2 * k,
    )
    matrix = build_regression_matrix(lag_order, lag_order)
    (level_coef, rss), sample_size = fit_ols(matrix), len(matrix)
    statistic = level_coef / math.sqrt(
        rss
        / (sample_size - lag_order - 2)
        * np.sum(np.linalg.pinv(matrix[:, :-1])[1] ** 2)
    )
    critical_value = (
        -2.86154
        - 2.8903 / sample_size
        - 4.234 / sample_size**2
        - 40.04 / sample_size**3
    )
    return (
        num_obs,
        lag_order,
        pytest.approx(statistic),
        pytest.approx(critical_value),
        statistic < critical_value,
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_query_matches_independent_ols_fits_per_lag_order(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    series_sql = f"SELECT store_id, product_id, list(qty_sold ORDER BY sale_date) FROM ({HISTORY}) GROUP BY ALL"
    series = [tuple(row.values()) for row in run_sql(series_sql, data_dir).to_pylist()]
    actual = {row[:2]: row[2:] for row in sales_stationarity(spark, data_dir).collect()}
    assert actual == {
        (store_id, product_id): reference_stationarity_test(sales)
        for store_id, product_id, sales in series
    }


def test_classifies_white_noise_and_random_walk_and_skips_degenerate_series(spark):
    noise = np.random.default_rng(1).normal(size=300)
    synthetic_series = [
        noise + 1e9,
        noise.cumsum(),
        [3, 1, 4, 9],
        [5] * 50,
        np.arange(50) / 10,
        [1, 2, 6] * 20,
        [1, 5, 2],
        [1],
    ]
    rows = [
        row
        for store_id, sales in enumerate(synthetic_series)
        for row in make_series_rows(list(map(float, sales)), store_id=store_id)
    ]
    assert values(
        compute_stationarity(make_df(spark, MODEL_INPUT, rows)), "stationary"
    ) == [True, False, False, *[None] * 5]
