"""Test that approximate queries match exact results within their documented error bounds."""

import pytest
from pyspark.sql.functions import col, expr, lit

from shelfcast.operators import profiling
from shelfcast.queries import sales, weather
from shelfcast.queries.shared_sql import OBSERVATIONS, RAW_ROWS
from tests.support import day, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(
    estimate: float, exact_values: list[float], quantile: float
) -> None:
    assert min(exact_values) <= estimate <= max(exact_values)
    assert (
        sum(value < estimate for value in exact_values)
        <= (quantile + 0.01) * len(exact_values) + 1
    )
    assert (
        sum(value > estimate for value in exact_values)
        <= (1.01 - quantile) * len(exact_values) + 1
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_rows = run_sql(
        """
        SELECT coalesce(month, 'all') AS period_label, count(*) AS row_count, count(DISTINCT store) AS store_count,
            count(DISTINCT product) AS product_count, count(DISTINCT (store, product)) AS series_count
        FROM (
            SELECT coalesce(store_key, store_id) AS store, coalesce(product_key, product_id) AS product,
                strftime(coalesce(formatted_date, sale_date), '%Y-%m') AS month
            FROM raw_sales
        )
        WHERE COLUMNS(*) IS NOT NULL GROUP BY ROLLUP (month) ORDER BY 1
        """,
        data_dir,
    ).to_pylist()
    for estimate, expected in zip(
        sorted(sales.approx_distinct_series(spark, data_dir).collect()),
        exact_rows,
        strict=True,
    ):
        assert (estimate.period_label, estimate.row_count) == (
            expected["period_label"],
            expected["row_count"],
        )
        for name in ("store_count", "product_count", "series_count"):
            assert estimate[name] == pytest.approx(expected[name], rel=0.05, abs=2)


def test_sketches_stay_accurate_at_high_cardinality(spark):
    sales_df = spark.range(300_000).select(
        expr("id div 3").alias("store_id"),
        (col("id") % 3).alias("product_id"),
        lit(day(0)).alias("sale_date"),
        col("id").cast("double").alias("qty_sold"),
    )
    counts = (
        profiling.estimate_distinct_counts(sales_df)
        .filter("period_label = 'all'")
        .first()
    )
    assert (counts.store_count, counts.series_count) == pytest.approx(
        (100_000, 300_000), rel=0.05
    )
    for fences in profiling.estimate_product_fences(sales_df).collect():
        assert (fences.q1, fences.q3) == pytest.approx((75_000, 225_000), abs=3000)


def test_product_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    exact_rows = run_sql(
        f"""
        SELECT coalesce(product_key, product_id) AS product, list(greatest(qty_sold, 0)) AS sold
        FROM ({RAW_ROWS}) WHERE product IS NOT NULL AND qty_sold IS NOT NULL GROUP BY 1 ORDER BY 1
        """,
        data_dir,
    ).to_pylist()
    for row, expected in zip(
        sorted(sales.approx_product_fences(spark, data_dir).collect()),
        exact_rows,
        strict=True,
    ):
        assert (row.product_id, row.value_count) == (
            expected["product"],
            len(expected["sold"]),
        )
        assert_near_quantile(row.q1, expected["sold"], 0.25)
        assert_near_quantile(row.q3, expected["sold"], 0.75)
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert (row.lower_fence, row.upper_fence) == (
            row.q1 - iqr_margin,
            row.q3 + iqr_margin,
        )


def test_region_medians_are_within_one_percent_rank_error(spark, data_dir):
    exact_rows = run_sql(
        f"""
        SELECT country, region_code, obs_date,
            list(tavg) FILTER (tavg IS NOT NULL) AS tavg, list(prcp) FILTER (prcp IS NOT NULL) AS prcp
        FROM ({OBSERVATIONS}) JOIN stations USING (station_id)
        WHERE region_code IS NOT NULL AND coalesce(tavg, prcp) IS NOT NULL GROUP BY ALL ORDER BY 1, 2, 3
        """,
        data_dir,
    ).to_pylist()
    for row, expected in zip(
        sorted(weather.approx_state_medians(spark, data_dir).collect()),
        exact_rows,
        strict=True,
    ):
        assert row[:3] == (
            expected["country"],
            expected["region_code"],
            expected["obs_date"],
        )
        for name in ("tavg", "prcp"):
            assert row[f"{name}_count"] == len(expected[name] or [])
            if expected[name]:
                assert_near_quantile(row[f"{name}_median"], expected[name], 0.5)
            else:
                assert row[f"{name}_median"] is None
