"""Tests for sorted views and ad hoc filters."""

from pyspark.sql.functions import col

from shelfcast.operators import views
from shelfcast.schemas import MODEL_INPUT
from tests.support import make_df, make_series_rows, values


def test_empty_list_disables_filter(spark):
    rows = [
        make_series_rows([qty], store_id=qty // 10, product_id=qty % 10)[0]
        for qty in (11, 12, 21, 22)
    ]
    forecast_df = make_df(spark, MODEL_INPUT, rows).withColumn("pred", col("qty_sold"))
    for store_ids, product_ids, expected_total in [
        ([], [], 66),
        ([1], [], 23),
        ([], [2], 34),
        ([2, 9], [1], 21),
    ]:
        daily_df = views.daily_actual_vs_forecast(forecast_df, store_ids, product_ids)
        assert values(daily_df, "pred") == [expected_total]
