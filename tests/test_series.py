"""Tests for fills, streaks, outliers and training row flags, using series small enough to verify by hand."""

from dataclasses import replace

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfcast.defaults import CUTOFF
from shelfcast.operators import metrics, outliers, series, training
from shelfcast.operators.training import SEASONAL_FEATURES
from shelfcast.schemas import MODEL_INPUT
from tests.support import day, make_df, get_physical_plan, make_series_rows, values

sparse_series = st.dictionaries(
    st.integers(-12, 12), st.sampled_from([None, None, 1.0, 2.0, 3.0]), min_size=1
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(sparse_series, min_size=4, max_size=12))
def test_fills_and_densify_match_pandas_per_series(spark, stores):
    rows = [
        {
            "store_id": store_id,
            "product_id": 1,
            "sale_date": day(offset),
            "inv_eod": inventory,
        }
        for store_id, inventory_by_day in enumerate(stores)
        for offset, inventory in inventory_by_day.items()
    ]
    history_df = make_df(spark, MODEL_INPUT, rows)
    inventory_series = [
        pd.Series(inventory_by_day, dtype=float).sort_index()
        for inventory_by_day in stores
    ]
    cases = [
        (series.forward_fill(history_df, ["inv_eod"]), pd.Series.ffill),
        (series.backward_fill(history_df, ["inv_eod"]), pd.Series.bfill),
        (
            series.fill_attributes(history_df, ["inv_eod"]),
            lambda inventory: inventory.ffill().bfill(),
        ),
        (
            series.densify_daily(history_df, {"inv_eod": 0.0}),
            lambda inventory: inventory.reindex(
                range(inventory.index[0], inventory.index[-1] + 1), fill_value=0.0
            ),
        ),
    ]
    for actual_df, reference_fn in cases:
        assert values(actual_df.fillna(-1.0), "inv_eod") == list(
            pd.concat(map(reference_fn, inventory_series)).fillna(-1.0)
        )


def test_null_resets_zero_sales_streak(spark):
    history_df = make_df(spark, MODEL_INPUT, make_series_rows([0, 0, 3, 0, 0, None, 0]))
    assert values(
        series.add_zero_sales_streak(history_df), "consecutive_zero_sales"
    ) == [1, 2, 0, 1, 2, 0, 1]


def test_quartiles_are_interpolated(spark):
    fences_df = outliers.add_iqr_fences(
        make_df(spark, MODEL_INPUT, make_series_rows([1, 2, 4, 10])), col("qty_sold")
    )
    assert tuple(fences_df.select(outliers.FENCE_COLUMNS).first()) == (
        1.75,
        5.5,
        -3.875,
        11.125,
    )


def test_outliers_are_zeroed_and_boundary_values_are_kept(spark):
    rows = make_series_rows([1, 2, 3, 4, 100]) + make_series_rows(
        [1, 2, 3, 4, 7], store_id=2
    )
    treated_df = outliers.replace_outliers_with_zero(make_df(spark, MODEL_INPUT, rows))
    assert values(treated_df, "qty_treated") == [1, 2, 3, 4, 0, 1, 2, 3, 4, 7]


def test_single_nonzero_sale_is_excluded_from_training_unless_outliers_are_kept(spark):
    history_df = make_df(spark, MODEL_INPUT, make_series_rows([0, 0, 0, 0, 5]))
    keep_outliers_config = replace(SEASONAL_FEATURES, drop_outliers=False)
    assert values(
        training.flag_training_rows(history_df, SEASONAL_FEATURES, CUTOFF),
        "is_training",
    ) == [True] * 4 + [False]
    assert (
        values(
            training.flag_training_rows(history_df, keep_outliers_config, CUTOFF),
            "is_training",
        )
        == [True] * 5
    )


def test_lag_feature_excludes_seven_training_rows(spark):
    rows = [
        *make_series_rows([3] * 27, test_days=10, store_id=1),
        *make_series_rows([3] * 28, test_days=10, store_id=2),
        *make_series_rows([3] * 28, store_id=3),
    ]
    status_df = training.compute_series_status(
        training.flag_training_rows(
            make_df(spark, MODEL_INPUT, rows), SEASONAL_FEATURES, CUTOFF
        )
    )
    assert values(status_df, "status") == ["too_short", "ok", "no_test_rows"]


def test_metrics_use_only_scored_rows_and_are_added_to_every_row(spark):
    rows = [
        row | {"tavg": prediction}
        for row, prediction in zip(make_series_rows([50, 2, 0, 4]), [None, 1, 1, 7])
    ]
    scored_df = metrics.add_series_metrics(
        metrics.add_predictions_and_residuals(
            make_df(spark, MODEL_INPUT, rows), col("tavg")
        )
    )
    assert values(scored_df, "pred") == [50, 1, 1, 7]
    assert scored_df.select(metrics.METRICS).distinct().collect() == [
        ((11 / 3) ** 0.5, 5 / 3, 5 / 6)
    ]


def test_backward_fill_shares_sort_with_other_windows(spark):
    history_df = make_df(
        spark, MODEL_INPUT, make_series_rows([None, None, 3, None, 0, 5, None])
    )
    filled_df = series.add_zero_sales_streak(
        series.backward_fill(history_df, ["qty_sold"])
    )
    assert get_physical_plan(filled_df).count("Sort [") == 1
    assert values(filled_df, "qty_sold") == [3, 3, 3, 0, 0, 5, None]
