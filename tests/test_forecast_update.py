"""Tests for incrementally updating a forecast from a corrected upload. All data is synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import collect_set

from shelfcast.defaults import CUTOFF
from shelfcast.models import forest
from shelfcast.plans.forecasting import forecast_upload, update_forecast
from shelfcast.plans.run import StaleOutputError
from shelfcast.schemas import MODEL_INPUT
from tests.support import (
    assert_same_rows,
    make_df,
    make_series_rows,
    values,
    write_table,
)


def test_update_fits_only_new_or_changed_series_and_matches_full_run(
    spark, tmp_path, monkeypatch
):
    def write_upload(name: str, periods: dict[int, int], **columns) -> str:
        sales_by_store = {
            store: [step % period for step in range(40)]
            for store, period in periods.items()
        }
        rows = [
            row
            for store, sales in sales_by_store.items()
            for row in make_series_rows(sales, 5, store_id=store, **columns)
        ]
        return write_table(tmp_path / name, MODEL_INPUT, rows + rows[:3])

    first_path = write_upload("first", {1: 3, 2: 4, 3: 5})
    second_path = write_upload("second", {1: 3, 2: 6, 4: 5}, product_name="Oats")
    settings = {"model": replace(forest.SEASONAL_FOREST, trees=5), "keep_models": True}
    forecast_upload(spark, first_path, f"{tmp_path}/earlier", **settings)
    full_run = forecast_upload(spark, second_path, f"{tmp_path}/fresh", **settings)
    with pytest.raises(StaleOutputError):
        update_forecast(
            spark, second_path, f"{tmp_path}/earlier", f"{tmp_path}/updated"
        )

    fitted_store_ids = []
    original_backtests = forest.series_backtests

    def spy_on_backtests(history_df, *args, **kwargs):
        fitted_store_ids.extend(history_df.agg(collect_set("store_id")).first()[0])
        return original_backtests(history_df, *args, **kwargs)

    monkeypatch.setattr(forest, "series_backtests", spy_on_backtests)
    incremental_run = update_forecast(
        spark, second_path, f"{tmp_path}/earlier", f"{tmp_path}/updated", **settings
    )
    assert values(incremental_run["series_changes"], "change") == [
        "unchanged",
        "changed",
        "removed",
        "new",
    ]
    assert (
        sorted(fitted_store_ids) == [2, 4]
        and incremental_run.row_counts["forecast"] == 120
    )
    for name in ("forecast", "series_report", "preview"):
        assert_same_rows(incremental_run[name], full_run[name], tolerance=0)
    for name in ("predictions", "series_profiles"):
        assert sorted(incremental_run[name].collect()) == sorted(
            full_run[name].collect()
        )


def test_saved_forest_is_reused_only_when_training_rows_are_unchanged(spark):
    def run_backtests(
        rows_by_store: dict[int, list[dict]], seed: int, previous_df=None
    ):
        history_df = make_df(
            spark,
            MODEL_INPUT,
            [
                row | {"store_id": store}
                for store, rows in rows_by_store.items()
                for row in rows
            ],
        )
        model = replace(forest.SEASONAL_FOREST, trees=5, seed=seed)
        return forest.series_backtests(
            history_df, model, CUTOFF, keep_forests=True, earlier=previous_df
        )

    full_rows = make_series_rows(
        [step * step % 11 for step in range(50)], test_days=10, tavg=5.0
    )
    truncated_rows = full_rows[:-6]
    corrected_rows = [
        *full_rows[:20],
        full_rows[20] | {"qty_sold": 2.0},
        *full_rows[21:],
    ]
    initial_series = dict.fromkeys(range(1, 7), truncated_rows)
    updated_series = {
        1: full_rows,
        2: [
            *truncated_rows[:-1],
            truncated_rows[-1] | {"qty_sold": 99.0, "tavg": None},
        ],
        3: corrected_rows,
        4: [row | {"wspd": float(row["sale_date"].day)} for row in full_rows],
        5: full_rows[30:],
        7: full_rows,
    }
    # A different seed produces different forests, which reveals the series that were refitted.
    actual = sorted(
        run_backtests(
            updated_series, seed=2, previous_df=run_backtests(initial_series, seed=1)
        ).collect()
    )
    old_seed_rows, new_seed_rows = (
        sorted(run_backtests(updated_series, seed).collect()) for seed in (1, 2)
    )
    assert actual == old_seed_rows[:2] + new_seed_rows[2:]
    assert [
        old_row == new_row for old_row, new_row in zip(old_seed_rows, new_seed_rows)
    ] == [False] * 4 + [True, False]
