"""Tests for what-if predictions from a saved forecast, using synthetic sales determined by their one-week lag."""

import shutil

import pandas as pd
import pytest

from shelfcast import cli
from shelfcast.plans.forecasting import answer_from_forecast, forecast_upload
from shelfcast.schemas import MODEL_INPUT, SCENARIOS
from tests.support import day, make_series_rows, values, write_table

# Sales cycle from 0 to 9, so each value equals last week's value plus seven, modulo ten.
HISTORY = make_series_rows(
    [i % 10 for i in range(400)], test_days=20
) + make_series_rows([1] * 9, test_days=5, store_id=2)


def make_scenarios(*rows: tuple) -> list[dict]:
    columns = ("store_id", "sale_date", "sale_lw", "inv_eod")
    return [
        dict(zip(columns, row), scenario_id=scenario_id, product_id=1)
        for scenario_id, row in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def forecast(spark, tmp_path_factory):
    """Return a completed forecast run with its input deleted, so the models cannot be retrained."""
    run_dir = tmp_path_factory.mktemp("forecast")
    run = forecast_upload(
        spark,
        write_table(run_dir / "in", MODEL_INPUT, HISTORY),
        str(run_dir),
        keep_models=True,
    )
    shutil.rmtree(run_dir / "in")
    return run


def test_what_if_uses_lagged_sales_and_includes_baseline_forecast(
    spark, forecast, tmp_path
):
    scenarios = make_scenarios(
        (1, day(3), None, 2),
        (1, day(3), 1, 7),
        (1, day(99), 4, -1),
        (2, day(3), 1, 1),
        (9, day(3), 1, 1),
    )
    cli.main(
        [
            "what-if",
            forecast.folder.path,
            write_table(tmp_path, SCENARIOS, scenarios),
            str(tmp_path),
        ]
    )
    answers_pdf = (
        pd.read_parquet(tmp_path / "answers").sort_values("scenario_id").astype(object)
    )
    actual_pdf = answers_pdf[
        [
            "status",
            "tavg_used",
            "lag_used",
            "pred",
            "stock_suffices",
            "forecast_pred",
            "wmape",
        ]
    ]
    assert actual_pdf.where(actual_pdf.notna(), None).values.tolist() == [
        ["ok", None, 5, 2, True, 2, 0],
        ["ok", None, 1, 8, False, 2, 0],
        ["ok", None, 4, 1, False, None, 0],
        ["too_short", *[None] * 6],
        ["unknown_series", *[None] * 6],
    ]


def test_what_if_raises_without_completed_forecast(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no finished forecast with models"):
        answer_from_forecast(
            spark,
            str(tmp_path),
            write_table(tmp_path, SCENARIOS, []),
            f"{tmp_path}/out",
        )
