"""Every query that fits series warns the caller about failed series and returns the successful ones."""

import warnings
from pathlib import Path

import pytest

from shelfcast.models.failures import FailedSeriesWarning
from shelfcast.queries.catalog import QUERIES
from shelfcast.schemas import CHART_PICKS, MODEL_INPUT
from tests.support import make_series_rows, write_table


@pytest.mark.parametrize(
    "name",
    [
        "additive_future_forecast",
        "forest_feature_importance",
        "recursive_forest_forecast",
        "weather_value_study",
        "forest_bias_report",
        "daily_actual_vs_forecast",
        "forecast_chart_totals",
        "error_by_calendar",
        "model_comparison",
        "forecast_all_series",
        "forecast_intervals",
    ],
)
def test_warns_when_series_fails(spark, upload, name):
    data_dir = Path(upload).parent
    write_table(data_dir, CHART_PICKS, [{"view_id": 1}])
    with pytest.warns(
        FailedSeriesWarning, match="1 series .* store 2, product 1"
    ) as recorded_warnings:
        result_df = QUERIES[name](spark, str(data_dir))
    (failed_row,) = recorded_warnings.pop(
        FailedSeriesWarning
    ).message.failures.collect()
    assert failed_row[:2] == (2, 1) and failed_row.failure.startswith("ValueError")
    assert "failure" not in result_df.columns and not result_df.isEmpty()


def test_does_not_warn_when_all_series_succeed(spark, tmp_path):
    write_table(tmp_path, MODEL_INPUT, make_series_rows(range(40), test_days=5))
    with warnings.catch_warnings(action="error", category=FailedSeriesWarning):
        assert QUERIES["recursive_forest_forecast"](spark, str(tmp_path)).count() == 5
