"""Every query expressible in SQL returns the same schema and rows as its DuckDB reference SQL."""

import pytest

from shelfcast.queries.catalog import QUERIES
from tests.support import assert_same_rows, run_ahead, run_sql, load_reference_sql

QUERIES_WITH_SQL = [name for name in QUERIES if load_reference_sql(name)]


@pytest.fixture(scope="module")
def running(spark, request):
    """Yield result futures for the queries selected in this test session."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    with run_ahead(
        spark,
        [
            (case["name"], request.getfixturevalue(case["folder"]))
            for case in selected_cases
        ],
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_query_matches_its_sql(running, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(load_reference_sql(name), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(running[name, data_dir].result(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "ingest_sales_extract",
        "state_weather_tables",
        "holiday_calendar",
        "date_range_view",
        "load_upload",
        "pooled_forest_forecast",
        "extract_to_forecast_run",
        "stream_zero_sales_streak",
    ],
)
def test_empty_tables_return_empty_result(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).count() == 0
