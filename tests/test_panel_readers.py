"""Tests for reading a stored panel: date ranges, revisions between loads and forecasts. All data is synthetic."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from shelfcast import cli
from shelfcast.models.forest import SEASONAL_FOREST
from shelfcast.plans.refresh import PanelStore
from shelfcast.queries.sales_sql import DAILY_PANEL, REVISED_DAYS
from shelfcast.schemas import RAW_SALES, STATION_WEATHER, STATIONS
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    day,
    make_df,
    get_physical_plan,
    run_sql,
    make_series_rows,
    values,
    write_table,
)


def history(store_id: int, test_days: int = 5) -> list[dict]:
    sales = [i * store_id % 7 for i in range(40)]
    return make_series_rows(
        sales,
        test_days,
        store_id=store_id,
        store_city="Elm",
        store_zip="01207",
        vendor_id=7,
        inv_eod=9.0,
    )


FIRST_BATCH = [
    row for store_id in (1, 2, 3, 4, 6, 8) for row in history(store_id)
] + history(5, test_days=0)
# Store 1 is unchanged, 2 resumes after a gap, 3 gains sales on a training day, 4 loses all its test days to a vendor
# conflict, 5 becomes active, 6 loses its first day, 8 only gains a product name, and 9 is new.
SECOND_BATCH = [
    history(2)[0] | {"sale_date": day(8)},
    history(3)[20] | {"qty_sold": 1.5, "inv_eod": 30.0},
    *[row | {"vendor_id": 9} for row in history(4)[-5:] + history(6)[:1]],
    history(5)[-1],
    history(8)[-1] | {"qty_sold": 0.0, "product_name": "Oats"},
    *history(9),
]


def reference_panel(rows: list[dict]):
    return run_sql(DAILY_PANEL, raw_sales=make_arrow_table(RAW_SALES, rows))


@pytest.fixture(scope="module")
def store_dir(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("store"))
    for batch_name, rows in {"first": FIRST_BATCH, "second": SECOND_BATCH}.items():
        PanelStore(spark, path).apply(batch_name, make_df(spark, RAW_SALES, rows))
    return path


def test_date_filter_is_pushed_down_and_values_match_full_panel(spark, store_dir):
    filtered_df = PanelStore(spark, store_dir).panel(start=day(-3), end=day(2))
    sql = f"FROM panel WHERE sale_date BETWEEN '{day(-3)}' AND '{day(2)}'"
    assert_same_rows(
        filtered_df, run_sql(sql, panel=reference_panel(FIRST_BATCH + SECOND_BATCH))
    )
    scans = [
        line
        for line in get_physical_plan(filtered_df).splitlines()
        if "FileScan" in line and "is_deleted" in line
    ]
    assert scans and all(f">= {day(-3)}" in line for line in scans)


def test_revisions_match_diff_of_full_panels(spark, store_dir, tmp_path):
    cli.main(["panel-revisions", store_dir, str(tmp_path)])
    revisions_df = spark.read.parquet(f"{tmp_path}/revisions")
    latest_panel = reference_panel(FIRST_BATCH + SECOND_BATCH)
    assert_same_rows(
        revisions_df,
        run_sql(REVISED_DAYS, earlier=reference_panel(FIRST_BATCH), later=latest_panel),
    )
    counts = (
        pq.read_table(tmp_path / "revisions")
        .to_pandas()
        .value_counts(["store_id", "revision"])
        .to_dict()
    )
    added_counts = {(2, "added"): 3, (5, "added"): 45, (9, "added"): 40}
    assert counts == added_counts | {
        (3, "changed"): 2,
        (4, "removed"): 40,
        (6, "removed"): 1,
        (6, "changed"): 1,
    }

    all_revisions_df = PanelStore(spark, store_dir).revisions(first_load=1)
    assert_same_rows(
        all_revisions_df,
        run_sql(REVISED_DAYS, earlier=reference_panel([]), later=latest_panel),
    )


def test_reading_unknown_load_raises(spark, store_dir, tmp_path):
    for path, load_number in ((store_dir, 0), (store_dir, 3), (str(tmp_path), None)):
        with pytest.raises(FileNotFoundError, match="no such load"):
            PanelStore(spark, path).panel(load_number)
