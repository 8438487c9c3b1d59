"""Tests for sales cleaning, the daily panel and inventory repairs, using small hand-verifiable inputs."""

import pytest

from shelfcast.defaults import CUTOFF
from shelfcast.operators import cleaning, inventory, panel
from shelfcast.schemas import RAW_SALES
from shelfcast.sources.tables import load
from tests.support import assert_same_rows, day, make_df, values


def make_sale_row(offset: int, **columns) -> dict:
    return {"store_id": 1, "product_id": 1, "sale_date": day(offset)} | columns


@pytest.fixture(scope="module")
def four_days(spark):
    rows = [
        make_sale_row(1, qty_sold=2, qty_delivered=10, inv_eod=8),
        make_sale_row(4, qty_sold=9, qty_returned=1, inv_eod=12, retail_price=2.5),
    ]
    return spark.createDataFrame(
        panel.daily_panel(make_df(spark, RAW_SALES, rows), CUTOFF).toArrow()
    )


def test_gap_filling_propagates_stock_and_attributes_with_zero_movements(four_days):
    assert values(four_days, "qty_sold") == [2, 0, 0, 9]
    assert values(four_days, "retail_price") == [2.5] * 4
    assert values(four_days, "inv_eod") == [8, 8, 8, 12]
    assert values(four_days, "inv_morn") == [10, 8, 8, 7]


def test_only_oversold_day_is_flagged_and_repaired(four_days):
    assert values(
        inventory.flag_stock_covers_sales(four_days), "stock_covers_sales"
    ) == ["Yes"] * 3 + ["No"]
    assert values(
        inventory.flag_closing_consistent(four_days), "closing_consistent"
    ) == [True] * 3 + [False]
    assert values(inventory.repair_closing_stock(four_days), "inv_eod") == [8, 8, 8, -2]
    assert values(inventory.repair_closing_floored(four_days), "inv_eod") == [
        8,
        8,
        8,
        0,
    ]


def test_settle_inventory_propagates_repair_across_years(spark):
    rows = [
        make_sale_row(-4000, qty_delivered=5, qty_sold=2, inv_eod=900),
        make_sale_row(1, qty_sold=1, inv_eod=899),
    ]
    repaired_df = inventory.settle_inventory(
        panel.build_stock_panel(make_df(spark, RAW_SALES, rows), CUTOFF)
    )
    assert values(repaired_df, "inv_eod") == [3] * 4001 + [2]


def test_clean_sales_drops_only_days_with_conflicting_non_null_vendors(spark):
    vendors_by_day = {1: [7, 7], 2: [7, 8], 3: [None], 4: [7, None]}
    rows = [
        make_sale_row(offset, vendor_id=vendor)
        for offset, vendors in vendors_by_day.items()
        for vendor in vendors
    ]
    clean_df = cleaning.clean_sales(make_df(spark, RAW_SALES, rows), CUTOFF)
    assert values(clean_df, "sale_date") == [day(1), day(3), day(4), day(4)]


def test_stock_panel_matches_daily_panel_without_zip_units(spark, odd_dir):
    raw_df = load(spark, odd_dir, RAW_SALES)
    assert_same_rows(
        panel.build_stock_panel(raw_df, CUTOFF),
        panel.daily_panel(raw_df, CUTOFF).drop("zip_units"),
    )
