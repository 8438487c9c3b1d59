"""Generate a small dataset covering the edge cases that the schemas allow.

All names, numbers and malformed lines are synthetic.
"""

import math
import random
from datetime import date
from pathlib import Path

from shelfcast import schemas
from tests.support import day, write_table

NAN = math.nan
MAX_ID = 2**63 - 1

CITIES = [
    "York",
    "YORK",
    "York ",
    "New York",
    "Él Niño",
    "St. A(b)",
    "a_%",
    "o",
    "Nowhere",
    "",
    "  ",
    None,
]
NAMES = [
    "Oats",
    "oats",
    " padded ",
    'Wraps 10", "Dark"',
    "two\nlines\r\n",
    "back\\slash",
    "NULL",
    "ｚ",
    "😀",
    "",
    None,
]
AMOUNTS = [0.0, -0.0, 1.0, 2.5, -3.0, 40.0, NAN, None]
ZIPS = ["01207", "1207", "", None]

VALID_LINE = (
    "1,York,TX,01207,2,S1/2,Oats,1.5,2022-09-05,3,Mill,4,Chain,2,1,2022-09-05,7,0,0,1"
)
VALID_LEGACY_LINE = (
    "1,York,TX,01207,2,S1/2,Oats,1.5,9/5/2022,88,1/1/2021,NULL,2,1,,7,0,0,1"
)


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    for table, rows in [
        (schemas.RAW_SALES, _add_duplicates(rng, _make_raw_sales(rng))),
        (schemas.MODEL_INPUT, _add_duplicates(rng, _make_history(rng))),
        (schemas.VENDOR_INFO, _add_duplicates(rng, _make_vendor_days(rng))),
        (schemas.VENDOR_ROUTE, _add_duplicates(rng, _make_routes(rng))),
        (schemas.STATION_WEATHER, _add_duplicates(rng, _make_observations(rng))),
        (schemas.CHART_PICKS, _add_duplicates(rng, _make_chart_picks())),
        (schemas.STATIONS, _make_stations()),
        (schemas.SCENARIOS, _make_scenarios(rng)),
        (schemas.EXTRACT_LINES, _make_extract_lines()),
    ]:
        write_table(folder, table, rows)
    return str(folder)


def make_extract_line(**overrides: str) -> str:
    """Return the valid current-layout CSV line with the given fields overridden."""
    return ",".join(
        (
            dict(zip(schemas.RAW_SALES.columns, VALID_LINE.split(","))) | overrides
        ).values()
    )


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = (
        rows
        + rng.choices(rows, k=len(rows) // 8)
        + [rng.choice(rows)] * (len(rows) // 2)
    )
    rng.shuffle(rows)
    return rows


def _random_descriptions(rng: random.Random) -> dict:
    return {
        "product_name": rng.choice(NAMES),
        "retail_price": rng.choice([1.5, 1e-9, 2.5e21, NAN, None]),
        "store_city": rng.choice(CITIES),
        "store_state": rng.choice(["TX", "TX", "tx", "", None]),
        "store_zip": rng.choice(ZIPS),
    }


def _random_supplier_fields(rng: random.Random) -> dict:
    return {
        "vendor_id": rng.choice([7, 7, 7, 8, None]),
        "vendor_name": rng.choice(NAMES),
        "retailer_id": rng.choice([1, 2, None]),
        "retailer_name": rng.choice(NAMES),
    }


def _make_raw_sales(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(900):
        row = (
            _random_descriptions(rng)
            | _random_supplier_fields(rng)
            | {"series_id": rng.choice(["old", None])}
        )
        row |= {name: rng.choice(AMOUNTS) for name in ["inv_eod", *schemas.MOVEMENTS]}
        for key_columns, choices in [
            (("store_id", "store_key"), [1, 2, 10, -5, MAX_ID]),
            (("product_id", "product_key"), [1, 2]),
            (
                ("sale_date", "formatted_date"),
                [day(offset) for offset in range(-20, 9)],
            ),
        ]:
            key = rng.choice(choices)
            row |= {
                column: rng.choice([key, key, key, None, rng.choice(choices)])
                for column in key_columns
            }
        rows += [row, row | {"store_id": None}][: rng.choice([1, 1, 2])]
    base_row = {
        "store_id": 3,
        "store_zip": "01207",
        "store_city": "York",
        "qty_sold": 2.0,
    }
    return rows + [
        base_row | {"product_id": 1, "sale_date": date(2012, 2, 29), "inv_eod": 90.0},
        base_row | {"product_id": 1, "sale_date": day(1)},
        base_row | {"product_id": 2, "sale_date": day(0)},
        base_row | {"product_id": 2, "sale_date": day(1), "vendor_id": 7},
        base_row | {"product_id": 2, "sale_date": day(1), "vendor_id": 8},
        base_row | {"product_id": 3, "sale_date": day(5), "qty_sold": None},
        {"store_key": 4, "product_key": 1, "formatted_date": day(2)},
        {},
    ]


def _make_history(rng: random.Random) -> list[dict]:
    missing_weather = {"tavg": None, "wspd": NAN}
    series_specs = {
        (1, 1): (range(-200, 20), lambda offset: {}),
        (1, 2): (range(-120, 30, 2), lambda offset: missing_weather),
        (1, 3): (range(-60, 9), lambda offset: missing_weather if offset <= 0 else {}),
        (2, 1): (range(-60, 9), lambda offset: {"qty_sold": 0.0, "inv_eod": None}),
        (2, 2): (
            range(-60, 9),
            lambda offset: {"qty_sold": 0.0 if offset > 0 else 4.0},
        ),
        (2, 3): (
            range(-60, 9),
            lambda offset: {"qty_sold": 5.0 * (offset % 11 == 3), "snow": 0.1},
        ),
        (3, 1): (range(-40, -3), lambda offset: {}),
        (3, 2): (range(2, 20), lambda offset: {}),
        (3, 3): (range(-12, 20), lambda offset: {}),
        (4, 1): (
            range(-4, 2),
            lambda offset: {"tavg": 50.0, "wspd": 3.0, "qty_sold": 2.0},
        ),
        (4, 2): ([0], lambda offset: {}),
        (4, 3): ([-9, 4], lambda offset: {}),
        (MAX_ID, -1): ([*range(-70, -4), *range(6, 15)], lambda offset: {}),
    }
    return [
        {"store_id": store, "product_id": product, "sale_date": day(offset)}
        | _random_descriptions(rng)
        | _random_supplier_fields(rng)
        | {"qty_sold": rng.choice([0.0, 0.0, 1.0, 2.0, 2.5, 3.0, 4.0, 6.0, 80.0])}
        | {
            name: rng.choice([-2.0, 0.0, 3.0, 4.0, 9.0, 12.0, 30.0, NAN, None])
            for name in ("inv_morn", "inv_eod")
        }
        | {
            name: rng.choice([*[rng.uniform(0, 90)] * 18, NAN, None])
            for name in schemas.STORE_MEASURES
        }
        | get_overrides(offset)
        for (store, product), (offsets, get_overrides) in series_specs.items()
        for offset in offsets
    ]


def _random_series_key(rng: random.Random) -> dict:
    return {
        "store_id": rng.choice([1, 1, 2, 9, None]),
        "product_id": rng.choice([1, 1, 2, None]),
    }


def _make_vendor_days(rng: random.Random) -> list[dict]:
    dates = [None, *map(day, range(-25, 25))]
    return [
        _random_series_key(rng)
        | _random_supplier_fields(rng)
        | {"sale_date": rng.choice(dates)}
        for _ in range(700)
    ]


def _make_routes(rng: random.Random) -> list[dict]:
    routes = [
        _random_series_key(rng)
        | _random_supplier_fields(rng)
        | {"route_id": rng.choice([1, 2, None])}
        for _ in range(30)
    ]
    return [route for route in routes if route["vendor_name"] != "oats"]


def _make_stations() -> list[dict]:
    stations = [
        ("New York Park", "US", "TX", 40.0, -74.0),
        ("YORKTOWN york", "US", "TX", 40.0, -74.0),
        ("York Dam", "CA", "TX", 40.0, -74.0),
        (None, "US", "TX", 40.0, -74.0),
        ("York Dam", "us", "TX", 40.0, -74.0),
        ("ÉL NIÑO", "US", "tx", 40.0, -74.0),
        ("El Nino", "US", "N.Y`, x", 40.1, -74.1),
        ("Fort St. A(b)", "US", "", 40.4, -74.1),
        ("StX Ab abc", "US", None, 52.0, 179.95),
        ("a_%", "US", "AK", 52.0, -179.95),
        ("", "US", "AK", 89.95, 10.0),
        ("x" * 400 + "york ", "US", "AK", 89.95, -170.0),
    ]
    return [
        dict(zip(schemas.STATIONS.columns, (station_id, *station)))
        for station_id, station in enumerate(stations)
    ]


def _make_observations(rng: random.Random) -> list[dict]:
    boundary_dates = [
        date(2021, 5, 31),
        date(2021, 6, 1),
        date(2022, 9, 30),
        date(2022, 10, 1),
    ]
    return [
        {"station_id": station_id, "obs_date": obs_date}
        | {
            name: rng.choice([rng.uniform(-30, 30), 0.0, 12.5, NAN, None])
            for name in schemas.STATION_MEASURES
        }
        for station_id in [0, 1, 2, 3, 5, 6, 7, 8, 9, 11, 99]
        for obs_date in [*boundary_dates, *map(day, range(-15, 6))]
        if rng.random() < 0.8
    ]


def _make_scenarios(rng: random.Random) -> list[dict]:
    return [
        {
            "scenario_id": scenario_id,
            "store_id": rng.choice([1, 1, 2, 3, 4, 9]),
            "product_id": rng.choice([1, 2, 3]),
            "sale_date": rng.choice([date(2022, 7, 4), date(2031, 12, 25)]),
            "sale_lw": rng.choice([2.0, NAN, None]),
            "inv_eod": rng.choice([-5.0, 1e300]),
        }
        for scenario_id in range(150)
    ]


def _make_chart_picks() -> list[dict]:
    views = [
        [(None, None)],
        [(1, None), (2, None), (None, None)],
        [(None, 1), (None, 99)],
        [(1, None), (4, None), (None, 1), (None, 3)],
        [(1, 2), (2, 1)],
        [(3, None)],
        [(99, 99)],
    ]
    return [
        dict(zip(schemas.CHART_PICKS.columns, (view_id, *pick)))
        for view_id, picks in enumerate(views)
        for pick in picks
    ]


def _make_extract_lines() -> list[dict]:
    ids = [
        "12.0",
        "12.5",
        "-3",
        str(MAX_ID),
        f"{MAX_ID}.0",
        str(MAX_ID + 1),
        " 12",
        "1e3",
        "NULL",
        '"12"',
    ]
    numbers = ["-0.5", "1e3", "$2", "Infinity", "2d", '"1,5"', "NaN", "-", "null"]
    dates = [
        "9/5/2022",
        "2/30/2022",
        "2022-02-29",
        "2022-9-5",
        "2022-09-05 23:59:59",
        "2022-09-05 25:00:00",
        "2022",
    ]
    texts = ['"a, ""b"""', " kept ", 'Wraps 10" 4 oz', "\\", '""', "#1", "抹茶"]
    lines = [
        *[make_extract_line(vendor_id=text) for text in ids],
        *[make_extract_line(qty_sold=text) for text in numbers],
        *[make_extract_line(sale_date=text) for text in dates],
        *[make_extract_line(product_name=text) for text in texts],
        make_extract_line(store_id="", store_key="NaN"),
        make_extract_line(store_id=""),
        ",".join(schemas.RAW_SALES.columns),
        *[
            VALID_LINE,
            VALID_LINE,
            VALID_LINE + ",",
            VALID_LEGACY_LINE,
            "," * 19,
            " ",
            "",
            None,
        ],
    ]
    rows = [
        (f"{layout}.csv", layout, line)
        for layout in ("current", "legacy", "Current")
        for line in lines
    ]
    return [
        dict(zip(schemas.EXTRACT_LINES.columns, (line_id, *row)))
        for line_id, row in enumerate(rows)
    ]
