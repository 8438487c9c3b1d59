"""Input table schemas and the column groups shared across the package.

A *series* is one product in one store. A *history* has at most one row per series and day, so a series' row
count is bounded by its date range regardless of table size.
"""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

SERIES = ["store_id", "product_id"]
SERIES_DAY = [*SERIES, "sale_date"]
STATION_DAY = ["station_id", "obs_date"]

DESCRIPTIONS = [
    "product_name",
    "retail_price",
    "store_city",
    "store_state",
    "store_zip",
]
SUPPLIERS = ["vendor_id", "vendor_name", "retailer_id", "retailer_name"]
MOVEMENTS = ["qty_delivered", "qty_returned", "qty_sold"]
STATION_MEASURES = [
    "tavg",
    "tmin",
    "tmax",
    "prcp",
    "snow",
    "wdir",
    "wspd",
    "wpgt",
    "pres",
    "tsun",
]
STORE_MEASURES = ["tavg", "prcp", "wspd", "snow"]

ID = LongType()
TEXT = StringType()
NUMBER = DoubleType()
DAY = DateType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Table:
    """An input table definition. ``required`` columns must be non-null; missing ``optional`` ones are read as null."""

    name: str
    schema: StructType
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    csv_header: bool = True
    csv_aliases: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


_TILL_SIDE = dict(
    store_id=ID,
    store_city=TEXT,
    store_state=TEXT,
    store_zip=TEXT,
    product_id=ID,
    series_id=TEXT,
    product_name=TEXT,
    retail_price=NUMBER,
    sale_date=DAY,
)
_SUPPLIERS = dict(vendor_id=ID, vendor_name=TEXT, retailer_id=ID, retailer_name=TEXT)
_STOCK_SIDE = dict(
    product_key=ID,
    store_key=ID,
    formatted_date=DAY,
    inv_eod=NUMBER,
    qty_delivered=NUMBER,
    qty_returned=NUMBER,
    qty_sold=NUMBER,
)

# Positional schema for each extract file layout.
EXTRACT_LAYOUTS = {
    "current": build_schema(**_TILL_SIDE, **_SUPPLIERS, **_STOCK_SIDE),
    "legacy": build_schema(
        **_TILL_SIDE, state_sales=NUMBER, start_date=DAY, stop_date=DAY, **_STOCK_SIDE
    ),
}

RAW_SALES = Table("raw_sales", EXTRACT_LAYOUTS["current"], csv_header=False)

EXTRACT_LINES = Table(
    "extract_lines",
    build_schema(line_id=ID, file_name=TEXT, file_layout=TEXT, line_text=TEXT),
    required=("line_id", "file_name", "file_layout"),
)

# Header aliases used by existing CSV uploads, mapped to canonical column names.
_UPLOAD_HEADERS = {
    "ActualSaleDate": "sale_date",
    "StoreID": "store_id",
    "ProductID": "product_id",
    "ProductName": "product_name",
    "RetailPrice": "retail_price",
    "storeCity": "store_city",
    "storeState": "store_state",
    "StoreZip5": "store_zip",
    "Inv_morn": "inv_morn",
    "Inv_eod": "inv_eod",
    "QtySold": "qty_sold",
    "VendorId": "vendor_id",
    "VendorID": "vendor_id",
    "VendorName": "vendor_name",
    "RetailerID": "retailer_id",
    "Retailer": "retailer_name",
    "RetailerName": "retailer_name",
}

MODEL_INPUT = Table(
    "model_input",
    build_schema(
        sale_date=DAY,
        store_id=ID,
        product_id=ID,
        product_name=TEXT,
        retail_price=NUMBER,
        store_city=TEXT,
        store_state=TEXT,
        store_zip=TEXT,
        inv_morn=NUMBER,
        inv_eod=NUMBER,
        qty_sold=NUMBER,
        **dict.fromkeys(STORE_MEASURES, NUMBER),
        **_SUPPLIERS,
    ),
    required=(*SERIES_DAY, "qty_sold"),
    optional=tuple(SUPPLIERS),
    csv_aliases=_UPLOAD_HEADERS,
)

VENDOR_INFO = Table(
    "vendor_info",
    build_schema(**_SUPPLIERS, store_id=ID, product_id=ID, sale_date=DAY),
    csv_header=False,
)

VENDOR_ROUTE = Table(
    "vendor_route",
    build_schema(
        vendor_id=ID, store_id=ID, product_id=ID, route_id=ID, vendor_name=TEXT
    ),
)

STATIONS = Table(
    "stations",
    build_schema(
        station_id=ID,
        station_name=TEXT,
        country=TEXT,
        region_code=TEXT,
        latitude=NUMBER,
        longitude=NUMBER,
    ),
    required=("station_id", "country", "latitude", "longitude"),
)

STATION_WEATHER = Table(
    "station_weather",
    build_schema(
        station_id=ID, obs_date=DAY, **dict.fromkeys(STATION_MEASURES, NUMBER)
    ),
    required=tuple(STATION_DAY),
)

SCENARIOS = Table(
    "scenarios",
    build_schema(
        scenario_id=ID,
        store_id=ID,
        product_id=ID,
        sale_date=DAY,
        sale_lw=NUMBER,
        inv_eod=NUMBER,
    ),
    required=("scenario_id", *SERIES_DAY),
)

CHART_PICKS = Table(
    "chart_picks",
    build_schema(view_id=ID, store_id=ID, product_id=ID),
    required=("view_id",),
)

POINTS = Table(
    "points",
    build_schema(point_id=ID, latitude=NUMBER, longitude=NUMBER),
    required=("point_id", "latitude", "longitude"),
)

SERIES_LIST = Table(
    "series_list", build_schema(store_id=ID, product_id=ID), required=tuple(SERIES)
)
