"""Key expressions for raw rows, plus labels and join keys for series, cities and stations."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    lower,
    trim,
    when,
    xxhash64,
)

# Maps each point-of-sale key column of a raw row to the inventory column that takes precedence over it.
INVENTORY_KEY_COLUMNS = {
    "store_id": "store_key",
    "product_id": "product_key",
    "sale_date": "formatted_date",
}


def has_keys() -> Column:
    """Return whether a raw row has store, product and date keys, each from either point-of-sale or inventory data."""
    return reduce(
        and_,
        (
            coalesce(inv_col, pos_col).isNotNull()
            for pos_col, inv_col in INVENTORY_KEY_COLUMNS.items()
        ),
    )


def series_key() -> Column:
    """Build ``series_id`` as ``<store_id>-<product_id>``, or null if either id is null."""
    store = col("store_id").cast("string")
    product = col("product_id").cast("string")
    return concat(store, lit("-"), product).alias("series_id")


def normalise_name(name: Column) -> Column:
    """Normalise a city or station name for matching: Unicode lowercase, not trimmed, and null if blank."""
    return when(trim(name) != "", lower(name))


def content_digest(columns: Sequence[str]) -> Column:
    """Aggregate the given columns into an order-independent checksum of the group's rows."""
    # xxhash64 skips nulls, so hash the null flags too. Use a sum because duplicate rows would cancel out under XOR.
    return F.sum(xxhash64(*columns, *map(isnull, columns)).cast("decimal(20)"))
