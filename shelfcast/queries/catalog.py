"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.queries import (
    extracts,
    features,
    forecasts,
    inventory,
    sales,
    streams,
    uploads,
    vendors,
    weather,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        extracts,
        sales,
        inventory,
        vendors,
        weather,
        features,
        uploads,
        forecasts,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
