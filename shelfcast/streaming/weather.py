"""A live table of daily weather for each store city."""

from pyspark.sql import DataFrame

from shelfcast.operators.city_weather import CITY_DAY, city_daily_weather
from shelfcast.operators.weather import to_imperial
from shelfcast.schemas import STATION_DAY, STORE_MEASURES
from shelfcast.sources.folders import Folder
from shelfcast.sources.outputs import publish_if_absent
from shelfcast.streaming.live_table import (
    LiveTable,
    deduplicate_stream,
    start_upsert_stream,
)


def track_city_weather(
    observations_df: DataFrame,
    matches_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> LiveTable:
    """Maintain daily weather averages per city from a stream of station observations.

    The city-to-station mapping in ``matches_df`` is saved on the first run and reused on restart, so a day's running
    averages never mix two sets of stations.
    """
    stored_matches_df = publish_if_absent(
        matches_df, Folder(matches_df.sparkSession, output_dir) / "matches"
    )
    weather_df = to_imperial(
        deduplicate_stream(
            observations_df.select(*STATION_DAY, *STORE_MEASURES), STATION_DAY
        )
    )
    return start_upsert_stream(
        city_daily_weather(weather_df, stored_matches_df, STORE_MEASURES),
        CITY_DAY,
        output_dir,
        interval,
    )
