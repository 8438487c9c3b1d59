"""A live table of forecast error per series, scored with pre-fitted forests."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    col,
    collect_list,
    date_sub,
    datediff,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from shelfcast.models.per_series import get_series_partition_count, series_settings
from shelfcast.models.stored import FittedForests, scoring_inputs
from shelfcast.operators.metrics import (
    ERROR_SUMS,
    row_error_terms,
    error_metrics_from_sums,
)
from shelfcast.schemas import SERIES, SERIES_DAY
from shelfcast.sources.folders import Folder
from shelfcast.sources.keyed_table import INFREQUENT_INTERVAL, KeyedTable
from shelfcast.sources.outputs import read_published, materialize
from shelfcast.streaming.live_table import LiveTable, start_upsert_stream

_INTERNAL_COLUMNS = ["missed_rows", "absolute_error", "squared_error", "last_days"]
_MIN_DATE = "0001-01-01"


def track_forecast_errors(
    daily_df: DataFrame,
    forests: FittedForests,
    output_dir: str,
    interval: str | None = None,
) -> LiveTable:
    """Maintain each series' forecast error after the cutoff, from a stream of daily rows that may be out of order.

    The table stores each series' running sums and its last week of rows, which is all that is needed to score new
    days. The cost of an in-order batch is therefore independent of the history already scored. Daily predictions are
    also stored, under ``days`` in the output directory. A late row shifts the lag features of the next seven rows:
    those are reloaded and rescored, and their previous errors are retracted from the sums.
    """
    predictions = KeyedTable(
        Folder(daily_df.sparkSession, output_dir) / "days",
        SERIES_DAY,
        snapshot_every=INFREQUENT_INTERVAL,
    )

    def update_errors(
        batch_df: DataFrame, table: KeyedTable, batch_id: int
    ) -> DataFrame:
        state_df = table.read() if table.versions() else None
        if batch_id not in predictions.versions():
            incoming_df = forests.relevant_days(batch_df)
            history_df = incoming_df.limit(0).withColumn(
                "pred", lit(None).cast("double")
            )
            if state_df is not None:
                incoming_df = materialize(incoming_df, "arrived-days")
                history_df = _load_affected_days(
                    incoming_df, state_df, predictions, forests
                )
            scored_df = forests.score(
                incoming_df.join(history_df, SERIES_DAY, "left_anti"), history_df
            )
            predictions.merge(scored_df.withColumn("batch", lit(batch_id)), batch_id)
        return _update_error_states(
            state_df,
            read_published(predictions.at(batch_id)).filter(col("batch") == batch_id),
            forests,
        )

    # A streaming query keeps the session settings it was started with.
    with series_settings(
        daily_df.sparkSession,
        forests.buckets or get_series_partition_count(daily_df.sparkSession),
    ):
        return replace(
            start_upsert_stream(daily_df, SERIES, output_dir, interval, update_errors),
            working=_INTERNAL_COLUMNS,
        )


def _load_affected_days(
    incoming_df: DataFrame,
    state_df: DataFrame,
    predictions: KeyedTable,
    forests: FittedForests,
) -> DataFrame:
    """Load previously seen rows, with ``pred``, that incoming rows may duplicate, use as lags or force to be rescored."""
    first_day = col("first_day")
    cutoff = lit(forests.cutoff)
    # Lags are row-based, so extend the lookback by the number of days missing from the series.
    missing_days = datediff("last_date", cutoff) - col("scored_rows").cast("int")
    lookback_start = date_sub(first_day, forests.reach + missing_days)
    is_late = first_day <= array_max("last_days.sale_date")
    reload_from = when(
        is_late,
        when(lookback_start > cutoff, lookback_start).otherwise(
            lit(_MIN_DATE).cast("date")
        ),
    )
    affected_df = (
        incoming_df.groupBy(*SERIES)
        .agg(F.min("sale_date").alias("first_day"))
        .join(state_df, SERIES)
    )
    affected_df = affected_df.withColumn("since", reload_from)

    on_time_df = affected_df.filter(isnull("since")).select(
        *SERIES, inline("last_days")
    )
    history_df = on_time_df.withColumn("pred", lit(None).cast("double"))
    if min_date := affected_df.agg(F.min("since").cast("string")).first()[0]:
        recent_df = (
            predictions.read()
            .filter(col("sale_date") >= min_date)
            .join(affected_df.select(*SERIES, "since"), SERIES)
        )
        history_df = history_df.union(
            recent_df.filter(col("sale_date") >= col("since")).select(
                history_df.columns
            )
        )
    return history_df


def _update_error_states(
    state_df: DataFrame | None, changes_df: DataFrame, forests: FittedForests
) -> DataFrame:
    """Return the updated state of each series with scored or rescored rows, retracting the errors of ``old_pred``."""
    added, retracted = (row_error_terms(col(name)) for name in ("pred", "old_pred"))
    partials_df = changes_df.groupBy(*SERIES).agg(
        *[F.sum(added[name] - retracted[name]).alias(name) for name in ERROR_SUMS],
        F.max(when(isnotnull("pred"), col("sale_date"))).alias("last_date"),
        _latest(collect_list(scoring_inputs(forests.model.features)), forests.reach),
    )
    if state_df is not None:
        partials_df = partials_df.union(
            state_df.join(changes_df, SERIES, "left_semi").select(partials_df.columns)
        )
    row_count, *sums = (F.sum(name).alias(name) for name in ERROR_SUMS)
    last_days = _latest(
        array_distinct(flatten(collect_list("last_days"))), forests.reach
    )
    totals_df = partials_df.groupBy(*SERIES).agg(
        row_count, F.max("last_date").alias("last_date"), *sums, last_days
    )
    return totals_df.select("*", *error_metrics_from_sums())


def _latest(days: Column, count: int) -> Column:
    return F.slice(sort_array(days, asc=False), 1, max(count, 1)).alias("last_days")
