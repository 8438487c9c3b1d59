"""What-if demand predictions for a series and date, given last week's sales and the inventory on display."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

from shelfcast.models.forest import (
    INVENTORY_FOREST,
    ForestModel,
    apply_forests,
    fit_forests,
)
from shelfcast.models.per_series import repartition_by_series
from shelfcast.operators.joins import skew_join
from shelfcast.operators.training import (
    flag_training_rows,
    training_median,
    add_indicators,
)
from shelfcast.schemas import SERIES, SERIES_DAY

# Maps measures to the scenario columns that supply them. Other measures use the series' training median.
SCENARIO_INPUTS = {"sales_lag_7": "sale_lw", "inv_eod_lag_7": "inv_eod"}


def score_scenarios(
    upload: DataFrame,
    scenarios: DataFrame,
    cutoff: date,
    model: ForestModel = INVENTORY_FOREST,
    batch_size: int = 10_000,
) -> DataFrame:
    """Return every scenario with its ``status`` and, if the status is 'ok', the predicted units in ``pred``.

    The other statuses are 'unknown_series', 'no_training_rows' and 'failed'. Only requested series are
    deduplicated and fitted. To limit skew, a series with many scenarios is salted into batches, each of which gets a
    copy of its forest.
    """
    features = model.features
    requested_series = scenarios.groupBy(*SERIES).agg(
        ceil(count("*") / batch_size).alias("batches")
    )
    history = upload.join(requested_series, SERIES).dropDuplicates(SERIES_DAY)
    flagged = flag_training_rows(repartition_by_series(history), features, cutoff)
    training = add_indicators(flagged.filter("is_training"), features)
    forests = fit_forests(training, model, [*SERIES, "batches"])
    replicated_forests = forests.withColumn(
        "batch", explode(sequence(lit(0), col("batches") - 1))
    )

    series_stats = flagged.groupBy(*SERIES).agg(
        when(bool_or("is_training"), "ok")
        .otherwise("no_training_rows")
        .alias("status"),
        *[training_median(name).alias(name) for name in features.measures],
    )
    profiles = requested_series.join(series_stats, SERIES, "left").fillna(
        "unknown_series", ["status"]
    )
    overrides = {
        name: coalesce(column, name)
        for name, column in SCENARIO_INPUTS.items()
        if name in features.measures
    }
    enriched_scenarios = skew_join(scenarios, profiles, SERIES).withColumns(overrides)
    batch = pmod(F.hash("scenario_id"), col("batches")).alias("batch")
    rows = add_indicators(enriched_scenarios, features).select(
        "scenario_id", *SERIES_DAY, "status", batch, *features.columns
    )

    has_failed = (col("status") == "ok") & isnull("prediction")
    status = when(has_failed, "failed").otherwise(col("status"))
    scored = apply_forests(rows, replicated_forests, model, [*SERIES, "batch"])
    return scored.select(
        "scenario_id",
        *SERIES_DAY,
        status.alias("status"),
        col("prediction").alias("pred"),
    )
