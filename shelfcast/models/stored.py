"""Forests that are fitted once and persisted for incremental scoring of new days."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    inline,
    lead,
    lit,
    size,
    struct,
    when,
)

from shelfcast.models.forest import (
    ForestModel,
    apply_forests,
    fit_forests,
    prepare_model_rows,
)
from shelfcast.models.per_series import repartition_by_series
from shelfcast.operators.series import LAGS, date_ordered_window, is_after
from shelfcast.operators.training import (
    FeatureSet,
    training_median,
    add_indicators,
    add_lags,
)
from shelfcast.schemas import SERIES, SERIES_DAY


@dataclass(frozen=True)
class FittedForests:
    """Fitted forests and their scoring contexts, as two tables with one row per forecastable series.

    A context holds the series' training medians, used to impute missing measures, and its last days up to the cutoff,
    used for the first lags. Forests stored in ``buckets`` are not shuffled; the days to score are partitioned to match.
    """

    forests: DataFrame
    contexts: DataFrame
    model: ForestModel
    cutoff: date
    buckets: int = 0

    @classmethod
    def fit(
        cls, history: DataFrame, model: ForestModel, cutoff: date
    ) -> "FittedForests":
        features = model.features
        is_recent = ~is_after(cutoff) & lead(
            is_after(cutoff), _max_lag(features), True
        ).over(date_ordered_window())
        days = repartition_by_series(history).withColumn(
            "recent_day", when(is_recent, scoring_inputs(features))
        )
        rows = prepare_model_rows(days, features, cutoff).filter(col("status") == "ok")
        medians = [
            training_median(name).alias(f"median_{name}") for name in features.measures
        ]
        contexts = rows.groupBy(*SERIES).agg(
            collect_list("recent_day").alias("recent_days"), *medians
        )
        return cls(
            fit_forests(rows.filter("is_training"), model), contexts, model, cutoff
        )

    @property
    def reach(self) -> int:
        """The lookback of the longest lag, in rows."""
        return _max_lag(self.model.features)

    def relevant_days(self, rows: DataFrame) -> DataFrame:
        """Return deduplicated `scoring_inputs` for rows that are scored or could be in a scored row's lookback."""
        context_dates = col("recent_days.sale_date")
        sale_date = col("sale_date")
        is_before_lookback = (size(context_dates) >= self.reach) & (
            sale_date < array_min(context_dates)
        )
        is_relevant = is_after(self.cutoff) | ~(
            is_before_lookback | array_contains(context_dates, sale_date)
        )
        days = (
            rows.join(self.contexts, SERIES)
            .filter(is_relevant)
            .withColumn("day", scoring_inputs(self.model.features))
        )
        return days.select(*SERIES, "day.*").dropDuplicates(SERIES_DAY)

    def score(self, new_days: DataFrame, existing_days: DataFrame) -> DataFrame:
        """Score new days and rescore existing days whose lags they change. ``pred`` is set only after the cutoff.

        Both inputs come from `relevant_days`. ``existing_days`` must contain all other days within `reach` rows of a
        new day, each with its previous ``pred``, which is returned as ``old_pred``.
        """
        features = self.model.features
        input_columns = [*new_days.columns, "old_pred"]
        affected_series = new_days.select(*SERIES).distinct()
        contexts = self.contexts.join(affected_series, SERIES, "left_semi")
        days = new_days.withColumn("is_new", lit(True))
        for old_days in (
            existing_days,
            contexts.select(*SERIES, inline("recent_days")),
        ):
            days = days.unionByName(
                old_days.withColumn("is_new", lit(False)), allowMissingColumns=True
            )
        needs_rescoring = bool_or("is_new").over(
            date_ordered_window().rowsBetween(-self.reach, 0)
        ) & is_after(self.cutoff)
        lagged = add_lags(
            repartition_by_series(days.withColumnRenamed("pred", "old_pred")), features
        )
        days_to_score = lagged.withColumn(
            "is_due", col("is_new") | needs_rescoring
        ).filter("is_due")
        imputed = {name: coalesce(name, f"median_{name}") for name in features.measures}
        rows = add_indicators(
            days_to_score.join(contexts, SERIES).withColumns(
                {"day": struct(*input_columns)} | imputed
            ),
            features,
        )
        forests = self.forests.join(affected_series, SERIES, "left_semi")
        predicted = apply_forests(
            rows.select(*SERIES, "day", *features.columns), forests, self.model
        )
        pred = when(col("day.sale_date") > lit(self.cutoff), col("prediction"))
        return predicted.select("day.*", pred.alias("pred"))


def scoring_inputs(features: FeatureSet) -> Column:
    """Build a struct of the history columns needed to score a row."""
    source_columns = [
        LAGS[name][0] if name in LAGS else name for name in features.measures
    ]
    return struct(*dict.fromkeys(["sale_date", "qty_sold", *source_columns]))


def _max_lag(features: FeatureSet) -> int:
    return max((LAGS[name][1] for name in features.measures if name in LAGS), default=0)
