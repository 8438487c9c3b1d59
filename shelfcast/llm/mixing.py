"""Resample sources to target mixture weights by Poisson sampling, using only built-in DataFrame functions."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    length,
    lit,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from shelfcast.llm.frames import (
    enrich_rows,
    lane,
    let,
    explode_salts,
    stage,
    collect_salt_mask,
)

# Maps a source's name and size in characters to its weight. Weights do not need to sum to 1.
Weighting = Callable[[Column, Column], Column]

# The tail mass beyond this many standard deviations, plus a margin for small means, is below double precision.
_TAIL_DEVIATIONS, _TAIL_MARGIN = 9, 20


def fixed_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Weight sources by name, with ``None`` as the key for a null source. Unlisted sources get ``default_weight``."""
    if not all(
        0 <= weight < math.inf for weight in (default_weight, *weights.values())
    ):
        raise ValueError("Weights must be finite and not negative.")
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }

    def get_weight(source: Column, _: Column) -> Column:
        names = lit(list(named_weights)).cast("array<string>")
        values = lit(list(named_weights.values())).cast("array<double>")
        source_weight = coalesce(
            try_element_at(map_from_arrays(names, values), source),
            lit(float(default_weight)),
        )
        return when(
            source.isNull(), float(weights.get(None, default_weight))
        ).otherwise(source_weight)

    return get_weight


def tempered_weights(exponent: float) -> Weighting:
    """Weight each source by its size raised to ``exponent``: 1 keeps the original mix and 0 makes it uniform."""
    return lambda _, size: F.pow(size, exponent)


def compute_sampling_rates(
    docs: DataFrame, weighting: Weighting, epochs: float = 1.0
) -> DataFrame:
    """Return each ``source`` with its ``target_share`` of the mix and the sampling ``rate`` needed to reach it.

    Shares are measured in characters, and the mix is ``epochs`` times the size of the corpus. Null or empty text counts
    as one character, and a null source is treated as a separate source. If all weights are 0, all rates are 0.
    """
    char_count = F.sum(greatest(length("text"), lit(1))).alias("size")
    source_stats = stage(
        docs.groupBy("source").agg(char_count, collect_salt_mask()), "source-sizes"
    )
    source_stats = source_stats.withColumn(
        "weight", weighting(col("source"), col("size"))
    )
    total_weight, total_size = source_stats.agg(F.sum("weight"), F.sum("size")).first()
    share = col("weight") / (total_weight or 1.0)
    return source_stats.withColumns(
        {
            "target_share": share,
            "rate": share * (epochs * (total_size or 0)) / col("size"),
        }
    )


def mix_sources(
    docs: DataFrame, weighting: Weighting, epochs: float = 1.0, seed: int = 0
) -> DataFrame:
    """Replicate each document a Poisson number of times, with its source's rate as the mean, and shuffle the result.

    Adds ``target_share``, ``rate``, the document's number of ``copies``, a zero-based ``copy`` index and a
    ``shuffle_key``. Rows are repartitioned and sorted within partitions by that key, giving a uniform global shuffle.

    Sampling uses a hash of the seed, ID and text, so it is deterministic across reruns and task retries. Rows with the
    same source, ID and text get the same count, and documents with a count of 0 are dropped. See
    `compute_sampling_rates` for null handling.
    """
    if not 0 <= epochs < math.inf:
        raise ValueError("epochs must be finite and not negative.")
    uniform = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 11) / float(
        2**53
    )

    def build_sampling_columns(source_stats: Column) -> dict[str, Column]:
        rate = source_stats["rate"]
        return {
            "target_share": source_stats["target_share"],
            "rate": rate,
            "copies": poisson_quantile(uniform, rate),
        }

    salted_rates = explode_salts(compute_sampling_rates(docs, weighting, epochs))
    with_counts = enrich_rows(
        docs,
        salted_rates,
        {"source": col("source"), "lane": lane()},
        build_sampling_columns,
    )
    copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    replicated = with_counts.withColumn("copy", explode(copy_indices))
    with_shuffle_key = replicated.withColumn(
        "shuffle_key", xxhash64(lit(seed), "copy", "doc_id", "text")
    )
    return with_shuffle_key.repartition("shuffle_key").sortWithinPartitions(
        "shuffle_key"
    )


def poisson_quantile(uniform: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``uniform``, which must be in [0, 1).

    Probabilities are computed relative to the lowest count with non-negligible mass and normalized by their sum. This
    avoids evaluating ``exp(-mean)``, which underflows for large means.
    """
    half_width = _TAIL_DEVIATIONS * sqrt(mean)
    min_count = greatest(floor(mean - half_width), lit(0))
    counts = sequence(min_count + 1, ceil(mean + half_width) + _TAIL_MARGIN)

    def make_state(term: Column, mass: Column, count: Column) -> Column:
        return struct(term.alias("term"), mass.alias("mass"), count.alias("count"))

    def accumulate_mass(target_mass: Column) -> Column:
        def add_term(acc: Column, count: Column) -> Column:
            term = acc["term"] * mean / count
            return make_state(
                term,
                acc["mass"] + term,
                when(acc["mass"] <= target_mass, count).otherwise(acc["count"]),
            )

        return aggregate(counts, make_state(lit(1.0), lit(1.0), min_count), add_term)

    return let(
        uniform * accumulate_mass(lit(0.0))["mass"],
        lambda target_mass: accumulate_mass(target_mass)["count"],
    )
