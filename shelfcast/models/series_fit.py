"""Per-series forest fitting as a column expression.

Split search consists of many short loops, which run several times faster on the executor JVMs than in NumPy. The fit
is therefore a Java UDF, `SeriesForest.java`. Janino, the compiler bundled with Spark, compiles it on first use, so no
JDK or build step is needed.
"""

import tempfile
from collections.abc import Sequence
from functools import cache
from importlib.resources import files
from pathlib import Path
from typing import Any
from zipfile import ZipFile

import numpy as np
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function, lit, shiftleft, struct, unix_date

_FUNCTION = "shelfcast_series_forest"
_CLASS = "shelfcast.models.SeriesForest"
_RESULT_SCHEMA = "predictions array<double>, forest binary, trained_on binary, gains array<double>, failure string"


def pack_day_inputs(
    measures: Sequence[str],
    indicators: Sequence[str],
    is_training: Column,
    needs_prediction: Column,
) -> Column:
    """Build one row's input struct for `fit_series_forest`. Indicators are bit-packed to keep collected series small."""
    bitmask = sum(
        (shiftleft(name, position) for position, name in enumerate(indicators)), lit(0)
    )
    flags = [
        is_training.alias("is_training"),
        needs_prediction.alias("is_asked"),
        bitmask.alias("indicators"),
    ]
    return struct(unix_date("sale_date").alias("day"), "qty_sold", *flags, *measures)


def fit_series_forest(
    spark: SparkSession,
    days: Column,
    *,
    indicators: int,
    trees: int,
    seed: int,
    feature_share: float = 1.0,
    max_depth: int | None = None,
    keep: bool = False,
    weigh: bool = False,
    feedback: tuple[int, int] = (0, 0),
    stored: tuple[Column | None, Column | None] = (None, None),
) -> Column:
    """Fit a forest to the training rows, if any, in ``days``, a date-ordered array of `pack_day_inputs` structs.

    Returns a struct of:

    ``predictions``: one per day, null unless the day's ``is_asked`` flag is set.
    ``forest`` and ``trained_on``: with ``keep``, the serialized forest and a digest of its training rows.
    ``gains``: with ``weigh``, the squared error reduction from each feature's splits.
    ``failure``: the reason if a data error prevented the fit, returned rather than raised so other series continue.

    ``stored`` is a previously fitted forest and its digest. It is reused instead of refitting if the digest matches.
    ``feedback`` is a measure index and a lag, counted in predicted rows. That measure is replaced with the whole-unit
    prediction from that many rows earlier.
    """
    _register_udf(spark)
    udf_args = {
        "days": days,
        "indicators": indicators,
        "trees": trees,
        "seed": _initial_rng_state(seed),
        "feature_share": feature_share,
        "max_depth": -1 if max_depth is None else max_depth,
        "keep": keep,
        "weigh": weigh,
        "feedback_column": feedback[0],
        "feedback_step": feedback[1],
        "forest": stored[0],
        "trained_on": stored[1],
    }
    fields = [lit(value).alias(name) for name, value in udf_args.items()]
    return call_function(_FUNCTION, struct(*fields)).alias("fit")


def _initial_rng_state(seed: int) -> Column:
    """Return the initial state and increment of NumPy's default generator (PCG64) as four signed 64-bit words."""
    rng_state = np.random.PCG64(seed).state["state"]
    words = np.frombuffer(
        rng_state["state"].to_bytes(16) + rng_state["inc"].to_bytes(16), ">i8"
    )
    return struct(*[lit(int(word)).cast("long") for word in words])


def _register_udf(spark: SparkSession) -> None:
    if not spark.catalog.functionExists(_FUNCTION):
        jar_uri, java_udf = _compile_udf(spark.sparkContext)
        spark.sql(f'ADD JAR "{jar_uri}"')
        # `registerJavaFunction` relies on generic type parameters, which Janino does not record.
        return_type = spark._jvm.org.apache.spark.sql.types.StructType.fromDDL(
            _RESULT_SCHEMA
        )
        spark._jsparkSession.udf().register(_FUNCTION, java_udf, return_type)


@cache
def _compile_udf(context: SparkContext) -> tuple[str, Any]:
    """Compile the UDF into a local JAR for Spark to ship to the executors; return its URI and a UDF instance."""
    compiler = context._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(files(__package__).joinpath("SeriesForest.java").read_text("utf-8"))
    jar_path = Path(tempfile.mkdtemp(prefix="shelfcast-")) / "shelfcast-forest.jar"
    with ZipFile(jar_path, "w") as jar:
        for class_name, bytecode in compiler.getBytecodes().items():
            jar.writestr(f"{class_name.replace('.', '/')}.class", bytes(bytecode))
    return jar_path.as_uri(), compiler.getClassLoader().loadClass(_CLASS).newInstance()
