"""Per-series additive model of trend and seasonality, fitted on dates and sales only.

The model follows Taylor and Letham, *Forecasting at Scale* (2018): a piecewise-linear trend with evenly spaced
changepoints, a Laplace prior that keeps most slope changes at zero, and weekly and yearly Fourier terms. Parameters
are maximum a posteriori (MAP) estimates. Prediction intervals account for daily noise and for future slope changes
at the historical rate and magnitude.

A Python worker fits each series and returns one row of parameters. Forecasts are Spark expressions over that row.
"""

from datetime import date
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    cos,
    date_add,
    datediff,
    explode,
    get,
    hypot,
    isnull,
    lit,
    sequence,
    unix_date,
    weekday,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from shelfcast.functions.quantities import clamp_nonnegative, round_units
from shelfcast.models.failures import store_fits
from shelfcast.models.per_series import try_fit
from shelfcast.operators.series import (
    is_after,
    filter_active_series,
    full_series_window,
)
from shelfcast.schemas import DAY, ID, NUMBER, SERIES, SERIES_DAY, TEXT, build_schema

MIN_ROWS = 2

# Nominal coverage of the prediction interval, as a fraction of days.
INTERVAL_WIDTH = 0.8

# Number of candidate changepoints, and the leading fraction of the history in which they are placed.
CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8

# Seasonalities as (period in days, Fourier order, minimum days of history).
WEEKLY_SEASONALITY = (7.0, 3, 0)
YEARLY_SEASONALITY = (365.25, 10, 730)

# Prior scales, for sales scaled to a maximum of 1 and time scaled to [0, 1].
TREND_PRIOR = 5.0
CHANGEPOINT_PRIOR = 0.05
SEASONALITY_PRIOR = 10.0

_IRLS_ITERATIONS = 30

# Days since 1970-01-01; day 4 was a Monday.
_MONDAY_TO_SUNDAY = np.arange(4, 11)

# After ``last_date`` the trend is ``level`` plus ``slope`` per day. ``weekly`` holds the Monday to Sunday effects,
# and ``yearly`` holds cosine terms to be summed. ``noise_below`` and ``noise_above`` are the lower and upper interval
# margins from daily noise alone. The margin from slope changes alone is ``drift * days_ahead ** 1.5``.
PARAMETERS_SCHEMA = build_schema(
    store_id=ID,
    product_id=ID,
    last_date=DAY,
    level=NUMBER,
    slope=NUMBER,
    weekly=ArrayType(NUMBER),
    yearly=ArrayType(build_schema(frequency=NUMBER, amplitude=NUMBER, phase=NUMBER)),
    noise_below=NUMBER,
    noise_above=NUMBER,
    drift=NUMBER,
    failure=TEXT,
)
_PARAMETERS_ARROW_SCHEMA = to_arrow_schema(PARAMETERS_SCHEMA)


def fit_backtest_models(
    history: DataFrame, cutoff: date, interval_width: float = INTERVAL_WIDTH
) -> DataFrame:
    """Fit a model on data up to the cutoff for every series that has a row after it."""
    return fit_additive(
        filter_active_series(history, cutoff).where(~is_after(cutoff)), interval_width
    )


def additive_forecast(history: DataFrame, models: DataFrame) -> DataFrame:
    """Return the rows of successfully fitted series, with ``yhat`` set on out-of-sample dates.

    ``pred`` is ``yhat`` rounded to whole units, falling back to actual sales. ``residual`` uses the unrounded ``yhat``.
    """
    forecast = with_components(history.join(models.where(isnull("failure")), SERIES))
    yhat = when(is_after(col("last_date")), col("yhat"))
    return forecast.select(*history.columns, yhat.alias("yhat")).withColumns(
        {
            "pred": coalesce(round_units(col("yhat")), "qty_sold"),
            "residual": col("yhat") - col("qty_sold"),
        }
    )


def forecast_intervals(history: DataFrame, models: DataFrame) -> DataFrame:
    """Return out-of-sample rows with ``yhat`` and its prediction interval, ``yhat_lower`` to ``yhat_upper``.

    ``covered`` flags days whose sales fall within the interval (inclusive), and ``coverage`` is the fraction of
    covered days per series. Noise and drift are independent, so their margins add in quadrature.
    """
    forecast = with_components(
        history.join(models.where(isnull("failure")), SERIES).where(
            is_after(col("last_date"))
        )
    )
    centre = col("trend") + col("seasonal")
    drift = col("drift") * F.pow(datediff("sale_date", "last_date"), 1.5)
    bounds = {
        "yhat_lower": clamp_nonnegative(centre - hypot("noise_below", drift)),
        "yhat_upper": clamp_nonnegative(centre + hypot("noise_above", drift)),
    }
    covered = col("qty_sold").between(col("yhat_lower"), col("yhat_upper"))
    coverage_cols = [
        covered.alias("covered"),
        avg(covered.cast("double")).over(full_series_window()).alias("coverage"),
    ]
    return forecast.withColumns(bounds).select(
        *SERIES_DAY, "qty_sold", "yhat", *bounds, *coverage_cols
    )


def future_forecast(history: DataFrame, cutoff: date, horizon: int) -> DataFrame:
    """Fit each active series on its full history and forecast ``horizon`` days past its own last date.

    Series that fail to fit are skipped with a `FailedSeriesWarning`.
    """
    return forecast_days_ahead(
        store_fits(
            fit_additive(filter_active_series(history, cutoff)), "additive-models"
        ),
        horizon,
    )


def forecast_days_ahead(models: DataFrame, horizon: int) -> DataFrame:
    """Forecast ``horizon`` days past the last training date of each fitted model."""
    steps = models.where(isnull("failure")).withColumn(
        "horizon_step", explode(sequence(lit(0), lit(horizon)))
    )
    future_df = steps.where("horizon_step > 0").withColumn(
        "sale_date", date_add("last_date", "horizon_step")
    )
    pred = round_units(col("yhat")).alias("pred")
    return with_components(future_df).select(
        *SERIES_DAY, "horizon_step", "trend", "seasonal", "yhat", pred
    )


def fit_additive(
    history: DataFrame, interval_width: float = INTERVAL_WIDTH
) -> DataFrame:
    """Fit each series with at least two rows, returning one row per series with its parameters or a ``failure``."""
    if not 0 < interval_width < 1:
        raise ValueError("The width of a range is a share between 0 and 1.")
    grouped = history.select(*SERIES_DAY, "qty_sold").groupBy(*SERIES)
    return grouped.applyInArrow(
        lambda series: fit_series(series, interval_width), PARAMETERS_SCHEMA
    )


def fit_series(series: pa.Table, interval_width: float = INTERVAL_WIDTH) -> pa.Table:
    """Fit one series and return a `PARAMETERS_SCHEMA` row, or an empty table if the series is too short."""
    if len(series) < MIN_ROWS:
        return _PARAMETERS_ARROW_SCHEMA.empty_table()
    series = series.sort_by("sale_date")
    days = series["sale_date"].cast(pa.int32()).to_numpy()
    sales = series["qty_sold"].to_numpy()
    parameters, failure = try_fit(lambda: _fit_parameters(days, sales, interval_width))
    row = {name: series[name][0] for name in SERIES} | {
        "last_date": series["sale_date"][-1],
        "failure": failure,
    }
    return pa.Table.from_pylist([row | (parameters or {})], _PARAMETERS_ARROW_SCHEMA)


def with_components(df: DataFrame) -> DataFrame:
    """Add ``trend``, ``seasonal`` and ``yhat`` (their sum, floored at 0) to rows that have model parameter columns."""
    epoch_day = unix_date("sale_date")
    yearly = aggregate(
        "yearly",
        lit(0.0),
        lambda acc, term: acc
        + term.amplitude * cos(term.frequency * epoch_day - term.phase),
    )
    components = {
        "trend": col("level") + col("slope") * datediff("sale_date", "last_date"),
        "seasonal": get("weekly", weekday("sale_date")) + yearly,
    }
    return df.withColumns(components).withColumn(
        "yhat", clamp_nonnegative(col("trend") + col("seasonal"))
    )


def _fit_parameters(days: np.ndarray, sales: np.ndarray, interval_width: float) -> dict:
    """Estimate the parameters of one series from its ascending epoch days and their sales."""
    if sales.min() == sales.max() and np.isfinite(sales[0]):
        zero_params = dict.fromkeys(
            ("slope", "noise_below", "noise_above", "drift"), 0.0
        )
        return zero_params | {"level": sales[0], "weekly": [0.0] * 7, "yearly": []}
    span = days[-1] - days[0]
    scale = np.abs(np.asarray_chkfinite(sales)).max()
    time = (days - days[0]) / span
    last_candidate = int(len(days) * CHANGEPOINT_RANGE) - 1
    knots = time[
        np.linspace(0, last_candidate, min(CHANGEPOINTS, last_candidate) + 1)
        .round()
        .astype(int)[1:]
    ]
    weekly_freqs = _seasonal_frequencies(WEEKLY_SEASONALITY, span)
    yearly_freqs = _seasonal_frequencies(YEARLY_SEASONALITY, span)
    blocks = [
        np.vander(time, 2),
        np.maximum(time[:, None] - knots, 0),
        _fourier_features(days, weekly_freqs),
        _fourier_features(days, yearly_freqs),
    ]
    block_sizes = [block.shape[1] for block in blocks]
    prior_scales = np.repeat(
        [TREND_PRIOR, CHANGEPOINT_PRIOR, SEASONALITY_PRIOR, SEASONALITY_PRIOR],
        block_sizes,
    )
    is_sparse = np.repeat([False, True, False, False], block_sizes)
    design = np.hstack(blocks)
    weights = scale * _estimate_map_weights(
        design, sales / scale, prior_scales, is_sparse
    )
    (slope, intercept), slope_changes, weekly_weights, yearly_weights = np.split(
        weights, np.cumsum(block_sizes)[:-1]
    )
    sin_weights, cos_weights = yearly_weights.reshape(2, -1)
    return {
        "level": intercept + slope + slope_changes @ (1 - knots),
        "slope": (slope + slope_changes.sum()) / span,
        "weekly": _fourier_features(_MONDAY_TO_SUNDAY, weekly_freqs) @ weekly_weights,
        "yearly": list(
            zip(
                yearly_freqs,
                np.hypot(sin_weights, cos_weights),
                np.arctan2(sin_weights, cos_weights),
            )
        ),
    } | _estimate_interval_parameters(
        sales - design @ weights,
        np.count_nonzero(~is_sparse),
        slope_changes / span,
        span,
        interval_width,
    )


def _estimate_interval_parameters(
    residuals: np.ndarray,
    num_params: int,
    slope_changes: np.ndarray,
    span: int,
    interval_width: float,
) -> dict:
    """Estimate prediction interval parameters from the residuals and the changes in daily slope over ``span`` days.

    Future slope changes are assumed to occur at the same rate r and follow a Laplace distribution with the same mean
    magnitude b. The trend variance after h days is then 2 r b^2 h^3 / 3, so no simulation is needed.
    """
    tail_prob = (1 - interval_width) / 2
    # In-sample residuals understate out-of-sample error, especially with few rows per parameter.
    inflation = np.sqrt(
        (len(residuals) + num_params) / max(len(residuals) - num_params, 1)
    )
    low, high = inflation * np.quantile(residuals, [tail_prob, 1 - tail_prob])
    rate = len(slope_changes) / span
    mean_magnitude = np.abs(slope_changes).sum() / max(len(slope_changes), 1)
    drift = NormalDist().inv_cdf(1 - tail_prob) * mean_magnitude * np.sqrt(2 * rate / 3)
    return {
        "noise_below": max(-low, 0.0),
        "noise_above": max(high, 0.0),
        "drift": drift,
    }


def _seasonal_frequencies(seasonality: tuple[float, int, int], span: int) -> np.ndarray:
    """Return the angular frequencies of a seasonality, or an empty array if the history is too short."""
    period, order, min_span = seasonality
    return 2 * np.pi / period * np.arange(1, order + 1 if span >= min_span else 1)


def _fourier_features(days: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    angles = np.outer(days, frequencies)
    return np.hstack([np.sin(angles), np.cos(angles)])


def _estimate_map_weights(
    design: np.ndarray,
    target: np.ndarray,
    prior_scales: np.ndarray,
    is_sparse: np.ndarray,
) -> np.ndarray:
    """Estimate MAP weights by iteratively reweighted ridge. Priors are Laplace where ``is_sparse``, else normal."""
    gram = design.T @ design
    moment = design.T @ target
    prior_variance = prior_scales**2
    noise_variance = target.var()
    for _ in range(_IRLS_ITERATIONS):
        weights = np.linalg.solve(
            gram + np.diag(max(noise_variance, 1e-8) / prior_variance), moment
        )
        noise_variance = np.mean((target - design @ weights) ** 2)
        prior_variance = np.where(
            is_sparse, prior_scales * np.abs(weights) + 1e-12, prior_variance
        )
    return weights
