"""Seasonal naive forecast (same day last week), the baseline that a trained model must outperform."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from shelfcast.operators.metrics import add_predictions_and_residuals
from shelfcast.operators.series import is_after, add_lag_features


def last_week_forecast(history: DataFrame, cutoff: date) -> DataFrame:
    """Add ``pred`` and ``residual``. Only rows after the cutoff that have a seven-row lag value are scored."""
    lagged = add_lag_features(history, ["sales_lag_7"])
    return add_predictions_and_residuals(
        lagged, when(is_after(cutoff), col("sales_lag_7"))
    ).drop("sales_lag_7")
