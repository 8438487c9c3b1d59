"""Queries that build and profile model features and training data."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.defaults import CUTOFF
from shelfcast.operators import outliers, profiling, series, training
from shelfcast.operators.autocorrelation import compute_autocorrelation
from shelfcast.operators.calendar_features import (
    CALENDAR_COLUMNS,
    decode_one_hot,
    indicators,
    one_hot_encode,
    build_us_federal_holidays,
    add_calendar_features,
)
from shelfcast.operators.training import (
    INVENTORY_FEATURES,
    SEASONAL_FEATURES,
    FeatureSet,
)
from shelfcast.schemas import MODEL_INPUT, SERIES_DAY, SUPPLIERS
from shelfcast.sources.tables import load, load_history


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed US federal holidays for all years that the upload spans."""
    return build_us_federal_holidays(load(spark, data_dir, MODEL_INPUT))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekday, holiday and season features with their one-hot columns, and backward-filled vendor columns."""
    features_df = one_hot_encode(
        add_calendar_features(
            series.backward_fill(load_history(spark, data_dir), SUPPLIERS)
        )
    )
    return features_df.select(
        *SERIES_DAY, "qty_sold", *CALENDAR_COLUMNS, *indicators(), *SUPPLIERS
    )


def calendar_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's mean daily sales by season, weekday and holiday."""
    return profiling.profile_calendar_demand(load_history(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lagged sales and inventory features for each series."""
    lag_columns = [
        "sales_lag_7",
        "inv_eod_lag_1",
        "inv_eod_lag_7",
        "inv_morn_lag_1",
        "inv_morn_lag_7",
    ]
    return series.add_lag_features(load_history(spark, data_dir), lag_columns).select(
        *SERIES_DAY, "qty_sold", *lag_columns
    )


def usable_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which model features have at least one non-null value in each series."""
    return training.compute_feature_availability(
        load_history(spark, data_dir), INVENTORY_FEATURES, CUTOFF
    )


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each series has more training rows than test rows, before any cleaning."""
    return training.count_train_test_rows(load_history(spark, data_dir), CUTOFF)


def future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' training dates and forecast horizon, joined to actual sales by date."""
    return series.future_dates(load_history(spark, data_dir), CUTOFF)


def zero_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' sales with outliers replaced by zero, without dropping any rows."""
    return outliers.replace_outliers_with_zero(
        load_history(spark, data_dir).select(*SERIES_DAY, "qty_sold")
    )


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' IQR outlier fences and the number of training rows and units they exclude."""
    return training.build_outlier_report(_load_flagged_history(spark, data_dir))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonal forest's training set, excluding incomplete rows and outliers."""
    return training.build_training_set(
        _load_flagged_history(spark, data_dir), SEASONAL_FEATURES
    )


def inventory_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory forest's training set, which uses last week's closing inventory instead of seasons."""
    return training.build_training_set(
        _load_flagged_history(spark, data_dir, INVENTORY_FEATURES), INVENTORY_FEATURES
    )


def holdout_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonal forest's test set, with missing features imputed from the training period."""
    return training.holdout_set(
        _load_flagged_history(spark, data_dir), SEASONAL_FEATURES
    )


def labelled_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonal forest's training set with one-hot columns decoded into human-readable labels."""
    return decode_one_hot(training_set(spark, data_dir))


def series_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each series can be forecast and, if not, why."""
    return training.compute_series_status(_load_flagged_history(spark, data_dir))


def training_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each sales value in each series' training rows, ranked by descending frequency."""
    return profiling.value_counts(
        _load_flagged_history(spark, data_dir).filter("is_training"), "qty_sold"
    )


def sales_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' sales autocorrelation at lags of up to four weeks, to guide lag feature selection."""
    return compute_autocorrelation(load_history(spark, data_dir))


def _load_flagged_history(
    spark: SparkSession, data_dir: str, features: FeatureSet = SEASONAL_FEATURES
) -> DataFrame:
    return training.flag_training_rows(load_history(spark, data_dir), features, CUTOFF)
