"""Forecast models. Spark handles features, splits, cleaning and scoring; Python workers only fit individual series."""
