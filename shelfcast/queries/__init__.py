"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains one Parquet table per input, named as in `shelfcast.schemas`. Queries use the dates in
`shelfcast.defaults`, and those that run a job write to a new folder under ``spark.checkpoint.dir``.

Each module has a companion ``_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
