"""Scalability tests: column pruning, predicate pushdown, shuffle reuse, no Cartesian joins, and skew handling."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from shelfcast.defaults import CUTOFF
from shelfcast.models import experiments
from shelfcast.operators import cleaning, joins, panel, vendors, views
from shelfcast.plans import forecasting, run
from shelfcast.queries.catalog import QUERIES
from shelfcast.schemas import MODEL_INPUT, RAW_SALES, VENDOR_INFO, VENDOR_ROUTE
from shelfcast.session import scoped_settings
from shelfcast.sources.tables import load, table_path
from tests.support import (
    counting_rows_read,
    day,
    make_df,
    get_physical_plan,
    make_series_rows,
)


@pytest.fixture(autouse=True)
def as_if_nothing_were_small(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with scoped_settings(spark, settings):
        yield


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "name",
    [
        "match_city_stations",
        "weather_at_station_points",
        "state_sales_and_weather",
        "view_product_choices",
        "routes_by_vendor_name",
        "zip_share_lags",
        "score_scenarios",
    ],
)
def test_plan_has_no_cartesian_join_forced_broadcast_or_row_udf(spark, tiny_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, tiny_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BroadcastExchange|BatchEvalPython|java_method",
        plan,
    )


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("stock_audit_flags", 1),
        ("holdout_set", 2),
        ("last_week_backtest", 2),
        ("future_dates", 2),
        ("zero_sales_spells", 2),
        ("vendor_enriched_input", 3),
        ("settled_inventory", 3),
        ("rolling_origin_backtest", 3),
        ("model_comparison", 3),
        ("weather_value_study", 3),
        ("sales_autocorrelation", 2),
        ("series_lookup", 2),
    ],
)
def test_per_series_steps_share_one_shuffle(
    spark, tiny_dir, monkeypatch, name, shuffles
):
    monkeypatch.setattr(experiments, "store_fits", lambda fits, _: fits)
    assert (
        get_physical_plan(QUERIES[name](spark, tiny_dir)).count("Exchange ") == shuffles
    )


def test_scans_prune_columns_and_push_down_filters(spark, tiny_dir):
    plan = get_physical_plan(QUERIES["last_week_backtest"](spark, tiny_dir))
    assert (
        "ReadSchema: struct<sale_date:date,store_id:bigint,product_id:bigint,qty_sold:double>"
        in plan
    )
    plan = get_physical_plan(QUERIES["city_daily_weather"](spark, tiny_dir))
    assert (
        "GreaterThanOrEqual(obs_date,2021-06-01)" in plan
        and "EqualTo(country,US)" in plan
    )


@pytest.mark.parametrize(
    "name, column",
    [
        ("zip_share_lags", "product_name"),
        ("daily_zip_units", "product_name"),
        ("region_daily_medians", "tavg"),
    ],
)
def test_branches_share_one_scan_and_deduplication(spark, tiny_dir, name, column):
    result_df = QUERIES[name](spark, tiny_dir)
    result_df.collect()
    assert len(re.findall(f"ReadSchema: .*{column}", get_physical_plan(result_df))) == 1


def test_cleaning_spreads_skewed_day_across_partitions(spark):
    raw_df = spark.range(20_000).select(
        when(col("id") % 10 == 0, col("id")).otherwise(1).alias("store_id"),
        lit(1).alias("product_id"),
        lit(day(1)).alias("sale_date"),
        lit("01207").alias("store_zip"),
        col("id").cast("string").alias("product_name"),
    )
    raw_df = raw_df.to(RAW_SALES.schema)
    assert (
        largest_task_share(
            cleaning.filter_valid_rows(cleaning.filter_valid_keys(raw_df), CUTOFF)
        )
        < 0.25
    )
    assert largest_task_share(cleaning.clean_sales(raw_df, CUTOFF)) < 0.25


def test_route_join_spreads_skewed_series_across_partitions(spark):
    history_df = make_df(spark, MODEL_INPUT, make_series_rows([1] * 400, vendor_id=7))
    routes = [
        {"vendor_id": 7, "store_id": 1, "product_id": 1, "route_id": route_id}
        for route_id in range(100)
    ]
    assert (
        largest_task_share(
            vendors.enrich_route(history_df, make_df(spark, VENDOR_ROUTE, routes))
        )
        < 0.25
    )


@pytest.mark.parametrize(
    "operator, most", [(cleaning.clean_sales, 9), (panel.daily_panel, 8)]
)
def test_cleaning_stays_within_shuffle_limit(spark, tiny_dir, operator, most):
    result_df = operator(load(spark, tiny_dir, RAW_SALES), CUTOFF)
    result_df.collect()
    shuffle_ids = set(
        re.findall(
            r"ShuffleQueryStage \d+\n.*- Exchange .*plan_id=(\d+)",
            get_physical_plan(result_df),
        )
    )
    assert 0 < len(shuffle_ids) <= most


def test_selection_filters_are_pushed_down(spark, tiny_dir):
    filtered_df = views.filter_selection(
        views.filter_dates(load(spark, tiny_dir, MODEL_INPUT), day(1)), [4, 5], [6]
    )
    pushed_filters = get_physical_plan(filtered_df).partition("PushedFilters")[2]
    assert all(
        predicate in pushed_filters
        for predicate in (
            "(sale_date,2022-07-01)",
            "In(store_id, [4,5])",
            "EqualTo(product_id,6)",
        )
    )


def test_salted_join_replicates_only_hot_keys_in_proportion_to_output(
    spark, monkeypatch
):
    skewed_df = spark.range(10_000).selectExpr(
        "CASE WHEN id < 8000 THEN 0 WHEN id < 8050 THEN 1 ELSE id END AS key"
    )
    lookup_df = skewed_df.distinct().selectExpr(
        "key", "explode(sequence(1, if(key = 1, 400, 1))) AS match"
    )
    monkeypatch.setattr(
        joins, "null_safe_join", lambda salted_df, replicated_df, *_: replicated_df
    )
    replica_counts_df = (
        joins.salted_join(skewed_df, lookup_df, ["key"], nulls_match=True)
        .groupBy("key", "match")
        .count()
    )
    assert sorted(
        replica_counts_df.drop("match").filter("count > 1").distinct().collect()
    ) == [(0, 8), (1, 20)]


def test_evenly_distributed_keys_are_not_salted_regardless_of_size(spark, sample_dir):
    key_counts_df = spark.range(500).selectExpr(
        "id AS key", "1000000 + id * 1000 AS rows", "3 AS matches"
    )
    assert joins.compute_salt_counts(key_counts_df, ["key"]).collect() == []
    sales_df = cleaning.deduplicate_sales(
        cleaning.filter_valid_keys(load(spark, sample_dir, RAW_SALES))
    )
    units_df = cleaning.aggregate_series_units(sales_df, CUTOFF).withColumn(
        "matches", lit(1)
    )
    assert joins.compute_salt_counts(units_df, cleaning.SERIES_ZIP_KEYS).collect() == []


def test_route_join_spreads_many_hot_series_without_losing_rows(spark):
    series_df = spark.range(1000).selectExpr(
        "id AS store_id", "1L AS product_id", "7L AS vendor_id"
    )
    history_df = series_df.withColumn(
        "sale_date", explode(sequence(lit(day(1)), lit(day(100))))
    )
    routes_df = series_df.selectExpr(
        "*",
        "explode(sequence(1, if(store_id < 100, 80, 1))) AS route_id",
        "'' AS vendor_name",
    )
    enriched_df = vendors.enrich_route(history_df, routes_df).withColumn(
        "task", spark_partition_id()
    )
    actual = (
        enriched_df.groupBy("store_id")
        .agg(count("*"), count_distinct("task") > 3)
        .collect()
    )
    assert sorted(actual) == [
        (store_id, 8000, True) if store_id < 100 else (store_id, 100, False)
        for store_id in range(1000)
    ]


@pytest.mark.parametrize("operator", [cleaning.clean_sales, panel.daily_panel])
def test_cleaning_scans_once_and_shuffles_only_aggregates_by_zip_code(
    spark, tiny_dir, operator
):
    raw_df = load(spark, tiny_dir, RAW_SALES)
    result_df = operator(raw_df, CUTOFF)
    pending_nodes = [result_df._jdf.queryExecution().executedPlan().initialPlan()]
    zip_shuffle_columns = []
    while pending_nodes:
        node = pending_nodes.pop()
        pending_nodes += [
            node.children().apply(i) for i in range(node.children().size())
        ]
        if re.match(
            r"Exchange hashpartitioning\((coalesce\()?store_zip", node.simpleString(100)
        ):
            zip_shuffle_columns += node.schema().fieldNames()
    assert zip_shuffle_columns and not {"sale_date", "product_name"} & set(
        zip_shuffle_columns
    )
    with counting_rows_read(spark) as rows_read:
        result_df.collect()
    assert sum(rows_read) == raw_df.count()


@pytest.mark.parametrize(
    "job, inputs, fits, table",
    [
        (forecasting.forecast_upload, [MODEL_INPUT], "predictions", "forecast"),
        (
            forecasting.study_inventory_forest,
            [MODEL_INPUT, VENDOR_INFO],
            "predictions",
            "study",
        ),
        (
            forecasting.study_additive_model,
            [MODEL_INPUT, VENDOR_INFO],
            "models",
            "study",
        ),
    ],
)
def test_forecast_scans_upload_once_without_reshuffling(
    spark, tiny_dir, tmp_path, monkeypatch, job, inputs, fits, table
):
    plans, original_publish = {}, run.publish

    def record_plan_and_publish(df, target, *args, **kwargs):
        plans[target.path.rpartition("/")[2]] = get_physical_plan(df)
        original_publish(df, target, *args, **kwargs)

    monkeypatch.setattr(run, "publish", record_plan_and_publish)
    job(
        spark,
        *[table_path(tiny_dir, input_table) for input_table in inputs],
        str(tmp_path),
    )
    assert len(re.findall(r"model_input.parquet\]", "".join(plans.values()))) == 1
    assert "Exchange" not in plans[fits] + plans[table]
    assert spark.catalog.listTables() == []


def test_skew_join_splits_hot_key_when_lookup_is_aggregated(spark):
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 1000) AS key", "id"
    )
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    with scoped_settings(
        spark, {f"spark.sql.adaptive.{name}": "16k" for name in size_settings}
    ):
        joined_df = joins.skew_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        )
        joined_df.toArrow()
        assert "skew=true" in get_physical_plan(joined_df)
