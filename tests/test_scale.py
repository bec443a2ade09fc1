"""Use small tables to check the query plan properties required at cluster scale."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit

from lanecast import session, workspace
from lanecast.operators.joins import skew_safe_left_join
from lanecast.operators.orders import roll_up_delivered_orders
from lanecast.plans import delivery, demand, facts
from lanecast.plans.analysis import (
    BASELINE_COLUMNS,
    CLASSIFIER_COLUMNS,
    DecisionAnalysis,
)
from lanecast.plans.staging import (
    read_delivered,
    stage_orders_and_demand,
    stage_full_orders,
)
from tests.comparing import assert_same_rows, defined_result, sorted_rows, settings
from tests.made_up import MarketplaceBuilder

# Make Spark plan a few thousand rows as it would billions: disable automatic broadcast joins,
# keep many shuffle partitions, and split partitions skewed by a hot key.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "200b",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
}
WINDOW_WITHOUT_PARTITIONS = (
    r"windowspecdefinition\((?:[^,]* (?:ASC|DESC) |specifiedwindowframe)"
)


def get_executed_plan(df: DataFrame) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def find_table_scan(df: DataFrame, table: str) -> str:
    (scan,) = (
        line
        for line in get_executed_plan(df).splitlines()
        if f"/{table}.parquet" in line
    )
    return scan


def test_scans_push_down_status_filter_and_prune_columns(spark, small_sample):
    daily_df = demand.daily_demand(spark, small_sample)
    assert "EqualTo(order_status,delivered)" in find_table_scan(
        daily_df, "market_orders"
    )
    assert "order_approved_at" not in find_table_scan(daily_df, "market_orders")
    assert "customer_city" not in find_table_scan(daily_df, "market_customers")
    assert "product_weight_g" not in find_table_scan(daily_df, "products")


def test_each_column_is_parsed_once(spark, small_sample):
    parsed = re.findall(
        r"RLIKE\((\w+)#", get_executed_plan(demand.daily_demand(spark, small_sample))
    )
    assert len(parsed) == len(set(parsed)) == 6


def test_baseline_order_rollup_does_not_scan_products(spark, small_sample):
    plan = get_executed_plan(
        roll_up_delivered_orders(read_delivered(spark, small_sample), BASELINE_COLUMNS)
    )
    assert "order_items.parquet" in plan and "products.parquet" not in plan


def test_build_has_no_cross_joins_python_udfs_or_global_windows(
    spark, small_sample, monkeypatch
):
    staged_dfs = []
    original_write = workspace._write_and_reopen

    def spy_write(session, df, path):
        staged_dfs.append(df)
        return original_write(session, df, path)

    monkeypatch.setattr(workspace, "_write_and_reopen", spy_write)
    products = DecisionAnalysis.baseline(read_delivered(spark, small_sample)).products()

    assert len(staged_dfs) > 10
    for df in (*staged_dfs, *vars(products).values()):
        plan = get_executed_plan(df)
        assert not re.findall("Cartesian|NestedLoop|Python|InPandas", plan)
        assert not re.findall(WINDOW_WITHOUT_PARTITIONS, plan)


def test_skewed_join_key_is_split_across_tasks(spark, awkward):
    with settings(spark, LARGE_INPUT_SETTINGS):
        lines_df = facts.joined_lines(spark, awkward)
        assert_same_rows(lines_df, defined_result(awkward, "joined_lines"))
        assert re.search(r"Join\(skew=true\) \[order_id", get_executed_plan(lines_df))


def count_shuffled_rows(plan) -> int:
    """Return the total shuffle records written by all exchanges in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    node_rows = metric.get().value() if metric.isDefined() else 0
    return node_rows + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


def test_left_join_does_not_shuffle_right_side_duplicates(spark):
    left_df = spark.range(-5, 1_000).withColumnRenamed("id", "key")
    right_df = spark.range(0, 100_000, 1, 4).select(least("id", lit(999)).alias("key"))
    right_df = right_df.withColumn("value", col("key") * 2)
    with settings(spark, LARGE_INPUT_SETTINGS):
        joined_df = skew_safe_left_join(left_df, right_df, "key")
        assert_same_rows(joined_df, left_df.join(right_df, "key", "left"))
    assert count_shuffled_rows(joined_df._jdf.queryExecution().executedPlan()) < 4_000


def test_order_lines_are_not_staged_to_compute_medians(spark, small_sample):
    files = facts.order_lines(spark, small_sample).inputFiles()
    assert files and not any(workspace.shared_folder(spark) in file for file in files)


def test_joins_run_once_for_orders_and_medians(spark, awkward, monkeypatch):
    staged_dfs = []
    original_write = workspace._write_and_reopen

    def spy_write(session, df, path, **kwargs):
        staged_dfs.append(df)
        return original_write(session, df, path, **kwargs)

    monkeypatch.setattr(workspace, "_write_and_reopen", spy_write)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        orders_df = stage_full_orders(read_delivered(spark, awkward)).rows
        [staged_df] = staged_dfs
        staged_df.collect()
    assert_same_rows(orders_df, defined_result(awkward, "order_rollup"))
    assert (
        get_executed_plan(staged_df)
        .split("Initial Plan")[0]
        .count("order_items.parquet")
        == 1
    )


def test_staged_lines_are_deleted_after_staging_orders_and_demand(spark, awkward):
    shared_dir = Path(workspace.shared_folder(spark))
    before = set(shared_dir.iterdir())
    stage_orders_and_demand(read_delivered(spark, awkward), CLASSIFIER_COLUMNS)
    remaining = {
        path.name.rsplit("-", 1)[0]
        for path in set(shared_dir.glob("*-" + "?" * 32)) - before
    }
    assert remaining == {"orders", "daily-demand"}


def test_outlier_date_does_not_change_forecast(spark, tmp_path):
    builder = MarketplaceBuilder()
    for day in range(60):
        builder.sale(f"o{day}", day)
    forecast_df = demand.recursive_forecast(
        spark, builder.sale("stray", -120_000).write(tmp_path)
    )
    assert (
        sorted_rows(forecast_df, "forecast_units", "forecast_revenue") == [(1, 10)] * 28
    )


def test_outlier_date_does_not_extend_category_history(spark, tmp_path, monkeypatch):
    panel_dfs, original_rows = [], demand.Panel.rows

    def spy_rows(panel, since):
        panel_dfs.append(original_rows(panel, since))
        return panel_dfs[-1]

    monkeypatch.setattr(demand.Panel, "rows", spy_rows)
    history_df = demand.category_history(
        spark, MarketplaceBuilder().sale("o1").sale("o2", -120_000).write(tmp_path)
    )
    assert [units for *_, units in sorted_rows(history_df)] == [0] * 1_094 + [1]
    assert [df.count() for df in panel_dfs] == [1_095]


def test_prepare_for_joins_preserves_user_config(spark):
    new_spark, (user_key, *other_keys) = spark.newSession(), session.JOIN_SETTINGS
    new_spark.conf.set(user_key, "false")
    session.prepare_for_joins(new_spark, input_bytes=1_000)
    assert new_spark.conf.get(user_key) == "false"
    assert all(
        new_spark.conf.get(key) == session.JOIN_SETTINGS[key] for key in other_keys
    )
    assert new_spark.conf.get(session.INITIAL_PARTITIONS_SETTING, None) is None


def test_one_partition_per_core_applies_only_during_stream_startup(spark):
    new_spark = spark.newSession()
    new_spark.conf.unset(session.SHUFFLE_PARTITIONS_SETTING)
    session.prepare_for_joins(new_spark, input_bytes=1_000)
    with session.state_stores_by_core(new_spark):
        assert (
            int(new_spark.conf.get(session.SHUFFLE_PARTITIONS_SETTING))
            == new_spark.sparkContext.defaultParallelism
        )
    assert new_spark.conf.get(session.SHUFFLE_PARTITIONS_SETTING, None) is None


def test_shuffle_partitions_scale_with_input_and_never_decrease(spark):
    new_spark = spark.newSession()
    partition_counts = []
    for input_bytes in (2**34, 2**30, 100 * 10**12):
        session.prepare_for_joins(new_spark, input_bytes)
        partition_counts.append(
            int(new_spark.conf.get(session.INITIAL_PARTITIONS_SETTING))
        )
    assert partition_counts == [1_024, 1_024, 50_000]
