"""Test physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from shoptrail.jobs import discover_jobs
from shoptrail.operators.joins import join_sources, skew_safe_join
from shoptrail.plans.order_model import ITEM_COLUMNS, build_order_lines, orders
from shoptrail.session import session_settings
from shoptrail.sources.tables import read_feed

JOBS = discover_jobs()
ANALYSIS_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__.split(".")[1] in ("marketing", "customers", "audit")
]

# Make Spark plan for a few megabytes on one key as it would for a terabyte on a cluster.
LARGE_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
}


def get_executed_plan(df, run=False):
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}
    ):
        if run:
            df.collect()
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with key 0 in a third of its rows, under settings that simulate a large dataset."""
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield spark.range(0, 150_000, 1, 8).selectExpr(
            "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) % 999999 AS value"
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_safe_join_splits_hot_key_between_aggregations(skewed, how):
    counts = skewed.groupBy("key").count()

    def aggregate_by_key(joined):
        return joined.groupBy("key").max("value", "count").filter("`max(count)` > 1")

    assert "skew=true" not in get_executed_plan(
        aggregate_by_key(skewed.join(counts, "key", how)), run=True
    )
    assert "skew=true" in get_executed_plan(
        aggregate_by_key(skew_safe_join(skewed, counts, ["key"], how)), run=True
    )


def test_join_sources_splits_hot_null_key(skewed):
    df = skewed.selectExpr("nullif(key, 0) AS key", "value")
    assert "skew=true" in get_executed_plan(
        join_sources(df, df.select("key").distinct(), ["key"]).groupBy().max(), run=True
    )


def test_order_lines_join_splits_hot_sku(skewed):
    order_items = skewed.selectExpr(
        "current_date() AS order_date",
        "value AS order_id",
        "'u' AS user_id",
        "key AS item_sku",
    )
    variants = (
        order_items.select("item_sku")
        .distinct()
        .selectExpr("item_sku", *(f"'x' AS {name}" for name in ITEM_COLUMNS[1:]))
    )
    assert "skew=true" in get_executed_plan(
        build_order_lines(variants, order_items).groupBy().max("order_id"), run=True
    )


def test_orders_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_executed_plan(orders(read_feed(spark, small_dir)))
    assert "EqualTo(event_action,Add to Cart)" in plan and "event_label" not in plan


def test_ranking_applies_window_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(JOBS["personal_offers"](spark, small_dir)),
    )


@pytest.mark.parametrize("name", ANALYSIS_JOBS)
def test_analysis_avoids_python_udfs_cross_joins_and_label_columns(
    spark, empty_dir, name
):
    plan = get_executed_plan(JOBS[name](spark, empty_dir))
    assert not re.search(
        "Python|CartesianProduct|BroadcastNestedLoopJoin|event_label|v2ProductName",
        plan,
    )
    # Search terms and banners are identified by event label, so only that report reads the column.
    assert ("eventLabel" in plan) == (name == "search_and_banner_performance")
