"""Visits, orders and revenue by channel."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import (
    is_event_hit,
    is_purchase,
    is_purchase_hit,
    is_view_hit,
)
from shoptrail.functions.values import all_not_null
from shoptrail.operators.joins import skew_safe_join
from shoptrail.plans.order_model import aggregate_visit_revenue
from shoptrail.sources.events import read_events
from shoptrail.sources.tables import HIT_ACTION_FIELDS, read_feed, read_sessions

ROLLUP_DIMENSIONS = ("traffic_medium", "user_country", "device_category")


def channel_performance(sessions: DataFrame, feed: DataFrame) -> DataFrame:
    """Aggregate visits with an event, those with an order in the feed, and their revenue by source and medium.

    A visit seen under two channels counts in both.
    """
    visits = (
        sessions.filter(F.exists("hits", is_event_hit))
        .selectExpr(
            "visitId AS visit_id",
            "fullVisitorId AS visitor_id",
            "trafficSource.source AS traffic_source",
            "trafficSource.medium AS traffic_medium",
        )
        .filter(all_not_null("visit_id", "visitor_id"))
        .distinct()
    )
    return (
        skew_safe_join(
            visits, aggregate_visit_revenue(feed), ["visit_id", "visitor_id"], "left"
        )
        .groupBy("traffic_source", "traffic_medium")
        .agg(
            F.expr("count(*) AS visits"),
            F.expr("count(order_revenue) AS visits_with_order"),
            F.expr("coalesce(sum(order_revenue), 0) AS revenue"),
            F.expr("count(order_revenue) / count(*) AS order_rate"),
        )
    )


def revenue_cube(feed: DataFrame) -> DataFrame:
    """Compute revenue and exact distinct order and buyer counts for every subset of `ROLLUP_DIMENSIONS`.

    `total_mask` is a grouping ID with a bit set for each rolled-up dimension, which distinguishes a
    subtotal from a real null. Rows are pre-aggregated per visit before expanding to the eight grouping sets.
    """
    visits = (
        feed.filter(is_purchase())
        .groupBy(*ROLLUP_DIMENSIONS, "visitor_id", "visit_id")
        .agg(F.expr("sum(transaction_revenue_currency) AS revenue"))
    )
    group_cols = ["total_mask", *ROLLUP_DIMENSIONS]
    masked_dims = [
        f"IF(total_mask & {bit} = 0, {name}, NULL) AS {name}"
        for name, bit in zip(ROLLUP_DIMENSIONS, (4, 2, 1))
    ]
    return (
        visits.selectExpr("*", "explode(sequence(0, 7)) AS total_mask")
        .selectExpr("total_mask", *masked_dims, "visitor_id", "visit_id", "revenue")
        .groupBy(*group_cols, "visitor_id")
        .agg(
            F.expr("sum(revenue) AS revenue"),
            F.expr("count(DISTINCT visit_id) AS orders"),
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("coalesce(sum(revenue), 0) AS revenue"),
            F.expr("sum(IF(visitor_id IS NULL, 0, orders)) AS orders"),
            F.expr("count(visitor_id) AS buyers"),
        )
    )


def weekly_trend(events: DataFrame) -> DataFrame:
    """Compute revenue, rolling 7-day revenue and buyers, and week-over-week change per medium and purchase day.

    Distinct buyer counts are not additive across days. To avoid double counting, each purchase day
    starts an interval that ends at the buyer's next purchase day, capped at seven days. The rolling
    buyer count is the number of intervals covering each date.
    """
    buyer_days = (
        events.filter(is_purchase() & F.col("event_timestamp_utc").isNotNull())
        .groupBy(
            "traffic_medium",
            "visitor_id",
            F.expr("CAST(event_timestamp_utc AS DATE) AS day"),
        )
        .agg(F.expr("sum(coalesce(item_price, 0)) AS revenue"))
    )
    next_purchase_day = F.lead("day").over(
        Window.partitionBy("traffic_medium", "visitor_id").orderBy("day")
    )
    intervals = (
        buyer_days.withColumn(
            "stretch", F.least(F.datediff(next_purchase_day, "day"), F.lit(7))
        )
        .groupBy("traffic_medium", "day", "stretch")
        .agg(F.expr("sum(revenue) AS amount"), F.expr("count(visitor_id) AS buyers"))
    )
    return (
        intervals.selectExpr("*", "explode(sequence(0, 7)) AS age")
        .groupBy("traffic_medium", F.expr("date_add(day, age) AS event_date"))
        .agg(
            F.expr("sum(IF(age = 0, amount, NULL)) AS revenue"),
            F.expr("sum(IF(age < 7, amount, 0)) AS revenue_7d"),
            F.expr("sum(IF(age < stretch, buyers, 0)) AS buyers_7d"),
            F.expr(
                "sum(CASE age WHEN 0 THEN amount WHEN 7 THEN -amount ELSE 0 END) AS change_on_week"
            ),
        )
        .filter("revenue IS NOT NULL")
    )


def funnel_stages(sessions: DataFrame) -> DataFrame:
    """Count the sessions reaching each funnel stage (view, cart, payment, in hit order) by device and medium."""

    def advance_stage(stage: Column, hit: Column) -> Column:
        is_paid = hit["transaction"]["transactionId"].isNotNull()
        advances = (
            F.when(stage == 0, is_view_hit(hit))
            .when(stage == 1, is_purchase_hit(hit))
            .when(stage == 2, is_paid)
        )
        return F.when(advances, stage + 1).otherwise(stage)

    return (
        sessions.withColumn("stage", F.aggregate("hits", F.lit(0), advance_stage))
        .groupBy(
            F.expr("device.deviceCategory AS device_category"),
            F.expr("trafficSource.medium AS traffic_medium"),
        )
        .agg(
            F.expr("count(*) AS sessions"),
            F.expr("count_if(stage >= 1) AS viewed"),
            F.expr("count_if(stage >= 2) AS carted"),
            F.expr("count_if(stage >= 3) AS paid"),
        )
    )


def marketing_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visits, orders and revenue for each traffic source and medium."""
    sessions = read_sessions(
        spark, data_dir, ["fullVisitorId", "visitId", "trafficSource", "hits.type"]
    )
    return channel_performance(sessions, read_feed(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cart revenue, orders and buyers by medium, country and device, with every subtotal."""
    return revenue_cube(read_feed(spark, data_dir))


def daily_channel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each medium's daily cart revenue with rolling 7-day totals and week-over-week change."""
    columns = [
        "event_timestamp_utc",
        "event_action",
        "visitor_id",
        "traffic_medium",
        "item_price",
    ]
    return weekly_trend(read_events(spark, data_dir, columns, products_only=True))


def visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report session drop-off between view, cart and paid checkout by device and medium."""
    fields = [
        "device",
        "trafficSource.medium",
        *HIT_ACTION_FIELDS,
        "hits.transaction.transactionId",
    ]
    return funnel_stages(read_sessions(spark, data_dir, fields))
