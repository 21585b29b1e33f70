"""Views, conversion and revenue attribution by product category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_purchase, is_view
from shoptrail.functions.text import category_level
from shoptrail.functions.timestamps import try_parse_zoned
from shoptrail.functions.values import all_not_null
from shoptrail.plans.order_model import IS_CATEGORISED
from shoptrail.sources.events import read_events
from shoptrail.sources.tables import read_feed


def count_views_and_purchases_by_level(events: DataFrame) -> DataFrame:
    """Compute views, purchases and purchases per view for each category name at levels 1 to 3.

    Events are pre-aggregated by full category path, so only the few distinct paths need splitting.
    """
    path_counts = (
        events.filter((is_view() | is_purchase()) & F.col("item_sku").isNotNull())
        .groupBy("item_category")
        .agg(
            F.count_if(is_view()).alias("views"),
            F.count_if(is_purchase()).alias("purchases"),
        )
    )
    levels = F.array(
        *(category_level(F.col("item_category"), level) for level in (1, 2, 3))
    )
    return (
        path_counts.select(
            "views", "purchases", F.posexplode(levels).alias("place", "category")
        )
        .groupBy(F.expr("place + 1 AS level"), "category")
        .agg(F.expr("sum(views) AS views"), F.expr("sum(purchases) AS purchases"))
        .selectExpr("*", "try_divide(purchases, views) AS purchases_per_view")
    )


def compute_first_category_shares(feed: DataFrame) -> DataFrame:
    """Attribute visits, orders and revenue to each visit's first second-level category.

    If the earliest rows tie, credit is split among their categories by row count. Rows without a
    category or a parseable timestamp cannot be the first touch, but their purchases still count.
    """
    visit_keys = ["visit_id", "visitor_id"]
    timestamp_totals = (
        feed.filter(all_not_null("visit_id", "visitor_id"))
        .withColumn(
            "time",
            F.when(
                F.expr(IS_CATEGORISED), try_parse_zoned(F.col("event_timestamp_utc"))
            ),
        )
        .groupBy(*visit_keys, "item_category_l2", "time")
        .agg(
            F.expr("count(*) AS row_count"),
            F.sum(
                F.when(
                    is_purchase(), F.expr("coalesce(transaction_revenue_currency, 0)")
                )
            ).alias("revenue"),
        )
    )
    # Reduce to one row per visit and category, so window partitions stay small even for long visits.
    visit_categories = timestamp_totals.groupBy(*visit_keys, "item_category_l2").agg(
        F.expr("min(time) AS time"),
        F.expr("min_by(row_count, time) AS row_count"),
        F.expr("sum(revenue) AS revenue"),
    )
    visit_window = f"OVER (PARTITION BY {', '.join(visit_keys)})"
    return (
        visit_categories.selectExpr(
            "*",
            f"min(time) {visit_window} AS start",
            f"sum(revenue) {visit_window} AS order_revenue",
        )
        .filter("time = start")
        .selectExpr("*", f"row_count / sum(row_count) {visit_window} AS weight")
        .groupBy("item_category_l2")
        .agg(
            F.expr("sum(weight) AS visits"),
            F.expr("sum(IF(order_revenue IS NULL, 0, weight)) AS orders"),
            F.expr("sum(weight * coalesce(order_revenue, 0)) AS revenue"),
        )
    )


def category_view_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversion at each category level, to identify categories with many views but few purchases."""
    return count_views_and_purchases_by_level(
        read_events(spark, data_dir, ["event_action", "item_sku", "item_category"])
    )


def first_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders and revenue by category using first-touch attribution."""
    return compute_first_category_shares(read_feed(spark, data_dir))
