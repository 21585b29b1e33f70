"""Joins and reconciliation between the event warehouse and the order warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.audit.log import AuditLog
from shoptrail.functions.actions import is_purchase
from shoptrail.functions.values import all_not_null
from shoptrail.operators.joins import join_sources, skew_safe_join
from shoptrail.plans.order_events import JOIN_KEYS
from shoptrail.plans.order_model import aggregate_visit_revenue
from shoptrail.session import materialize
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.events import read_events
from shoptrail.sources.tables import read_feed, read_table

_VISIT_KEYS = ["visit_id", "visitor_id"]
_VISIT_TO_ORDER_KEYS = {"visit_id": "order_id", "visitor_id": "user_id"}


def enrich_events_with_orders(events: DataFrame, feed: DataFrame) -> DataFrame:
    """Add the visit's `order_revenue` (null if it has no order) and an `item_ordered` flag to each event.

    Both lookups are unique on their join keys, so the left joins preserve the event row count.
    """
    ordered_items = (
        feed.filter(is_purchase())
        .selectExpr(*_VISIT_KEYS, "item_sku", "true AS item_ordered")
        .distinct()
    )
    with_revenue = skew_safe_join(
        events, aggregate_visit_revenue(feed), _VISIT_KEYS, "left"
    )
    return skew_safe_join(
        with_revenue, ordered_items, [*_VISIT_KEYS, "item_sku"], "left"
    ).fillna({"item_ordered": False})


def compare_orders(events: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare each order's purchase row count and revenue between the two warehouses."""

    def select_purchases(df: DataFrame, from_events: bool) -> DataFrame:
        return df.filter(is_purchase()).selectExpr(
            *_VISIT_KEYS,
            "coalesce(transaction_revenue_currency, 0) AS revenue",
            f"{from_events} AS from_events",
        )

    status_expr = """
        CASE WHEN order_rows = 0 THEN 'events_only'
             WHEN event_rows = 0 THEN 'orders_only'
             WHEN event_rows = order_rows AND event_revenue = order_revenue THEN 'equal'
             ELSE 'different' END
    """
    return (
        select_purchases(events, True)
        .union(select_purchases(feed, False))
        .filter(all_not_null(*_VISIT_KEYS))
        .groupBy(*_VISIT_KEYS)
        .agg(
            F.expr("count_if(from_events) AS event_rows"),
            F.expr("count_if(NOT from_events) AS order_rows"),
            F.expr("sum(IF(from_events, revenue, 0)) AS event_revenue"),
            F.expr("sum(IF(from_events, 0, revenue)) AS order_revenue"),
        )
        .withColumn("status", F.expr(status_expr))
        .withColumnsRenamed(_VISIT_TO_ORDER_KEYS)
    )


def join_on_text_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order lines, whose IDs were coerced to floats and decimals, to the event feed on string keys."""
    order_lines = read_table(spark, data_dir, "order_details").selectExpr(
        "Order_ID AS order_id",
        "Customer_ID AS user_id",
        "Product_ID AS item_sku",
        "Line_ID AS line_id",
    )
    feed = read_feed(spark, data_dir).withColumnsRenamed(_VISIT_TO_ORDER_KEYS)
    output_columns = [*JOIN_KEYS, "line_id", "event_action", "item_price"]
    return join_sources(order_lines, feed, JOIN_KEYS, output_columns, nulls_match=False)


def join_matching_null_keys(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    keys: Sequence[str] = JOIN_KEYS,
    output_columns: Sequence[str] = (*JOIN_KEYS, "event_action", "item_price"),
) -> DataFrame:
    """Add feed prices to site events using a null-safe join, and record the join in the audit log."""
    events = read_events(spark, data_dir, [*_VISIT_KEYS, "item_sku", "event_action"])
    prices = (
        read_feed(spark, data_dir)
        .select(*_VISIT_KEYS, "item_sku", "item_price")
        .distinct()
    )
    # Materialize so that skew detection, the audit and the join don't each repeat the shuffle.
    prices = materialize(prices)
    audit_log = AuditLog(warehouse or Warehouse.scratch(spark))
    return audit_log.join(
        events.withColumnsRenamed(_VISIT_TO_ORDER_KEYS),
        prices.withColumnsRenamed(_VISIT_TO_ORDER_KEYS),
        keys,
        output_columns,
    )


def join_with_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join purchases from both warehouses, suffixing their price and category columns with _x and _y."""
    common_columns = [*_VISIT_KEYS, "item_sku", "item_price", "item_category"]
    events = read_events(
        spark, data_dir, [*common_columns, "event_action", "shard_date"]
    )
    left = (
        events.filter(is_purchase())
        .select(*common_columns, "shard_date")
        .withColumnsRenamed(_VISIT_TO_ORDER_KEYS)
    )
    right = (
        read_feed(spark, data_dir)
        .filter(is_purchase())
        .select(*common_columns, "loaded_at")
        .withColumnsRenamed(_VISIT_TO_ORDER_KEYS)
    )
    return join_sources(left, right, JOIN_KEYS, nulls_match=False)


def events_left_join_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join events to their orders, keeping views that did not lead to a purchase."""
    events = read_events(
        spark,
        data_dir,
        ["event_timestamp_utc", *_VISIT_KEYS, "item_sku", "event_action"],
    )
    return enrich_events_with_orders(
        events, read_feed(spark, data_dir)
    ).withColumnsRenamed(_VISIT_TO_ORDER_KEYS)


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders across both warehouses to explain revenue mismatches and rows dropped by the main join."""
    events = read_events(
        spark, data_dir, [*_VISIT_KEYS, "event_action", "transaction_revenue_currency"]
    )
    return compare_orders(events, read_feed(spark, data_dir))
