"""Promotion, retargeting and reminder audiences, based on products viewed or carted but not purchased."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_purchase, is_purchase_hit, is_view
from shoptrail.functions.timestamps import SECONDS_PER_DAY, from_epoch_seconds
from shoptrail.functions.values import all_not_null
from shoptrail.operators.ranking import top_overall, top_per_group
from shoptrail.sources.events import read_events
from shoptrail.sources.tables import HIT_ACTION_FIELDS, read_sessions

INTEREST_INPUT_COLUMNS = (
    "visitor_id",
    "item_sku",
    "event_action",
    "event_timestamp_utc",
)
MIN_RETARGETING_VIEWS = 2


def product_interest(events: DataFrame) -> DataFrame:
    """Aggregate batch or streaming events into `views`, `last_view_at` and `purchased` per visitor and SKU."""
    return (
        events.filter(is_view() | is_purchase())
        .filter(all_not_null("visitor_id", "item_sku"))
        .groupBy(F.expr("visitor_id AS user_id"), "item_sku")
        .agg(
            F.count_if(is_view()).alias("views"),
            F.max(F.when(is_view(), F.col("event_timestamp_utc"))).alias(
                "last_view_at"
            ),
            F.max(is_purchase()).alias("purchased"),
        )
    )


def filter_never_purchased(interest: DataFrame, min_views: int = 1) -> DataFrame:
    """Keep the `product_interest` rows with at least `min_views` views and no purchase at any time."""
    return interest.filter(f"NOT purchased AND views >= {min_views:d}").drop(
        "purchased"
    )


def top_unpurchased_products(events: DataFrame, limit: int = 50) -> DataFrame:
    """Return the SKUs with the most views by visitors who never purchased them."""
    by_sku = filter_never_purchased(product_interest(events)).groupBy("item_sku")
    totals = by_sku.agg(F.expr("sum(views) AS views"), F.expr("count(*) AS viewers"))
    return top_overall(totals, [F.desc("views"), "item_sku"], limit).select(
        "item_sku", "rank", "views", "viewers"
    )


def offers_per_visitor(events: DataFrame, limit: int = 3) -> DataFrame:
    """Return each visitor's most viewed SKUs among those they never purchased."""
    offers = top_per_group(
        filter_never_purchased(product_interest(events)),
        ["user_id"],
        [F.desc("views"), "item_sku"],
        limit,
    )
    return offers.select("user_id", "rank", "item_sku", "views")


def find_unpaid_cart_entries(sessions: DataFrame, grace_days: int = 7) -> DataFrame:
    """Return the visitor, SKU and time of each cart entry with no paid checkout of that SKU within `grace_days`.

    Time is split into buckets the length of the grace period. A payment can only match entries in its
    own bucket or the previous one, so it is replicated to both and no task needs more than those two.
    """
    grace_seconds = grace_days * SECONDS_PER_DAY
    hit = F.col("hit")
    cart_activity = (
        sessions.filter(all_not_null("fullVisitorId", "visitStartTime"))
        .selectExpr(
            "fullVisitorId AS user_id",
            "visitStartTime AS second",
            "explode(hits) AS hit",
        )
        .withColumns(
            {
                "carted": is_purchase_hit(hit),
                "paid": hit["transaction"]["transactionId"].isNotNull(),
            }
        )
        .filter("carted OR paid")
        .withColumn("product", F.explode("hit.product"))
        .filter("product.productSKU IS NOT NULL")
        .groupBy("user_id", F.expr("product.productSKU AS item_sku"), "second")
        .agg(
            F.expr("any(carted) AS carted"),
            F.expr("any(paid) AS paid"),
            F.expr("max(IF(carted, product.productPrice, NULL)) AS item_price"),
        )
    )
    window = Window.partitionBy(
        "user_id", "item_sku", F.expr(f"floor(second / {grace_seconds}) - periods_back")
    )
    return (
        cart_activity.selectExpr(
            "*", "explode(IF(paid, array(0, 1), array(0))) AS periods_back"
        )
        .withColumn(
            "next_payment",
            F.expr("min(IF(paid, second, NULL))").over(
                window.orderBy(F.desc("second"))
            ),
        )
        .filter(
            f"carted AND periods_back = 0 AND (next_payment - second <= {grace_seconds}) IS NOT TRUE"
        )
        .select(
            "user_id",
            "item_sku",
            from_epoch_seconds(F.col("second")).alias("carted_at"),
            "item_price",
        )
    )


def viewed_not_purchased(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """List the products most viewed by visitors who never purchased them, as candidates for promotion."""
    return top_unpurchased_products(
        read_events(spark, data_dir, INTEREST_INPUT_COLUMNS), limit
    )


def retargeting_audience(
    spark: SparkSession, data_dir: str, min_views: int = MIN_RETARGETING_VIEWS
) -> DataFrame:
    """List visitors with the products that they viewed repeatedly and never purchased."""
    return filter_never_purchased(
        product_interest(read_events(spark, data_dir, INTEREST_INPUT_COLUMNS)),
        min_views,
    )


def personal_offers(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Pick each visitor's most viewed products that they have not purchased."""
    return offers_per_visitor(
        read_events(spark, data_dir, INTEREST_INPUT_COLUMNS), limit
    )


def abandoned_carts(
    spark: SparkSession, data_dir: str, grace_days: int = 7
) -> DataFrame:
    """List products put into the cart but not paid for in time, for reminder emails."""
    hit_fields = [
        "hits.transaction.transactionId",
        "hits.product.productSKU",
        "hits.product.productPrice",
    ]
    sessions = read_sessions(
        spark,
        data_dir,
        ["fullVisitorId", "visitStartTime", *HIT_ACTION_FIELDS, *hit_fields],
    )
    return find_unpaid_cart_entries(sessions, grace_days)
