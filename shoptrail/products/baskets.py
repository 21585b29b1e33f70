"""Market basket analysis: co-purchases, substitutes and checkout revenue per product."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_purchase, is_view
from shoptrail.functions.values import all_not_null
from shoptrail.operators.cooccurrence import find_top_cooccurrences
from shoptrail.operators.itemsets import (
    generate_association_rules,
    mine_frequent_itemsets,
)
from shoptrail.operators.joins import skew_safe_join
from shoptrail.session import materialize
from shoptrail.sources.tables import read_feed


def find_co_purchased_products(
    feed: DataFrame, limit: int = 5, min_orders: int = 2
) -> DataFrame:
    """Return the most frequently co-purchased SKUs for each SKU, with the lift of each pair."""
    baskets, basket_count = _build_baskets(feed)
    pairs = find_top_cooccurrences(
        baskets.selectExpr("*", "true AS seeks", "true AS offered"), limit, min_orders
    )
    item_counts = baskets.groupBy("item").count()
    pairs = skew_safe_join(pairs, item_counts.toDF("item", "item_baskets"), ["item"])
    return skew_safe_join(
        pairs, item_counts.toDF("partner", "partner_baskets"), ["partner"]
    ).selectExpr(
        "item AS item_sku",
        "rank",
        "partner AS other_sku",
        "together AS orders_together",
        f"together * {basket_count}D / (double(item_baskets) * partner_baskets) AS lift",
    )


def find_substitutes(feed: DataFrame, limit: int = 3) -> DataFrame:
    """For each SKU, return the top SKUs purchased in visits that viewed it without purchasing it."""
    visit_items = materialize(
        _select_visit_items(feed.filter(is_view() | is_purchase()))
        .groupBy("group_id", "item")
        .agg(F.max(is_purchase()).alias("offered"))
    )
    pairs = find_top_cooccurrences(
        visit_items.selectExpr("*", "NOT offered AS seeks"), limit
    )
    return pairs.toDF("viewed_sku", "rank", "bought_sku", "visits")


def mine_basket_rules(
    feed: DataFrame,
    max_size: int = 4,
    support_divisor: int = 10_000,
    min_baskets: int = 3,
    min_confidence: float = 0.1,
) -> DataFrame:
    """Mine association rules from frequent itemsets of up to `max_size` SKUs.

    An itemset must have a support of at least 1 / `support_divisor` and appear in at least `min_baskets` baskets.
    """
    baskets, basket_count = _build_baskets(feed)
    itemsets = mine_frequent_itemsets(
        baskets, max(min_baskets, math.ceil(basket_count / support_divisor)), max_size
    )
    rules = generate_association_rules(itemsets, basket_count).filter(
        F.col("confidence") >= min_confidence
    )
    return rules.withColumn(
        "antecedent", F.array_join("antecedent", ",")
    ).withColumnRenamed("support", "baskets")


def allocate_paid_revenue_by_sku(feed: DataFrame) -> DataFrame:
    """Allocate paid checkout revenue to SKUs weighted by price times quantity, or evenly if no weight is positive.

    The feed repeats a checkout's total revenue on every row, so it is counted once rather than summed.
    """
    checkout_lines = materialize(
        feed.filter(
            F.col("transaction_id").isNotNull() & ~is_purchase().eqNullSafe(True)
        )
        .groupBy("transaction_id", "item_sku")
        .agg(
            F.expr("greatest(max(double(item_price) * item_quantity), 0) AS weight"),
            F.expr("max(transaction_revenue_currency) AS revenue"),
        )
    )
    checkouts = checkout_lines.groupBy("transaction_id").agg(
        F.expr("coalesce(max(revenue), 0) AS checkout_revenue"),
        F.expr("sum(weight) AS total_weight"),
        F.expr("count(*) AS skus"),
    )
    share_expr = "IF(total_weight > 0, weight / total_weight, 1 / skus)"
    return (
        skew_safe_join(checkout_lines, checkouts, ["transaction_id"])
        .groupBy("item_sku")
        .agg(
            F.expr("count(*) AS checkouts"),
            F.expr(f"sum(checkout_revenue * {share_expr}) AS paid_revenue"),
        )
    )


def bought_together(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Find the products most often ordered with each product, as a basis for recommendations."""
    return find_co_purchased_products(read_feed(spark, data_dir), limit)


def viewed_then_bought_instead(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Find the substitutes visitors purchased for each product they viewed but did not buy."""
    return find_substitutes(read_feed(spark, data_dir), limit)


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from frequent itemsets for add-to-cart recommendations."""
    return mine_basket_rules(read_feed(spark, data_dir))


def checkout_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each paid checkout's revenue once and report it by SKU."""
    return allocate_paid_revenue_by_sku(read_feed(spark, data_dir))


def _select_visit_items(feed: DataFrame) -> DataFrame:
    """Select the visit key as `group_id`, the SKU as `item` and the action, dropping rows with null keys."""
    valid_df = feed.filter(all_not_null("visit_id", "visitor_id", "item_sku"))
    return valid_df.selectExpr(
        "concat(visit_id, ':', visitor_id) AS group_id",
        "item_sku AS item",
        "event_action",
    )


def _build_baskets(feed: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct SKUs purchased in each visit and the total basket count."""
    baskets = materialize(
        _select_visit_items(feed.filter(is_purchase()))
        .select("group_id", "item")
        .distinct()
    )
    return baskets, baskets.select("group_id").distinct().count()
