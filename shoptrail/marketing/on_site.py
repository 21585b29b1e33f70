"""In-session performance of site searches, banners and product listings."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_event_hit, is_purchase_hit, is_view_hit
from shoptrail.operators.joins import skew_safe_join
from shoptrail.session import materialize
from shoptrail.sources.tables import HIT_ACTION_FIELDS, read_sessions

# Tracked event actions for searching for products or clicking a promotion.
PROMPT_ACTIONS = ("Site Search", "Banner Click")


def segment_sessions(
    sessions: DataFrame, is_segment_start: Callable[[Column], Column]
) -> DataFrame:
    """Split sessions into one row per segment, starting at each hit that matches `is_segment_start`.

    Each row has the matching hit as `opener`, plus the `views` and `purchases` before the session's next
    match. Splitting happens within each session row, so there is no shuffle and each hit is copied once.
    """

    def build_segment(start: Column, next_start: Column) -> Column:
        length = F.coalesce(next_start, F.size("hits")) - start - 1
        return F.struct(
            F.get("hits", start).alias("opener"),
            F.slice("hits", start + 2, length).alias("owned"),
        )

    starts = F.array_compact(
        F.transform("hits", lambda hit, index: F.when(is_segment_start(hit), index))
    )
    views = F.filter("owned", is_view_hit)
    purchases = F.filter("owned", is_purchase_hit)
    return (
        sessions.select("hits", starts.alias("starts"))
        .select(
            F.inline(
                F.zip_with(
                    "starts", F.slice("starts", 2, F.size("starts")), build_segment
                )
            )
        )
        .select("opener", views.alias("views"), purchases.alias("purchases"))
    )


def prompt_outcomes(
    sessions: DataFrame, prompt_actions: Sequence[str] = PROMPT_ACTIONS
) -> DataFrame:
    """Aggregate total uses, uses followed by a view or a purchase, and revenue per search term and banner.

    Labels are normalized by lowercasing ASCII letters and by trimming and collapsing whitespace.
    """
    segments = segment_sessions(
        sessions,
        lambda hit: is_event_hit(hit)
        & hit["eventInfo"]["eventAction"].isin(*prompt_actions),
    )
    lowercase_label = F.translate(
        "opener.eventInfo.eventLabel", string.ascii_uppercase, string.ascii_lowercase
    )
    label = F.trim(F.regexp_replace(lowercase_label, r"\s+", " "))
    prices = F.array_compact(_flatten_products("purchases")["productPrice"])
    return segments.groupBy(
        F.col("opener.eventInfo.eventAction").alias("event_action"),
        label.alias("label"),
    ).agg(
        F.expr("count(*) AS prompts"),
        F.expr("count_if(size(views) > 0) AS with_view"),
        F.expr("count_if(size(purchases) > 0) AS with_purchase"),
        F.sum(
            F.aggregate(prices, F.expr("0L"), lambda total, price: total + price)
        ).alias("revenue"),
    )


def listing_outcomes(sessions: DataFrame) -> DataFrame:
    """Count listing impressions per SKU, and those followed by a view or purchase before the next listing.

    `expected_viewed` corrects for position bias: it is the view count expected of an average product in
    the same positions. A `view_index` above 1 means the product outperforms its placement.
    """

    def is_listing(hit: Column) -> Column:
        return (
            (hit["type"] == "PAGE")
            & (F.size(hit["product"]) > 0)
            & hit["transaction"]["transactionId"].isNull()
        )

    sku_cols = {
        name: F.array_distinct(_flatten_products(name)["productSKU"])
        for name in ("views", "purchases")
    }
    sku_position_counts = materialize(
        segment_sessions(sessions, is_listing)
        .withColumns(sku_cols)
        .selectExpr(
            *sku_cols, "posexplode(opener.product.productSKU) AS (position, item_sku)"
        )
        .filter("item_sku IS NOT NULL")
        .groupBy("item_sku", "position")
        .agg(
            F.expr("count(*) AS impressions"),
            F.expr("count_if(array_contains(views, item_sku)) AS viewed"),
            F.expr("count_if(array_contains(purchases, item_sku)) AS purchased"),
        )
    )
    position_view_rates = sku_position_counts.groupBy("position").agg(
        F.expr("sum(viewed) / sum(impressions) AS viewed_share")
    )
    totals = (
        F.sum(name).alias(name) for name in ("impressions", "viewed", "purchased")
    )
    return (
        skew_safe_join(sku_position_counts, position_view_rates, ["position"])
        .groupBy("item_sku")
        .agg(*totals, F.expr("sum(impressions * viewed_share) AS expected_viewed"))
        .withColumn("view_index", F.try_divide("viewed", "expected_viewed"))
    )


def search_and_banner_performance(
    spark: SparkSession, data_dir: str, prompt_actions: Sequence[str] = PROMPT_ACTIONS
) -> DataFrame:
    """Attribute views, purchases and revenue to the session's most recent search term or banner."""
    fields = [
        *HIT_ACTION_FIELDS,
        "hits.eventInfo.eventLabel",
        "hits.product.productPrice",
    ]
    return prompt_outcomes(read_sessions(spark, data_dir, fields), prompt_actions)


def listing_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each listed product is then viewed and purchased, adjusting for position bias."""
    fields = [
        *HIT_ACTION_FIELDS,
        "hits.transaction.transactionId",
        "hits.product.productSKU",
    ]
    return listing_outcomes(read_sessions(spark, data_dir, fields))


def _flatten_products(hits_col: str) -> Column:
    return F.flatten(F.array_compact(F.col(hits_col)["product"]))
