"""View-to-purchase metrics: conversion rate, time to purchase and channel attribution.

All hits of a visit share its start time, so a purchase at the same time as a view counts as after it.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_purchase, is_view
from shoptrail.functions.timestamps import epoch_seconds
from shoptrail.functions.values import all_not_null
from shoptrail.operators.joins import skew_safe_join
from shoptrail.operators.ranking import with_cumulative_counts, quantile
from shoptrail.operators.timelines import (
    preceding_days_window,
    with_day,
    same_day_window,
)
from shoptrail.sources.events import read_events

# Traffic mediums for paid advertising and social media.
PROMOTED_MEDIUMS = ("cpc", "cpm", "social")

_VISITOR_SKU_KEY = ("visitor_id", "item_sku")
_INPUT_COLUMNS = (*_VISITOR_SKU_KEY, "event_timestamp_utc", "event_action")


def conversion_by_product(events: DataFrame) -> DataFrame:
    """Compute each viewed SKU's conversion rate: the share of viewers who bought it at or after their first view."""
    viewers = (
        _filter_views_and_purchases(events)
        .groupBy(*_VISITOR_SKU_KEY)
        .agg(
            F.expr("min(view_at) AS first_view"),
            F.expr("max(purchase_at) AS last_purchase"),
        )
        .filter("first_view IS NOT NULL")
    )
    counts = viewers.groupBy("item_sku").agg(
        F.expr("count(*) AS viewers"),
        F.expr("count_if(last_purchase >= first_view) AS converters"),
    )
    return counts.selectExpr("*", "converters / viewers AS conversion_rate")


def promotion_lift(events: DataFrame) -> DataFrame:
    """Compute lift per viewed SKU: the conversion rate of `PROMOTED_MEDIUMS` viewers divided by that of other viewers.

    Medium matching ignores case and surrounding spaces. `lift` is null when the ratio is undefined.
    """
    is_promoted = F.col("traffic_medium").rlike(
        rf"(?i)\A *({'|'.join(PROMOTED_MEDIUMS)}) *\z"
    )
    viewers = (
        _filter_views_and_purchases(events)
        .groupBy(*_VISITOR_SKU_KEY)
        .agg(
            F.min(F.when(is_promoted, F.col("view_at"))).alias("first_promoted"),
            F.expr("min(view_at) AS first_view"),
            F.expr("max(purchase_at) AS last_purchase"),
        )
        .filter("first_view IS NOT NULL")
    )
    counts = viewers.groupBy("item_sku").agg(
        F.expr("count(first_promoted) AS promoted_viewers"),
        F.expr("count_if(last_purchase >= first_promoted) AS promoted_buyers"),
        F.expr("count_if(first_promoted IS NULL) AS other_viewers"),
        F.expr(
            "count_if(first_promoted IS NULL AND last_purchase >= first_view) AS other_buyers"
        ),
    )
    lift = "try_divide(try_divide(promoted_buyers, promoted_viewers), try_divide(other_buyers, other_viewers))"
    return counts.withColumn("lift", F.expr(lift))


def last_view_attribution(events: DataFrame) -> DataFrame:
    """Attribute each SKU's purchases and revenue to the channel of the visitor's latest view, with unlimited lookback.

    Timestamp ties are broken by greatest source, then greatest medium. Purchases are first matched
    to a view on the same day; unmatched purchases are aggregated and fall back to the latest view
    from earlier days.
    """
    event_totals = (
        _filter_views_and_purchases(events)
        .groupBy(
            *_VISITOR_SKU_KEY, "second", "view_at", "traffic_source", "traffic_medium"
        )
        .agg(
            F.expr("count(purchase_at) AS purchases"),
            F.expr(
                "sum(IF(purchase_at IS NULL, 0, coalesce(item_price, 0))) AS revenue"
            ),
        )
    )
    view = F.expr(
        "IF(view_at IS NULL, NULL, struct(view_at, struct(traffic_source, traffic_medium) AS channel))"
    )
    daily_totals = (
        with_day(event_totals)
        .withColumn(
            "view",
            F.max(view).over(same_day_window(_VISITOR_SKU_KEY).orderBy("second")),
        )
        .groupBy(*_VISITOR_SKU_KEY, "day", "view.channel")
        .agg(
            F.expr("max(view.view_at) AS view_at"),
            F.expr("sum(purchases) AS purchases"),
            F.expr("sum(revenue) AS revenue"),
        )
    )
    latest_prior_view = F.max(F.struct("view_at", "channel")).over(
        preceding_days_window(_VISITOR_SKU_KEY)
    )
    return (
        daily_totals.withColumn(
            "channel", F.coalesce("channel", latest_prior_view["channel"])
        )
        .filter("purchases > 0")
        .select("*", "channel.*")
        .groupBy(
            "item_sku",
            F.expr("channel IS NOT NULL AS attributed"),
            "traffic_source",
            "traffic_medium",
        )
        .agg(F.expr("sum(purchases) AS purchases"), F.expr("sum(revenue) AS revenue"))
    )


def purchase_delays(events: DataFrame) -> DataFrame:
    """Return the first view's medium and the view-to-purchase `delay` in seconds per converted visitor and SKU.

    Ties for the first view are broken by the smallest non-null medium.
    """
    first_views = (
        _filter_views_and_purchases(events.filter(is_view()))
        .groupBy(*_VISITOR_SKU_KEY)
        .agg(
            F.expr(
                "min(struct(view_at, traffic_medium IS NULL, traffic_medium)) AS view"
            )
        )
        .select(*_VISITOR_SKU_KEY, "view.view_at", "view.traffic_medium")
    )
    purchases = (
        _filter_views_and_purchases(events.filter(is_purchase()))
        .select(*_VISITOR_SKU_KEY, "purchase_at")
        .distinct()
    )
    return (
        skew_safe_join(purchases, first_views, _VISITOR_SKU_KEY)
        .filter("purchase_at >= view_at")
        .groupBy(*_VISITOR_SKU_KEY, "traffic_medium")
        .agg(F.expr("min(purchase_at - view_at) AS delay"))
    )


def delay_by_medium(events: DataFrame) -> DataFrame:
    """Count total and delayed conversions per medium, with the exact median and 90th percentile of nonzero delays."""
    grouped_delays = purchase_delays(events).groupBy("traffic_medium", "delay")
    counts = grouped_delays.agg(
        F.expr("count(*) AS conversions"), F.expr("count_if(delay > 0) AS count")
    )
    return (
        with_cumulative_counts(counts, ["traffic_medium"], "delay")
        .groupBy("traffic_medium")
        .agg(
            F.expr("sum(conversions) AS conversions"),
            F.expr("sum(count) AS delayed"),
            quantile("delay", Fraction(1, 2)).alias("median_seconds"),
            quantile("delay", Fraction(9, 10)).alias("p90_seconds"),
        )
    )


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the view-to-purchase conversion rate of each product."""
    return conversion_by_product(read_events(spark, data_dir, _INPUT_COLUMNS))


def ad_and_social_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each product's conversion lift from views through ads or social media."""
    return promotion_lift(
        read_events(spark, data_dir, [*_INPUT_COLUMNS, "traffic_medium"])
    )


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the channel through which the visitor last viewed the product."""
    columns = [*_INPUT_COLUMNS, "traffic_source", "traffic_medium", "item_price"]
    return last_view_attribution(read_events(spark, data_dir, columns))


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long visitors take from first view to purchase, by the medium of that view."""
    return delay_by_medium(
        read_events(spark, data_dir, [*_INPUT_COLUMNS, "traffic_medium"])
    )


def _filter_views_and_purchases(events: DataFrame) -> DataFrame:
    """Keep views and purchases with a non-null visitor, SKU and timestamp.

    Adds the event time in epoch seconds as `second`, and copies it to `view_at` or `purchase_at`.
    """
    valid_events = events.filter(is_view() | is_purchase()).filter(
        all_not_null(*_VISITOR_SKU_KEY, "event_timestamp_utc")
    )
    event_time = F.col("second")
    return valid_events.withColumn(
        "second", epoch_seconds(F.col("event_timestamp_utc"))
    ).withColumns(
        {
            "view_at": F.when(is_view(), event_time),
            "purchase_at": F.when(is_purchase(), event_time),
        }
    )
