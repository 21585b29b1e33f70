"""Ingestion checks for both warehouses: late-arriving rows and visitor IDs with stripped leading zeros."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_purchase
from shoptrail.functions.timestamps import epoch_date, try_parse_zoned
from shoptrail.sources.tables import read_feed, read_sessions

VISITOR_ID_DIGITS = 19


def compute_delivery_delays(sessions: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute each table's row counts and cumulative share by days from visit to delivery.

    Rows without a parseable timestamp are excluded.
    """
    session_delays = sessions.select(
        F.lit("web_sessions").alias("table_name"),
        F.datediff("shard_date", epoch_date(F.col("visitStartTime"))).alias(
            "delay_days"
        ),
    )
    visit_date = try_parse_zoned(F.col("event_timestamp_utc")).cast("date")
    feed_delays = feed.select(
        F.lit("transactions"), F.datediff(F.col("loaded_at").cast("date"), visit_date)
    )
    counts = (
        session_delays.union(feed_delays)
        .groupBy("table_name", "delay_days")
        .agg(F.expr("count(delay_days) AS row_count"))
    )
    running_total_expr = (
        "sum(row_count) OVER (PARTITION BY table_name ORDER BY delay_days)"
    )
    return counts.filter("row_count > 0").selectExpr(
        "*",
        f"{running_total_expr} / sum(row_count) OVER (PARTITION BY table_name) AS share_delivered",
    )


def find_ids_missing_leading_zeros(sessions: DataFrame, feed: DataFrame) -> DataFrame:
    """Find feed visitor IDs that match a session's visitor ID once zero-padded, with row counts and revenue.

    Join keys are compared as exact strings, so their orders match no events until the IDs are
    repaired. IDs that also appear unpadded in the sessions are valid and are excluded.
    """
    candidate_ids = (
        feed.filter(
            F.col("visitor_id").rlike(rf"\A[0-9]{{1,{VISITOR_ID_DIGITS - 1}}}\z")
        )
        .groupBy(
            F.lpad("visitor_id", VISITOR_ID_DIGITS, "0").alias("user_id"),
            F.expr("visitor_id AS delivered_as"),
        )
        .agg(
            F.expr("count(*) AS row_count"),
            F.coalesce(
                F.sum(F.when(is_purchase(), F.col("transaction_revenue_currency"))),
                F.lit(0),
            ).alias("revenue"),
        )
    )
    known_padded_ids = (
        sessions.filter("fullVisitorId LIKE '0%'")
        .selectExpr("fullVisitorId AS user_id")
        .distinct()
    )
    known_short_ids = sessions.filter(
        F.length("fullVisitorId") < VISITOR_ID_DIGITS
    ).selectExpr("fullVisitorId AS delivered_as")
    return candidate_ids.join(known_short_ids.distinct(), "delivered_as", "anti").join(
        known_padded_ids, "user_id", "semi"
    )


def late_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of arrival delays in days, to size the backfill lookback window."""
    return compute_delivery_delays(
        read_sessions(spark, data_dir), read_feed(spark, data_dir)
    )


def visitor_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map feed visitor IDs with stripped leading zeros back to their original IDs."""
    return find_ids_missing_leading_zeros(
        read_sessions(spark, data_dir), read_feed(spark, data_dir)
    )
