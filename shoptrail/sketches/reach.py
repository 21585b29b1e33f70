"""Approximate distinct visitor counts per medium and audience overlap between mediums."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.timestamps import epoch_date
from shoptrail.functions.values import all_not_null
from shoptrail.operators.ranking import with_running_totals
from shoptrail.session import materialize
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sketches.merging import with_partition_salt
from shoptrail.sources.tables import read_sessions

REACH_TABLE = "daily_reach_sketches"

# k = 2^14 gives a standard error of 0.8%, with a maximum sketch size of 16 KB (HyperLogLog) or 256 KB (theta).
_LG_CONFIG_K = 14

# Hash visitor IDs because the sketches ignore empty strings.
_VISITOR_HASH_EXPR = "xxhash64(fullVisitorId)"


def daily_reach_sketches(sessions: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of visitors per day and medium."""
    return (
        with_partition_salt(
            sessions.filter(all_not_null("fullVisitorId", "visitStartTime"))
        )
        .withColumns(
            {
                "day": epoch_date(F.col("visitStartTime")),
                "traffic_medium": F.col("trafficSource.medium"),
            }
        )
        .groupBy("day", "traffic_medium", "lane")
        .agg(F.expr(f"hll_sketch_agg({_VISITOR_HASH_EXPR}, {_LG_CONFIG_K}) AS sketch"))
        .groupBy("day", "traffic_medium")
        .agg(F.expr("hll_union_agg(sketch) AS sketch"))
    )


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly distinct visitors per medium from `daily_reach_sketches` output.

    An unmerged sketch's estimate depends on insertion order. Unioning the sketch
    with itself makes the estimate depend only on the set of visitors.
    """
    periods_expr = "stack(3, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month')) AS (period, period_start)"
    return (
        sketches.selectExpr(periods_expr, "traffic_medium", "sketch")
        .groupBy("period", "period_start", "traffic_medium")
        .agg(
            F.expr(
                "hll_sketch_estimate(hll_union(hll_union_agg(sketch), hll_union_agg(sketch))) AS visitors"
            )
        )
    )


def audience_overlaps(sessions: DataFrame) -> DataFrame:
    """Estimate visitor union and intersection counts for each pair of mediums, using one theta sketch per medium.

    Visitor rows are never joined or shuffled. Only the sketches are joined, once per output row.
    """
    sketches = materialize(
        with_partition_salt(
            sessions.filter(all_not_null("fullVisitorId", "trafficSource.medium"))
        )
        .groupBy("trafficSource.medium", "lane")
        .agg(
            F.expr(f"theta_sketch_agg({_VISITOR_HASH_EXPR}, {_LG_CONFIG_K}) AS sketch")
        )
        .groupBy("medium")
        .agg(F.expr(f"theta_union_agg(sketch, {_LG_CONFIG_K}) AS sketch"))
    )
    indexed_sketches = with_running_totals(
        sketches.withColumn("mediums", F.lit(1)), [], ["medium"], ["mediums"]
    )
    left_sketches = indexed_sketches.selectExpr(
        "mediums_before AS place", "medium AS medium_a", "sketch AS sketch_a"
    )
    right_sketches = indexed_sketches.filter("mediums_before > 0").selectExpr(
        "explode(sequence(0L, mediums_before - 1)) AS place",
        "medium AS medium_b",
        "sketch AS sketch_b",
    )
    estimates = left_sketches.join(right_sketches, "place").selectExpr(
        "medium_a",
        "medium_b",
        f"theta_sketch_estimate(theta_union(sketch_a, sketch_b, {_LG_CONFIG_K})) AS either_visitors",
        "theta_sketch_estimate(theta_intersection(sketch_a, sketch_b)) AS both_visitors",
    )
    return estimates.withColumn(
        "both_visitors", F.least("both_visitors", "either_visitors")
    )


def approx_channel_reach(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store a sketch of visitors per day and medium, and estimate daily, weekly and monthly reach from them."""
    sessions = read_sessions(
        spark, data_dir, ["fullVisitorId", "visitStartTime", "trafficSource.medium"]
    )
    return estimate_reach_by_period(
        (warehouse or Warehouse.scratch(spark)).replace(
            REACH_TABLE, daily_reach_sketches(sessions)
        )
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many visitors each pair of mediums has in common."""
    return audience_overlaps(
        read_sessions(spark, data_dir, ["fullVisitorId", "trafficSource.medium"])
    )
