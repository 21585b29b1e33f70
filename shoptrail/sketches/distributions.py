"""Approximate order value percentiles and heavy-hitter detection."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_purchase
from shoptrail.functions.names import quoted
from shoptrail.functions.values import all_not_null
from shoptrail.sketches.merging import with_partition_salt
from shoptrail.sources.tables import read_feed

PERCENTILES = (25, 50, 75, 90, 99)


def estimate_order_value_percentiles(
    feed_df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate order value percentiles per country. Each is an actual order value with at most 0.1% rank error."""
    orders_df = (
        feed_df.filter(is_purchase())
        .filter(all_not_null("visit_id", "visitor_id", "transaction_revenue_currency"))
        .groupBy("user_country", "visit_id", "visitor_id")
        .agg(F.expr("sum(transaction_revenue_currency) AS value"))
    )
    quantiles = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], 1000
    )
    stats_df = orders_df.groupBy("user_country").agg(
        F.expr("count(*) AS orders"), quantiles.alias("order_value")
    )
    return (
        stats_df.withColumn("percentile", F.lit(list(percentiles)))
        .selectExpr(
            "user_country", "orders", "inline(arrays_zip(percentile, order_value))"
        )
        .select("user_country", "percentile", "orders", "order_value")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find each column's values with a relative frequency of at least `min_support`, and none below half that.

    A single scan builds a frequent-items sketch per column without shuffling input rows. Sketches are sized
    to keep the frequency error under a tenth of `min_support`, and the cutoff is midway between the two bounds.
    """
    top_k = math.ceil(2 / min_support)
    max_tracked = math.ceil(40 / min_support)
    sketch_exprs = (
        F.struct(
            F.lit(name),
            F.expr(f"approx_top_k_accumulate(string({quoted(name)}), {max_tracked})"),
        )
        for name in columns
    )
    return (
        with_partition_salt(df.select(*map(quoted, columns)))
        .groupBy("lane")
        .agg(F.expr("count(*) AS row_count"), F.array(*sketch_exprs).alias("sketches"))
        .selectExpr("row_count", "inline(sketches) AS (key_column, sketch)")
        .groupBy("key_column")
        .agg(
            F.expr("sum(row_count) AS total"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        )
        .selectExpr(
            "total", "key_column", f"approx_top_k_estimate(sketch, {top_k}) AS top"
        )
        .selectExpr("total", "key_column", "inline(top) AS (key_value, approx_rows)")
        .filter(
            f"key_value IS NOT NULL AND approx_rows >= total * {0.75 * min_support!r}D"
        )
        .drop("total")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of order values in each country."""
    return estimate_order_value_percentiles(read_feed(spark, data_dir))


def approx_hot_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot visitor, visit and SKU keys in the event feed that could skew joins and rate metrics."""
    return find_heavy_hitters(
        read_feed(spark, data_dir), ["visitor_id", "visit_id", "item_sku"]
    )
