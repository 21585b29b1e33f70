"""Clickstream analysis of transitions between product views within a session."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_view_hit
from shoptrail.functions.text import category_level
from shoptrail.operators.pagerank import pagerank
from shoptrail.session import materialize
from shoptrail.sources.tables import HIT_ACTION_FIELDS, read_sessions

VIEWED_SKU_FIELDS = (*HIT_ACTION_FIELDS, "hits.product.productSKU")


def viewed(field: str) -> Column:
    """Return an array of `field` from the first product of each view hit, in hit order and without nulls."""
    return F.array_compact(
        F.transform(
            "hits",
            lambda hit: F.when(is_view_hit(hit), F.get(hit["product"], 0)[field]),
        )
    )


def extract_transitions(sequences: DataFrame, offset: int = 1) -> DataFrame:
    """Explode `trail` arrays into (`source`, `target`) pairs `offset` apart. `target` is null past the end."""
    targets_expr = f"slice(trail, {offset + 1:d}, size(trail))"
    return sequences.selectExpr(
        f"inline(arrays_zip(trail, {targets_expr})) AS (source, target)"
    )


def count_category_transitions(sessions: DataFrame) -> DataFrame:
    """Compute transition counts and probabilities between consecutively viewed second-level categories."""
    categories = F.transform(
        viewed("v2ProductCategory"), lambda path: category_level(path, 2)
    )
    sequences = sessions.select(
        F.filter(categories, lambda category: category != "").alias("trail")
    )
    transition_counts = (
        extract_transitions(sequences)
        .filter("target IS NOT NULL")
        .groupBy("source", "target")
        .count()
    )
    return transition_counts.selectExpr(
        "source AS from_category",
        "target AS to_category",
        "count AS moves",
        "count / sum(count) OVER (PARTITION BY source) AS share",
    )


def compute_browse_pagerank(sessions: DataFrame) -> DataFrame:
    """Compute the PageRank of each viewed SKU, using transitions between different SKUs as weighted edges."""
    edges = (
        extract_transitions(sessions.select(viewed("productSKU").alias("trail")))
        .selectExpr(
            "source",
            "explode(IF(source != target, array(source, target), array(source))) AS target",
        )
        .groupBy("source", "target")
        .agg(F.expr("count_if(source != target) AS weight"))
    )
    return pagerank(materialize(edges)).withColumnRenamed("node", "item_sku")


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how visitors move between second-level categories while browsing."""
    return count_category_transitions(
        read_sessions(
            spark, data_dir, [*HIT_ACTION_FIELDS, "hits.product.v2ProductCategory"]
        )
    )


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over view transitions, to choose which to feature in listings."""
    return compute_browse_pagerank(read_sessions(spark, data_dir, VIEWED_SKU_FIELDS))
