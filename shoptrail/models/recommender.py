"""Product recommendations from a three-component mixture model.

A purchase is explained by global popularity, popularity within a department the visitor prefers, or
the visitor's own views. The model consists of product popularity, each visitor's department affinities
and interaction history, and the three mixture weights. It is stored as tables, and each visitor is
scored against a small candidate set, which avoids a cross join of visitors and products.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_purchase, is_view
from shoptrail.functions.values import all_not_null
from shoptrail.models import HOLDOUT_START
from shoptrail.operators.joins import skew_safe_join
from shoptrail.operators.ranking import with_running_totals, top_per_group
from shoptrail.session import (
    materialize,
    run_concurrently,
    create_local_df,
    compute_task_count,
)
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.events import read_events

logger = logging.getLogger(__name__)

EVALUATION_TABLE = "recommender_evaluation"
ACTIVITY_INPUT_COLUMNS = (
    "visitor_id",
    "item_sku",
    "item_category_l2",
    "event_action",
    "event_timestamp_utc",
)

# The weights are fitted by predicting purchases in the last days of training from the earlier activity.
TUNING_DAYS = 28

_USER_ITEM_KEYS = ["user_id", "item_sku"]
_SCORE_COMPONENTS = ("by_shop", "by_department", "by_views")
_DEFAULT_WEIGHTS = (
    0.4,
    0.5,
    0.1,
)  # Fallback when no returning visitor has made a purchase yet.
_WEIGHT_STEPS = 20  # The grid search uses increments of 1/20.
_RANK_BUCKET_SIZE = 64  # Maximum number of popularity ranks that one row explodes into.
_CANDIDATES_PER_TASK = 500_000


@dataclass(frozen=True)
class Recommender:
    """A trained recommendation model. Rows with a null `department` hold shop-wide (global) values."""

    shelves: DataFrame  # Popularity: department, item_sku, rank, share of the department and global share
    tastes: DataFrame  # Affinities: user_id, department, share of the visitor's products and purchase count
    history: DataFrame  # Interactions: user_id, item_sku, share of the visitor's views and purchased flag
    weights: DataFrame  # A single row with the weight of each score component

    def save(self, warehouse: Warehouse) -> Recommender:
        """Write the model to the `recommender_*` tables and return a model backed by them."""
        writes = (
            partial(warehouse.replace, f"recommender_{f.name}", getattr(self, f.name))
            for f in fields(self)
        )
        return Recommender(*run_concurrently(warehouse.spark, *writes))

    @classmethod
    def load(cls, warehouse: Warehouse) -> Recommender:
        """Load the model from the `recommender_*` tables."""
        return cls(
            *(warehouse.read(f"recommender_{field.name}") for field in fields(cls))
        )

    def recommend(self, limit: int = 10) -> DataFrame:
        """Return the top `limit` products for each visitor, excluding those already purchased.

        Within a department, unviewed products score in order of popularity. The only candidates needed
        are therefore the visitor's own history, the most popular products in each department they have
        interacted with, and the most popular products overall.

        Spark sizes tasks by their input, but each affinity row explodes into `limit` or more candidates, so
        the output size is estimated up front and rows are repartitioned before the explode. Candidates are
        partitioned by visitor and `depth`, the product's best rank bucket in any ranking. This co-locates nearly
        all of a typical visitor's candidates, so they can be pruned to `limit` early, while still distributing
        those of a hot key such as a shared terminal.
        """
        estimated_rows = (
            _estimate_candidate_rows(self.tastes, limit) + self.history.count()
        )
        num_tasks = compute_task_count(
            self.tastes.sparkSession, estimated_rows, _CANDIDATES_PER_TASK
        )
        popularity = materialize(
            self.shelves.selectExpr(
                "*",
                f"min(place) OVER (PARTITION BY item_sku) DIV {_RANK_BUCKET_SIZE} AS depth",
            )
        )
        popular_candidates = _generate_candidates(
            self.tastes, popularity, limit, num_tasks
        ).selectExpr(
            *_USER_ITEM_KEYS,
            "depth",
            "by_shop",
            "IF(department IS NULL, 0, taste * share) AS by_department",
            "0D AS by_views",
        )
        score_expr = " + ".join(
            f"{weight!r}D * {component}"
            for component, weight in self.weights.first().asDict().items()
        )
        candidates = (
            _with_component_scores(self.history, popularity, self.tastes, "depth")
            .unionByName(popular_candidates, allowMissingColumns=True)
            .selectExpr(
                *_USER_ITEM_KEYS, "depth", "purchased", f"{score_expr} AS score"
            )
            .repartition(num_tasks, "user_id", "depth")
            .groupBy(*_USER_ITEM_KEYS, "depth")
            .agg(F.expr("max(score) AS score"), F.expr("any(purchased) AS purchased"))
            .filter("purchased IS NOT TRUE")
        )
        top_candidates = top_per_group(
            candidates, ["user_id"], [F.desc("score"), "item_sku"], limit
        )
        return top_candidates.select("user_id", "rank", "item_sku", "score")


def aggregate_visitor_activity(events: DataFrame, holdout_start: str) -> DataFrame:
    """Aggregate views and purchases by visitor, SKU, department and `period` ('early', 'tuning' or 'holdout')."""
    cutoff = F.lit(holdout_start).cast("timestamp_ntz")
    event_time = F.col("event_timestamp_utc")
    period = F.when(event_time >= cutoff, "holdout").when(
        event_time >= cutoff - F.expr(f"INTERVAL {TUNING_DAYS} DAYS"), "tuning"
    )
    return (
        events.filter(is_view() | is_purchase())
        .filter(all_not_null("visitor_id", "item_sku", "event_timestamp_utc"))
        .groupBy(
            F.expr("visitor_id AS user_id"),
            "item_sku",
            F.expr("coalesce(item_category_l2, '') AS department"),
            period.otherwise("early").alias("period"),
        )
        .agg(
            F.count_if(is_view()).alias("views"),
            F.max(is_purchase()).alias("purchased"),
        )
    )


def train_recommender(activity: DataFrame) -> Recommender:
    """Fit the model on the output of `aggregate_visitor_activity`, excluding the holdout period."""

    def build_model_tables() -> tuple[DataFrame, DataFrame, DataFrame]:
        popularity, affinities, history = _build_profiles(
            activity.filter("period != 'holdout'")
        )
        return _with_popularity_rank(popularity), affinities, history

    profiles, weights = run_concurrently(
        activity.sparkSession,
        build_model_tables,
        lambda: _fit_mixture_weights(activity),
    )
    return Recommender(*profiles, weights)


def recommend_best_sellers(
    history: DataFrame, visitors: DataFrame, limit: int = 10
) -> DataFrame:
    """Return baseline recommendations: the SKUs with the most buyers that each of `visitors` has not purchased."""
    null_department = F.expr("string(NULL) AS department")
    sales = history.groupBy("item_sku").agg(
        null_department, F.expr("count_if(purchased) AS share")
    )
    visitor_history = skew_safe_join(history, visitors, ["user_id"], "semi")
    purchase_counts = materialize(
        visitor_history.groupBy("user_id").agg(
            null_department, F.expr("count_if(purchased) AS purchases")
        )
    )
    num_tasks = compute_task_count(
        history.sparkSession,
        _estimate_candidate_rows(purchase_counts, limit),
        _CANDIDATES_PER_TASK,
    )
    candidates = _generate_candidates(
        purchase_counts, materialize(_with_popularity_rank(sales)), limit, num_tasks
    )
    unpurchased = candidates.join(
        visitor_history.filter("purchased"), _USER_ITEM_KEYS, "anti"
    )
    return top_per_group(unpurchased, ["user_id"], ["place"], limit).select(
        "user_id", "rank", "item_sku"
    )


def count_recommendation_hits(recommendations: DataFrame, purchases: DataFrame) -> int:
    """Count the visitors who purchased at least one of their recommended SKUs."""
    return (
        recommendations.join(purchases, _USER_ITEM_KEYS, "semi")
        .select("user_id")
        .distinct()
        .count()
    )


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    holdout_start: str = HOLDOUT_START,
) -> DataFrame:
    """Train and save the model, and write ten recommendations per visitor to the `recommendations` table.

    Hit counts from `holdout_start` onward, for the model and the best-seller baseline, go to `recommender_evaluation`.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    activity = materialize(
        aggregate_visitor_activity(
            read_events(spark, data_dir, ACTIVITY_INPUT_COLUMNS), holdout_start
        )
    )
    model = train_recommender(activity).save(warehouse)
    holdout = activity.filter("period = 'holdout' AND purchased").select(
        *_USER_ITEM_KEYS
    )
    hit_counts = run_concurrently(
        spark,
        lambda: count_recommendation_hits(
            warehouse.replace("recommendations", model.recommend()), holdout
        ),
        lambda: count_recommendation_hits(
            recommend_best_sellers(model.history, holdout.select("user_id").distinct()),
            holdout,
        ),
    )
    logger.info(
        "Visitors who purchased a listed product: %d by the model, %d by the best sellers",
        *hit_counts,
    )
    warehouse.replace(
        EVALUATION_TABLE,
        create_local_df(
            spark, [hit_counts], "model_successes LONG, baseline_successes LONG"
        ),
    )
    return warehouse.read("recommendations")


def _build_profiles(activity: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the unranked popularity, department affinity and interaction history tables.

    Popularity counts distinct visitors, so no single visitor can inflate it.
    """
    interactions = activity.groupBy(*_USER_ITEM_KEYS).agg(
        F.expr("sum(views) AS views"), F.expr("any(purchased) AS purchased")
    )
    departments = (
        activity.groupBy("item_sku", "department")
        .count()
        .groupBy("item_sku")
        .agg(
            F.expr(
                "max(struct(department != '', count, department)).department AS department"
            )
        )
    )
    interactions = materialize(skew_safe_join(interactions, departments, ["item_sku"]))
    with_global_rows = interactions.withColumn(
        "department", F.expr("explode(array(department, NULL))")
    )

    products = materialize(
        with_global_rows.groupBy("department", "item_sku").agg(
            F.expr("sum(1 + int(purchased)) AS popularity")
        )
    )
    totals = products.groupBy("department").agg(F.expr("sum(popularity) AS total"))
    global_total = (
        products.filter("department IS NULL")
        .selectExpr("coalesce(sum(popularity), 1)")
        .first()[0]
    )
    popularity = skew_safe_join(
        products, totals, ["department"], nulls_match=True
    ).selectExpr(
        "department",
        "item_sku",
        "popularity / total AS share",
        f"popularity / {global_total} AS by_shop",
    )
    affinities = (
        with_global_rows.groupBy("user_id", "department")
        .agg(F.expr("count(*) AS products"), F.expr("count_if(purchased) AS purchases"))
        .selectExpr(
            "user_id",
            "department",
            "products / max(products) OVER (PARTITION BY user_id) AS taste",
            "purchases",
        )
    )
    view_totals = interactions.groupBy("user_id").agg(F.expr("sum(views) AS all_views"))
    history = skew_safe_join(interactions, view_totals, ["user_id"]).selectExpr(
        *_USER_ITEM_KEYS, "views / greatest(all_views, 1) AS view_share", "purchased"
    )
    return popularity, affinities, history


def _with_popularity_rank(popularity: DataFrame) -> DataFrame:
    with_sort_key = popularity.selectExpr("*", "-share AS order", "1 AS items")
    ranked = with_running_totals(
        with_sort_key, ["department"], ["order", "item_sku"], ["items"]
    )
    return ranked.selectExpr(*popularity.columns, "items_before AS place")


def _estimate_candidate_rows(purchase_counts: DataFrame, limit: int) -> int:
    """Return an upper bound on the number of rows that `_generate_candidates` produces."""
    return purchase_counts.selectExpr(
        f"coalesce(sum(purchases + {limit:d}), 0)"
    ).first()[0]


def _generate_candidates(
    purchase_counts: DataFrame, popularity: DataFrame, limit: int, num_tasks: int
) -> DataFrame:
    """Return enough top-ranked products per visitor and department to leave `limit` after excluding purchases.

    A shared terminal may have purchased most of a department, so ranks are distributed in buckets.
    Every visitor needs the first bucket, so a shuffle by rank would send all visitors to one task. The first
    buckets are therefore materialized separately, so Spark sees a small join input regardless of catalogue size.
    """
    max_rank_expr = f"purchases + {limit - 1:d}"

    def join_products_by_rank(
        rank_buckets: DataFrame, products: DataFrame
    ) -> DataFrame:
        ranks = rank_buckets.repartition(num_tasks, "user_id", "first").selectExpr(
            *purchase_counts.columns,
            f"explode(sequence(first, least(first + {_RANK_BUCKET_SIZE - 1}, {max_rank_expr}))) AS place",
        )
        return skew_safe_join(
            ranks, products, ["department", "place"], nulls_match=True
        )

    first_bucket_candidates = join_products_by_rank(
        purchase_counts.selectExpr("*", "0L AS first"),
        materialize(popularity.filter(f"place < {_RANK_BUCKET_SIZE}")),
    )
    remaining_buckets = purchase_counts.filter(
        f"{max_rank_expr} >= {_RANK_BUCKET_SIZE}"
    ).selectExpr(
        "*",
        f"explode(sequence({_RANK_BUCKET_SIZE}L, {max_rank_expr}, {_RANK_BUCKET_SIZE})) AS first",
    )
    return first_bucket_candidates.unionByName(
        join_products_by_rank(remaining_buckets, popularity)
    )


def _with_component_scores(
    history: DataFrame,
    popularity: DataFrame,
    affinities: DataFrame,
    *extra_columns: str,
) -> DataFrame:
    """Compute each visitor-SKU pair's probability under each of `_SCORE_COMPONENTS`, keeping `extra_columns`."""
    with_popularity = skew_safe_join(
        history, popularity.filter("department IS NOT NULL"), ["item_sku"]
    )
    return skew_safe_join(
        with_popularity, affinities, ["user_id", "department"], "left"
    ).selectExpr(
        *_USER_ITEM_KEYS,
        *extra_columns,
        "purchased",
        "by_shop",
        "coalesce(taste * share, 0) AS by_department",
        "coalesce(view_share, 0) AS by_views",
    )


def _fit_mixture_weights(activity: DataFrame) -> DataFrame:
    """Grid search for the weights that maximize the likelihood of returning visitors' new tuning-period purchases."""
    popularity, affinities, history = _build_profiles(
        activity.filter("period = 'early'")
    )
    purchases = (
        activity.filter("period = 'tuning' AND purchased")
        .select(*_USER_ITEM_KEYS)
        .distinct()
    )
    returning_purchases = skew_safe_join(
        purchases,
        affinities.filter("department IS NULL").select("user_id"),
        ["user_id"],
        "semi",
    )
    steps = range(1, _WEIGHT_STEPS)
    grid = [
        (a, b, _WEIGHT_STEPS - a - b)
        for a in steps
        for b in steps
        if a + b < _WEIGHT_STEPS
    ]
    likelihoods = (
        _with_component_scores(
            returning_purchases.join(history, _USER_ITEM_KEYS, "left"),
            popularity,
            affinities,
        )
        .filter("purchased IS NOT TRUE")
        .selectExpr(
            *_SCORE_COMPONENTS,
            f"inline(array({', '.join(f'struct{point}' for point in grid)})) AS (a, b, c)",
        )
        .groupBy("a", "b", "c")
        .agg(
            F.expr(
                "round(avg(ln(a * by_shop + b * by_department + c * by_views)), 9) AS likelihood"
            )
        )
    )
    best = likelihoods.orderBy(F.desc("likelihood"), "a", "b").first()
    weights = (
        _DEFAULT_WEIGHTS
        if best is None
        else [step / _WEIGHT_STEPS for step in best[:3]]
    )
    return create_local_df(
        activity.sparkSession,
        [weights],
        ", ".join(f"{component} DOUBLE" for component in _SCORE_COMPONENTS),
    )
