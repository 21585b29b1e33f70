"""Customer lifecycle analytics: purchase journeys, cohort retention and RFM scores."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_purchase, session_has_purchase
from shoptrail.functions.timestamps import epoch_date, truncate_to_week
from shoptrail.functions.values import all_not_null
from shoptrail.operators.ranking import compute_exact_quantiles
from shoptrail.session import materialize
from shoptrail.sources.events import read_events
from shoptrail.sources.tables import HIT_ACTION_FIELDS, read_sessions

# Maps each score column to the SQL expression for its underlying metric.
_RFM_SCORE_INPUTS = {
    "recency_score": "bigint(unix_date(last_order_date))",
    "frequency_score": "orders",
    "revenue_score": "revenue",
}
_INPUT_COLUMNS = ("visitor_id", "visit_id", "event_timestamp_utc", "event_action")


def summarise_journeys(events: DataFrame) -> DataFrame:
    """Return each visitor's first interaction, final purchase, seconds between them, and total visit count."""
    visitors = (
        events.filter("visitor_id IS NOT NULL")
        .groupBy(F.expr("visitor_id AS user_id"))
        .agg(
            F.expr("min(event_timestamp_utc) AS first_interaction_at"),
            F.max(F.when(is_purchase(), F.col("event_timestamp_utc"))).alias(
                "final_purchase_at"
            ),
            F.expr("count(DISTINCT visit_id) AS visits"),
        )
    )
    return visitors.selectExpr(
        "*", "bigint(final_purchase_at - first_interaction_at) AS elapsed_seconds"
    )


def weekly_cohorts(sessions: DataFrame) -> DataFrame:
    """Compute active users, buyers and retention per cohort (week of first visit) and week offset."""
    active_weeks = (
        sessions.filter(all_not_null("fullVisitorId", "visitStartTime"))
        .groupBy(
            "fullVisitorId",
            truncate_to_week(epoch_date(F.col("visitStartTime"))).alias("week"),
        )
        .agg(F.max(session_has_purchase()).alias("purchased"))
    )
    return (
        active_weeks.selectExpr(
            "*", "min(week) OVER (PARTITION BY fullVisitorId) AS cohort_week"
        )
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) DIV 7) AS week_offset"),
        )
        .agg(
            F.expr("count(*) AS active_users"), F.expr("count_if(purchased) AS buyers")
        )
        .selectExpr(
            "*", "max(active_users) OVER (PARTITION BY cohort_week) AS cohort_size"
        )
        .selectExpr(
            "cohort_week",
            "week_offset",
            "cohort_size",
            "active_users",
            "buyers",
            "active_users / cohort_size AS retention",
        )
    )


def compute_rfm_scores(events: DataFrame, num_bins: int = 5) -> DataFrame:
    """Score each buyer's recency, frequency and revenue from 1 to `num_bins` by the fraction of buyers below them.

    A score increases exactly when a value exceeds one of the exact quantiles separating the bins, so
    values are compared against those few cut points instead of ranking every buyer.
    """
    buyers = materialize(
        events.filter(is_purchase())
        .filter(all_not_null("visitor_id", "visit_id", "event_timestamp_utc"))
        .groupBy(F.expr("visitor_id AS user_id"))
        .agg(
            F.expr("CAST(max(event_timestamp_utc) AS DATE) AS last_order_date"),
            F.expr("count(DISTINCT visit_id) AS orders"),
            F.expr("coalesce(sum(item_price), 0) AS revenue"),
        )
    )
    stack_args = ", ".join(
        f"'{score}', {metric}" for score, metric in _RFM_SCORE_INPUTS.items()
    )
    metrics = buyers.selectExpr(
        f"stack({len(_RFM_SCORE_INPUTS)}, {stack_args}) AS (score, value)"
    )
    probabilities = {f"cut_{i}": Fraction(i, num_bins) for i in range(1, num_bins)}
    cuts = {
        row.score: row[1:]
        for row in compute_exact_quantiles(
            metrics, ["score"], "value", probabilities
        ).collect()
    }
    return buyers.withColumns(
        {
            score: F.expr(
                " + ".join(
                    ["1", *(f"int({metric} > {cut})" for cut in cuts.get(score, ()))]
                )
            )
            for score, metric in _RFM_SCORE_INPUTS.items()
        }
    )


def customer_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each visitor's journey from first interaction to final purchase."""
    return summarise_journeys(read_events(spark, data_dir, _INPUT_COLUMNS))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many visitors in each weekly cohort return, and how many purchase, in later weeks."""
    return weekly_cohorts(
        read_sessions(
            spark, data_dir, ["fullVisitorId", "visitStartTime", *HIT_ACTION_FIELDS]
        )
    )


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and revenue, for targeting campaigns."""
    return compute_rfm_scores(
        read_events(
            spark, data_dir, [*_INPUT_COLUMNS, "item_price"], products_only=True
        )
    )
