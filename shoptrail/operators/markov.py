"""Removal effects for the states of an absorbing Markov chain."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shoptrail.operators.joins import skew_safe_join
from shoptrail.session import MaterializedFrame

# Convergence tolerance for the unabsorbed probability mass, summed over all starting states.
_EPSILON = 1e-9


def compute_removal_effects(transitions: DataFrame) -> DataFrame:
    """Return each `state` with its removal `effect`: the share of conversions lost if paths entering it never convert.

    `transitions` holds counts from complete paths: `state`, `next_state` (null at the end of a path),
    `moves` (the transition count) and `wins` (how many of those ended in a conversion). Materialize it first.

    Let N be the fundamental matrix of expected visits between states, and w the one-step conversion
    probabilities. A path reaches state c with probability visits(c) / N[c, c] and then converts with
    probability (N w)[c], so N is computed once for all states. The expected visits from the start equal
    the observed visits, because the chain is estimated from complete paths. N is stored as one row per
    pair of connected states, regardless of the number of paths.
    """
    states = transitions.groupBy("state").agg(
        F.expr("sum(moves) AS visits"), F.expr("sum(wins) AS wins")
    )
    total_conversions = transitions.selectExpr("sum(wins)").first()[0]
    if not total_conversions:
        return states.selectExpr("state", "0D AS effect")
    transient_counts = skew_safe_join(
        transitions.filter("next_state IS NOT NULL"), states.drop("wins"), ["state"]
    )
    power_sum = _sum_transition_powers(
        transient_counts.selectExpr("state", "next_state", "moves / visits AS value")
    )
    fundamental_matrix = power_sum.union(states.selectExpr("state", "state", "1D"))
    conversion_probs = states.selectExpr(
        "state AS next_state", "wins / visits AS win_chance", "visits"
    )
    reach_expr = (
        "max(IF(state = next_state, visits, 0)) / sum(IF(state = next_state, value, 0))"
    )
    return (
        skew_safe_join(fundamental_matrix, conversion_probs, ["next_state"])
        .groupBy("state")
        .agg(
            F.expr(
                f"least({reach_expr} * sum(value * win_chance) / {total_conversions:d}, 1) AS effect"
            )
        )
    )


def _sum_transition_powers(transition_matrix: DataFrame) -> DataFrame:
    """Compute Q + Q^2 + ... as a sparse matrix.

    Each iteration doubles the number of terms summed in `value`; `last` holds the highest-order term.
    """
    series = MaterializedFrame(transition_matrix.selectExpr("*", "value AS last"))
    unabsorbed_mass = 1.0
    while unabsorbed_mass > _EPSILON:
        highest_power = series.rows.filter("last > 0").selectExpr(
            "state", "next_state AS via", "last AS chance"
        )
        product_terms = skew_safe_join(
            highest_power, series.rows.withColumnRenamed("state", "via"), ["via"]
        )
        next_series = (
            series.rows.withColumn("last", F.lit(0.0))
            .union(
                product_terms.selectExpr(
                    "state", "next_state", "chance * value", "chance * last"
                )
            )
            .groupBy("state", "next_state")
            .agg(F.expr("sum(value) AS value"), F.expr("sum(last) AS last"))
        )
        observation = Observation()
        series = series.followed_by(
            next_series.observe(observation, F.expr("sum(last) AS walking"))
        )
        unabsorbed_mass = observation.get.get("walking") or 0
    return series.rows.drop("last")
