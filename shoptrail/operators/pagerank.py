"""Weighted PageRank with a guaranteed error bound."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import skew_safe_join
from shoptrail.session import MaterializedFrame, materialize

# Number of iterations between materializations of the scores.
_STEPS_PER_PASS = 4


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return the PageRank `score` of each `node`, with a relative error of at most `tolerance`.

    `edges` has one row per `source` and `target` with a `weight`. Every node must have a self-loop,
    with weight 0 unless it is a real edge. The random walk follows an edge with probability `damping`
    and otherwise teleports to a random node. It always teleports from a dangling node.

    Up to a constant factor, the scores solve x = 1 + damping * P'x. If an iteration changes no score by
    more than e, the relative error is at most e, and normalising the sum to 1 at most doubles it.
    Each pass first rescales the scores so that the mass lost to teleportation equals the mass added
    per iteration, which removes the slowest-decaying error component.
    """
    out_weights = edges.groupBy("source").agg(F.expr("sum(weight) AS outgoing"))
    transitions = materialize(
        skew_safe_join(edges, out_weights, ["source"]).selectExpr(
            "source AS node",
            "target",
            f"coalesce({damping!r}D * try_divide(weight, outgoing), 0) AS chance",
            f"IF(source = target, IF(outgoing > 0, 1 - {damping!r}D, 1), 0) AS jump_chance",
        )
    )
    scores = transitions.filter("node = target").selectExpr(
        "node", "1D AS score", "jump_chance"
    )
    mean_teleport_mass = scores.selectExpr("avg(jump_chance)").first()[0]
    if mean_teleport_mass is None:
        return scores.drop("jump_chance")
    checkpoint = None
    while True:
        scores = scores.selectExpr("node", f"score / {mean_teleport_mass!r}D AS score")
        for _ in range(_STEPS_PER_PASS):
            scores = _propagate_scores(transitions, scores)
        checkpoint = (
            checkpoint.followed_by(scores) if checkpoint else MaterializedFrame(scores)
        )
        scores = checkpoint.rows
        max_delta, total_score, mean_teleport_mass = scores.selectExpr(
            "max(abs(score - previous))", "sum(score)", "avg(score * jump_chance)"
        ).first()
        if max_delta <= tolerance / (2 + tolerance):
            return scores.selectExpr("node", f"score / {total_score!r}D AS score")


def _propagate_scores(transitions: DataFrame, scores: DataFrame) -> DataFrame:
    """Run one PageRank iteration. Self-loops carry forward each node's previous score and teleport probability.

    Scores have one row per node, so they partition evenly. A shuffle hash join avoids sorting the
    transitions, whose shuffle is reused by every iteration in a pass.
    """
    return (
        skew_safe_join(
            transitions, scores.select("node", "score").hint("shuffle_hash"), ["node"]
        )
        .groupBy(F.expr("target AS node"))
        .agg(
            F.expr("1 + sum(score * chance) AS score"),
            F.expr("sum(IF(node = target, score, 0)) AS previous"),
            F.expr("sum(jump_chance) AS jump_chance"),
        )
    )
