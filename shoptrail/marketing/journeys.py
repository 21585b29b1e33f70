"""Multi-touch attribution and conversion path analysis.

A touch is a distinct visitor and visit start time. Each visitor's touches are ordered by time and split
into journeys after every touch with a purchase. Any trailing touches form an unconverted journey.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import session_has_purchase
from shoptrail.functions.timestamps import SECONDS_PER_DAY
from shoptrail.functions.values import all_not_null
from shoptrail.operators.joins import skew_safe_join
from shoptrail.operators.markov import compute_removal_effects
from shoptrail.operators.ranking import top_overall
from shoptrail.operators.timelines import (
    following_days_window,
    with_day,
    with_next_value,
    same_day_window,
)
from shoptrail.session import materialize
from shoptrail.sources.tables import HIT_ACTION_FIELDS, read_sessions

UNKNOWN_CHANNEL = "(unknown)"
TOUCH_FIELDS = (
    "fullVisitorId",
    "visitStartTime",
    "trafficSource.medium",
    *HIT_ACTION_FIELDS,
)

# A journey is keyed by visitor and conversion time; a segment is the part of a journey within one day.
_JOURNEY_KEY = ("user_id", "converted_at")
_SEGMENT_KEY = ("user_id", "day", "converted_at", "is_whole")
_FINGERPRINT_COLUMNS = ("print_high", "print_low")


def channel_touches(sessions: DataFrame) -> DataFrame:
    """Return one row per touch with `user_id`, `second`, `channel` and a `converts` flag."""
    return (
        sessions.filter(all_not_null("fullVisitorId", "visitStartTime"))
        .withColumn("converts", session_has_purchase())
        .groupBy(F.expr("fullVisitorId AS user_id"), F.expr("visitStartTime AS second"))
        .agg(
            F.coalesce(F.min("trafficSource.medium"), F.lit(UNKNOWN_CHANNEL)).alias(
                "channel"
            ),
            F.expr("any(converts) AS converts"),
        )
    )


def attribution_models(touches: DataFrame, half_life_days: int = 7) -> DataFrame:
    """Attribute conversions to channels under the first-touch, last-touch, linear and time-decay models."""
    half_life_seconds = half_life_days * SECONDS_PER_DAY
    # Decay weights are relative to the start of the touch's day so they can be pre-aggregated per segment.
    segments = (
        _assign_segments(touches)
        .groupBy(*_SEGMENT_KEY, "channel")
        .agg(
            F.expr("count(*) AS touches"),
            F.expr("min(second) AS first_second"),
            F.expr("max(second) AS last_second"),
            F.expr(
                f"sum(pow(2, (second - day * {SECONDS_PER_DAY}L) / {half_life_seconds})) AS weight"
            ),
        )
    )
    journey_channels = (
        _assign_journeys(segments)
        .filter("converted_at IS NOT NULL")
        .groupBy(*_JOURNEY_KEY, "channel")
        .agg(
            F.expr("sum(touches) AS touches"),
            F.expr("min(first_second) AS first_second"),
            F.expr("max(last_second) AS last_second"),
            F.expr(
                f"sum(weight * pow(2, (day * {SECONDS_PER_DAY}L - converted_at) / {half_life_seconds})) AS weight"
            ),
        )
    )
    journey_window = f"OVER (PARTITION BY {', '.join(_JOURNEY_KEY)})"
    shares = journey_channels.selectExpr(
        "channel",
        f"first_second = min(first_second) {journey_window} AS opens",
        "last_second = converted_at AS closes",
        f"touches / sum(touches) {journey_window} AS equal_share",
        f"weight / sum(weight) {journey_window} AS decayed_share",
    )
    return shares.groupBy("channel").agg(
        F.expr("count_if(opens) AS first_touch"),
        F.expr("count_if(closes) AS last_touch"),
        F.expr("sum(equal_share) AS linear"),
        F.expr("sum(decayed_share) AS time_decay"),
    )


def top_paths(touches: DataFrame, limit: int = 100) -> DataFrame:
    """Return the paths with the most conversions, with their journey counts and conversion rates.

    A path is a journey's channel sequence with consecutive duplicates removed. A shared device can
    produce millions of steps, so paths are grouped by a fingerprint XORed across a journey's segments.
    The full path string is built from just one example journey per top-N candidate.
    """
    segments = materialize(_build_path_segments(touches))
    path_counts = materialize(
        segments.groupBy(*_JOURNEY_KEY)
        .agg(*(F.bit_xor(name).alias(name) for name in _FINGERPRINT_COLUMNS))
        .groupBy(*_FINGERPRINT_COLUMNS)
        .agg(
            F.expr("count(converted_at) AS conversions"),
            F.expr("count(*) AS journeys"),
            F.min(F.struct(*_JOURNEY_KEY)).alias("example"),
        )
    )
    sort_order = [F.desc("conversions"), F.desc("journeys")]
    cutoff = path_counts.orderBy(*sort_order).limit(limit).selectExpr(
        "min(array(conversions, journeys))"
    ).first()[0] or [0, 0]
    candidates = path_counts.filter(
        F.array("conversions", "journeys") >= F.lit(cutoff).cast("array<long>")
    )
    paths = (
        skew_safe_join(
            segments,
            candidates.select("example.*", "journeys", "conversions"),
            _JOURNEY_KEY,
            nulls_match=True,
        )
        .groupBy(*_JOURNEY_KEY, "journeys", "conversions")
        .agg(
            F.expr(
                "array_join(flatten(sort_array(collect_list(struct(start, channels))).channels), ' > ') AS path"
            )
        )
    )
    ranked = top_overall(paths, [*sort_order, "path"], limit)
    return ranked.selectExpr(
        "path",
        "rank",
        "journeys",
        "conversions",
        "conversions / journeys AS conversion_rate",
    )


def markov_attribution(touches: DataFrame) -> DataFrame:
    """Compute each channel's removal effect in a Markov chain of journeys and attribute orders proportionally."""
    transitions = materialize(
        with_next_value(touches, ["user_id"], "channel")
        .groupBy(
            F.expr("channel AS state"),
            F.expr("IF(converts, NULL, next_channel) AS next_state"),
        )
        .agg(F.expr("count(*) AS moves"), F.expr("count_if(converts) AS wins"))
    )
    effects = compute_removal_effects(transitions)
    total_orders = transitions.selectExpr("sum(wins)").first()[0]
    total_effect = effects.selectExpr("sum(effect)").first()[0]
    credit = F.col("effect") * (total_orders / total_effect if total_orders else 0.0)
    return effects.select(
        F.expr("state AS channel"),
        F.expr("effect AS removal_effect"),
        credit.alias("credited_orders"),
    )


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the channels that led to it, using four common attribution models."""
    return attribution_models(
        channel_touches(read_sessions(spark, data_dir, TOUCH_FIELDS))
    )


def conversion_paths(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Rank channel paths by number of conversions."""
    return top_paths(
        channel_touches(read_sessions(spark, data_dir, TOUCH_FIELDS)), limit
    )


def channel_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate what share of orders would be lost without each channel."""
    return markov_attribution(
        channel_touches(read_sessions(spark, data_dir, TOUCH_FIELDS))
    )


def _build_path_segments(touches: DataFrame) -> DataFrame:
    """Return each segment's `start`, the `channels` it adds to the path, and its partial `_FINGERPRINT_COLUMNS`.

    The fingerprint hashes each space-separated token of the path string with its position,
    so it is independent of both day boundaries and channel name boundaries.
    """
    segments = materialize(
        _assign_segments(touches)
        .groupBy(*_SEGMENT_KEY)
        .agg(
            F.expr("min(second) AS start"),
            F.expr("sort_array(collect_list(struct(second, channel))).channel AS run"),
        )
        .selectExpr(
            *_SEGMENT_KEY,
            "start",
            "filter(run, (name, at) -> name IS DISTINCT FROM get(run, at - 1)) AS channels",
        )
    )
    tokens = "split(concat(array_join(channels, ' > '), ' >'), ' ')"
    summaries = segments.selectExpr(
        *_SEGMENT_KEY,
        "start",
        "channels[0] AS head",
        "element_at(channels, -1) AS tail",
        f"size({tokens}) AS words",
    )
    journey_window = f"OVER (PARTITION BY {', '.join(_JOURNEY_KEY)} ORDER BY start)"
    offsets = (
        _assign_journeys(summaries)
        .selectExpr("*", f"head <=> lag(tail) {journey_window} AS continues")
        .withColumn(
            "words", F.expr("words - IF(continues, size(split(head, ' ')) + 1, 0)")
        )
        .selectExpr(
            *_JOURNEY_KEY,
            "start",
            "continues",
            f"sum(words) {journey_window} - words AS words_before",
        )
    )
    hash_exprs = (
        f"transform({tokens}, (word, at) -> xxhash64({salt}, words_before + at, word))"
        for salt in (0, 1)
    )
    fingerprint_exprs = (
        f"aggregate({expr}, 0L, (a, b) -> a ^ b) AS {name}"
        for expr, name in zip(hash_exprs, _FINGERPRINT_COLUMNS)
    )
    return (
        segments.select("user_id", "start", "channels")
        .join(offsets, ["user_id", "start"])
        .withColumn(
            "channels", F.expr("slice(channels, IF(continues, 2, 1), size(channels))")
        )
        .filter("size(channels) > 0")
        .selectExpr(*_JOURNEY_KEY, "start", "channels", *fingerprint_exprs)
    )


def _assign_segments(touches: DataFrame) -> DataFrame:
    """Add the `_SEGMENT_KEY` columns. At this stage `converted_at` is set only for same-day conversions.

    `is_whole` flags a segment that follows another conversion on the same day and ends in its own,
    making it a complete journey.
    """
    day_window = same_day_window(["user_id"]).orderBy(F.desc("second"))
    min_conversion_time = F.expr("min(IF(converts, second, NULL))")
    converted_at = min_conversion_time.over(
        day_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    first_converted_at = min_conversion_time.over(
        day_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return with_day(touches).withColumns(
        {"converted_at": converted_at, "is_whole": converted_at > first_converted_at}
    )


def _assign_journeys(segments: DataFrame) -> DataFrame:
    """Backfill null `converted_at` values in segment summaries with the visitor's next conversion time.

    `is_whole` segments are partitioned separately, so a window partition holds at most two of a
    visitor's segments per day.
    """
    next_conversion = F.min("converted_at").over(
        following_days_window(["user_id", F.expr("IF(is_whole, converted_at, NULL)")])
    )
    return segments.withColumn(
        "converted_at", F.coalesce("converted_at", next_conversion)
    )
