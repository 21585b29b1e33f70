"""Streaming visitor tables: the retargeting audience and shopping episodes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.customers.audiences import (
    INTEREST_INPUT_COLUMNS,
    MIN_RETARGETING_VIEWS,
    filter_never_purchased,
    product_interest,
)
from shoptrail.functions.actions import session_has_purchase
from shoptrail.functions.timestamps import (
    SECONDS_PER_DAY,
    from_epoch_seconds,
    truncate_to_week,
)
from shoptrail.functions.values import all_not_null
from shoptrail.operators.ranking import first_per_group
from shoptrail.session import materialized
from shoptrail.sinks.merge import MergedTable
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.streams import stream_events, stream_sessions
from shoptrail.sources.tables import HIT_ACTION_FIELDS
from shoptrail.streaming.runner import foreach_batch_writer, run_available_now

AUDIENCE_TABLE = "retargeting_audience"
AUDIENCE_CHANGES_TABLE = "retargeting_audience_changes"
EPISODES_TABLE = "shopping_episodes"
EPISODE_FIELDS = ("fullVisitorId", "visitStartTime", *HIT_ACTION_FIELDS)


def audience_writer(
    events: DataFrame,
    warehouse: Warehouse,
    min_views: int = MIN_RETARGETING_VIEWS,
    compact_every: int = 24,
) -> DataStreamWriter:
    """Maintain the audience: add a user-SKU pair at `min_views` views and remove it permanently on purchase.

    Counts for all pairs are kept in streaming state. Each batch writes only its own additions and removals to
    one of `compact_every` slot partitions of `retargeting_audience_changes`. After the last slot is written, all
    slots are compacted into `retargeting_audience` and reused. Do not change `compact_every` between restarts.
    Use `read_current_audience` to read the result.
    """
    interest_updates = product_interest(events).filter(f"views >= {min_views:d}")
    warehouse.create(AUDIENCE_TABLE, filter_never_purchased(interest_updates).schema)
    warehouse.create(
        AUDIENCE_CHANGES_TABLE,
        interest_updates.selectExpr("*", "0L AS batch", "0 AS slot").schema,
        "slot",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        slot = batch_id % compact_every
        with materialized(
            batch_df.selectExpr("*", f"{batch_id}L AS batch", f"{slot} AS slot")
        ) as changes:
            warehouse.replace_partitions(
                AUDIENCE_CHANGES_TABLE, changes, "slot", [slot]
            )
        if slot == compact_every - 1:
            with materialized(read_current_audience(warehouse)) as audience:
                warehouse.replace(AUDIENCE_TABLE, audience)

    return foreach_batch_writer(
        interest_updates, warehouse, AUDIENCE_TABLE, process_batch
    )


def read_current_audience(warehouse: Warehouse) -> DataFrame:
    """Read the stored audience and apply the latest change for each user-SKU pair."""
    key_columns = ["user_id", "item_sku"]
    changes = warehouse.read(AUDIENCE_CHANGES_TABLE)
    latest_changes = first_per_group(changes, key_columns, [F.desc("batch")]).drop(
        "batch", "slot"
    )
    return (
        warehouse.read(AUDIENCE_TABLE)
        .join(changes, key_columns, "anti")
        .unionByName(filter_never_purchased(latest_changes))
    )


def merge_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each visitor's activity spans into episodes where they overlap or are at most `gap_seconds` apart."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    max_previous_end = F.max("last_visit_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_episode_start = (
        f"(started_at <= reached + INTERVAL {gap_seconds:d} SECONDS) IS NOT TRUE"
    )
    return (
        spans.withColumn("reached", max_previous_end)
        .withColumn(
            "started_at",
            F.expr(f"max(IF({is_episode_start}, started_at, NULL))").over(user_window),
        )
        .groupBy("user_id", "started_at")
        .agg(
            F.expr("max(last_visit_at) AS last_visit_at"),
            F.expr("sum(sessions) AS sessions"),
            F.expr("any(has_purchase) AS has_purchase"),
        )
    )


def build_session_spans(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate sessions into one span per visitor and time bucket of `gap_seconds`.

    No gap within a bucket can exceed `gap_seconds`. This bounds each visitor's input to `merge_spans`
    by the time range covered, regardless of their session count.
    """
    return (
        sessions.filter(all_not_null("fullVisitorId", "visitStartTime"))
        .groupBy(
            F.expr("fullVisitorId AS user_id"),
            F.expr(f"floor(visitStartTime / {gap_seconds:d}) AS slot"),
        )
        .agg(
            from_epoch_seconds(F.min("visitStartTime")).alias("started_at"),
            from_epoch_seconds(F.max("visitStartTime")).alias("last_visit_at"),
            F.expr("count(*) AS sessions"),
            F.max(session_has_purchase()).alias("has_purchase"),
        )
        .drop("slot")
    )


def episode_writer(
    sessions: DataFrame, warehouse: Warehouse, gap_seconds: int = SECONDS_PER_DAY
) -> DataStreamWriter:
    """Update `shopping_episodes` incrementally; a late session may merge two stored episodes into one.

    Spark's session windows would have to emit every episode in every batch to support that. Instead,
    the table is partitioned by the week in which an episode ends, and partitions too old to be
    affected by the batch are skipped.
    """
    table = MergedTable(warehouse, EPISODES_TABLE, "last_week")
    warehouse.create(
        EPISODES_TABLE,
        build_session_spans(sessions, gap_seconds).schema.add("last_week", "date"),
        "last_week",
    )

    def merge_episodes(episodes: DataFrame, spans: DataFrame) -> DataFrame:
        merged = merge_spans(episodes.drop("last_week").unionByName(spans), gap_seconds)
        return merged.withColumn("last_week", truncate_to_week(F.col("last_visit_at")))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(build_session_spans(batch_df, gap_seconds)) as spans:
            earliest_week = spans.select(
                truncate_to_week(
                    F.expr(f"min(started_at) - INTERVAL {gap_seconds:d} SECONDS")
                )
            ).first()[0]
            weeks = [
                date.fromisoformat(week)
                for week in warehouse.partitions(EPISODES_TABLE)
            ]
            table.merge(
                batch_id,
                spans,
                merge_episodes,
                [
                    week
                    for week in weeks
                    if earliest_week is not None and week >= earliest_week
                ],
            )

    return foreach_batch_writer(sessions, warehouse, EPISODES_TABLE, process_batch)


def stream_retargeting_audience(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    compact_every: int = 24,
) -> DataFrame:
    """Update the stored retargeting audience from newly arrived sessions."""
    warehouse = warehouse or Warehouse.scratch(spark)
    events = stream_events(spark, data_dir, INTEREST_INPUT_COLUMNS)
    run_available_now(
        spark, audience_writer(events, warehouse, compact_every=compact_every)
    )
    return read_current_audience(warehouse)


def stream_shopping_episodes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Group each visitor's incoming sessions into episodes separated by more than a day of inactivity."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_available_now(
        spark,
        episode_writer(stream_sessions(spark, data_dir, EPISODE_FIELDS), warehouse),
    )
    return warehouse.read(EPISODES_TABLE).drop("last_week")
