"""Streaming jobs that flatten session events, join them to orders and aggregate them by hour."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.actions import is_purchase, is_view
from shoptrail.functions.timestamps import epoch_seconds, from_epoch_seconds
from shoptrail.plans.order_events import (
    EVENT_INPUT_COLUMNS,
    JOIN_KEYS,
    build_flagged_order_events,
)
from shoptrail.plans.order_model import build_orders_items_all
from shoptrail.session import create_local_df
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.events import flatten, get_required_session_fields
from shoptrail.sources.streams import stream_events, stream_sessions
from shoptrail.streaming.runner import (
    appending_writer,
    foreach_batch_writer,
    run_available_now,
)

EVENTS_TABLE = "events_live"
ORDER_EVENTS_TABLE = "order_events_live"
HOURLY_TABLE = "hourly_activity"
LINES_BY_BLOCK_TABLE = "order_lines_by_block"

# A visit id is roughly the visit time in epoch seconds, so a block covers about three days. Block ids wrap around.
_BLOCK_IDS, _BLOCKS = 250_000, 4096


def hourly_activity(events: DataFrame) -> DataFrame:
    """Aggregate views, purchases and cart revenue by hour and medium, for batch or streaming events."""
    epoch_hour = F.floor(epoch_seconds(F.col("event_timestamp_utc")) / 3600)
    return (
        events.filter(
            (is_view() | is_purchase()) & F.col("event_timestamp_utc").isNotNull()
        )
        .groupBy(
            from_epoch_seconds(epoch_hour * 3600).alias("hour_start"), "traffic_medium"
        )
        .agg(
            F.count_if(is_view()).alias("views"),
            F.count_if(is_purchase()).alias("purchases"),
            F.coalesce(
                F.sum(F.when(is_purchase(), F.col("item_price"))), F.lit(0)
            ).alias("revenue"),
        )
    )


def hourly_activity_writer(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Overwrite `hourly_activity` on each batch, since its size depends on the number of hours, not on traffic."""
    hourly_metrics = hourly_activity(events)
    warehouse.create(HOURLY_TABLE, hourly_metrics.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.replace(HOURLY_TABLE, batch_df)

    return foreach_batch_writer(
        hourly_metrics, warehouse, HOURLY_TABLE, process_batch
    ).outputMode("complete")


def store_blocked_lines(warehouse: Warehouse, order_lines: DataFrame) -> None:
    """Overwrite `order_lines_by_block` with the lines that have an order id, partitioned by order id block."""
    lines_with_block = order_lines.filter("order_id IS NOT NULL").select(
        *JOIN_KEYS, "item_price", _compute_block_id("order_id")
    )
    warehouse.replace(LINES_BY_BLOCK_TABLE, lines_with_block, "block")


def read_order_lines_for_sessions(
    warehouse: Warehouse, sessions: DataFrame
) -> DataFrame:
    """Read the order line partitions covering these sessions' visit ids. A late session adds only its own block."""
    block_ids = [
        row.block
        for row in sessions.filter("visitId IS NOT NULL")
        .select(_compute_block_id("visitId"))
        .distinct()
        .collect()
    ]
    return (
        warehouse.read(LINES_BY_BLOCK_TABLE)
        .filter(F.col("block").isin(block_ids))
        .drop("block")
    )


def order_events_writer(sessions: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Join each batch to the lines from `read_order_lines_for_sessions` and append to `order_events_live`.

    A plain stream-static join would scan and shuffle all order lines for every batch.
    """

    def join_order_lines(batch_df: DataFrame) -> DataFrame:
        return build_flagged_order_events(
            flatten(batch_df, EVENT_INPUT_COLUMNS),
            read_order_lines_for_sessions(warehouse, batch_df),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append(
            ORDER_EVENTS_TABLE, join_order_lines(batch_df), label=str(batch_id)
        )

    warehouse.create(
        ORDER_EVENTS_TABLE,
        join_order_lines(
            create_local_df(warehouse.spark, [], sessions.schema.toDDL())
        ).schema,
    )
    return foreach_batch_writer(sessions, warehouse, ORDER_EVENTS_TABLE, process_batch)


def stream_flatten_sessions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append the events from new session files to the flat event table, exactly once."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_available_now(
        spark, appending_writer(stream_events(spark, data_dir), warehouse, EVENTS_TABLE)
    )
    return warehouse.read(EVENTS_TABLE)


def stream_order_events(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the order lines, then join new session events to them and append the flagged rows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    store_blocked_lines(warehouse, build_orders_items_all(spark, data_dir, warehouse))
    run_available_now(
        spark,
        order_events_writer(
            stream_sessions(
                spark, data_dir, get_required_session_fields(EVENT_INPUT_COLUMNS)
            ),
            warehouse,
        ),
    )
    return warehouse.read(ORDER_EVENTS_TABLE)


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate views, purchases and revenue by hour and medium as sessions arrive, for live campaign monitoring."""
    warehouse = warehouse or Warehouse.scratch(spark)
    columns = ["event_timestamp_utc", "event_action", "traffic_medium", "item_price"]
    run_available_now(
        spark,
        hourly_activity_writer(
            stream_events(spark, data_dir, columns, products_only=True), warehouse
        ),
    )
    return warehouse.read(HOURLY_TABLE)


def _compute_block_id(id_column: str) -> Column:
    return F.expr(f"int(pmod({id_column} DIV {_BLOCK_IDS}, {_BLOCKS})) AS block")
