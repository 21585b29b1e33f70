"""Build orders from the streaming event feed, which contains duplicates and rows that arrive days late."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.actions import is_purchase
from shoptrail.incremental.orders import add_to_orders, open_orders_table
from shoptrail.plans.order_model import ORDER_KEY
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.streams import stream_feed
from shoptrail.streaming.runner import foreach_batch_writer, run_available_now

ORDERS_TABLE = "orders_live"
ORDER_ITEMS_TABLE = "order_items_live"


def order_totals_writer(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Merge each batch into `orders_live`. The table is the only state, so orders of any age can be updated."""
    process_batch = partial(add_to_orders, open_orders_table(warehouse, ORDERS_TABLE))
    return foreach_batch_writer(
        feed.filter(is_purchase()), warehouse, ORDERS_TABLE, process_batch
    )


def distinct_order_items_writer(
    feed: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Deduplicate by order and SKU, appending each item to `order_items_live` in the batch where it first appears.

    This uses an aggregation rather than `dropDuplicates`, which would shuffle every duplicate of a hot key
    to one task. In a stream, `current_timestamp` is the batch timestamp, even when the batch is replayed.
    """
    flagged_items = (
        feed.filter(is_purchase())
        .selectExpr(
            "visit_id AS order_id",
            "visitor_id AS user_id",
            "item_sku",
            "current_timestamp() AS batch_time",
        )
        .groupBy("order_id", "user_id", "item_sku")
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
    )
    new_items = flagged_items.filter("is_new").drop("is_new")
    warehouse.create(ORDER_ITEMS_TABLE, new_items.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append(ORDER_ITEMS_TABLE, batch_df, label=str(batch_id))

    return foreach_batch_writer(new_items, warehouse, ORDER_ITEMS_TABLE, process_batch)


def stream_order_totals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the orders table from the streaming feed; late rows correct earlier totals."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_available_now(
        spark, order_totals_writer(stream_feed(spark, data_dir), warehouse)
    )
    return warehouse.read(ORDERS_TABLE).select(*ORDER_KEY, "cart_rows", "revenue_sum")


def stream_distinct_order_items(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Emit each order item once, regardless of how many duplicates arrive or how late."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_available_now(
        spark, distinct_order_items_writer(stream_feed(spark, data_dir), warehouse)
    )
    return warehouse.read(ORDER_ITEMS_TABLE)
