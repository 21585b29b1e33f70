"""Join views from the session stream to purchases from the order stream, regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.actions import is_purchase, is_view
from shoptrail.functions.values import all_not_null
from shoptrail.operators.joins import fan_out_join
from shoptrail.plans.order_events import JOIN_KEYS
from shoptrail.session import resolve_hadoop_path, materialized, create_local_df
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.streams import stream_events, stream_feed
from shoptrail.streaming.runner import foreach_batch_writer, run_available_now

MATCHES_TABLE = "view_purchase_matches"
PENDING_FOLDER = "view_purchase_waiting"
VIEW_INPUT_COLUMNS = (
    "visit_id",
    "visitor_id",
    "item_sku",
    "event_action",
    "traffic_source",
    "shard_date",
)


def view_match_writer(
    events: DataFrame, feed: DataFrame, warehouse: Warehouse, max_days: int = 7
) -> DataStreamWriter:
    """Append every view-purchase pair with the same visit and SKU delivered at most `max_days` apart.

    A stream-stream join could never evict state here, and would process a hot key in a single task.
    Instead, rows from both sides are buffered in files partitioned by delivery date. Each batch is joined
    to the partitions within its time window using a batch join, whose hot keys can be split.
    """
    key_exprs = ("visit_id AS order_id", "visitor_id AS user_id", "item_sku")
    views = events.filter(is_view()).selectExpr(
        *key_exprs,
        "CAST(shard_date AS TIMESTAMP_NTZ) AS delivered_at",
        "event_action AS view_action",
        "traffic_source",
    )
    purchases = feed.filter(is_purchase()).selectExpr(
        *key_exprs, "loaded_at AS delivered_at", "item_price"
    )
    combined_events = views.unionByName(purchases, allowMissingColumns=True).filter(
        all_not_null(*JOIN_KEYS, "delivered_at")
    )
    max_interval = f"INTERVAL {max_days:d} DAYS"
    empty_df = create_local_df(warehouse.spark, [], combined_events.schema.toDDL())
    warehouse.create(
        MATCHES_TABLE, _join_views_to_purchases(empty_df, empty_df, max_interval).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(
            batch_df.selectExpr(
                "*", "date(delivered_at) AS day", f"{batch_id}L AS batch"
            )
        ) as new_df:
            pending_df = read_pending_in_window(warehouse, new_df, max_days).filter(
                F.col("batch") < batch_id
            )
            matches = _join_views_to_purchases(
                new_df, pending_df.union(new_df), max_interval
            ).union(_join_views_to_purchases(pending_df, new_df, max_interval))
            warehouse.append(MATCHES_TABLE, matches, label=str(batch_id))
            pending_writer = new_df.hint("rebalance", "day").write.option(
                "partitionOverwriteMode", "dynamic"
            )
            pending_writer.parquet(
                warehouse.work_folder(PENDING_FOLDER),
                mode="overwrite",
                partitionBy=["day", "batch"],
            )

    return foreach_batch_writer(
        combined_events, warehouse, MATCHES_TABLE, process_batch
    )


def read_pending_in_window(
    warehouse: Warehouse, new_df: DataFrame, max_days: int
) -> DataFrame:
    """Read the buffered rows within `max_days` of any `day` in `new_df`, without listing other partitions."""
    root = warehouse.work_folder(PENDING_FOLDER)
    days = new_df.select("day").distinct().collect()
    candidate_paths = {
        f"{root}/day={row.day + timedelta(offset)}"
        for row in days
        for offset in range(-max_days, max_days + 1)
    }
    file_system, _ = resolve_hadoop_path(warehouse.spark, root)
    existing_paths = [
        path
        for path in candidate_paths
        if file_system.exists(resolve_hadoop_path(warehouse.spark, path)[1])
    ]
    reader = new_df.sparkSession.read.schema(new_df.schema).option("basePath", root)
    return reader.parquet(*existing_paths) if existing_paths else new_df.limit(0)


def stream_views_to_purchases(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Match new views and purchases with each other and with those from earlier batches."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_available_now(
        spark,
        view_match_writer(
            stream_events(spark, data_dir, VIEW_INPUT_COLUMNS),
            stream_feed(spark, data_dir),
            warehouse,
        ),
    )
    return warehouse.read(MATCHES_TABLE)


def _join_views_to_purchases(
    view_side: DataFrame, purchase_side: DataFrame, max_interval: str
) -> DataFrame:
    views = view_side.filter("view_action IS NOT NULL").drop("item_price")
    purchases = purchase_side.filter("view_action IS NULL").selectExpr(
        *JOIN_KEYS, "item_price", "delivered_at AS loaded_at"
    )
    return (
        fan_out_join(views, purchases, JOIN_KEYS)
        .filter(
            f"loaded_at BETWEEN delivered_at - {max_interval} AND delivered_at + {max_interval}"
        )
        .selectExpr(
            *JOIN_KEYS,
            "view_action",
            "traffic_source",
            "date(delivered_at) AS shard_date",
            "item_price",
            "loaded_at",
        )
    )
