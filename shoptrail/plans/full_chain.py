"""Resumable end-to-end pipeline that builds the order model and order events table from nested sessions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import TrackingConfig
from shoptrail.functions.timestamps import zoned_text
from shoptrail.operators.joins import skew_safe_join
from shoptrail.plans.event_table import EVENT_TABLE, flatten_sessions
from shoptrail.plans.order_events import RESULT_TABLE, OrderEventsJob
from shoptrail.plans.order_model import ORDER_KEY, store_order_model
from shoptrail.sinks.marks import Marks
from shoptrail.sinks.table_writer import conform_to_schema
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.events import flatten
from shoptrail.sources.shards import ALL_SHARDS, read_sessions_from_folder

STAGING_TABLE = "events_handover"

# Original types of the result columns that the table writer casts to string.
_RESULT_TYPES = {
    "event_timestamp_utc": "timestamp_ntz",
    "item_price": "bigint",
    "is_purchase": "int",
}


def model_orders_from_shards(
    warehouse: Warehouse,
    folder: str,
    pattern: str = ALL_SHARDS,
    hit_types: Sequence[str] | None = None,
    purchase_actions: Sequence[str] | None = None,
) -> DataFrame:
    """Rebuild `events_unnest` from the matching shards, then rebuild the four order tables directly from it.

    Returns each stored order with its distinct SKU count and flattened event count.
    """
    events = flatten_sessions(
        warehouse.spark, folder, warehouse, pattern, hit_types, purchase_actions
    )
    store_order_model(
        warehouse, events, TrackingConfig.current(purchase_actions=purchase_actions)
    )
    event_keys = events.selectExpr(
        "CAST(event_timestamp_utc AS DATE)", "visit_id", "visitor_id"
    ).toDF(*ORDER_KEY)
    summary = warehouse.read("orders")
    for name, df in (
        ("order_items", warehouse.read("orders_items")),
        ("event_rows", event_keys),
    ):
        counts = df.groupBy(*ORDER_KEY).agg(F.count("*").alias(name))
        summary = skew_safe_join(summary, counts, ORDER_KEY, nulls_match=True)
    return summary


def run_pipeline(
    sessions: DataFrame,
    warehouse: Warehouse,
    run_id: str,
    tracking: TrackingConfig | None = None,
) -> DataFrame:
    """Run the incomplete stages of `run_id` and return the rows appended by that run.

    Stages are idempotent: each overwrites its tables or appends under the run's label, so an
    interrupted stage is safe to retry.
    """

    def write_staging_table() -> None:
        timestamp_str = zoned_text(F.col("event_timestamp_utc"))
        warehouse.replace(
            STAGING_TABLE,
            warehouse.read(EVENT_TABLE).withColumn(
                "event_timestamp_utc", timestamp_str
            ),
        )

    def append_result(result: DataFrame) -> DataFrame:
        conformed = conform_to_schema(result, warehouse.schema_of(RESULT_TABLE))
        warehouse.append(RESULT_TABLE, conformed, label=run_id)
        return conformed

    stages: dict[str, Callable[[], object]] = {
        "flatten": lambda: warehouse.replace(
            EVENT_TABLE, flatten(sessions, tracking=tracking)
        ),
        "hand_over": write_staging_table,
        "model_orders": lambda: store_order_model(
            warehouse, warehouse.read(STAGING_TABLE), tracking
        ),
        "join_and_append": lambda: OrderEventsJob.within(warehouse, tracking).join(
            run_id, append_result
        ),
    }
    completed_stages = Marks(warehouse.spark, warehouse.work_folder("runs", run_id))
    for name, stage in stages.items():
        if name not in completed_stages:
            stage()
            completed_stages.add(name)
    appended = warehouse.read_labelled(RESULT_TABLE, run_id)
    return appended.withColumns(
        {name: F.col(name).cast(data_type) for name, data_type in _RESULT_TYPES.items()}
    )


def sessions_to_order_events(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_id: str | None = None,
    pattern: str | None = None,
    hit_types: Sequence[str] | None = None,
    purchase_actions: Sequence[str] | None = None,
) -> DataFrame:
    """Flatten the sessions, build the order model, then join and store the result, resuming an interrupted run.

    Without a `run_id`, runs are numbered sequentially, and a new run starts only after the previous one completes.
    See `flatten_sessions` for the other options.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    completed_runs = Marks(spark, warehouse.work_folder("complete-runs"))
    default_run_id = f"run-{completed_runs.count('run-')}"
    tracking = TrackingConfig.current(
        hit_types=hit_types, purchase_actions=purchase_actions
    )
    result = run_pipeline(
        read_sessions_from_folder(spark, data_dir, pattern),
        warehouse,
        run_id or default_run_id,
        tracking,
    )
    if run_id is None:
        completed_runs.add(default_run_id)
    return result
