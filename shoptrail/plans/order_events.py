"""The main job: join site events to order lines and flag the purchase events."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.audit.log import (
    IMPORT_LOG,
    JOIN_LOG,
    AuditLog,
    event_source,
    order_source,
)
from shoptrail.functions.actions import TrackingConfig, purchase_flag
from shoptrail.operators.joins import join_sources
from shoptrail.plans.extracts import (
    EVENT_EXTRACT,
    ORDER_LINE_EXTRACT,
    register_events_view,
)
from shoptrail.plans.order_model import build_orders_items_all
from shoptrail.session import materialize, run_concurrently
from shoptrail.sinks.csv_files import read_csv, write_csv
from shoptrail.sinks.table_writer import append_rows
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.events import read_events
from shoptrail.sources.remote import RemoteWarehouse
from shoptrail.sources.sql_files import load_sql

RESULT_TABLE = "orders_items_events"
PREVIEW_ROWS = 5

# Join keys between events and order lines, and the columns selected from the result.
JOIN_KEYS = ("order_id", "user_id", "item_sku")
OUTPUT_COLUMNS = (
    "event_timestamp_utc",
    "order_id",
    "user_id",
    "event_action",
    "item_sku",
    "item_price",
    "traffic_source",
    "user_country",
    "device_category",
)

# The columns of the flat event table that `build_flagged_order_events` uses.
EVENT_INPUT_COLUMNS = (
    "event_timestamp_utc",
    "visit_id",
    "visitor_id",
    "event_action",
    "item_sku",
    "traffic_source",
    "user_country",
    "device_category",
)


@dataclass(frozen=True)
class OrderEventsJob:
    """Extract events and order lines, join them, flag the purchases and append the result.

    Each of `events`, `orders` and `target` may be in Spark's catalog or remote. The audit trail is
    written to `logs`.
    """

    events: Warehouse | RemoteWarehouse
    orders: Warehouse | RemoteWarehouse
    target: Warehouse | RemoteWarehouse
    logs: Warehouse
    event_query: str | PathLike = EVENT_EXTRACT
    order_query: str | PathLike = ORDER_LINE_EXTRACT
    table: str = RESULT_TABLE
    tracking: TrackingConfig | None = None

    @classmethod
    def within(
        cls, warehouse: Warehouse, tracking: TrackingConfig | None = None
    ) -> OrderEventsJob:
        """Create a job that uses one warehouse for both sources, the target and the logs."""
        return cls(warehouse, warehouse, warehouse, warehouse, tracking=tracking)

    def extract(self, run_id: str) -> list[DataFrame]:
        """Run and log both stored queries and materialize their results. Logging is idempotent per `run_id`.

        Materializing ensures each source is scanned once per run and both logs describe exactly the rows being joined.
        """
        log = AuditLog(self.logs)
        event_sql = load_sql(self.event_query)
        order_sql = load_sql(self.order_query)
        return run_concurrently(
            self.logs.spark,
            lambda: log.read(
                event_source(self.events), event_sql, f"{run_id}-events", keep=True
            ),
            lambda: log.read(
                order_source(self.orders), order_sql, f"{run_id}-orders", keep=True
            ),
        )

    def join(self, run_id: str, sink: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Extract and join, pass the flagged rows to `sink` and return its result. The audit runs concurrently."""
        events, order_lines = self.extract(run_id)
        result, _ = run_concurrently(
            self.logs.spark,
            lambda: sink(_join_and_flag_purchases(events, order_lines, self.tracking)),
            lambda: self.audit(run_id, events, order_lines),
        )
        return result

    def audit(self, run_id: str, events: DataFrame, order_lines: DataFrame) -> None:
        """Log the join of the two extracts."""
        AuditLog(self.logs).record_join(
            events,
            order_lines,
            JOIN_KEYS,
            OUTPUT_COLUMNS,
            nulls_match=False,
            label=run_id,
        )

    def run(self) -> DataFrame:
        """Run the job, print a preview and return the full result. Not idempotent: every run appends.

        The join is materialized before writing because a remote target cannot roll back a partial write.
        """
        result = self.join(uuid.uuid4().hex, materialize)
        result.show(PREVIEW_ROWS, truncate=False)
        append_rows(self.target, self.table, result)
        return result


def build_flagged_order_events(events: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Join flattened events to order lines and flag purchases, without extracts or audit logging.

    The join fans out to one row per event and SKU variant, with that variant's price. Sum revenue from
    the orders table, not from these rows.
    """
    events = events.select(*EVENT_INPUT_COLUMNS).withColumnsRenamed(
        {"visit_id": "order_id", "visitor_id": "user_id"}
    )
    return _join_and_flag_purchases(events, order_lines)


def orders_items_events(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Join the site events to the order lines, flag the purchases, append the result and log each step."""
    return _create_job_on_raw_tables(spark, data_dir, warehouse).run()


def audit_import_log(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the main job's two extracts and return their row and column counts from the import log."""
    job = _create_job_on_raw_tables(spark, data_dir, warehouse)
    run_id = uuid.uuid4().hex
    job.extract(run_id)
    event_log, order_log = (
        job.logs.read_labelled(IMPORT_LOG, f"{run_id}-{source}")
        for source in ("events", "orders")
    )
    return event_log.union(order_log).select("source", "row_count", "col_count")


def audit_join_log(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Audit the main job's join and return the shapes, join keys and duplicates recorded in the join log."""
    job = _create_job_on_raw_tables(spark, data_dir, warehouse)
    run_id = uuid.uuid4().hex
    job.audit(
        run_id,
        job.events.query(load_sql(job.event_query)),
        job.orders.query(load_sql(job.order_query)),
    )
    log_entry = job.logs.read_labelled(JOIN_LOG, run_id).drop(
        "output_columns", "timestamp"
    )
    return log_entry.withColumn("join_columns", F.array_join("join_columns", ","))


def export_order_events_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Overwrite a CSV export with the joined and flagged events, then read it back."""
    warehouse = warehouse or Warehouse.scratch(spark)
    folder = folder or warehouse.work_folder("exports", RESULT_TABLE)
    order_lines = build_orders_items_all(spark, data_dir, warehouse)
    result = build_flagged_order_events(
        read_events(spark, data_dir, EVENT_INPUT_COLUMNS), order_lines
    )
    write_csv(result, folder)
    return read_csv(spark, folder, result.schema)


def _join_and_flag_purchases(
    events: DataFrame, order_lines: DataFrame, tracking: TrackingConfig | None = None
) -> DataFrame:
    joined = join_sources(
        events, order_lines, JOIN_KEYS, OUTPUT_COLUMNS, nulls_match=False
    )
    return joined.withColumn("is_purchase", purchase_flag(tracking))


def _create_job_on_raw_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> OrderEventsJob:
    warehouse = warehouse or Warehouse.scratch(spark)
    register_events_view(spark, data_dir, warehouse)
    build_orders_items_all(spark, data_dir, warehouse)
    return OrderEventsJob.within(warehouse)
