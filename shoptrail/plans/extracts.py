"""Audited reads: the two stored extract queries and ad hoc SQL against a source."""

import uuid
from collections.abc import Mapping
from functools import reduce
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.audit.log import IMPORT_LOG, AuditLog, Source, event_source, order_source
from shoptrail.plans.event_table import EVENT_TABLE
from shoptrail.plans.order_model import STORED_SQL_DIR, build_orders_items_all
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.events import read_events
from shoptrail.sources.sql_files import load_sql
from shoptrail.sources.tables import read_feed, read_table

EVENT_EXTRACT = STORED_SQL_DIR / "event_extract.sql"
ORDER_LINE_EXTRACT = STORED_SQL_DIR / "order_line_extract.sql"

# Sample queries that compare the cost of a column-pruned scan, an aggregate over it and a full scan on the
# event warehouse, plus one query on the order warehouse, which does not report bytes scanned.
SAMPLE_EVENT_QUERIES = {
    "two_columns": "SELECT fullVisitorId, visitId FROM web_sessions",
    "aggregate": "SELECT count(*) AS visits FROM (SELECT DISTINCT fullVisitorId, visitId FROM web_sessions)",
    "all_columns": "SELECT * FROM web_sessions",
}
SAMPLE_ORDER_QUERIES = {"unsized": "SELECT visitor_id, visit_id FROM transactions"}


def register_events_view(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> None:
    """Register `events_unnest` as a view that flattens the sessions in `data_dir` on read, so it is never stale."""
    warehouse.link(EVENT_TABLE, read_events(spark, data_dir))


def extract_events(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    query: str | PathLike = EVENT_EXTRACT,
    source: Source | None = None,
) -> DataFrame:
    """Run the stored event query on the flat event table and log the read.

    Queries `source` if given, otherwise a view over the raw sessions.
    """
    sql = load_sql(query)
    warehouse = warehouse or Warehouse.scratch(spark)
    if source is None:
        register_events_view(spark, data_dir, warehouse)
    return AuditLog(warehouse).read(source or event_source(warehouse), sql)


def extract_order_lines(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    query: str | PathLike = ORDER_LINE_EXTRACT,
    source: Source | None = None,
) -> DataFrame:
    """Run the stored order query on the order-line table and log the read.

    Queries `source` if given, otherwise builds the table from the raw feed first.
    """
    sql = load_sql(query)
    warehouse = warehouse or Warehouse.scratch(spark)
    if source is None:
        build_orders_items_all(spark, data_dir, warehouse)
    return AuditLog(warehouse).read(source or order_source(warehouse), sql)


def warehouse_passthrough_query(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    sql: str | None = None,
    source: Source | None = None,
) -> DataFrame:
    """Run arbitrary SQL on a source, return the result and log the row count, bytes scanned and time.

    Without a remote `source`, the query runs on the raw tables `web_sessions` and `transactions`.
    Without `sql`, the default query compares the daily row counts of those two tables.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if source is None:
        _register_raw_tables(spark, data_dir, warehouse)
        source = event_source(warehouse)
    return AuditLog(warehouse).read(
        source, sql or load_sql(STORED_SQL_DIR / "daily_deliveries.sql")
    )


def audit_bytes_read(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    event_reads: Mapping[str, str] = SAMPLE_EVENT_QUERIES,
    order_reads: Mapping[str, str] = SAMPLE_ORDER_QUERIES,
) -> DataFrame:
    """Run named queries sequentially on the raw tables and return the shape and megabytes logged for each."""
    warehouse = warehouse or Warehouse.scratch(spark)
    log_entries = []
    _register_raw_tables(spark, data_dir, warehouse)
    for source, queries in (
        (event_source(warehouse), event_reads),
        (order_source(warehouse), order_reads),
    ):
        for name, sql in queries.items():
            label = uuid.uuid4().hex
            AuditLog(warehouse).read(source, sql, label)
            log_entries.append(
                warehouse.read_labelled(IMPORT_LOG, label).withColumn(
                    "read_name", F.lit(name)
                )
            )
    return reduce(DataFrame.union, log_entries).select(
        "read_name", "source", "row_count", "col_count", "data_mb"
    )


def _register_raw_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> None:
    warehouse.link("web_sessions", read_table(spark, data_dir, "web_sessions"))
    warehouse.link("transactions", read_feed(spark, data_dir))
