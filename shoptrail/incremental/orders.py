"""Incremental maintenance of the orders table from new feed loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.functions.actions import is_purchase
from shoptrail.functions.timestamps import try_parse_zoned, truncate_to_week
from shoptrail.incremental.backlog import compute_run_cutoffs
from shoptrail.operators.joins import skew_safe_join
from shoptrail.plans.order_model import ORDER_KEY
from shoptrail.session import materialize, materialized
from shoptrail.sinks.merge import MergedTable
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.tables import read_feed

ORDERS_TABLE = "orders_current"
LOADS_TABLE = "orders_current_loads"

_ORDERS_SCHEMA = """
    order_date DATE, order_id BIGINT, user_id STRING, cart_rows BIGINT, revenue_sum BIGINT,
    last_loaded_at TIMESTAMP_NTZ, order_week DATE
"""


def open_orders_table(warehouse: Warehouse, table: str) -> MergedTable:
    """Open an order totals table partitioned by week, creating it if it does not exist."""
    warehouse.create(table, StructType.fromDDL(_ORDERS_SCHEMA), "order_week")
    return MergedTable(warehouse, table, "order_week")


def add_to_orders(orders: MergedTable, feed: DataFrame, batch: int) -> None:
    """Idempotently merge one batch of feed rows into the stored order totals.

    Only the weekly partitions affected by the batch are rewritten. Purchases with a malformed timestamp
    are written to `TABLE_quarantine`; the feed is scanned a second time only if there are any.
    """
    order_date = try_parse_zoned(F.col("event_timestamp_utc")).cast("date")
    purchases = (
        feed.filter(is_purchase())
        .withColumn("order_date", order_date)
        .selectExpr(
            "*", "order_date IS NULL AND event_timestamp_utc IS NOT NULL AS malformed"
        )
    )
    order_rows = purchases.selectExpr(
        "malformed",
        "order_date",
        "visit_id AS order_id",
        "visitor_id AS user_id",
        "1L AS cart_rows",
        "transaction_revenue_currency AS revenue_sum",
        "loaded_at AS last_loaded_at",
    )
    with materialized(_aggregate_order_totals(order_rows, "malformed")) as totals:
        quarantined = (
            purchases.limit(0)
            if totals.filter("malformed").isEmpty()
            else purchases.filter("malformed")
        )
        orders.warehouse.append(
            f"{orders.name}_quarantine",
            quarantined.select(*feed.columns),
            label=str(batch),
        )
        changes = totals.filter("NOT malformed").drop("malformed")
        orders.merge(
            batch,
            changes,
            lambda existing, incoming: _aggregate_order_totals(
                existing.unionByName(incoming)
            ),
        )


def apply_new_loads(
    warehouse: Warehouse, feed: DataFrame, cutoff: str | None = None
) -> None:
    """Merge unapplied loads up to and including `cutoff` into `orders_current`.

    `orders_current_loads` logs the loads in each batch. Entries are written before the merge and take
    effect only once their batch is merged, so retrying an interrupted run simply rewrites them.
    """
    orders = open_orders_table(warehouse, ORDERS_TABLE)
    batch = orders.next_batch()
    applied_loads = _read_applied_loads(warehouse, batch)
    if cutoff is not None:
        feed = feed.filter(F.col("loaded_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    new_loads = materialize(
        feed.select("loaded_at").distinct().join(applied_loads, "loaded_at", "anti")
    )
    min_loaded_at = new_loads.selectExpr("string(min(loaded_at))").first()[0]
    if min_loaded_at is None:
        return
    warehouse.append(
        LOADS_TABLE, new_loads.withColumn("batch", F.lit(batch)), label=str(batch)
    )
    # The join implies this lower bound, but only an explicit filter is pushed down to skip old loads.
    recent_feed = feed.filter(
        F.col("loaded_at") >= F.lit(min_loaded_at).cast("timestamp_ntz")
    )
    add_to_orders(
        orders, skew_safe_join(recent_feed, new_loads, ["loaded_at"], "semi"), batch
    )


def filter_recent_loads(warehouse: Warehouse, feed: DataFrame, days: int) -> DataFrame:
    """Keep feed rows loaded no earlier than `days` days before the latest applied load.

    The filter is pushed down to the scan. If no load has been applied, the full feed is returned.
    """
    applied_loads = _read_applied_loads(
        warehouse, open_orders_table(warehouse, ORDERS_TABLE).next_batch()
    )
    start = applied_loads.selectExpr(
        f"string(max(loaded_at) - INTERVAL {days:d} DAYS)"
    ).first()[0]
    return (
        feed
        if start is None
        else feed.filter(F.col("loaded_at") >= F.lit(start).cast("timestamp_ntz"))
    )


def refresh_orders_incrementally(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    runs: int = 3,
    lookback_days: int | None = None,
) -> DataFrame:
    """Refresh the orders table in `runs` incremental runs; late-arriving rows update earlier orders.

    By default, load timestamps are scanned across the full feed, so arbitrarily late loads are picked up.
    Set `lookback_days` to skip older history when no load lags the latest one by more than that.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    feed = read_feed(spark, data_dir)
    if lookback_days is not None:
        feed = filter_recent_loads(warehouse, feed, lookback_days)
    for cutoff in compute_run_cutoffs(feed, "loaded_at", runs):
        apply_new_loads(warehouse, feed, cutoff)
    return warehouse.read(ORDERS_TABLE).select(
        *ORDER_KEY, "revenue_sum", "last_loaded_at"
    )


def _read_applied_loads(warehouse: Warehouse, next_batch: int) -> DataFrame:
    warehouse.create(
        LOADS_TABLE, StructType.fromDDL("loaded_at TIMESTAMP_NTZ, batch INT")
    )
    return warehouse.read(LOADS_TABLE).filter(f"batch < {next_batch}")


def _aggregate_order_totals(df: DataFrame, *extra_keys: str) -> DataFrame:
    totals = df.groupBy(*ORDER_KEY, *extra_keys).agg(
        F.expr("sum(cart_rows) AS cart_rows"),
        F.expr("sum(revenue_sum) AS revenue_sum"),
        F.expr("max(last_loaded_at) AS last_loaded_at"),
    )
    return totals.withColumn("order_week", truncate_to_week(F.col("order_date")))
