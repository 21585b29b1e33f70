"""Maintain one current row per session from shards that contain duplicates and full restatements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.timestamps import (
    epoch_date,
    from_epoch_seconds,
    truncate_to_week,
)
from shoptrail.functions.values import all_not_null
from shoptrail.incremental.backlog import compute_run_cutoffs
from shoptrail.operators.ranking import first_per_group_of_wide_rows
from shoptrail.session import run_concurrently
from shoptrail.sinks.merge import MergedTable
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.tables import read_table

SESSIONS_TABLE = "sessions_current"
QUARANTINE_TABLE = "sessions_quarantine"

# A visit that spans midnight is split into two sessions, so the start time is part of the key.
SESSION_KEY = ("fullVisitorId", "visitId", "visitStartTime")

_HIT_COUNT_EXPR = "coalesce(array_size(hits), 0)"
_SESSIONS_PER_TASK = 50_000


def merge_shards(warehouse: Warehouse, shards: DataFrame) -> None:
    """Upsert complete shards into `sessions_current`. The merge is idempotent and order-independent.

    Sessions are deduplicated by latest shard date, then by highest hit count. Only the partitions for
    the weeks in which incoming sessions started are rewritten. Sessions with a null key column are
    written to `sessions_quarantine`, partitioned by shard date.
    """

    def get_latest_sessions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        order_by = [F.desc("shard_date"), F.expr(_HIT_COUNT_EXPR).desc()]
        return first_per_group_of_wide_rows(
            existing.unionByName(incoming), SESSION_KEY, order_by, _SESSIONS_PER_TASK
        )

    has_key = all_not_null(*SESSION_KEY)
    sessions = shards.filter(has_key).withColumn(
        "visit_week", truncate_to_week(epoch_date(F.col("visitStartTime")))
    )
    quarantined = shards.filter(~has_key).hint("rebalance", "shard_date")
    table = MergedTable(warehouse, SESSIONS_TABLE, "visit_week")
    run_concurrently(
        warehouse.spark,
        lambda: table.merge(table.next_batch(), sessions, get_latest_sessions),
        lambda: warehouse.replace_partitions(
            QUARANTINE_TABLE, quarantined, "shard_date"
        ),
    )


def merge_restated_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    after: str | None = None,
    runs: int = 2,
) -> DataFrame:
    """Merge session shards in `runs` incremental runs and return the current sessions.

    If `after` is set, only shards with a later date are merged.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    backlog = read_table(spark, data_dir, "web_sessions")
    if after is not None:
        backlog = backlog.filter(F.col("shard_date") > after)
    for cutoff in compute_run_cutoffs(backlog, "shard_date", runs)[:-1]:
        merge_shards(warehouse, backlog.filter(F.col("shard_date") <= cutoff))
        backlog = backlog.filter(F.col("shard_date") > cutoff)
    merge_shards(warehouse, backlog)
    return warehouse.read(SESSIONS_TABLE).select(
        F.expr("fullVisitorId AS user_id"),
        F.expr("visitId AS visit_id"),
        from_epoch_seconds(F.col("visitStartTime")).alias("visit_start"),
        "shard_date",
        F.expr(f"{_HIT_COUNT_EXPR} AS hit_count"),
    )
