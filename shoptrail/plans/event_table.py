"""Jobs for the flat event table and the daily session shards it is built from."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import TrackingConfig
from shoptrail.functions.timestamps import epoch_date
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.events import flatten
from shoptrail.sources.shards import (
    read_shards,
    read_sessions_from_folder,
    write_shards,
)
from shoptrail.sources.tables import read_table

EVENT_TABLE = "events_unnest"


def shard_inventory(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Count the sessions, hits and late-arriving sessions in each shard that matches `pattern`."""
    sessions = read_shards(
        spark, folder, pattern, ["visitStartTime", "hits.type", "shard_date"]
    )
    return sessions.groupBy(F.lit(pattern).alias("pattern"), "shard_suffix").agg(
        F.expr("count(*) AS session_rows"),
        F.expr("sum(coalesce(array_size(hits), 0)) AS hit_count"),
        F.count_if(epoch_date(F.col("visitStartTime")) < F.col("shard_date")).alias(
            "late_rows"
        ),
    )


def flatten_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pattern: str | None = None,
    hit_types: Sequence[str] | None = None,
    purchase_actions: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite the `events_unnest` table with the flattened events of all sessions.

    With a `pattern` such as `sessions_2023*`, `data_dir` is a shard folder and only matching shards are read.
    """
    tracking = TrackingConfig.current(
        hit_types=hit_types, purchase_actions=purchase_actions
    )
    events = flatten(
        read_sessions_from_folder(spark, data_dir, pattern), tracking=tracking
    )
    return (warehouse or Warehouse.scratch(spark)).replace(EVENT_TABLE, events)


def scan_wildcard_shards(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    patterns: Sequence[str] = ("sessions_*", "sessions_202305*"),
) -> DataFrame:
    """Write the sessions as daily shards and return statistics for the shards matching each wildcard pattern."""
    folder = (warehouse or Warehouse.scratch(spark)).work_folder("shards")
    write_shards(read_table(spark, data_dir, "web_sessions"), folder)
    return reduce(
        DataFrame.union,
        (shard_inventory(spark, folder, pattern) for pattern in patterns),
    )
