"""Flattened events partitioned by day, so that days can be backfilled with late-arriving sessions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_purchase
from shoptrail.functions.timestamps import SECONDS_PER_DAY, epoch_date
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.events import EVENT_COLUMNS, flatten
from shoptrail.sources.tables import read_sessions

DAILY_EVENTS_TABLE = "events_by_day"


def load_on_time_sessions(warehouse: Warehouse, sessions: DataFrame) -> None:
    """Build the table as daily loads would, excluding sessions that arrived in a later day's shard."""
    is_late = F.coalesce(
        F.col("shard_date") > epoch_date(F.col("visitStartTime")), F.lit(False)
    )
    warehouse.replace(
        DAILY_EVENTS_TABLE, _events_by_day(sessions.filter(~is_late)), "event_date"
    )


def backfill_days(
    warehouse: Warehouse, sessions: DataFrame, start_date: date, end_date: date
) -> None:
    """Rebuild only the partitions from `start_date` to `end_date` (inclusive), with all their events."""
    days = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    if not days:
        raise ValueError(f"The range from {start_date} to {end_date} holds no day")
    start_seconds = (start_date - date(1970, 1, 1)).days * SECONDS_PER_DAY
    in_range = F.col("visitStartTime").between(
        start_seconds, start_seconds + len(days) * SECONDS_PER_DAY - 1
    )
    warehouse.replace_partitions(
        DAILY_EVENTS_TABLE,
        _events_by_day(sessions.filter(in_range)),
        "event_date",
        days,
    )


def backfill_event_days(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first_day: str = "2023-05-01",
    last_day: str = "2023-05-31",
) -> DataFrame:
    """Backfill a range of days, building the table first if it is absent, and count each day's rows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    sessions = read_sessions(spark, data_dir)
    if not warehouse.partitions(DAILY_EVENTS_TABLE):
        load_on_time_sessions(warehouse, sessions)
    backfill_days(
        warehouse, sessions, date.fromisoformat(first_day), date.fromisoformat(last_day)
    )
    by_day = warehouse.read(DAILY_EVENTS_TABLE).groupBy("event_date")
    return by_day.agg(
        F.expr("count(*) AS event_rows"), F.count_if(is_purchase()).alias("cart_rows")
    )


def _events_by_day(sessions: DataFrame) -> DataFrame:
    """Flatten sessions into events with an `event_date`. The warehouse co-locates each day's rows on write."""
    sessions_with_date = sessions.withColumn(
        "event_date", epoch_date(F.col("visitStartTime"))
    )
    return flatten(sessions_with_date, [*EVENT_COLUMNS, "event_date"])
