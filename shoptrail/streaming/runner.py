"""Run checkpointed streaming queries that can be stopped and restarted at any time."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail.session import is_local, session_settings
from shoptrail.sinks.warehouse import Warehouse

# State is never evicted, so it must be stored on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# A query copies the session config on startup, so only one thread at a time may override it to start one.
_START_LOCK = threading.Lock()


def appending_writer(
    stream_df: DataFrame, warehouse: Warehouse, table: str
) -> DataStreamWriter:
    """Append a stream to a table. Spark's file sink commits each batch exactly once."""
    warehouse.create(table, stream_df.schema)
    sink_options = {
        "path": warehouse.table_folder(table),
        "checkpointLocation": warehouse.work_folder("streams", table),
    }
    return stream_df.writeStream.format("parquet").options(**sink_options)


def foreach_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Pass each batch's new or updated rows to `process_batch`. A batch may be replayed after a restart."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", warehouse.work_folder("streams", table))


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with the RocksDB state store, resuming from its checkpoint if it has one."""
    settings = dict(STATE_SETTINGS)
    if is_local(spark):
        # Each state partition is a separate RocksDB instance; local mode gains nothing from more partitions than cores.
        num_partitions = min(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
            spark.sparkContext.defaultParallelism,
        )
        settings[_SHUFFLE_PARTITIONS_SETTING] = str(num_partitions)
    with _START_LOCK, session_settings(spark, settings):
        return writer.start()


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()
