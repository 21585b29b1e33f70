"""Structured Streaming file sources for the raw tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail.session import resolve_hadoop_path
from shoptrail.sources.events import EVENT_COLUMNS, flatten, get_required_session_fields
from shoptrail.sources.tables import FEED_SCHEMA, build_session_schema, table_path

# Approximate input size limit per micro-batch when processing a backlog.
BYTES_PER_BATCH = 256 * 1024**3


def stream_sessions(
    spark: SparkSession, data_dir: str, fields: Iterable[str] | None = None
) -> DataFrame:
    """Stream incoming session files with the session schema pruned to `fields`."""
    return _stream_table(spark, data_dir, "web_sessions", build_session_schema(fields))


def stream_events(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = EVENT_COLUMNS,
    products_only: bool = False,
) -> DataFrame:
    """Stream incoming session files as flat events."""
    return flatten(
        stream_sessions(spark, data_dir, get_required_session_fields(columns)),
        columns,
        products_only,
    )


def stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming event feed files using `FEED_SCHEMA`."""
    return _stream_table(spark, data_dir, "transactions", FEED_SCHEMA)


def _stream_table(
    spark: SparkSession, data_dir: str, table: str, schema: StructType | str
) -> DataFrame:
    path = table_path(data_dir, table)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.isFile(hadoop_path):
        # The file source accepts only a directory or a glob, so pass a single file as a glob pattern.
        path = table_path(data_dir, f"{{{table}}}")
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", BYTES_PER_BATCH)
        .parquet(path)
    )
