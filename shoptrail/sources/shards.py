"""Read and write sessions sharded by delivery date as `sessions_yyyyMMdd`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.session import resolve_hadoop_path, create_local_df
from shoptrail.sources.tables import read_sessions, build_session_schema

SHARD_PREFIX = "sessions_"
ALL_SHARDS = f"{SHARD_PREFIX}*"


def write_shards(sessions_df: DataFrame, output_dir: str) -> None:
    """Write sessions to `output_dir/shard=sessions_yyyyMMdd`, overwriting only the dates in the input.

    Rebalancing produces one file for a low-volume day and splits a high-volume day across tasks.
    """
    shard_name = F.concat(F.lit(SHARD_PREFIX), F.date_format("shard_date", "yyyyMMdd"))
    sharded_df = sessions_df.withColumn("shard", shard_name).hint("rebalance", "shard")
    sharded_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        output_dir, mode="overwrite", partitionBy="shard"
    )


def read_shards(
    spark: SparkSession,
    data_dir: str,
    pattern: str,
    fields: Iterable[str] | None = None,
) -> DataFrame:
    """The shards whose names match a pattern such as `sessions_202305*`, as one table of sessions.

    Shards may be folders named by `write_shards` or just by the shard's name. Others are neither
    listed nor opened. `shard_suffix` tells the yyyyMMdd of the shard that a row came from.
    """
    schema = build_session_schema(fields)
    fs, glob_path = resolve_hadoop_path(spark, f"{data_dir}/{{shard=,}}{pattern}")
    shard_paths = [
        status.getPath().toString() for status in fs.globStatus(glob_path) or ()
    ]
    if not shard_paths:
        return create_local_df(spark, [], schema.add("shard_suffix", "string").toDDL())
    sessions_df = spark.read.schema(schema).parquet(
        *shard_paths, recursiveFileLookup=True
    )
    return sessions_df.withColumn(
        "shard_suffix", F.expr("right(split_part(_metadata.file_path, '/', -2), 8)")
    )


def read_sessions_from_folder(
    spark: SparkSession, data_dir: str, pattern: str | None
) -> DataFrame:
    """Read the shards in `data_dir` matching `pattern`, or its `web_sessions` table if `pattern` is None.

    A missing directory raises an error so that a mistyped path cannot empty downstream tables.
    """
    if pattern is None:
        return read_sessions(spark, data_dir)
    fs, path = resolve_hadoop_path(spark, data_dir)
    if not fs.exists(path):
        raise FileNotFoundError(f"There is no shard folder {data_dir}")
    return read_shards(spark, data_dir, pattern)
