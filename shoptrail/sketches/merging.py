"""Salting for two-stage sketch aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_SALT_BUCKETS = 256


def with_partition_salt(df: DataFrame) -> DataFrame:
    """Add a salt column, `lane`, derived from the Spark partition ID.

    Each scan task builds a partial sketch, and a large scan has hundreds of thousands of tasks. Grouping
    by the salt first parallelizes the merge without increasing the number of sketches per task.
    """
    return df.withColumn("lane", F.spark_partition_id() % _NUM_SALT_BUCKETS)
