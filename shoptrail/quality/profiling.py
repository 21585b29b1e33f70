"""Profile a table's shape, size, duplicates and missing values, each in a single scan."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoptrail.functions.names import quoted
from shoptrail.functions.values import (
    BYTES_PER_MEBIBYTE,
    FINGERPRINT_COLUMNS,
    is_missing,
    payload_bytes,
    with_fingerprint,
)
from shoptrail.sources.tables import RAW_TABLES, read_feed, read_table


def union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table reports that share a schema, prepending a `table_name` column."""
    labeled_reports = (
        report.select(F.lit(table).alias("table_name"), "*")
        for table, report in reports.items()
    )
    return reduce(DataFrame.union, labeled_reports)


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts."""
    return df.selectExpr("count(*) AS row_count", f"{len(df.columns)} AS col_count")


def profile(df: DataFrame) -> DataFrame:
    """Return a single row with the shape and logical size, which is independent of file layout and compression."""
    totals = df.agg(
        F.expr("count(*) AS row_count"), F.sum(payload_bytes(df.schema)).alias("size")
    )
    return totals.selectExpr(
        "row_count",
        f"{len(df.columns)} AS col_count",
        "coalesce(size, 0) AS payload_bytes",
        f"coalesce(size, 0) / {BYTES_PER_MEBIBYTE} AS payload_mb",
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return a single row with the total and duplicate row counts. Nulls and NaNs all compare equal."""
    fingerprint_counts = (
        with_fingerprint(df, df.columns).groupBy(*FINGERPRINT_COLUMNS).count()
    )
    return fingerprint_counts.selectExpr(
        "coalesce(sum(count), 0) AS row_count",
        "coalesce(sum(count - 1), 0) AS duplicated_rows",
    )


def count_missing_by_group(df: DataFrame, group_column: str) -> DataFrame:
    """Group by `group_column` and count rows, missing values and empty strings for each remaining column."""
    column_stats = []
    for field in df.drop(group_column).schema:
        is_empty = (
            f"{quoted(field.name)} = ''"
            if isinstance(field.dataType, StringType)
            else "false"
        )
        column_stats.append(
            F.struct(
                F.lit(field.name),
                F.count_if(is_missing(field)),
                F.expr(f"count_if({is_empty})"),
            )
        )
    return (
        df.groupBy(quoted(group_column))
        .agg(F.expr("count(*) AS row_count"), F.array(*column_stats).alias("counts"))
        .selectExpr(
            quoted(group_column),
            "row_count",
            "inline(counts) AS (column_name, missing_count, empty_count)",
        )
        .select(
            quoted(group_column),
            "column_name",
            "row_count",
            "missing_count",
            "empty_count",
        )
    )


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape and logical size of each raw table."""
    return union_table_reports(
        {table: profile(read_table(spark, data_dir, table)) for table in RAW_TABLES}
    )


def count_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows in each raw table."""
    return union_table_reports(
        {
            table: count_duplicates(read_table(spark, data_dir, table))
            for table in RAW_TABLES
        }
    )


def missing_values_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and empty values per column for each nightly load of the event feed."""
    return count_missing_by_group(read_feed(spark, data_dir), "loaded_at")
