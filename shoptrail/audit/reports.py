"""Audit trail reports: query costs, row count anomalies and join health."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.timestamps import truncate_to_week
from shoptrail.functions.values import (
    FINGERPRINT_COLUMNS,
    nan_to_null,
    with_fingerprint,
)
from shoptrail.operators.joins import skew_safe_join
from shoptrail.operators.ranking import (
    with_cumulative_counts,
    quantile,
    with_running_totals,
)
from shoptrail.sources.tables import read_table

MEGABYTES_PER_TERABYTE = 1_000_000


def build_audit_trail(imports: DataFrame, joins: DataFrame) -> DataFrame:
    """Union the import and join logs by column name, filling missing columns with null."""
    imports = imports.withColumns(
        {"log_name": F.lit("import"), "data_mb": nan_to_null(imports.schema["data_mb"])}
    )
    combined = imports.unionByName(
        joins.withColumn("log_name", F.lit("join")), allowMissingColumns=True
    )
    leading_columns = ["log_name", "timestamp"]
    return combined.select(
        *leading_columns,
        *(name for name in combined.columns if name not in leading_columns),
    )


def monthly_query_costs(
    imports: DataFrame, price_per_terabyte: float = 5.0
) -> DataFrame:
    """Aggregate runs, rows, megabytes, cost and exact p95 duration per statement and month.

    Queries that differ only in whitespace are grouped as one statement. Cost is null for sources
    that do not log data sizes.
    """
    group_keys = ["source", "statement", "month"]
    by_duration = (
        imports.withColumns(
            {
                "statement": F.trim(F.regexp_replace("query", r"\s+", " ")),
                "month": F.expr("trunc(CAST(timestamp AS DATE), 'month')"),
                "data_mb": nan_to_null(imports.schema["data_mb"]),
            }
        )
        .groupBy(*group_keys, "time_sec")
        .agg(
            F.expr("count(*) AS count"),
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(data_mb) AS data_mb"),
        )
    )
    return (
        with_cumulative_counts(by_duration, group_keys, "time_sec")
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(count) AS runs"),
            F.expr("sum(row_count) AS total_rows"),
            F.expr("sum(data_mb) AS total_mb"),
            (F.sum("data_mb") / MEGABYTES_PER_TERABYTE * price_per_terabyte).alias(
                "cost"
            ),
            quantile("time_sec", Fraction(95, 100)).alias("p95_time_sec"),
        )
    )


def detect_row_count_anomalies(
    imports: DataFrame, history_days: int = 14, min_runs: int = 3, factor: int = 2
) -> DataFrame:
    """Return reads whose row count differs from the same query's trailing mean by more than `factor` times.

    A single nightly query can dominate the log, so a sliding window per query would be skewed. Instead,
    each read emits a positive delta that applies just after its timestamp and a negative one
    `history_days` later; the running total of the deltas gives the history at any point in time.
    Query text can be long, so its fingerprint is used as the key.
    """
    reads = with_fingerprint(
        imports.select("source", "query", "timestamp", "row_count"), ["source", "query"]
    )
    join_keys = [*FINGERPRINT_COLUMNS, "timestamp"]
    delta_expr = f"stack(2, timestamp, 1, timestamp + INTERVAL {history_days:d} DAYS, -1) AS (timestamp, sign)"
    deltas = (
        reads.selectExpr(
            *FINGERPRINT_COLUMNS,
            "CAST(row_count AS DECIMAL(20)) AS row_count",
            delta_expr,
        )
        .groupBy(*join_keys)
        .agg(F.expr("sum(sign) AS runs"), F.expr("sum(sign * row_count) AS fetched"))
    )
    mean_rows_expr = "try_divide(double(fetched_before), runs_before) AS usual_rows"
    history = (
        with_running_totals(
            deltas, FINGERPRINT_COLUMNS, ["timestamp"], ["runs", "fetched"]
        )
        .filter(f"runs_before >= {min_runs:d}")
        .selectExpr(*join_keys, "runs_before AS history_runs", mean_rows_expr)
    )
    finding = F.when(F.col("row_count") < F.col("usual_rows") / factor, "too_few").when(
        F.col("row_count") > F.col("usual_rows") * factor, "too_many"
    )
    classified = (
        skew_safe_join(reads, history, join_keys)
        .drop(*FINGERPRINT_COLUMNS)
        .withColumn("finding", finding)
    )
    return classified.filter("finding IS NOT NULL")


def weekly_join_health(joins: DataFrame) -> DataFrame:
    """Report empty joins, joins larger than both inputs, and the duplicate rate per join key set and week."""
    key_set = F.expr(
        "array_join(array_sort(array_distinct(join_columns)), ',') AS key_set"
    )
    return joins.groupBy(
        key_set, truncate_to_week(F.col("timestamp")).alias("week")
    ).agg(
        F.expr("count(*) AS joins"),
        F.expr(
            "count_if(result_rows = 0 AND df1_rows > 0 AND df2_rows > 0) AS empty_joins"
        ),
        F.expr(
            "count_if(result_rows > greatest(df1_rows, df2_rows)) AS inflated_joins"
        ),
        F.expr("try_divide(sum(duplicated_rows), sum(result_rows)) AS duplicate_share"),
    )


def union_audit_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the import log and the join log into one audit trail."""
    return build_audit_trail(
        read_table(spark, data_dir, "import_logs"),
        read_table(spark, data_dir, "join_logs"),
    )


def import_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly volume, cost and duration of each stored query."""
    return monthly_query_costs(read_table(spark, data_dir, "import_logs"))


def import_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reads whose row count is less than half or more than twice the trailing two-week mean."""
    return detect_row_count_anomalies(read_table(spark, data_dir, "import_logs"))


def join_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report by week which join key sets produce empty, inflated or duplicated results."""
    return weekly_join_health(read_table(spark, data_dir, "join_logs"))
