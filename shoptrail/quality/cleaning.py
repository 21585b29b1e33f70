"""Data cleaning for all-null columns, duplicates from reruns, and manually entered numbers and timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.names import quoted
from shoptrail.functions.text import try_parse_integer
from shoptrail.functions.timestamps import format_timestamp
from shoptrail.functions.values import (
    FINGERPRINT_COLUMNS,
    nan_to_null,
    with_fingerprint,
)
from shoptrail.operators.joins import skew_safe_join
from shoptrail.session import materialize, create_local_df
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.tables import read_feed, read_table


def value_counts(df: DataFrame) -> dict[str, int]:
    """Count the non-null, non-NaN values in each column, preserving column order."""
    return dict(
        zip(
            df.columns,
            df.agg(*(F.count(nan_to_null(field)) for field in df.schema)).first(),
        )
    )


def deduplicate_across_loads(
    df: DataFrame, load_column: str = "loaded_at"
) -> DataFrame:
    """Drop rows already present in an earlier load, without deduplicating within a load.

    The lookup holds only fingerprints seen in multiple loads, usually a small fraction of the table.
    Rows are never collected per fingerprint, so any number of duplicates is safe.
    """
    fingerprinted = with_fingerprint(
        df, [name for name in df.columns if name != load_column]
    )
    quoted_load_column = quoted(load_column)
    reloaded_fingerprints = materialize(
        fingerprinted.groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            F.expr(f"min({quoted_load_column}) AS _first_load"),
            F.expr(f"max({quoted_load_column}) AS _last_load"),
        )
        .filter("_first_load < _last_load")
        .drop("_last_load")
    )
    joined = skew_safe_join(
        fingerprinted, reloaded_fingerprints, FINGERPRINT_COLUMNS, "left"
    )
    return joined.filter(f"({quoted_load_column} > _first_load) IS NOT TRUE").drop(
        *FINGERPRINT_COLUMNS, "_first_load"
    )


def drop_all_null_columns(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    table: str = "order_details",
) -> DataFrame:
    """Write a table to `{table}_trimmed` without its all-null columns, and return a per-column report."""
    df = read_table(spark, data_dir, table)
    counts = value_counts(df)
    warehouse = warehouse or Warehouse.scratch(spark)
    target_table = f"{table}_trimmed"
    if populated_columns := [quoted(name) for name, count in counts.items() if count]:
        warehouse.replace(target_table, df.select(*populated_columns))
    elif warehouse.exists(target_table):
        # A table needs at least one column, so truncate the existing table and keep its schema.
        warehouse.replace(
            target_table,
            create_local_df(spark, [], warehouse.schema_of(target_table).toDDL()),
        )
    report = [
        (name, position, count, count > 0)
        for position, (name, count) in enumerate(counts.items(), 1)
    ]
    return create_local_df(
        spark,
        report,
        "column_name STRING, position INT, value_count BIGINT, kept BOOLEAN",
    )


def remove_reloaded_rows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate the event feed across loads into `transactions_cleaned`, and report row counts per load."""
    feed = read_feed(spark, data_dir)
    cleaned = (warehouse or Warehouse.scratch(spark)).replace(
        "transactions_cleaned", deduplicate_across_loads(feed)
    )
    return (
        feed.selectExpr("loaded_at", "false AS kept")
        .union(cleaned.selectExpr("loaded_at", "true"))
        .groupBy("loaded_at")
        .agg(
            F.expr("count_if(NOT kept) AS rows_loaded"),
            F.expr("count_if(kept) AS rows_kept"),
        )
        .selectExpr(
            "loaded_at",
            "rows_loaded",
            "rows_loaded - rows_kept AS rows_removed",
            "rows_kept",
        )
    )


def safe_cast_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast manually entered order line quantities to integers, flagging failed casts."""
    order_lines = read_table(spark, data_dir, "order_details").selectExpr(
        "Line_ID AS line_id", "Quantity AS quantity_text"
    )
    order_lines = order_lines.withColumn(
        "quantity", try_parse_integer(F.col("quantity_text"))
    )
    return order_lines.selectExpr(
        "*", "quantity IS NULL AND quantity_text IS NOT NULL AS cast_failed"
    )


def format_iso_timestamps(
    spark: SparkSession, data_dir: str, run_time: str = "2023-08-01 00:00:00"
) -> DataFrame:
    """Normalize order line payment timestamps, defaulting to `run_time` when null or empty."""
    order_lines = read_table(spark, data_dir, "order_details").selectExpr(
        "Line_ID AS line_id", "Paid_At AS paid_at"
    )
    order_lines = order_lines.withColumn(
        "formatted",
        format_timestamp(F.col("paid_at"), F.lit(run_time).cast("timestamp_ntz")),
    )
    status_expr = """
        CASE WHEN paid_at IS NULL OR paid_at = '' THEN 'defaulted'
             WHEN formatted IS NULL THEN 'invalid'
             ELSE 'parsed' END
    """
    return order_lines.withColumn("status", F.expr(status_expr))
