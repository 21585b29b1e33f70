"""Table-level and row-level validation before loading, with a quarantine for invalid rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.names import find_missing_columns, require_columns
from shoptrail.functions.values import is_missing
from shoptrail.quality.profiling import union_table_reports
from shoptrail.session import run_concurrently, create_local_df
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.tables import read_table

# Columns that each table must have to be loaded.
REQUIRED_COLUMNS = {
    "transactions": ("visit_id", "visitor_id", "item_sku"),
    "order_details": ("Order_ID", "Customer_ID"),
    "import_logs": ("Source", "query", "rows"),
    "join_logs": (),
}

# Columns that must be populated for an order line to be booked.
REQUIRED_LINE_VALUES = ("Order_ID", "Customer_ID", "Product_ID", "Total_Amount")


def validate_table(df: DataFrame, required_columns: Sequence[str] = ()) -> DataFrame:
    """Check that a table has all `required_columns` and no missing values in any column.

    Returns a single-row report. Column names are case-sensitive. If a required column is absent,
    the table is not scanned.
    """
    if missing_columns := find_missing_columns(df, required_columns):
        schema = "missing_columns STRING, rows_with_missing BIGINT, is_valid BOOLEAN"
        return create_local_df(
            df.sparkSession, [(",".join(missing_columns), None, False)], schema
        )
    missing_summary = df.agg(
        F.count_if(is_missing(*df.schema)).alias("rows_with_missing")
    )
    return missing_summary.selectExpr(
        "'' AS missing_columns",
        "rows_with_missing",
        "rows_with_missing = 0 AS is_valid",
    )


def is_valid(df: DataFrame, required_columns: Sequence[str] = ()) -> bool:
    """Return whether the table passes `validate_table`, for use as a pre-write check."""
    return validate_table(df, required_columns).first().is_valid


def load_complete_rows(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    required_columns: Sequence[str],
    load_id: str,
) -> None:
    """Append rows with all `required_columns` populated to `table`, and the rest to `{table}_quarantine`.

    Quarantined rows keep all their columns and gain `missing_fields`. Loads are idempotent:
    rerunning a `load_id` replaces the rows it previously wrote.
    """
    require_columns(df, required_columns)
    is_incomplete = is_missing(*(df.schema[name] for name in required_columns))
    missing_fields = F.concat_ws(
        ",", *(F.when(is_missing(df.schema[name]), name) for name in required_columns)
    )
    rejected_df = df.filter(is_incomplete).withColumn("missing_fields", missing_fields)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(table, df.filter(~is_incomplete), label=load_id),
        lambda: warehouse.append(f"{table}_quarantine", rejected_df, label=load_id),
    )


def validate_before_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each flat raw table and report whether it can be loaded."""
    return union_table_reports(
        {
            table: validate_table(read_table(spark, data_dir, table), columns)
            for table, columns in REQUIRED_COLUMNS.items()
        }
    )


def load_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Load complete order details, quarantine the rest, and report each row's status and missing fields.

    `load_id` defaults to the data directory path.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    order_details = read_table(spark, data_dir, "order_details")
    load_complete_rows(
        warehouse,
        "order_details",
        order_details,
        REQUIRED_LINE_VALUES,
        load_id or str(data_dir).rstrip("/"),
    )
    line_columns = ("Line_ID AS line_id", "Updated_At AS updated_at")
    loaded_df = warehouse.read("order_details").selectExpr(
        *line_columns, "'loaded' AS status", "'' AS missing_fields"
    )
    return loaded_df.union(
        warehouse.read("order_details_quarantine").selectExpr(
            *line_columns, "'quarantined'", "missing_fields"
        )
    )
