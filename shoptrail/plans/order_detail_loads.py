"""Load fetched order details into warehouse tables and CSV exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.names import lowercase_columns
from shoptrail.sinks.csv_files import read_csv, write_csv
from shoptrail.sinks.table_writer import append_rows
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.tables import read_table

EXPORT_COLUMNS = (
    "Line_ID",
    "Customer_ID",
    "Product_ID",
    "Quantity",
    "Total_Amount",
    "Updated_At",
    "Note",
)


def updated_before(cutoff: str) -> Column:
    """Return whether an order line version was updated before `cutoff`; false if its timestamp is null."""
    return F.coalesce(
        F.col("Updated_At") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False)
    )


def append_as_text_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    writes: int = 2,
) -> DataFrame:
    """Write the order details to an all-string table. The first write creates it and later writes append."""
    warehouse = warehouse or Warehouse.scratch(spark)
    details = read_table(spark, data_dir, "order_details")
    for _ in range(writes):
        append_rows(warehouse, "order_details_text", details)
    return warehouse.read("order_details_text")


def append_csv_export(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    folder: str | None = None,
    new_since: str = "2023-06-01",
) -> DataFrame:
    """Export the order details updated before `new_since` to CSV, append the rest and read the export back."""
    folder = folder or (warehouse or Warehouse.scratch(spark)).work_folder(
        "exports", "order_details"
    )
    details = lowercase_columns(
        read_table(spark, data_dir, "order_details").select(*EXPORT_COLUMNS)
    )
    details = details.withColumn("customer_id", F.col("customer_id").cast("string"))
    write_csv(details.filter(updated_before(new_since)), folder)
    write_csv(details.filter(~updated_before(new_since)), folder, append=True)
    return read_csv(spark, folder, details.schema)
