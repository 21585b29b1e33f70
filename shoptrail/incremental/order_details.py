"""Maintain the latest version of each order line as corrections arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.names import lowercase_columns
from shoptrail.functions.values import nan_to_null
from shoptrail.operators.ranking import first_per_group
from shoptrail.plans.order_detail_loads import updated_before
from shoptrail.sinks.merge import MergedTable
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.tables import read_table

LINES_TABLE = "order_details_current"

# The latest version of a line is the one that sorts highest on these columns. Nulls sort lowest.
VERSION_ORDER = ("updated_at", "total_amount", "product_id", "quantity")

# Adjacent line ids share a partition, so a day's inserts and updates touch few of the 256 partitions.
_LINE_BLOCK_EXPR = "int(pmod(line_id DIV 1000000, 256)) AS line_block"


def upsert_lines(warehouse: Warehouse, details: DataFrame) -> None:
    """Upsert order lines, replacing the entire row with its latest version. Batches may arrive in any order."""

    def select_latest_versions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return first_per_group(
            existing.unionByName(incoming),
            ["line_id"],
            [F.desc(name) for name in VERSION_ORDER],
        )

    details = lowercase_columns(details)
    updates = details.select(
        *(nan_to_null(field).alias(field.name) for field in details.schema),
        F.expr(_LINE_BLOCK_EXPR)
    )
    table = MergedTable(warehouse, LINES_TABLE, "line_block")
    table.merge(table.next_batch(), updates, select_latest_versions)


def upsert_order_details(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    recent_since: str = "2023-06-01",
) -> DataFrame:
    """Upsert recent order details first so that they are available sooner, then the older ones."""
    warehouse = warehouse or Warehouse.scratch(spark)
    details = read_table(spark, data_dir, "order_details")
    upsert_lines(warehouse, details.filter(~updated_before(recent_since)))
    upsert_lines(warehouse, details.filter(updated_before(recent_since)))
    return warehouse.read(LINES_TABLE).select("line_id", *VERSION_ORDER)
