"""The shop's raw tables. Each is stored in a data directory as `NAME.parquet`, either a file or a directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

# The fields of the web tracker's session export that the jobs use. Files may contain additional fields.
SESSION_SCHEMA = """
    fullVisitorId STRING,
    visitId BIGINT,
    visitStartTime BIGINT,
    trafficSource STRUCT<source: STRING, medium: STRING>,
    geoNetwork STRUCT<country: STRING>,
    device STRUCT<deviceCategory: STRING>,
    hits ARRAY<STRUCT<
        type: STRING,
        eventInfo: STRUCT<eventCategory: STRING, eventAction: STRING, eventLabel: STRING>,
        transaction: STRUCT<transactionId: STRING, transactionRevenue: BIGINT>,
        product: ARRAY<STRUCT<
            productSKU: STRING, v2ProductName: STRING, v2ProductCategory: STRING,
            productPrice: BIGINT, productQuantity: BIGINT>>>>,
    shard_date DATE
"""

# The session fields needed to classify a hit.
HIT_ACTION_FIELDS = ("hits.type", "hits.eventInfo.eventAction")

# Schema of the order warehouse's flat event feed.
FEED_SCHEMA = """
    event_timestamp_utc STRING, event_category STRING, event_action STRING, event_label STRING,
    item_sku STRING, item_name STRING, item_category STRING,
    item_category_l1 STRING, item_category_l2 STRING, item_category_l3 STRING,
    item_price BIGINT, item_quantity BIGINT, visitor_id STRING, visit_id BIGINT,
    traffic_source STRING, traffic_medium STRING, transaction_id STRING, transaction_revenue_currency BIGINT,
    user_country STRING, device_category STRING, loaded_at TIMESTAMP_NTZ
"""

RAW_TABLES = (
    "web_sessions",
    "transactions",
    "order_details",
    "import_logs",
    "join_logs",
)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a raw table."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, table))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event feed, `transactions`, with its declared schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, "transactions"))


def read_sessions(
    spark: SparkSession, data_dir: str, fields: Iterable[str] | None = None
) -> DataFrame:
    """Read the nested sessions from all shards using `build_session_schema(fields)`."""
    return spark.read.schema(build_session_schema(fields)).parquet(
        table_path(data_dir, "web_sessions")
    )


def build_session_schema(fields: Iterable[str] | None = None) -> StructType:
    """The declared session schema, cut down to dotted `fields` such as `hits.product.productSKU`.

    Spark does not prune through two levels of arrays, so a narrow read schema is what keeps long
    labels and names out of a scan that has no use for them.
    """
    schema = StructType.fromDDL(SESSION_SCHEMA)
    return (
        schema
        if fields is None
        else _prune_schema(schema, [field.split(".") for field in fields])
    )


def _prune_schema(data_type: DataType, paths: list[list[str]]) -> DataType:
    if [] in paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_schema(data_type.elementType, paths))
    if unknown_fields := {path[0] for path in paths} - set(data_type.names):
        raise ValueError(f"Sessions have no field {sorted(unknown_fields)}")
    pruned_schema = StructType()
    for field in data_type:
        if child_paths := [path[1:] for path in paths if path[0] == field.name]:
            pruned_schema.add(field.name, _prune_schema(field.dataType, child_paths))
    return pruned_schema
