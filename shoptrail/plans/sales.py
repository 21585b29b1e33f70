"""The sales table: booked order lines joined to their originating visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_view
from shoptrail.functions.names import lowercase_columns
from shoptrail.functions.text import normalise_join_key
from shoptrail.functions.values import nan_to_null
from shoptrail.incremental.order_details import VERSION_ORDER
from shoptrail.operators.joins import skew_safe_join
from shoptrail.operators.ranking import first_per_group
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.events import flatten
from shoptrail.sources.tables import HIT_ACTION_FIELDS, read_sessions, read_table

SALES_TABLE = "sales"
SESSION_INPUT_FIELDS = (
    "fullVisitorId",
    "visitId",
    "visitStartTime",
    "trafficSource",
    "shard_date",
)

_VISIT_KEYS = ["visit", "customer"]


def build_booked_sales(details: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the latest version of each order line, with the visitor and channel of its visit's latest session.

    The booking system stores both ids as numbers, so leading zeros in visitor ids are ignored when joining.
    `viewed` is true if the product was viewed in any session of the visit. Sessions are deduplicated to one
    row per visit, and views to one per visit and product, so the joins cannot fan out order lines.
    """
    version_cols = (*VERSION_ORDER, "order_id", "customer_id")
    details = lowercase_columns(details).select("line_id", *version_cols)
    versions = details.select(
        *(nan_to_null(field).alias(field.name) for field in details.schema)
    )
    join_keys = (
        normalise_join_key(F.col(name), details.schema[name].dataType)
        for name in ("order_id", "customer_id")
    )
    order_lines = first_per_group(
        versions, ["line_id"], [F.desc(name) for name in version_cols]
    )
    order_lines = order_lines.withColumns(
        dict(zip(_VISIT_KEYS, join_keys))
    ).withColumnRenamed("product_id", "item_sku")

    customer_key = F.regexp_extract("fullVisitorId", r"\A0*([0-9]+)\z", 1)
    sessions = sessions.withColumns(
        {"visit": F.col("visitId").cast("string"), "customer": customer_key}
    )
    channels = sessions.selectExpr(
        *_VISIT_KEYS,
        "visitStartTime",
        "shard_date",
        "fullVisitorId AS user_id",
        "trafficSource.source AS traffic_source",
        "trafficSource.medium AS traffic_medium",
    )
    latest_sessions = first_per_group(
        channels,
        _VISIT_KEYS,
        [F.desc(name) for name in channels.columns if name not in _VISIT_KEYS],
    )
    view_events = flatten(sessions, [*_VISIT_KEYS, "item_sku", "event_action"]).filter(
        is_view()
    )
    viewed_items = view_events.selectExpr(
        *_VISIT_KEYS, "item_sku", "true AS viewed"
    ).distinct()
    joined = skew_safe_join(
        skew_safe_join(order_lines, latest_sessions, _VISIT_KEYS, "left"),
        viewed_items,
        [*_VISIT_KEYS, "item_sku"],
        "left",
    )
    output_cols = (
        "line_id",
        "item_sku",
        "total_amount",
        "user_id",
        "traffic_source",
        "traffic_medium",
        "viewed",
    )
    return joined.select(*output_cols).fillna({"viewed": False})


def link_booked_lines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the `sales` table with each booked line's latest amount, channel and `viewed` flag."""
    sessions = read_sessions(
        spark,
        data_dir,
        [*SESSION_INPUT_FIELDS, *HIT_ACTION_FIELDS, "hits.product.productSKU"],
    )
    sales = build_booked_sales(read_table(spark, data_dir, "order_details"), sessions)
    return (warehouse or Warehouse.scratch(spark)).replace(SALES_TABLE, sales)
