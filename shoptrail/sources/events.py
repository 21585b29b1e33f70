"""Flatten nested sessions into events, with one row per product in each event hit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import TrackingConfig
from shoptrail.functions.text import category_level
from shoptrail.functions.timestamps import from_epoch_seconds
from shoptrail.sources.tables import read_sessions

# Maps each event column, in output order, to its source fields in the session schema.
EVENT_FIELDS = {
    "event_timestamp_utc": ("visitStartTime",),
    "event_category": ("hits.eventInfo.eventCategory",),
    "event_action": ("hits.eventInfo.eventAction",),
    "event_label": ("hits.eventInfo.eventLabel",),
    "item_sku": ("hits.product.productSKU",),
    "item_name": ("hits.product.v2ProductName",),
    "item_category": ("hits.product.v2ProductCategory",),
    "item_category_l1": ("hits.product.v2ProductCategory",),
    "item_category_l2": ("hits.product.v2ProductCategory",),
    "item_category_l3": ("hits.product.v2ProductCategory",),
    "item_price": ("hits.product.productPrice",),
    "item_quantity": ("hits.product.productQuantity",),
    "visitor_id": ("fullVisitorId",),
    "visit_id": ("visitId",),
    "traffic_source": ("trafficSource.source",),
    "traffic_medium": ("trafficSource.medium",),
    "transaction_id": ("hits.transaction.transactionId",),
    "transaction_revenue_currency": (
        "hits.eventInfo.eventAction",
        "hits.product.productPrice",
        "hits.transaction.transactionRevenue",
    ),
    "user_country": ("geoNetwork.country",),
    "device_category": ("device.deviceCategory",),
}
EVENT_COLUMNS = tuple(EVENT_FIELDS)

# Transforms for columns derived from a single field. All other columns except revenue are copied unchanged.
_COLUMN_TRANSFORMS = {
    "event_timestamp_utc": from_epoch_seconds,
    "item_category_l1": lambda path: category_level(path, 1),
    "item_category_l2": lambda path: category_level(path, 2),
    "item_category_l3": lambda path: category_level(path, 3),
}


def flatten(
    sessions_df: DataFrame,
    columns: Sequence[str] = EVENT_COLUMNS,
    products_only: bool = False,
    tracking: TrackingConfig | None = None,
) -> DataFrame:
    """Explode batch or streaming sessions into flat events without a shuffle.

    Every event uses the visit start time as its timestamp. A hit without products yields one row with null
    item columns unless `products_only` is set. For purchases, revenue is the unit price regardless of
    quantity; otherwise the hit's total revenue is repeated on each of its rows. `columns` may also include
    session-level columns such as `shard_date`. `tracking` defines the hit types and purchase actions.
    """
    tracking = tracking or TrackingConfig.current()
    explode_products = F.explode if products_only else F.explode_outer
    return (
        sessions_df.withColumn("hit", F.explode("hits"))
        .filter(F.col("hit.type").isin(*tracking.hit_types))
        .withColumn("product", explode_products("hit.product"))
        .select(*(_build_event_column(name, tracking) for name in columns))
    )


def get_required_session_fields(columns: Sequence[str]) -> list[str]:
    """Return the session fields that `flatten` needs to build the given event columns."""
    return [
        "hits.type",
        "hits.product.productSKU",
        *(field for name in columns for field in _get_source_fields(name)),
    ]


def read_events(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = EVENT_COLUMNS,
    products_only: bool = False,
) -> DataFrame:
    """Read raw sessions as flat events, scanning only the nested fields required for `columns`."""
    return flatten(
        read_sessions(spark, data_dir, get_required_session_fields(columns)),
        columns,
        products_only,
    )


def _get_source_fields(name: str) -> tuple[str, ...]:
    return EVENT_FIELDS.get(name, (name,))


def _build_event_column(name: str, tracking: TrackingConfig) -> Column:
    fields = [
        field.replace("hits.product.", "product.").replace("hits.", "hit.")
        for field in _get_source_fields(name)
    ]
    if name == "transaction_revenue_currency":
        action, unit_price, hit_revenue = map(F.expr, fields)
        return (
            F.when(action.isin(*tracking.purchase_actions), unit_price)
            .otherwise(hit_revenue)
            .alias(name)
        )
    if name in _COLUMN_TRANSFORMS:
        return _COLUMN_TRANSFORMS[name](*map(F.expr, fields)).alias(name)
    return F.expr(f"{fields[0]} AS {name}")
