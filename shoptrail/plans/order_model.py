"""Order and item tables, built from the order warehouse's event feed or from the flat event table.

An order is a visit with a purchase. Visit ids are not unique across visitors, so an order is always
identified by the composite key (`order_id`, `user_id`).
"""

import re
from dataclasses import asdict
from os import PathLike
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import TrackingConfig, is_purchase
from shoptrail.functions.timestamps import to_utc
from shoptrail.functions.values import all_not_null
from shoptrail.operators.joins import fan_out_join, skew_safe_join
from shoptrail.operators.ranking import first_per_group, weighted_sample_key
from shoptrail.quality.profiling import union_table_reports, shape
from shoptrail.session import run_concurrently
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.sql_files import load_sql
from shoptrail.sources.tables import read_feed

STORED_SQL_DIR = Path(__file__).parent / "stored"

ORDER_KEY = ("order_date", "order_id", "user_id")
ITEM_COLUMNS = (
    "item_sku",
    "item_name",
    "item_category_l1",
    "item_category_l2",
    "item_category_l3",
    "item_price",
)
ORDER_TABLES = ("orders", "items", "orders_items", "orders_items_all")
IS_CATEGORISED = "item_category_l1 != ''"

_TRAILING_SEMICOLON_PATTERN = re.compile(
    r"^(?:(?!--).)*;(?:\s|--.*+|(?>/\*[\s\S]*?\*/))*+\Z", re.MULTILINE
)


def cart_rows(feed: DataFrame, tracking: TrackingConfig | None = None) -> DataFrame:
    """Filter the feed to purchases and add the `ORDER_KEY` columns. A malformed purchase timestamp fails the job."""
    return feed.filter(is_purchase(tracking)).withColumns(
        {
            "order_date": to_utc(feed, "event_timestamp_utc").cast("date"),
            "order_id": F.col("visit_id"),
            "user_id": F.col("visitor_id"),
        }
    )


def orders(feed: DataFrame, tracking: TrackingConfig | None = None) -> DataFrame:
    """Sum cart revenue per date, visit and visitor. Rows are not deduplicated."""
    return (
        cart_rows(feed, tracking)
        .groupBy(*ORDER_KEY)
        .agg(F.expr("sum(transaction_revenue_currency) AS revenue_sum"))
    )


def aggregate_visit_revenue(feed: DataFrame) -> DataFrame:
    """Sum `order_revenue` across dates for each visit with a purchase and non-null ids. Null revenue counts as 0."""
    purchases = feed.filter(is_purchase()).filter(
        all_not_null("visit_id", "visitor_id")
    )
    revenue = F.expr("sum(coalesce(transaction_revenue_currency, 0)) AS order_revenue")
    return purchases.groupBy("visit_id", "visitor_id").agg(revenue)


def items(feed: DataFrame) -> DataFrame:
    """Return the distinct item variants (SKU, name, category and price) across all events. A SKU can have several."""
    return feed.select(*ITEM_COLUMNS).distinct()


def order_items(feed: DataFrame, tracking: TrackingConfig | None = None) -> DataFrame:
    """Return the distinct SKUs in each order's cart."""
    return cart_rows(feed, tracking).select(*ORDER_KEY, "item_sku").distinct()


def build_order_lines(variants: DataFrame, order_skus: DataFrame) -> DataFrame:
    """Left join categorised variants to orders on SKU. Variants with no orders appear once, with null order keys.

    Spark cannot split skewed partitions on the nullable side of an outer join, which is where a
    best-selling SKU causes skew. The equivalent union of an inner join and an anti join can be split.
    """
    categorised = variants.filter(IS_CATEGORISED)
    sold = fan_out_join(order_skus, categorised, ["item_sku"])
    unsold = skew_safe_join(
        categorised, order_skus.select("item_sku").distinct(), ["item_sku"], "anti"
    )
    return sold.unionByName(unsold, allowMissingColumns=True).select(
        *ORDER_KEY, *ITEM_COLUMNS
    )


def get_first_categories(feed: DataFrame, seed: int = 0) -> DataFrame:
    """Return the second-level category of each visit's earliest categorised row.

    The rows of a visit usually share one timestamp. Ties are broken uniformly at random, so each
    category is weighted by its row count. The result is deterministic for a given seed.
    """
    candidates = (
        feed.filter(IS_CATEGORISED)
        .groupBy("visit_id", "visitor_id", "event_timestamp_utc", "item_category_l2")
        .count()
        .select(
            to_utc(feed, "event_timestamp_utc").alias("timestamp"),
            F.expr("visit_id AS order_id"),
            F.expr("visitor_id AS user_id"),
            "item_category_l2",
            weighted_sample_key(
                ["visit_id", "visitor_id", "event_timestamp_utc", "item_category_l2"],
                F.col("count"),
                seed,
            ).alias("draw"),
        )
    )
    order_by = [F.asc_nulls_last("timestamp"), "draw", "item_category_l2"]
    return first_per_group(candidates, ["order_id", "user_id"], order_by).drop("draw")


def store_order_lines(
    warehouse: Warehouse, feed: DataFrame, tracking: TrackingConfig | None = None
) -> DataFrame:
    """Overwrite the `items` and `orders_items` tables, then rebuild `orders_items_all` from them."""
    variants, order_skus = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace("items", items(feed)),
        lambda: warehouse.replace("orders_items", order_items(feed, tracking)),
    )
    return warehouse.replace(
        "orders_items_all", build_order_lines(variants, order_skus)
    )


def store_order_model(
    warehouse: Warehouse, feed: DataFrame, tracking: TrackingConfig | None = None
) -> None:
    """Overwrite all four `ORDER_TABLES`."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace("orders", orders(feed, tracking)),
        lambda: store_order_lines(warehouse, feed, tracking),
    )


def run_script(
    warehouse: Warehouse, path: str | PathLike, tracking: TrackingConfig | None = None
) -> None:
    """Run the statements of a Spark SQL file sequentially in the warehouse's namespace, stopping at the first error.

    The shop's `TrackingConfig` is bound to the array parameters `:hit_types`, `:view_actions` and `:purchase_actions`.
    """
    sql_params = {
        name: list(values)
        for name, values in asdict(tracking or TrackingConfig.current()).items()
    }
    script = load_sql(path)
    # A statement must end in exactly one semicolon, and the script may already have one before trailing comments.
    terminator = "" if _TRAILING_SEMICOLON_PATTERN.search(script) else ";"
    # Spark collects the result of a block's last query, so end with a trivial one.
    warehouse.execute(f"BEGIN\n{script}\n{terminator}\nSELECT 1;\nEND", sql_params)


def build_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the `orders` table with cart revenue per date, visit and visitor."""
    return (warehouse or Warehouse.scratch(spark)).replace(
        "orders", orders(read_feed(spark, data_dir))
    )


def build_items(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the `items` table with the distinct item variants in the feed."""
    return (warehouse or Warehouse.scratch(spark)).replace(
        "items", items(read_feed(spark, data_dir))
    )


def build_orders_items(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the `orders_items` bridge table, which links orders to their SKUs."""
    return (warehouse or Warehouse.scratch(spark)).replace(
        "orders_items", order_items(read_feed(spark, data_dir))
    )


def build_orders_items_all(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the order-line table `orders_items_all` and its two upstream tables."""
    return store_order_lines(
        warehouse or Warehouse.scratch(spark), read_feed(spark, data_dir)
    )


def first_category_per_order(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return the first category seen in each visit, breaking ties at random."""
    return get_first_categories(read_feed(spark, data_dir), seed)


def run_order_model_script(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    script: str | PathLike = STORED_SQL_DIR / "order_model.sql",
) -> DataFrame:
    """Rebuild the four order tables with a stored SQL script, and report their shapes."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.link("transactions", read_feed(spark, data_dir))
    run_script(warehouse, script)
    return union_table_reports(
        {table: shape(warehouse.read(table)) for table in ORDER_TABLES}
    )
