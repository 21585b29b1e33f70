"""Build a product catalog from events in which a SKU's name, category and price change over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_purchase
from shoptrail.functions.text import placeholder_to_null
from shoptrail.functions.timestamps import truncate_to_week
from shoptrail.functions.values import all_not_null
from shoptrail.operators.components import find_connected_components
from shoptrail.operators.joins import skew_safe_join
from shoptrail.operators.ranking import first_per_group
from shoptrail.plans.order_model import IS_CATEGORISED, items, order_items
from shoptrail.session import materialize
from shoptrail.sources.events import read_events
from shoptrail.sources.tables import read_feed


def get_latest_attributes(events: DataFrame) -> DataFrame:
    """Return one row per SKU with its latest known name, category and price, each resolved independently."""
    attributes = {
        "item_name": placeholder_to_null(F.col("item_name")),
        "item_category": placeholder_to_null(F.col("item_category")),
        "item_price": F.col("item_price"),
    }
    variants = (
        events.filter(all_not_null("item_sku", "event_timestamp_utc"))
        .groupBy(
            "item_sku", *(column.alias(name) for name, column in attributes.items())
        )
        .agg(
            F.expr("min(event_timestamp_utc) AS first_seen"),
            F.expr("max(event_timestamp_utc) AS last_seen"),
        )
    )
    return variants.groupBy("item_sku").agg(
        *(
            F.expr(
                f"max(IF({name} IS NULL, NULL, struct(last_seen, {name}))).{name} AS {name}"
            )
            for name in attributes
        ),
        F.expr("min(first_seen) AS first_seen_at"),
        F.expr("max(last_seen) AS last_seen_at"),
    )


def build_price_periods(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per SKU. `valid_to` is exclusive, and null for the current price.

    The daily price is the mode, with ties going to the lowest. Windows run over one row per SKU and day.
    """
    daily_prices = first_per_group(
        events.filter(all_not_null("item_sku", "item_price", "event_timestamp_utc"))
        .groupBy(
            "item_sku", F.expr("CAST(event_timestamp_utc AS DATE) AS day"), "item_price"
        )
        .count(),
        ["item_sku", "day"],
        [F.desc("count"), "item_price"],
    )
    sku_window = Window.partitionBy("item_sku").orderBy("day")
    return (
        daily_prices.withColumn(
            "changes",
            ~F.lag("item_price").over(sku_window).eqNullSafe(F.col("item_price")),
        )
        .withColumn(
            "valid_from", F.expr("max(IF(changes, day, NULL))").over(sku_window)
        )
        .groupBy("item_sku", "valid_from", "item_price")
        .count()
        .selectExpr(
            "item_sku",
            "valid_from",
            "lead(valid_from) OVER (PARTITION BY item_sku ORDER BY valid_from) AS valid_to",
            "item_price",
            "count AS days_seen",
        )
    )


def with_price_as_of(ordered_items: DataFrame, price_periods: DataFrame) -> DataFrame:
    """Add the `item_price` from `build_price_periods` as of each item's order date, or null if there is none.

    Unlike a join to the item variants, this as-of join causes no fan-out. Periods are bucketed by
    week, so each item is checked against at most seven, however often its price has changed.
    """
    sku_weeks = ordered_items.select(
        "item_sku", truncate_to_week(F.col("order_date")).alias("week")
    ).distinct()
    weekly_prices = (
        skew_safe_join(sku_weeks, price_periods, ["item_sku"])
        .filter("valid_from < week + 7 AND (valid_to <= week) IS NOT TRUE")
        .groupBy("item_sku", "week")
        .agg(F.expr("collect_list(struct(valid_from, item_price)) AS prices"))
    )
    items_with_week = ordered_items.withColumn(
        "week", truncate_to_week(F.col("order_date"))
    )
    price_expr = "array_max(filter(prices, price -> price.valid_from <= order_date)).item_price AS item_price"
    return skew_safe_join(
        items_with_week, weekly_prices, ["item_sku", "week"], "left"
    ).selectExpr(*ordered_items.columns, price_expr)


def compute_variant_fanout(feed: DataFrame) -> DataFrame:
    """For each multi-variant SKU, count its variants, names, prices and the extra order lines a join on SKU creates."""
    feed = feed.filter("item_sku IS NOT NULL")
    variant_counts = (
        items(feed.filter(IS_CATEGORISED))
        .groupBy("item_sku")
        .agg(
            F.expr("count(*) AS variants"),
            F.expr("count(DISTINCT item_name) AS names"),
            F.expr("count(DISTINCT item_price) AS prices"),
        )
        .filter("variants > 1")
    )
    ordered_items = (
        feed.filter(is_purchase())
        .select("item_sku", "visit_id", "visitor_id")
        .distinct()
    )
    order_counts = ordered_items.groupBy("item_sku").agg(F.expr("count(*) AS orders"))
    joined = variant_counts.join(order_counts, "item_sku", "left").fillna({"orders": 0})
    return joined.selectExpr("*", "orders * (variants - 1) AS surplus_lines")


def group_skus_by_shared_name(feed: DataFrame) -> DataFrame:
    """Label each SKU with the smallest SKU and size of its connected component, linking SKUs by shared name.

    SKUs are linked only to the smallest SKU with the same name rather than pairwise, so the edge
    count stays linear even for very common names.
    """
    sku_names = materialize(
        feed.filter("item_sku != ''")
        .select("item_sku", placeholder_to_null(F.col("item_name")).alias("name"))
        .distinct()
    )
    min_sku_by_name = sku_names.groupBy("name").agg(F.expr("min(item_sku) AS smallest"))
    components = find_connected_components(
        skew_safe_join(sku_names, min_sku_by_name, ["name"]).select(
            "item_sku", "smallest"
        )
    )
    family_sizes = components.groupBy(F.expr("root AS family_id")).agg(
        F.expr("count(*) + 1 AS family_size")
    )
    sku_families = skew_safe_join(
        sku_names.select("item_sku").distinct(),
        components.toDF("item_sku", "root"),
        ["item_sku"],
        "left",
    )
    sku_families = sku_families.selectExpr(
        "item_sku", "coalesce(root, item_sku) AS family_id"
    )
    return skew_safe_join(sku_families, family_sizes, ["family_id"], "left").fillna(
        {"family_size": 1}
    )


def current_item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate item variants to one current row per SKU, so that joins on SKU do not fan out."""
    columns = [
        "item_sku",
        "item_name",
        "item_category",
        "item_price",
        "event_timestamp_utc",
    ]
    return get_latest_attributes(read_events(spark, data_dir, columns))


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each SKU's price periods from the events, so that orders can be priced as of their date."""
    return build_price_periods(
        read_events(spark, data_dir, ["item_sku", "item_price", "event_timestamp_utc"])
    )


def order_items_priced_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the catalog price in effect on each order item's order date."""
    return with_price_as_of(
        materialize(order_items(read_feed(spark, data_dir))),
        item_price_history(spark, data_dir),
    )


def join_fanout_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the order line fan-out caused by each SKU with multiple variants."""
    return compute_variant_fanout(read_feed(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKUs that share names, such as sizes and successor models, to report them as one product."""
    return group_skus_by_shared_name(read_feed(spark, data_dir))
