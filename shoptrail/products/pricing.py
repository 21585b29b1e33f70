"""Measure the effect of price changes on product purchases."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_purchase
from shoptrail.functions.values import all_not_null
from shoptrail.operators.joins import skew_safe_join
from shoptrail.session import materialize
from shoptrail.sources.events import read_events


def compute_price_change_lifts(events: DataFrame, span_days: int = 14) -> DataFrame:
    """Return each change in a SKU's daily price, with purchase counts for the `span_days` before and after.

    The change date counts as after. The daily price is the mode, with ties going to the lowest.
    `lift` is the SKU's purchase growth divided by that of all other SKUs, which controls for
    shop-wide trends. Each window partition has one row per day.
    """
    mode_price_expr = "min(IF(item_price IS NULL, NULL, struct(-events, item_price))).item_price AS new_price"
    sku_daily = materialize(
        events.filter(all_not_null("item_sku", "event_timestamp_utc"))
        .groupBy(
            "item_sku",
            F.expr("unix_date(CAST(event_timestamp_utc AS DATE)) AS day"),
            "item_price",
        )
        .agg(F.expr("count(*) AS events"), F.count_if(is_purchase()).alias("purchases"))
        .groupBy("item_sku", "day")
        .agg(F.expr(mode_price_expr), F.expr("sum(purchases) AS purchases"))
    )

    def build_rolling_sums(window: WindowSpec, prefix: str) -> dict[str, Column]:
        frames = {
            "before": window.rangeBetween(-span_days, -1),
            "after": window.rangeBetween(0, span_days - 1),
        }
        return {
            f"{prefix}_{period}": F.coalesce(F.sum("purchases").over(frame), F.lit(0))
            for period, frame in frames.items()
        }

    shop_daily = sku_daily.groupBy("day").agg(F.expr("sum(purchases) AS purchases"))
    shop_daily = shop_daily.withColumns(
        build_rolling_sums(Window.orderBy("day"), "shop")
    ).drop("purchases")
    sku_window = Window.partitionBy("item_sku").orderBy("day")
    old_price = F.last("new_price", ignorenulls=True).over(
        sku_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    price_changes = sku_daily.withColumns(
        {"old_price": old_price, **build_rolling_sums(sku_window, "purchases")}
    ).filter("old_price != new_price")
    baseline_growth_expr = (
        "try_divide(shop_after - purchases_after, shop_before - purchases_before)"
    )
    return skew_safe_join(price_changes, shop_daily, ["day"]).selectExpr(
        "item_sku",
        "date_from_unix_date(day) AS change_date",
        "old_price",
        "new_price",
        "purchases_before",
        "purchases_after",
        f"try_divide(try_divide(purchases_after, purchases_before), {baseline_growth_expr}) AS lift",
    )


def price_change_effect(
    spark: SparkSession, data_dir: str, span_days: int = 14
) -> DataFrame:
    """Report the purchase lift of each price change relative to the rest of the shop, to evaluate promotions."""
    columns = ["item_sku", "item_price", "event_action", "event_timestamp_utc"]
    return compute_price_change_lifts(read_events(spark, data_dir, columns), span_days)
