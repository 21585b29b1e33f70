"""Tracking configuration and predicates that identify events, views and purchases."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Spark config keys that let a shop override the tracking names for all jobs. Values are comma-separated lists.
TRACKING_CONFIG_KEYS = {
    "hit_types": "spark.shoptrail.hitTypes",
    "view_actions": "spark.shoptrail.viewActions",
    "purchase_actions": "spark.shoptrail.purchaseActions",
}


@dataclass(frozen=True)
class TrackingConfig:
    """Tracker hit types and action names to report on. Values are matched exactly."""

    hit_types: Sequence[str] = ("EVENT",)
    view_actions: Sequence[str] = ("Quickview Click", "Product Click")
    purchase_actions: Sequence[str] = ("Add to Cart",)

    @classmethod
    def current(cls, **overrides: Sequence[str] | None) -> TrackingConfig:
        """Resolve each field from `overrides`, then the session's `TRACKING_CONFIG_KEYS`, then the defaults."""
        conf = SparkSession.active().conf
        raw_config = {
            name: conf.get(key, "") for name, key in TRACKING_CONFIG_KEYS.items()
        }
        parsed_config = {
            name: text.split(",") for name, text in raw_config.items() if text
        }
        return cls(
            **parsed_config
            | {name: values for name, values in overrides.items() if values is not None}
        )


def is_view(tracking: TrackingConfig | None = None) -> Column:
    """Return whether a flattened event is a product view."""
    return F.col("event_action").isin(
        *(tracking or TrackingConfig.current()).view_actions
    )


def is_purchase(tracking: TrackingConfig | None = None) -> Column:
    """Return whether a flattened event is a purchase, which by default means an add-to-cart action."""
    return F.col("event_action").isin(
        *(tracking or TrackingConfig.current()).purchase_actions
    )


def purchase_flag(tracking: TrackingConfig | None = None) -> Column:
    """Return 1 for a purchase and 0 for any other event, including one with a null action."""
    return F.when(is_purchase(tracking), 1).otherwise(0)


def is_event_hit(hit: Column) -> Column:
    """Return whether a hit in a nested session has one of the configured hit types."""
    return hit["type"].isin(*TrackingConfig.current().hit_types)


def is_view_hit(hit: Column) -> Column:
    """Return whether a hit in a nested session is a product view."""
    return is_event_hit(hit) & hit["eventInfo"]["eventAction"].isin(
        *TrackingConfig.current().view_actions
    )


def is_purchase_hit(hit: Column) -> Column:
    """Return whether a hit in a nested session is a purchase."""
    return is_event_hit(hit) & hit["eventInfo"]["eventAction"].isin(
        *TrackingConfig.current().purchase_actions
    )


def session_has_purchase() -> Column:
    """Return whether any hit in a nested session is a purchase. The result is never null."""
    return F.coalesce(F.exists("hits", is_purchase_hit), F.lit(False))
