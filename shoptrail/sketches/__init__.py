"""Mergeable sketches for approximating aggregations that would otherwise require a large shuffle."""
