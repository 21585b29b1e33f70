"""Test sketch estimates against exact counts on inputs large enough to force approximation."""

from bisect import bisect_left, bisect_right

import pytest

from shoptrail.sketches.distributions import (
    approx_hot_join_keys,
    approx_order_value_quantiles,
    find_heavy_hitters,
)
from shoptrail.sketches.reach import (
    REACH_TABLE,
    approx_audience_overlap,
    approx_channel_reach,
    audience_overlaps,
    daily_reach_sketches,
    estimate_reach_by_period,
)
from shoptrail.sources.tables import read_table, table_path
from tests.brute_force import group_by_key
from tests.compare import assert_same_rows, connect_duckdb, collect_rows
from tests.shop import SECONDS_PER_DAY, MAY_FIRST


@pytest.fixture(scope="module")
def crowd_dir(spark, tmp_path_factory):
    """Write a single file of sessions drawn from 200,000 synthetic visitors across three traffic mediums."""
    data_dir = str(tmp_path_factory.mktemp("crowd"))
    spark.range(0, 400_000, 1, 1).selectExpr(
        "string(pmod(hash(id), 200000)) AS fullVisitorId",
        f"{MAY_FIRST} + (id % 10 - 2) * {SECONDS_PER_DAY} AS visitStartTime",
        "named_struct('medium', string(least(id % 7, 2))) AS trafficSource",
    ).write.parquet(table_path(data_dir, "web_sessions"))
    return data_dir


@pytest.mark.parametrize("tables", ["odd_dir", "crowd_dir"])
def test_reach_is_within_five_percent_and_sketch_size_is_bounded(
    spark, warehouse, request, tables
):
    data_dir = request.getfixturevalue(tables)
    exact = connect_duckdb(data_dir).execute(
        """SELECT period, date_trunc(period, make_timestamp(visitStartTime * 1000000))::DATE, trafficSource.medium,
                  count(DISTINCT fullVisitorId)
           FROM web_sessions, unnest(['day', 'week', 'month']) AS periods(period)
           WHERE fullVisitorId IS NOT NULL AND visitStartTime IS NOT NULL GROUP BY ALL"""
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(approx_channel_reach(spark, data_dir, warehouse))
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact.fetchall()}, rel=0.05
    )
    assert (
        warehouse.read(REACH_TABLE).selectExpr("max(length(sketch))").first()[0]
        < 17_000
    )


@pytest.mark.parametrize("tables", ["odd_dir", "crowd_dir"])
def test_audience_overlap_error_is_within_five_percent_of_union(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    visitors = connect_duckdb(data_dir).execute(
        "SELECT DISTINCT trafficSource.medium, fullVisitorId FROM web_sessions"
    )
    audiences = {
        medium: set(ids)
        for medium, ids in group_by_key(
            row for row in visitors.fetchall() if None not in row
        ).items()
    }
    result = collect_rows(approx_audience_overlap(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (a, b) for a in audiences for b in audiences if a < b
    )
    for a, b, union_size, intersection_size in result:
        exact = len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b])
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=0.05 * exact[0]
        )


@pytest.mark.parametrize(
    "estimate",
    [audience_overlaps, lambda df: estimate_reach_by_period(daily_reach_sketches(df))],
)
def test_estimates_ignore_duplicates_and_row_order(spark, crowd_dir, estimate):
    sessions = read_table(spark, crowd_dir, "web_sessions")
    assert_same_rows(
        estimate(sessions.union(sessions).repartition(5)), estimate(sessions)
    )


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_percentiles_are_observed_values_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    orders = connect_duckdb(data_dir).execute(
        """SELECT user_country, sum(transaction_revenue_currency) AS value FROM transactions
           WHERE event_action = 'Add to Cart' AND visit_id IS NOT NULL AND visitor_id IS NOT NULL
           GROUP BY user_country, visit_id, visitor_id HAVING value IS NOT NULL ORDER BY value"""
    )
    values = group_by_key(orders.fetchall())
    result = collect_rows(approx_order_value_quantiles(spark, data_dir))
    assert len(result) == 5 * len(values)
    for country, percentile, n, value in result:
        min_rank = bisect_left(values[country], value) + 1
        max_rank = bisect_right(values[country], value)
        assert n == len(values[country]) and min_rank <= max_rank
        assert (
            min_rank - (n / 100 + 1) <= n * percentile / 100 <= max_rank + (n / 100 + 1)
        )


def test_hot_join_keys_match_exact_counts_within_tolerance(spark, medium_dir):
    query = (
        "SELECT visitor_id, visit_id::VARCHAR AS visit_id, item_sku FROM transactions"
    )
    feed = connect_duckdb(medium_dir).execute(query).df()
    counts = {
        (name, value): n
        for name in feed
        for value, n in feed[name].value_counts().items()
    }
    estimates = {
        row[:2]: row[2] for row in collect_rows(approx_hot_join_keys(spark, medium_dir))
    }
    assert {key for key, n in counts.items() if n >= 0.01 * len(feed)} <= set(estimates)
    assert all(
        counts[key] >= 0.005 * len(feed) >= abs(n - counts[key])
        for key, n in estimates.items()
    )


def test_finds_one_percent_heavy_hitter_in_high_cardinality_column(spark):
    df = spark.range(300_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 3 = 0 THEN NULL ELSE id END AS key"
    )
    assert collect_rows(find_heavy_hitters(df, ["key"])) == [
        ("key", "-1", pytest.approx(3000, abs=300))
    ]
