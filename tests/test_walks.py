"""Tests comparing the two Markov chain jobs (channel removal effect and PageRank) with exact solutions."""

import pytest

from shoptrail.marketing.journeys import channel_removal_effect
from shoptrail.products.browsing import product_browse_rank
from tests.brute_force import solve_removal_effects, group_by_key, solve_pagerank
from tests.compare import connect_duckdb, collect_rows
from tests.shop import VIEW, hit, session, write_shop

TOUCHPOINTS_SQL = """
    SELECT fullVisitorId, (coalesce(min(trafficSource.medium), '(unknown)'),
           coalesce(max(len([h FOR h IN hits IF h.type = 'EVENT' AND h.eventInfo.eventAction = 'Add to Cart'])), 0) > 0)
    FROM web_sessions WHERE fullVisitorId IS NOT NULL AND visitStartTime IS NOT NULL
    GROUP BY fullVisitorId, visitStartTime ORDER BY visitStartTime
"""
PRODUCT_SEQUENCES_SQL = """
    SELECT [h.product[1].productSKU FOR h IN hits IF h.type = 'EVENT' AND h.product[1].productSKU IS NOT NULL
            AND h.eventInfo.eventAction IN ('Quickview Click', 'Product Click')]
    FROM web_sessions WHERE hits IS NOT NULL
"""


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_removal_effects_and_credited_orders_match_exact_solution(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    journeys = []
    for touchpoints in group_by_key(
        connect_duckdb(data_dir).execute(TOUCHPOINTS_SQL).fetchall()
    ).values():
        channel_path = []
        for position, (channel, converted) in enumerate(touchpoints, 1):
            channel_path.append(channel)
            if converted or position == len(touchpoints):
                journeys.append((channel_path, converted))
                channel_path = []
    expected_effects = solve_removal_effects(journeys)
    orders_per_unit_effect = sum(converted for _, converted in journeys) / sum(
        expected_effects.values()
    )
    result = channel_removal_effect(spark, data_dir).collect()
    assert {row.channel: row.removal_effect for row in result} == pytest.approx(
        expected_effects
    )
    assert [row.credited_orders for row in result] == pytest.approx(
        [expected_effects[row.channel] * orders_per_unit_effect for row in result]
    )


def test_no_orders_are_credited_without_conversions(spark, tmp_path):
    data_dir = write_shop(tmp_path, web_sessions=[session("a", 0, hit(VIEW, "A"))])
    assert collect_rows(channel_removal_effect(spark, data_dir)) == [
        ("organic", 0.0, 0.0)
    ]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_browse_scores_match_exact_pagerank_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected_scores = solve_pagerank(
        [
            sequence
            for (sequence,) in connect_duckdb(data_dir)
            .execute(PRODUCT_SEQUENCES_SQL)
            .fetchall()
        ]
    )
    scores = dict(collect_rows(product_browse_rank(spark, data_dir)))
    assert scores == pytest.approx(expected_scores, rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_browse_scores_handle_rank_sink_dangling_node_and_isolated_node(
    spark, tmp_path
):
    product_sequences = ["abab", "cdefga", "ch", "ii"]
    sessions = [
        session("a", 0, *(hit(VIEW, sku) for sku in sequence))
        for sequence in product_sequences
    ]
    scores = dict(
        collect_rows(
            product_browse_rank(spark, write_shop(tmp_path, web_sessions=sessions))
        )
    )
    assert scores == pytest.approx(solve_pagerank(product_sequences), rel=1e-3)
