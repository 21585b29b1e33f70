"""Test the generic operators against brute-force results on random, heavily skewed inputs."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.operators.components import find_connected_components
from shoptrail.operators.cooccurrence import find_top_cooccurrences
from shoptrail.operators.itemsets import mine_frequent_itemsets
from shoptrail.operators.markov import compute_removal_effects
from shoptrail.operators.neighbours import find_nearest_neighbours
from shoptrail.operators.ranking import compute_exact_quantiles, with_running_totals
from shoptrail.operators.timelines import with_next_value
from shoptrail.session import materialize, session_settings, create_local_df
from tests.brute_force import solve_removal_effects
from tests.compare import assert_same_rows, collect_rows
from tests.shop import SECONDS_PER_DAY


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span multiple range partitions."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_running_totals_accumulate_across_partitions(spark, many_partitions):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "hot", "hot", "hot", "cold"]), position, rng.randint(-5, 9))
        for position in range(300)
    ]
    expected = [
        (
            key,
            position,
            sum(n for k, p, n in rows if k == key and p < position),
            sum(n for k, _, n in rows if k == key),
        )
        for key, position, _ in rows
    ]
    totals = with_running_totals(
        create_local_df(spark, rows, "key STRING, place INT, n INT"),
        ["key"],
        ["place"],
        ["n"],
    )
    assert_same_rows(totals.select("key", "place", "n_before", "n_total"), expected)


def test_exact_quantiles_match_nearest_rank_values(spark, many_partitions):
    rng = random.Random(2)
    groups = {
        size: sorted(rng.randrange(size) for _ in range(size))
        for size in (1, 2, 10, 21, 400)
    }
    quantiles = {"median": Fraction(1, 2), "high": Fraction(9, 10), "top": Fraction(1)}
    df = create_local_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key INT, value INT",
    )
    expected = [
        (n, *(values[math.ceil(q * n) - 1] for q in quantiles.values()))
        for n, values in groups.items()
    ]
    assert_same_rows(compute_exact_quantiles(df, ["key"], "value", quantiles), expected)


def test_next_value_crosses_day_boundaries(spark):
    seconds = sorted(
        random.Random(3).sample(
            range(-9 * SECONDS_PER_DAY, 30 * SECONDS_PER_DAY, 3600), 80
        )
    )
    df = create_local_df(
        spark,
        [(key, second, second) for key in "ab" for second in seconds],
        "key STRING, second LONG, v LONG",
    )
    expected = [
        (key, ts, ts, next_ts)
        for key in "ab"
        for ts, next_ts in zip(seconds, [*seconds[1:], None])
    ]
    assert_same_rows(with_next_value(df, ["key"], "v"), expected)


def generate_random_groups(seed, num_items, large_sizes):
    rng = random.Random(seed)
    groups = [
        rng.sample(range(num_items), size)
        for size in [*large_sizes, *(rng.randint(1, 4) for _ in range(60))]
    ]
    return [*groups, groups[1]]


@pytest.mark.parametrize("two_sided, min_groups", [(False, 2), (True, 1)])
@pytest.mark.parametrize("seed", [1, 2])
def test_top_cooccurrences_are_exact_with_large_groups(
    spark, seed, two_sided, min_groups
):
    rng = random.Random(seed)
    members = [
        (str(group), item, not two_sided or is_source, not two_sided or not is_source)
        for group, items in enumerate(
            generate_random_groups(seed, 90, [90, 60, 60, 25, 9])
        )
        for item in items
        for is_source in [rng.random() < 0.3]
    ]
    pair_counts = Counter(
        (item, partner)
        for group, item, is_source, _ in members
        for partner_group, partner, _, is_candidate in members
        if group == partner_group and item != partner and is_source and is_candidate
    )
    expected = []
    for item in range(90):
        ranked = sorted(
            (-n, partner)
            for (source, partner), n in pair_counts.items()
            if source == item and n >= min_groups
        )
        expected += [
            (item, rank, partner, -n) for rank, (n, partner) in enumerate(ranked[:3], 1)
        ]
    df = create_local_df(
        spark, members, "group_id STRING, item INT, seeks BOOLEAN, offered BOOLEAN"
    )
    assert_same_rows(
        find_top_cooccurrences(materialize(df), 3, min_groups, small_group=6), expected
    )


def test_top_cooccurrences_avoid_pair_explosion_on_identical_large_groups(spark):
    """Enumerating every pair in the three groups would produce 7.5 billion rows."""
    members = spark.range(150_000).selectExpr(
        "id % 3 AS group_id", "id DIV 3 AS item", "true AS seeks", "true AS offered"
    )
    result = (
        find_top_cooccurrences(materialize(members), 2, 2)
        .groupBy("rank", "partner", "together")
        .count()
    )
    assert_same_rows(
        result, [(1, 0, 3, 49_999), (1, 1, 3, 1), (2, 1, 3, 49_998), (2, 2, 3, 2)]
    )


@pytest.mark.parametrize("min_groups, small_group", [(3, 100), (3, 4), (6, 4)])
def test_frequent_itemsets_are_exact_with_large_groups(spark, min_groups, small_group):
    groups = generate_random_groups(4, 14, [14, 9, 8])
    support = Counter(
        subset
        for items in groups
        for size in range(1, 5)
        for subset in combinations(sorted(items), size)
    )
    members = create_local_df(
        spark,
        [(g, item) for g, items in enumerate(groups) for item in items],
        "group_id INT, item INT",
    )
    expected = [(list(subset), n) for subset, n in support.items() if n >= min_groups]
    assert_same_rows(
        mine_frequent_itemsets(materialize(members), min_groups, 4, small_group),
        expected,
    )


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((599, leaf) for leaf in range(500, 599)),
        (700, 701),
        (701, 702),
        (702, 700),
        (9, 9),
    ]
    expected = [
        (node, root)
        for root, end in ((0, 200), (500, 600), (700, 703))
        for node in range(root + 1, end)
    ]
    assert_same_rows(
        find_connected_components(create_local_df(spark, edges, "a INT, b INT")),
        expected,
    )


def test_removal_effects_match_brute_force(spark):
    rng = random.Random(6)
    paths = [
        (rng.choices("aabcd", k=rng.randint(1, 4)), rng.random() < 0.4)
        for _ in range(80)
    ] + [(["dead end"], False)]
    steps = [
        (src, dst, converted and dst is None)
        for path, converted in paths
        for src, dst in zip(path, [*path[1:], None])
    ]
    transitions = [
        (*edge, n, steps.count((*edge, True)))
        for edge, n in Counter(step[:2] for step in steps).items()
    ]
    df = create_local_df(
        spark, transitions, "state STRING, next_state STRING, moves LONG, wins LONG"
    )
    assert dict(collect_rows(compute_removal_effects(df))) == pytest.approx(
        solve_removal_effects(paths), abs=1e-7
    )


@pytest.mark.parametrize("block_size, least_recall", [(2000, 1.0), (150, 0.9)])
def test_nearest_neighbours_recall_against_brute_force(spark, block_size, least_recall):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(30, 16)).repeat(40, axis=0) + 0.4 * rng.normal(
        size=(1200, 16)
    )
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact = {
        (item, int(other))
        for item, row in enumerate(unit @ unit.T)
        for other in np.argsort(-row)[1:6]
    }
    df = create_local_df(
        spark,
        [*enumerate(vectors.tolist()), (-1, [0.0] * 16)],
        "item INT, vector ARRAY<DOUBLE>",
    )
    result = collect_rows(
        find_nearest_neighbours(df, 5, block_size=block_size).select(
            "item", "neighbour"
        )
    )
    assert len(result) == len(exact)
    assert len(exact.intersection(result)) >= least_recall * len(exact)


def test_nearest_neighbours_recall_on_100k_vectors(spark):
    rng = np.random.default_rng(8)
    vectors = (
        rng.normal(size=(4000, 16)).repeat(25, axis=0)
        + 0.2 * rng.normal(size=(100_000, 16))
    ).astype("float32")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact = {
        (item, int(other))
        for item in range(0, 100_000, 499)
        for other in np.argsort(-unit @ unit[item])[1:11]
    }
    df = spark.createDataFrame(
        pa.table({"item": np.arange(100_000), "vector": list(vectors)})
    )
    result = collect_rows(
        find_nearest_neighbours(df, 10)
        .filter("item % 499 = 0")
        .select("item", "neighbour")
    )
    assert len(exact.intersection(result)) >= 0.95 * len(exact)
