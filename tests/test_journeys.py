import pytest

from shoptrail.marketing.journeys import attribution_models, channel_touches, top_paths
from shoptrail.sources.tables import read_sessions
from tests.compare import assert_same_rows
from tests.shop import CART, SECONDS_PER_DAY, hit, session, write_shop


def compute_touchpoints(spark, tmp_path, visits):
    """Compute one visitor's touchpoints from (offset in seconds, medium) pairs. An uppercase medium marks a purchase."""
    rows = [
        session(
            "a", offset, hit(CART if medium.isupper() else None), medium=medium.lower()
        )
        for offset, medium in visits
    ]
    return channel_touches(
        read_sessions(spark, write_shop(tmp_path, web_sessions=rows))
    )


def test_journeys_can_span_days_and_end_on_the_same_day(spark, tmp_path):
    visits = [
        (0, "x"),
        (SECONDS_PER_DAY - 1, "y"),
        (SECONDS_PER_DAY, "y"),
        (3 * SECONDS_PER_DAY, "Z"),
        (3 * SECONDS_PER_DAY + 1, "x"),
        (3 * SECONDS_PER_DAY + 2, "Y"),
    ]
    touchpoints = compute_touchpoints(
        spark,
        tmp_path,
        [*visits, (3 * SECONDS_PER_DAY + 3, "x"), (9 * SECONDS_PER_DAY, "y")],
    )
    assert_same_rows(
        top_paths(touchpoints), [("x > y", 1, 2, 1, 0.5), ("x > y > z", 2, 1, 1, 1.0)]
    )


def test_time_decay_halves_credit_after_one_half_life(spark, tmp_path):
    credits = attribution_models(
        compute_touchpoints(
            spark,
            tmp_path,
            [(5, "x"), (7 * SECONDS_PER_DAY + 5, "Y"), (8 * SECONDS_PER_DAY, "z")],
        )
    )
    assert_same_rows(credits, [("x", 1, 0, 0.5, 1 / 3), ("y", 0, 1, 0.5, 2 / 3)])


@pytest.mark.parametrize("limit", [5, 60])
def test_top_paths_candidate_pruning_preserves_ranking(spark, small_dir, limit):
    touchpoints = channel_touches(read_sessions(spark, small_dir))
    assert_same_rows(
        top_paths(touchpoints, limit),
        top_paths(touchpoints, 10**6).filter(f"rank <= {limit}"),
    )


def test_identical_path_strings_are_grouped_regardless_of_day_and_channel_boundaries(
    spark, tmp_path
):
    visits = [
        (0, "x"),
        (1, "y"),
        (2, "Z"),
        (SECONDS_PER_DAY, "x > y"),
        (2 * SECONDS_PER_DAY, "x > y"),
        (3 * SECONDS_PER_DAY, "z"),
        (4 * SECONDS_PER_DAY, "Z"),
    ]
    long_journey = [
        (5 * SECONDS_PER_DAY + 1000 * step, "ab"[step % 2]) for step in range(3000)
    ]
    expected = [("x > y > z", 1, 2, 2, 1.0), (" > ".join("ab" * 1500), 2, 1, 0, 0.0)]
    assert_same_rows(
        top_paths(compute_touchpoints(spark, tmp_path, visits + long_journey)), expected
    )
