import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from shoptrail.incremental.event_days import (
    DAILY_EVENTS_TABLE,
    backfill_days,
    load_on_time_sessions,
)
from shoptrail.incremental.order_details import (
    LINES_TABLE,
    VERSION_ORDER,
    upsert_lines,
    upsert_order_details,
)
from shoptrail.incremental.orders import (
    LOADS_TABLE,
    ORDERS_TABLE,
    filter_recent_loads,
    refresh_orders_incrementally,
)
from shoptrail.incremental.sessions import (
    QUARANTINE_TABLE,
    SESSION_KEY,
    SESSIONS_TABLE,
    merge_restated_sessions,
)
from shoptrail.jobs import read_reference_sql
from shoptrail.sinks.marks import Marks
from shoptrail.sinks.merge import MergedTable
from shoptrail.sources.events import flatten
from shoptrail.sources.tables import read_feed, read_sessions, read_table
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    count_shuffles,
)
from tests.faults import stopping_before
from tests.shop import (
    CART,
    SECONDS_PER_DAY,
    VIEW,
    at,
    make_feed_row,
    hit,
    session,
    write_shop,
)


def find_files_containing(warehouse, table, path_substring):
    files = {
        file for file in warehouse.read(table).inputFiles() if path_substring in file
    }
    assert files
    return files


@pytest.mark.parametrize("mark", ["staged-1", "applied-1"])
def test_interrupted_refresh_applies_each_load_exactly_once_when_new_loads_arrive(
    spark, warehouse, restarted, tmp_path, mark
):
    april_row = make_feed_row("old", 1, "A", time="2023-04-03 10:00:00 UTC", load=1)
    data_dir = write_shop(
        tmp_path,
        transactions=[
            april_row,
            make_feed_row("a", 1, "A"),
            make_feed_row(None, None, "A", time=None),
        ],
    )
    refresh_orders_incrementally(spark, data_dir, warehouse, runs=1)
    original_files = find_files_containing(warehouse, ORDERS_TABLE, "2023-04-03")

    malformed_rows = [
        make_feed_row("a", 1, "A", action, time="junk", load=3)
        for action in (CART, VIEW)
    ]
    write_shop(
        tmp_path, transactions=[make_feed_row("a", 1, "A", load=3), *malformed_rows]
    )
    with stopping_before(Marks, "add", lambda name: name == mark):
        refresh_orders_incrementally(spark, data_dir, warehouse, runs=1)
    write_shop(
        tmp_path, transactions=[make_feed_row(None, None, "A", time=None, load=2)]
    )

    restarted_warehouse = restarted()
    expected = [
        (date(2023, 4, 3), 1, "old", 10, at(SECONDS_PER_DAY)),
        (date(2023, 5, 1), 1, "a", 20, at(3 * SECONDS_PER_DAY)),
    ]
    for _ in range(2):
        assert_same_rows(
            refresh_orders_incrementally(spark, data_dir, restarted_warehouse, runs=1),
            [*expected, (None, None, None, 20, at(2 * SECONDS_PER_DAY))],
        )
    assert_same_rows(
        restarted_warehouse.read(LOADS_TABLE).select("loaded_at"),
        [(at(load * SECONDS_PER_DAY),) for load in (1, 2, 3)],
    )
    assert collect_rows(
        restarted_warehouse.read(f"{ORDERS_TABLE}_quarantine").select(
            "event_timestamp_utc"
        )
    ) == [("junk",)]
    assert (
        find_files_containing(restarted_warehouse, ORDERS_TABLE, "2023-04-03")
        == original_files
    )


def test_orders_with_null_date_are_preserved_after_restart(
    spark, warehouse, restarted, tmp_path
):
    data_dir = write_shop(
        tmp_path, transactions=[make_feed_row("a", 1, "A", time=None)]
    )
    refresh_orders_incrementally(spark, data_dir, warehouse, runs=1)
    write_shop(tmp_path, transactions=[make_feed_row("a", 1, "A", load=2)])
    assert (
        refresh_orders_incrementally(spark, data_dir, restarted(), runs=1).count() == 2
    )


def test_lookback_window_includes_late_loads_and_prunes_older_ones(
    spark, warehouse, tmp_path
):
    data_dir = write_shop(
        tmp_path,
        transactions=[make_feed_row("a", load, "A", load=load) for load in (1, 10)],
    )
    refresh_orders_incrementally(spark, data_dir, warehouse, runs=1, lookback_days=3)
    write_shop(
        tmp_path,
        transactions=[make_feed_row("a", load, "A", load=load) for load in (6, 7, 11)],
    )
    plan = (
        filter_recent_loads(warehouse, read_feed(spark, data_dir), 3)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "GreaterThanOrEqual(loaded_at" in plan
    orders = refresh_orders_incrementally(
        spark, data_dir, warehouse, runs=1, lookback_days=3
    )
    assert_same_rows(
        orders.select("order_id", "revenue_sum"),
        [(load, 10) for load in (1, 7, 10, 11)],
    )


def test_session_merge_handles_out_of_order_shards_replays_and_interruptions(
    spark, warehouse, restarted, odd_dir
):
    merge_restated_sessions(spark, odd_dir, warehouse, after="2023-05-08", runs=1)
    with stopping_before(Marks, "add", lambda name: name == "applied-1"):
        merge_restated_sessions(spark, odd_dir, warehouse)
    restarted_warehouse = restarted()
    assert_matches_sql(
        merge_restated_sessions(spark, odd_dir, restarted_warehouse, runs=1),
        read_reference_sql(merge_restated_sessions),
        odd_dir,
    )
    raw_df = read_table(spark, odd_dir, "web_sessions")
    assert (
        restarted_warehouse.read(QUARANTINE_TABLE).count()
        == raw_df.count() - raw_df.dropna(subset=list(SESSION_KEY)).count()
    )
    assert (
        restarted_warehouse.read(SESSIONS_TABLE).drop("visit_week").dtypes
        == raw_df.dtypes
    )


@pytest.mark.parametrize("copies", [1, 200])
def test_session_merge_sizes_partitions_by_row_count_before_sorting(
    spark, warehouse, tmp_path, monkeypatch, copies
):
    plans, original_publish = [], MergedTable._publish

    def capture_plan_and_publish(table, batch, merged_df, partitions):
        plans.append(merged_df._jdf.queryExecution().executedPlan().toString())
        original_publish(table, batch, merged_df, partitions)

    monkeypatch.setattr(MergedTable, "_publish", capture_plan_and_publish)
    monkeypatch.setattr(
        "shoptrail.incremental.sessions._SESSIONS_PER_TASK", 10, raising=False
    )
    rows = [session("a", offset, hit(VIEW)) for offset in [*range(200), *[0] * copies]]
    rows += [session("a", 0, hit(VIEW), hit(CART)), session("a", 1, days_late=2)]
    latest_sessions = merge_restated_sessions(
        spark, write_shop(tmp_path, web_sessions=rows), warehouse, runs=1
    )
    expected = [(0, 1, 2), (1, 3, 0), *((offset, 1, 1) for offset in range(2, 200))]
    assert_same_rows(
        latest_sessions.select("visit_id", F.day("shard_date"), "hit_count"), expected
    )

    pre_sort_plan = plans[0].rpartition("- Sort ")[2]
    exchange_match = re.search(r"Exchange hashpartitioning\(.*, (\d+)\)", pre_sort_plan)
    assert exchange_match and int(exchange_match[1]) >= len(rows) / 10
    assert ("Partial" in plans[0]) == (copies > 10)


def test_upsert_lines_is_order_independent_and_idempotent(spark, warehouse, odd_dir):
    details = read_table(spark, odd_dir, "order_details")
    for batch in (2, 0, 1, 0):
        upsert_lines(
            warehouse,
            details.filter(F.pmod(F.xxhash64("Note", "Quantity"), F.lit(3)) == batch),
        )
    latest_lines = warehouse.read(LINES_TABLE).select("line_id", *VERSION_ORDER)
    assert_matches_sql(latest_lines, read_reference_sql(upsert_order_details), odd_dir)


def test_backfill_overwrites_only_partitions_in_date_range(spark, warehouse, tmp_path):
    boundary_offsets = [-1, 0, 2 * SECONDS_PER_DAY - 1, 2 * SECONDS_PER_DAY]
    rows = [
        session("a", offset, hit(VIEW), days_late=days_late)
        for offset in boundary_offsets
        for days_late in (0, 5)
    ]
    sessions = read_sessions(
        spark, write_shop(tmp_path, web_sessions=[*rows, session("a", None, hit(VIEW))])
    )
    load_on_time_sessions(warehouse, sessions)
    original_files = find_files_containing(warehouse, DAILY_EVENTS_TABLE, "2023-04-30")

    def count_rows_by_day():
        return dict(
            collect_rows(
                warehouse.read(DAILY_EVENTS_TABLE).groupBy(F.day("event_date")).count()
            )
        )

    for _ in range(2):
        backfill_days(warehouse, sessions, date(2023, 5, 1), date(2023, 5, 2))
        assert count_rows_by_day() == {30: 1, 1: 2, 2: 2, 3: 1, None: 1}
    backfill_days(
        warehouse, sessions.filter("visitId != 0"), date(2023, 5, 1), date(2023, 5, 2)
    )
    assert count_rows_by_day() == {30: 1, 2: 2, 3: 1, None: 1}
    assert (
        find_files_containing(warehouse, DAILY_EVENTS_TABLE, "2023-04-30")
        == original_files
    )


def test_load_and_backfill_each_shuffle_once_and_write_one_file_per_day(
    spark, warehouse, tmp_path, written
):
    for visitor in "abc":
        write_shop(
            tmp_path,
            web_sessions=[
                session(visitor, day * SECONDS_PER_DAY, hit(VIEW, "A"))
                for day in range(4)
            ],
        )
    sessions = read_sessions(spark, tmp_path)
    load_on_time_sessions(warehouse, sessions)
    backfill_days(warehouse, sessions, date(2023, 5, 1), date(2023, 5, 2))
    assert [count_shuffles(df) for df in written] == [1, 1]
    assert len(warehouse.read(DAILY_EVENTS_TABLE).inputFiles()) == 4


def test_backfill_matches_flatten_for_edge_case_and_duplicate_sessions(
    spark, warehouse, tmp_path
):
    rows = [
        session(
            None,
            0,
            hit(CART, "A", None),
            hit(None),
            hit(VIEW, "B", type="PAGE"),
            None,
            days_late=3,
        ),
        session("a", None, hit(VIEW, "A")),
        session("b", 0),
        session("c", 0) | {"hits": None},
    ]
    sessions = read_sessions(spark, write_shop(tmp_path, web_sessions=rows * 2))
    load_on_time_sessions(warehouse, sessions)
    backfill_days(warehouse, sessions, date(2023, 5, 1), date(2023, 5, 1))
    stored_events = warehouse.read(DAILY_EVENTS_TABLE)
    assert_same_rows(stored_events.drop("event_date"), flatten(sessions))
    assert_same_rows(
        stored_events.groupBy("event_date").count(), [(date(2023, 5, 1), 6), (None, 2)]
    )
