"""Test the order model and the main job on five sessions with hand-computed expected results."""

from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from shoptrail.functions.actions import TRACKING_CONFIG_KEYS
from shoptrail.functions.timestamps import ZONE_OFFSET_HOURS
from shoptrail.jobs import discover_jobs
from shoptrail.plans.event_table import flatten_sessions
from shoptrail.plans.full_chain import (
    model_orders_from_shards,
    sessions_to_order_events,
)
from shoptrail.plans.order_events import (
    RESULT_TABLE,
    export_order_events_csv,
    orders_items_events,
)
from shoptrail.plans.order_model import (
    ORDER_TABLES,
    build_orders,
    build_orders_items_all,
    get_first_categories,
    first_category_per_order,
    orders,
    run_order_model_script,
    run_script,
)
from shoptrail.session import session_settings
from shoptrail.sinks.marks import Marks
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.events import flatten, read_events
from shoptrail.sources.shards import write_shards
from shoptrail.sources.tables import read_feed, read_sessions
from tests.compare import assert_same_rows, collect_rows
from tests.faults import stopping_before
from tests.shop import (
    CART,
    CLICK,
    SECONDS_PER_DAY,
    VIEW,
    at,
    make_feed_row,
    hit,
    product,
    session,
    write_shop,
)

MUG, CHEAP_MUG = (
    product("A", price, "Home/Drinkware/Mugs/", "Mug", 2) for price in (10, 8)
)
CAP = product("B", 20, "Home/Apparel/")
PEN = product("C", 1, "(not set)")
BAG = product("D", 30, "")
HUGE_ID = "9999999999999999999"
SESSIONS = [
    session(
        "007",
        0,
        hit(None, MUG, type="PAGE"),
        hit(VIEW, MUG, CAP),
        hit(CART, MUG),
        hit(CART, MUG),
        visit=100,
    ),
    session(
        HUGE_ID,
        SECONDS_PER_DAY - 1,
        hit(CLICK, CHEAP_MUG),
        hit(None, transaction=("T1", 5)),
        hit(CART, PEN),
        visit=100,
    ),
    session("007", SECONDS_PER_DAY, hit(CART, BAG), hit(VIEW, CAP), visit=200),
    session("7", SECONDS_PER_DAY, {**hit(CART), "product": None}, visit=300),
    session("8", SECONDS_PER_DAY, visit=400),
]


@pytest.fixture
def data_dir(tmp_path):
    feed = [
        make_feed_row("007", 100, "A", price=10),
        make_feed_row("x", 1, "A", VIEW, price=8),
        make_feed_row("7", 100, "A"),
    ]
    return write_shop(tmp_path, web_sessions=SESSIONS, transactions=feed)


@pytest.mark.parametrize(
    "stage, run_id",
    [("hand_over", "monday"), ("join_and_append", "monday"), ("join_and_append", None)],
)
def test_restarted_pipeline_skips_completed_stages_and_appends_once(
    spark, warehouse, restarted, data_dir, stage, run_id
):
    with stopping_before(Marks, "add", lambda name: name == stage):
        sessions_to_order_events(spark, data_dir, warehouse, run_id)
    event_files = warehouse.read("events_unnest").inputFiles()
    restarted_warehouse = restarted()
    assert (
        sessions_to_order_events(spark, data_dir, restarted_warehouse, run_id).count()
        == 7
    )
    assert restarted_warehouse.read("events_unnest").inputFiles() == event_files
    assert [
        restarted_warehouse.read(table).count()
        for table in (RESULT_TABLE, "import_logs", "join_logs")
    ] == [7, 2, 1]


def test_rerunning_completed_pipeline_starts_new_run(spark, warehouse, data_dir):
    for _ in range(2):
        assert sessions_to_order_events(spark, data_dir, warehouse).count() == 7
    assert warehouse.read(RESULT_TABLE).count() == 14


def test_order_model_and_pipeline_read_shards_with_custom_tracking(
    spark, warehouse, data_dir, tmp_path
):
    folder = f"{tmp_path}/shards"
    tracking = {"hit_types": ["EVENT", "PAGE"], "purchase_actions": [VIEW, CLICK]}
    write_shards(read_sessions(spark, data_dir), folder)
    summary = model_orders_from_shards(warehouse, folder, "sessions_*0501", **tracking)
    assert_same_rows(
        summary.drop("order_date", "order_id"), [("007", 30, 2, 5), (HUGE_ID, 8, 1, 3)]
    )
    joined = sessions_to_order_events(
        spark, folder, pattern="sessions_*0502", **tracking
    )
    assert collect_rows(joined.select("item_sku", "event_action", "is_purchase")) == [
        ("B", VIEW, 1)
    ]
    with pytest.raises(FileNotFoundError):
        flatten_sessions(spark, f"{tmp_path}/mistyped", warehouse, "sessions_*")


def test_analysis_reads_tracking_config_from_session_settings(spark, tmp_path):
    hits = [
        hit(action, sku, type="TAP")
        for action, sku in [("look", "A"), ("peek", "A"), ("look", "B"), ("buy", "B")]
    ]
    data_dir = write_shop(tmp_path, web_sessions=[session("a", 0, *hits)])
    with session_settings(
        spark, dict(zip(TRACKING_CONFIG_KEYS.values(), ["TAP", "look,peek", "buy"]))
    ):
        assert collect_rows(
            discover_jobs()["retargeting_audience"](spark, data_dir)
        ) == [("a", "A", 2, at(0))]


def test_order_model_accepts_timestamps_with_or_without_time_zone(spark, data_dir):
    ntz_events = read_events(spark, data_dir)
    ltz_events = ntz_events.withColumn(
        "event_timestamp_utc",
        F.expr("timestamp(string(event_timestamp_utc) || ' UTC')"),
    )
    for events in (ntz_events, ltz_events):
        assert sorted(row.order_date.day for row in orders(events).collect()) == [
            1,
            1,
            2,
            2,
        ]
        assert {row.timestamp for row in get_first_categories(events).collect()} == {
            at(0),
            at(SECONDS_PER_DAY - 1),
            at(SECONDS_PER_DAY),
        }


def test_csv_export_is_idempotent(spark, warehouse, data_dir):
    first_export = collect_rows(export_order_events_csv(spark, data_dir, warehouse))
    assert_same_rows(export_order_events_csv(spark, data_dir, warehouse), first_export)


@pytest.mark.parametrize(
    "job", [build_orders, run_order_model_script, orders_items_events]
)
def test_malformed_timestamp_fails_only_for_purchases_and_preserves_tables(
    spark, warehouse, tmp_path, data_dir, job
):
    write_shop(tmp_path, transactions=[make_feed_row("x", 1, "A", VIEW, time="junk")])
    job(spark, data_dir, warehouse)
    snapshots = {
        table: collect_rows(warehouse.read(table))
        for table in ("orders", "orders_items")
        if warehouse.exists(table)
    }
    write_shop(tmp_path, transactions=[make_feed_row(None, None, None, time="junk")])
    with pytest.raises(Exception, match="Malformed timestamp: junk"):
        job(spark, data_dir, warehouse)
    for table, rows in snapshots.items():
        assert_same_rows(warehouse.read(table), rows)


def test_sql_script_and_python_api_write_identical_tables(
    spark, warehouse, restarted, tmp_path
):
    zones = [*ZONE_OFFSET_HOURS, "+05:30", "-11:00"]
    timestamps = [
        f"2023-05-01 {hour:02}:15:00 {zone}" for hour in range(24) for zone in zones
    ]
    feed = [
        make_feed_row("a", i, [None, "A", "B"][i % 3], time=ts)
        for i, ts in enumerate(timestamps)
    ]
    feed += [make_feed_row("a", 1, "A", VIEW, price=price) for price in range(150)]
    data_dir = write_shop(
        tmp_path,
        transactions=[
            *feed,
            make_feed_row("a", 1, "unsold", VIEW),
            make_feed_row("a", 1, "A", time=None),
        ],
    )
    api_warehouse = Warehouse.scratch(spark)
    build_orders(spark, data_dir, api_warehouse)
    build_orders_items_all(spark, data_dir, api_warehouse)
    for script_warehouse in (warehouse, restarted()):
        run_order_model_script(spark, data_dir, script_warehouse)
        for table in ORDER_TABLES:
            assert_same_rows(script_warehouse.read(table), api_warehouse.read(table))


def test_sql_script_uses_custom_purchase_actions(spark, warehouse, tmp_path):
    actions = {"A": "buy", "B": "it's mine; \\ now", "C": "Add to Cart", "D": None}
    data_dir = write_shop(
        tmp_path,
        transactions=[
            make_feed_row("a", 1, sku, action) for sku, action in actions.items()
        ],
    )
    with session_settings(
        spark,
        {TRACKING_CONFIG_KEYS["purchase_actions"]: f"{actions['A']},{actions['B']}"},
    ):
        run_order_model_script(spark, data_dir, warehouse)
    assert_same_rows(
        warehouse.read("orders_items").select("item_sku"), [("A",), ("B",)]
    )


def test_sql_script_runs_in_order_and_stops_at_first_failure(warehouse, tmp_path):
    script = tmp_path / "script.sql"
    script.write_text(
        "CREATE TABLE t USING parquet AS SELECT 'a;b' AS v; -- a comment; with a semicolon\n"
        "INSERT INTO t SELECT upper(v) FROM t; SELECT * FROM absent; INSERT INTO t VALUES ('late'); -- the end"
    )
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        run_script(warehouse, script)
    assert_same_rows(warehouse.read("t"), [("a;b",), ("A;B",)])


def test_first_category_uses_earliest_utc_timestamp(spark, tmp_path):
    feed = [
        make_feed_row("a", 1, "A", time=None, item_category_l2="no time"),
        make_feed_row(
            "a",
            1,
            "A",
            time="2023-05-01 09:00:00 UTC",
            item_category_l2="uncategorised",
            item_category_l1="",
        ),
        make_feed_row(
            "a", 1, "A", time="2023-05-01 04:00:00 PDT", item_category_l2="later"
        ),
        make_feed_row(
            "a", 1, "A", time="2023-05-01 12:00:00 CEST", item_category_l2="first"
        ),
        make_feed_row(None, None, "A", time=None),
    ]
    result = first_category_per_order(spark, write_shop(tmp_path, transactions=feed))
    assert_same_rows(
        result, [(at(10 * 3600), 1, "a", "first"), (None, None, None, None)]
    )


def test_tie_breaking_is_uniform_and_deterministic_per_seed(spark, tmp_path):
    categories = ["a", "b", "b", "b", None, ""]
    rows = [
        make_feed_row("x", visit, "A", item_category_l2=category)
        for visit in range(6000)
        for category in categories
    ]
    feed = read_feed(spark, write_shop(tmp_path, transactions=rows))
    result = collect_rows(get_first_categories(feed))
    assert Counter(row[3] for row in result) == pytest.approx(
        {"a": 1000, "b": 3000, None: 1000, "": 1000}, abs=120
    )
    assert_same_rows(
        get_first_categories(feed.orderBy(F.rand(1)).repartition(7)), result
    )
    assert set(collect_rows(get_first_categories(feed, seed=1))) != set(result)
