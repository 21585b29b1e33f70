"""Tests for streaming jobs with out-of-order input across micro-batches, crash recovery and restarts."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from shoptrail.jobs import discover_jobs
from shoptrail.sources.streams import stream_feed
from shoptrail.streaming.events import LINES_BY_BLOCK_TABLE, stream_order_events
from shoptrail.streaming.matching import PENDING_FOLDER, stream_views_to_purchases
from shoptrail.streaming.orders import (
    ORDER_ITEMS_TABLE,
    ORDERS_TABLE,
    stream_distinct_order_items,
    stream_order_totals,
)
from shoptrail.streaming.runner import foreach_batch_writer, start
from shoptrail.streaming.visitors import (
    stream_retargeting_audience,
    stream_shopping_episodes,
)
from tests.compare import assert_same_rows, collect_rows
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

STREAMING_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if job.__module__.startswith("shoptrail.streaming")
}


def delete_last_commit(warehouse):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    (commits_dir,) = Path(urlparse(warehouse.work_folder("streams")).path).glob(
        "*/commits"
    )
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def list_parquet_files(folder):
    return set(Path(urlparse(folder).path).rglob("*.parquet"))


def corrupt_other_partitions(folder, but):
    """Corrupt Parquet files outside the partitions in `but` so reading them fails. Return the number corrupted."""
    corrupted_files = [
        file for file in list_parquet_files(folder) if not set(but) & set(file.parts)
    ]
    for file in corrupted_files:
        file.write_text("not parquet")
    return len(corrupted_files)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_returns_no_rows_for_empty_source_folder(spark, tmp_path, name):
    for table in ("web_sessions", "transactions"):
        (tmp_path / f"{table}.parquet").mkdir()
    assert STREAMING_JOBS[name](spark, str(tmp_path)).collect() == []


def test_stream_raises_on_missing_source_folder(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        stream_order_totals(spark, str(tmp_path / "absent"))


def test_running_stream_processes_new_files_with_aqe_enabled(
    spark, warehouse, tmp_path
):
    data_dir = write_shop(tmp_path, transactions=[make_feed_row("a", 1, "A")])
    recorded_batches = []

    def record_batch(batch_df, batch_id):
        recorded_batches.append(
            (
                batch_id,
                batch_df.count(),
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled"),
            )
        )

    query = start(
        spark,
        foreach_batch_writer(
            stream_feed(spark, data_dir), warehouse, "notes", record_batch
        ),
    )
    try:
        query.processAllAvailable()
        # Stage the file and move it in atomically so the stream never reads a partially written file.
        (staged_file,) = Path(
            write_shop(tmp_path / "next", transactions=[make_feed_row("a", 1, "A")] * 2)
        ).glob("*/*")
        staged_file.rename(tmp_path / "transactions.parquet" / staged_file.name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert recorded_batches == [(0, 1, "true"), (1, 2, "true")]


@pytest.mark.parametrize("compact_every", [24, 2])
def test_audience_adds_pair_on_second_view_and_permanently_removes_it_on_cart_add(
    spark, warehouse, tmp_path, compact_every
):
    def ingest_and_collect_audience(action, offset_seconds):
        data_dir = write_shop(
            tmp_path, web_sessions=[session("a", offset_seconds, hit(action, "A"))]
        )
        return collect_rows(
            stream_retargeting_audience(spark, data_dir, warehouse, compact_every)
        )

    assert ingest_and_collect_audience(VIEW, 9) == []
    assert ingest_and_collect_audience(VIEW, 5) == [("a", "A", 2, at(9))]
    assert ingest_and_collect_audience(CART, 1) == []
    assert ingest_and_collect_audience(VIEW, 20) == []
    assert list(
        Path(urlparse(warehouse.work_folder("streams")).path).rglob("*.changelog")
    ), "state is not in RocksDB"


def test_small_batch_does_not_rewrite_audience_and_compaction_preserves_rows(
    spark, warehouse, tmp_path
):
    def ingest_and_count_audience(visitor_ids, action):
        data_dir = write_shop(
            tmp_path,
            web_sessions=[
                session(str(n), 0, hit(action, "A", "A")) for n in visitor_ids
            ],
        )
        return stream_retargeting_audience(
            spark, data_dir, warehouse, compact_every=3
        ).count()

    assert ingest_and_count_audience(range(500), VIEW) == 500
    initial_files = list_parquet_files(warehouse.location)
    assert ingest_and_count_audience([7], CART) == 499
    assert len(list_parquet_files(warehouse.location) ^ initial_files) == 1
    assert ingest_and_count_audience([500], VIEW) == 500
    delete_last_commit(warehouse)
    assert [
        ingest_and_count_audience([visitor_id], CART) for visitor_id in (900, 8)
    ] == [500, 499]


def test_small_batch_with_late_session_prunes_order_line_partitions(
    spark, warehouse, tmp_path, monkeypatch
):
    def make_sessions(days):
        return [session("a", day * SECONDS_PER_DAY, hit(VIEW, "A")) for day in days]

    feed_rows = [make_feed_row("a", day * SECONDS_PER_DAY, "A") for day in range(30)]
    stream_order_events(
        spark,
        write_shop(
            tmp_path, web_sessions=make_sessions(range(30)), transactions=feed_rows
        ),
        warehouse,
    )
    assert (
        corrupt_other_partitions(
            warehouse.table_folder(LINES_BY_BLOCK_TABLE), but=["block=0", "block=10"]
        )
        == 9
    )
    monkeypatch.setattr(
        "shoptrail.streaming.events.store_blocked_lines", lambda *_: None
    )
    assert (
        stream_order_events(
            spark, write_shop(tmp_path, web_sessions=make_sessions([0, 29])), warehouse
        ).count()
        == 32
    )


def test_small_batch_with_late_purchase_prunes_partitions_outside_match_window(
    spark, warehouse, tmp_path
):
    view_sessions = [
        session("a", day * SECONDS_PER_DAY, hit(VIEW, "A"), visit=1)
        for day in range(0, 100, 10)
    ]
    stream_views_to_purchases(
        spark,
        write_shop(tmp_path, web_sessions=view_sessions, transactions=[]),
        warehouse,
    )
    assert (
        corrupt_other_partitions(
            warehouse.work_folder(PENDING_FOLDER),
            but=[f"day={at(day * SECONDS_PER_DAY).date()}" for day in (0, 90)],
        )
        == 8
    )
    data_dir = write_shop(
        tmp_path, transactions=[make_feed_row("a", 1, "A", load=day) for day in (1, 91)]
    )
    assert stream_views_to_purchases(spark, data_dir, warehouse).count() == 2


def test_late_session_merges_episodes_across_weeks(spark, warehouse, tmp_path):
    data_dir = write_shop(
        tmp_path,
        web_sessions=[
            session("a", offset_seconds)
            for offset_seconds in (
                -SECONDS_PER_DAY,
                SECONDS_PER_DAY,
                2 * SECONDS_PER_DAY + 1,
            )
        ],
    )
    assert stream_shopping_episodes(spark, data_dir, warehouse).count() == 3
    write_shop(tmp_path, web_sessions=[session("a", 0, hit(CART), days_late=20)])
    assert_same_rows(
        stream_shopping_episodes(spark, data_dir, warehouse),
        [
            ("a", at(-SECONDS_PER_DAY), at(SECONDS_PER_DAY), 3, True),
            ("a", at(2 * SECONDS_PER_DAY + 1), at(2 * SECONDS_PER_DAY + 1), 1, False),
        ],
    )


def test_malformed_purchases_are_quarantined_once(spark, warehouse, tmp_path):
    data_dir = write_shop(
        tmp_path,
        transactions=[
            make_feed_row("a", 1, "A"),
            make_feed_row("a", 1, "A", time="junk"),
        ],
    )
    stream_order_totals(spark, data_dir, warehouse)
    delete_last_commit(warehouse)
    assert collect_rows(
        stream_order_totals(spark, data_dir, warehouse).select("cart_rows")
    ) == [(1,)]
    assert warehouse.read(f"{ORDERS_TABLE}_quarantine").count() == 1


def test_emitted_order_items_are_never_rewritten(spark, warehouse, tmp_path):
    data_dir = write_shop(tmp_path, transactions=[make_feed_row("a", 1, "A")])
    initial_files = set(
        stream_distinct_order_items(spark, data_dir, warehouse).inputFiles()
    )
    write_shop(
        tmp_path,
        transactions=[make_feed_row("a", 1, "A", load=90), make_feed_row("a", 1, None)],
    )
    assert initial_files < set(
        stream_distinct_order_items(spark, data_dir, warehouse).inputFiles()
    )
    assert collect_rows(warehouse.read_labelled(ORDER_ITEMS_TABLE, "1")) == [
        (1, "a", None)
    ]
