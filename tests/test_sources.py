from pathlib import Path

import pytest
from shoptrail.plans.extracts import audit_bytes_read
from shoptrail.sources.shards import read_shards, write_shards
from shoptrail.sources.sql_files import load_sql
from shoptrail.sources.tables import read_table, build_session_schema
from tests.compare import assert_same_rows
from tests.shop import SECONDS_PER_DAY, session, write_shop

ITEMS = [
    ("A ", 5),
    ("a", 5),
    ("", -3),
    (None, None),
    ("Crème \U0001f600", 10**12),
    ("B", None),
]


def test_session_schema_is_pruned_to_requested_fields(spark):
    pruned_schema = build_session_schema(
        ["hits.product.productSKU", "device"]
    ).simpleString()
    hits_type = "array<struct<product:array<struct<productSKU:string>>>>"
    assert (
        pruned_schema
        == f"struct<device:struct<deviceCategory:string>,hits:{hits_type}>"
    )
    with pytest.raises(ValueError, match="colour"):
        build_session_schema(["hits.colour"])


def test_read_shards_skips_shards_not_matching_pattern(spark, tmp_path):
    data_dir = write_shop(
        tmp_path,
        web_sessions=[
            session("a", -SECONDS_PER_DAY),
            session("b", 0),
            session("c", SECONDS_PER_DAY),
        ],
    )
    folder = tmp_path / "shards"
    write_shards(read_table(spark, data_dir, "web_sessions"), str(folder))
    # Deliberately corrupted, so that reading this shard would fail.
    (folder / "shard=sessions_20230430" / "broken.parquet").write_text("not parquet")
    (folder / "shard=sessions_20230502").rename(folder / "sessions_20230502")
    may_df = read_shards(spark, str(folder), "sessions_202305*")
    assert_same_rows(
        may_df.select("fullVisitorId", "shard_suffix"),
        [("b", "20230501"), ("c", "20230502")],
    )
    empty_df = read_shards(spark, str(folder), "sessions_1999*")
    assert (empty_df.count(), empty_df.dtypes) == (0, may_df.dtypes)


def test_missing_or_empty_sql_file_raises(tmp_path):
    with pytest.raises(FileNotFoundError):
        load_sql(tmp_path / "absent.sql")
    (tmp_path / "empty.sql").write_text(" ;\n")
    with pytest.raises(ValueError):
        load_sql(tmp_path / "empty.sql")


def test_bytes_read_audit_logs_scan_size_for_aggregates(spark, small_dir):
    session_count, feed_count = (
        read_table(spark, small_dir, table).count()
        for table in ("web_sessions", "transactions")
    )
    size_mb = Path(small_dir, "web_sessions.parquet").stat().st_size / 1e6
    expected = [
        ("two_columns", session_count, 2, size_mb),
        ("aggregate", 1, 1, size_mb),
        ("all_columns", session_count, 8, size_mb),
    ]
    assert_same_rows(
        audit_bytes_read(spark, small_dir).drop("source"),
        [*expected, ("unsized", feed_count, 2, None)],
    )
