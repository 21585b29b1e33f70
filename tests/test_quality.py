import pytest

from shoptrail.quality.cleaning import (
    drop_all_null_columns,
    remove_reloaded_rows,
    deduplicate_across_loads,
)
from shoptrail.quality.deliveries import visitor_id_repairs
from shoptrail.quality.validation import (
    is_valid,
    load_complete_rows,
    load_with_quarantine,
)
from shoptrail.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.shop import make_feed_row, session, write_shop


@pytest.mark.parametrize(
    "sql, required, expected",
    [
        ("SELECT 1 AS id", ["ID"], False),
        ("SELECT 1 AS id, double('NaN') AS optional", ["id"], False),
        (
            "SELECT '' AS id, 'nan' AS word, array() AS list, array(NULL) AS holes",
            ["id"],
            True,
        ),
        ("SELECT int(NULL) AS id WHERE false", ["id"], True),
    ],
)
def test_is_valid_edge_cases(spark, sql, required, expected):
    assert is_valid(spark.sql(sql), required) is expected


def test_load_is_idempotent_and_quarantine_keeps_all_columns(spark, warehouse, odd_dir):
    details = read_table(spark, odd_dir, "order_details")
    for _ in range(2):
        assert (
            load_with_quarantine(spark, odd_dir, warehouse).count() == details.count()
        )
    assert warehouse.read("order_details_quarantine").columns == [
        *details.columns,
        "missing_fields",
    ]
    assert (
        load_with_quarantine(spark, odd_dir, warehouse, load_id="another").count()
        == 2 * details.count()
    )


def test_missing_required_column_fails_before_writing(spark, warehouse):
    with pytest.raises(ValueError, match="amount"):
        load_complete_rows(warehouse, "t", spark.range(1), ["id", "amount"], "load")
    assert not warehouse.exists("t") and not warehouse.exists("t_quarantine")


def test_drop_all_null_columns_preserves_rows_and_column_order(
    spark, warehouse, odd_dir
):
    drop_all_null_columns(spark, odd_dir, warehouse)
    expected = read_table(spark, odd_dir, "order_details").drop(
        "Tax_Rate", "Legacy_Code"
    )
    assert warehouse.read("order_details_trimmed").columns == expected.columns
    assert_same_rows(warehouse.read("order_details_trimmed"), expected)


def test_deduplication_across_loads_is_idempotent(spark, warehouse, odd_dir):
    remove_reloaded_rows(spark, odd_dir, warehouse)
    cleaned = warehouse.read("transactions_cleaned")
    feed = read_table(spark, odd_dir, "transactions")
    assert (
        cleaned.dtypes == feed.dtypes
        and cleaned.distinct().count() < cleaned.count() < feed.count()
    )
    assert_same_rows(deduplicate_across_loads(cleaned), cleaned)


def test_existing_trimmed_table_is_emptied_when_all_columns_are_dropped(
    spark, warehouse, odd_dir, empty_dir
):
    for data_dir in (odd_dir, empty_dir):
        drop_all_null_columns(spark, data_dir, warehouse)
    assert warehouse.read("order_details_trimmed").count() == 0


def test_short_visitor_id_present_in_sessions_is_not_repaired(spark, tmp_path):
    sessions = [session(visitor, 0) for visitor in ("7", "7".zfill(19), "8".zfill(19))]
    data_dir = write_shop(
        tmp_path,
        web_sessions=sessions,
        transactions=[make_feed_row(visitor, 1, "A") for visitor in "78"],
    )
    assert_same_rows(visitor_id_repairs(spark, data_dir), [("8".zfill(19), "8", 1, 10)])
