import csv
import math
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shoptrail.plans.order_detail_loads import append_as_text_table
from shoptrail.session import create_local_df
from shoptrail.sinks.csv_files import read_csv, write_csv
from shoptrail.sinks.marks import Marks
from shoptrail.sinks.merge import MergedTable
from shoptrail.sinks.table_writer import append_rows
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.faults import stopping_before
from tests.shop import NAN, EDGE_CASE_NOTES


def test_replace_overwrites_data_and_schema_and_accepts_empty_input(spark, warehouse):
    warehouse.replace("t", spark.range(5))
    assert collect_rows(warehouse.replace("t", spark.sql("SELECT 'x' AS version"))) == [
        ("x",)
    ]
    assert warehouse.replace("t", spark.range(9).filter("id < 0")).count() == 0
    assert warehouse.read("t").columns == ["id"]


def test_failed_replace_preserves_existing_table(spark, warehouse):
    warehouse.replace("t", spark.range(5))
    with pytest.raises(Exception, match="broken"):
        warehouse.replace(
            "t",
            spark.range(100).selectExpr("IF(id = 99, raise_error('broken'), id) AS id"),
        )
    assert warehouse.read("t").count() == 5


def test_append_is_idempotent_per_label(spark, warehouse):
    for label in ("a", "b/..", "a", None, None):
        warehouse.append("t", spark.range(2), label)
    assert (warehouse.read("t").count(), warehouse.read("t").columns) == (8, ["id"])
    assert warehouse.read_labelled("t", "a").count() == 2


def test_replace_partitions_overwrites_only_listed_or_incoming_partitions(
    spark, warehouse
):
    warehouse.replace(
        "t",
        create_local_df(spark, [(1, 1), (2, 2), (3, 3), (4, None)], "v INT, p INT"),
        "p",
    )
    original_file = (
        warehouse.read("t").filter("p = 3").select(F.input_file_name()).first()
    )
    warehouse.replace_partitions(
        "t", create_local_df(spark, [(1, 10)], "p INT, v INT"), "p", [1, 2, None, 7]
    )
    assert_same_rows(warehouse.read("t"), [(10, 1), (3, 3)])
    assert (
        warehouse.read("t").filter("p = 3").select(F.input_file_name()).first()
        == original_file
    )


def test_new_catalog_discovers_existing_tables(spark, warehouse, restarted):
    warehouse.append("plain", spark.range(2), "label")
    warehouse.replace(
        "by_day", spark.sql("SELECT 1 AS v, DATE '2023-05-01' AS day"), "day"
    )
    assert restarted().read("by_day").dtypes == [("v", "int"), ("day", "date")]
    assert collect_rows(
        restarted().query('SELECT sum("id"), (SELECT count(*) FROM by_day) FROM plain')
    ) == [(1, 1)]
    assert spark.catalog.currentDatabase() == "default"


def test_statement_runs_once_and_is_visible_to_caller_session(spark, warehouse):
    assert warehouse.replace("t", spark.range(2)).count() == 2
    warehouse.execute("INSERT INTO t VALUES (7)")
    assert spark.table(warehouse.qualified("t")).count() == 3


def test_warehouse_location_can_contain_spaces(spark, tmp_path):
    warehouse = Warehouse(spark, "spaced", str(tmp_path / "my tables"))
    warehouse.replace("t", spark.range(1))
    warehouse.append("t", spark.range(2), "label")
    assert warehouse.read("t").count() == 3


def test_replace_rejects_table_stored_outside_warehouse(spark, warehouse):
    spark.range(3).write.saveAsTable(warehouse.qualified("theirs"))
    with pytest.raises(ValueError, match="is not stored in"):
        warehouse.replace("theirs", spark.range(1))
    assert warehouse.read("theirs").count() == 3


def test_replace_rejects_partitioning_mismatch_and_path_traversal(spark, warehouse):
    df = spark.sql("SELECT 1 AS v, 2 AS p")
    warehouse.replace("t", df, "p")
    with pytest.raises(ValueError, match="is partitioned by"):
        warehouse.replace("t", df)
    with pytest.raises(ValueError, match="cannot be the name"):
        warehouse.replace("../t", df)


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(AnalysisException):
        warehouse.read("absent")


def merge_counts(warehouse, batch_id, rows):
    def sum_counts(existing, updates):
        return (
            existing.unionByName(updates)
            .groupBy("p")
            .agg(F.expr("sum(n) AS n"))
            .filter("n != 0")
        )

    MergedTable(warehouse, "t", "p").merge(
        batch_id, create_local_df(warehouse.spark, rows, "n LONG, p INT"), sum_counts
    )


@pytest.mark.parametrize("mark", ["applied-0", "staged-1", "applied-1"])
def test_merge_applies_batches_exactly_once_after_failure(warehouse, restarted, mark):
    def merge_batches(warehouse):
        merge_counts(warehouse, 0, [(1, 1), (1, 2), (1, None)])
        merge_counts(warehouse, 1, [(5, 1), (-1, 2), (5, None)])

    with stopping_before(Marks, "add", lambda name: name == mark):
        merge_batches(warehouse)
    merge_batches(restarted())
    assert_same_rows(restarted().read("t"), [(6, 1), (6, None)])


def test_partition_lost_during_overwrite_is_recovered_from_staging(
    warehouse, restarted
):
    merge_counts(warehouse, 0, [(1, 1)])
    with stopping_before(Warehouse, "replace_partitions", lambda table: True):
        merge_counts(warehouse, 1, [(5, 1)])
    for file in warehouse.read("t").inputFiles():
        Path(urlparse(file).path).unlink()
    assert MergedTable(restarted(), "t", "p").next_batch() == 2
    assert collect_rows(restarted().read("t")) == [(6, 1)]


def test_append_rows_creates_string_columns_and_appends_on_rerun(spark, warehouse):
    df = create_local_df(
        spark,
        [(datetime(2024, 1, 1, 23, 30, 0, 900_000), NAN, [1])],
        "TS TIMESTAMP_NTZ, V DOUBLE, L ARRAY<INT>",
    )
    append_rows(warehouse, "t", df)
    append_rows(warehouse, "t", df.select("L", "V", "TS"))
    assert warehouse.read("t").dtypes == [
        ("ts", "string"),
        ("v", "string"),
        ("l", "string"),
    ]
    assert (
        collect_rows(warehouse.read("t")) == [("2024-01-01 23:30:00", None, "[1]")] * 2
    )


def test_append_rows_preserves_existing_schema_and_rejects_extra_columns(
    spark, warehouse
):
    spark.sql("SELECT 'old' AS Origin, 1 AS n").write.saveAsTable(
        warehouse.qualified("t")
    )
    append_rows(warehouse, "t", spark.sql("SELECT '2' AS N"))
    with pytest.raises(ValueError, match="extra"):
        append_rows(warehouse, "t", spark.sql("SELECT 3 AS n, 4 AS extra"))
    assert_same_rows(warehouse.read("t"), [("old", 1), (None, 2)])


def test_column_name_collision_fails_before_table_creation(spark, warehouse):
    with pytest.raises(ValueError, match="collide"):
        append_rows(warehouse, "t", spark.sql("SELECT 1 AS a, 2 AS A"))
    assert not warehouse.exists("t")


def test_order_details_round_trip_through_text_table(spark, odd_dir):
    def normalize_value(value):
        if isinstance(value, float) and math.isnan(value):
            return None
        return value.replace(microsecond=0) if isinstance(value, datetime) else value

    details = read_table(spark, odd_dir, "order_details")
    text_df = append_as_text_table(spark, odd_dir)
    assert text_df.dtypes == [(name.lower(), "string") for name in details.columns]
    expected = [tuple(map(normalize_value, row)) for row in details.collect()] * 2
    result = collect_rows(
        text_df.select(*(F.col(name).cast(dtype) for name, dtype in details.dtypes))
    )
    assert sorted(map(repr, result)) == sorted(map(repr, expected))


def test_csv_output_round_trips_through_stdlib_reader(spark, tmp_path):
    write_csv(
        create_local_df(
            spark, [(note, 1) for note in EDGE_CASE_NOTES], "note STRING, n INT"
        ),
        str(tmp_path / "export"),
    )
    notes = []
    for part in (tmp_path / "export").glob("*.csv"):
        with part.open(newline="", encoding="utf-8") as file:
            notes += [row["note"] for row in csv.DictReader(file)]
    assert sorted(notes) == sorted(note or "" for note in EDGE_CASE_NOTES)


def test_csv_append_keeps_existing_files_and_overwrite_removes_them(spark, tmp_path):
    folder = tmp_path / "export"
    write_csv(spark.range(3), str(folder))
    original_files = set(folder.glob("*.csv"))
    write_csv(spark.range(3), str(folder), append=True)
    assert (
        original_files < set(folder.glob("*.csv"))
        and read_csv(spark, str(folder), "id LONG").count() == 6
    )
    write_csv(spark.range(1), str(folder))
    assert collect_rows(read_csv(spark, str(folder), "id LONG")) == [(0,)]


def test_failed_csv_overwrite_preserves_export_and_leaves_no_temp_files(
    spark, tmp_path
):
    folder = tmp_path / "export"
    write_csv(spark.range(3), str(folder))
    with pytest.raises(Exception, match="broken"):
        write_csv(
            spark.range(100).selectExpr("IF(id = 99, raise_error('broken'), id) AS id"),
            str(folder),
        )
    assert read_csv(spark, str(folder), "id LONG").count() == 3 and list(
        tmp_path.iterdir()
    ) == [folder]
