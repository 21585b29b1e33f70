import pytest
from pyspark.sql import functions as F
from shoptrail.operators.joins import (
    fan_out_join,
    compute_join_stats,
    join_sources,
    skew_safe_join,
)
from shoptrail.plans.source_joins import join_matching_null_keys
from shoptrail.quality.profiling import count_duplicates
from shoptrail.session import session_settings, create_local_df
from shoptrail.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows, count_shuffles


def test_join_keys_of_different_types_are_compared_as_strings(spark):
    left = create_local_df(spark, [(7.0,), (1501583974.0,)], "k DOUBLE")
    right = create_local_df(
        spark, [("7",), ("007",), ("7.0",), ("1501583974",)], "k STRING"
    )
    assert_same_rows(join_sources(left, right, ["k"]), [("7",), ("1501583974",)])


def test_join_is_null_safe_unless_disabled(spark):
    df = create_local_df(spark, [(None,), (None,), ("None",), ("",)], "k STRING")
    assert_same_rows(join_sources(df, df, ["k"]), [(None,)] * 4 + [("None",), ("",)])
    assert_same_rows(join_sources(df, df, ["k"], nulls_match=False), [("None",), ("",)])


def test_join_suffixes_overlapping_columns_and_warns_on_duplicate_names(spark, caplog):
    joined = join_sources(
        spark.sql("SELECT 1 `a.k`, 2 v, 3 w, 4 w"),
        spark.sql("SELECT 5 v, 1 `a.k`"),
        ["a.k"],
    )
    assert (joined.columns, collect_rows(joined)) == (
        ["a.k", "v_x", "w", "w_2", "v_y"],
        [("1", 2, 3, 4, 5)],
    )
    assert "left input of the join repeats the column names ['w']" in caplog.text


def test_skew_safe_join_rejects_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError):
        skew_safe_join(spark.range(1), spark.sql("SELECT 0 AS id"), ["id"])


@pytest.mark.parametrize("row_count", [40, 100])
def test_salting_high_fan_out_key_preserves_join_result(spark, row_count):
    left = spark.range(row_count).selectExpr(
        "nullif(id % 5, 4) AS key", "id % 20 AS row"
    )
    right = spark.range(90).selectExpr(
        "nullif(IF(id < 80, 0, id % 4), 3) AS key", "id % 70 AS match"
    )
    assert_same_rows(
        fan_out_join(left, right, ["key"], per_tile=8), left.join(right, "key")
    )


def test_high_fan_out_key_is_distributed_across_partitions(spark):
    left, right = (
        spark.range(0, 2000, 1, 1).selectExpr("id DIV 9999 AS key", f"id AS {name}")
        for name in "ab"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        partition_sizes = collect_rows(
            fan_out_join(left, right, ["key"]).groupBy(F.spark_partition_id()).count()
        )
    assert (
        sum(n for _, n in partition_sizes) == 2000**2
        and max(n for _, n in partition_sizes) <= 2000**2 / 2
    )


def test_duplicate_null_key_rows_are_distributed_across_partitions_with_default_config(
    spark,
):
    df = spark.range(0, 4100, 1, 1).selectExpr("IF(id < 4000, NULL, id) AS key")
    partition_sizes = [
        n
        for _, n in collect_rows(
            join_sources(df, df, ["key"]).groupBy(F.spark_partition_id()).count()
        )
    ]
    assert (
        sum(partition_sizes) == 4000**2 + 100 and max(partition_sizes) < 4000**2 / 1.9
    )


def test_fan_out_join_handles_hash_collisions_and_map_columns(spark):
    df = spark.range(20).selectExpr(
        "IF(id < 8, 'x', NULL) AS `a.b`",
        "IF(id < 8, NULL, 'x') AS c",
        "map(1, id) AS m",
    )
    joined = fan_out_join(df, df.drop("m"), ["a.b", "c"], per_tile=3, nulls_match=True)
    assert joined.columns == df.columns
    assert_same_rows(joined.groupBy("c").count(), [(None, 64), ("x", 144)])


@pytest.mark.parametrize("nulls_match", [True, False])
def test_join_stats_match_actual_join(spark, odd_dir, nulls_match):
    details = read_table(spark, odd_dir, "order_details")
    keys = ["Order_ID", "Product_ID"]
    left = details.select(*keys, "Total_Amount")
    right = details.select(*reversed(keys))
    stats = compute_join_stats(left, right, keys, nulls_match).first()
    joined = join_sources(left, right, keys, nulls_match=nulls_match)
    assert stats[:4] == (details.count(), 3, details.count(), 2)
    assert (stats.result_rows, stats.duplicated_rows) == tuple(
        count_duplicates(joined).first()
    )
    assert stats.duplicated_rows == joined.toPandas().duplicated().sum() > 0


def test_join_stats_without_skew_shuffle_rows_and_totals_once_each(spark):
    df = spark.range(6000).selectExpr("id DIV 3 AS key", "id % 2 AS value")
    stats = compute_join_stats(df, df, ["key"])
    assert count_shuffles(stats) == 2
    assert collect_rows(stats) == [(6000, 2, 6000, 2, 2000 * 9, 3, 2000 * 5)]


@pytest.mark.parametrize("nulls_match", [True, False])
@pytest.mark.parametrize("hot_key", ["NULL", "7"])
def test_join_stats_distribute_hot_key_and_include_it_in_totals(
    spark, hot_key, nulls_match
):
    left = spark.range(9000).selectExpr(
        f"IF(id < 3000, {hot_key}, nullif(id % 1500, 0)) AS key",
        "IF(id < 3000, id DIV 2, nullif(id % 8, 0)) AS value",
    )
    right = spark.range(4000).selectExpr(
        "nullif(id DIV 4 * 7, 0) AS key", "nullif(id % 3, 0) AS value"
    )
    stats = compute_join_stats(left, right, ["key"], nulls_match)
    assert count_shuffles(stats) == 4
    joined_count, duplicate_count = count_duplicates(
        join_sources(left, right, ["key"], nulls_match=nulls_match)
    ).first()
    assert collect_rows(stats) == [(9000, 2, 4000, 2, joined_count, 3, duplicate_count)]


@pytest.mark.parametrize("left_rows, right_rows", [(0, 0), (0, 3000), (3000, 0)])
def test_join_stats_report_input_counts_when_either_side_is_empty(
    spark, left_rows, right_rows
):
    stats = compute_join_stats(spark.range(left_rows), spark.range(right_rows), ["id"])
    assert collect_rows(stats) == [(left_rows, 1, right_rows, 1, 0, 1, 0)]


def test_feed_prices_are_materialised_once(spark, small_dir, written):
    joined = join_matching_null_keys(spark, small_dir)
    reads_feed = [
        any("transactions.parquet" in file for file in df.inputFiles())
        for df in (*written, joined)
    ]
    assert reads_feed[0] and not any(reads_feed[1:])
