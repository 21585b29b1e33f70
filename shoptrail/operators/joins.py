"""Skew-safe equi-joins, and joins between results from different sources."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.names import (
    rename_duplicate_columns,
    quoted,
    find_duplicate_names,
    require_columns,
)
from shoptrail.functions.text import normalise_join_key
from shoptrail.functions.values import (
    FINGERPRINT_COLUMNS,
    all_not_null,
    with_fingerprint,
)
from shoptrail.session import materialize

logger = logging.getLogger(__name__)

# (left, right) suffixes for non-key columns that appear in both join inputs.
OVERLAP_SUFFIXES = ("_x", "_y")

_JOINED_ROWS_PER_TASK = 20_000_000
_KEY_FINGERPRINT_COLUMNS = ("key_high", "key_low")
_BUCKETS_PER_PARTITION = 16


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join on `keys` (inner, left, semi or anti) so that adaptive query execution can split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. Joining to an aggregate on the same keys, or grouping
    by them afterwards, silently disables this. Starting the join condition with a hash of the keys
    gives the join its own shuffles, as well as a cheap sort prefix. No broadcast is forced, but Spark
    can still choose one when a side is below the broadcast threshold.
    """
    quoted_keys = [quoted(key) for key in keys]
    aliases = [f"_right_key_{index}" for index in range(len(keys))]
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"Join keys {mismatched_keys} have different types on the two sides"
        )
    equality_op = "<=>" if nulls_match else "="
    condition = " AND ".join(
        [f"xxhash64({', '.join(quoted_keys)}) = xxhash64({', '.join(aliases)})"]
        + [f"{name} {equality_op} {alias}" for name, alias in zip(quoted_keys, aliases)]
    )
    return left.join(
        right.withColumnsRenamed(dict(zip(keys, aliases))), F.expr(condition), how
    ).drop(*aliases)


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    per_tile: int = 64,
    nulls_match: bool = False,
) -> DataFrame:
    """Inner-join on `keys`, salting many-to-many hot keys to distribute their output across tasks.

    Spark sizes tasks by their input, so a single task would otherwise write a hot key's entire cross product.
    A key with more than `per_tile` rows on each side is split into tiles of about `per_tile` by `per_tile` rows,
    which are repartitioned according to the estimated output size. Detecting hot keys takes an extra scan of
    the keys of `right`, and of `left` too if there are any candidates.
    """

    def with_key_hash(df: DataFrame) -> DataFrame:
        matchable = df if nulls_match else df.filter(all_not_null(*map(quoted, keys)))
        return matchable.withColumn("_key", F.xxhash64(*map(quoted, keys)))

    def count_salt_buckets(df: DataFrame, count_column: str) -> DataFrame:
        return (
            df.groupBy("_key")
            .agg(F.expr(f"ceil(count(*) / {per_tile:d}) AS {count_column}"))
            .filter(f"{count_column} > 1")
        )

    hot_keys = count_salt_buckets(with_key_hash(right), "_columns")
    if hot_keys.isEmpty():
        return skew_safe_join(left, right, keys, nulls_match=nulls_match)
    hot_keys = materialize(hot_keys)
    candidates = skew_safe_join(with_key_hash(left), hot_keys, ["_key"], "semi")
    hot_keys = materialize(
        hot_keys.join(count_salt_buckets(candidates, "_rows"), "_key")
    )
    num_tiles = hot_keys.selectExpr("sum(_rows * _columns)").first()[0]
    if not num_tiles:
        return skew_safe_join(left, right, keys, nulls_match=nulls_match)
    parallelism = min(num_tiles, 2 * left.sparkSession.sparkContext.defaultParallelism)
    num_tasks = max(parallelism, num_tiles * per_tile**2 // _JOINED_ROWS_PER_TASK)

    def partition_by_tile(
        df: DataFrame, salt_column: str, other_salt_column: str
    ) -> DataFrame:
        # Salt by row ID so that duplicate rows are spread too. The ID is nondeterministic, so materialize the result.
        salt = F.expr(f"pmod(xxhash64(monotonically_increasing_id()), {salt_column}s)")
        salted = materialize(
            skew_safe_join(with_key_hash(df), hot_keys, ["_key"]).withColumn(
                salt_column, salt
            )
        )
        other_salts = F.expr(f"explode(sequence(0, {other_salt_column}s - 1))")
        replicated = salted.repartition(num_tasks, "_key", salt_column).withColumn(
            other_salt_column, other_salts
        )
        tile = F.xxhash64("_key", "_row", "_column").alias("_tile")
        return replicated.select(
            tile, F.struct(*map(quoted, df.columns)).alias(salt_column)
        ).repartition(num_tasks, "_tile")

    # Join on the tile alone to reuse the partitioning above; array_contains keeps the real keys out of the equi-join.
    left_key, right_key = (
        F.struct(*(F.col(side)[key].alias(key) for key in keys))
        for side in ("_row", "_column")
    )
    paired = partition_by_tile(left, "_row", "_column").join(
        partition_by_tile(right, "_column", "_row").hint("merge"), "_tile"
    )
    hot_joined = paired.filter(F.array_contains(F.array(left_key), right_key)).select(
        "_row.*",
        *(F.col("_column")[name] for name in right.columns if name not in keys),
    )
    non_hot_inputs = (
        skew_safe_join(with_key_hash(df), hot_keys, ["_key"], "anti").drop("_key")
        for df in (left, right)
    )
    return skew_safe_join(*non_hot_inputs, keys, nulls_match=nulls_match).union(
        hot_joined
    )


def join_sources(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    output_columns: Sequence[str] | None = None,
    nulls_match: bool = True,
) -> DataFrame:
    """Inner-join two DataFrames many-to-many, comparing and returning the join keys as strings.

    Null keys match each other unless `nulls_match` is False. Non-key columns present on both sides get
    `OVERLAP_SUFFIXES`. Duplicate column names within one side are numbered, with a warning. An unknown key
    or output column raises an error. Keys with many rows on both sides are salted: see `fan_out_join`.
    """
    for side, df in (("left", left), ("right", right)):
        if duplicates := find_duplicate_names(df.columns):
            logger.warning(
                "The %s input of the join repeats the column names %s", side, duplicates
            )
    inputs = [_cast_keys_to_string(left, keys), _cast_keys_to_string(right, keys)]
    overlapping = find_duplicate_names(
        name for df in inputs for name in df.columns if name not in keys
    )
    left, right = (
        df.withColumnsRenamed(
            {name: name + suffix for name in df.columns if name.lower() in overlapping}
        )
        for df, suffix in zip(inputs, OVERLAP_SUFFIXES)
    )
    joined = fan_out_join(left, right, keys, nulls_match=nulls_match)
    if collisions := find_duplicate_names(joined.columns):
        raise ValueError(
            f"Suffixed column names collide with existing ones: {collisions}"
        )
    if output_columns is None:
        return joined
    require_columns(joined, output_columns)
    return joined.select(*map(quoted, output_columns))


def compute_join_stats(
    left: DataFrame, right: DataFrame, keys: Sequence[str], nulls_match: bool = True
) -> DataFrame:
    """Return one row with the shapes of both inputs, and the shape and duplicate count of the `join_sources` result.

    The statistics cover all joined columns, before any projection. They are computed without running
    the join: per key, the output row count is the product of the input row counts, and the distinct
    count is the product of the input distinct counts. The cost is therefore independent of fan-out.
    The keys are scanned eagerly to detect hot keys, as only their rows need a second shuffle.
    """
    left = _cast_keys_to_string(left, keys)
    right = _cast_keys_to_string(right, keys)
    can_match = (
        "true"
        if nulls_match
        else " AND ".join(f"{quoted(name)} IS NOT NULL" for name in keys)
    )

    def compute_fingerprints(df: DataFrame, is_left: bool) -> DataFrame:
        fingerprinted = with_fingerprint(
            with_fingerprint(df, [n for n in df.columns if n not in keys]),
            keys,
            _KEY_FINGERPRINT_COLUMNS,
        )
        return fingerprinted.selectExpr(
            *_KEY_FINGERPRINT_COLUMNS,
            *FINGERPRINT_COLUMNS,
            f"{can_match} AS can_match",
            f"{is_left} AS is_left",
        )

    fingerprints = compute_fingerprints(left, True).union(
        compute_fingerprints(right, False)
    )
    is_hot = _is_hot_key_candidate(fingerprints)
    key_counts = _count_non_hot_keys(fingerprints.filter(~is_hot)).unionByName(
        _count_hot_keys(fingerprints.filter(is_hot))
    )
    return key_counts.selectExpr(
        "coalesce(sum(left_rows), 0) AS df1_rows",
        f"{len(left.columns)} AS df1_cols",
        "coalesce(sum(right_rows), 0) AS df2_rows",
        f"{len(right.columns)} AS df2_cols",
        "coalesce(sum(IF(can_match, left_rows * right_rows, 0)), 0) AS result_rows",
        f"{len(left.columns) + len(right.columns) - len(keys)} AS result_cols",
        "coalesce(sum(IF(can_match, left_rows * right_rows - different_rows, 0)), 0) AS duplicated_rows",
    )


def _is_hot_key_candidate(fingerprints: DataFrame) -> Column:
    """Return a predicate matching all keys whose hash bucket exceeds an eighth of an average shuffle partition.

    Rows are counted by hash bucket, so each task shuffles one count per bucket rather than one per key.
    """
    num_buckets = _BUCKETS_PER_PARTITION * int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = F.pmod(_KEY_FINGERPRINT_COLUMNS[0], F.lit(num_buckets))
    bucket_sizes = dict(fingerprints.groupBy(bucket).count().collect())
    average_size = sum(bucket_sizes.values()) / num_buckets
    return bucket.isin(
        [
            bucket_id
            for bucket_id, size in bucket_sizes.items()
            if size > 2 * average_size
        ]
    )


def _count_non_hot_keys(fingerprints: DataFrame) -> DataFrame:
    """Count the left, right and distinct joined rows per key, in one shuffle that sends each key to a single task.

    Both windows share one sort, whereas two aggregations in the same task would need four hash tables.
    """
    key_window = Window.partitionBy(*_KEY_FINGERPRINT_COLUMNS)
    ordered_window = key_window.orderBy("is_left", *FINGERPRINT_COLUMNS)
    row_number = F.row_number().over(ordered_window)

    def count_rows(condition: str) -> Column:
        return F.count_if(F.expr(condition)).over(key_window)

    counts = fingerprints.withColumns(
        {"place": row_number, "is_new": row_number == F.rank().over(ordered_window)}
    ).select(
        "place",
        "can_match",
        count_rows("is_left").alias("left_rows"),
        count_rows("NOT is_left").alias("right_rows"),
        (count_rows("is_new AND is_left") * count_rows("is_new AND NOT is_left")).alias(
            "different_rows"
        ),
    )
    return counts.filter("place = 1").drop("place")


def _count_hot_keys(fingerprints: DataFrame) -> DataFrame:
    """Compute the same counts as `_count_non_hot_keys` in two shuffles; the first spreads each key across tasks."""
    return (
        fingerprints.groupBy(*fingerprints.columns)
        .count()
        .groupBy(*_KEY_FINGERPRINT_COLUMNS, "can_match")
        .agg(
            F.expr("sum(IF(is_left, count, 0)) AS left_rows"),
            F.expr("sum(IF(is_left, 0, count)) AS right_rows"),
            F.expr("count_if(is_left) * count_if(NOT is_left) AS different_rows"),
        )
        .drop(*_KEY_FINGERPRINT_COLUMNS)
    )


def _cast_keys_to_string(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        raise ValueError("A join needs at least one key column")
    require_columns(df, keys)
    if ambiguous := [
        key for key in keys if key.lower() in find_duplicate_names(df.columns)
    ]:
        raise ValueError(f"Join keys {ambiguous} occur more than once in an input")
    df = rename_duplicate_columns(df)
    return df.withColumns(
        {
            key: normalise_join_key(F.expr(quoted(key)), df.schema[key].dataType)
            for key in keys
        }
    )
