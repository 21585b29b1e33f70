"""Ranks, running totals and exact quantiles over groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.session import materialize, compute_task_count


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based `rank`.

    Spark also applies the limit before the shuffle, so a hot key shuffles only `limit` rows per task.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"rank <= {limit:d}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1).drop("rank")


def first_per_group_of_wide_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    rows_per_task: int,
) -> DataFrame:
    """Return the first row of each group, for rows that are much larger in memory than on disk.

    To apply a limit before the shuffle, Spark sorts each task's entire input. Unlike `first_per_group`,
    this counts the keys first and repartitions the unsorted rows to about `rows_per_task` per task. A
    larger group is split across partitions, and only its first row in each is shuffled for the final ranking.
    """
    group_sizes = df.groupBy(*keys).agg(F.expr("count(*) AS _rows"))
    total_rows, max_group_size = group_sizes.selectExpr(
        "coalesce(sum(_rows), 0)", "coalesce(max(_rows), 0)"
    ).first()
    num_partitions = compute_task_count(df.sparkSession, total_rows, rows_per_task)
    if max_group_size > rows_per_task:
        salted = df.withColumn(
            "_part", F.expr("xxhash64(monotonically_increasing_id())")
        ).repartition(num_partitions, "_part")
        return first_per_group(salted.drop("_part"), keys, order_by)
    return first_per_group(df.repartition(num_partitions, *keys), keys, order_by)


def top_overall(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows, with a 1-based `rank`. Only those rows are ranked in a single partition."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def weighted_sample_key(id_cols: Sequence[str], weight: Column, seed: int) -> Column:
    """Return a sort key that ranks a row first in its group with probability proportional to `weight`.

    The key is an exponential variate derived from a hash of `id_cols`, so the order is deterministic
    for a given seed, regardless of partitioning or task retries.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *id_cols), 11)
    return -F.log((bits + 1) / 2.0**53) / weight


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add `<amount>_before`, the sum over the group's preceding rows, and `<amount>_total`, the group total.

    Rows must be unique on `keys` and `order_by`, so aggregate ties first. A plain window would sort
    each group in one task. Instead, the rows are evenly range-partitioned, and only one subtotal per
    range is shuffled by group key. The sum of all preceding ranges is then prepended to each range
    as an offset row.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    preceding_ranges = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_range", *keys)
        .agg(*(F.sum(amount).alias(amount) for amount in amount_cols))
        .select(
            "_range",
            *keys,
            *(
                F.sum(amount).over(group_window).alias(f"{amount}_total")
                for amount in amount_cols
            ),
            *(
                F.coalesce(F.sum(amount).over(preceding_ranges), F.lit(0)).alias(amount)
                for amount in amount_cols
            ),
            F.lit(True).alias("_opens"),
        )
    )
    range_window = Window.partitionBy("_range", *keys).orderBy(
        F.desc("_opens"), *order_by
    )
    preceding_rows = range_window.rowsBetween(Window.unboundedPreceding, -1)
    group_totals = {
        f"{amount}_total": F.first(f"{amount}_total").over(preceding_rows)
        for amount in amount_cols
    }
    running_totals = {
        f"{amount}_before": F.sum(amount).over(preceding_rows) for amount in amount_cols
    }
    with_offsets = partitioned.unionByName(offsets, allowMissingColumns=True)
    return (
        with_offsets.withColumns(group_totals | running_totals)
        .filter("_opens IS NULL")
        .drop("_range", "_opens")
    )


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative and total counts that `quantile` needs to rows of (`keys`, `value_col`, `count`)."""
    return with_running_totals(counts, keys, [value_col], ["count"])


def quantile(value_col: str, probability: Fraction) -> Column:
    """Aggregate `with_cumulative_counts` output to an exact quantile: ascending rank ceil(probability * n) of n."""
    return F.expr(
        f"max({value_col}) FILTER (WHERE count > 0 "
        f"AND count_before * {probability.denominator} < count_total * {probability.numerator})"
    )


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Return one row per group with a column for each named quantile of `value_col`; see `quantile`."""
    cumulative_counts = with_cumulative_counts(
        df.groupBy(*keys, value_col).count(), keys, value_col
    )
    return cumulative_counts.groupBy(*keys).agg(
        *(quantile(value_col, p).alias(name) for name, p in probabilities.items())
    )
