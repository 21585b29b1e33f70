"""Window helpers for timelines that may be too large for one task, such as that of a shared terminal.

Input must be aggregated to one row per key and `second`. Processing then has two stages: within each
day (`same_day_window`), on at most 86,400 rows, and across days, on a few summary rows per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoptrail.functions.timestamps import epoch_day


def with_day(df: DataFrame) -> DataFrame:
    """Add `day`, the epoch day used to partition the timeline."""
    return df.withColumn("day", epoch_day(F.col("second")))


def same_day_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by key and day."""
    return Window.partitionBy(*keys, "day")


def preceding_days_window(keys: Sequence[str | Column]) -> WindowSpec:
    """Return a window over all preceding days for the same key. Use on daily summaries only."""
    return (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )


def following_days_window(keys: Sequence[str | Column]) -> WindowSpec:
    """Return a window over all following days for the same key. Use on daily summaries only.

    It sorts descending because Spark evaluates an unbounded-following frame in quadratic time.
    """
    return (
        Window.partitionBy(*keys)
        .orderBy(F.desc("day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )


def with_next_value(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add `next_<value_col>` from the key's next row, or null on its last row. `value_col` must not contain nulls."""
    next_col = f"next_{value_col}"
    day_window = same_day_window(keys).orderBy("second")
    daily = with_day(df).withColumns(
        {
            next_col: F.lead(value_col).over(day_window),
            "_place": F.row_number().over(day_window),
        }
    )
    # Only the first and last row of each day share a window partition with other days.
    interior_day = F.expr(f"IF(_place > 1 AND {next_col} IS NOT NULL, day, NULL)")
    cross_day_window = Window.partitionBy(*keys, interior_day).orderBy("second")
    return daily.withColumn(
        next_col, F.coalesce(next_col, F.lead(value_col).over(cross_day_window))
    ).drop("_place", "day")
