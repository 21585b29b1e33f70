"""Split a backlog of deliveries into incremental runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_run_cutoffs(
    df: DataFrame, delivery_column: str, num_runs: int
) -> list[str | None]:
    """Return inclusive delivery cutoffs as strings for `num_runs` roughly equal runs. The last is None (unbounded)."""
    if num_runs < 2:
        return [None]
    cutoffs = F.percentile_approx(
        delivery_column, [run / num_runs for run in range(1, num_runs)]
    ).cast("array<string>")
    return [
        *(df.select(delivery_column).distinct().agg(cutoffs).first()[0] or ()),
        None,
    ]
