"""Exactly-once batch merges into a partitioned Parquet table."""

import json
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.sinks.marks import Marks
from shoptrail.sinks.warehouse import Warehouse


class MergedTable:
    """A single-writer warehouse table updated in batches with consecutive IDs starting at 0.

    A merge reads and rewrites only the affected partitions. The result is fully staged before
    any partition is overwritten, so an interruption cannot lose data: the batch either has no
    effect or is recovered from staging. An empty table has no data to lose, so its first
    batch skips staging.
    """

    def __init__(self, warehouse: Warehouse, name: str, partition_by: str):
        self.warehouse = warehouse
        self.name = name
        self.partition_by = partition_by
        self._marks = Marks(
            warehouse.spark, warehouse.work_folder("merges", name, "marks")
        )
        self._staging = warehouse.work_folder("merges", name, "staged")

    def next_batch(self) -> int:
        """Return the next batch ID, first recovering any batch staged by an interrupted run."""
        batch_id = self._marks.count("applied-")
        return batch_id + 1 if self._finish(batch_id) else batch_id

    def merge(
        self,
        batch_id: int,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        partitions: Collection | None = None,
    ) -> None:
        """Overwrite affected partitions with `merge_fn(existing rows, changes_df)`, skipping already applied batches.

        Pass `partitions` to list all affected partitions if some do not appear in `changes_df`.
        If the table does not exist, it is created with the schema of `changes_df`.
        """
        if self._finish(batch_id):
            return
        self.warehouse.create(self.name, changes_df.schema, self.partition_by)
        if not self.warehouse.partitions(self.name):
            self._marks.add(f"first-{batch_id}")
        if f"first-{batch_id}" in self._marks:
            self._publish(
                batch_id,
                merge_fn(self._stored(()), changes_df),
                self.warehouse.partitions(self.name),
            )
            return
        if partitions is None:
            partitions = [
                row[0]
                for row in changes_df.select(self.partition_by).distinct().collect()
            ]
        merged_df = merge_fn(self._stored(partitions), changes_df)
        merged_df.write.parquet(self._staging, mode="overwrite")
        self._marks.add(f"staged-{batch_id}", json.dumps(list(partitions), default=str))
        self._publish(
            batch_id,
            self.warehouse.spark.read.schema(merged_df.schema).parquet(self._staging),
            partitions,
        )

    def _finish(self, batch_id: int) -> bool:
        """Publish the batch if an interrupted run left it staged, and return whether it has been applied."""
        if (
            f"applied-{batch_id}" not in self._marks
            and f"staged-{batch_id}" in self._marks
        ):
            partitions = json.loads(self._marks.note(f"staged-{batch_id}"))
            self._publish(
                batch_id, self.warehouse.spark.read.parquet(self._staging), partitions
            )
        return f"applied-{batch_id}" in self._marks

    def _stored(self, partitions: Collection) -> DataFrame:
        column = F.col(self.partition_by)
        predicate = column.isin([value for value in partitions if value is not None])
        return self.warehouse.read(self.name).filter(
            predicate | column.isNull() if None in partitions else predicate
        )

    def _publish(
        self, batch_id: int, staged_df: DataFrame, partitions: Collection
    ) -> None:
        self.warehouse.replace_partitions(
            self.name, staged_df, self.partition_by, partitions
        )
        self._marks.add(f"applied-{batch_id}")
