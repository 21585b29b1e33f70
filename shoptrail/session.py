"""SparkSession setup, shared scratch storage and execution utilities."""

from __future__ import annotations

import io
import math
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark's default minimum partition sizes are tuned for clusters and would leave most cores idle in local mode.
LOCAL_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.shuffle.partitions": "16",
}

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("shoptrail").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark):
        for key, value in LOCAL_DEFAULTS.items():
            spark.conf.set(key, spark.conf.get(key, value))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def compute_task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return the task count for about `rows_per_task` rows each, or the default parallelism if that is higher."""
    return max(math.ceil(rows / rows_per_task), spark.sparkContext.defaultParallelism)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
        shared_dir = spark.sparkContext.getCheckpointDir()
    return shared_dir.rstrip("/")


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in a new scratch directory and read them back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size
    statistics. The directory is created with a random name and deleted when the application exits.
    """
    return MaterializedFrame(rows).rows


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` and delete the files on exit, e.g. for each micro-batch of a long-running stream."""
    frame = MaterializedFrame(rows)
    try:
        yield frame.rows
    finally:
        frame.release()


class MaterializedFrame:
    """A materialized DataFrame whose storage can be released, e.g. after each iteration of a loop.

    Pass `bucket_by` as (number of buckets, column) to avoid shuffling the rows in joins on that column.
    """

    def __init__(self, rows: DataFrame, bucket_by: tuple[int, str] | None = None):
        spark = rows.sparkSession
        scratch_dir = create_scratch_folder(spark)
        self._file_system, self._folder = resolve_hadoop_path(spark, scratch_dir)
        writer = rows.write.format("parquet").option("compression", "zstd")
        if bucket_by is None:
            writer.save(scratch_dir, mode="append")
            self.rows = spark.read.schema(rows.schema).parquet(scratch_dir)
        else:
            # Bucketing requires a catalog table. The files and resolved plan remain valid after it is dropped.
            table = f"intermediate_{uuid.uuid4().hex}"
            writer.bucketBy(*bucket_by).saveAsTable(table, path=scratch_dir)
            self.rows = spark.table(table)
            spark.sql(f"DROP TABLE {table}")

    def followed_by(self, rows: DataFrame) -> MaterializedFrame:
        """Materialize the next iteration, which may depend on this frame, then release this frame."""
        next_frame = MaterializedFrame(rows)
        self.release()
        return next_frame

    def release(self) -> None:
        """Delete the backing files. `rows` must not be read afterwards."""
        self._file_system.delete(self._folder, True)
        self._file_system.cancelDeleteOnExit(self._folder)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory in shared storage and return its full URI. It is deleted on application exit."""
    fs, scratch_path = resolve_hadoop_path(
        spark, f"{get_shared_folder(spark)}/intermediate/{uuid.uuid4().hex}"
    )
    scratch_path = fs.makeQualified(scratch_path)
    fs.mkdirs(scratch_path)
    fs.deleteOnExit(scratch_path)
    return scratch_path.toString()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so Python workers can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        fs, zip_path = resolve_hadoop_path(
            spark,
            f"{create_scratch_folder(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip",
        )
        with closing(fs.create(zip_path)) as stream:
            stream.write(buffer.getvalue())
        sc.addPyFile(zip_path.toUri().toString())
        _shipped_app_ids.add(sc.applicationId)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a log entry, as a local relation that needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with the catalog and SQL settings of `spark` but its own temp views and current database."""
    isolated_session = spark.newSession()
    inherited_settings = dict(
        spark.conf.getAll.items() - isolated_session.conf.getAll.items()
    )
    for key, value in {**inherited_settings, **settings}.items():
        isolated_session.conf.set(key, value)
    return isolated_session


def bind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind the resolved plan of `rows` to another session."""
    view = f"passed_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently. Wait for all to finish before raising the first error, if any."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
