"""A catalog namespace of plain Parquet tables with support for idempotent writes."""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Collection, Mapping
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.functions.names import quoted
from shoptrail.session import (
    resolve_hadoop_path,
    bind_to_session,
    create_isolated_session,
    create_scratch_folder,
)
from shoptrail.sinks.marks import Marks

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ANSI_SQL_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.scripting.enabled": "true",
}
# CREATE TABLE IF NOT EXISTS is not atomic, so it can fail when threads race to create the same table.
_CREATE_LOCK = threading.Lock()


class Warehouse:
    """Manages the tables of one namespace under a common root directory.

    Tables are external and stored at `LOCATION/TABLE/table-data=current`. The extra partition level
    lets dynamic partition overwrite swap in a rebuilt table only after it is fully written. Tables
    that exist in storage but not in the session's catalog are registered on demand.
    """

    def __init__(self, spark: SparkSession, namespace: str, location: str):
        fs, path = resolve_hadoop_path(spark, str(location))
        self.spark = spark
        self.namespace = namespace
        self.location = fs.makeQualified(path).toString()
        self._linked: dict[str, DataFrame] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(namespace)} LOCATION :folder",
            {"folder": self.location},
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse for a job run without one. Its files are deleted on application exit."""
        return cls(spark, f"run_{uuid.uuid4().hex}", create_scratch_folder(spark))

    def qualified(self, table: str) -> str:
        """Return the qualified SQL name. `table` is used in paths, so only letters, digits and underscores are valid."""
        if not re.fullmatch(r"\w+", table, re.ASCII):
            raise ValueError(f"{table!r} cannot be the name of a table")
        return f"{quoted(self.namespace)}.{quoted(table)}"

    def table_folder(self, table: str) -> str:
        """Return the table's data directory."""
        return f"{self.location}/{table}/table-data=current"

    def work_folder(self, *parts: str) -> str:
        """Return a path under the warehouse root for exports, models, streaming checkpoints or progress markers."""
        return "/".join(
            [self.location, "job-files", *(quote(part, safe="") for part in parts)]
        )

    def exists(self, table: str) -> bool:
        """Return whether the table exists, registering it from storage if it is not in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(table)) or self._attach(
            table
        )

    def read(self, table: str) -> DataFrame:
        """Refresh and read the table, raising an error if it does not exist."""
        if self.exists(table):
            self.spark.catalog.refreshTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def read_labelled(self, table: str, label: str) -> DataFrame:
        """Read only the rows appended with `label`."""
        return self.spark.read.schema(self.read(table).schema).parquet(
            self._label_folder(table, label)
        )

    def schema_of(self, table: str) -> StructType | None:
        """Return the table's schema, or None if the table does not exist."""
        return self.read(table).schema if self.exists(table) else None

    def query(
        self, sql: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run Spark SQL with this namespace as the current database and double-quoted identifiers enabled.

        Uses an isolated session so the caller's temp views cannot shadow warehouse tables.
        Named parameter markers (`:NAME`) are bound from `parameters`.
        """
        self._attach_all()
        isolated_session = create_isolated_session(self.spark, _ANSI_SQL_SETTINGS)
        isolated_session.catalog.setCurrentDatabase(self.namespace)
        for name, df in list(self._linked.items()):
            bind_to_session(df, isolated_session).createTempView(name)
        return bind_to_session(
            isolated_session.sql(sql, parameters and dict(parameters)), self.spark
        )

    def execute(self, sql: str, parameters: Mapping[str, object] | None = None) -> None:
        """Run DDL or DML through `query`, then refresh the tables so the caller's session sees the changes."""
        try:
            self.query(sql, parameters)
        finally:
            for table in (
                self.spark.sql(f"SHOW TABLES IN {quoted(self.namespace)}")
                .filter("NOT isTemporary")
                .collect()
            ):
                self.spark.catalog.refreshTable(self.qualified(table.tableName))

    def create(
        self, table: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create the table if it does not exist."""
        if not self.exists(table):
            self._register(table, schema, partition_by)

    def link(self, name: str, df: DataFrame) -> None:
        """Expose `df` to `query` as a temp view until the table with the same name is replaced."""
        self._linked[name] = df

    def append(self, table: str, df: DataFrame, label: str | None = None) -> None:
        """Append `df`, matching columns by name and creating the table if needed.

        Reusing a `label` overwrites the rows previously appended with it, which makes retries
        idempotent. Each append writes to its own directory, isolating it from concurrent appends
        and from partial output left by failed ones.
        """
        self.create(table, df.schema)
        columns = self._columns(table)
        if sorted(df.columns) != sorted(columns):
            raise ValueError(
                f"Table {table} has the columns {columns}, not {df.columns}"
            )
        writer = df.select(*map(quoted, columns)).write
        if label is None and self._mismatch(table):
            writer.insertInto(self.qualified(table))
        else:
            self._require_own(table)
            writer.parquet(
                self._label_folder(table, label or uuid.uuid4().hex), mode="overwrite"
            )
        self.spark.catalog.refreshTable(self.qualified(table))

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with `df` and read it back. Existing data is preserved if computing `df` fails."""
        if partition_by is not None:
            self.replace_partitions(table, df, partition_by, self.partitions(table))
            return self.read(table)
        self._require_own(table)
        observation = Observation()
        (
            df.observe(observation, F.expr("count(*) AS row_count"))
            .select("*", F.lit("current").alias("table-data"))
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(
                f"{self.location}/{table}", mode="overwrite", partitionBy="table-data"
            )
        )
        if not observation.get.get("row_count"):
            # Dynamic partition overwrite is a no-op for an empty DataFrame.
            df.limit(0).write.parquet(self.table_folder(table), mode="overwrite")
        qualified_name = self.qualified(table)
        if (
            self.spark.catalog.tableExists(qualified_name)
            and self.spark.table(qualified_name).dtypes != df.dtypes
        ):
            self.spark.sql(
                f"DROP TABLE {qualified_name}"
            )  # The table is external, so only its metadata is dropped.
        self._register(table, df.schema)
        self._linked.pop(table, None)
        self.spark.catalog.refreshTable(qualified_name)
        return self.spark.table(qualified_name)

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: str, values: Collection = ()
    ) -> None:
        """Overwrite the partitions present in `df` and truncate any others listed in `values`.

        No other partition is read or written. Rows are rebalanced first, so a small partition gets
        one file instead of one per task, while a large partition is still written in parallel.
        """
        self.create(table, df.schema, partition_by)
        self._require_own(table, partition_by)
        requested_values = {None if value is None else str(value) for value in values}
        stale_partitions = {
            value or _NULL_PARTITION
            for value in self.partitions(table)
            if value in requested_values
        }
        observation = Observation()
        df = df.select(*map(quoted, self._columns(table))).hint(
            "rebalance", partition_by
        )
        partitions_expr = F.collect_set(
            F.coalesce(F.col(partition_by).cast("string"), F.lit(_NULL_PARTITION))
        )
        df.observe(observation, partitions_expr.alias("partitions")).write.insertInto(
            self.qualified(table), overwrite=True
        )
        for value in stale_partitions - set(observation.get.get("partitions", ())):
            partition_dir = f"{self.table_folder(table)}/{partition_by}={value}"
            df.drop(partition_by).limit(0).write.parquet(
                partition_dir, mode="overwrite"
            )
        self.spark.catalog.refreshTable(self.qualified(table))

    def partitions(self, table: str) -> list[str | None]:
        """Return the values of a single date or numeric partition column as strings, or [] if the table is missing."""
        if not self.exists(table):
            return []
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.qualified(table)}"
        ).collect()
        values = [row.partition.partition("=")[2] for row in partition_rows]
        return [None if value == _NULL_PARTITION else value for value in values]

    def _label_folder(self, table: str, label: str) -> str:
        return f"{self.table_folder(table)}/append-{uuid.uuid5(uuid.NAMESPACE_OID, label).hex}"

    def _register(
        self, table: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        schema = schema.toNullable()
        table_clauses = "OPTIONS (recursiveFileLookup 'true')"
        if partition_by:
            table_clauses = f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({quoted(partition_by)})"
            # Save the schema because later sessions cannot recover the partition column type from directory names.
            self._definition(table).add(
                "partitioned", json.dumps([schema.jsonValue(), partition_by])
            )
        fs, table_path = resolve_hadoop_path(self.spark, self.table_folder(table))
        fs.mkdirs(table_path)
        with _CREATE_LOCK:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({schema.toDDL()}) "
                f"USING parquet {table_clauses} LOCATION :folder",
                {"folder": self.table_folder(table)},
            )

    def _definition(self, table: str) -> Marks:
        return Marks(self.spark, f"{self.location}/{table}/definition")

    def _attach(self, table: str) -> bool:
        fs, table_path = resolve_hadoop_path(self.spark, self.table_folder(table))
        if not fs.exists(table_path):
            return False
        if "partitioned" in (definition := self._definition(table)):
            schema, partition_by = json.loads(definition.note("partitioned"))
            self._register(table, StructType.fromJson(schema), partition_by)
            self.spark.catalog.recoverPartitions(self.qualified(table))
            return True
        try:
            self._register(
                table,
                self.spark.read.parquet(
                    self.table_folder(table), recursiveFileLookup=True
                ).schema,
            )
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return False  # The initial write was interrupted before it committed any files.
            raise
        return True

    def _attach_all(self) -> None:
        fs, glob_path = resolve_hadoop_path(self.spark, self.table_folder("*"))
        for status in fs.globStatus(glob_path) or ():
            self.exists(status.getPath().getParent().getName())

    def _details(self, table: str) -> dict:
        return json.loads(
            self.spark.sql(
                f"DESCRIBE EXTENDED {self.qualified(table)} AS JSON"
            ).first()[0]
        )

    def _columns(self, table: str) -> list[str]:
        """Return column names from the catalog without listing the table's files."""
        return [column["name"] for column in self._details(table)["columns"]]

    def _mismatch(self, table: str, partition_by: str | None = None) -> str | None:
        """Describe a location or partitioning mismatch with the existing table, or return None if there is none."""
        if not self.spark.catalog.tableExists(self.qualified(table)):
            return None
        details = self._details(table)
        expected_path = resolve_hadoop_path(self.spark, self.table_folder(table))[1]
        if "location" not in details or not expected_path.equals(
            resolve_hadoop_path(self.spark, details["location"])[1]
        ):
            return f"is not stored in {self.location}"
        if (partition_columns := details.get("partition_columns", [None])) != [
            partition_by
        ]:
            return f"is partitioned by {partition_columns}, not by {partition_by}"
        return None

    def _require_own(self, table: str, partition_by: str | None = None) -> None:
        """Raise an error to prevent overwriting a table with a different location or partitioning."""
        if mismatch := self._mismatch(table, partition_by):
            raise ValueError(f"Table {self.qualified(table)} {mismatch}")
