"""A Spark data source for WARC web archives, exposed through `read_warc` and `write_warc`.

Files are opened through Arrow's file systems, so a path may be local, shared, HDFS, S3 or GCS.
"""

import operator
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.warc_records import (
    ContentBlock,
    encode_headers,
    compress_record,
    scan_records,
)
from shoptrail.session import resolve_hadoop_path, ship_library

# Maps each header column to its WARC header name and SQL type. The last two headers are specific to this library.
HEADER_COLUMNS = {
    "record_type": ("WARC-Type", "STRING"),
    "record_id": ("WARC-Record-ID", "STRING"),
    "date": ("WARC-Date", "STRING"),
    "target_uri": ("WARC-Target-URI", "STRING"),
    "content_type": ("Content-Type", "STRING"),
    "payload_digest": ("WARC-Payload-Digest", "STRING"),
    "profile": ("WARC-Profile", "STRING"),
    "refers_to": ("WARC-Refers-To", "STRING"),
    "page_id": ("WARC-Page-ID", "LONG"),
    "refers_to_page_id": ("WARC-Refers-To-Page-ID", "LONG"),
}

# Columns that require parsing the HTTP headers. For a revisit, `payload_bytes` is the size of the omitted payload.
HTTP_COLUMNS = {
    "http_status": "LONG",
    "payload_type": "STRING",
    "payload_bytes": "LONG",
}

COLUMNS = {
    **{name: sql_type for name, (_, sql_type) in HEADER_COLUMNS.items()},
    "headers": "MAP<STRING, STRING>",
    "file": "STRING",
    "offset": "LONG",
    **HTTP_COLUMNS,
    "payload": "BINARY",
}

_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, allowed_values: value in allowed_values,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}
_BATCH_ROWS, _BATCH_BYTES = 2048, 8 << 20


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | str = "true",
    partition_bytes: int = 128 << 20,
) -> DataFrame:
    """Read the selected `COLUMNS` from an archive, or from all `.warc` and `.warc.gz` files under a folder.

    Predicates in `where` on header columns are evaluated before a record's content block is read. Payloads
    are decompressed only if `payload` is selected, and are returned as stored, with any HTTP encoding intact.
    Missing headers are null, a folder with no archives yields no rows, and a corrupt record raises an error
    with its offset. Enables `spark.sql.python.filterPushdown.enabled` for the session as a side effect.
    """
    _register(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    reader = spark.read.format("warc").schema(
        ", ".join(f"{name} {COLUMNS[name]}" for name in columns)
    )
    parallelism = spark.sparkContext.defaultParallelism
    records = reader.load(
        _uri(spark, path),
        partition_bytes=partition_bytes,
        min_partitions=parallelism,
        push_filters=True,
    )
    # Spark caches the filters last pushed down to a Python source and applies them to every other use of the
    # same DataFrame. A non-deterministic filter blocks further pushdown, so the cached filters never change.
    return records.where(where).where(F.spark_partition_id() >= 0)


def write_warc(records: DataFrame, path: str, file_bytes: int = 128 << 20) -> None:
    """Append `records`, which have a subset of `COLUMNS`, to a folder as `.warc.gz` files of about `file_bytes`.

    Records with an `http_status` get an HTTP status line and headers. Files become visible only after every
    task has succeeded; files from failed attempts are never committed.
    """
    _register(records.sparkSession)
    records.write.format("warc").mode("append").save(
        _uri(records.sparkSession, path), file_bytes=file_bytes
    )


class WarcDataSource(source.DataSource):
    """Python data source for the `warc` format."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {sql_type}" for name, sql_type in COLUMNS.items())

    def reader(self, schema: StructType) -> "WarcReader":
        partition_options = (
            int(self.options.get(*option))
            for option in (("partition_bytes", 128 << 20), ("min_partitions", 1))
        )
        return WarcReader(
            self.options["path"],
            schema,
            *partition_options,
            self.options.get("push_filters") == "true",
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are only ever added to; write to a new folder instead"
            )
        return WarcWriter(
            self.options["path"], int(self.options.get("file_bytes", 128 << 20))
        )


class WarcReader(source.DataSourceReader):
    """Bin-packs whole files into evenly sized partitions and reads them with column pruning and filter pushdown."""

    def __init__(
        self,
        uri: str,
        schema: StructType,
        partition_bytes: int,
        min_partitions: int,
        takes_filters: bool,
    ):
        self._uri = uri
        self._schema = schema
        self._takes_filters = takes_filters
        self._partition_bytes = partition_bytes
        self._min_partitions = min_partitions
        self._filters: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> list[source.Filter]:
        self._filters = [
            candidate
            for candidate in filters
            if self._takes_filters and _filter_to_predicate(candidate)
        ]
        return [candidate for candidate in filters if candidate not in self._filters]

    def partitions(self) -> list[source.InputPartition]:
        files = sorted(
            _list_archives(self._uri), key=lambda file: (-file.size, file.path)
        )
        target_bytes = min(
            self._partition_bytes,
            sum(file.size for file in files) / self._min_partitions,
        )
        file_groups, remaining_bytes = [[]], target_bytes
        for file in files:
            if file_groups[-1] and file.size > remaining_bytes:
                file_groups.append([])
                remaining_bytes = target_bytes
            file_groups[-1].append(file.path)
            remaining_bytes -= file.size
        return [source.InputPartition(paths) for paths in file_groups]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if len(rows) >= _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, path: str) -> Iterator[dict[str, Any]]:
        predicates = list(map(_filter_to_predicate, self._filters))
        header_predicates = [
            (name, predicate)
            for name, predicate in predicates
            if name not in HTTP_COLUMNS
        ]
        http_predicates = [
            (name, predicate) for name, predicate in predicates if name in HTTP_COLUMNS
        ]
        needs_payload = "payload" in self._schema.names
        needs_http = (
            needs_payload
            or http_predicates
            or HTTP_COLUMNS.keys() & set(self._schema.names)
        )

        def parse_record(
            offset: int, headers: dict[str, str], block: ContentBlock
        ) -> dict[str, Any] | None:
            row = _parse_header_columns(headers) | {
                "headers": headers,
                "file": path,
                "offset": offset,
            }
            if not all(predicate(row[name]) for name, predicate in header_predicates):
                return None
            row |= _parse_http_columns(row, block) if needs_http else {}
            if not all(predicate(row[name]) for name, predicate in http_predicates):
                return None
            return row | {"payload": block.read(block.left)} if needs_payload else row

        with fs.FileSystem.from_uri(self._uri)[0].open_input_file(path) as file:
            yield from filter(None, scan_records(file, path, parse_record))


@dataclass
class _StagedFiles(source.WriterCommitMessage):
    names: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """Stages each task attempt's files under unique hidden names and renames them on commit."""

    def __init__(self, uri: str, file_bytes: int):
        self._uri, self._file_bytes = uri, file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        file_system, folder = fs.FileSystem.from_uri(self._uri)
        file_system.create_dir(folder)
        records = (
            _encode_record(row) for batch in iterator for row in _iter_rows(batch)
        )
        file_names = []
        for first_record in records:
            file_names.append(f"{uuid.uuid4().hex}.warc.gz")
            with file_system.open_output_stream(
                f"{folder}/_{file_names[-1]}", None, _BATCH_BYTES
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _StagedFiles(file_names)

    def commit(self, messages: list[_StagedFiles | None]) -> None:
        file_system, folder = fs.FileSystem.from_uri(self._uri)
        file_system.create_dir(folder)
        for name in _staged_file_names(messages):
            file_system.move(f"{folder}/_{name}", f"{folder}/{name}")

    def abort(self, messages: list[_StagedFiles | None]) -> None:
        file_system, folder = fs.FileSystem.from_uri(self._uri)
        for name in _staged_file_names(messages):
            file_system.delete_file(f"{folder}/_{name}")


def _staged_file_names(messages: Iterable[_StagedFiles | None]) -> list[str]:
    return [name for message in messages if message for name in message.names]


def _register(spark: SparkSession) -> None:
    ship_library(spark)
    spark.dataSource.register(WarcDataSource)


def _uri(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, str(path))
    return (
        file_system.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def _list_archives(uri: str) -> list[fs.FileInfo]:
    file_system, path = fs.FileSystem.from_uri(uri)
    if (file_info := file_system.get_file_info(path)).is_file:
        return [file_info]
    return [
        file
        for file in file_system.get_file_info(fs.FileSelector(path, recursive=True))
        if file.is_file
        and file.path.endswith((".warc", ".warc.gz"))
        and not any(
            part.startswith(("_", "."))
            for part in posixpath.relpath(file.path, path).split("/")
        )
    ]


def _filter_to_predicate(
    pushed: source.Filter,
) -> tuple[str, Callable[[Any], bool]] | None:
    """Convert a filter to a (column, predicate) pair, or None if Spark must apply it. Nulls fail all comparisons."""
    negated = isinstance(pushed, source.Not)
    base_filter = pushed.child if negated else pushed
    name = ".".join(getattr(base_filter, "attribute", ()))
    if name not in HEADER_COLUMNS and name not in HTTP_COLUMNS:
        return None
    if isinstance(base_filter, (source.IsNull, source.IsNotNull)):
        return name, lambda value: (value is None) == (
            isinstance(base_filter, source.IsNull) != negated
        )
    compare = _COMPARISONS.get(type(base_filter))
    if compare is None or (
        isinstance(base_filter, source.In) and None in base_filter.value
    ):
        return None
    return (
        name,
        lambda value: value is not None
        and compare(value, base_filter.value) != negated,
    )


def _try_parse_long(text: str | None) -> int | None:
    digits = (text or "").removeprefix("-")
    return (
        int(text)
        if digits.isdecimal() and len(digits) < 20 and -(2**63) <= int(text) < 2**63
        else None
    )


def _parse_header_columns(headers: dict[str, str]) -> dict[str, Any]:
    values = {
        name: (headers.get(header.lower()), sql_type)
        for name, (header, sql_type) in HEADER_COLUMNS.items()
    }
    return {
        name: _try_parse_long(text) if sql_type == "LONG" else text
        for name, (text, sql_type) in values.items()
    }


def _parse_http_columns(row: dict[str, Any], block: ContentBlock) -> dict[str, Any]:
    if not (row["content_type"] or "").lower().startswith("application/http"):
        return {
            "http_status": None,
            "payload_type": row["content_type"],
            "payload_bytes": block.left,
        }
    start_line, headers = block.read_http_head()
    return {
        "http_status": _try_parse_long(start_line.partition(" ")[2][:3]),
        "payload_type": headers.get("content-type"),
        "payload_bytes": (
            _try_parse_long(headers.get("content-length"))
            if row["record_type"] == "revisit"
            else block.left
        ),
    }


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict[str, Any]]:
    for start in range(0, len(batch), _BATCH_ROWS):
        yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _encode_record(row: dict[str, Any]) -> bytes:
    block = row.get("payload") or b""
    if row.get("http_status"):
        http_headers = {
            "Content-Type": row.get("payload_type"),
            "Content-Length": row.get("payload_bytes", len(block)),
        }
        block = encode_headers(f"HTTP/1.1 {row['http_status']} ", http_headers) + block
    return compress_record(
        {header: row.get(name) for name, (header, _) in HEADER_COLUMNS.items()}, block
    )
