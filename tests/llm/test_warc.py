"""Tests for reading and writing WARC files. All pages and archives are synthetic."""

import base64
import gzip
import hashlib
import re

import pytest
from pyspark.sql import datasource as source
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.llm.warc import page_archive_report, build_page_records
from shoptrail.llm.warc_records import compress_record
from shoptrail.llm.warc_source import WarcReader, read_warc, write_warc
from shoptrail.session import create_local_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns, write_tables

HTML = [
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    "<p>é</p>" * 400_000,
    *["<p>copy</p>"] * 30,
]
URLS = [None, "", "https://example.com/é", "https://example.org/\r\nWARC-Type: forged"]
PAGES = [(page_id - 3, URLS[page_id % 4], html) for page_id, html in enumerate(HTML)]

THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: folded\r\n\tline\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: 25\r\n\r\n"
    b"HTTP/1.0 404 Gone\r\n\r\nbody\r\n\r\n",
]


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id LONG, url STRING, html STRING")
    )


def scan(path, schema_ddl, *filters):
    reader = WarcReader(
        str(path), StructType.fromDDL(schema_ddl), 1 << 20, 1, takes_filters=True
    )
    assert reader.pushFilters(list(filters)) == []
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "my archive"
    write_warc(
        build_page_records(create_pages_df(spark, PAGES), min_revisit_bytes=1),
        str(archive_dir),
        file_bytes=2000,
    )
    return archive_dir


def test_report_round_trips_pages_with_duplicates_as_revisits(spark, tmp_path):
    first_id_by_payload, expected = {}, []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_reference))
    data_dir = write_tables(
        tmp_path,
        pages=create_pages_df(spark, [*PAGES, PAGES[5], (None, None, "no id")]),
    )
    assert_same_rows(page_archive_report(spark, data_dir), expected)


def test_empty_table_produces_empty_archive(spark, tmp_path):
    assert (
        collect_rows(
            page_archive_report(
                spark, write_tables(tmp_path, pages=create_pages_df(spark, []))
            )
        )
        == []
    )


def test_payloads_round_trip_and_revisits_reference_original_response(spark, archive):
    records = read_warc(spark, str(archive))
    records_by_page = {row.page_id: row for row in records.collect()}
    assert records.rdd.getNumPartitions() > 1 and len(
        {row.record_id for row in records_by_page.values()}
    ) == len(PAGES)
    for page_id, _, html in PAGES:
        record = records_by_page[page_id]
        response = (
            records_by_page[record.refers_to_page_id]
            if record.record_type == "revisit"
            else record
        )
        assert response.payload == (html or "").encode() and record.refers_to in (
            None,
            response.record_id,
        )
    assert (
        sum(
            row.record_type == "revisit" and not row.payload
            for row in records_by_page.values()
        )
        == 29
    )


def test_files_decompress_with_standard_gzip(archive):
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive.iterdir()
    )
    assert len(
        re.findall(
            rb"WARC/1.1\r\nWARC-Type: re\w+\r\nWARC-Record-ID: <urn:uuid:", decompressed
        )
    ) == len(PAGES)


@pytest.mark.parametrize(
    "condition, pushed",
    [
        ("record_type IN ('revisit', 'request') AND page_id >= 20", True),
        ("refers_to_page_id != 3 AND target_uri LIKE 'https://example.com%'", True),
        ("refers_to IS NULL AND payload_bytes < 20 AND http_status = 200", True),
        ("page_id % 2 = 0 OR payload = X''", False),
    ],
)
def test_filter_pushdown_matches_spark_filtering(
    spark, archive, tmp_path, condition, pushed
):
    read_warc(spark, str(archive)).write.parquet(f"{tmp_path}/all")
    filtered_df = read_warc(spark, str(archive), where=condition).select("page_id")
    post_scan_filters = re.findall(
        r"Filter .*#\d+", filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert bool(post_scan_filters) != pushed
    assert_same_rows(
        filtered_df,
        spark.read.parquet(f"{tmp_path}/all").filter(condition).select("page_id"),
    )


def test_filters_do_not_leak_between_queries_on_same_dataframe(spark, archive):
    records = read_warc(spark, str(archive), where="page_id >= 0")
    revisits, responses = (
        records.filter(F.col("record_type") == record_type)
        for record_type in ("revisit", "response")
    )
    assert [
        df.count() for df in (revisits, records, responses, revisits.union(responses))
    ] == [29, 37, 8, 37]


@pytest.mark.parametrize(
    "content",
    [b"".join(THIRD_PARTY_RECORDS), b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))],
    ids=["plain", "gzip"],
)
def test_reads_third_party_archives_and_rejects_truncated_files(
    spark, tmp_path, content
):
    (tmp_path / "a.warc").write_bytes(content)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(THIRD_PARTY_RECORDS)))
    (tmp_path / "_unfinished.warc").write_bytes(content)
    actual = scan(tmp_path, "record_type STRING, http_status LONG, payload BINARY")
    assert actual == [("warcinfo", None, b"hi"), ("response", 404, b"body")] * 2
    assert ("x-note", "folded line") in scan(
        tmp_path / "a.warc", "headers MAP<STRING, STRING>"
    )[0][0]
    (tmp_path / "a.warc").write_bytes(content[:-12])
    with pytest.raises(ValueError, match="Damaged record at byte"):
        scan(tmp_path, "record_type STRING")


def test_filtered_or_pruned_payload_is_not_decompressed(spark, tmp_path):
    noise = b"".join(
        hashlib.sha256(bytes(number)).hexdigest().encode() for number in range(2000)
    )
    skipped_record = compress_record({"WARC-Type": "resource"}, noise)
    # Corrupt the record well past its headers so that decompressing the payload fails.
    corrupted_record = skipped_record[:30_000] + bytes(len(skipped_record) - 30_000)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupted_record + compress_record({"WARC-Type": "metadata"}, b"wanted")
    )
    assert scan(
        tmp_path, "payload BINARY", source.EqualTo(("record_type",), "metadata")
    ) == [(b"wanted",)]
    assert scan(tmp_path, "record_type STRING") == [("resource",), ("metadata",)]
    with pytest.raises(ValueError, match="Damaged record at byte 0"):
        scan(tmp_path, "payload BINARY")


def test_failed_write_commits_no_records(spark, tmp_path):
    failing_column = F.expr(
        "IF(id = 3, raise_error('broken'), 'resource') AS record_type"
    )
    with pytest.raises(Exception, match="broken"):
        write_warc(spark.range(0, 4, 1, 4).select(failing_column), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).count() == 0
