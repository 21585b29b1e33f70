"""Archiving web pages as WARC records, with payload deduplication."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.corpus import deduplicate_by_key
from shoptrail.llm.warc_source import read_warc, write_warc
from shoptrail.operators.joins import skew_safe_join
from shoptrail.session import materialize, materialized, create_scratch_folder
from shoptrail.sources.tables import read_table

# The WARC 1.1 profile for a revisit record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The Base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def page_archive_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive all pages to `folder` (a scratch folder by default), then read back and list the records."""
    folder = folder or create_scratch_folder(spark)
    write_warc(build_page_records(read_table(spark, data_dir, "pages")), folder)
    common_columns = ("page_id", "record_type", "refers_to_page_id")
    responses = read_warc(
        spark, folder, [*common_columns, "payload"], "record_type = 'response'"
    )
    revisits = read_warc(
        spark,
        folder,
        [*common_columns, "payload_bytes", "payload_digest"],
        "record_type = 'revisit'",
    )
    response_stats = responses.select(
        *common_columns,
        F.octet_length("payload").cast("long"),
        payload_digest(F.col("payload")),
    )
    return revisits.union(response_stats).selectExpr(
        "page_id",
        "payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "refers_to_page_id AS refers_to",
    )


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 0, fetched_at: datetime | None = None
) -> DataFrame:
    """Build a `write_warc` record from each row of `page_id`, `url` and `html`, dated `fetched_at` (default now).

    Among pages with identical payloads of at least `min_revisit_bytes`, the lowest id becomes the response
    and the rest become revisits of it. Only digests are shuffled to find duplicates. Null HTML becomes an
    empty payload, a null or empty URL becomes `about:blank`, and line breaks in URLs are percent-encoded.
    Ids are handled by `deduplicate_by_key`, other columns are ignored, and empty input produces empty output.
    """
    pages = deduplicate_by_key(
        pages.select(F.col("page_id").cast("long"), "url", "html"), "page_id", "html"
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    candidates = pages.filter(F.octet_length(payload) >= min_revisit_bytes)
    with materialized(
        candidates.select("page_id", F.unhex(F.sha2(payload, 256)).alias("digest"))
    ) as digests:
        originals = digests.groupBy("digest").agg(
            F.min("page_id").alias("original"), F.count("*").alias("pages")
        )
        duplicates = skew_safe_join(
            digests, originals.filter("pages > 1"), ["digest"]
        ).filter("page_id != original")
        revisits = materialize(duplicates.select("page_id", "original"))

    run_id = uuid.uuid4().hex
    is_revisit = F.col("original").isNotNull()
    return pages.join(revisits, "page_id", "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(run_id, "page_id").alias("record_id"),
        F.lit(
            f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("date"),
        F.expr("coalesce(nullif(url, ''), 'about:blank') AS target_uri"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        payload_digest(payload).alias("payload_digest"),
        F.when(is_revisit, REVISIT_PROFILE).alias("profile"),
        _record_id(run_id, "original").alias("refers_to"),
        "page_id",
        F.col("original").alias("refers_to_page_id"),
        F.lit(200).alias("http_status"),
        F.lit("text/html; charset=utf-8").alias("payload_type"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.when(~is_revisit, payload).alias("payload"),
    )


def payload_digest(payload: Column) -> Column:
    """Return the Base32 SHA-1 digest prefixed with `sha1:`, converting every 10 hex digits to 8 Base32 digits."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.concat(F.lit("sha1:"), F.translate(digits, _CONV_DIGITS, _BASE32_DIGITS))


def _record_id(run_id: str, page_id_column: str) -> Column:
    """Derive a UUID from the run and page ids, so revisits can reference their response and task retries reproduce it."""
    digest = F.md5(F.concat(F.lit(run_id), F.col(page_id_column).cast("string")))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
