"""Helpers for preparing operator inputs and materializing large intermediate results."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.ranking import first_per_group
from shoptrail.session import MaterializedFrame, materialize, session_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per `key`, for operators that use it as a unique identifier.

    Rows with a null key are dropped. Rows that share a key are treated as redeliveries, and the one whose
    `content_col` sorts last is kept. If there are no duplicates, only the keys are shuffled.
    """
    valid_rows = df.filter(F.col(key).isNotNull())
    if valid_rows.groupBy(key).count().filter("count > 1").isEmpty():
        return valid_rows
    wrapped = valid_rows.select(key, F.struct("*").alias("row"))
    return first_per_group(
        wrapped, [key], [F.col("row")[content_col].desc(), F.to_json("row")]
    ).select("row.*")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with an operator's internal columns."""
    return docs.select(F.col("doc_id").cast("long"), "text")


def join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Wrap each row of `docs` in a `document` struct and join it to `decisions` on `doc_id`.

    `decisions` should have only a few narrow rows per document. A shuffle hash join avoids sorting the
    texts. It also stops Spark from broadcasting `decisions`, which grows with the corpus and whose size
    Spark underestimates.
    """
    wrapped = docs.select("doc_id", F.struct("*").alias("document"))
    return wrapped.join(decisions.hint("shuffle_hash"), "doc_id", how)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to choose their bucket count."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Return a seeded sample of up to `max_rows` documents with `doc_id`, `text` and a boolean `good` label.

    `labels` has `doc_id` and `quality` (0 or 1). Null labels are ignored. Multiple labels for a document
    are resolved by majority vote, with ties counted as good.
    """
    majority_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg((F.avg("quality") >= 0.5).alias("good"))
    )
    texts = select_id_and_text(docs)
    matched_labels = majority_labels.join(texts.select("doc_id"), "doc_id", "semi")
    sample = materialize(
        matched_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(
            max_rows
        )
    )
    return deduplicate_by_key(texts.join(F.broadcast(sample), "doc_id"))


def materialise_pass(
    df: DataFrame, bucket_by: tuple[int, str] | None = None
) -> MaterializedFrame:
    """Materialize one pass over the corpus and delete its shuffle files without waiting for garbage collection."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return MaterializedFrame(df, bucket_by)


def append_pass(df: DataFrame, path: str, bucket_by: tuple[int, str]) -> DataFrame:
    """Like `materialise_pass`, but append to the bucketed table at `path` and return the rows of all passes.

    Passes share one table because Spark 4.1 fails to execute a union of bucketed scans planned without a shuffle.
    """
    spark = df.sparkSession
    table = f"passes_{uuid.uuid4().hex}"
    num_buckets, bucket_col = bucket_by
    spark.sql(
        f"CREATE TABLE {table} ({df.schema.toNullable().toDDL()}) USING parquet OPTIONS (compression 'zstd') "
        f"CLUSTERED BY ({bucket_col}) INTO {num_buckets} BUCKETS LOCATION :folder",
        {"folder": path},
    )
    try:
        with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
            df.write.insertInto(table)
        return spark.table(table)
    finally:
        spark.sql(
            f"DROP TABLE {table}"
        )  # The table is external, so its files and the resolved plan stay valid.
