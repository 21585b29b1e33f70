"""Remove passages that occurred earlier in the corpus, detected by level-wise prefix doubling.

A window of words can only repeat if both its halves do. All short windows are therefore compared first,
and only adjacent repeated windows are merged into a candidate of twice the length. As in
Karp, Miller and Rosenberg (1972), a window's identifier is derived from those of its halves, so only the
first level reads the text. Identifiers are 64-bit hashes, stored in the `name` field.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    rebatch_by_text_size,
    run_offsets,
)
from shoptrail.llm.corpus import (
    select_id_and_text,
    join_decisions,
    deduplicate_by_key,
    materialise_pass,
    total_text_bytes,
)
from shoptrail.llm.parcels import Parcels, Records, take
from shoptrail.llm.words import (
    CPU_CACHE_BATCH_BYTES,
    WORD_PATTERN,
    WordSequence,
    pair_hash,
    mix64,
)
from shoptrail.session import MaterializedFrame, ship_library, create_local_df
from shoptrail.sources.tables import read_table

# Bytes of text whose windows a task holds in memory at a time.
BUCKET_BYTES = 4 << 20

# A window's duplicate status (`standing`): no duplicate seen, earliest occurrence so far, or later occurrence.
_ALONE, _EARLIEST, _LATER = 0, 1, 2
_WINDOW_FIELDS = {"name": "<u8", "doc_id": "<i8", "start": "<i4", "standing": "u1"}
_SPAN_SCHEMA = "doc_id LONG, start INT, stop INT"


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count in previously seen 20-word passages, and a digest of the remaining words."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    remaining_words = F.array_join(
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), " "
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_words, 256).alias("kept_sha256"),
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    initial_window: int = 5,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return `doc_id`, `text` without the spans from `find_repeated_spans`, the original `n_words` and `n_removed`.

    Whitespace after a removed word is also removed; all other bytes are preserved. Null text becomes empty,
    and a later copy of a text with at least `window` words loses every word. Ids are handled as in
    `deduplicate_by_key`, other columns are ignored, and empty input returns an empty DataFrame.
    """
    return _with_deduplicated_text(
        select_id_and_text(docs), window, initial_window, bucket_bytes
    ).select("document.doc_id", "cut.*")


def strip_repeated_passages(
    docs: DataFrame, window: int = 20, initial_window: int = 5
) -> DataFrame:
    """Clean `text` as in `remove_repeated_passages`, keeping all columns and dropping rows that lose every word."""
    cleaned = _with_deduplicated_text(
        docs, window, initial_window, BUCKET_BYTES
    ).filter("cut.n_removed < greatest(cut.n_words, 1)")
    return cleaned.select(
        F.col("document").withField("text", F.col("cut.text")).alias("document")
    ).select("document.*")


def find_repeated_spans(
    docs: DataFrame,
    window: int = 20,
    initial_window: int = 5,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return the word spans (`doc_id`, `start`, `stop`) covered by windows that also occur earlier.

    Earlier means a smaller id, or an earlier position in the same document. Ids must be unique. Doubling
    stops at `window`, since windows of that length already cover every longer repeat.
    """
    if window % initial_window or (window // initial_window).bit_count() != 1:
        raise ValueError(f"Doubling {initial_window} words never gives {window}")
    with closing(_levels(docs, initial_window, bucket_bytes)) as levels:
        for length, parcels, repeats in levels:
            if length == window:
                return materialise_pass(
                    parcels.receive(
                        repeats, partial(_duplicate_spans, length), _SPAN_SCHEMA
                    )
                ).rows
    return create_local_df(docs.sparkSession, [], _SPAN_SCHEMA)


def find_longest_repeats(
    docs: DataFrame, initial_window: int = 5, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Double the window until no candidates remain and return the largest repeated `length` for each `doc_id`.

    The document's longest passage that occurs twice in the corpus has at least `length` words and fewer
    than twice that. Documents without a repeat are omitted.
    """
    repeat_lengths = create_local_df(docs.sparkSession, [], "doc_id LONG, length LONG")
    for length, parcels, repeats in _levels(
        deduplicate_by_key(docs), initial_window, bucket_bytes
    ):
        docs_with_repeats = materialise_pass(
            parcels.receive(repeats, _distinct_doc_ids, "doc_id LONG")
        ).rows
        repeat_lengths = repeat_lengths.union(
            docs_with_repeats.withColumn("length", F.lit(length))
        )
    return repeat_lengths.groupBy("doc_id").agg(F.max("length").alias("length"))


def _with_deduplicated_text(
    docs: DataFrame, window: int, initial_window: int, bucket_bytes: int
) -> DataFrame:
    """Return each row as a `document` struct, with its `_remove_spans` result as a `cut` struct."""
    docs = deduplicate_by_key(docs)
    spans = find_repeated_spans(docs, window, initial_window, bucket_bytes)
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans")
    )
    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    remove_udf = F.arrow_udf(
        _remove_spans, "text STRING, n_words LONG, n_removed LONG"
    ).asNondeterministic()
    return join_decisions(docs, spans_by_doc, "left").select(
        "document", remove_udf("document.text", "spans").alias("cut")
    )


def _levels(
    docs: DataFrame, length: int, bucket_bytes: int
) -> Iterator[tuple[int, Parcels, DataFrame]]:
    """Yield each length's repeated windows, keyed by document. A level is valid only until the next is requested."""
    ship_library(docs.sparkSession)
    texts = select_id_and_text(docs)
    parcels = Parcels(_WINDOW_FIELDS, total_text_bytes(texts) // bucket_bytes + 1)

    def find_repeats(candidates: DataFrame) -> MaterializedFrame:
        filter_repeats = partial(_keep_repeats, parcels)
        reroute = partial(_compare_and_route, parcels)
        return materialise_pass(
            parcels.receive(candidates, filter_repeats, parcels.schema, reroute)
        )

    level = find_repeats(
        texts.mapInArrow(
            partial(_emit_all_windows, parcels, length, bucket_bytes), parcels.schema
        )
    )
    try:
        while not level.rows.isEmpty():
            yield length, parcels, level.rows
            next_level = find_repeats(
                parcels.receive(
                    level.rows,
                    partial(_double_windows, parcels, length),
                    parcels.schema,
                )
            )
            level.release()
            level, length = next_level, 2 * length
    finally:
        level.release()


def _emit_all_windows(
    parcels: Parcels, length: int, bucket_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, bucket_bytes):
        words = WordSequence(batch["text"])
        starts, hashes = words.windows(length)
        doc_idx = words.text_of[starts]
        yield _pack_candidates(
            parcels,
            hashes,
            batch["doc_id"].to_numpy()[doc_idx],
            starts - words.bounds[doc_idx],
        )


def _pack_candidates(
    parcels: Parcels, hashes: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> pa.RecordBatch:
    windows = {
        "name": hashes,
        "doc_id": doc_ids,
        "start": starts,
        "standing": np.full(len(hashes), _ALONE, np.uint8),
    }
    return parcels.pack(_compare_and_route(parcels, windows), windows)


def _compare_and_route(parcels: Parcels, windows: Records) -> np.ndarray:
    """Mark local duplicates and route only the earliest window for each hash to that hash's bucket.

    The rest are already known to be later duplicates and go to their document's bucket instead. This runs on
    each sender, and again on each relay across thousands of senders, so a common passage cannot skew a bucket.
    """
    _mark_duplicate_windows(windows)
    is_later = windows["standing"] == _LATER
    routing_keys = windows["name"].copy()
    routing_keys[is_later] = mix64(windows["doc_id"][is_later])
    return parcels.address_of(routing_keys)


def _mark_duplicate_windows(windows: Records) -> None:
    """Update `standing` in place for windows that share a hash with another window."""
    order = np.argsort(windows["name"])
    sizes = np.diff(run_offsets(windows["name"][order]))
    dup_idx = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    is_earliest = np.ones(len(dup_idx), bool)
    for field in ("doc_id", "start"):
        values = np.where(
            is_earliest,
            windows[field][dup_idx].astype(np.int64),
            np.iinfo(np.int64).max,
        )
        is_earliest &= values == np.repeat(
            np.minimum.reduceat(values, lengths_to_offsets(sizes)[:-1]), sizes
        )
    windows["standing"][dup_idx] = np.maximum(
        windows["standing"][dup_idx], np.where(is_earliest, _EARLIEST, _LATER)
    )


def _keep_repeats(parcels: Parcels, windows: Records) -> pa.RecordBatch:
    _mark_duplicate_windows(windows)
    repeats = take(windows, np.flatnonzero(windows["standing"] != _ALONE))
    return parcels.pack(parcels.address_of(mix64(repeats["doc_id"])), repeats)


def _sort_by_position(windows: Records) -> tuple[Records, np.ndarray]:
    """Sort windows by document and start. Also return their positions, spaced so documents are never adjacent."""
    positions = (
        np.unique(windows["doc_id"], return_inverse=True)[1] << 33 | windows["start"]
    )
    order = np.argsort(positions)
    return take(windows, order), positions[order]


def _double_windows(parcels: Parcels, length: int, repeats: Records) -> pa.RecordBatch:
    """Build candidate windows of twice `length` whose halves both repeat."""
    repeats, positions = _sort_by_position(repeats)
    next_idx = np.minimum(
        np.searchsorted(positions, positions + length), len(positions) - 1
    )
    left_idx = np.flatnonzero(positions[next_idx] == positions + length)
    hashes = pair_hash(repeats["name"][left_idx], repeats["name"][next_idx[left_idx]])
    return _pack_candidates(
        parcels, hashes, repeats["doc_id"][left_idx], repeats["start"][left_idx]
    )


def _duplicate_spans(length: int, repeats: Records) -> pa.RecordBatch:
    duplicates, positions = _sort_by_position(
        take(repeats, repeats["standing"] == _LATER)
    )
    offsets = run_offsets(np.cumsum(np.diff(positions, prepend=0) > length))
    first, last = offsets[:-1], offsets[1:] - 1
    return pa.record_batch(
        {
            "doc_id": duplicates["doc_id"][first],
            "start": duplicates["start"][first],
            "stop": duplicates["start"][last] + length,
        }
    )


def _distinct_doc_ids(repeats: Records) -> pa.RecordBatch:
    return pa.record_batch({"doc_id": np.unique(repeats["doc_id"])})


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for batch in rebatch_by_text_size(
        [pa.record_batch({"text": texts, "spans": spans})], CPU_CACHE_BATCH_BYTES
    ):
        words = WordSequence(batch["text"])
        flat_spans = batch["spans"].flatten()
        doc_idx = np.repeat(
            np.arange(len(batch)), batch["spans"].value_lengths().fill_null(0)
        )
        starts, stops = (
            words.bounds[doc_idx] + flat_spans.field(field).to_numpy()
            for field in ("start", "stop")
        )
        byte_starts = words.starts[starts]
        byte_stops = np.minimum(
            np.append(words.starts, len(words.data))[stops],
            words.text_bounds[doc_idx + 1],
        )
        keep_mask = np.ones(len(words.data), bool)
        for start, stop in zip(byte_starts, byte_stops):
            keep_mask[start:stop] = False
        removed_bytes, removed_words = (
            np.bincount(doc_idx, sizes, len(batch)).astype(np.int64)
            for sizes in (byte_stops - byte_starts, stops - starts)
        )
        cleaned = to_binary_array(
            words.data[keep_mask], words.text_bounds - lengths_to_offsets(removed_bytes)
        ).cast(pa.string())
        results.append(
            pa.record_batch(
                {"text": cleaned, "n_words": words.counts, "n_removed": removed_words}
            )
        )
    return pa.concat_batches(results).to_struct_array()
