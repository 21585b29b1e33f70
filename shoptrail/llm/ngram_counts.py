"""Compute corpus-wide Kneser-Ney counts and return them to each document chunk for the n-grams it contains.

The counts grow with the corpus, so they are never collected or broadcast. For each order, from the
highest down, a chunk sends one record per distinct n-gram to a `SumExchange` and receives the corpus
totals. The exchange also assigns each n-gram an owner chunk, which counts it exactly once towards its
lower-order n-grams in the next exchange.

Chunks and replies use the same bucketing. Each reply is therefore shuffled only once, although both the
next exchange and the caller read it, and the bucketed chunks are never reshuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from shoptrail.llm.batches import (
    lengths_to_offsets,
    rebatch_by_text_size,
    flatten_bytes,
)
from shoptrail.llm.corpus import append_pass, materialise_pass, total_text_bytes
from shoptrail.llm.parcels import (
    Parcels,
    Records,
    from_byte_planes,
    take,
    to_byte_planes,
)
from shoptrail.llm.tallies import SumExchange
from shoptrail.llm.words import WordSequence, pair_hash
from shoptrail.session import create_scratch_folder, session_settings, ship_library

# Bytes of text per chunk. A task holds the n-grams of one chunk in memory at a time.
CHUNK_BYTES = 4 << 20

# Keys of the start and end markers. START is the smallest key, so it has word index 0 in every chunk.
START, END = 0, 1

# Fields summed per n-gram. `count` is the raw count at the highest order and the continuation count
# (distinct preceding words) at lower orders. `followers` is the total count of the n-grams that extend it
# by one word, and `kinds` is the number of those n-grams. `occurrences` is tracked for unigrams only.
SUM_FIELDS = ("count", "followers", "kinds", "occurrences")

_CHUNK_SCHEMA = "doc_ids ARRAY<LONG>, trains ARRAY<BOOLEAN>, lengths ARRAY<LONG>, word_keys BINARY, tokens BINARY"
_CHUNKS_PER_BUCKET = 4


class NgramTotals(NamedTuple):
    """Training totals for one order: distinct n-grams, sum of counts, n-grams with count 1 and 2, and occurrences."""

    kinds: int = 0
    counts: int = 0
    once: int = 0
    twice: int = 0
    occurrences: int = 0


class Ngrams(NamedTuple):
    """A chunk's distinct n-grams of one order, sorted by key. `at` maps each token to the n-gram ending there.

    `history` and `shorter` index into the next lower order: the n-gram without its last or first word, respectively.
    """

    keys: np.ndarray
    word: np.ndarray
    history: np.ndarray
    shorter: np.ndarray
    at: np.ndarray


class TokenChunk:
    """Documents concatenated into `tokens`. Each is a start marker plus `lengths` tokens (words and an end marker)."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.address = row["address"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.trains, self.lengths = (
            np.asarray(row[name][0].values) for name in ("trains", "lengths")
        )
        self.word_keys = from_byte_planes(flatten_bytes(row["word_keys"])[0], "<u8")
        self.tokens = from_byte_planes(flatten_bytes(row["tokens"])[0], "<i4")
        self.starts = lengths_to_offsets(self.lengths + 1)[:-1]

    def ngrams(self, highest: int) -> list[Ngrams]:
        """Return the n-grams of orders 1 to `highest`, left-padded with start markers at the start of each text."""
        word_indices = np.arange(len(self.word_keys))
        root = np.zeros(len(self.word_keys), np.int32)
        orders = [Ngrams(self.word_keys, word_indices, root, root, self.tokens)]
        while len(orders) < highest:
            lower = orders[-1]
            history = np.roll(lower.at, 1)
            history[self.starts] = lower.at[self.starts]
            keys, inverse = np.unique(
                pair_hash(lower.keys[history], self.word_keys[self.tokens]),
                return_inverse=True,
            )
            end_pos = np.empty(len(keys), np.int64)
            end_pos[inverse] = np.arange(len(inverse))
            orders.append(
                Ngrams(
                    keys,
                    self.tokens[end_pos],
                    history[end_pos],
                    lower.at[end_pos],
                    inverse.astype(np.int32),
                )
            )
        return orders

    def training_counts(self, ngrams: Ngrams) -> np.ndarray:
        """Count each n-gram in this chunk's training documents, excluding occurrences that end at a start marker."""
        train_mask = np.repeat(self.trains, self.lengths + 1)
        train_mask[self.starts] = False
        return np.bincount(ngrams.at[train_mask], minlength=len(ngrams.keys))


@dataclass(frozen=True)
class CountedCorpus:
    """Chunks cogrouped with their replies, the `replies` parcel format, and `totals` per order starting at 1."""

    chunks_with_replies: PandasCogroupedOps
    replies: Parcels
    totals: list[NgramTotals]


def count_ngrams(
    docs: DataFrame, highest: int, chunk_bytes: int = CHUNK_BYTES
) -> CountedCorpus:
    """Count n-grams in the training rows of (`doc_id`, `text`, `train`) and attach the counts to chunks of all rows."""
    spark = docs.sparkSession
    ship_library(spark)
    num_shards = total_text_bytes(docs) // chunk_bytes + 1
    num_buckets = max(
        num_shards // _CHUNKS_PER_BUCKET,
        min(4 * num_shards, 2 * spark.sparkContext.defaultParallelism),
    )
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    encoded = docs.mapInArrow(partial(_encode_chunks, chunk_bytes), _CHUNK_SCHEMA)
    bucket_spec = (num_buckets, "address")
    # Chunk ids depend on row position, so materialize them before any shuffle relies on them.
    with session_settings(
        spark, {"spark.sql.files.maxRecordsPerFile": str(_CHUNKS_PER_BUCKET)}
    ):
        numbered = materialise_pass(
            encoded.withColumn("address", F.monotonically_increasing_id())
        )
    # A bucketed write sorts each task's chunks, so limit a task's input to about one bucket's worth of small files.
    with session_settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": str(_CHUNKS_PER_BUCKET * chunk_bytes)},
    ):
        chunks = materialise_pass(numbered.rows, bucket_spec).rows
    numbered.release()

    exchange = SumExchange(SUM_FIELDS, num_shards)
    replies = exchange.replies
    replies_dir = create_scratch_folder(spark)
    higher_order_df = replies_df = spark.createDataFrame([], replies.schema).limit(0)
    for order in range(highest, 0, -1):
        cogrouped = chunks.groupBy("address").cogroup(
            higher_order_df.groupBy("address")
        )
        requests_df = cogrouped.applyInArrow(
            partial(_ask, exchange, order, highest), exchange.requests.schema
        )
        # The exchange materializes its replies, freeing the requests' disk space before the replies are shuffled.
        order_replies = exchange.answer(requests_df, order)
        shuffled_df = replies.relayed(order_replies.rows).repartition(*bucket_spec)
        replies_df = append_pass(
            shuffled_df.withColumn("order", F.lit(order)), replies_dir, bucket_spec
        )
        order_replies.release()
        higher_order_df = replies_df.where(F.col("order") == order)

    schema = ", ".join(f"{name} LONG" for name in ("order", *NgramTotals._fields))
    totals_df = (
        replies_df.mapInArrow(partial(_subtotals, replies), schema)
        .groupBy("order")
        .sum(*NgramTotals._fields)
    )
    totals = {order: NgramTotals(*sums) for order, *sums in totals_df.collect()}
    with_replies = chunks.groupBy("address").cogroup(replies_df.groupBy("address"))
    return CountedCorpus(
        with_replies,
        replies,
        [totals.get(order, NgramTotals()) for order in range(1, highest + 1)],
    )


def sums_by_order(reply_records: Records, highest: int) -> list[Records]:
    """Return `SUM_FIELDS` per order from 1, aligned with the chunk's `Ngrams`, in the smallest dtype that fits."""
    orders = []
    for order in range(1, highest + 1):
        indices = np.flatnonzero(reply_records["order"] == order)
        aligned_indices = np.empty_like(indices)
        aligned_indices[reply_records["place"][indices]] = indices
        sums = ((name, reply_records[name][aligned_indices]) for name in SUM_FIELDS)
        orders.append(
            {
                name: values.astype(np.min_scalar_type(values.max()))
                for name, values in sums
            }
        )
    return orders


def _encode_chunks(
    chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, chunk_bytes):
        words = WordSequence(pc.ascii_lower(batch["text"]))
        keys = np.full(len(words.hashes) + 2 * len(batch), END, np.uint64)
        keys[lengths_to_offsets(words.counts + 2)[:-1]] = START
        keys[np.arange(len(words.hashes)) + 2 * words.text_of + 1] = words.hashes
        word_keys, tokens = np.unique(keys, return_inverse=True)
        list_columns = {
            "doc_ids": batch["doc_id"],
            "trains": batch["train"],
            "lengths": pa.array(words.counts + 1),
        }
        yield pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(batch)], values)
                for name, values in list_columns.items()
            }
            | {
                "word_keys": [to_byte_planes(word_keys.astype("<u8"))],
                "tokens": [to_byte_planes(tokens.astype("<i4"))],
            }
        )


def _ask(
    tally: SumExchange, order: int, highest: int, row: pa.Table, above: pa.Table
) -> pa.Table:
    chunk = TokenChunk(row)
    orders = chunk.ngrams(min(order + 1, highest))
    ngrams = orders[order - 1]
    num_ngrams = len(orders[order - 1].keys)
    if order == highest:
        sums = {"count": chunk.training_counts(ngrams)}
    else:
        higher = orders[order]
        reply_records = tally.replies.unpack(above)
        owned = reply_records["place"][reply_records["owner"]]
        sums = {
            "count": np.bincount(higher.shorter[owned], minlength=num_ngrams),
            "followers": np.bincount(
                higher.history[owned],
                reply_records["count"][reply_records["owner"]],
                num_ngrams,
            ),
            "kinds": np.bincount(higher.history[owned], minlength=num_ngrams),
        }
    if order == 1:
        sums["occurrences"] = chunk.training_counts(ngrams)
    return tally.ask(chunk.address, ngrams.keys, sums)


def _subtotals(
    replies: Parcels, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for reply_records in replies.unpack_each(batches):
        owned = take(reply_records, np.flatnonzero(reply_records["owner"]))
        count = owned["count"]
        weights = NgramTotals(
            owned["owner"], count, count == 1, count == 2, owned["occurrences"]
        )._asdict()
        sums = {
            name: np.bincount(owned["order"], values).astype(np.int64)
            for name, values in weights.items()
        }
        yield pa.record_batch({"order": np.arange(len(sums["kinds"])), **sums})
