"""Pack tokenized documents into as few training sequences as possible, splitting only those that exceed the capacity.

Bin packing is planned from the histogram of piece lengths, which has at most one entry per length up
to the capacity regardless of corpus size. The plan is therefore global rather than per partition, and
only the numbering of equal-length pieces is distributed.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    rebatch_by_text_size,
    concat_ranges,
)
from shoptrail.llm.corpus import select_id_and_text
from shoptrail.llm.tokens import text_encoder, resolve_tokenizer_path
from shoptrail.session import materialize, ship_library, create_local_df
from shoptrail.sources.tables import read_table

MAX_SEQUENCE_LENGTH = 2048
VOCABULARY_FILE = "word_bpe_49k.json"

_ENCODE_BATCH_BYTES = 2 << 20
_STRIPE_PIECES = 10_000


class Placement(NamedTuple):
    """Assignment of equal-length pieces, starting at `first_piece`, to consecutive sequences, `per_sequence` each."""

    length: int
    first_piece: int
    first_sequence: int
    sequences: int
    per_sequence: int
    first_offset: int


def packing_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the 2048-token sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(VOCABULARY_FILE, tokenizer_dir),
    )
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, its pieces' `doc_ids`, `starts`, `lengths`, and `ids`.

    See `tokenize_into_pieces` for the format of `ids` and the handling of null, empty and duplicate rows.
    """
    assigned = assign_pieces_to_sequences(
        tokenize_into_pieces(docs, tokenizer_path, capacity, end_id), capacity
    )
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    return (
        assigned.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.start AS starts",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append `end_id` and split into pieces of `capacity` tokens; the last may be shorter.

    Returns `doc_id`, `piece`, `start`, `length` and `ids`, a binary column of little-endian unsigned
    32-bit integers. Null or empty text yields only the end id. Duplicate rows are not removed and
    null ids are preserved. Other columns are ignored; empty input returns an empty DataFrame.
    """
    ship_library(docs.sparkSession)
    schema = "doc_id LONG, piece INT, start LONG, length LONG, ids BINARY"
    return select_id_and_text(docs).mapInArrow(
        partial(_tokenize_and_split, tokenizer_path, capacity, end_id), schema
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Add `sequence_id` and `offset` to the output of `tokenize_into_pieces`, following `plan_packing`.

    Equal-length pieces are ordered by their own values, so the result is deterministic. They are numbered
    within hash stripes to avoid skew, since one length, such as the full capacity, may account for most pieces.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().collect())
    num_stripes = max(histogram.values(), default=0) // _STRIPE_PIECES + 64
    striped = pieces.select(
        "length",
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_stripes)).alias("stripe"),
        F.struct("*").alias("row"),
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("stripe"))
    stripe_counts = striped.groupBy("length", "stripe").count()
    stripe_offsets = stripe_counts.select(
        "length", "stripe", (running_count - F.col("count")).alias("before")
    )
    stripe_window = Window.partitionBy("length", "stripe").orderBy(
        "row.doc_id", "row.piece", F.xxhash64("row")
    )
    numbered = (
        striped.withColumn("place", F.row_number().over(stripe_window) - 1)
        .join(stripe_offsets, ["length", "stripe"])
        .selectExpr("length", "row", "before + place AS number")
    )
    # Safe to broadcast: the plan's size is bounded by the capacity, not the corpus. See `plan_packing`.
    schema = ", ".join(f"{name} LONG" for name in Placement._fields)
    plan = F.broadcast(
        create_local_df(pieces.sparkSession, plan_packing(histogram, capacity), schema)
    )
    return (
        numbered.join(plan, "length")
        .filter(
            "number >= first_piece AND number < first_piece + sequences * per_sequence"
        )
        .selectExpr(
            "row.*",
            "first_sequence + (number - first_piece) DIV per_sequence AS sequence_id",
            "first_offset + (number - first_piece) % per_sequence * length AS offset",
        )
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a bin-packing plan from a histogram of piece lengths.

    At most two pieces longer than a third of the capacity fit together, so packing them is a matching
    problem: the longest remaining piece opens a sequence, paired with the longest other piece that fits.
    The smaller pieces are then placed using best-fit decreasing.

    Sequences with the same layout are handled as one run. Each length opens or splits only a few
    runs, so there are at most three runs per length and one placement per run and length.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Pieces must have 1 to {capacity} tokens")
    packer = _Packer(histogram, capacity)
    lengths = sorted(histogram, reverse=True)
    large_lengths = [length for length in lengths if 3 * length > capacity]
    for length in large_lengths:
        packer.match(
            length, [other for other in large_lengths if length + other <= capacity]
        )
    for length in lengths[len(large_lengths) :]:
        packer.best_fit(length)
    return packer.placements


class _SequenceRun(NamedTuple):
    gap: int
    first_sequence: int
    sequences: int


class _Packer:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._left = dict(histogram)
        self._runs: list[_SequenceRun] = []
        self._opened = 0

    def match(self, length: int, candidate_lengths: list[int]) -> None:
        for other in candidate_lengths:
            num_pairs = (
                self._left[length] // 2
                if other == length
                else min(self._left[length], self._left[other])
            )
            if num_pairs:
                insort(
                    self._runs,
                    self._fill(self._fill(self._open(num_pairs), length, 1), other, 1),
                )
        if self._left[length]:
            insort(self._runs, self._fill(self._open(self._left[length]), length, 1))

    def best_fit(self, length: int) -> None:
        """Place pieces of `length` by best fit. A gap stays the best fit while a piece fits, so fill it in one step."""
        while remaining := self._left[length]:
            best_index = bisect_left(self._runs, (length,))
            if best_index < len(self._runs):
                run = self._runs.pop(best_index)
            else:
                run = self._open(-(-remaining // (self._capacity // length)))
            per_sequence = min(run.gap // length, remaining)
            num_filled = min(run.sequences, remaining // per_sequence)
            insort(
                self._runs,
                self._fill(run._replace(sequences=num_filled), length, per_sequence),
            )
            if num_filled < run.sequences:
                insort(
                    self._runs,
                    _SequenceRun(
                        run.gap,
                        run.first_sequence + num_filled,
                        run.sequences - num_filled,
                    ),
                )

    def _open(self, num_sequences: int) -> _SequenceRun:
        self._opened += num_sequences
        return _SequenceRun(self._capacity, self._opened - num_sequences, num_sequences)

    def _fill(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        first_piece = self._histogram[length] - self._left[length]
        offset = self._capacity - run.gap
        self.placements.append(
            Placement(
                length,
                first_piece,
                run.first_sequence,
                run.sequences,
                per_sequence,
                offset,
            )
        )
        self._left[length] -= run.sequences * per_sequence
        return run._replace(gap=run.gap - per_sequence * length)


def _tokenize_and_split(
    tokenizer_path: str, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _ENCODE_BATCH_BYTES):
        ids, offsets = text_encoder(tokenizer_path).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": lengths,
                "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
            }
        )
