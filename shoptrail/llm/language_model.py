"""Score documents with an interpolated Kneser-Ney model of the corpus, evaluated as a backoff automaton.

Each chunk of documents receives exactly the states and arcs reachable from its texts, with weights
from the full model. The model is not pruned, and no task holds more of it than one chunk needs.
Words and n-grams are identified by 64-bit hashes.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.automaton import ROOT_STATE, BackoffAutomaton, encode_arc_keys
from shoptrail.llm.batches import lengths_to_offsets
from shoptrail.llm.ngram_counts import (
    CHUNK_BYTES,
    TokenChunk,
    Ngrams,
    NgramTotals,
    count_ngrams,
    sums_by_order,
)
from shoptrail.llm.parcels import Parcels, Records
from shoptrail.sources.tables import read_table

_SCHEMA = "doc_id LONG, held_out BOOLEAN, n_tokens LONG, n_known LONG, train_tokens LONG, base_score DOUBLE, score DOUBLE"


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a trigram model trained on six sevenths of the corpus."""
    return score_documents(
        read_table(spark, data_dir, "documents"),
        F.crc32(F.col("doc_id").cast("string")) % 7 == 2,
    )


def score_documents(
    docs: DataFrame, held_out: Column, order: int = 3, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Train a model on the rows where `held_out` is not true, then score every row.

    A text is tokenised into words, with A-Z lowercased, plus one end token. Returns `doc_id`, `held_out`,
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (corpus-wide total), `score` (the
    text's log10 probability) and `base_score` (the same under a unigram model with add-one smoothing).

    A null or empty text has only the end token. Rows are not deduplicated, so each duplicate counts in
    training and is scored, and null ids stay null. With no training rows, both scores are 0. Other
    columns are ignored, and empty input gives an empty result.
    """
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        (~held_out.eqNullSafe(True)).alias("train"),
    )
    counts = count_ngrams(input_df, order, chunk_bytes)
    return counts.chunks_with_replies.applyInArrow(
        partial(_score_chunk, counts.replies, counts.totals), _SCHEMA
    )


def discount(totals: NgramTotals) -> float:
    """Return Ney's discount estimate from n-grams seen once and twice, smoothed to lie strictly between 0 and 1."""
    return (totals.once + 1) / (totals.once + 2 * totals.twice + 2)


def _score_chunk(
    replies: Parcels, totals: Sequence[NgramTotals], row: pa.Table, parcels: pa.Table
) -> pa.Table:
    chunk = TokenChunk(row)
    order_sums = sums_by_order(replies.unpack(parcels), len(totals))
    automaton = _build_automaton(chunk.ngrams(len(totals)), order_sums, totals)
    occurrences = order_sums[0]["occurrences"].astype(np.int64)
    unigram_totals = totals[0]
    base_log_probs = np.log10(
        (occurrences + 1) / (unigram_totals.occurrences + unigram_totals.kinds + 1)
    )[chunk.tokens]
    base_log_probs[chunk.starts] = 0
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "held_out": ~chunk.trains,
            "n_tokens": chunk.lengths,
            "n_known": np.add.reduceat((occurrences > 0)[chunk.tokens], chunk.starts),
            "train_tokens": np.full(len(chunk.starts), unigram_totals.occurrences),
            "base_score": np.add.reduceat(base_log_probs, chunk.starts),
            "score": automaton.score(chunk.tokens, chunk.starts + 1, chunk.lengths),
        }
    )


def _build_automaton(
    order_ngrams: Sequence[Ngrams],
    order_sums: Sequence[Records],
    totals: Sequence[NgramTotals],
) -> BackoffAutomaton:
    """Build an automaton with an arc from each training n-gram's history. Lower-order n-grams are also states.

    The probability mass discounted from a history's continuations becomes its failure arc weight and is
    redistributed by the next lower order. Unigrams back off uniformly to the vocabulary plus the unknown word.
    """
    state_offsets = lengths_to_offsets(
        [1, *(len(ngrams.keys) for ngrams in order_ngrams[:-1])]
    )
    history_counts = np.array([totals[0].counts])
    n_types = np.array([totals[0].kinds])
    probability = 1 / (n_types + 1)
    backoff_states = np.array([ROOT_STATE])
    start_state = ROOT_STATE
    order_arrays = []
    for history_len, (ngrams, sums, order_discount) in enumerate(
        zip(order_ngrams, order_sums, map(discount, totals))
    ):
        backoff_weights = np.where(
            history_counts > 0,
            order_discount * n_types / np.maximum(history_counts, 1),
            1,
        )
        discounted_prob = (
            np.maximum(sums["count"] - order_discount, 0)
            / np.maximum(history_counts, 1)[ngrams.history]
        )
        probability = (
            discounted_prob
            + backoff_weights[ngrams.history] * probability[ngrams.shorter]
        )
        failure_arcs = backoff_states, np.log10(backoff_weights)
        targets = backoff_states = state_offsets[history_len] + ngrams.shorter
        if history_len + 1 < len(order_ngrams):
            targets = state_offsets[history_len + 1] + np.arange(len(ngrams.keys))
            start_state = targets[ngrams.at[0]]
        has_arc = (sums["count"] > 0) | (history_len == 0)
        keys = encode_arc_keys(
            state_offsets[history_len] + ngrams.history[has_arc], ngrams.word[has_arc]
        )
        order_arrays.append(
            (
                keys,
                targets[has_arc].astype(np.int32),
                np.log10(probability[has_arc]),
                *failure_arcs,
            )
        )
        history_counts = sums["followers"]
        n_types = sums["kinds"]
    return BackoffAutomaton(
        *map(np.concatenate, zip(*order_arrays)), start_state, len(order_ngrams) - 1
    )
