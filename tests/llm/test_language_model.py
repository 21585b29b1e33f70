import random
from collections import Counter
from functools import partial
from math import log10

import pytest
from pyspark.sql import functions as F

from shoptrail.llm import tallies
from shoptrail.llm.language_model import language_model_report, score_documents
from shoptrail.llm.parcels import Parcels
from tests.compare import assert_same_rows, collect_rows, count_shuffles
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, words_of

START, END = 0, 1


def reference_tokenize(text):
    return [*(word.encode().lower() for word in words_of(text)), END]


def reference_ngrams(text, order):
    padded = [START] * (order - 1) + reference_tokenize(text)
    return [
        tuple(padded[start : start + order]) for start in range(len(padded) - order + 1)
    ]


class KneserNey:
    """Reference interpolated Kneser-Ney model, using the textbook recursion instead of an automaton."""

    def __init__(self, texts, order):
        self.counts = {
            order: Counter(
                ngram for text in texts for ngram in reference_ngrams(text, order)
            )
        }
        for lower_order in range(order - 1, 0, -1):
            self.counts[lower_order] = Counter(
                ngram[1:] for ngram in self.counts[lower_order + 1]
            )
        self.followers = Counter()
        self.kinds = Counter()
        self.discounts = {}
        for ngram_order, counts in self.counts.items():
            count_of_counts = Counter(counts.values())
            self.discounts[ngram_order] = (count_of_counts[1] + 1) / (
                count_of_counts[1] + 2 * count_of_counts[2] + 2
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]] += count
                self.kinds[ngram[:-1]] += 1

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        history = ngram[:-1]
        discount = self.discounts[len(ngram)]
        backoff_prob = self.probability(ngram[1:])
        if not self.followers[history]:
            return backoff_prob
        discounted_count = max(self.counts[len(ngram)][ngram] - discount, 0)
        return (
            discounted_count + discount * self.kinds[history] * backoff_prob
        ) / self.followers[history]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_sharded_automaton_scores_match_reference_model(spark, order):
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS * 3,
        *(
            generate_text(rng, n, vocabulary=40)
            for n in [255, 256, 257, 6000, 5000, 700, *range(60)]
        ),
    ]
    rows = [
        *enumerate(texts),
        (25, texts[25]),
        (None, "No ID"),
        (300, "Never SEEN words B c"),
    ]
    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 3]
    model = KneserNey(train_texts, order)
    counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    for history in {ngram[:-1] for ngram in reference_ngrams("b c unknown d", order)}:
        assert sum(
            model.probability((*history, word)) for word in [*counts, "unknown"]
        ) == pytest.approx(1)
    expected = [
        (
            doc_id,
            doc_id is not None and doc_id % 3 == 0,
            len(reference_tokenize(text)),
            sum(token in counts for token in reference_tokenize(text)),
            counts.total(),
            sum(
                log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
                for token in reference_tokenize(text)
            ),
            sum(
                log10(model.probability(ngram))
                for ngram in reference_ngrams(text, order)
            ),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        score_documents(documents(spark, rows), F.col("doc_id") % 3 == 0, order, 6000),
        expected,
    )


def test_empty_training_set_scores_zero_and_empty_input_returns_no_rows(spark):
    assert collect_rows(
        score_documents(documents(spark, [(1, "a b")]), F.lit(True))
    ) == [(1, True, 3, 0, 0, 0.0, 0.0)]
    assert collect_rows(score_documents(documents(spark, []), F.lit(False))) == []


def test_report_beats_unigram_baseline_on_held_out_documents_and_uses_bucketed_scan(
    spark, medium_dir
):
    scores = language_model_report(spark, medium_dir)
    assert "Bucketed: true" in scores._jdf.queryExecution().executedPlan().toString()
    assert (
        scores.filter("held_out")
        .selectExpr("median((score - base_score) / n_tokens)")
        .first()[0]
        > 0
    )


def test_shuffles_only_requests_and_replies_once_each(spark, written):
    scores = score_documents(
        documents(spark, [(1, "a b c"), (2, "b c d")]), F.lit(False), order=2
    )
    assert [count_shuffles(df) for df in written if "tokens" in df.columns] == [0, 0]
    assert [count_shuffles(df) for df in written if "order" in df.columns] == [1, 1]
    *_, unigram_requests_df, _ = written
    assert (count_shuffles(unigram_requests_df), count_shuffles(scores)) == (1, 0)


def test_edge_case_and_duplicate_scores_are_unchanged_by_chunking_and_multi_hop_shuffle(
    spark, monkeypatch
):
    rng = random.Random(9)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(rng, n, vocabulary=40) for n in range(60)),
            ]
        ),
        (None, None),
        (None, "b c"),
    ]
    docs = documents(spark, rows * 2)
    held_out = F.col("doc_id") % 3 == 0
    single_chunk_scores = collect_rows(score_documents(docs.coalesce(1), held_out, 2))
    monkeypatch.setattr(tallies, "Parcels", partial(Parcels, fan_out=2))
    assert Counter(collect_rows(score_documents(docs, held_out, 2, 2000))) == Counter(
        single_chunk_scores
    )
    assert len(single_chunk_scores) == 2 * len(rows)


def test_large_partition_is_split_into_small_files_before_bucketing(spark, written):
    score_documents(
        documents(spark, [(n, "a b " * 500) for n in range(40)]).coalesce(1),
        F.lit(False),
        1,
        2000,
    )
    *_, bucketed_df = (df for df in written if "tokens" in df.columns)
    assert len(bucketed_df.inputFiles()) == 10
