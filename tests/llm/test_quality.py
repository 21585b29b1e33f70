import random
import re
from collections import Counter

import numpy as np
import pytest

from shoptrail.llm.decision_lists import learn_rules
from shoptrail.llm.quality_classifier import (
    NeighbourModel,
    fit_neighbour_model,
    quality_score_report,
    score_quality,
)
from shoptrail.llm.quality_rules import (
    apply_quality_rules,
    learn_quality_rules,
    filter_passing_documents,
    quality_rule_report,
)
from shoptrail.session import create_local_df
from shoptrail.sources.tables import read_table
from tests.brute_force import area_under_roc
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
    write_tables,
)

RNG = random.Random(11)
CLEAN = [generate_text(RNG, RNG.randrange(30, 300)) for _ in range(40)] + [
    generate_text(RNG, 150_000)
]
# Synthetic low-quality documents: prose with symbols after each word.
JUNK = [
    generate_text(RNG, RNG.randrange(30, 300)).replace(" ", "### ") for _ in range(20)
]
EIGHT_WORDS = "a b c d e f g h"
BORDERLINE = [
    generate_text(RNG, 19),
    generate_text(RNG, 20),
    "z " * 9,
    *(f"{EIGHT_WORDS} {generate_text(RNG, n)} {EIGHT_WORDS}" for n in (37, 38)),
]
TEXTS = CLEAN + JUNK + BORDERLINE + EDGE_CASE_TEXTS
ROWS = [*enumerate(TEXTS), (0, TEXTS[0]), (None, CLEAN[1])]
LABELS = [
    (doc_id, int(doc_id < len(CLEAN))) for doc_id in range(0, len(CLEAN + JUNK), 2)
]


def labels(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id LONG, quality INT")
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    dirty_labels_df = labels(
        spark, [*LABELS, (0, 1), (0, 0), (1, None), (None, 0), (9999, 0)]
    )
    return write_tables(
        tmp_path_factory.mktemp("quality"),
        documents=documents(spark, ROWS),
        labels=dirty_labels_df,
    )


def compute_expected_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    n_repeated = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_counts_are_exact_and_learned_rule_rejects_only_low_quality_documents(
    spark, data_dir
):
    expected = [
        (
            doc_id,
            *compute_expected_counts(text),
            not compute_expected_counts(text)[-1] and text not in JUNK,
        )
        for doc_id, text in ROWS
    ]
    assert_same_rows(quality_rule_report(spark, data_dir).drop("rejected_by"), expected)


def test_reports_first_matching_rule_and_leaves_passing_rows_unchanged(spark):
    docs = documents(spark, enumerate([CLEAN[0], CLEAN[-1], JUNK[0]]))
    rules = ["n_words > 1000", "n_symbols > 0"]
    assert collect_rows(
        apply_quality_rules(docs, [*rules, "true"]).select("rejected_by")
    ) == [("true",), *zip(rules)]
    passing_df = filter_passing_documents(docs, rules)
    assert_same_rows(passing_df, docs.filter("doc_id = 0"))
    plan = passing_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_sequential_covering_recovers_conjunctions_despite_label_noise():
    rng = np.random.default_rng(12)
    train_set, test_set = (
        {name: rng.random(6000) for name in "wxyz"} for _ in range(2)
    )
    true_labels = [
        (split["x"] > 0.7) & (split["y"] <= 0.4) | (split["z"] > 0.9)
        for split in (train_set, test_set)
    ]
    rules = learn_rules(train_set, true_labels[0] ^ (rng.random(6000) < 0.03))
    predictions = np.any(
        [
            np.all([condition.holds(test_set) for condition in rule.conditions], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (predictions == true_labels[1]).mean() > 0.99 and sum(
        len(rule.conditions) for rule in rules
    ) <= 10


def test_rules_are_accurate_on_held_out_labels(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    labels_df = read_table(spark, medium_dir, "labels")
    predictions_df = apply_quality_rules(
        docs, learn_quality_rules(docs, labels_df.filter("doc_id % 3 != 0"))
    )
    held_out_df = predictions_df.filter("NOT base_failed AND doc_id % 3 = 0").join(
        labels_df, "doc_id"
    )
    assert held_out_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.95


def test_scores_separate_low_quality_documents_and_depend_only_on_text(spark, data_dir):
    result = quality_score_report(spark, data_dir).collect()
    scores = {row.doc_id: row.score for row in result}
    assert len(result) == len(ROWS) and all(0 <= row.score <= 1 for row in result)
    assert all(row.predicted == (row.score >= 0.3) for row in result)
    assert (
        min(scores[i] for i in range(len(CLEAN)))
        > 0.7
        > 0.3
        > max(scores[TEXTS.index(text)] for text in JUNK)
    )
    assert (
        scores[None] == scores[1]
        and scores[TEXTS.index(None)] == scores[TEXTS.index("")] == 0
    )


def test_neighbour_votes_are_cosine_weighted_and_include_ties():
    examples = np.array([[1, 0], [0.6, 0.8], [0.6, -0.8], [0.1, 0.99], [-1, 0]])
    model = NeighbourModel(
        np.eye(2), examples, np.array([True, False, True, False, True])
    )
    assert model.vote(np.array([[5.0, 0]]), 2) == pytest.approx([1.6 / 2.2])
    assert model.vote(np.array([[5.0, 0]]), 9) == pytest.approx([1.6 / 2.3])


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels_df = read_table(spark, medium_dir, "labels")
    result = quality_score_report(spark, medium_dir)
    held_out_rows = collect_rows(
        result.filter("held_out")
        .join(labels_df, "doc_id")
        .selectExpr("score", "quality = 1")
    )
    assert area_under_roc(*zip(*held_out_rows)) > 0.95
    flipped_df = labels_df.selectExpr(
        "doc_id", "IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    data_dir = write_tables(
        tmp_path,
        documents=read_table(spark, medium_dir, "documents"),
        labels=flipped_df,
    )
    assert_same_rows(quality_score_report(spark, data_dir), result)


def test_caps_training_sample_and_handles_empty_labels_or_documents(spark):
    docs = documents(spark, ROWS[:30])
    empty_docs = documents(spark, [])
    assert (
        len(fit_neighbour_model(docs, labels(spark, LABELS), max_examples=5).good) == 5
    )
    empty_model = fit_neighbour_model(docs, labels(spark, []))
    assert {row.score for row in score_quality(docs, empty_model).collect()} == {0}
    assert (
        learn_quality_rules(docs, labels(spark, []))
        == learn_quality_rules(empty_docs, labels(spark, LABELS))
        == []
    )
    assert (
        collect_rows(score_quality(empty_docs, empty_model))
        == collect_rows(apply_quality_rules(empty_docs, []))
        == []
    )
