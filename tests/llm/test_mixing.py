import random
import re
from collections import Counter

import pytest

from shoptrail.llm.mixing import apportion_blocks, mix_sources
from shoptrail.session import create_local_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    words_of,
)

RNG = random.Random(7)
SOURCES = {"big": 150, "Zed": 30, "tiny": 1, "Ａ": 3, "\U0001f600": 20, None: 10}
TEXTS = [
    (generate_text(RNG, RNG.randrange(1, 90)), source)
    for source, count in SOURCES.items()
    for _ in range(count)
]
TEXTS += [
    *((text, "big") for text in EDGE_CASE_TEXTS),
    (generate_text(RNG, 9000), "big"),
    (None, "wordless"),
]
ROWS = [(doc_id, *row) for doc_id, row in enumerate(TEXTS)]


def corpus(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id LONG, text STRING, source STRING")
    )


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        corpus(spark, [*ROWS, ROWS[0], (None, "no id", "big")]),
        block_words=16,
        shard_blocks=100,
    )


def compute_expected_targets():
    sizes = Counter()
    for text, source in TEXTS:
        sizes[source] += len(words_of(text))
    weights = {
        source: 1 + index % 3
        for index, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    capped = {}
    while True:
        scale = (sizes.total() - sum(capped.values())) / sum(
            w for s, w in weights.items() if s not in capped
        )
        newly_capped = {
            s: 3.0 * sizes[s]
            for s, weight in weights.items()
            if s not in capped and weight * scale > 3 * sizes[s]
        }
        if not newly_capped:
            return [
                (s, sizes[s], capped.get(s, weight * scale))
                for s, weight in weights.items()
            ]
        capped |= newly_capped


def test_targets_are_capped_redistributed_and_met_within_one_block(mix):
    assert_same_rows(mix.targets, compute_expected_targets())
    result = mix.per_document().collect()
    assert_same_rows(
        [row[:2] for row in result],
        [(doc_id, len(words_of(text))) for doc_id, text, _ in ROWS],
    )
    assert all(0 <= row.taken <= 3 * row.size for row in result)
    for source, _, target in compute_expected_targets():
        assert (
            abs(sum(row.taken for row in result if row.source == source) - target) <= 16
        )


def test_blocks_are_full_size_unless_source_is_exhausted(mix):
    sizes = dict(row[:2] for row in compute_expected_targets())
    blocks = collect_rows(mix.spans.groupBy("source", "block").sum("length"))
    assert all(
        n_words == min(16, 3 * sizes[source] - 16 * block)
        for source, block, n_words in blocks
    )


def test_whole_document_copies_approximate_sampled_word_counts(spark, mix):
    docs = corpus(spark, ROWS)
    rows = collect_rows(mix.whole_documents(docs))
    copies = Counter(row[0] for row in rows)
    assert set(rows) <= set(collect_rows(docs)) and set(copies.values()) == {1, 3}
    assert all(
        abs(copies[row.doc_id] * row.size - row.taken) <= row.size / 2
        for row in mix.per_document().collect()
    )


def test_mix_is_independent_of_partitioning_and_uses_no_python_udfs(spark, mix):
    rerun = mix_sources(
        corpus(spark, ROWS[::-1]).repartition(5), block_words=16, shard_blocks=100
    )
    assert_same_rows(rerun.spans, mix.spans)
    assert not re.search(
        "Python|Pandas|Arrow|RDD", rerun.per_document()._jdf.queryExecution().toString()
    )


def test_explicit_weights_exclude_other_sources_and_seed_changes_sample(spark):
    weights = create_local_df(
        spark, [("big", 1), (None, 1)], "source STRING, weight INT"
    )
    mixes = [
        mix_sources(corpus(spark, ROWS), weights, share=0.05, seed=seed).per_document()
        for seed in (0, 1)
    ]
    first, second = (
        {(row.doc_id, row.source) for row in df.where("taken > 0").collect()}
        for df in mixes
    )
    assert first != second and {source for _, source in first | second} == {"big", None}


def test_quotas_match_sequential_apportionment(spark):
    targets = {"a": 5300.0, "b": 240.0, "c": 240.0, "d": 80.0, "e": 0.1, "f": 0.0}
    allocated, expected = Counter(), Counter()
    for block in range(2500):
        source = max(
            targets, key=lambda name: targets[name] / (2 * allocated[name] + 1)
        )
        allocated[source] += 1
        expected[block // 64, source] += 1
    quotas = apportion_blocks(
        create_local_df(spark, list(targets.items()), "source STRING, target DOUBLE"),
        2500,
        64,
    )
    assert {(row.shard, row.source): row.blocks for row in quotas.collect()} == expected


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(1, None, None)], [(1, 0, 0, 0.0, 0, None)])]
)
def test_samples_nothing_from_corpus_without_words(spark, rows, expected):
    assert collect_rows(mix_sources(corpus(spark, rows)).per_document()) == expected
