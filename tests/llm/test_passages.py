import random
from collections import Counter
from functools import partial

import duckdb
import pytest

from shoptrail.jobs import read_reference_sql
from shoptrail.llm import passages
from shoptrail.llm.parcels import Parcels
from shoptrail.llm.passages import (
    find_longest_repeats,
    remove_repeated_passages,
    repeated_passage_report,
    strip_repeated_passages,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, words_of


def reference_deduplicate_passages(texts, window):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        words, removed = words_of(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            removed.update(range(start, start + window) if passage in seen else ())
            seen.add(passage)
        yield doc_id, [
            word for position, word in enumerate(words) if position not in removed
        ], len(words), len(removed)


@pytest.mark.parametrize("window, first_window", [(20, 5), (2, 1)])
def test_passage_deduplication_matches_brute_force(spark, window, first_window):
    rng = random.Random(1)
    common = generate_text(rng, 60)
    passage_19 = generate_text(rng, 19)
    passage_20 = generate_text(rng, 20)
    long_text = generate_text(rng, 30_000)
    texts = [
        f"{generate_text(rng, 9)} {passage}\n{generate_text(rng, 3)}"
        for passage in [common] * 40 + [passage_19, passage_20] * 2
    ]
    texts += [
        long_text,
        f"{long_text[90_000:]} tail",
        "again " * 50,
        passage_20.replace(" ", "\t "),
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [generate_text(rng, 400, vocabulary=2).replace(".", "") for _ in range(10)]
    texts = dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    docs = documents(spark, [*texts.items(), next(iter(texts.items())), (None, common)])
    result = collect_rows(
        remove_repeated_passages(docs, window, first_window, bucket_bytes=20_000)
    )
    assert_same_rows(
        [(i, words_of(text), *counts) for i, text, *counts in result],
        reference_deduplicate_passages(texts, window),
    )
    assert all(
        text == (texts[i] or "") for i, text, _, removed in result if not removed
    )


def test_multi_hop_shuffle_prevents_bucket_skew_from_hot_window(spark, monkeypatch):
    original_keep_repeats = passages._keep_repeats

    def keep_repeats_with_size_check(parcels, windows):
        assert len(windows["name"]) < 100
        return original_keep_repeats(parcels, windows)

    monkeypatch.setattr(passages, "Parcels", partial(Parcels, fan_out=3))
    monkeypatch.setattr(passages, "_keep_repeats", keep_repeats_with_size_check)
    texts = {
        doc_id: f"first{doc_id} all rights reserved here last{doc_id}"
        for doc_id in range(300, 0, -1)
    }
    result = collect_rows(
        remove_repeated_passages(
            documents(spark, texts.items()), 4, 2, bucket_bytes=100
        )
    )
    assert_same_rows(
        [(i, words_of(text), *counts) for i, text, *counts in result],
        reference_deduplicate_passages(texts, 4),
    )


def test_stripping_preserves_columns_and_whitespace_and_drops_fully_duplicated_documents(
    spark,
):
    docs = documents(
        spark, [(1, "a b c"), (2, " x\ny a\tb  z\n"), (3, "a b"), (4, None)]
    )
    stripped_df = strip_repeated_passages(docs, 2, 2)
    assert stripped_df.columns == docs.columns
    expected = [(1, "a b c", "extra"), (2, " x\ny z\n", "extra"), (4, "", "extra")]
    assert_same_rows(stripped_df.select("doc_id", "text", "n_words"), expected)


def test_window_doubles_until_no_candidates_remain(spark):
    rng = random.Random(2)
    texts = [
        f"{generate_text(rng, 5)} {shared}"
        for shared in [generate_text(rng, n) for n in (3, 4, 15, 16)]
        for _ in range(2)
    ]
    lengths = Counter(
        row.length
        for row in find_longest_repeats(documents(spark, enumerate(texts)), 4).collect()
    )
    assert lengths == {4: 2, 8: 2, 16: 2}


def test_empty_or_duplicate_free_corpus_is_unchanged(spark):
    assert collect_rows(remove_repeated_passages(documents(spark, []))) == []
    assert collect_rows(
        remove_repeated_passages(documents(spark, [(1, "a b c d e f")]))
    ) == [(1, "a b c d e f", 6, 0)]


def test_rejects_window_size_unreachable_by_doubling(spark):
    with pytest.raises(ValueError, match="never gives"):
        remove_repeated_passages(documents(spark, []), window=15)


def test_report_matches_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW documents AS SELECT * FROM '{small_dir}/documents.parquet'"
    )
    expected = connection.execute(
        read_reference_sql(repeated_passage_report)
    ).fetchall()
    assert_same_rows(repeated_passage_report(spark, small_dir), expected)
