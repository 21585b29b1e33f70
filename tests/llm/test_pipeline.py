import random

import pytest

import corpus_pipeline
from shoptrail.session import materialize, create_local_df
from shoptrail.sources.tables import read_table
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    write_tables,
)

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"

RNG = random.Random(13)
PASSAGE = generate_text(RNG, 60)
TEXTS = {
    doc_id: generate_text(RNG, RNG.randrange(100, 400)) for doc_id in range(40)
} | {40: generate_text(RNG, 8000)}
TEXTS |= {doc_id: f"{generate_text(RNG, 100)}\n{PASSAGE}" for doc_id in (50, 51, 52)}
TEXTS |= {
    60: TEXTS[0],
    61: apply_random_edits(RNG, TEXTS[1], 1),
    70: TEXTS[40][:1000].rpartition(" ")[0],
}
# Synthetic low-quality documents: prose with symbols after each word.
TEXTS |= {
    doc_id: generate_text(RNG, 200).replace(" ", "$$$ ") for doc_id in range(80, 95)
} | dict(enumerate(EDGE_CASE_TEXTS, 100))
ROWS = [
    (i, text, None, ["a", "a", "b", None][i % 4], text and len(text) or 0)
    for i, text in TEXTS.items()
]


def write_corpus(spark, directory, rows):
    labels = create_local_df(
        spark,
        [(row[0], int(row[0] < 80)) for row in rows[::2]],
        "doc_id LONG, quality INT",
    )
    return write_tables(
        directory,
        documents=with_conflicting_columns(
            create_local_df(spark, rows + rows[:2], SCHEMA)
        ),
        labels=labels,
    )


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), ROWS)
    results = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    return results


def test_all_stages_except_last_preserve_schema(results):
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])


def test_each_filter_drops_exactly_the_expected_documents(results):
    ids = [{row.doc_id for row in result.collect()} for result in results[:4]]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        {i for i in TEXTS if i >= 80},
        {60, 61},
        {70},
    ]


def test_passage_deduplication_keeps_first_occurrence(results):
    for row in results[3].collect():
        expected = (
            TEXTS[row.doc_id].removesuffix(PASSAGE)
            if row.doc_id in (51, 52)
            else TEXTS[row.doc_id]
        )
        assert (row.text, row.n_chars) == (expected, len(expected))


def test_mix_upsamples_and_downsamples_documents_and_all_rows_are_packed(results):
    mixed_rows = collect_rows(results[4])
    assert set(mixed_rows) < set(collect_rows(results[3])) and len(
        set(mixed_rows)
    ) < len(mixed_rows)
    sequences = results[5].collect()
    packed_ids = [
        doc_id
        for row in sequences
        for doc_id, start in zip(row.doc_ids, row.starts)
        if start == 0
    ]
    assert (
        sorted(packed_ids) == sorted(row[0] for row in mixed_rows)
        and max(row.n_tokens for row in sequences) <= 2048
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])))
        == []
    )
