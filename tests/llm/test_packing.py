import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm.packing import (
    VOCABULARY_FILE,
    pack_documents,
    packing_report,
    plan_packing,
)
from shoptrail.llm.tokens import TextEncoder, resolve_tokenizer_path
from tests.brute_force import group_by_key
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, write_tables

RNG = random.Random(5)
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(RNG, 20_000),
    "a " * 2047,
    "a " * 2048,
    *(generate_text(RNG, RNG.randrange(700)) for _ in range(80)),
]
ROWS = [*enumerate(TEXTS), (12, TEXTS[12]), (12, "the same id again"), (None, "no id")]


def chunk_documents(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY_FILE))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), capacity):
            yield doc_id, start, np.array(
                ids[start : start + capacity], "<u4"
            ).tobytes()


def pack_sequentially(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large_lengths:
        loads.append(large_lengths.pop())
        if candidates := [
            candidate
            for candidate in large_lengths
            if loads[-1] + candidate <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            loads[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if feasible_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(feasible_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


@settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_histogram_plan_matches_sequential_packing(histogram):
    loads, packed_counts = Counter(), Counter()
    for (
        length,
        first_chunk,
        first_sequence,
        n_sequences,
        per_sequence,
        offset,
    ) in plan_packing(histogram, 30):
        assert first_chunk == packed_counts[length] and {
            loads[first_sequence + n] for n in range(n_sequences)
        } == {offset}
        packed_counts[length] += n_sequences * per_sequence
        loads.update(
            {first_sequence + n: length * per_sequence for n in range(n_sequences)}
        )
    assert packed_counts == histogram
    assert sorted(loads.values()) == pack_sequentially(
        list(Counter(histogram).elements()), 30
    )


def test_plan_stays_small_for_a_trillion_chunks_and_rejects_oversized_chunks():
    rng = random.Random(6)
    assert (
        len(
            plan_packing(
                {length: rng.randrange(1, 10**9) for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )
    with pytest.raises(ValueError):
        plan_packing({31: 1}, 30)


@pytest.mark.parametrize("vocabulary", [VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer(vocabulary):
    encoder = TextEncoder(resolve_tokenizer_path(vocabulary), 300)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))

    @settings(database=None, deadline=None)
    @given(
        st.lists(
            st.sampled_from(EDGE_CASE_TEXTS) | st.text() | st.text("'sΣá \n1."),
            min_size=1,
            max_size=5,
        )
    )
    def assert_token_ids_match(texts):
        ids, bounds = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])
        ] == expected

    assert_token_ids_match()


def test_report_packs_all_chunks_contiguously_and_matches_sequential_packing(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, documents=documents(spark, ROWS))
    result = packing_report(spark, data_dir).collect()
    expected = [
        (i, start // 2048, start, len(ids) // 4, zlib.crc32(ids))
        for i, start, ids in chunk_documents(ROWS, 2048)
    ]
    assert_same_rows([row[:5] for row in result], expected)
    loads = []
    for chunks in group_by_key(
        (row.sequence_id, (row.offset, row.length)) for row in result
    ).values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == (0, *np.cumsum(lengths)[:-1])
        loads.append(sum(lengths))
    assert sorted(loads) == pack_sequentially([row.length for row in result], 2048)
    assert_same_rows(packing_report(spark, data_dir), result)


def test_sequences_contain_chunk_token_ids_in_order(spark):
    actual = []
    for row in pack_documents(
        documents(spark, ROWS), resolve_tokenizer_path(VOCABULARY_FILE), 300
    ).collect():
        bounds = 4 * np.cumsum([0, *row.lengths])
        assert 4 * row.n_tokens == len(row.ids) == bounds[-1] <= 4 * 300
        actual += zip(
            row.doc_ids,
            row.starts,
            (bytes(row.ids[start:end]) for start, end in zip(bounds, bounds[1:])),
        )
    assert_same_rows(actual, chunk_documents(ROWS, 300))


def test_empty_table_returns_no_sequences(spark):
    assert (
        collect_rows(
            pack_documents(
                documents(spark, []), resolve_tokenizer_path(VOCABULARY_FILE)
            )
        )
        == []
    )
