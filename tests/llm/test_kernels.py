import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.batches import rebatch_by_text_size, rebatch_by_group
from shoptrail.llm.corpus import deduplicate_by_key
from shoptrail.llm.parcels import Parcels
from shoptrail.llm.words import WordSequence
from shoptrail.session import ship_library
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, words_of

TEXTS = st.lists(
    st.none() | st.sampled_from(EDGE_CASE_TEXTS) | st.text("ab\x00é \n", max_size=60),
    min_size=1,
    max_size=6,
)


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 8))
def test_window_hashes_match_iff_words_match(texts, width):
    words = WordSequence(pa.array(["sliced away", *texts], pa.string())[1:])
    tokenized = list(map(words_of, texts))
    assert words.counts.tolist() == list(
        map(len, tokenized)
    ) and words.strings().to_pylist() == sum(tokenized, [])
    windows = [
        tuple(tokens[start : start + width])
        for tokens in tokenized
        for start in range(len(tokens) - width + 1)
    ]
    hashes = words.windows(width)[1].tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_word_hash_depends_on_every_byte_at_every_length():
    words = [
        "a" * position + "b" + "a" * (length - position)
        for length in range(70)
        for position in range(length + 1)
    ]
    assert len(set(WordSequence(pa.array([" ".join(words)])).hashes)) == len(words)


def test_rebatch_by_text_size_preserves_all_rows():
    batch = pa.record_batch({"text": EDGE_CASE_TEXTS * 3})
    rebatched = list(rebatch_by_text_size([batch, batch.slice(0, 0)], 1000))
    assert len(rebatched) > 1 and pa.concat_batches(rebatched) == batch


@pytest.mark.parametrize("size", [1, 2, 3, 20])
def test_no_group_is_split_between_batches(size):
    rows = pa.record_batch({"key": [1, 1, 2, 2, 2, 2, 2, 3, 4, 4]})
    rebatched = rebatch_by_group(
        (rows.slice(start, size) for start in range(0, len(rows), size)), "key"
    )
    keys = [batch["key"].to_pylist() for batch in rebatched]
    assert (
        sum(keys, []) == rows["key"].to_pylist()
        and sum(len(set(batch_keys)) for batch_keys in keys) == 4
    )


@pytest.mark.parametrize("fan_out", [3, 100])
def test_parcels_route_all_records_in_direct_and_multi_hop_shuffles(spark, fan_out):
    parcels = Parcels({"value": "<i8", "left_out": "<u4"}, 40, fan_out)

    def pack_batches(batches):
        for ids in (batch["id"].to_numpy() for batch in batches):
            yield parcels.pack(ids % 40, {"value": ids**3})

    def sum_columns(records):
        return pa.record_batch(
            {name: [np.int64(records[name].sum())] for name in ("value", "left_out")}
        )

    ship_library(spark)
    packed_df = spark.range(-500, 2000, 1, 4).mapInArrow(pack_batches, parcels.schema)
    assert packed_df.count() == 4 * min(fan_out, 40)
    expected = [
        (sum(n**3 for n in range(-500, 2000) if n % 40 == address), 0)
        for address in range(40)
    ]
    assert_same_rows(
        parcels.receive(packed_df, sum_columns, "value LONG, left_out LONG"), expected
    )


def test_deduplicate_by_key_keeps_one_row_per_id_and_drops_null_ids(spark):
    docs = documents(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    assert deduplicate_by_key(docs).columns == docs.columns
    assert_same_rows(
        deduplicate_by_key(docs).select("doc_id", "text"), [(1, "b"), (2, None)]
    )
