from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import tallies
from shoptrail.llm.parcels import Parcels
from shoptrail.llm.tallies import SumExchange
from shoptrail.llm.words import mix64
from shoptrail.session import ship_library


@pytest.mark.parametrize(
    "fan_in, fan_out",
    [(100, 100), (4, 5)],
    ids=["direct", "three levels through relays"],
)
def test_every_sender_receives_totals_and_each_counted_key_has_one_owner(
    spark, monkeypatch, fan_in, fan_out
):
    monkeypatch.setattr(tallies, "Parcels", partial(Parcels, fan_out=fan_out))
    exchange = SumExchange(["count", "unused"], 30, fan_in)
    sender_counts = {
        sender << 33: {1: sender % 3, 2: 0, 10 + sender % 7: 2, 100 + sender: 1}
        for sender in range(30)
    }
    requests = [
        exchange.ask(
            sender,
            mix64(np.array(list(counts))),
            {"count": np.array(list(counts.values()))},
        )
        for sender, counts in sender_counts.items()
    ]
    ship_library(spark)
    packed_replies = exchange.answer(
        spark.createDataFrame(pa.concat_tables(requests)), order=2
    ).rows.toArrow()
    replies = exchange.replies.unpack(packed_replies)
    senders = replies.get(
        "onward", np.repeat(packed_replies["address"], packed_replies["records"])
    ).tolist()
    pairs = [
        (sender, list(sender_counts[sender])[position])
        for sender, position in zip(senders, replies["place"])
    ]
    totals = sum(map(Counter, sender_counts.values()), Counter())
    assert sorted(pairs) == [
        (sender, key) for sender, counts in sender_counts.items() for key in counts
    ]
    assert replies["count"].tolist() == [totals[key] for _, key in pairs]
    assert set(replies["order"]) == {2} and not replies["unused"].any()
    owner_pairs = [pair for pair, is_owner in zip(pairs, replies["owner"]) if is_owner]
    assert sorted(key for _, key in owner_pairs) == sorted(totals) and all(
        sender_counts[sender][key] for sender, key in owner_pairs
    )


def test_hot_key_is_spread_across_buckets():
    exchange = SumExchange(["count"], 400, fan_in=20)
    key = mix64(np.array([1]))
    loads = Counter(
        exchange.ask(sender, key, {})["address"][0].as_py() for sender in range(400)
    )
    assert len(loads) == 20 and max(loads.values()) < 40


def test_rejects_fan_in_below_two():
    with pytest.raises(ValueError, match="two senders"):
        SumExchange(["count"], 10, fan_in=1)
