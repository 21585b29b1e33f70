"""Tree aggregation that sums counts by key across senders and returns each sender the totals for its keys.

A hot key, such as a common word, would cause skew by routing one record from every sender to a single
address. To avoid this, addresses are salted: senders are hashed into stripes of about `fan_in`, each with
its own address for the key. Subtotals are forwarded up the tree, and totals propagate back down.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm.corpus import materialise_pass
from shoptrail.llm.parcels import Parcels, Records, take
from shoptrail.llm.words import mix64, hash_to_bucket
from shoptrail.session import MaterializedFrame

FAN_IN = 1 << 16


class SumExchange:
    """Aggregates `sum_fields` by key across roughly `num_senders` senders, using the same number of addresses.

    Each reply contains the global totals, the key's index in its sender's request (`place`), and the
    `order` that the exchange was run for. Among the senders whose first sum field is positive for a
    key, exactly one is marked as the key's `owner`.
    """

    def __init__(
        self, sum_fields: Sequence[str], num_senders: int, fan_in: int = FAN_IN
    ):
        if fan_in < 2:
            raise ValueError("A stripe must take two senders or more")
        self._sums = sum_fields
        self._fan_in = fan_in
        self._stripes = -(-num_senders // fan_in)
        sum_dtypes = dict.fromkeys(sum_fields, "<i8")
        self.requests = Parcels(
            {"key": "<u8", "sender": "<i8", "place": "<u4", **sum_dtypes}, num_senders
        )
        self.replies = Parcels(
            {"order": "u1", "place": "<u4", "owner": "?", **sum_dtypes}, num_senders
        )

    def ask(self, sender: int, keys: np.ndarray, partial_sums: Records) -> pa.Table:
        """Build the requests for one sender. `keys` must be distinct, uniformly distributed hashes."""
        return self._ask(sender, keys, partial_sums, self._stripes)

    def answer(self, requests_df: DataFrame, order: int) -> MaterializedFrame:
        """Aggregate all requests and return the materialised replies."""
        return self._answer(requests_df, order, self._stripes)

    def _ask(
        self, sender: int, keys: np.ndarray, partial_sums: Records, num_stripes: int
    ) -> pa.Table:
        salt = hash_to_bucket(mix64(np.array([sender])), num_stripes)
        addresses = (self.requests.address_of(keys) + salt) % self.requests.addresses
        records = {
            "key": keys,
            "sender": np.full(len(keys), sender),
            "place": np.arange(len(keys)),
            **partial_sums,
        }
        return pa.table(self.requests.pack(addresses, records))

    def _answer(
        self, requests_df: DataFrame, order: int, num_stripes: int
    ) -> MaterializedFrame:
        requests = self.requests
        replies = self.replies
        num_parent_stripes = -(-num_stripes // self._fan_in)

        def compute_totals(records: Records) -> pa.RecordBatch:
            keys, key_idx = np.unique(records["key"], return_inverse=True)
            metadata = {
                "order": np.full(len(keys), order, np.uint8),
                "owner": np.ones(len(keys), bool),
            }
            return self._reply(
                records, key_idx, self._subtotals(records, key_idx) | metadata
            )

        def forward_subtotals(request_group: pa.Table) -> pa.Table:
            records = requests.unpack(request_group)
            keys, key_idx = np.unique(records["key"], return_inverse=True)
            return self._ask(
                request_group["address"][0].as_py(),
                keys,
                self._subtotals(records, key_idx),
                num_parent_stripes,
            )

        def propagate_totals(
            request_group: pa.Table, reply_group: pa.Table
        ) -> pa.Table:
            records = requests.unpack(request_group)
            totals = replies.unpack(reply_group)
            key_idx = np.unique(records["key"], return_inverse=True)[1]
            return pa.table(
                self._reply(records, key_idx, take(totals, np.argsort(totals["place"])))
            )

        if num_stripes == 1:
            return materialise_pass(
                requests.receive(requests_df, compute_totals, replies.schema)
            )
        pending_requests = materialise_pass(requests_df)
        by_address = requests.deliver(pending_requests.rows)
        parent_replies = self._answer(
            by_address.applyInArrow(forward_subtotals, requests.schema),
            order,
            num_parent_stripes,
        )
        result = materialise_pass(
            by_address.cogroup(replies.deliver(parent_replies.rows)).applyInArrow(
                propagate_totals, replies.schema
            )
        )
        pending_requests.release()
        parent_replies.release()
        return result

    def _subtotals(self, request_records: Records, key: np.ndarray) -> Records:
        return {
            name: np.bincount(key, request_records[name])
            for name in self._sums
            if request_records[name].any()
        }

    def _reply(
        self, request_records: Records, key: np.ndarray, totals: Records
    ) -> pa.RecordBatch:
        """Reply with each key's `totals`, assigning keys owned here to the highest sender id with a positive first sum."""
        owners = np.full(len(totals["owner"]), -1)
        has_positive_sum = request_records[self._sums[0]] > 0
        np.maximum.at(
            owners, key[has_positive_sum], request_records["sender"][has_positive_sum]
        )
        reply_records = take(totals, key)
        reply_records["owner"] &= owners[key] == request_records["sender"]
        return self.replies.pack(
            request_records["sender"],
            reply_records | {"place": request_records["place"]},
        )
