"""Batch small per-word records into packed rows (parcels) to avoid Spark's per-row shuffle overhead."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from shoptrail.llm.batches import (
    to_binary_array,
    split_by_cost,
    flatten_bytes,
    run_offsets,
)
from shoptrail.llm.words import mix64, hash_to_bucket

Records = dict[str, np.ndarray]
Router = Callable[[Records], np.ndarray]

# Maximum number of parcels a sender splits its records into, so parcels stay large at any corpus size.
FAN_OUT = 4096

_RECORD_BATCH_SIZE = 1 << 19


def take(records: Records, selector: np.ndarray) -> Records:
    """Select records by boolean mask or index array."""
    return {name: values[selector] for name, values in records.items()}


class Parcels:
    """A shuffle format that packs all of one sender's records for a destination `address` into one row.

    Each byte of each integer field is stored in its own binary column (byte plane). Low-entropy planes
    compress well in the shuffle, and all-zero planes are stored as null. With more than `fan_out`
    addresses, the shuffle has two stages: records go to one of `fan_out` relays, which forwards them.
    """

    def __init__(
        self, fields: Mapping[str, str], num_addresses: int, fan_out: int = FAN_OUT
    ):
        self.addresses = num_addresses
        self._relays = fan_out if num_addresses > fan_out else 0
        fields = {**fields, "onward": "<i8"} if self._relays else fields
        self._fields = {name: np.dtype(dtype) for name, dtype in fields.items()}
        planes = [
            f"{name}_{byte} BINARY"
            for name, dtype in self._fields.items()
            for byte in range(dtype.itemsize)
        ]
        self.schema = ", ".join(["address LONG", "records LONG", *planes])

    def address_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to evenly distributed addresses."""
        return hash_to_bucket(hashes, self.addresses)

    def pack(self, addresses: np.ndarray, records: Records) -> pa.RecordBatch:
        """Pack records into parcels by destination address. Omitted fields unpack as zero."""
        if self._relays:
            return self._pack(
                hash_to_bucket(mix64(addresses), self._relays),
                {**records, "onward": addresses},
            )
        return self._pack(addresses, records)

    def deliver(
        self, packed_df: DataFrame, reroute: Router | None = None
    ) -> GroupedData:
        """Group the packed rows by the destination address of their records.

        A relay processes records from many senders together. There, `reroute` may update them and assign
        new addresses, which prevents a hot key from overloading one address.
        """
        return self.relayed(packed_df, reroute).groupBy("address")

    def relayed(self, packed_df: DataFrame, reroute: Router | None = None) -> DataFrame:
        """Run the relay stage, if any, so that each row's `address` is its final destination."""
        if not self._relays:
            return packed_df
        relay_df = packed_df.hint("rebalance", "address").sortWithinPartitions(
            "address"
        )
        return relay_df.mapInArrow(partial(self._forward, reroute), self.schema)

    def receive(
        self,
        packed_df: DataFrame,
        func: Callable[[Records], pa.RecordBatch],
        schema: str,
        reroute: Router | None = None,
    ) -> DataFrame:
        """Group rows with `deliver` and apply `func` to the unpacked records of each address."""

        def unpack_and_apply(group: pa.Table) -> pa.Table:
            return pa.table(func(self.unpack(group)))

        return self.deliver(packed_df, reroute).applyInArrow(unpack_and_apply, schema)

    def unpack(self, packed: pa.Table | pa.RecordBatch) -> Records:
        """Decode all packed rows into one set of records."""
        sizes = packed["records"].to_numpy()
        records = {
            name: np.zeros(sizes.sum(), dtype) for name, dtype in self._fields.items()
        }
        for name, values in records.items():
            for byte, plane in enumerate(_byte_plane_view(values)):
                column = packed[f"{name}_{byte}"]
                if column.null_count < len(column):
                    non_null = (
                        np.repeat(np.asarray(column.is_valid()), sizes)
                        if column.null_count
                        else slice(None)
                    )
                    plane[non_null] = flatten_bytes(column)[0]
        return records

    def unpack_each(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
        """Decode a stream of packed rows, yielding records in batches of bounded size."""
        for batch in batches:
            for start, stop in split_by_cost(
                batch["records"].to_numpy(), _RECORD_BATCH_SIZE
            ):
                yield self.unpack(batch.slice(start, stop - start))

    def _pack(self, addresses: np.ndarray, records: Records) -> pa.RecordBatch:
        order = np.argsort(
            addresses.astype(np.min_scalar_type(addresses.max(initial=0))),
            kind="stable",
        )
        offsets = run_offsets(addresses[order])
        columns = {
            "address": addresses[order[offsets[:-1]]],
            "records": np.diff(offsets),
        }
        null_plane = pa.nulls(len(offsets) - 1, pa.binary())
        for name, dtype in self._fields.items():
            values = (
                records[name][order].astype(dtype, copy=False)
                if name in records
                else np.zeros(0, dtype)
            )
            bytes_used = np.bitwise_or.reduce(values, keepdims=True).view(np.uint8)
            for byte, plane in enumerate(_byte_plane_view(values)):
                columns[f"{name}_{byte}"] = (
                    to_binary_array(plane.copy(), offsets)
                    if bytes_used[byte]
                    else null_plane
                )
        return pa.record_batch(columns)

    def _forward(
        self, reroute: Router | None, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for records in self.unpack_each(batches):
            destinations = records.pop("onward")
            yield self._pack(reroute(records) if reroute else destinations, records)


def to_byte_planes(values: np.ndarray) -> bytes:
    """Serialize values as byte planes (all first bytes, then all second bytes, and so on) for better compression."""
    return _byte_plane_view(values).tobytes()


def from_byte_planes(data: np.ndarray, dtype: str) -> np.ndarray:
    """Decode the output of `to_byte_planes` into an array of `dtype`."""
    return data.reshape(np.dtype(dtype).itemsize, -1).T.flatten().view(dtype)


def _byte_plane_view(values: np.ndarray) -> np.ndarray:
    """Return a view whose row `i` holds byte `i` of every value."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T
