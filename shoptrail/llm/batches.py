"""Helpers for the Arrow batches and flat arrays that a task works on."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The rows in order, cut into batches of about `max_bytes` of `text` at most. No text is cut."""
    for batch in batches:
        for start, stop in split_by_cost(byte_lengths(batch["text"]) + 64, max_bytes):
            yield batch.slice(start, stop - start)


def byte_lengths(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The bytes of each text or binary value; 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the values end to end, null as empty, and the bounds of each value in them."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of `data` between consecutive `bounds` as binary values, without a copy."""
    offsets = pa.array(bounds * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def split_by_cost(costs: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Ranges of consecutive items of about equal cost, each under `limit` but for its last item."""
    total = int(costs.sum())
    share = total // (total // limit + 1) + 1
    bounds = run_offsets(lengths_to_offsets(costs)[:-1] // share).tolist()
    return list(zip(bounds, bounds[1:]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where stretches of these lengths start when laid end to end, and where the last one stops."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and where the last one stops."""
    edges = np.ones(len(keys) + 1, bool)
    edges[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(edges)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """`range(start, start + length)` for every pair, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rows sorted by `key`, batched so that no group is split. Many small groups share one call this way."""
    waiting = []
    for batch in filter(len, batches):
        last_group = int(run_offsets(batch[key].to_numpy())[-2])
        if last_group or (waiting and waiting[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*waiting, batch.slice(0, last_group)])
            waiting = []
        waiting.append(batch.slice(last_group))
    if waiting:
        yield pa.concat_batches(waiting)
