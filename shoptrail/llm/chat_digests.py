"""Digests of formatted conversations, used to audit a training set against its source."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_SCHEMA = "conv_id LONG, n_turns LONG, turns_sha256 STRING, loss_chars LONG, loss_sha256 STRING, formatted_chars LONG"
_ARROW_SCHEMA = pa.schema(
    (name, pa.int64() if sql_type == "LONG" else pa.string())
    for name, sql_type in map(str.split, _SCHEMA.split(","))
)


def conversation_digests(decoded: DataFrame) -> DataFrame:
    """Aggregate the output of `decode_conversations` into counts and SHA-256 digests per conversation.

    `turns_sha256` hashes each turn's role and text as separate lines, and `loss_sha256` hashes the text
    selected by the loss mask. Single-part conversations are hashed before the shuffle. Longer ones are
    hashed incrementally in part order, so they never have to fit in memory.
    """
    parts = decoded.selectExpr(
        "*",
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS transcript",
    ).selectExpr(
        "conv_id",
        "part",
        "size(turns) AS n_turns",
        "length(loss_text) AS loss_chars",
        "length(formatted) AS formatted_chars",
        "parts = 1 AS digested",
        "IF(parts = 1, sha2(transcript, 256), transcript) AS turns_sha256",
        "IF(parts = 1, sha2(loss_text, 256), loss_text) AS loss_sha256",
    )
    return (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(_digest_batches, _SCHEMA)
    )


def _digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    conversations = (
        _digest_conversation(conv_parts)
        for _, conv_parts in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(conversations, 4096)):
        yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)


def _digest_conversation(parts: Iterable[dict]) -> dict:
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)
    digests = {"turns_sha256": hashlib.sha256(), "loss_sha256": hashlib.sha256()}
    for part in parts:
        if part["digested"]:
            return part
        for name in counts:
            counts[name] += part[name]
        for name, digest in digests.items():
            digest.update(part[name].encode())
    return {
        "conv_id": part["conv_id"],
        **counts,
        **{name: digest.hexdigest() for name, digest in digests.items()},
    }
