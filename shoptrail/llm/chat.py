"""Format conversations for training by concatenating token ids instead of tokenizing one rendered string.

Each text is tokenized separately and the template's special tokens are inserted as reserved ids. As a
result, no token crosses a delimiter, the loss mask is exact, and input text cannot produce a special
token id. Special tokens that appear in a text are also escaped, so the decoded string is unambiguous too.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import lengths_to_offsets, run_offsets
from shoptrail.llm.tokens import byte_level_encoding
from shoptrail.operators.joins import skew_safe_join
from shoptrail.operators.ranking import with_running_totals
from shoptrail.session import materialize, ship_library

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

_BATCH_ROWS = 256
_PART_COLUMNS = ["conv_id", "part", "parts"]
_PART_SCHEMA = "conv_id LONG, part LONG, parts LONG"

# Encoding time is quadratic in the length of a word or whitespace run, so very long ones are encoded in chunks.
_LONG_RUN_PATTERN = re.compile(r"(\S{1024}|\s{1024})")


def _default_role_delimiters() -> dict[str, tuple[str, str]]:
    return {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format: the `begin` token, then each turn wrapped in its role's delimiters from `marks`.

    Other roles are written as text, with the three `other` tokens before the role, between the role and
    the text, and after the text. The loss mask includes the text of `trained_roles` and, if `train_on_end`
    is set, their closing delimiters, which teach the model to stop. Special token ids start after the
    vocabulary in `ranks_file`.
    """

    ranks_file: str
    begin: str = "<s>"
    marks: Mapping[str, tuple[str, str]] = field(
        default_factory=_default_role_delimiters
    )
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = True

    def __post_init__(self):
        if len(set(self.controls)) < len(self.controls) or any(
            len(tok) < 2 or "\\" in tok for tok in self.controls
        ):
            raise ValueError(
                "Marks must differ, have two characters or more, and hold no backslash"
            )

    @cached_property
    def controls(self) -> tuple[str, ...]:
        return self.begin, *chain(*self.marks.values()), *self.other

    @cached_property
    def _needs_escape(self) -> re.Pattern:
        return re.compile(
            "|".join(
                [
                    r"\\",
                    *(
                        f"{re.escape(tok[0])}(?={re.escape(tok[1:])})"
                        for tok in self.controls
                    ),
                ]
            )
        )

    @cached_property
    def first_reserved_id(self) -> int:
        return byte_level_encoding(self.ranks_file).n_vocab

    def escape(self, text: str) -> str:
        """Insert a backslash after each backslash and after the first character of each special token."""
        return self._needs_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def mark_ids(self, special_token: str) -> list[int]:
        return [self.first_reserved_id + self.controls.index(special_token)]

    def text_ids(self, text: str) -> list[int]:
        encode = byte_level_encoding(self.ranks_file).encode_ordinary
        return list(
            chain.from_iterable(map(encode, _LONG_RUN_PATTERN.split(self.escape(text))))
        )

    def segments(self, role: str, text: str) -> list[tuple[list[int], bool]]:
        """Encode one turn as a list of (token ids, included in loss) segments."""
        if role in self.marks:
            opening_ids, closing_ids = map(self.mark_ids, self.marks[role])
        else:
            prefix_ids, separator_ids, closing_ids = map(self.mark_ids, self.other)
            opening_ids = prefix_ids + self.text_ids(role) + separator_ids
        in_loss = role in self.trained_roles
        return [
            (opening_ids, False),
            (self.text_ids(text), in_loss),
            (closing_ids, in_loss and self.train_on_end),
        ]


def format_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int = 256
) -> DataFrame:
    """Tokenize (`conv_id`, `turn`, `role`, `text`) rows into (`conv_id`, `part`, `parts`, `input_ids`, `loss_mask`).

    Each conversation produces one row, or several consecutive parts if it exceeds `turns_per_part` turns.
    This spreads sorting and encoding across tasks even when one conversation dominates the table.

    Turns are sorted by `turn` (nulls last), then by role and text; duplicate rows are kept. A null role or
    text is treated as empty, and rows with a null id form a single conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    ship_library(turns.sparkSession)
    sort_cols = ["unnumbered", "turn", "role", "text"]
    turns = turns.selectExpr(
        "CAST(conv_id AS LONG)",
        "turn IS NULL AS unnumbered",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    long_ids = materialize(
        turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > turns_per_part)
        .select("conv_id")
    )
    short, long = (
        skew_safe_join(turns, long_ids, ["conv_id"], how, nulls_match=True)
        for how in ("anti", "semi")
    )
    with_parts = short.selectExpr("conv_id", *sort_cols, "0L AS part", "1L AS parts")
    if not long_ids.isEmpty():
        with_counts = with_running_totals(
            long.withColumn("turns", F.lit(1)), ["conv_id"], sort_cols, ["turns"]
        )
        part_exprs = (
            f"turns_before DIV {turns_per_part:d}",
            f"ceil(turns_total / {turns_per_part:d})",
        )
        with_parts = with_parts.union(
            with_counts.selectExpr("conv_id", *sort_cols, *part_exprs)
        )
    grouped = with_parts.repartition(*_PART_COLUMNS).groupBy(*_PART_COLUMNS)
    return grouped.agg(
        F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("turns")
    ).mapInArrow(
        partial(_encode_batches, template),
        f"{_PART_SCHEMA}, input_ids ARRAY<INT>, loss_mask ARRAY<BOOLEAN>",
    )


def decode_conversations(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode each part into `turns` (role and text), the `loss_text` its mask selects and the `formatted` string.

    `turns` and `loss_text` are unescaped and exclude the template's special tokens.
    """
    ship_library(formatted.sparkSession)
    decoded_schema = "turns ARRAY<STRUCT<role: STRING, text: STRING>>, loss_text STRING, formatted STRING"
    return formatted.mapInArrow(
        partial(_decode_batches, template), f"{_PART_SCHEMA}, {decoded_schema}"
    )


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, _BATCH_ROWS)
        for batch in batches
        for offset in range(0, len(batch), _BATCH_ROWS)
    )


def _encode_batches(
    template: ChatTemplate, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        segments, segment_offsets = [], [0]
        for part, turns in zip(batch["part"].to_pylist(), batch["turns"].to_pylist()):
            segments += [] if part else [(template.mark_ids(template.begin), False)]
            segments += chain.from_iterable(
                template.segments(turn["role"], turn["text"]) for turn in turns
            )
            segment_offsets.append(len(segments))
        segment_tokens, in_loss = zip(*segments)
        token_offsets = lengths_to_offsets(list(map(len, segment_tokens)))
        ids = np.fromiter(
            chain.from_iterable(segment_tokens), np.int32, token_offsets[-1]
        )
        mask_deltas = np.bincount(
            token_offsets[:-1], np.diff(np.array(in_loss, int), prepend=0), len(ids)
        )
        row_offsets = pa.array(token_offsets[segment_offsets], pa.int32())
        yield (
            batch.select(_PART_COLUMNS)
            .append_column("input_ids", pa.ListArray.from_arrays(row_offsets, ids))
            .append_column(
                "loss_mask",
                pa.ListArray.from_arrays(row_offsets, np.cumsum(mask_deltas) > 0),
            )
        )


def _decode_batches(
    template: ChatTemplate, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        rows = zip(batch["input_ids"], batch["loss_mask"])
        decoded = [
            _decode_part(template, np.asarray(ids.values), np.asarray(mask.values))
            for ids, mask in rows
        ]
        yield pa.RecordBatch.from_pylist(
            [a | b for a, b in zip(batch.select(_PART_COLUMNS).to_pylist(), decoded)]
        )


def _decode_part(template: ChatTemplate, ids: np.ndarray, mask: np.ndarray) -> dict:
    decode = byte_level_encoding(template.ranks_file).decode
    is_special = ids >= template.first_reserved_id
    positions = np.flatnonzero(is_special).tolist()
    special_tokens = [
        template.controls[idx] for idx in ids[positions] - template.first_reserved_id
    ]
    texts = [
        decode(ids[start + 1 : stop].tolist())
        for start, stop in zip(positions, [*positions[1:], len(ids)])
    ]
    role_by_token = {opening: role for role, (opening, _) in template.marks.items()}
    turns = []
    for tok, text in zip(special_tokens, texts):
        if tok == template.other[0]:
            role_by_token[template.other[1]] = template.unescape(text)
        elif tok in role_by_token:
            turns.append({"role": role_by_token[tok], "text": template.unescape(text)})
    is_loss_text = mask & ~is_special
    offsets = run_offsets(is_loss_text)
    loss_texts = [
        decode(ids[start:stop].tolist())
        for start, stop in zip(offsets, offsets[1:])
        if is_loss_text[start]
    ]
    formatted = "".join(chain.from_iterable(zip(special_tokens, texts)))
    return {
        "turns": turns,
        "loss_text": "".join(map(template.unescape, loss_texts)),
        "formatted": formatted,
    }
