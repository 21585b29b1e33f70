"""Counts and ratios that describe a whole text, for quality rules to set thresholds on."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.llm.batches import rebatch_by_text_size
from shoptrail.llm.words import CPU_CACHE_BATCH_BYTES, WORD_PATTERN, WordSequence, mix64

REPEAT_WINDOW = 8

# The characters that each of these counts is made of.
CHARACTER_COUNTS = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_sentence_marks": b".!?",
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *CHARACTER_COUNTS,
)

# Each ratio with its numerator and denominator.
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "sentence_marks_per_word": ("n_sentence_marks", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}


def text_counts(text: Column | str) -> Column:
    """A struct of the `COUNTS` of a text, all 0 for a null or empty one.

    `word_chars` counts the code points in words. Lines are split at line feeds and count only if they
    hold a word; `n_dup_lines` of them equal an earlier one. `n_repeat_words` lie in a window of
    `REPEAT_WINDOW` words that the text has more than once.
    """
    # Left deterministic, the function would be copied into every filter and column that uses a count.
    return F.arrow_udf(
        _compute_counts, ", ".join(f"{name} LONG" for name in COUNT_COLUMNS)
    ).asNondeterministic()(text)


def ratio_columns() -> dict[str, Column]:
    """The `RATIOS` of columns named as in `COUNTS`; 0 where the denominator is."""
    return {
        name: F.coalesce(F.try_divide(above, below), F.lit(0.0))
        for name, (above, below) in RATIOS.items()
    }


def find_repeated_windows(words: WordSequence, width: int) -> np.ndarray:
    """The first words of the windows that occur more than once in their own text."""
    firsts, hashes = words.windows(width)
    hashes ^= mix64(np.arange(len(words.counts)))[words.text_of[firsts]]
    ordered = np.sort(hashes)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    return firsts[np.asarray(pc.is_in(hashes, pa.array(repeated)))]


def _compute_counts(texts: pa.Array) -> pa.Array:
    batches = rebatch_by_text_size(
        [pa.record_batch({"text": texts})], CPU_CACHE_BATCH_BYTES
    )
    return (
        pa.concat_batches([_compute_batch_counts(batch["text"]) for batch in batches])
        .select(COUNT_COLUMNS)
        .to_struct_array()
    )


def _compute_batch_counts(texts: pa.Array) -> pa.RecordBatch:
    words = WordSequence(texts)
    word_bytes = np.bincount(
        words.text_of, words.stops - words.starts, len(texts)
    ).astype(np.int64)
    repeats = find_repeated_windows(words, REPEAT_WINDOW)
    counts = {
        "n_words": words.counts,
        "word_chars": word_bytes - words.count_bytes(words.data >> 6 == 0b10),
        "n_repeat_words": words.count_words(
            words.covered(repeats, repeats + REPEAT_WINDOW)
        ),
        **_line_counts(texts),
    }
    data = words.data.tobytes()
    for name, characters in CHARACTER_COUNTS.items():
        flags = data.translate(bytes(byte in characters for byte in range(256)))
        counts[name] = words.count_bytes(np.frombuffer(flags, bool))
    return pa.record_batch(counts)


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    split = pc.split_pattern(texts.fill_null(""), "\n")
    has_word = pc.match_substring_regex(split.flatten(), WORD_PATTERN)
    text = pc.list_parent_indices(split).filter(has_word).to_numpy()
    line = split.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    lines = np.bincount(text, minlength=len(texts))
    different = np.bincount(np.unique(text << 32 | line) >> 32, minlength=len(texts))
    return {"n_lines": lines, "n_dup_lines": lines - different}
