"""The words of a batch of texts, and 64-bit hashes of words and of word windows.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. Those are single bytes in UTF-8, so texts are split without being decoded.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.llm.batches import lengths_to_offsets, flatten_bytes, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# So much text, and the arrays made from it, stay in a processor's cache.
CPU_CACHE_BATCH_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MULTIPLIER, _SECOND_MULTIPLIER = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def word_count(text: Column | str) -> Column:
    """The number of words as a native expression; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit integers under which every bit depends on every other."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of two hashes in this order."""
    return mix64(first * _GOLDEN + second)


def hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """A bucket for each hash, rising with the hash."""
    return ((hashes >> 32) * np.uint64(buckets) >> 32).astype(np.int64)


class WordSequence:
    """The words of all `texts` in one sequence. Text `i` has those from `bounds[i]` to `bounds[i + 1]`."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.text_bounds = flatten_bytes(texts)
        self.in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        joined = np.zeros(len(self.data) + 1, bool)
        joined[1:-1] = self.in_word[1:] & self.in_word[:-1]
        joined[self.text_bounds] = False
        self.starts = np.flatnonzero(self.in_word & ~joined[:-1])
        self.stops = np.flatnonzero(self.in_word & ~joined[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A hash of each word."""
        return self.hashes_in(self.data)

    def hashes_in(self, spelling: np.ndarray) -> np.ndarray:
        """A hash of each word in `spelling`, which has one byte for each byte of the texts.

        All but the rare long words are hashed together, eight bytes at a time.
        """
        padded = np.concatenate([spelling, np.zeros(8, np.uint8)])
        eight_from = np.ndarray(len(spelling) + 1, "<u8", padded, strides=1)
        lengths = self.stops - self.starts
        hashes = pair_hash(
            lengths.astype(np.uint64),
            eight_from[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
        )
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, _LONG_WORD_BYTES, 8):
            left = lengths[longer] - done
            following = (
                eight_from[self.starts[longer] + done]
                & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
            hashes[longer] = pair_hash(hashes[longer], following)
            longer = longer[left > 8]
        for word in longer:
            hashes[word] = xxhash.xxh3_64_intdigest(
                padded[self.starts[word] : self.stops[word]]
            )
        return hashes

    def strings(self) -> pa.Array:
        """The words themselves."""
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.stops - self.starts)),
            pa.py_buffer(self.data[self.in_word]),
        ]
        return pa.Array.from_buffers(pa.large_string(), len(self.starts), buffers)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the hash of every run of `width` words that lies within one text."""
        firsts = concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))
        hashes, covered = self.hashes, 1
        while covered < width:
            step = min(covered, width - covered)
            hashes = pair_hash(hashes[:-step], hashes[step:])
            covered = covered + step
        return firsts, hashes[firsts]

    def covered(self, firsts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """For each word, whether it lies in one of these ranges of words, which may overlap."""
        size = len(self.starts) + 1
        return (
            np.cumsum(
                np.bincount(firsts, minlength=size) - np.bincount(stops, minlength=size)
            )[:-1]
            > 0
        )

    def count_words(self, chosen: np.ndarray) -> np.ndarray:
        """Per text, how many of its words are `chosen`."""
        return np.diff(np.searchsorted(np.flatnonzero(chosen), self.bounds))

    def count_bytes(self, chosen: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are `chosen`."""
        return np.diff(np.searchsorted(np.flatnonzero(chosen), self.text_bounds))
