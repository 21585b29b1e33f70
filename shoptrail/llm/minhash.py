"""Word shingling, MinHash signatures, Bayesian candidate pruning and exact Jaccard similarity."""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa

from shoptrail.llm.batches import lengths_to_offsets, run_offsets
from shoptrail.llm.words import WordSequence, pair_hash, mix64

SIGNATURE_DTYPE = np.dtype("<u2")

# Number of shingle columns of a tile's incidence matrix to multiply at a time.
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class JaccardSettings:
    """The similarity threshold and the LSH and pruning parameters that control recall.

    Texts are linked if the Jaccard similarity of their sets of `shingle_words`-word shingles is at least
    `threshold`. A pair becomes a candidate by matching on all `band_values` values in one of `bands` bands.
    Signatures are then compared `step` values at a time, and the pair is pruned if its probability of being
    linked drops below `tolerance`. The defaults miss fewer than 1 in 100,000 pairs exactly at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    step: int = 32
    tolerance: float = 1e-6

    @property
    def values(self) -> int:
        return self.bands * self.band_values

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Minimum matches a pair needs to remain a candidate, keyed by the number of values compared."""
        stops = [*range(self.step, self.values, self.step), self.values]
        return {
            stop: int(np.searchsorted(posteriors(stop, self.threshold), self.tolerance))
            for stop in stops
        }


def posteriors(n_compared: int, threshold: float) -> list[float]:
    """Return P(similarity >= `threshold`) for each number of matching values from 0 to `n_compared`.

    Under a uniform prior the posterior is a beta distribution, whose upper tail is this binomial sum.
    """
    trials = n_compared + 1
    return list(
        accumulate(
            comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
            for k in range(trials)
        )
    )


def hash_shingles(words: WordSequence, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order and their count per text. A text shorter than `width` is one shingle."""
    hashes = words.windows(width)[1]
    counts = np.maximum(words.counts - width + 1, 0)
    short_rows = np.flatnonzero(counts == 0)
    short_hashes = np.zeros(len(short_rows), np.uint64)
    for i in range(width - 1):
        has_word = words.counts[short_rows] > i
        short_hashes[has_word] = pair_hash(
            short_hashes[has_word], words.hashes[words.bounds[short_rows[has_word]] + i]
        )
    return np.insert(
        hashes, lengths_to_offsets(counts)[short_rows], short_hashes
    ), np.maximum(counts, 1)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text."""
    hashes, counts = hash_shingles(WordSequence(texts), width)
    return [
        np.unique(text_hashes)
        for text_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1])
    ]


def signatures(words: WordSequence, settings: JaccardSettings) -> np.ndarray:
    """Return one MinHash signature per text: the low 16 bits of its minimum shingle hash under each permutation."""
    hashes, counts = hash_shingles(words, settings.shingle_words)
    hashes, starts = hashes.astype(np.uint32), lengths_to_offsets(counts)[:-1]
    multipliers = mix64(np.arange(1, settings.values + 1)).astype(np.uint32) | 1
    return np.stack(
        [np.minimum.reduceat(hashes * factor, starts) for factor in multipliers], 1
    ).astype(SIGNATURE_DTYPE)


def prune_candidate_pairs(
    signature_matrix: np.ndarray, pairs: np.ndarray, settings: JaccardSettings
) -> np.ndarray:
    """Keep the `pairs` of signature rows that may still meet the threshold (Satuluri and Parthasarathy, 2012)."""
    matches = np.zeros(pairs.shape[1], np.int64)
    n_compared = 0
    for stop, min_matches in settings.least_matches.items():
        values = signature_matrix[:, n_compared:stop]
        matches += np.count_nonzero(values[pairs[0]] == values[pairs[1]], axis=1)
        pairs = pairs[:, matches >= min_matches]
        matches = matches[matches >= min_matches]
        n_compared = stop
    return pairs


def exact_jaccard(words: WordSequence, pairs: np.ndarray, width: int) -> np.ndarray:
    """Compute the exact Jaccard similarity of text `pairs` by multiplying incidence matrices of shared shingles."""
    hashes, counts = hash_shingles(words, width)
    entries = np.sort(
        np.unique(hashes, return_inverse=True)[1] << 32
        | np.repeat(np.arange(len(counts)), counts)
    )
    shingle_idx, text_idx = np.divmod(entries[run_offsets(entries)[:-1]], 1 << 32)
    set_sizes = np.bincount(text_idx)
    is_shared = np.bincount(shingle_idx) > 1
    column = (np.cumsum(is_shared) - 1)[shingle_idx[is_shared[shingle_idx]]]
    text_idx = text_idx[is_shared[shingle_idx]]
    (left_texts, left_idx), (right_texts, right_idx) = (
        np.unique(side, return_inverse=True) for side in pairs
    )
    overlaps = np.zeros((len(left_texts), len(right_texts)))
    batch_offsets = run_offsets(column // _SHINGLE_BATCH_SIZE)
    for start, stop in zip(batch_offsets, batch_offsets[1:]):
        incidence = np.zeros(
            (len(counts), column[stop - 1] - column[start] + 1), np.float32
        )
        incidence[text_idx[start:stop], column[start:stop] - column[start]] = 1
        overlaps += incidence[left_texts] @ incidence[right_texts].T
    intersection_sizes = overlaps[left_idx, right_idx]
    return intersection_sizes / (
        set_sizes[pairs[0]] + set_sizes[pairs[1]] - intersection_sizes
    )
