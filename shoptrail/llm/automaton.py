"""A weighted automaton with failure arcs that exactly represents a backoff n-gram model (Allauzen et al., 2003)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from shoptrail.llm.batches import concat_ranges

ROOT_STATE = 0


def encode_arc_keys(source_states: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Pack each (state, label) pair into a single int64 key."""
    return source_states.astype(np.int64) << 32 | labels


@dataclass
class BackoffAutomaton:
    """An automaton whose states are n-gram histories and whose weights are log-probabilities.

    A state with no arc for the next label follows its failure arc to a shorter history. `ROOT_STATE`,
    the empty history, has an arc for every label. A state depends only on the last `memory` labels.
    """

    arc_key: np.ndarray
    arc_target: np.ndarray
    arc_weight: np.ndarray
    failure_target: np.ndarray
    failure_weight: np.ndarray
    start: int
    memory: int

    @cached_property
    def _arcs(self) -> pd.Index:
        return pd.Index(self.arc_key, copy=False)

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and transition weight for each (state, label) pair, including backoff weights."""
        arcs = self._arcs.get_indexer(encode_arc_keys(states, labels))
        targets = self.arc_target[arcs]
        weights = self.arc_weight[arcs]
        if len(missing := np.flatnonzero(arcs < 0)):
            targets[missing], lower_order_weights = self.step(
                self.failure_target[states[missing]], labels[missing]
            )
            weights[missing] = (
                self.failure_weight[states[missing]] + lower_order_weights
            )
        return targets, weights

    def score(
        self,
        labels: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        chunk_size: int = 256,
    ) -> np.ndarray:
        """Return each text's path weight from the `start` state. Text `i` has `lengths[i]` labels at `starts[i]`.

        Scoring is vectorized across texts, one label per step, with a state and running sum for each.
        Long texts are split into chunks so that they do not become stragglers. Each chunk warms up on the
        preceding `memory` labels without scoring them, which reproduces the previous chunk's final state.
        """
        num_chunks = -(-lengths // chunk_size)
        text_idx, offsets = (
            np.repeat(np.arange(len(starts)), num_chunks),
            concat_ranges(0, num_chunks) * chunk_size,
        )
        warmup = np.minimum(offsets, self.memory)
        steps = warmup + np.minimum(lengths[text_idx] - offsets, chunk_size)
        longest_first = np.argsort(-steps, kind="stable")
        text_idx, offsets, warmup, steps = (
            values[longest_first] for values in (text_idx, offsets, warmup, steps)
        )
        positions = starts[text_idx] + offsets - warmup
        states = np.where(offsets == warmup, self.start, ROOT_STATE)
        chunk_scores = np.zeros(len(text_idx))
        for step_idx, num_active in enumerate(
            np.searchsorted(-steps, -np.arange(steps.max(initial=0)))
        ):
            states, weights = self.step(
                states[:num_active], labels[positions[:num_active] + step_idx]
            )
            chunk_scores[:num_active] += np.where(
                step_idx < warmup[:num_active], 0, weights
            )
        return np.bincount(text_idx, chunk_scores, len(starts))
