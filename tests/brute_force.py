"""Python reference implementations of algorithms that cannot be expressed in SQL."""

from collections import defaultdict

import numpy as np


def solve_removal_effects(journeys: list[tuple[list[str], bool]]) -> dict[str, float]:
    """Compute removal effects by solving the Markov chain of (states, converted) journeys with and without each state."""
    states = sorted({state for journey, _ in journeys for state in journey})
    start = len(states)
    conversion = len(states) + 1
    dropoff = len(states) + 2
    counts = np.zeros((len(states) + 1, len(states) + 3))
    for journey, converted in journeys:
        path = [
            start,
            *map(states.index, journey),
            conversion if converted else dropoff,
        ]
        for src, dst in zip(path, path[1:]):
            counts[src, dst] += 1

    def compute_conversion_probability(removed_states: list[int]) -> float:
        transition_matrix = counts / counts.sum(axis=1, keepdims=True)
        transition_matrix[:, removed_states] = 0
        return np.linalg.solve(
            np.eye(conversion) - transition_matrix[:, :conversion],
            transition_matrix[:, conversion],
        )[start]

    return {
        state: 1
        - compute_conversion_probability([index]) / compute_conversion_probability([])
        for index, state in enumerate(states)
    }


def solve_pagerank(paths: list[list[str]]) -> dict[str, float]:
    """Compute exact PageRank over the transitions in `paths`, with a damping factor of 0.85."""
    node_index = {
        node: index
        for index, node in enumerate(sorted({node for path in paths for node in path}))
    }
    adjacency = np.zeros((len(node_index), len(node_index)))
    for path in paths:
        for src, dst in zip(path, path[1:]):
            adjacency[node_index[src], node_index[dst]] += src != dst
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * transition_matrix.T,
        np.full(len(node_index), 0.15 / len(node_index)),
    )
    return dict(zip(node_index, ranks))


def area_under_roc(scores: list[float], labels: list[bool]) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    values = np.array(scores, dtype=float)
    is_positive = np.array(labels)
    return float(
        (np.sign(values[is_positive][:, None] - values[~is_positive]).mean() + 1) / 2
    )


def group_by_key(pairs) -> dict:
    """Group (key, value) pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups
