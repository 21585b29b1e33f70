import numpy as np
import pyarrow.parquet as pq
import pytest

from shoptrail.llm.nearest import nearest_neighbour_report, find_nearest_neighbours
from shoptrail.llm.projection_index import (
    Projection,
    ProjectionIndex,
    chi_square_quantile,
    unit_vectors,
)
from shoptrail.session import create_local_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, list(rows), "vec_id LONG, embedding ARRAY<DOUBLE>")
    )


def measure_recall(neighbours, vectors, query_ids):
    """Return recall@5 against an exact search. Also validate each score and the rank order."""
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = normalized @ normalized.T - 9 * np.eye(len(normalized))
    assert [row[:2] for row in sorted(neighbours)] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert sorted(neighbours) == sorted(
        neighbours, key=lambda row: (row[0], -row[3], row[2])
    )
    assert [row[3] for row in neighbours] == pytest.approx(
        [cosines[row[0], row[2]] for row in neighbours], abs=1e-14
    )
    return np.mean(
        [
            score >= np.sort(cosines[query_id])[-5] - 1e-14
            for query_id, _, _, score in neighbours
        ]
    )


@pytest.mark.parametrize("max_sample", [4096, 40])
def test_recall_across_shards_with_one_dense_cluster(spark, max_sample):
    vectors = np.random.default_rng(9).normal(size=(3000, 32))
    vectors[::3] = vectors[0] + 0.01 * vectors[::3]
    df = embeddings(spark, enumerate(vectors.tolist()))
    neighbours_df = find_nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), 5, shard_vectors=400, max_sample=max_sample
    )
    assert (
        measure_recall(collect_rows(neighbours_df), vectors, range(0, 3000, 20)) >= 0.95
    )


def test_recall_on_sample_embeddings(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        measure_recall(
            collect_rows(nearest_neighbour_report(spark, medium_dir)),
            vectors,
            range(0, len(table), 50),
        )
        >= 0.95
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, -np.inf],
    ]
    valid_vector_rows = [
        (10, [3e200, 4e200]),
        (11, [-1e-300]),
        (11, [-1e-300]),
        (12, [0.0, 2.0]),
        (None, [1.0, 1.0]),
    ]
    df = embeddings(spark, [*enumerate(invalid_vectors), *valid_vector_rows])
    expected = [
        (10, 1, 12, 0.8),
        (10, 2, 11, -0.6),
        (11, 1, 12, 0.0),
        (11, 2, 10, -0.6),
    ]
    assert_same_rows(find_nearest_neighbours(df, df.filter("vec_id < 12"), 5), expected)


def test_breaks_ties_by_smallest_id_among_duplicates(spark):
    df = embeddings(
        spark,
        [
            (vec_id, [0.3 * 2 ** (vec_id % 2), 0.7 * 2 ** (vec_id % 2)])
            for vec_id in range(500)
        ],
    )
    neighbours_df = find_nearest_neighbours(
        df, df.filter("vec_id IN (1, 400)"), 3
    ).drop("score")
    assert_same_rows(
        neighbours_df,
        [(1, 1, 0), (1, 2, 2), (1, 3, 3), (400, 1, 0), (400, 2, 1), (400, 3, 2)],
    )


def test_empty_table_returns_no_neighbours(spark):
    assert (
        collect_rows(
            find_nearest_neighbours(embeddings(spark, []), embeddings(spark, []), 5)
        )
        == []
    )


def test_chi_square_quantiles_match_reference_values():
    assert [
        chi_square_quantile(*args) for args in ((1, 0.95), (8, 0.99))
    ] == pytest.approx([3.841, 20.09], abs=2e-3)


def test_early_termination_skips_most_vectors_for_well_separated_clusters(monkeypatch):
    rng = np.random.default_rng(10)
    candidate_counts = []
    original_cosines = ProjectionIndex._cosines
    monkeypatch.setattr(
        ProjectionIndex,
        "_cosines",
        lambda *args: candidate_counts.append(len(args[-1])) or original_cosines(*args),
    )
    normalized = unit_vectors(
        rng.normal(size=(400, 64)).repeat(20, axis=0)
        + 0.1 * rng.normal(size=(8000, 64))
    )
    index = ProjectionIndex(np.arange(8000), normalized, Projection(64, 8, 0.98, 0))
    query_ids = np.arange(0, 8000, 80)
    result_query_ids, neighbour_ids, _ = index.search(
        query_ids, normalized[query_ids], np.full(100, -np.inf), 5
    )
    assert (result_query_ids // 20 == neighbour_ids // 20).all() and sum(
        candidate_counts
    ) < 0.1 * 100 * 8000
