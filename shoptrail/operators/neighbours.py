"""Approximate nearest neighbour search by cosine similarity, using bounded blocks and a measured recall target."""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.ranking import with_running_totals, top_per_group
from shoptrail.session import MaterializedFrame, materialize, materialized, ship_library

_SIGNATURE_BITS = 48
_ORDERINGS_PER_PASS = 8
_SIMILARITY_DECIMALS = 6


def find_nearest_neighbours(
    vectors: DataFrame,
    limit: int,
    target_recall: float = 0.98,
    num_probes: int = 512,
    block_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return the `limit` nearest neighbours (`rank`, `neighbour`, `similarity`) of each `item` with a non-zero `vector`.

    Items are sorted by random-hyperplane LSH signature (Charikar, 2002), which places similar items close
    together, and each block of `block_size` rows is searched exactly with one matrix multiplication.
    Blocks are assigned by row position, so duplicate vectors do not cause skew.

    The number of candidates is not capped. The exact neighbours of `num_probes` sampled items are computed
    in one scan, then the search repeats with new hyperplanes until recall on them reaches `target_recall`.
    """
    ship_library(vectors.sparkSession)
    nonzero_vectors = materialize(
        vectors.select("item", "vector").where("exists(vector, value -> value != 0)")
    )
    thresholds = materialize(
        _compute_exact_thresholds(
            nonzero_vectors,
            nonzero_vectors.orderBy(F.xxhash64(F.lit(seed), "item")).limit(num_probes),
            limit,
        )
    )
    expected_count = thresholds.agg(F.sum("neighbours")).first()[0] or 0
    top_k = None
    search_df = nonzero_vectors.withColumn("floor", F.lit(-2.0))
    for iteration in count():
        with materialized(
            _with_signatures(search_df, (seed, iteration))
        ) as hashed_vectors:
            candidates = _build_search_blocks(hashed_vectors, limit, block_size)
            if top_k is None:
                top_k = MaterializedFrame(_select_top_neighbours(candidates, limit))
            else:
                top_k = top_k.followed_by(
                    _select_top_neighbours(
                        candidates.unionByName(top_k.rows.drop("rank")), limit
                    )
                )
        if (
            top_k.rows.join(thresholds, "item")
            .where(f"similarity >= bar - 1.5e-{_SIMILARITY_DECIMALS}")
            .count()
            >= target_recall * expected_count
        ):
            return top_k.rows.select("item", "rank", "neighbour", "similarity")
        lower_bounds = top_k.rows.where(F.col("rank") == limit).selectExpr(
            "item", "similarity AS floor"
        )
        search_df = nonzero_vectors.join(lower_bounds, "item", "left").fillna(
            {"floor": -2.0}
        )


def _compute_exact_thresholds(
    vectors: DataFrame, probes: DataFrame, limit: int
) -> DataFrame:
    """Return each probe's number of exact nearest neighbours (`neighbours`) and their minimum similarity (`bar`)."""
    query_pdf = probes.toArrow().to_pandas().assign(floor=-2.0)

    def search_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_find_nearest_in_block(query_pdf, batch, limit) for batch in batches)

    exact_neighbours = _select_top_neighbours(
        vectors.mapInPandas(search_batches, _build_neighbour_schema(vectors)), limit
    )
    return exact_neighbours.groupBy("item").agg(
        F.expr("count(*) AS neighbours"), F.expr("min(similarity) AS bar")
    )


def _with_signatures(vectors: DataFrame, seed: tuple[int, int]) -> DataFrame:
    @F.pandas_udf("array<long>")
    def compute_signatures(batch: pd.Series) -> pd.Series:
        matrix = np.stack(batch)
        hyperplanes = np.random.default_rng(seed).normal(
            size=(matrix.shape[1], _ORDERINGS_PER_PASS * _SIGNATURE_BITS)
        )
        sign_bits = (matrix @ hyperplanes > 0).reshape(
            len(matrix), _ORDERINGS_PER_PASS, _SIGNATURE_BITS
        )
        return pd.Series(list(sign_bits @ (1 << np.arange(_SIGNATURE_BITS))))

    return vectors.withColumn("signatures", compute_signatures("vector"))


def _build_search_blocks(
    hashed_vectors: DataFrame, limit: int, block_size: int
) -> DataFrame:
    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("item")
        return _find_nearest_in_block(block, block, limit)

    exploded = hashed_vectors.selectExpr(
        "*", "1 AS items", "posexplode(signatures) AS (ordering, signature)"
    ).drop("signatures")
    return (
        with_running_totals(exploded, ["ordering"], ["signature", "item"], ["items"])
        .selectExpr(
            "item",
            "vector",
            "floor",
            "ordering",
            f"items_before DIV {block_size:d} AS block",
        )
        .groupBy("ordering", "block")
        .applyInPandas(search_block, _build_neighbour_schema(hashed_vectors))
    )


def _find_nearest_in_block(
    query_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame, limit: int
) -> pd.DataFrame:
    """Return each query's `limit` nearest candidates with similarity above its `floor`, excluding self-matches."""
    query_ids = query_pdf["item"].to_numpy()
    candidate_ids = candidate_pdf["item"].to_numpy()
    cosines = _units(query_pdf) @ _units(candidate_pdf).T
    self_idx = pd.Index(candidate_ids).get_indexer(query_ids)
    cosines[self_idx >= 0, self_idx[self_idx >= 0]] = -np.inf
    k = min(limit, len(candidate_ids))
    query_idx = np.repeat(np.arange(len(query_ids)), k)
    neighbour_idx = np.argpartition(cosines, -k)[:, -k:].ravel()
    similarity = cosines[query_idx, neighbour_idx].round(_SIMILARITY_DECIMALS)
    pairs = pd.DataFrame(
        {
            "item": query_ids[query_idx],
            "neighbour": candidate_ids[neighbour_idx],
            "similarity": similarity,
        }
    )
    return pairs[similarity > query_pdf["floor"].to_numpy()[query_idx]]


def _units(pdf: pd.DataFrame) -> np.ndarray:
    matrix = np.stack(pdf["vector"]).astype(float)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _select_top_neighbours(candidates: DataFrame, limit: int) -> DataFrame:
    pairs = candidates.groupBy("item", "neighbour").agg(
        F.expr("max(similarity) AS similarity")
    )
    return top_per_group(pairs, ["item"], [F.desc("similarity"), "neighbour"], limit)


def _build_neighbour_schema(vectors: DataFrame) -> str:
    item_type = dict(vectors.dtypes)["item"]
    return f"item {item_type}, neighbour {item_type}, similarity double"
