"""Approximate nearest neighbour search by cosine similarity, using a distributed kd-tree of projections.

The top levels of the tree are fitted on a bounded sample and partition the vectors into shards; each
shard builds the lower levels from its own vectors. A query searches its home shard first. A chi-square
test based on the neighbours found there determines which other shards it must probe.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.batches import lengths_to_offsets, concat_ranges, run_offsets
from shoptrail.llm.corpus import deduplicate_by_key, materialise_pass
from shoptrail.llm.projection_index import (
    KdTree,
    Projection,
    ProjectionIndex,
    unit_vectors,
)
from shoptrail.llm.words import mix64
from shoptrail.operators.ranking import top_per_group
from shoptrail.session import ship_library, create_local_df
from shoptrail.sources.tables import read_table

_QUERY_BATCH_SIZE = 1024
_SAMPLES_PER_CELL = 16
_ROUTED_SCHEMA = "shard LONG, vec_id LONG, embedding ARRAY<DOUBLE>, floor DOUBLE"


def nearest_neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), 5)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    dimensions: int = 8,
    confidence: float = 0.98,
    shard_vectors: int = 16_384,
    max_sample: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Return each query's `k` nearest `vectors`, excluding itself, as `query_id`, `rank`, `vec_id` and exact `score`.

    Both inputs need `vec_id` and `embedding`. Every vector is indexed; up to `max_sample` are used to
    fit the top of the tree. Each true neighbour is found with probability at least `confidence`, and
    all are found if there are at most `k` candidates. Ties go to the smaller id.

    Null vectors, zero vectors and vectors with null or non-finite values are excluded. Shorter vectors
    are zero-padded. Ids are handled by `deduplicate_by_key`, other columns are ignored, and empty
    input gives an empty result.
    """
    ship_library(vectors.sparkSession)
    # Among identical vectors, only the k + 1 smallest ids can ever be returned.
    candidates = materialise_pass(
        top_per_group(
            _filter_valid_embeddings(vectors), ["embedding"], ["vec_id"], k + 1
        ).drop("rank")
    )
    vectors = candidates.rows
    queries = materialise_pass(_filter_valid_embeddings(queries)).rows
    if vectors.isEmpty() or queries.isEmpty():
        return create_local_df(
            vectors.sparkSession,
            [],
            "query_id LONG, rank INT, vec_id LONG, score DOUBLE",
        )
    input_dim = vectors.union(queries).agg(F.max(F.size("embedding"))).first()[0]
    plan = _plan_shards(
        vectors,
        Projection(input_dim, dimensions, confidence, seed),
        shard_vectors,
        max_sample,
    )
    routed_vectors = _route_to_shards(
        vectors.withColumn("floor", F.lit(None)), plan, to_home=True
    )

    def search(routed_queries: DataFrame) -> DataFrame:
        combined = (
            routed_vectors.union(routed_queries)
            .repartition("shard")
            .sortWithinPartitions("shard", "floor", "vec_id")
        )
        return combined.mapInArrow(
            partial(_search_shards, plan.projection, k),
            "query_id LONG, vec_id LONG, score DOUBLE",
        )

    home_results = materialise_pass(
        search(
            _route_to_shards(
                queries.withColumn("floor", F.lit(-np.inf)), plan, to_home=True
            )
        )
    ).rows
    min_scores = home_results.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    other_results = search(
        _route_to_shards(
            queries.join(min_scores, "vec_id", "left").fillna(-np.inf, "floor"),
            plan,
            to_home=False,
        )
    )
    top_k = top_per_group(
        home_results.union(other_results), ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _ShardPlan:
    """Maps the leaf cells of `tree` to shards. `parts` is the shard count per cell, chosen to limit shard size."""

    projection: Projection
    tree: KdTree
    parts: np.ndarray

    def home(self, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
        cells = self.tree.locate(points)
        return (
            lengths_to_offsets(self.parts)[cells]
            + (mix64(ids) >> 1).astype(np.int64) % self.parts[cells]
        )

    def in_reach(
        self, points: np.ndarray, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        row, cell = np.nonzero(
            self.tree.box_distances(points)
            <= self.projection.reach(min_scores)[:, None]
        )
        return np.repeat(row, self.parts[cell]), concat_ranges(
            lengths_to_offsets(self.parts)[cell], self.parts[cell]
        )


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    df = deduplicate_by_key(
        df.select(F.col("vec_id").cast("long"), "embedding"), "vec_id", "embedding"
    )
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < np.inf)
    )
    return df.filter(is_finite & F.exists("embedding", lambda value: value != 0))


def _plan_shards(
    vectors: DataFrame, projection: Projection, shard_vectors: int, max_sample: int
) -> _ShardPlan:
    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "point": list(projection(_units(batch, projection))),
                }
            )

    points = vectors.mapInArrow(project, "vec_id LONG, point ARRAY<DOUBLE>")
    sample = np.stack(
        points.orderBy(F.xxhash64("vec_id"))
        .limit(max_sample)
        .toArrow()["point"]
        .to_numpy()
    )
    # Target a cell size slightly below the shard size, so sampling noise rarely splits a cell across shards.
    tree = KdTree(
        sample,
        max(0.75 * shard_vectors * len(sample) / vectors.count(), _SAMPLES_PER_CELL),
    )
    initial_plan = _ShardPlan(projection, tree, np.ones(len(tree.lows), np.int64))
    cell_sizes = (
        _route_to_shards(
            vectors.withColumn("floor", F.lit(None)), initial_plan, to_home=True
        )
        .groupBy("shard")
        .count()
    )
    shards_per_cell = initial_plan.parts.copy()
    for cell, size in cell_sizes.collect():
        shards_per_cell[cell] = -(-size // shard_vectors)
    return replace(initial_plan, parts=shards_per_cell)


def _route_to_shards(df: DataFrame, plan: _ShardPlan, to_home: bool) -> DataFrame:
    """Route each row to its home shard if `to_home`, otherwise to all other shards within the radius set by `floor`."""
    chunk_size = (
        _QUERY_BATCH_SIZE
        if to_home
        else max(16 * _QUERY_BATCH_SIZE // int(plan.parts.sum()), 1)
    )

    def assign_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            points = plan.projection(_units(chunk, plan.projection))
            home_shards = plan.home(chunk["vec_id"].to_numpy(), points)
            if to_home:
                yield chunk.add_column(0, "shard", pa.array(home_shards))
            else:
                row, shard = plan.in_reach(points, chunk["floor"].to_numpy())
                yield chunk.take(row).add_column(0, "shard", pa.array(shard)).filter(
                    shard != home_shards[row]
                )

    typed_df = df.select(
        "vec_id",
        F.col("embedding").cast("array<double>"),
        F.col("floor").cast("double"),
    )
    return typed_df.mapInArrow(assign_shards, _ROUTED_SCHEMA)


def _units(batch: pa.RecordBatch, projection: Projection) -> np.ndarray:
    vectors = np.zeros((len(batch), projection.width))
    has_value = (
        np.arange(projection.width)
        < batch["embedding"].value_lengths().to_numpy()[:, None]
    )
    vectors[has_value] = batch["embedding"].flatten().to_numpy()
    return unit_vectors(vectors)


def _search_shards(
    projection: Projection, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index each shard's vectors, then stream its queries against the index. Vectors (null `floor`) must come first."""
    indexed_shard, index = None, None
    for (shard, is_query), runs in groupby(_runs(batches), itemgetter(0)):
        if not is_query:
            vectors = pa.concat_batches([batch for _, batch in runs])
            indexed_shard = shard
            index = ProjectionIndex(
                vectors["vec_id"].to_numpy(), _units(vectors, projection), projection
            )
        elif shard == indexed_shard:
            for _, batch in runs:
                results = index.search(
                    batch["vec_id"].to_numpy(),
                    _units(batch, projection),
                    batch["floor"].to_numpy(),
                    k,
                )
                yield pa.record_batch(list(results), ["query_id", "vec_id", "score"])


def _runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    for batch in batches:
        keys = 2 * batch["shard"].to_numpy() + np.asarray(batch["floor"].is_valid())
        offsets = run_offsets(keys)
        for run_start, run_stop in zip(offsets, offsets[1:]):
            for start in range(run_start, run_stop, _QUERY_BATCH_SIZE):
                yield divmod(int(keys[start]), 2), batch.slice(
                    start, min(_QUERY_BATCH_SIZE, run_stop - start)
                )
