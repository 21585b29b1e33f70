"""Jaccard similarity self-join over word shingles, using MinHash LSH and Bayesian candidate pruning.

1. Deduplicate documents with the same words into one text, identified by their smallest id.
2. Bucket texts by each band of their MinHash signatures. Large buckets are split into blocks, and
   each pair of blocks forms a tile small enough for one task.
3. Within each tile, compare signatures incrementally and prune unlikely pairs.
4. Fetch only the texts that still have a candidate pair, and verify those pairs exactly.

A pair is assigned to its first matching band, so exactly one tile evaluates it. Candidate pairs
exist only inside tasks: the shuffle carries one row per text and tile. Links within a clique found
by `proven_cliques` are counted directly and need no tiles. Deduplication does not need link counts,
so it uses the larger groups from `proven_stars` instead of cliques.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.batches import (
    to_binary_array,
    rebatch_by_text_size,
    split_by_cost,
    flatten_bytes,
    concat_ranges,
    run_offsets,
    rebatch_by_group,
)
from shoptrail.llm.cliques import proven_cliques, proven_stars
from shoptrail.llm.corpus import (
    select_id_and_text,
    join_decisions,
    deduplicate_by_key,
    materialise_pass,
)
from shoptrail.llm.minhash import (
    SIGNATURE_DTYPE,
    JaccardSettings,
    exact_jaccard,
    prune_candidate_pairs,
    signatures,
)
from shoptrail.llm.words import CPU_CACHE_BATCH_BYTES, WordSequence, pair_hash
from shoptrail.operators.components import find_connected_components
from shoptrail.operators.joins import skew_safe_join
from shoptrail.session import materialized, ship_library, create_local_df
from shoptrail.sources.tables import read_table

# Target number of texts per block. Blocks hold fewer when texts are longer than `_TYPICAL_WORD_COUNT`.
BLOCK_TEXTS = 1024
_TYPICAL_WORD_COUNT = 400

_PAIR_BATCH_SIZE = 1 << 17

# A tile compares a left block with a right block, or a single block with itself.
_LEFT, _SINGLE, _RIGHT = -1, 0, 1

# Finds groups of texts in hot buckets that can skip pairwise comparison within the group.
_GroupFinder = Callable[[DataFrame, DataFrame, JaccardSettings], DataFrame]


class _Candidates(NamedTuple):
    """The document-to-text mapping, clique members with their copy counts, and pruned tiles with their texts."""

    members: DataFrame
    cliqued: DataFrame
    tiles: DataFrame


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def cluster_near_duplicates(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return `class_id` (smallest id in the connected component) and `n_links` (degree) for each `doc_id`.

    Exact duplicates are linked to each other and share all their links. Words are not normalised,
    and a text shorter than one shingle is linked only to its exact duplicates. Null and empty texts
    have no links. Ids are handled by `deduplicate_by_key`, other columns are ignored, and empty
    input gives an empty result.
    """
    return _compute_clusters(docs, settings, block_texts, proven_cliques)


def find_similar_pairs(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    block_texts: int = BLOCK_TEXTS,
) -> tuple[DataFrame, DataFrame]:
    """Return similar text pairs (`text_id` < `other_id`, `jaccard`) and the `doc_id` to `text_id` mapping.

    Every pair in a near-duplicate group produces a row; `cluster_near_duplicates` only counts them.
    """
    with _generate_candidates(docs, settings, block_texts, settle=None) as (
        members,
        _,
        tiles,
    ):
        pairs = tiles.mapInArrow(
            partial(_list_links, settings),
            "text_id LONG, other_id LONG, jaccard DOUBLE",
        )
        return materialise_pass(pairs).rows, members.select("doc_id", "text_id")


def drop_near_duplicates(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with its columns unchanged."""
    keep_ids = (
        _compute_clusters(docs, settings, block_texts, proven_stars)
        .filter("doc_id = class_id")
        .select("doc_id")
    )
    return join_decisions(deduplicate_by_key(docs), keep_ids, "semi").select(
        "document.*"
    )


def _compute_clusters(
    docs: DataFrame, settings: JaccardSettings, block_texts: int, settle: _GroupFinder
) -> DataFrame:
    """Compute `class_id` and `n_links`, treating each group found by `settle` as fully connected."""
    with _generate_candidates(docs, settings, block_texts, settle) as (
        members,
        clique_texts,
        tiles,
    ):
        summaries = tiles.mapInArrow(
            partial(_summarise_links, settings), "text_id LONG, root LONG, links LONG"
        )
        linked = materialise_pass(
            summaries.union(_count_clique_links(clique_texts))
        ).rows
    clusters = find_connected_components(
        linked.select("text_id", "root")
    ).withColumnRenamed("node", "text_id")
    text_stats = (
        linked.groupBy("text_id")
        .agg(F.sum("links").alias("links"))
        .join(clusters, "text_id", "left")
    )
    return skew_safe_join(members, text_stats, ["text_id"], "left").selectExpr(
        "doc_id",
        "coalesce(root, text_id) AS class_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )


@contextmanager
def _generate_candidates(
    docs: DataFrame,
    settings: JaccardSettings,
    block_texts: int,
    settle: _GroupFinder | None,
) -> Iterator[_Candidates]:
    """Deduplicate, bucket and prune (steps 1 to 3). Only `members` remains valid after the context exits."""
    ship_library(docs.sparkSession)
    docs = deduplicate_by_key(select_id_and_text(docs))
    schema = "doc_id LONG, fingerprint BINARY, n_words LONG, signature BINARY"
    with materialized(
        docs.mapInArrow(partial(_compute_signatures, settings), schema)
    ) as sketches:
        texts = materialise_pass(
            sketches.filter("n_words > 0")
            .groupBy("fingerprint", "n_words", "signature")
            .agg(F.min("doc_id").alias("text_id"), F.count("*").alias("copies"))
        )
        text_lookup = texts.rows.select("fingerprint", "text_id", "copies")
        members = materialise_pass(
            skew_safe_join(sketches, text_lookup, ["fingerprint"], "left").selectExpr(
                "doc_id",
                "coalesce(text_id, doc_id) AS text_id",
                "coalesce(copies, 1) AS copies",
            )
        )
    raw_texts = docs.withColumnRenamed("doc_id", "text_id")
    buckets = materialise_pass(_find_shared_buckets(texts.rows, settings))
    hot_buckets = buckets.rows.filter(4 * F.col("texts") > block_texts).select(
        "text_id", "bucket"
    )
    cliques = create_local_df(docs.sparkSession, [], "text_id LONG, clique LONG")
    if settle and not hot_buckets.isEmpty():
        cliques = materialise_pass(settle(hot_buckets, raw_texts, settings)).rows
    tiles = _tiles(
        buckets.rows.join(cliques, "text_id", "left"), texts.rows, block_texts
    )
    pruned_tiles = materialise_pass(
        _partition_by_tile(tiles).mapInArrow(
            partial(_filter_candidate_texts, settings), tiles.schema
        )
    )
    try:
        tiles_with_text = _partition_by_tile(
            pruned_tiles.rows.join(raw_texts, "text_id")
        )
        yield _Candidates(
            members.rows, texts.rows.join(cliques, "text_id"), tiles_with_text
        )
    finally:
        for intermediate in (texts, buckets, pruned_tiles):
            intermediate.release()


def _find_shared_buckets(texts: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return one row per text and shared LSH `bucket`, with the bucket size (`texts`) and the text's cost (`load`)."""
    band_bytes = settings.band_values * SIGNATURE_DTYPE.itemsize
    banded = texts.selectExpr(
        "*", f"explode(sequence(0, {settings.bands - 1})) AS band"
    ).selectExpr(
        "text_id",
        "band",
        f"greatest(n_words, {_TYPICAL_WORD_COUNT}) AS load",
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
    )
    shared_buckets = (
        banded.groupBy("bucket").agg(F.count("*").alias("texts")).filter("texts > 1")
    )
    return skew_safe_join(banded, shared_buckets, ["bucket"])


def _tiles(buckets: DataFrame, texts: DataFrame, block_texts: int) -> DataFrame:
    """Assign texts to tiles, returning one row per text and tile.

    A bucket's largest clique gets its own (`tight`) blocks. These are compared with the (`loose`)
    blocks of the remaining texts, but not with each other.
    """
    capacity = block_texts * _TYPICAL_WORD_COUNT
    layouts = (
        buckets.groupBy("bucket", "clique")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.sum("load").alias("load"),
            F.expr("max(struct(IF(clique IS NULL, 0, load) AS load, clique)) AS main"),
        )
        .selectExpr(
            "bucket",
            "main.clique AS main",
            f"ceil(main.load / {capacity}) AS tight",
            f"ceil((load - main.load) / {capacity}) AS loose",
        )
        .filter("loose > 0")
    )
    return (
        skew_safe_join(buckets, layouts, ["bucket"])
        .join(texts, "text_id")
        .selectExpr(
            "*",
            "IF(clique = main, loose + pmod(xxhash64(text_id), tight), pmod(xxhash64(text_id), loose)) AS block",
            "explode(sequence(0, IF(clique = main, loose, loose + tight) - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile",
            "CAST(sign(block - other) AS INT) AS side",
            "band",
            "text_id",
            "coalesce(clique, text_id) AS clique",
            "copies",
            "signature",
        )
    )


def _count_clique_links(clique_texts: DataFrame) -> DataFrame:
    clique_sizes = clique_texts.groupBy("clique").agg(
        F.sum("copies").alias("documents")
    )
    return skew_safe_join(clique_texts, clique_sizes, ["clique"]).selectExpr(
        "text_id", "clique", "documents - copies"
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", "side")


def _compute_signatures(
    settings: JaccardSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, CPU_CACHE_BATCH_BYTES):
        words = WordSequence(batch["text"])
        fingerprints = [
            xxhash.xxh3_128_digest(hashes)
            for hashes in np.split(words.hashes, words.bounds[1:-1])
        ]
        signature = to_binary_array(
            signatures(words, settings).ravel(),
            settings.values * np.arange(len(batch) + 1),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": fingerprints,
                "n_words": words.counts,
                "signature": signature,
            }
        )


def _generate_candidate_pairs(
    tiles: pa.RecordBatch, settings: JaccardSettings
) -> Iterator[np.ndarray]:
    """Yield batches of row-index pairs that are assigned to `tiles` and pass pruning. Tiles must be complete."""
    signature_matrix = (
        flatten_bytes(tiles["signature"])[0]
        .view(SIGNATURE_DTYPE)
        .reshape(len(tiles), -1)
    )
    by_band = signature_matrix.reshape(len(tiles), settings.bands, -1).T
    band_keys = np.ascontiguousarray(reduce(pair_hash, by_band.astype(np.uint64)))
    tile, side, band, clique = (
        tiles[name].to_numpy() for name in ("tile", "side", "band", "clique")
    )
    offsets = run_offsets(tile)
    rows = np.arange(len(tiles))
    tile_sizes = np.diff(offsets)
    right_starts = np.repeat(
        offsets[:-1] + np.add.reduceat(side == _LEFT, offsets[:-1]), tile_sizes
    )
    first_partner = np.where(side == _SINGLE, rows + 1, right_starts)
    pair_counts = np.where(
        side == _RIGHT, 0, np.repeat(offsets[1:], tile_sizes) - first_partner
    )
    for chunk in (
        slice(*bounds) for bounds in split_by_cost(pair_counts, _PAIR_BATCH_SIZE)
    ):
        left = np.repeat(rows[chunk], pair_counts[chunk])
        right = concat_ranges(first_partner[chunk], pair_counts[chunk])
        # Skip pairs in the same clique (treated as band -1), then pairs that match in an earlier band.
        for earlier_band, keys in enumerate(
            [clique, *band_keys[: band[chunk].max()]], -1
        ):
            keep_mask = (keys[left] != keys[right]) | (band[left] <= earlier_band)
            left, right = left[keep_mask], right[keep_mask]
        yield prune_candidate_pairs(signature_matrix, np.stack([left, right]), settings)


def _filter_candidate_texts(
    settings: JaccardSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_group(batches, "tile"):
        has_candidate = np.zeros(len(tiles), bool)
        for pairs in _generate_candidate_pairs(tiles, settings):
            has_candidate[pairs] = True
        yield tiles.filter(has_candidate)


def _verify_pairs(
    settings: JaccardSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each tile with the row-index pairs that meet the threshold and their exact Jaccard similarities."""
    for tiles in rebatch_by_group(batches, "tile"):
        offsets = run_offsets(tiles["tile"].to_numpy())
        for start, stop in zip(offsets, offsets[1:]):
            tile = tiles.slice(start, stop - start)
            pairs = np.concatenate(
                list(_generate_candidate_pairs(tile, settings)), axis=1
            )
            jaccard = exact_jaccard(
                WordSequence(tile["text"]), pairs, settings.shingle_words
            )
            is_similar = jaccard >= settings.threshold
            yield tile, pairs[:, is_similar], jaccard[is_similar]


def _list_links(
    settings: JaccardSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile, pairs, jaccard in _verify_pairs(settings, batches):
        ids = tile["text_id"].to_numpy()[pairs]
        yield pa.record_batch(
            {
                "text_id": ids.min(axis=0),
                "other_id": ids.max(axis=0),
                "jaccard": jaccard,
            }
        )


def _summarise_links(
    settings: JaccardSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Per tile, yield each linked text's count of linked documents and the smallest text id in its component."""
    for tile, pairs, _ in _verify_pairs(settings, batches):
        ids, rank = np.unique(tile["text_id"].to_numpy(), return_inverse=True)
        links = np.bincount(
            rank[pairs].ravel(),
            tile["copies"].to_numpy()[pairs[::-1]].ravel(),
            len(ids),
        )
        roots = ids[_connected_components(rank[pairs], len(ids))]
        yield pa.record_batch(
            {"text_id": ids, "root": roots, "links": links.astype(np.int64)}
        ).filter(links > 0)


def _connected_components(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    roots = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots
