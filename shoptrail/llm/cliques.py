"""Resolve large clusters of near-duplicates without pairwise comparisons.

Let P be any set of shingles. If two texts are missing m and m' shingles of P and have e and e' extra
shingles, their Jaccard similarity is at least (|P| - m - m') / (|P| + e + e'). All texts for which
(|P| - 2m) / (|P| + 2e) meets the threshold therefore form a clique in the similarity graph. The choice
of P only affects how many texts satisfy the bound.

When only connected components are needed, a weaker condition is enough: all texts that match one
central text belong to its component, whether or not they match each other.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.batches import rebatch_by_text_size
from shoptrail.llm.minhash import JaccardSettings, shingle_sets
from shoptrail.llm.words import CPU_CACHE_BATCH_BYTES
from shoptrail.operators.joins import skew_safe_join
from shoptrail.operators.ranking import top_per_group
from shoptrail.session import materialize, materialized

# Number of texts sampled per cluster to choose its pivot shingles by majority vote.
_PIVOT_SAMPLE_SIZE = 15

# Expressions over the output of `_compute_pivot_overlaps`: a text's Jaccard similarity to the pivot, and a
# lower bound on its similarity to any text that is equally close to the pivot.
_SIMILARITY_EXPR = "shared / (own + pivot - shared)"
_SIMILARITY_LOWER_BOUND_EXPR = "(2 * shared - pivot) / (pivot + 2 * (own - shared))"


def proven_cliques(
    crowded: DataFrame, texts: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return each `text_id` guaranteed to match all others in its `clique`, identified by its smallest id.

    `crowded` has one row per `text_id` in each oversized `bucket`, and `texts` provides the `text`. Each
    text is compared only once, against the majority shingles of its candidate cluster.
    """
    with materialized(_assign_candidate_clusters(crowded)) as clusters, materialized(
        texts.join(clusters, "text_id")
    ) as members:
        overlaps = _compute_pivot_overlaps(
            members, _sample_cluster_members(members), settings
        )
        return _assign_group_ids(
            overlaps.filter(F.expr(_SIMILARITY_LOWER_BOUND_EXPR) > settings.threshold)
        )


def proven_stars(
    crowded: DataFrame, texts: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Like `proven_cliques`, but group each cluster's most representative text with all texts that match it.

    This takes two comparisons per text and resolves clusters that are not dense enough to be cliques.
    """
    with materialized(_assign_candidate_clusters(crowded)) as clusters, materialized(
        texts.join(clusters, "text_id")
    ) as members:
        centre_id = F.expr(
            f"max(struct({_SIMILARITY_EXPR}, text_id)).text_id AS text_id"
        )
        centres = (
            _compute_pivot_overlaps(members, _sample_cluster_members(members), settings)
            .groupBy("crowd")
            .agg(centre_id)
        )
        with materialized(centres) as centres:
            overlaps = _compute_pivot_overlaps(
                members, members.join(centres, "text_id", "semi"), settings
            )
            return _assign_group_ids(
                overlaps.filter(F.expr(_SIMILARITY_EXPR) >= settings.threshold)
            )


def _compute_pivot_overlaps(
    members: DataFrame, sample: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Count the shingles in each member (`own`), its cluster's pivot (`pivot`) and their intersection (`shared`).

    The pivot is the set of shingles found in a majority of the cluster's texts in `sample`.
    """

    @F.arrow_udf("binary")
    def build_pivots(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _majority_shingles(shingle_sets(group.values, settings.shingle_words))
                for group in texts
            ],
            pa.binary(),
        )

    @F.arrow_udf("own LONG, pivot LONG, shared LONG")
    def count_shingles(text: pa.Array, pivots: pa.Array) -> pa.Array:
        counts = []
        for batch in rebatch_by_text_size(
            [pa.record_batch({"text": text, "typical": pivots})], CPU_CACHE_BATCH_BYTES
        ):
            for shingles, pivot_bytes in zip(
                shingle_sets(batch["text"], settings.shingle_words), batch["typical"]
            ):
                pivot = np.frombuffer(pivot_bytes.as_py(), np.uint64)
                counts.append(
                    (
                        len(shingles),
                        len(pivot),
                        len(np.intersect1d(shingles, pivot, assume_unique=True)),
                    )
                )
        return pa.array(
            counts, pa.struct(dict.fromkeys(("own", "pivot", "shared"), pa.int64()))
        )

    cluster_pivots = sample.groupBy("crowd").agg(
        build_pivots(F.collect_list("text")).alias("typical")
    )
    # Mark the UDF as nondeterministic so the optimizer does not duplicate it into every filter on its result.
    sizes_col = count_shingles.asNondeterministic()("text", "typical").alias("sizes")
    overlaps = skew_safe_join(members, cluster_pivots, ["crowd"]).select(
        "crowd", "text_id", sizes_col
    )
    return overlaps.select("crowd", "text_id", "sizes.*")


def _sample_cluster_members(members: DataFrame) -> DataFrame:
    return top_per_group(
        members, ["crowd"], [F.xxhash64("text_id")], _PIVOT_SAMPLE_SIZE
    )


def _assign_group_ids(matches: DataFrame) -> DataFrame:
    matches = materialize(matches.select("crowd", "text_id"))
    group_ids = matches.groupBy("crowd").agg(F.min("text_id").alias("clique"))
    return skew_safe_join(matches, group_ids, ["crowd"]).drop("crowd")


def _assign_candidate_clusters(crowded: DataFrame) -> DataFrame:
    """Assign each text to the cluster of the most frequent leader among its buckets.

    A bucket's leader is the member that appears in the most oversized buckets.
    """
    priority = F.struct(F.count("*").over(Window.partitionBy("text_id")), "text_id")
    leaders = (
        crowded.withColumn("standing", priority)
        .groupBy("bucket")
        .agg(F.max("standing").text_id.alias("leader"))
    )
    cluster_id = F.mode("leader", deterministic=True).alias("crowd")
    return (
        skew_safe_join(crowded, leaders, ["bucket"]).groupBy("text_id").agg(cluster_id)
    )


def _majority_shingles(sets: list[np.ndarray]) -> bytes:
    hashes, counts = np.unique(np.concatenate(sets), return_counts=True)
    return hashes[2 * counts > len(sets)].tobytes()
