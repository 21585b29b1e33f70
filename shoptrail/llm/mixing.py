"""Mix sources to target weights by Sainte-Lague apportionment, using only native Spark expressions.

The mix is a sequence of fixed-size blocks of words. Each block goes to the source with the highest
quotient, target / (2 * allocated blocks + 1), so every shard of consecutive blocks reflects the overall
mix. Each source fills its blocks with documents in a seeded order, starting a new epoch when they run
out. No step sorts a whole source in one task or collects sources or blocks to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.corpus import join_decisions, deduplicate_by_key
from shoptrail.llm.words import word_count
from shoptrail.operators.joins import skew_safe_join
from shoptrail.operators.ranking import with_running_totals
from shoptrail.session import materialize
from shoptrail.sources.tables import read_table

# Maximum default block size in words. Blocks shrink if an average source would get fewer than `_BLOCKS_PER_SOURCE`.
MAX_BLOCK_WORDS = 512
_BLOCKS_PER_SOURCE = 4096

_STRIPE_BLOCKS = 1024


@dataclass(frozen=True)
class SourceMix:
    """The DataFrames that describe a source mix.

    sizes: `doc_id`, `source` and `size`, the document's word count.
    targets: `source`, `source_size` and `target`, the number of words to sample from the source.
    quotas: the number of `blocks` and the `first_block` allocated per `shard` and `source`.
    spans: the block contents: `length` words from offset `start` of a `doc_id` with `size` words, plus
        `shard`, `source`, `block` and `epoch`, the number of earlier passes over the source.
    """

    sizes: DataFrame
    targets: DataFrame
    quotas: DataFrame
    spans: DataFrame

    def per_document(self) -> DataFrame:
        """Return each document with its source statistics and `taken`, its sampled word count including repeats."""
        sampled_words = self.spans.groupBy("doc_id").agg(F.sum("length").alias("taken"))
        docs_with_targets = skew_safe_join(
            self.sizes, self.targets, ["source"], nulls_match=True
        )
        return docs_with_targets.join(
            sampled_words.hint("shuffle_hash"), "doc_id", "left"
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of `docs`, unchanged, once per epoch in which its middle word is sampled."""
        sampled_ids = self.spans.filter(
            "start <= size DIV 2 AND size DIV 2 < start + length"
        ).select("doc_id")
        return join_decisions(deduplicate_by_key(docs), sampled_ids).select(
            "document.*"
        )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with sources weighted 1, 2, 3, 1, ... in name order."""
    return mix_sources(read_table(spark, data_dir, "documents")).per_document()


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Sequence[float] = (1, 2, 3),
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int | None = None,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> SourceMix:
    """Build a mix of `share` times the corpus word count, with at most `max_epochs` passes over each source.

    `weights` is either a DataFrame of `source` and `weight`, where missing sources get zero weight, or
    a sequence assigned round-robin to sources in code point order, nulls last. Null is treated as a
    regular source. Null and empty texts have size 0 and are never sampled. Quotient ties go to the
    smaller source name, nulls first. Ids are handled by `deduplicate_by_key`, other columns are
    ignored, and empty input gives empty DataFrames.
    """
    sizes = materialize(
        deduplicate_by_key(docs).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = materialize(
        _compute_capped_targets(_with_weights(sources, weights), share, max_epochs)
    )
    n_words, n_sources = targets.selectExpr(
        "coalesce(round(sum(target)), 0)", "count_if(target > 0)"
    ).first()
    block_words = block_words or int(
        min(
            max(n_words // (_BLOCKS_PER_SOURCE * max(n_sources, 1)), 1), MAX_BLOCK_WORDS
        )
    )
    quotas = materialize(
        apportion_blocks(targets, round(n_words / block_words), shard_blocks)
    )
    return SourceMix(
        sizes,
        targets,
        quotas,
        _fill_blocks(sizes, quotas, block_words, max_epochs, seed),
    )


def apportion_blocks(targets: DataFrame, n_blocks: int, shard_blocks: int) -> DataFrame:
    """Allocate `n_blocks` blocks in descending quotient order and count them per shard and `source`.

    Rounding shifts the common divisor by at most half a block per source, which bounds each source's
    candidate quotients. These are generated in stripes to spread large sources across partitions.
    """
    active_sources = targets.filter("target > 0")
    total_target, n_sources = active_sources.selectExpr(
        "coalesce(sum(target), 1)", "count(*)"
    ).first()
    quotients = (
        active_sources.withColumn(
            "last_block",
            F.ceil(F.col("target") / total_target * (n_blocks + n_sources / 2)),
        )
        .withColumn(
            "stripe", F.expr(f"explode(sequence(0, last_block, {_STRIPE_BLOCKS}))")
        )
        .repartition("source", "stripe")
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(stripe, least(stripe + {_STRIPE_BLOCKS - 1}, last_block)))"
            ),
        )
        .selectExpr(
            "source",
            "block",
            "-target / (2 * block + 1) AS minus_quotient",
            "1 AS seats",
        )
    )
    return (
        with_running_totals(quotients, [], ["minus_quotient", "source"], ["seats"])
        .filter(F.col("seats_before") < n_blocks)
        .groupBy(F.expr(f"seats_before DIV {shard_blocks:d}").alias("shard"), "source")
        .agg(F.count("*").alias("blocks"), F.min("block").alias("first_block"))
    )


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(
            F.max("weight").cast("double").alias("weight")
        )
        return skew_safe_join(
            sources, source_weights, ["source"], "left", nulls_match=True
        )
    ranking_input = sources.selectExpr("*", "source IS NULL AS unnamed", "1 AS sources")
    weight_idx = (F.col("sources_before") % len(weights)).cast("int")
    weight = F.lit([float(weight) for weight in weights])[weight_idx]
    return with_running_totals(
        ranking_input, [], ["unnamed", "source"], ["sources"]
    ).select("source", "source_size", weight.alias("weight"))


def _compute_capped_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's cap (water-filling).

    Sources reach their caps in order of cap / weight. The remaining budget per unit of weight rises
    with each source whose cap is binding and falls afterwards, so its maximum is the final fill level.
    """
    sources = materialize(sources.withColumn("cap", F.col("source_size") * max_epochs))
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    active_sources = sources.filter("weight > 0").selectExpr(
        "*", "cap / weight AS full_at"
    )
    running_totals = with_running_totals(
        active_sources, [], ["full_at", "source"], ["cap", "weight"]
    )
    candidate_levels = F.try_divide(
        budget - F.col("cap_before"), F.expr("weight_total - weight_before")
    )
    fill_level = running_totals.agg(F.max(candidate_levels)).first()[0] or 0.0
    target = F.when(
        F.col("weight") > 0, F.least(F.col("cap"), F.col("weight") * fill_level)
    ).otherwise(0.0)
    return sources.select("source", "source_size", target.alias("target"))


def _fill_blocks(
    sizes: DataFrame, quotas: DataFrame, block_words: int, max_epochs: int, seed: int
) -> DataFrame:
    """Concatenate each source's documents across epochs and return the spans within its allocated blocks."""
    docs_with_sort_key = sizes.filter("size > 0").withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id")
    )
    spans = (
        with_running_totals(
            docs_with_sort_key, ["source"], ["draw", "doc_id"], ["size"]
        )
        .withColumn("epoch", F.expr(f"explode(sequence(0, {max_epochs - 1}))"))
        .selectExpr(
            "source",
            "doc_id",
            "size",
            "epoch",
            "epoch * size_total + size_before AS at",
        )
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(at DIV {block_words}, (at + size - 1) DIV {block_words}))"
            ),
        )
        .withColumn("start", F.expr(f"greatest(block * {block_words} - at, 0)"))
        .withColumn(
            "length", F.expr(f"least((block + 1) * {block_words} - at, size) - start")
        )
    )
    allocated_blocks = quotas.repartition("shard", "source").selectExpr(
        "shard",
        "source",
        "explode(sequence(first_block, first_block + blocks - 1)) AS block",
    )
    # Spark estimates size from the few pre-explode quota rows, so without the hint it would broadcast every block.
    return skew_safe_join(
        spans,
        allocated_blocks.hint("shuffle_hash"),
        ["source", "block"],
        nulls_match=True,
    ).select("shard", "source", "block", "epoch", "doc_id", "size", "start", "length")
