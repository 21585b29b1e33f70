"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the raw data directory. Every stage
except the last preserves its input columns. See each operator for how it handles edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.corpus import materialise_pass
from shoptrail.llm.jaccard import drop_near_duplicates
from shoptrail.llm.mixing import mix_sources
from shoptrail.llm.packing import VOCABULARY_FILE, pack_documents
from shoptrail.llm.passages import strip_repeated_passages
from shoptrail.llm.quality_rules import learn_quality_rules, filter_passing_documents
from shoptrail.llm.tokens import resolve_tokenizer_path
from shoptrail.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules learned from `labels`, including null and empty texts."""
    return filter_passing_documents(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 20-word passages, drop documents that lose every word, and update `n_chars`."""
    stripped = strip_repeated_passages(docs)
    return (
        stripped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else stripped
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with weights 1, 2, 3, 1, ... in name order. Each document is emitted whole, 0 to 3 times."""
    return mix_sources(docs).whole_documents(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and pack them into sequences of at most 2048 tokens."""
    return pack_documents(docs, resolve_tokenizer_path(VOCABULARY_FILE))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = materialise_pass(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.release()
        docs = stage_output.rows
        previous_output = stage_output
    return docs
