"""Document quality filtering with two fixed rules and a decision list learned from labelled text statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.corpus import sample_labelled_documents
from shoptrail.llm.decision_lists import Rule, first_match, learn_rules
from shoptrail.llm.text_statistics import RATIOS, ratio_columns, text_counts
from shoptrail.session import ship_library
from shoptrail.sources.tables import read_table

# Reject documents that are too short or too repetitive, regardless of the labels.
BASE_RULES = ("n_words < 20", "100 * n_repeat_words > 30 * n_words")

FEATURES = ("n_words", *RATIOS)


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics, whether it passes the quality rules, and the rejecting rule if any."""
    docs = read_table(spark, data_dir, "documents")
    results_df = apply_quality_rules(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000, seed: int = 0
) -> list[Rule]:
    """Learn an ordered list of rules to reject low-quality documents that pass `BASE_RULES`.

    The rules are fitted to the statistics of up to `max_examples` documents from `sample_labelled_documents`.
    Returns no rules unless the examples include both classes.
    """
    sample = _with_statistics(
        sample_labelled_documents(docs, labels, max_examples, seed), "doc_id", "good"
    )
    examples = sample.filter(first_match(BASE_RULES).isNull()).select(
        "doc_id", "good", *FEATURES
    )
    examples = examples.toArrow().sort_by("doc_id")
    features = {name: examples[name].to_numpy().astype(float) for name in FEATURES}
    return learn_rules(features, ~examples["good"].to_numpy(), seed=seed)


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule | str]) -> DataFrame:
    """Return `doc_id`, text statistics, `base_failed`, `kept` and `rejected_by` (the first matching rule) per row.

    Rules may also be SQL expression strings. Rows are evaluated independently without a shuffle, so
    duplicate rows and null ids are preserved. Null and empty texts have no words and fail the base
    rules. Other columns are ignored, and empty input produces empty output.
    """
    rule_columns = {
        "base_failed": first_match(BASE_RULES).isNotNull(),
        "rejected_by": first_match([*BASE_RULES, *rules]),
    }
    return (
        _with_statistics(docs, "doc_id")
        .withColumns(rule_columns)
        .withColumn("kept", F.isnull("rejected_by"))
    )


def filter_passing_documents(docs: DataFrame, rules: Sequence[Rule | str]) -> DataFrame:
    """Return the rows that `apply_quality_rules` marks as `kept`, with all input columns unchanged."""
    stats_df = _with_statistics(docs, F.struct("*").alias("document"))
    return stats_df.filter(first_match([*BASE_RULES, *rules]).isNull()).select(
        "document.*"
    )


def _with_statistics(docs: DataFrame, *passthrough_columns: Column | str) -> DataFrame:
    ship_library(docs.sparkSession)
    counts_df = docs.select(*passthrough_columns, text_counts("text").alias("counts"))
    return counts_df.select("*", "counts.*").drop("counts").withColumns(ratio_columns())
