"""Small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.session import create_local_df

# Edge cases for text splitting, counting and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "no break spaces \x1c\x85 stay\x00inside",
    "Crème BRÛLÉE \U0001f600 é ΟΔΟΣ İ <|endoftext|> it's 1234",
    "x" * 5000,
    "line\nline\r\nline\n\n \n \nline",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    address at band block bucket class_id copies count counts cut document draw floor good held_out ids kept length
    n_removed n_words offset original part payload rank row score sequence_id shard size spans start taken target
    text_id train turns weight
""".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random alphabetic words with occasional periods and line breaks."""
    words = (
        "".join(chr(97 + int(digit)) for digit in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [30, 2, 1])[0] for word in words
    ).strip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = words_of(text)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (id, text) pairs, with an extra column for each of `CONFLICTING_COLUMN_NAMES`."""
    return with_conflicting_columns(
        create_local_df(spark, list(rows), "doc_id LONG, text STRING")
    )


def write_tables(data_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)
