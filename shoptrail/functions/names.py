"""Helpers for column names in query results, which may have mixed case, special characters or duplicates."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def find_duplicate_names(names: Iterable[str]) -> list[str]:
    """Return the duplicate names in lowercase. The comparison is case-insensitive, as in Spark."""
    return [
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    ]


def find_missing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the `names` missing from `df` (case-sensitive), in input order."""
    existing = set(df.columns)
    return [name for name in names if name not in existing]


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise `ValueError` if any of `names` is missing from `df` (case-sensitive)."""
    if missing := find_missing_columns(df, names):
        raise ValueError(f"Columns {missing} are not among {df.columns}")


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names, raising `ValueError` if any would collide."""
    if collisions := find_duplicate_names(df.columns):
        raise ValueError(f"Column names collide in lower case: {collisions}")
    return df.toDF(*(name.lower() for name in df.columns))


def rename_duplicate_columns(df: DataFrame) -> DataFrame:
    """Make column names unique: a second `v` becomes `v_2`, a third `v_3`, skipping names already in use."""
    reserved = {name.lower() for name in df.columns}
    seen, new_names = set(), []
    for name in df.columns:
        candidate, suffix = name, 1
        while name.lower() in seen and candidate.lower() in reserved:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen.add(name.lower())
        reserved.add(candidate.lower())
        new_names.append(candidate)
    return df.toDF(*new_names)
