"""Load SQL queries from files."""

import re
from os import PathLike
from pathlib import Path


def load_sql(path: str | PathLike) -> str:
    """Read a SQL file and strip the trailing semicolon so it can be used as a subquery.

    A missing or empty file raises an error instead of producing an empty query.
    """
    sql = re.sub(r";\s*\Z", "", Path(path).read_text(encoding="utf-8")).strip()
    if not sql:
        raise ValueError(f"{path} holds no SQL")
    return sql
