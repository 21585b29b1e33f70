"""Spreadsheet-compatible CSV exports that round-trip safely."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail.functions.values import nan_to_null
from shoptrail.session import resolve_hadoop_path

# By default, Spark escapes quotes with a backslash, trims whitespace and truncates timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str, append: bool = False) -> None:
    """Overwrite a CSV export or append new files to it. Null, NaN and '' are written as empty fields.

    An export is a directory of part files written in parallel, each with its own header. An overwrite
    is fully staged in a sibling directory first, so a failure while staging leaves the existing data intact.
    """
    cleaned_df = df.select(
        *(nan_to_null(field).alias(field.name) for field in df.schema)
    )
    fs, target_path = resolve_hadoop_path(df.sparkSession, path)
    if append or not fs.exists(target_path):
        _write(cleaned_df, path, "append")
        return
    staging_path = target_path.suffix(f".staging-{uuid.uuid4().hex}")
    try:
        _write(cleaned_df, staging_path.toString(), "errorifexists")
        _write(cleaned_df.limit(0), path, "overwrite")
        for part in (status.getPath() for status in fs.listStatus(staging_path)):
            if part.getName().startswith("part-") and not fs.rename(
                part, target_path.suffix(f"/{part.getName()}")
            ):
                raise OSError(f"Could not move {part} into {path}")
    finally:
        fs.delete(staging_path, True)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export with an explicit schema, failing on mismatched headers or malformed rows."""
    strict_options = {"multiLine": "true", "mode": "FAILFAST", "enforceSchema": "false"}
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **strict_options).csv(path)


def _write(df: DataFrame, path: str, mode: str) -> None:
    df.write.options(**_CSV_OPTIONS, emptyValue="").csv(path, mode=mode)
