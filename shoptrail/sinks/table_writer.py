"""Append arbitrary DataFrames to warehouse tables using lowercase column names."""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from shoptrail.functions.names import lowercase_columns, quoted
from shoptrail.functions.timestamps import format_to_seconds
from shoptrail.functions.values import nan_to_null


class Target(Protocol):
    """A warehouse that supports appends, backed by the Spark catalog or a remote database."""

    def schema_of(self, table: str) -> StructType | None: ...

    def append(self, table: str, df: DataFrame) -> None: ...


def conform_to_schema(df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Conform `df` to `schema`, defaulting to an all-string schema for a new table.

    Column names match case-insensitively. Timestamps are truncated to seconds, NaN becomes null and
    nested values are serialized to JSON for string columns. Missing columns are filled with null.
    Extra columns or name collisions raise an error.
    """
    df = lowercase_columns(df)
    if schema is None:
        schema = StructType([StructField(name, StringType()) for name in df.columns])
    if extra_columns := sorted(
        set(df.columns) - {name.lower() for name in schema.names}
    ):
        raise ValueError(f"The target table has no columns {extra_columns}")
    source_fields = {field.name: field for field in df.schema}
    return df.select(
        *(
            _cast_field(source_fields.get(field.name.lower()), field.dataType).alias(
                field.name
            )
            for field in schema
        )
    )


def append_rows(target: Target, table: str, df: DataFrame) -> DataFrame:
    """Append `df` to a table and return the conformed rows. A missing table is created with string columns."""
    conformed_df = conform_to_schema(df, target.schema_of(table))
    target.append(table, conformed_df)
    return conformed_df


def _cast_field(field: StructField | None, target_type: DataType) -> Column:
    if field is None:
        return F.lit(None).cast(target_type)
    if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
        return format_to_seconds(F.col(quoted(field.name))).cast(target_type)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)) and isinstance(
        target_type, StringType
    ):
        return F.to_json(quoted(field.name))
    return nan_to_null(field).cast(target_type)
