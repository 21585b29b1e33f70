"""Null handling, fingerprinting and size expressions for columns of any type.

The expressions are generated per schema field, so each is built as a SQL string and parsed once.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
    YearMonthIntervalType,
)

from shoptrail.functions.names import quoted

BYTES_PER_MEGABYTE = 1_000_000
BYTES_PER_MEBIBYTE = 1_048_576

FINGERPRINT_COLUMNS = ("_print_high", "_print_low")

_FLOAT_TYPES = (FloatType, DoubleType)
_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Logical width in bytes of the fixed-size types. Other values use the byte length of their string form.
_TYPE_BYTE_WIDTHS = {
    BooleanType: 1,
    ByteType: 1,
    ShortType: 2,
    IntegerType: 4,
    FloatType: 4,
    DateType: 4,
    YearMonthIntervalType: 4,
    LongType: 8,
    DoubleType: 8,
    TimestampType: 8,
    TimestampNTZType: 8,
    DayTimeIntervalType: 8,
    DecimalType: 16,
}


def nan_to_null(field: StructField) -> Column:
    """Replace floating-point NaN with null. The string 'nan' is left unchanged."""
    name = quoted(field.name)
    return F.expr(
        f"IF(isnan({name}), NULL, {name})"
        if isinstance(field.dataType, _FLOAT_TYPES)
        else name
    )


def is_missing(*fields: StructField) -> Column:
    """Return whether any of the columns is null or a floating-point NaN."""
    conditions = [f"{quoted(field.name)} IS NULL" for field in fields]
    conditions += [
        f"isnan({quoted(field.name)})"
        for field in fields
        if isinstance(field.dataType, _FLOAT_TYPES)
    ]
    return F.expr(" OR ".join(conditions) or "false")


def all_not_null(*names: str) -> Column:
    """Return whether all the columns are non-null. Unlike `dropna`, this predicate is pushed down to the scan."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in names))


def with_fingerprint(
    df: DataFrame,
    columns: Iterable[str],
    hash_columns: tuple[str, str] = FINGERPRINT_COLUMNS,
) -> DataFrame:
    """Add two 64-bit hashes, named by `hash_columns`, that together fingerprint the values of `columns`.

    Rows can then be compared by shuffling only 16 bytes each. The probability of any collision on both
    hashes among a trillion rows is about 1e-15. Nulls are treated as equal to each other and to NaN at
    any nesting depth, but differ from an empty string, an empty array or a struct of nulls.
    """
    value_exprs, json_columns = [], {}
    for i, name in enumerate(columns):
        data_type = df.schema[name].dataType
        expr = _canonical_expr(quoted(name), data_type)
        if isinstance(data_type, _NESTED_TYPES):
            json_columns[f"_json_{i}"] = F.to_json(F.expr(expr), _LOSSLESS_JSON_OPTIONS)
            expr = f"_json_{i}"
        value_exprs.append(expr)
    # Spark's hash ignores nulls and array boundaries, so encode them explicitly with null flags and JSON.
    hash_args = "".join(f", {expr} IS NULL, {expr}" for expr in value_exprs)
    hash_exprs = (
        f"xxhash64({salt}{hash_args}) AS {name}"
        for salt, name in enumerate(hash_columns)
    )
    return df.withColumns(json_columns).selectExpr("*", *hash_exprs).drop(*json_columns)


def payload_bytes(schema: StructType) -> Column:
    """Return a row's logical size in bytes, summing non-null values at any depth, independent of file format."""
    return F.expr(
        " + ".join(
            ["0L", *(_size(quoted(field.name), field.dataType) for field in schema)]
        )
    )


def _map_entries_type(data_type: MapType) -> ArrayType:
    return ArrayType(
        StructType().add("key", data_type.keyType).add("value", data_type.valueType)
    )


def _canonical_expr(expr: str, data_type: DataType) -> str:
    """Build SQL that maps equivalent values to one canonical form. Return `expr` unchanged if already canonical."""
    if isinstance(data_type, _FLOAT_TYPES):
        return (
            f"IF(isnan({expr}), NULL, {expr} + 0)"  # Adding zero turns -0.0 into 0.0.
        )
    if isinstance(data_type, MapType):
        return f"array_sort({_canonical_expr(f'map_entries({expr})', _map_entries_type(data_type))})"
    if isinstance(data_type, ArrayType):
        element_expr = _canonical_expr("element", data_type.elementType)
        return (
            expr
            if element_expr == "element"
            else f"transform({expr}, element -> {element_expr})"
        )
    if isinstance(data_type, StructType):
        field_paths = [f"{expr}.{quoted(field.name)}" for field in data_type]
        canonical_exprs = [
            _canonical_expr(path, field.dataType)
            for path, field in zip(field_paths, data_type)
        ]
        struct_args = ", ".join(
            f"{field_expr} AS _{i}" for i, field_expr in enumerate(canonical_exprs)
        )
        return (
            expr
            if canonical_exprs == field_paths
            else f"IF({expr} IS NULL, NULL, struct({struct_args}))"
        )
    return expr


def _size(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            ["0L", *(_size(f"{expr}.{quoted(f.name)}", f.dataType) for f in data_type)]
        )
    if isinstance(data_type, MapType):
        return _size(f"map_entries({expr})", _map_entries_type(data_type))
    if isinstance(data_type, ArrayType):
        element_size = _size("element", data_type.elementType)
        return f"coalesce(aggregate({expr}, 0L, (total, element) -> total + {element_size}), 0)"
    if type(data_type) in _TYPE_BYTE_WIDTHS:
        return f"IF({expr} IS NULL, 0, {_TYPE_BYTE_WIDTHS[type(data_type)]})"
    return f"coalesce(octet_length(CAST({expr} AS STRING)), 0)"
