"""Conversions between strings and numbers, and category path parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType

# Placeholder values the tracker sends for an unknown name or category.
PLACEHOLDERS = ("", "(not set)")


def category_level(path: Column, level: int) -> Column:
    """Return segment `level` (1-based) of a path like `Home/Toys/`. Empty segments stay ''; missing ones are null."""
    return F.get(F.split(path, "/"), level - 1)


def placeholder_to_null(text: Column) -> Column:
    """Replace placeholder values with null."""
    return F.when(~text.isin(*PLACEHOLDERS), text)


def try_parse_integer(text: Column) -> Column:
    """Parse user-entered digits as a bigint, allowing a sign and surrounding whitespace. Return null if invalid."""
    return F.regexp_extract(text, r"\A\s*([+-]?[0-9]+)\s*\z", 1).try_cast("bigint")


def normalise_join_key(key: Column, data_type: DataType) -> Column:
    """Convert a join key to a string so that it matches across sources that use different data types.

    Whole numbers become plain digits whether the input is an integer, decimal or float. NaN becomes null.
    """
    if isinstance(data_type, (FloatType, DoubleType)):
        # Values outside the 64-bit range cannot be cast to bigint, so format them directly.
        digits = F.when(
            F.abs(key) < 2.0**63, key.try_cast("bigint").cast("string")
        ).otherwise(F.format_string("%.0f", key))
        return F.when(key % 1 == 0, digits).when(~F.isnan(key), key.cast("string"))
    if isinstance(data_type, DecimalType) and data_type.scale > 0:
        return F.when(key % 1 == 0, key.cast("decimal(38,0)").cast("string")).otherwise(
            F.rtrim(key.cast("string"), F.lit("0"))
        )
    return key.cast("string")
