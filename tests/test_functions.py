from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoptrail.functions.names import lowercase_columns, rename_duplicate_columns
from shoptrail.functions.text import category_level, normalise_join_key
from shoptrail.functions.timestamps import (
    format_timestamp,
    parse_zoned,
    try_parse_zoned,
    zoned_text,
)
from shoptrail.functions.values import (
    FINGERPRINT_COLUMNS,
    payload_bytes,
    with_fingerprint,
)
from shoptrail.session import create_local_df
from tests.shop import NAN


def apply_to_values(spark, column_fn, values, sql_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"value {sql_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_parse_zoned_uses_fixed_utc_offsets_regardless_of_dst(spark):
    cases = {
        "2023-08-01 23:30:00.000000 PDT": datetime(2023, 8, 2, 6, 30),
        "2023-01-01 23:30:00 PDT": datetime(2023, 1, 2, 6, 30),
        "2023-08-01 01:00:00.25 CEST": datetime(2023, 7, 31, 23, 0, 0, 250_000),
        "2023-03-12 02:30:00 UTC": datetime(2023, 3, 12, 2, 30),
        "2023-08-01 05:30:00 +05:30": datetime(2023, 8, 1),
        "2023-08-01 00:00:00 -00:30": datetime(2023, 8, 1, 0, 30),
        None: None,
    }
    assert apply_to_values(spark, parse_zoned, cases) == list(cases.values())


@pytest.mark.parametrize(
    "text",
    [
        "",
        "junk",
        "2023-08-01 10:00:00",
        "2023-02-30 10:00:00 UTC",
        "2023-08-01 10:00:00 XYZ",
        "2023-08-01 UTC",
    ],
)
def test_parsing_malformed_timestamp_returns_null_or_raises(spark, text):
    assert apply_to_values(spark, try_parse_zoned, [text]) == [None]
    with pytest.raises(Exception, match="Malformed timestamp"):
        apply_to_values(spark, parse_zoned, [text])


def test_zoned_text_round_trips(spark):
    timestamps = [
        datetime(2023, 3, 12, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 10),
        None,
    ]
    assert (
        apply_to_values(spark, zoned_text, timestamps, "timestamp_ntz")[0]
        == "2023-03-12 02:30:00.000000 UTC"
    )
    assert (
        apply_to_values(
            spark, lambda ts: parse_zoned(zoned_text(ts)), timestamps, "timestamp_ntz"
        )
        == timestamps
    )


def test_format_timestamp_preserves_local_time_and_defaults_to_now(spark):
    valid_result, empty_result, malformed_result = apply_to_values(
        spark,
        lambda text: format_timestamp(text, pattern="dd.MM.yyyy HH:mm"),
        ["2024-01-01T23:30:00.9+02:00", "", "x"],
    )
    assert (valid_result, malformed_result) == ("01.01.2024 23:30", None)
    assert (
        abs(datetime.strptime(empty_result, "%d.%m.%Y %H:%M") - datetime.now()).days < 2
    )


def test_category_level_distinguishes_empty_from_missing(spark):
    def extract_levels(path):
        return F.array(*(category_level(path, level) for level in (1, 2, 3)))

    assert apply_to_values(
        spark, extract_levels, ["Home/Apparel/", "/Toys", "", None]
    ) == [
        ["Home", "Apparel", ""],
        ["", "Toys", None],
        ["", None, None],
        [None, None, None],
    ]


@pytest.mark.parametrize(
    "kind, values, expected",
    [
        (
            "double",
            [1501583974.0, -0.0, 1.5, NAN, None],
            ["1501583974", "0", "1.5", None, None],
        ),
        (
            "double",
            [2.0**62, 1e20, float("inf")],
            [str(2**62), str(10**20), "Infinity"],
        ),
        ("float", [16777216.0], ["16777216"]),
        ("decimal(20,0)", [Decimal(10**19)], [str(10**19)]),
        ("decimal(10,3)", [Decimal("100.000"), Decimal("10.500")], ["100", "10.5"]),
        ("string", [" 007"], [" 007"]),
    ],
)
def test_normalise_join_key_formats_whole_numbers_as_integers(
    spark, kind, values, expected
):
    data_type = create_local_df(spark, [], f"value {kind}").schema[0].dataType
    assert (
        apply_to_values(
            spark, lambda key: normalise_join_key(key, data_type), values, kind
        )
        == expected
    )


@pytest.mark.parametrize(
    "first, second, equal",
    [
        ("'a', NULL", "NULL, 'a'", False),
        ("'ab', ''", "'a', 'b'", False),
        ("'', 1", "NULL, 1", False),
        ("array('a', 'b'), array('c')", "array('a'), array('b', 'c')", False),
        ("array(1, NULL), 1", "array(NULL, 1), 1", False),
        ("array(array(1), array(2)), 1", "array(array(1, 2), array()), 1", False),
        ("slice(array(1), 1, 0), 1", "NULL, 1", False),
        ("named_struct('a', int(NULL)), 1", "NULL, 1", False),
        ("map(1, 'a', 2, 'b'), 1", "map(1, 'b', 2, 'a'), 1", False),
        ("array(timestamp_micros(1)), 1", "array(timestamp_micros(2)), 1", False),
        ("struct(1D, double(NULL)), 1", "struct(double(NULL), 1D), 1", False),
        ("array('null', NULL), 1", "array(NULL, 'null'), 1", False),
        ("array(0D), 1", "array(double('-0.0')), 1", True),
        ("map(1, 'a', 2, NULL), 1", "map(2, NULL, 1, 'a'), 1", True),
        ("double('NaN'), array(double('NaN'))", "NULL, array(double(NULL))", True),
        ("0D, parse_json('[1]')", "double('-0.0'), parse_json('[ 1 ]')", True),
    ],
)
def test_fingerprints_match_iff_rows_are_equal(spark, first, second, equal):
    df = spark.sql(f"SELECT {first} UNION ALL SELECT {second}").toDF(
        "odd.name", "other `name`"
    )
    fingerprints = (
        with_fingerprint(df, df.columns).select(*FINGERPRINT_COLUMNS).collect()
    )
    assert (fingerprints[0] == fingerprints[1]) == equal


def test_payload_bytes_includes_nested_values(spark):
    df = spark.sql(
        "SELECT 'é' a, array(1, NULL) b, map('k', named_struct('d', 1D)) c, 1.5 d, true e, string(NULL) f"
    )
    assert df.select(payload_bytes(df.schema)).first()[0] == 2 + 4 + (1 + 8) + 16 + 1


def test_duplicate_column_names_are_suffixed_or_rejected(spark):
    df = spark.sql("SELECT 1 v, 2 V, 3 v_2, 4 v")
    assert rename_duplicate_columns(df).columns == ["v", "V_3", "v_2", "v_4"]
    with pytest.raises(ValueError, match="collide"):
        lowercase_columns(df)
