"""Timestamp conversions. Results are TIMESTAMP_NTZ values in UTC, regardless of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Fixed UTC offsets for the time zone abbreviations a feed may use. Spark resolves them as regions,
# which would make PDT mean UTC-8 in winter.
ZONE_OFFSET_HOURS = {
    "UTC": 0,
    "GMT": 0,
    "Z": 0,
    "CET": 1,
    "CEST": 2,
    "EET": 2,
    "EEST": 3,
    "EST": -5,
    "EDT": -4,
    "CST": -6,
    "CDT": -5,
    "MST": -7,
    "MDT": -6,
    "PST": -8,
    "PDT": -7,
}

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp."""
    return F.expr(_EPOCH) + seconds.cast("interval second")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole epoch seconds."""
    return (timestamp - F.expr(_EPOCH)).cast("bigint")


def epoch_day(seconds: Column) -> Column:
    """Convert epoch seconds to whole UTC days since the epoch."""
    return F.floor(seconds / SECONDS_PER_DAY).cast("int")


def epoch_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(epoch_day(seconds))


def truncate_to_week(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(timestamp.cast("date"), "week")


def try_parse_zoned(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss[.SSSSSS] zone` into a UTC timestamp. Return null for any other input.

    The zone must be a key of `ZONE_OFFSET_HOURS` or an offset such as `+05:30`.
    """
    zone = F.substring_index(text, " ", -1)
    map_args = ", ".join(
        f"'{name}', INTERVAL {hours} HOURS" for name, hours in ZONE_OFFSET_HOURS.items()
    )
    offset = F.coalesce(
        F.try_element_at(F.expr(f"map({map_args})"), zone),
        F.when(
            zone.rlike(rf"\A{_OFFSET_PATTERN}\z"),
            zone.try_cast("interval hour to minute"),
        ),
    )
    local_ts = F.substring_index(text, " ", 2).try_cast("timestamp_ntz")
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN} [^ ]+\z"), local_ts - offset
    )


def parse_zoned(text: Column) -> Column:
    """Parse like `try_parse_zoned`, but fail the job on malformed input. Nulls are preserved."""
    parse_error = F.raise_error(F.concat(F.lit("Malformed timestamp: "), text))
    return F.coalesce(try_parse_zoned(text), F.when(text.isNotNull(), parse_error))


def to_utc(df: DataFrame, name: str) -> Column:
    """Convert column `name` of `df` to UTC. Accepts zoned strings, TIMESTAMP and TIMESTAMP_NTZ."""
    dtype = dict(df.dtypes)[name]
    if dtype == "timestamp":
        return F.timestamp_add("MICROSECOND", F.unix_micros(name), F.expr(_EPOCH))
    return F.col(name) if dtype == "timestamp_ntz" else parse_zoned(F.col(name))


def format_to_seconds(timestamp: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def zoned_text(timestamp: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss.SSSSSS UTC`, which `parse_zoned` accepts."""
    fraction = F.rpad(
        F.split_part(timestamp.cast("string"), F.lit("."), F.lit(2)), 6, "0"
    )
    return F.concat(format_to_seconds(timestamp), F.lit("."), fraction, F.lit(" UTC"))


def try_parse_iso_local_timestamp(text: Column) -> Column:
    """Parse an ISO date or datetime as a local timestamp, ignoring its offset. Return null if invalid."""
    pattern = rf"\A({_DATE_PATTERN}(?=\z)|{_DATE_PATTERN}[T ]{_TIME_PATTERN})(?:Z|{_OFFSET_PATTERN})?\z"
    return F.when(
        ~text.startswith("0000"),
        F.regexp_extract(text, pattern, 1).try_cast("timestamp_ntz"),
    )


def format_timestamp(
    text: Column, default: Column | None = None, pattern: str = SECONDS_TIMESTAMP_FORMAT
) -> Column:
    """Reformat an ISO string with a Spark datetime `pattern`. Null or empty input uses `default`, or now if unset."""
    fallback = F.localtimestamp() if default is None else default
    local_ts = F.when(text != "", try_parse_iso_local_timestamp(text)).otherwise(
        fallback
    )
    return (
        format_to_seconds(local_ts)
        if pattern == SECONDS_TIMESTAMP_FORMAT
        else F.date_format(local_ts, pattern)
    )
