"""UTC timestamp arithmetic in integer microseconds, independent of the session time zone.

A day is always 24 hours. Durations are plain integers, such as ``15 * MINUTE``.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

TimestampLike = datetime | Column | str
"""A timezone-aware datetime, a timestamp column, or the name of a timestamp column."""

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_ISO_WITH_ZONE = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
# Also matches less common formats: omitted seconds or minutes, a decimal comma, or no dashes and colons.
_ANY_ISO_WITH_ZONE = r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](?<fraction>\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)\z"


def to_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are rejected to avoid assuming a time zone."""
    if moment.tzinfo is None:
        raise ValueError(f"The time {moment} needs a time zone")
    return moment.astimezone(timezone.utc)


def format_run_stamp(moment: datetime) -> str:
    """The text that names a run in folders and report ids, such as ``2026-05-25_06-00-00``."""
    return to_utc(moment).strftime("%Y-%m-%d_%H-%M-%S")


def to_epoch_micros(moment: TimestampLike) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    if isinstance(moment, datetime):
        return F.lit((to_utc(moment) - _EPOCH) // timedelta(microseconds=1))
    return F.unix_micros(moment)


def timestamp_literal(moment: datetime) -> Column:
    """Create a timestamp literal from a timezone-aware datetime."""
    return F.timestamp_micros(to_epoch_micros(moment))


def add_micros(moment: TimestampLike, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to ``moment``."""
    return F.timestamp_micros(to_epoch_micros(moment) + micros)


def subtract_days(moment: TimestampLike, days: Column | int) -> Column:
    """Subtract the given number of days from ``moment``."""
    return add_micros(moment, days * -DAY)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards negative infinity. The divisor must be positive."""
    divisor = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def elapsed_micros(start: TimestampLike, end: TimestampLike) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return to_epoch_micros(end) - to_epoch_micros(start)


def elapsed_units(start: TimestampLike, end: TimestampLike, unit: int) -> Column:
    """Return the units elapsed from ``start`` to ``end``, rounded down: -1 hour is -1 day, not 0."""
    return floor_div(elapsed_micros(start, end), unit)


def time_bucket(moment: TimestampLike, width: Column | int) -> Column:
    """Return the index of the epoch-aligned time bucket containing ``moment``."""
    return floor_div(to_epoch_micros(moment), width)


def utc_date(moment: TimestampLike) -> Column:
    """Return the calendar date in UTC."""
    return F.date_from_unix_date(time_bucket(moment, DAY).cast("int"))


def utc_month(moment: TimestampLike) -> Column:
    """Return the calendar month in UTC, such as ``2026-03``."""
    return F.substring(utc_date(moment).cast("string"), 1, 7)


def iso_text(moment: TimestampLike) -> Column:
    """Format a timestamp as ISO-8601, such as ``2026-01-31T08:05:09.120000+00:00``, omitting a zero fraction."""
    truncated_ts = F.timestamp_add(
        "SECOND", time_bucket(moment, SECOND), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    micros = F.pmod(to_epoch_micros(moment), F.lit(SECOND))
    fraction_digits = F.when(micros > 0, F.lpad(micros.cast("string"), 6, "0"))
    formatted_ts = F.concat_ws(
        ".",
        F.replace(truncated_ts.cast("string"), F.lit(" "), F.lit("T")),
        fraction_digits,
    )
    return F.when(micros.isNotNull(), F.concat(formatted_ts, F.lit("+00:00")))


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 timestamp ending in ``Z`` or a UTC offset, returning null for any other input."""
    standard_match = F.regexp_extract(text, _ISO_WITH_ZONE, 0)
    fallback_match = F.regexp_extract(text, _ANY_ISO_WITH_ZONE, 0)
    reformatted = F.regexp_replace(
        fallback_match, _ANY_ISO_WITH_ZONE, "$1-$2-$3T$4:$5:$6.${fraction}0$8"
    )
    return F.coalesce(
        standard_match.try_cast("timestamp"),
        F.regexp_replace(reformatted, r":(?!\d)", ":00").try_cast("timestamp"),
    )


def parse_run_stamp(text: Column) -> Column:
    """Parse a :func:`format_run_stamp` string into a timestamp, returning null if it cannot be parsed."""
    return parse_iso(F.regexp_replace(text, r"_(\d\d)-(\d\d)-(\d\d)\z", "T$1:$2:$3Z"))
