"""UTC date and timestamp helpers."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000
ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?"
ISO_OFFSET = r"(Z|[+-]\d{2}(:?\d{2})?)"

type Days = date | Iterable[date]


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp)
    return F.date_from_unix_date(
        ((micros - F.pmod(micros, F.lit(DAY_MICROS))) / DAY_MICROS).cast("int")
    )


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), UTC)


def normalize_days(days: Days) -> list[date]:
    """Convert a date or an iterable of dates to a sorted, deduplicated list."""
    return [days] if isinstance(days, date) else sorted(set(days))


def is_on_days(timestamp_col: str, days: Days | None) -> Column:
    """Check whether a timestamp falls on any of the given UTC dates; ``None`` matches all rows.

    The predicate includes a plain range filter on the column, which is pushed down to the Parquet scan.
    """
    if days is None:
        return F.lit(True)
    days = normalize_days(days)
    if not days:
        return F.lit(False)
    is_in_range = (F.col(timestamp_col) >= utc_midnight(days[0])) & (
        F.col(timestamp_col) < utc_midnight(days[-1] + timedelta(1))
    )
    has_gaps = (days[-1] - days[0]).days >= len(days)
    return (
        is_in_range & to_utc_date(timestamp_col).isin(days) if has_gaps else is_in_range
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``, unaffected by daylight saving time."""
    return F.unix_micros(end) - F.unix_micros(start)


def parse_iso_time(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp with a ``T`` or space separator; return null if invalid.

    Timestamps without an offset are treated as UTC.
    """
    text = F.regexp_replace(text, r"^(.{11}\d{2}:\d{2})(?!:)", "$1:00")
    text_with_offset = F.when(text.rlike(ISO_TIME + ISO_OFFSET + r"\z"), text)
    return text_with_offset.when(
        text.rlike(ISO_TIME + r"\z"), F.concat(text, F.lit("Z"))
    ).try_cast("timestamp")
