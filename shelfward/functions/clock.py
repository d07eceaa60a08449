"""Date arithmetic and formatting in UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfward.functions.parsing import as_column
from shelfward.runs import RUN_ID_PREFIX, in_utc

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MICROS_PER_WEEK = 7 * MICROS_PER_DAY

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def epoch_micros(moment: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch."""
    return (in_utc(moment) - _EPOCH) // timedelta(microseconds=1)


def instant(moment: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(epoch_micros(moment)))


def utc_date_literal(moment: datetime) -> Column:
    """Return the UTC date of ``moment`` as a date literal."""
    return F.date_from_unix_date(F.lit((in_utc(moment) - _EPOCH).days))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _date_from_micros(F.unix_micros(timestamp))


def next_midnight(now: Column | str) -> Column:
    """Return the first date that starts at or after ``now``."""
    return _date_from_micros(F.unix_micros(now) + (MICROS_PER_DAY - 1))


def days_until(day: Column | str, now: Column | str) -> Column:
    """Return the days from ``now`` to the start of ``day``, floored: at 08:00, today is -1 and tomorrow is 0."""
    return F.datediff(day, next_midnight(now))


def date_after_weeks(now: Column | str, weeks: Column | str) -> Column:
    """Add fractional weeks to ``now`` and return the date. The time of day can roll it over to the next day."""
    return _date_from_micros(
        F.unix_micros(now) + F.rint(as_column(weeks) * MICROS_PER_WEEK).cast("bigint")
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def month_key(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return as_column(day).cast("string").substr(1, 7)


def iso_timestamp(timestamp: Column | str) -> Column:
    """``2025-11-13T08:00:00``, followed by six decimals only if the microseconds are not zero."""
    date_str = utc_date(timestamp).cast("string")
    return F.concat(
        date_str,
        F.lit("T"),
        _format_time(timestamp, ":"),
        _format_microseconds(timestamp, "."),
    )


def run_id(timestamp: Column | str) -> Column:
    """``WD-2025-11-13-080000``: the identifier of the run at that time."""
    return F.concat(
        F.lit(RUN_ID_PREFIX),
        utc_date(timestamp).cast("string"),
        F.lit("-"),
        _format_time(timestamp),
    )


def file_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp for use in file names, e.g. ``20251113_080000``."""
    date_str = F.replace(utc_date(timestamp).cast("string"), F.lit("-"))
    return F.concat(date_str, F.lit("_"), _format_time(timestamp))


def run_key(timestamp: Column | str) -> Column:
    """Build the ``Run.key`` of an unlabelled run at the given timestamp."""
    return F.concat(file_timestamp(timestamp), _format_microseconds(timestamp, "_"))


def _date_from_micros(micros: Column) -> Column:
    midnight_micros = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))


def _format_time(timestamp: Column | str, separator: str = "") -> Column:
    # Avoid date_format, which uses the session time zone.
    seconds = (
        F.pmod(F.unix_micros(timestamp), F.lit(MICROS_PER_DAY)) / MICROS_PER_SECOND
    )
    fields = (
        F.floor(seconds / 3600),
        F.floor(seconds / 60) % 60,
        F.floor(seconds) % 60,
    )
    return F.concat_ws(
        separator, *(F.lpad(field.cast("string"), 2, "0") for field in fields)
    )


def _format_microseconds(timestamp: Column | str, separator: str) -> Column:
    micros = F.pmod(F.unix_micros(timestamp), F.lit(MICROS_PER_SECOND))
    digits = F.lpad(micros.cast("string"), 6, "0")
    return F.when(micros == 0, "").otherwise(F.concat(F.lit(separator), digits))
