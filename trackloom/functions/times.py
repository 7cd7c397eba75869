"""Timestamp parsing and formatting, independent of the session and system time zones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackloom.conventions import MS_PER_DAY

# The first and last millisecond of the years 1 to 9999.
_MIN_EPOCH_MS = -62_135_596_800_000
_MAX_EPOCH_MS = 253_402_300_799_999

# Epoch days for 2020-01-01 and 2070-01-01. Out-of-range dates share a boundary partition instead of creating one each.
_FIRST_FILING_DAY = 18_262
_LAST_FILING_DAY = 36_525

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ZONELESS = rf"\A{_DATE}(?:[ T]{_TIME_OF_DAY}(?:\.\d{{3}})?)?\z"
_ZONED = rf"\A{_DATE}[ T]{_TIME_OF_DAY}(?:\.\d{{3}})?(?:Z|[+-]\d\d:\d\d)\z"
_RECORD_TIME = rf"\A{_DATE}(?= {_TIME_OF_DAY}\.\d{{3}}\z)"


def epoch_ms(instant: datetime) -> int:
    """Convert a Python datetime to epoch milliseconds."""
    return round(instant.timestamp() * 1000)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_millis(instant) / MS_PER_DAY).cast("int")
    )


def parse_instant(text: Column, zone_offset_ms: int) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm:ss[.SSS][zone]]`` into epoch milliseconds. Return null for other formats.

    The separator may be a space or ``T``. Text without a time zone is interpreted at ``zone_offset_ms`` from UTC.
    """
    utc_text = F.concat(
        text, F.when(F.length(text) == len("yyyy-MM-dd"), "T00:00:00Z").otherwise("Z")
    )
    return F.when(
        text.rlike(_ZONELESS),
        F.unix_millis(utc_text.try_cast("timestamp_ltz")) - zone_offset_ms,
    ).when(text.rlike(_ZONED), F.unix_millis(text.try_cast("timestamp_ltz")))


def format_instant(instant_ms: Column, offset_ms: int) -> Column:
    """Format ``instant_ms + offset_ms`` as ``yyyy-MM-dd HH:mm:ss.SSS``. Return null outside the years 1 to 9999."""
    # Casting to string trims trailing zeros from the fraction; the extra microsecond preserves them.
    origin = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00.000001'")
    formatted = F.timestamp_add("MILLISECOND", instant_ms + offset_ms, origin).cast(
        "string"
    )
    return F.when(
        instant_ms.between(_MIN_EPOCH_MS - offset_ms, _MAX_EPOCH_MS - offset_ms),
        F.substring(formatted, 1, 23),
    )


def record_day(time_text: Column) -> Column:
    """Return the date of a record's ``#time``, or null unless it is a valid ``yyyy-MM-dd HH:mm:ss.SSS`` timestamp."""
    return F.regexp_extract(time_text, _RECORD_TIME, 0).try_cast("date")


def partition_epoch_day(epoch_day: Column) -> Column:
    """Clamp a producer-reported epoch day to the partition range, to limit the number of partitions."""
    return F.greatest(
        F.lit(_FIRST_FILING_DAY), F.least(epoch_day, F.lit(_LAST_FILING_DAY))
    )


def filing_day(day: Column) -> Column:
    """Apply :func:`partition_epoch_day` to a date, preserving nulls."""
    return F.when(
        day.isNotNull(), F.date_from_unix_date(partition_epoch_day(F.unix_date(day)))
    )
