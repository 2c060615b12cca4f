"""Time conversions used by the feeds: ISO-8601 instants, epoch windows, UTC dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant with a date, a time, an optional fraction and a zone (Z or +hh:mm).
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

_SECONDS_PER_DAY = 86400


def iso_instant_seconds(text: Column) -> Column:
    """Epoch seconds of an ISO-8601 instant, fraction dropped; NULL for anything else.

    The pattern guard rejects bare dates and local times, which Spark's timestamp cast
    would otherwise accept.
    """
    parsed = F.unix_seconds(F.try_to_timestamp(text))
    return F.when(text.rlike(ISO_INSTANT_PATTERN), parsed)


def window_start(seconds: Column, width_seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``width_seconds`` holding ``seconds``."""
    return (F.floor(seconds / F.lit(width_seconds)) * F.lit(width_seconds)).cast("long")


def utc_date_text(ts: Column) -> Column:
    """The UTC calendar date of a timestamp as ``yyyy-MM-dd``, whatever the session zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(_SECONDS_PER_DAY * 1_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days).cast("string")


def processing_date_text() -> Column:
    """Today's UTC date as ``yyyy-MM-dd``; fixed for the duration of one query or micro-batch."""
    return utc_date_text(F.current_timestamp())
