"""Column-expression helpers: JSON values, times, CSV text and envelopes.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own SQL functions,
so it stays inside whole-stage code generation and works on streams as on batches.
"""
from dockline.functions.envelope import envelope_text, json_quoted
from dockline.functions.jsonvalues import count_to_int, flag_equals_one
from dockline.functions.timeparse import (
    ISO_INSTANT_PATTERN,
    iso_instant_seconds,
    utc_date_text,
    window_start,
)

__all__ = [
    "ISO_INSTANT_PATTERN",
    "count_to_int",
    "envelope_text",
    "flag_equals_one",
    "iso_instant_seconds",
    "json_quoted",
    "utc_date_text",
    "window_start",
]
