"""Narrowing of JSON numbers read by the feed decoders.

Feeds send counts and flags as JSON numbers. The decoders read them as DOUBLE so that
text, ``null`` and absent values all arrive as NULL, then narrow them here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def count_to_int(value: Column) -> Column:
    """A DOUBLE count truncated toward zero to INT; NULL when absent, NaN or out of range."""
    return value.try_cast("int")


def flag_equals_one(value: Column) -> Column:
    """True only for a flag equal to 1; NULL stays NULL."""
    return value == F.lit(1.0)


def parse_json(value: Column, schema: str | StructType) -> Column:
    """``value`` read as one JSON object of ``schema``; NULL unless the whole text is valid JSON.

    Single quotes and NaN are not JSON. The text is read as the first of two elements of an array
    whose second one is a marker, so that anything behind the object makes it invalid.
    """
    kind = schema if isinstance(schema, str) else schema.simpleString()
    kind = kind[7:-1] if kind.lower().startswith("struct<") else kind
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    elements = F.from_json(F.concat(F.lit("["), value, F.lit(',{"end_":true}]')), f"array<struct<{kind}, end_: BOOLEAN>>", options)
    whole = lambda e: F.when((F.size(e) == 2) & F.get(e, F.lit(1))["end_"], F.get(e, F.lit(0)))
    # The inner function reads the parsed array twice without parsing twice.
    return F.element_at(F.transform(F.array(elements), whole), 1)


def json_text(value: Column) -> Column:
    """The text in ``value``, a field read as VARIANT; NULL when it was sent as anything but text."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
