"""The message envelope the poller wraps around every feed body."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_quoted(text: Column) -> Column:
    """``text`` as a JSON string literal, quotes and escapes included; ``null`` for NULL."""
    return F.regexp_extract(F.to_json(F.array(text)), r"^\[(.*)\]$", 1)


def envelope_text(
    producer_id: Column,
    size: Column,
    message_id: Column,
    ingestion_time: Column,
    body: Column,
) -> Column:
    """The envelope text: metadata keys in fixed order, one space after each colon and comma.

    The body is spliced in verbatim, neither quoted nor validated; an empty or NULL body is
    written as ``null`` so the envelope stays well-formed.
    """
    payload = F.when(F.coalesce(F.length(body), F.lit(0)) == 0, F.lit("null")).otherwise(body)
    return F.concat(
        F.lit('{"metadata": {"producer_id": '),
        json_quoted(producer_id),
        F.lit(', "size": '),
        size.cast("string"),
        F.lit(', "message_id": '),
        json_quoted(message_id),
        F.lit(', "ingestion_time": '),
        ingestion_time.cast("string"),
        F.lit('}, "payload": '),
        payload,
        F.lit("}"),
    )
