"""Streaming decoders: station records appended as messages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dockline.operators import decode as d
from dockline.streaming.common import with_trigger


def start_citybikes_records(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    on_error: str = "fail",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Decode CityBikes messages into station records appended as Parquet.

    ``on_error="drop"`` skips bad messages; the default stops the query on the first one.
    """
    records = d.decode_messages(messages, d.CITYBIKES_RECORD_ROUTES, d.RECORD, on_error)
    writer = (
        records.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start()
