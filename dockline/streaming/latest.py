"""Streaming newest record per station, per window, and the snapshot upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockline.operators.decode import decode_flat_records
from dockline.operators.latest import newest_per_key
from dockline.schemas import KEYED_RECORD_COLUMNS, RECORD_COLUMNS
from dockline.sinks.files import ensure_commit_table, last_batch, latest_version, write_version
from dockline.streaming.common import with_trigger



def newest_per_station_stream(records: DataFrame) -> DataFrame:
    """Streaming newest record per station; valid in complete or update mode.

    No watermark applies, so no row is ever dropped; the state holds one row per station.
    """
    return newest_per_key(records, ["station_id"], ["last_updated"], KEYED_RECORD_COLUMNS)


def start_latest_per_station(
    record_messages: DataFrame,
    checkpoint: str,
    query_name: str | None = None,
    sink: str = "memory",
    path: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Maintain the newest flat record per station in complete mode.

    With ``sink="memory"`` the result is the in-memory table ``query_name``; with
    ``sink="parquet"`` each trigger publishes the whole result as a new committed version
    under ``path`` (read it with ``read_snapshot``).
    """
    newest = newest_per_station_stream(decode_flat_records(record_messages))
    writer = newest.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    if sink == "memory":
        writer = writer.format("memory").queryName(query_name or "latest_per_station")
    else:
        ensure_commit_table(record_messages.sparkSession, path)
        writer = writer.foreachBatch(lambda batch, batch_id: write_version(batch, path, batch_id))
    return with_trigger(writer, trigger).start()


def windowed_newest_stream(
    records: DataFrame,
    watermark: str | None = "10 minutes",
    width: str = "10 minutes",
) -> DataFrame:
    """Newest record per station and tumbling window, on event time ``last_updated``.

    The watermark is set before the window is derived, so the window carries it: state for
    a window is evicted once the watermark passes its end, and later rows for it are
    dropped as late. ``watermark=None`` keeps every window and accepts every row.
    """
    timed = records.where(F.col("last_updated").isNotNull()).withColumn(
        "event_time", F.timestamp_seconds("last_updated")
    )
    if watermark:
        timed = timed.withWatermark("event_time", watermark)
    grouped = timed.groupBy(F.window("event_time", width).alias("window"), "station_id")
    newest = grouped.agg(
        F.max(F.struct(*[F.col(c) for c in ["last_updated"] + [x for x in RECORD_COLUMNS if x not in ("last_updated", "station_id")]])).alias("_n")
    )
    return newest.select(
        F.unix_seconds(F.col("window.start")).alias("window_start"),
        *[F.col(c) if c == "station_id" else F.col(f"_n.{c}").alias(c) for c in RECORD_COLUMNS],
    )


def start_latest_per_window(
    record_messages: DataFrame,
    path: str,
    checkpoint: str,
    watermark: str = "10 minutes",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each closed window's newest records as Parquet once the watermark passes it."""
    out = windowed_newest_stream(decode_flat_records(record_messages), watermark)
    writer = (
        out.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start()


def merge_snapshot(snapshot: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The snapshot after applying ``batch``: per station the newer of the two rows.

    Rows without a station id are skipped. Applying the same batch twice changes nothing.
    """
    incoming = batch.where(F.col("station_id").isNotNull()).select(*KEYED_RECORD_COLUMNS)
    both = incoming if snapshot is None else snapshot.select(*KEYED_RECORD_COLUMNS).unionByName(incoming)
    return newest_per_key(both, ["station_id"], ["last_updated"], KEYED_RECORD_COLUMNS)


def upsert_batch(batch: DataFrame, batch_id: int, root: str, query: str = "") -> None:
    """Merge one micro-batch of flat records into the snapshot table under ``root``.

    Each merge writes a new committed snapshot version; a batch that
    ``query`` has committed before (a replay after a restart) is skipped.
    """
    spark = batch.sparkSession
    if batch_id <= last_batch(spark, root, query):
        return
    last = latest_version(spark, root)
    previous = None if last is None else spark.read.parquet(last[1])
    merged = merge_snapshot(previous, decode_flat_records(batch))
    write_version(merged, root, batch_id, name="snapshot", query=query)


def start_snapshot_upsert(
    record_messages: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert each micro-batch of flat records into the station snapshot under ``root``."""
    ensure_commit_table(record_messages.sparkSession, root)
    writer = record_messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: upsert_batch(df, bid, root, query=checkpoint)
    )
    return with_trigger(writer, trigger).start()


def read_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed station snapshot under ``root``."""
    last = latest_version(spark, root)
    return None if last is None else spark.read.parquet(last[1])
