"""Streaming station marts over the three city feeds, and the late-row side output."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockline.operators import decode as d
from dockline.operators.latest import newest_per_key
from dockline.schemas import CITYBIKES_TOPICS, RECORD_COLUMNS
from dockline.sinks.files import ensure_commit_table, write_batch_folder, write_mart_csv
from dockline.streaming.common import with_trigger

PROGRESS_SCHEMA = "batch_id BIGINT, max_event_seconds BIGINT, state_path STRING"


def city_feed_records(flat_messages: DataFrame, bus_messages: DataFrame, on_error: str = "drop") -> list[DataFrame]:
    """The three city feeds as station-record streams: flat records and both CityBikes topics."""
    flat = d.decode_flat_records(flat_messages)
    cities = [
        d.decode_messages(
            bus_messages.where(F.col("topic") == topic), d.CITYBIKES_RECORD_ROUTES, d.RECORD, on_error
        )
        for topic in CITYBIKES_TOPICS
    ]
    return [flat] + cities


def windowed_mart_stream(feeds: list[DataFrame], watermark: str = "10 minutes") -> DataFrame:
    """Newest record per station and ten-minute window over several feeds.

    Each feed gets its own watermark before the union, so a lagging city is not dropped
    by the pace of the fastest one; the query follows the slowest feed.
    """
    parts = []
    for feed in feeds:
        timed = feed.where(F.col("last_updated").isNotNull()).withColumn(
            "event_time", F.timestamp_seconds("last_updated")
        )
        parts.append(timed.withWatermark("event_time", watermark).select(*RECORD_COLUMNS, "event_time"))
    stacked = reduce(DataFrame.unionByName, parts)
    rest = [c for c in RECORD_COLUMNS if c not in ("last_updated", "station_id")]
    newest = stacked.groupBy(F.window("event_time", "10 minutes").alias("window"), "station_id").agg(
        F.max(F.struct("last_updated", *rest)).alias("_n")
    )
    return newest.select(
        *[F.col(c) if c == "station_id" else F.col(f"_n.{c}").alias(c) for c in RECORD_COLUMNS]
    )


def start_mart_overwrite(
    feeds: list[DataFrame], path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Update-mode mart: each micro-batch's changed windows become the current CSV mart.

    Each batch is published as a new committed version under ``path``; readers take the
    newest one (``sinks.files.latest_batch_path``). A batch without rows publishes nothing.
    """
    mart = windowed_mart_stream(feeds)
    writer = (
        mart.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_mart_csv(batch, path, batch_id, publish_empty=False))
    )
    return with_trigger(writer, trigger).start()


def start_mart_batch_folders(
    feeds: list[DataFrame], root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Update-mode mart writing one CSV folder per micro-batch plus a commit table.

    Readers take the newest committed folder, so they never read a half-written mart.
    """
    mart = windowed_mart_stream(feeds)
    writer = (
        mart.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_batch_folder(batch, root, batch_id))
    )
    return with_trigger(writer, trigger).start()


# ------------------------------------------------------------------ late-row side output


def _last_progress(spark: SparkSession, root: str):
    log = spark.read.schema(PROGRESS_SCHEMA).parquet(f"{root}/_progress")  # made when the job starts
    row = log.agg(F.max(F.struct("batch_id", "max_event_seconds", "state_path")).alias("p")).first()
    return None if row is None or row["p"] is None else row["p"]


def _fresh(path: str) -> str:
    import uuid

    return f"{path}/run={uuid.uuid4().hex[:12]}"


def late_rows_batch(
    records: DataFrame, batch_id: int, root: str, delay_seconds: int = 600, width_seconds: int = 600
) -> None:
    """One micro-batch of the windowed newest-record job with an explicit watermark.

    The watermark is the greatest event time of earlier batches minus ``delay_seconds``.
    A row whose window ended at or before the watermark is late: it goes to the side
    table ``<root>/late`` instead of the aggregation. Other rows update the open windows;
    windows that close under the new watermark move to ``<root>/closed``. Each batch
    writes a new state version and commits it last, so a replayed batch is skipped.
    """
    spark = records.sparkSession
    root = root.rstrip("/")
    last = _last_progress(spark, root)
    if last is not None and batch_id <= last["batch_id"]:
        return
    prev_max = None if last is None else last["max_event_seconds"]
    timed = records.where(F.col("last_updated").isNotNull()).withColumn(
        "window_start", (F.floor(F.col("last_updated") / width_seconds) * width_seconds).cast("long")
    )
    window_end = F.col("window_start") + F.lit(width_seconds)
    if prev_max is None:
        late_cond = F.lit(False)
    else:
        late_cond = window_end <= F.lit(prev_max - delay_seconds)
    timed = timed.withColumn("_late", late_cond).persist()
    try:
        timed.where("_late").select(F.lit(batch_id).alias("batch_id"), *RECORD_COLUMNS).write.mode(
            "append"
        ).parquet(f"{root}/late")
        on_time = timed.where(~F.col("_late")).select("window_start", *RECORD_COLUMNS)
        batch_max = timed.agg(F.max("last_updated")).first()[0]
        known = [x for x in (prev_max, batch_max) if x is not None]
        new_max = max(known) if known else None
        state = on_time
        if last is not None and last["state_path"]:
            state = spark.read.parquet(last["state_path"]).unionByName(on_time)
        newest = newest_per_key(state, ["window_start", "station_id"], ["last_updated"], ["window_start"] + RECORD_COLUMNS)
        watermark = None if new_max is None else new_max - delay_seconds
        closes = F.lit(False) if watermark is None else (F.col("window_start") + width_seconds <= F.lit(watermark))
        newest = newest.withColumn("_closed", closes).persist()
        newest.where("_closed").drop("_closed").withColumn("batch_id", F.lit(batch_id)).write.mode(
            "append"
        ).parquet(f"{root}/closed")
        state_path = _fresh(f"{root}/state/batch_id={batch_id}")
        newest.where(~F.col("_closed")).drop("_closed").write.mode("errorifexists").parquet(state_path)
        newest.unpersist()
        spark.createDataFrame(
            [(batch_id, new_max, state_path)], PROGRESS_SCHEMA
        ).write.mode("append").parquet(f"{root}/_progress")
    finally:
        timed.unpersist()


def start_late_rows(
    record_messages: DataFrame,
    root: str,
    checkpoint: str,
    delay_seconds: int = 600,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Windowed newest records per station with late rows kept in a side table."""
    ensure_commit_table(record_messages.sparkSession, root, PROGRESS_SCHEMA, "_progress")
    writer = record_messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: late_rows_batch(d.decode_flat_records(df), bid, root, delay_seconds)
    )
    return with_trigger(writer, trigger).start()


def read_late_rows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/late")
