"""Poll gaps: stretches where a feed's envelopes stopped arriving on time.

Every feed is polled at a fixed interval, so consecutive envelopes of one producer are
stamped about ``poll_seconds`` apart. A gap longer than twice the interval means the
poller or the feed stalled. Consecutive stamps come from the bucketed ordered scan, so a
producer's whole history never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.functions.jsonvalues import parse_json
from dockline.operators.ordered import previous_in_order
from dockline.operators.rows import keep_where
from dockline.plans import common
from dockline.sources.tables import read_table

STAMPS = "metadata STRUCT<producer_id: STRING, ingestion_time: BIGINT>, payload STRUCT<>"
HOUR_MS = 3_600_000


def poll_gaps(messages: DataFrame, registry: DataFrame, factor: float = 2.0) -> DataFrame:
    """``(producer_id, topic, gap_start_ms, gap_end_ms, gap_seconds, poll_seconds)`` per gap.

    Stamps are the distinct envelope ingestion times of readable messages of a registered
    producer on its own topic (copies count once). A gap is the time between two
    consecutive stamps when it exceeds ``factor`` times the producer's poll interval.
    """
    parsed = messages.withColumn("_p", parse_json(F.col("value"), STAMPS))
    readable = F.col("_p.metadata").isNotNull() & F.col("_p.payload").isNotNull()
    stamps = keep_where(
        parsed.select(
            "topic",
            F.when(readable, F.col("_p.metadata.producer_id")).alias("producer_id"),
            F.when(readable, F.col("_p.metadata.ingestion_time")).alias("stamp_ms"),
        ),
        F.col("stamp_ms").isNotNull(),
    )
    feeds = registry.select("producer_id", "topic", "poll_seconds")
    stamps = stamps.join(feeds, ["producer_id", "topic"]).where(F.col("stamp_ms").isNotNull()).distinct()
    scanned = previous_in_order(
        stamps, ["producer_id", "topic"], "stamp_ms", ["stamp_ms"], ["stamp_ms"], bucket_seconds=HOUR_MS
    )
    gap = (F.col("stamp_ms") - F.col("prev_stamp_ms")) / F.lit(1000.0)
    return scanned.where(
        F.col("prev_stamp_ms").isNotNull() & (gap > F.col("poll_seconds") * F.lit(factor))
    ).select(
        "producer_id",
        "topic",
        F.col("prev_stamp_ms").alias("gap_start_ms"),
        F.col("stamp_ms").alias("gap_end_ms"),
        gap.alias("gap_seconds"),
        "poll_seconds",
    )


def feed_poll_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps longer than twice the poll interval between a feed's consecutive envelopes."""
    return poll_gaps(common.messages(spark, folder), read_table(spark, folder, "feed_registry"))
