"""Following polls to the bus, and the stations that each round of polls reports.

Both read the metadata of envelopes: which producer made a message, and when it wrapped the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.functions.jsonvalues import json_text, parse_json
from dockline.plans import common
from dockline.sources.tables import read_table

STATIONS = "data: STRUCT<stations: ARRAY<STRUCT<station_id: STRING>>>, network: STRUCT<stations: ARRAY<STRUCT<id: STRING>>>"


def stamped_messages(messages: DataFrame, payload: str = "") -> DataFrame:
    """Readable ``messages`` with ``producer_id``, ``ingested_ms`` and the fields of ``payload``.

    Left out are values that aren't valid JSON or lack a producer or a numeric ingestion time.
    """
    parsed = parse_json(F.col("value"), f"metadata STRUCT<producer_id: VARIANT, ingestion_time: DOUBLE>, payload STRUCT<{payload}>")
    fields = F.struct(
        json_text(F.col("p.metadata.producer_id")).alias("producer_id"), F.col("p.metadata.ingestion_time").alias("ingested_ms"), F.col("p.payload").alias("payload")
    )
    staged = messages.select("topic", "kafka_ts", parsed.alias("p"))
    sound = F.col("p.metadata.ingestion_time").isNotNull() & F.schema_of_variant("p.metadata.producer_id").isNotNull()
    # The generator keeps later filters above the parse.
    return staged.select("topic", "kafka_ts", F.explode(F.when(sound, F.array(fields))).alias("m")).select("topic", "kafka_ts", "m.*")


def trace_polls(polls: DataFrame, registry: DataFrame, messages: DataFrame) -> DataFrame:
    """Per successful poll of an enabled feed the ``deliveries`` of its answer on the bus, 0 for a lost one.

    A message delivers a poll if it is on the feed's topic, names its producer and was wrapped within one
    poll interval from the request on. Time is cut into pieces as long as each feed's interval, so a poll
    is compared with the messages of two pieces only.
    """
    feeds = registry.where("enabled").select("producer_id", "topic", (F.col("poll_seconds") * 1000).alias("interval"))
    good = polls.where("http_status = 200 and length(body) > 0").select("producer_id", "requested_at").distinct()
    good = good.join(feeds, "producer_id").withColumn("from_ms", F.unix_micros("requested_at") / 1000)
    piece = lambda ms: F.floor(F.col(ms) / F.col("interval"))
    asked = good.withColumn("piece", F.explode(F.array(piece("from_ms"), piece("from_ms") + 1)))

    sent = stamped_messages(messages).groupBy("topic", "producer_id", "ingested_ms").agg(F.count("*").alias("rows"), F.min("kafka_ts").alias("first"))
    sent = sent.join(feeds, ["topic", "producer_id"]).withColumn("piece", piece("ingested_ms")).drop("topic", "interval")
    inside = (F.col("ingested_ms") >= F.col("from_ms")) & (F.col("ingested_ms") < F.col("from_ms") + F.col("interval"))
    found = asked.join(sent, ["producer_id", "piece"]).where(inside)
    found = found.groupBy("producer_id", "requested_at").agg(F.sum("rows").alias("deliveries"), F.min("first").alias("first_arrival"))
    delay = (F.unix_micros("first_arrival") - F.unix_micros("requested_at")) / 1000
    return good.select("producer_id", "requested_at").join(found, ["producer_id", "requested_at"], "left").select(
        "producer_id", "requested_at", F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"), "first_arrival", (F.round(delay) / 1000).alias("delay_seconds")
    )


def trace_polls_to_bus(spark: SparkSession, folder: str) -> DataFrame:
    """Every successful poll with the messages that carry its answer."""
    return trace_polls(read_table(spark, folder, "http_polls"), read_table(spark, folder, "feed_registry"), common.messages(spark, folder))


def missing_stations(messages: DataFrame, registry: DataFrame, roster: DataFrame) -> DataFrame:
    """Per enabled feed and round of polls how many stations of ``roster`` were expected, reported and missing.

    A round is one poll interval of the feed, by the time at which messages were wrapped. ``unlisted`` are
    reported stations that the roster lacks. A message without a station array reports none.
    """
    feeds = registry.where("enabled").select("producer_id", "topic", "poll_seconds", "network_id")
    listed = roster.select("network_id", "station_id").distinct()
    expected = feeds.join(listed, "network_id").groupBy("producer_id").agg(F.count("*").alias("expected"))

    ids = F.coalesce(F.col("payload.data.stations.station_id"), F.col("payload.network.stations.id"), F.array())
    rounds = stamped_messages(messages, STATIONS).select("topic", "producer_id", "ingested_ms", F.array_distinct(ids).alias("ids")).join(feeds, ["topic", "producer_id"])
    start = (F.floor(F.col("ingested_ms") / 1000 / F.col("poll_seconds")) * F.col("poll_seconds")).cast("long")
    seen = rounds.select("producer_id", "network_id", start.alias("round_start"), F.explode_outer("ids").alias("station_id")).distinct()
    known = seen.join(listed.withColumn("listed", F.lit(True)), ["network_id", "station_id"], "left")
    counts = known.groupBy("producer_id", "round_start").agg(
        F.count("listed").alias("reported"), F.count_if(F.col("station_id").isNotNull() & F.col("listed").isNull()).alias("unlisted")
    )
    every = F.coalesce("expected", F.lit(0)).cast("long")
    return counts.join(expected, "producer_id", "left").select(
        "producer_id", "round_start", every.alias("expected"), "reported", (every - F.col("reported")).alias("missing"), "unlisted"
    )


def probe_missing_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Every round of every feed against the operator's roster of stations in service."""
    return missing_stations(common.messages(spark, folder), read_table(spark, folder, "feed_registry"), read_table(spark, folder, "station_roster"))
