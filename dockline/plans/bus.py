"""Jobs over the raw message bus: envelopes, health, delivery lag, copies, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.functions.jsonvalues import json_text, parse_json
from dockline.operators import decode as d
from dockline.operators.rows import keep_where
from dockline.plans import common
from dockline.schemas import CITYBIKES_TOPICS, GBFS_INFORMATION_TOPIC, GBFS_STATUS_TOPIC
from dockline.sources.tables import read_table

# Envelope metadata with the payload kept only as "is it an object"; text fields keep their JSON type.
ENVELOPE_METADATA = (
    "metadata STRUCT<producer_id: VARIANT, size: BIGINT, message_id: VARIANT, ingestion_time: BIGINT>, "
    "payload STRUCT<>"
)
# Envelope with both station arrays reduced to element text, for counting.
ENVELOPE_SHAPE = (
    "metadata STRUCT<producer_id: STRING>, "
    "payload STRUCT<data: STRUCT<stations: ARRAY<STRING>>, network: STRUCT<stations: ARRAY<STRING>>>"
)
NETWORK_ENVELOPE = (
    "metadata STRUCT<ingestion_time: BIGINT>, "
    "payload STRUCT<network: STRUCT<id: STRING, name: STRING, company: ARRAY<STRING>, "
    "location: STRUCT<city: STRING, country: STRING>, stations: ARRAY<STRING>>>"
)

LATE_AFTER_SECONDS = 60


def _parsed(msgs: DataFrame, schema: str) -> DataFrame:
    """``msgs`` with the envelope parsed once into the column ``_p``."""
    return msgs.withColumn("_p", parse_json(F.col("value"), schema))


def _readable(parsed) -> F.Column:
    return parsed["metadata"].isNotNull() & parsed["payload"].isNotNull()


def envelope_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's envelope metadata, and whether its key matches its message id."""
    msgs = _parsed(common.messages(spark, folder), ENVELOPE_METADATA)
    parsed = F.col("_p")
    ok = F.coalesce(_readable(parsed), F.lit(False))
    meta = parsed["metadata"]

    def field(name: str) -> F.Column:
        return F.when(ok, json_text(meta[name]) if name in ("producer_id", "message_id") else meta[name])

    return msgs.select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        ok.alias("parsed"),
        field("producer_id").alias("producer_id"),
        field("size").alias("size"),
        field("message_id").alias("message_id"),
        field("ingestion_time").alias("ingestion_time"),
        F.char_length("value").alias("payload_chars"),
        (F.col("message_key") == field("message_id")).alias("key_matches"),
    )


def feed_health_per_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: delivered messages that are missing, unreadable, copies, misattributed or empty."""
    msgs = common.messages(spark, folder)
    producers = (
        read_table(spark, folder, "feed_registry")
        .groupBy("topic")
        .agg(F.collect_set("producer_id").alias("_producers"))
    )
    msgs = _parsed(msgs, ENVELOPE_SHAPE)
    parsed = F.col("_p")
    stations = F.coalesce(
        parsed["payload"]["data"]["stations"], parsed["payload"]["network"]["stations"]
    )
    rows = msgs.select(
        "topic",
        "message_key",
        # Copies are recognised by key and a digest of the value, so the shuffle that
        # finds them carries 32 bytes per message instead of the message itself.
        F.sha2(F.col("value"), 256).alias("_digest"),
        F.col("value").isNull().alias("_null"),
        F.coalesce(_readable(parsed), F.lit(False)).alias("_readable"),
        parsed["metadata"]["producer_id"].alias("_producer"),
        F.size(stations).alias("_elements"),
    ).join(producers, "topic", "left")
    per_row = rows.select(
        "topic",
        "message_key",
        "_digest",
        "_null",
        (~F.col("_null") & ~F.col("_readable")).alias("_unreadable"),
        (
            F.col("_readable")
            & ~F.coalesce(F.array_contains(F.col("_producers"), F.col("_producer")), F.lit(False))
        ).alias("_wrong"),
        (F.col("_readable") & (F.col("_elements") == 0)).alias("_empty"),
        F.when(F.col("_readable") & (F.col("_elements") > 0), F.col("_elements")).otherwise(0).alias("_n"),
    )
    # One scan and one shuffle: rows are first folded per (topic, key, digest), the group
    # of a message and its copies, carrying the per-row counts; the second fold per topic
    # sums them and counts every row beyond the first of a keyed group as a copy.
    per_message = per_row.groupBy("topic", "message_key", "_digest").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if("_null").alias("_null"),
        F.count_if("_unreadable").alias("_unreadable"),
        F.count_if("_wrong").alias("_wrong"),
        F.count_if("_empty").alias("_empty"),
        F.sum("_n").alias("_n"),
    )
    counts = per_message.groupBy("topic").agg(
        F.sum("_rows").alias("messages"),
        F.sum("_null").alias("null_values"),
        F.sum("_unreadable").alias("unreadable"),
        F.sum(F.when(F.col("message_key").isNotNull(), F.col("_rows") - 1).otherwise(0)).alias("copies"),
        F.sum("_wrong").alias("wrong_producer"),
        F.sum("_empty").alias("empty_stations"),
        F.sum("_n").alias("station_elements"),
    )
    return counts.select(
        "topic",
        *[F.col(c).cast("long") for c in ("messages", "null_values", "unreadable", "copies",
                                          "wrong_producer", "empty_stations", "station_elements")],
    )


# The drop-mode decoder that checks each topic.
QUARANTINE_ROUTES = {
    GBFS_STATUS_TOPIC: d.GBFS_STATUS_ROUTES,
    GBFS_INFORMATION_TOPIC: d.GBFS_INFORMATION_ROUTES,
    CITYBIKES_TOPICS[0]: d.CITYBIKES_RECORD_ROUTES,
    CITYBIKES_TOPICS[1]: d.CITYBIKES_RECORD_ROUTES,
}


def quarantine(messages: DataFrame, routes_by_topic: dict = QUARANTINE_ROUTES) -> DataFrame:
    """Messages the drop-mode decoders reject, with the first reason that applies.

    One pass: each message is parsed once, with the schema of its own topic's decoder.
    """
    topics = list(routes_by_topic)
    staged = messages.where(F.col("topic").isin(*topics)).select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        "value",
        *[
            F.when(F.col("topic") == t, d.parse_envelopes(F.col("value"), routes)).alias(f"_p{i}")
            for i, (t, routes) in enumerate(routes_by_topic.items())
        ],
    )
    reason = None
    for i, (t, routes) in enumerate(routes_by_topic.items()):
        r = d.quarantine_reason(F.col("value"), routes, F.col(f"_p{i}"))
        reason = F.when(F.col("topic") == t, r) if reason is None else reason.when(F.col("topic") == t, r)
    classified = staged.select("topic", "kafka_partition", "kafka_offset", reason.alias("reason"), "value")
    return keep_where(classified, F.col("reason").isNotNull())


def decode_errors_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of the four core topics that the decoders set aside, with its reason."""
    return quarantine(common.messages(spark, folder, list(QUARANTINE_ROUTES)))


def _lower_percentile(col: str, q: float) -> F.Column:
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY {col})")


def feed_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: delay from envelope stamping to bus arrival (p50, p99, max) and late count."""
    msgs = _parsed(common.messages(spark, folder), "metadata STRUCT<ingestion_time: DOUBLE>, payload STRUCT<>")
    parsed = F.col("_p")
    stamped = msgs.select(
        "topic",
        F.when(_readable(parsed), parsed["metadata"]["ingestion_time"]).alias("_ingested_ms"),
        F.unix_millis("kafka_ts").alias("_arrived_ms"),
    )
    stamped = keep_where(stamped, F.col("_ingested_ms").isNotNull() & ~F.isnan("_ingested_ms"))
    lagged = stamped.select(
        "topic", ((F.col("_arrived_ms") - F.col("_ingested_ms")) / F.lit(1000.0)).alias("lag")
    )
    return lagged.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        _lower_percentile("lag", 0.5).cast("double").alias("p50_lag"),
        _lower_percentile("lag", 0.99).cast("double").alias("p99_lag"),
        F.max("lag").alias("max_lag"),
        F.count_if(F.col("lag") > LATE_AFTER_SECONDS).alias("late_messages"),
    )


def first_arrivals(df: DataFrame, identity: list[str]) -> DataFrame:
    """One row per group of equal ``identity`` columns: its first arrival and copy count.

    The first arrival has the smallest ``(kafka_partition, kafka_offset)``. NULLs in the
    identity columns compare equal.
    """
    first = F.min(F.struct("kafka_partition", "kafka_offset", "kafka_ts")).alias("_first")
    return df.groupBy(*identity).agg(first, F.count(F.lit(1)).alias("copies")).select(
        *identity,
        F.col("_first.kafka_partition").alias("kafka_partition"),
        F.col("_first.kafka_offset").alias("kafka_offset"),
        F.col("_first.kafka_ts").alias("kafka_ts"),
        F.col("copies").cast("long"),
    )


def message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Bus messages with redelivered copies removed, keeping each first arrival."""
    msgs = common.messages(spark, folder).where(F.col("message_key").isNotNull())
    out = first_arrivals(msgs, ["topic", "message_key", "value"])
    return out.select("topic", "message_key", "kafka_partition", "kafka_offset", "kafka_ts", "value", "copies")


def flat_record_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Flat station records with redelivered copies removed, keeping each first arrival."""
    out = first_arrivals(read_table(spark, folder, "station_records"), ["value"])
    return out.select("kafka_partition", "kafka_offset", "kafka_ts", "value", "copies")


def citybikes_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Every CityBikes network on the bus, described from its newest readable message."""
    msgs = _parsed(common.messages(spark, folder), NETWORK_ENVELOPE)
    parsed = F.col("_p")
    net = parsed["payload"]["network"]
    rows = msgs.select(
        F.when(_readable(parsed), net).alias("net"),
        parsed["metadata"]["ingestion_time"].alias("_ingested"),
        "kafka_partition",
        "kafka_offset",
    )
    rows = keep_where(rows, F.col("net").isNotNull() & F.col("net.id").isNotNull())
    described = rows.select(
        F.col("net.id").alias("network_id"),
        F.struct(
            "_ingested",
            "kafka_partition",
            "kafka_offset",
            F.col("net.name").alias("name"),
            F.col("net.location.city").alias("city"),
            F.col("net.location.country").alias("country"),
            F.array_join(F.col("net.company"), "; ").alias("company"),
            F.when(F.col("net.stations").isNotNull(), F.size("net.stations")).alias("stations"),
        ).alias("_m"),
    )
    return described.groupBy("network_id").agg(
        F.max("_m").alias("_newest"), F.count(F.lit(1)).alias("messages")
    ).select(
        "network_id",
        F.col("_newest.name").alias("name"),
        F.col("_newest.city").alias("city"),
        F.col("_newest.country").alias("country"),
        F.col("_newest.company").alias("company"),
        F.col("_newest.stations").cast("int").alias("stations"),
        F.col("messages").cast("long"),
    )


def poll_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: poll attempts, successes, HTTP errors, timeouts, empty bodies, missing lengths."""
    polls = read_table(spark, folder, "http_polls")
    ok_status = F.coalesce(F.col("http_status") == 200, F.lit(False))
    empty = F.coalesce(F.length("body") == 0, F.lit(True))
    # A poll logged twice is one attempt; the body itself never enters the shuffle.
    attempts = polls.select(
        "producer_id",
        "requested_at",
        "http_status",
        empty.alias("_empty"),
        F.col("content_length").isNull().alias("_no_length"),
    ).distinct()
    return attempts.groupBy("producer_id").agg(
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.count_if(ok_status & ~F.col("_empty")).cast("long").alias("ok"),
        F.count_if(F.col("http_status").isNotNull() & (F.col("http_status") != 200)).cast("long").alias("http_errors"),
        F.count_if(F.col("http_status").isNull()).cast("long").alias("timeouts"),
        F.count_if(ok_status & F.col("_empty")).cast("long").alias("empty_bodies"),
        F.count_if(ok_status & F.col("_no_length")).cast("long").alias("missing_length"),
        F.min("requested_at").alias("first_attempt"),
        F.max("requested_at").alias("last_attempt"),
    )
