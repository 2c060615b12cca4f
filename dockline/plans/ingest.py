"""Ingest: poll the registered feeds and wrap each good response in a bus envelope."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dockline.functions.envelope import envelope_text
from dockline.operators.joins import asof_join
from dockline.session import new_output_dir
from dockline.sinks.files import write_messages
from dockline.sources import feed_fetch
from dockline.sources.tables import read_table, stored

#: Start of the recorded polls, 2026-05-04 06:00 UTC.
FIRST_POLL = 1_777_874_400


def wrap_polls(
    polls: DataFrame,
    registry: DataFrame,
    message_id: Column | None = None,
    clock_ms: Column | None = None,
) -> DataFrame:
    """Envelopes for successful polls of enabled feeds, keyed by a fresh message id.

    ``size`` is the response's Content-Length, or -1 without one; ``ingestion_time`` is
    the wrap time in epoch milliseconds. Errors, timeouts, unknown and disabled feeds
    give nothing; a poll logged twice gives two messages. ``message_id`` and ``clock_ms``
    replace the random id and the clock, for reproducible runs.
    """
    feeds = registry.where(F.col("enabled")).select("producer_id", "topic")
    good = polls.where(F.col("http_status") == 200).join(feeds, "producer_id", "inner")
    keyed = good.select(
        "topic",
        "producer_id",
        "requested_at",
        F.coalesce(F.col("content_length"), F.lit(-1)).cast("long").alias("size"),
        (message_id if message_id is not None else F.expr("uuid()")).alias("message_key"),
        (clock_ms if clock_ms is not None else F.unix_millis(F.current_timestamp())).alias("ingestion_time"),
        "body",
    )
    return keyed.select(
        "topic",
        "producer_id",
        "requested_at",
        "size",
        "message_key",
        "ingestion_time",
        envelope_text(
            F.col("producer_id"), F.col("size"), F.col("message_key"), F.col("ingestion_time"), F.col("body")
        ).alias("value"),
    )


def ingest_feed_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """The poller's logged responses wrapped as envelopes ready for the message bus."""
    return wrap_polls(read_table(spark, folder, "http_polls"), read_table(spark, folder, "feed_registry"))


def fetch_feeds(spark: SparkSession, folder: str, timeout_seconds: float = 5.0) -> DataFrame:
    """One live poll of every enabled registered feed, fetched on the executors.

    The rows have the poller log's layout and go straight into ``wrap_polls``.
    """
    registry = read_table(spark, folder, "feed_registry")
    return feed_fetch.fetch_feeds(registry, timeout_seconds)


def publish_envelopes(envelopes: DataFrame, path: str | None = None, kafka: dict | None = None) -> None:
    """Send envelopes keyed by their message id to the bus (Kafka options) or to files.

    A Kafka topic per row comes from the ``topic`` column. A failed send fails only the
    task that made it; Spark retries it, and the envelope text is the same on retry.
    """
    messages = envelopes.select(
        "topic", F.col("message_key").alias("key"), F.col("value")
    )
    if kafka:
        write_messages(messages, kafka=kafka)
    else:
        messages.write.mode("append").partitionBy("topic").parquet(path)


def send_each(envelopes: DataFrame, send: Callable[[Row], None]) -> DataFrame:
    """Send every envelope by ``send`` and record what became of it: ``message_key`` and ``error``, NULL if it was sent.

    ``send`` gets a row of ``envelopes`` and raises an exception when the bus refuses it. That is logged
    and recorded, and the next message follows. The record is stored, so reading it sends nothing
    again; a task that Spark repeats after a lost executor sends its messages again under the same keys.
    """

    def deliver(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            errors = []
            for message in batch.itertuples(index=False):
                try:
                    send(message)
                    errors.append(None)
                except Exception as error:  # whatever the client raises concerns this message alone
                    logging.getLogger(__name__).warning("message %s was not sent: %s", message.message_key, error)
                    errors.append(str(error) or type(error).__name__)
            yield pd.DataFrame({"message_key": batch["message_key"], "error": pd.Series(errors, dtype=object)})

    return stored(envelopes.mapInPandas(deliver, "message_key string, error string"), "sent-messages")


def ingest_due(spark: SparkSession, registry: DataFrame, send: Callable[[Row], None], start: int, end: int) -> DataFrame:
    """Fetch the feeds that are due from ``start`` on and before ``end``, wrap and send the answers; the keys of refused ones.

    A scheduler calls this once per tick. A feed that is due more than once in it is fetched once.
    """
    due = feed_fetch.due_polls(registry, start, end).drop("due_at").distinct()
    envelopes = stored(wrap_polls(feed_fetch.fetch_feeds(due), registry), "envelopes")  # keeps the random keys
    return send_each(envelopes, send).where("error is not null")


def answers_at(due: DataFrame, polls: DataFrame) -> DataFrame:
    """``due`` (``producer_id``, ``due_at``) with the newest answer in ``polls`` at or before that time, if there is one."""
    seconds = lambda c: F.unix_micros(c) / 1_000_000
    answers = polls.select("producer_id", seconds("requested_at").alias("asked"), "http_status", "content_length", "body")
    asked = due.select("producer_id", "due_at").withColumn("at", seconds("due_at"))
    return asof_join(asked, answers, "producer_id", "at", "asked", ["http_status"], ["http_status", "content_length", "body"]).drop("at")


def scheduled_ingest(
    spark: SparkSession, folder: str, start: int = FIRST_POLL, end: int | None = None, outage: tuple[int, int] | None = None
) -> DataFrame:
    """Replay the poller's schedule from ``start`` to ``end`` with recorded answers in place of the servers.

    One row per feed and due time: the answer's status, and whether the bus took the message. It refuses
    those that are due during the ``outage``. All times are epoch seconds and exclude the end.
    """
    end = start + 600 if end is None else end
    down, up = outage or (start + 120, start + 180)
    registry = read_table(spark, folder, "feed_registry")
    answers = stored(answers_at(feed_fetch.due_polls(registry, start, end), read_table(spark, folder, "http_polls")), "answers")
    envelopes = stored(wrap_polls(answers.withColumnRenamed("due_at", "requested_at"), registry), "envelopes")

    def send(message: Row) -> None:
        if down <= message.due < up:
            raise ConnectionError("the bus is down")

    sent = send_each(envelopes.withColumn("due", F.unix_seconds("requested_at")), send)
    published = envelopes.join(sent, "message_key")
    publish_envelopes(published.where("error is null"), path=new_output_dir(spark, "bus"))
    taken = published.select("producer_id", F.col("requested_at").alias("due_at"), F.col("error").isNull().alias("published"))
    return answers.select("producer_id", "due_at", "http_status").join(taken, ["producer_id", "due_at"], "left")
