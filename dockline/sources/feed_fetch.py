"""Fetching feed URLs on the executors.

Each enabled registry row is one fetch. The registry is spread over tasks and every
task fetches its own feeds with the standard HTTP client inside ``mapInPandas``, so the
driver never touches a response body. The result has the poller log's layout:
``producer_id, feed_url, requested_at, http_status, content_length, body``; a timeout or
connection failure gives a NULL status and body.
"""

from __future__ import annotations

import datetime as _dt
import http.client
import urllib.error
import urllib.request
from collections.abc import Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The fetch runs in Python workers; ship this module's code with the task so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POLL_SCHEMA = (
    "producer_id STRING, feed_url STRING, requested_at TIMESTAMP, http_status INT, "
    "content_length BIGINT, body STRING"
)


def _fetch_one(url: str, timeout: float) -> tuple[int | None, int | None, str | None]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            body = resp.read().decode("utf-8", errors="replace")
            length = resp.headers.get("Content-Length")
            return resp.status, int(length) if length is not None else None, body
    except urllib.error.HTTPError as err:
        length = err.headers.get("Content-Length") if err.headers else None
        return err.code, int(length) if length is not None else None, None
    except (urllib.error.URLError, http.client.HTTPException, OSError, ValueError):  # a cut-off answer is an HTTPException
        return None, None, None


def _fetcher(timeout: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for producer_id, url in zip(batch["producer_id"], batch["feed_url"]):
                requested = _dt.datetime.now(_dt.timezone.utc)
                status, length, body = _fetch_one(url, timeout)
                out.append((producer_id, url, requested, status, length, body))
            yield pd.DataFrame(
                out,
                columns=["producer_id", "feed_url", "requested_at", "http_status", "content_length", "body"],
            ).astype({"http_status": "Int32", "content_length": "Int64"})

    return fetch


def fetch_feeds(registry: DataFrame, timeout_seconds: float = 5.0, tasks: int | None = None) -> DataFrame:
    """One poll of every enabled feed in ``registry``, fetched on the executors."""
    feeds = registry.where(F.col("enabled")).select("producer_id", "feed_url")
    if tasks:
        feeds = feeds.repartition(tasks)
    return feeds.mapInPandas(_fetcher(timeout_seconds), POLL_SCHEMA)


def due_polls(registry: DataFrame, start: int, end: int) -> DataFrame:
    """The enabled feeds of ``registry`` with each time ``due_at`` from ``start`` on and before ``end`` (epoch seconds).

    A feed is due at every multiple of its poll interval, CityBikes feeds one second later, so that
    the two kinds don't start together. Feeds with an interval below one second are never due.
    """
    step = F.col("poll_seconds").cast("long")
    later = F.when(F.col("dialect") == "citybikes_v2", 1).otherwise(0)
    first = F.ceil((F.lit(start) - later) / step)
    last = F.ceil((F.lit(end) - later) / step) - 1
    times = F.when((step >= 1) & (first <= last), F.transform(F.sequence(first, F.greatest(first, last)), lambda n: F.timestamp_seconds(n * step + later)))
    return registry.where("enabled and poll_seconds >= 1").withColumn("due_at", F.explode(times))
