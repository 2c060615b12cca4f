"""Poll tracing, the station roster and mart completeness against plain Python over the odd tables."""

import csv
import io
import json
import re
from collections import defaultdict

import pytest

from dockline.plans import poll_trace


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def table(spark, folder):
    return lambda name: spark.read.parquet(f"{folder}/{name}.parquet").collect()


def parsed(value):
    try:
        found = json.loads(value or "")
        at = found["metadata"]["ingestion_time"]
        return found if isinstance(at, (int, float)) and isinstance(found["metadata"]["producer_id"], str) else None
    except (ValueError, KeyError, TypeError):
        return None


@pytest.fixture(scope="module")
def envelopes(table):
    rows = [(m, parsed(m.value)) for m in table("feed_messages")]
    return [(m, e) for m, e in rows if e]


def test_polls_against_every_message(spark, folder, table, envelopes):
    registry = {r.producer_id: r for r in table("feed_registry") if r.enabled}
    sent = defaultdict(list)
    for m, e in envelopes:
        sent[m.topic, e["metadata"]["producer_id"]].append((e["metadata"]["ingestion_time"], m.kafka_ts))
    want = {}
    for p in table("http_polls"):
        if p.http_status == 200 and p.body and p.producer_id in registry:
            feed, start = registry[p.producer_id], p.requested_at.timestamp() * 1000
            hits = [ts for at, ts in sent[feed.topic, p.producer_id] if start <= at < start + feed.poll_seconds * 1000]
            want[p.producer_id, p.requested_at] = (len(hits), min(hits, default=None))
    found = {(r.producer_id, r.requested_at): r for r in poll_trace.trace_polls_to_bus(spark, folder).collect()}
    assert {k: (r.deliveries, r.first_arrival) for k, r in found.items()} == want and any(n == 0 for n, _ in want.values())
    for (_, asked), r in found.items():
        assert r.delay_seconds is None if r.first_arrival is None else abs(r.delay_seconds - (r.first_arrival - asked).total_seconds()) < 1e-3


def test_rounds_against_the_roster(spark, folder, table, envelopes):
    feeds_by = {(r.topic, r.producer_id): r for r in table("feed_registry") if r.enabled}
    roster = defaultdict(set)
    for r in table("station_roster"):
        roster[r.network_id].add(r.station_id)
    seen = defaultdict(set)
    for m, e in envelopes:
        feed = feeds_by.get((m.topic, e["metadata"]["producer_id"]))
        if feed:
            payload = e["payload"] or {}
            stations = payload.get("data", {}).get("stations") or payload.get("network", {}).get("stations") or []
            start = int(e["metadata"]["ingestion_time"] / 1000 // feed.poll_seconds * feed.poll_seconds)
            seen[feed.producer_id, start, feed.network_id] |= {s.get("station_id", s.get("id")) for s in stations}
    want = set()
    for (producer, start, network), ids in seen.items():
        known = ids & roster[network]
        want.add((producer, start, len(roster[network]), len(known), len(roster[network]) - len(known), len(ids - known - {None})))
    found = poll_trace.probe_missing_stations(spark, folder).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert any(reported == 0 for *_, reported, _, _ in want)
