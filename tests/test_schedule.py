"""The poller's schedule, refused messages and failed polls."""

from datetime import datetime

from dockline.plans import ingest
from dockline.sources.feed_fetch import due_polls

REGISTRY = "producer_id STRING, topic STRING, dialect STRING, feed_url STRING, poll_seconds INT, enabled BOOLEAN"


def test_feeds_are_due_at_multiples_of_their_interval(spark):
    rows = [("a", "t", "gbfs_status", "u", 10, True), ("c", "t", "citybikes_v2", "u", 30, True), ("z", "t", "gbfs_status", "u", 0, True), ("off", "t", "gbfs_status", "u", 10, False)]
    due = due_polls(spark.createDataFrame(rows, REGISTRY), 5, 41).selectExpr("producer_id", "unix_seconds(due_at)").collect()
    assert sorted(map(tuple, due)) == [("a", 10), ("a", 20), ("a", 30), ("a", 40), ("c", 31)]
    assert due_polls(spark.createDataFrame(rows, REGISTRY), 11, 12).isEmpty()


def test_a_refused_message_is_recorded_and_the_next_ones_follow(spark):
    def send(message):
        if message.value == "bad":
            raise OSError("refused")

    rows = spark.createDataFrame([("1", "good"), ("2", "bad"), ("3", "good")], "message_key STRING, value STRING").coalesce(1)
    assert sorted(map(tuple, ingest.send_each(rows, send).collect())) == [("1", None), ("2", "refused"), ("3", None)]


def test_schedule_against_every_recorded_answer(spark, data_dir):
    folder = f"{data_dir}/odd"
    found = ingest.scheduled_ingest(spark, folder).collect()
    polls = {}
    for p in spark.read.parquet(f"{folder}/http_polls.parquet").collect():
        polls.setdefault(p.producer_id, []).append((p.requested_at, p.http_status))
    want, start = set(), ingest.FIRST_POLL
    for r in spark.read.parquet(f"{folder}/feed_registry.parquet").where("enabled").collect():
        late = r.dialect == "citybikes_v2"
        for at in range(start, start + 600):
            if (at - late) % r.poll_seconds == 0:
                due = datetime.fromtimestamp(at)
                earlier = [(asked, status) for asked, status in polls.get(r.producer_id, []) if asked <= due]
                status = max(earlier, key=lambda a: a[0])[1] if earlier else None
                want.add((r.producer_id, due, status, None if status != 200 else not start + 120 <= at < start + 180))
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert {r.published for r in found} == {True, False, None}
