"""Streaming jobs on small made-up inputs: eviction, late rows, restarts, listener rows."""

import json

from pyspark.sql import functions as F
from dockline.session import new_output_dir
from dockline.streaming import latest, marts

TRIGGER = {"availableNow": True}


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_published_marts_are_committed_versions(spark, data_dir):
    from dockline.plans import marts
    from dockline.schemas import STATION_RECORD
    from dockline.sinks.files import latest_batch_path

    folder = f"{data_dir}/sf0.001"
    root = new_output_dir(spark, "mart-publish")
    first = marts.publish_snapshot_mart(spark, folder, root, 0)
    second = marts.publish_snapshot_mart(spark, folder, root, 1)
    assert first != second and latest_batch_path(spark, root) == second
    read = spark.read.schema(STATION_RECORD).option("header", True).option("escape", '"').csv(second)
    want = marts.station_mart_snapshot(spark, folder).select(*read.columns)
    assert read.exceptAll(want).count() == 0 and want.exceptAll(read).count() == 0


def test_a_new_checkpoint_over_an_old_snapshot_applies_its_batches(spark):
    root = new_output_dir(spark, "snapshot-queries")
    batch = lambda at: spark.createDataFrame(
        [(f'{{"station_id": "s{at}", "last_updated": {at}, "bikes_available": 1}}',)], "value string"
    )
    latest.upsert_batch(batch(1), 0, root, query="first")
    latest.upsert_batch(batch(2), 1, root, query="first")
    latest.upsert_batch(batch(3), 0, root, query="second")
    latest.upsert_batch(batch(4), 0, root, query="second")  # a replay of a committed batch
    assert {r.station_id for r in latest.read_snapshot(spark, root).collect()} == {"s1", "s2", "s3"}


def test_a_batch_without_rows_publishes_no_mart(spark):
    from dockline.sinks.files import latest_batch_path, write_batch_folder

    root = new_output_dir(spark, "empty-mart")
    mart = spark.createDataFrame([(1,)], "bikes_available int")
    first = write_batch_folder(mart, root, 0)
    write_batch_folder(mart.where("false"), root, 1)
    assert latest_batch_path(spark, root) == first
