"""Envelope text, the raw archive and the replay of one archived day."""

from pyspark.sql import functions as F

from dockline.functions.envelope import envelope_text
from dockline.plans import ingest
from dockline.session import new_output_dir


def test_envelope_text_is_exact(spark):
    df = spark.createDataFrame([("producer", 1234, "id-1", 1524237281590, "any body, not JSON")],
                               "p STRING, s BIGINT, m STRING, t BIGINT, b STRING")
    text = df.select(envelope_text(F.col("p"), F.col("s"), F.col("m"), F.col("t"), F.col("b"))).first()[0]
    assert text == ('{"metadata": {"producer_id": "producer", "size": 1234, "message_id": "id-1", '
                    '"ingestion_time": 1524237281590}, "payload": any body, not JSON}')


def test_envelope_escapes_metadata_and_writes_empty_body_as_null(spark):
    df = spark.createDataFrame([('pro"d', -1, "k", 1, "")], "p STRING, s BIGINT, m STRING, t BIGINT, b STRING")
    text = df.select(envelope_text(F.col("p"), F.col("s"), F.col("m"), F.col("t"), F.col("b"))).first()[0]
    assert '"producer_id": "pro\\"d"' in text and text.endswith('"payload": null}')


def test_ingest_wraps_only_good_polls_with_unique_keys(spark, data_dir):
    folder = f"{data_dir}/odd"
    out = ingest.ingest_feed_envelopes(spark, folder)
    polls = spark.read.parquet(f"{folder}/http_polls.parquet")
    registry = spark.read.parquet(f"{folder}/feed_registry.parquet").where("enabled")
    expected = polls.where("http_status = 200").join(registry.select("producer_id"), "producer_id").count()
    rows = out.collect()
    assert len(rows) == expected
    assert len({r.message_key for r in rows}) == len(rows)
    assert all(r.message_key in r.value and (r.size == -1 or r.size >= 0) for r in rows)


def test_wrap_polls_with_injected_id_and_clock_is_reproducible(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    polls = spark.read.parquet(f"{folder}/http_polls.parquet")
    registry = spark.read.parquet(f"{folder}/feed_registry.parquet")
    ids = F.sha2(F.concat_ws("|", "producer_id", F.col("requested_at").cast("string")), 256)
    a = ingest.wrap_polls(polls, registry, message_id=ids, clock_ms=F.lit(1777874400000)).collect()
    b = ingest.wrap_polls(polls, registry, message_id=ids, clock_ms=F.lit(1777874400000)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert all('"ingestion_time": 1777874400000' in r.value for r in a)


def test_publish_envelopes_keeps_key_and_topic(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = new_output_dir(spark, "envelopes")
    envelopes = ingest.ingest_feed_envelopes(spark, folder)
    ingest.publish_envelopes(envelopes, path=out)
    back = spark.read.parquet(out)
    assert back.count() == envelopes.count()
    assert back.where(~F.col("value").contains(F.col("key"))).count() == 0


def test_mart_csv_readers_round_trip(spark, data_dir):
    from dockline.plans import marts
    from dockline.sources.mart_csv import read_mart, read_mart_inferred

    folder = f"{data_dir}/sf0.001"
    root = new_output_dir(spark, "mart-read")
    path = marts.publish_windowed_mart(spark, folder, root)
    fixed = read_mart(spark, path)
    want = marts.station_mart_windowed(spark, folder)
    assert fixed.exceptAll(want).count() == 0 and want.exceptAll(fixed).count() == 0
    inferred = read_mart_inferred(spark, path)
    assert inferred.columns[7:] == ["latitude", "longitude"]
    assert dict(inferred.dtypes)["latitude"] == "double"
