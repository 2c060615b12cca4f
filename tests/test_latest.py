"""Newest row per key and per window: known answers, ties and order independence."""

import random

from pyspark.sql import functions as F

from dockline.operators.latest import newest_per_key
from dockline.operators.ordered import previous_in_order
from dockline.plans.marts import newest_per_station, newest_per_station_window
from dockline.schemas import STATION_RECORD

def rec(bikes, docks, t, sid="1", name="n"):
    return (bikes, docks, True, True, t, sid, name, 1.0, 2.0)


def test_newest_in_window_known_answer(spark):
    df = spark.createDataFrame([rec(0, 0, 1594882600), rec(11, 12, 1594882601)], STATION_RECORD)
    rows = newest_per_station_window(df).collect()
    assert len(rows) == 1 and rows[0].bikes_available == 11
    df2 = df.union(spark.createDataFrame([rec(11, 12, 1604882800)], STATION_RECORD))
    assert newest_per_station_window(df2).count() == 2


def test_window_edges(spark):
    df = spark.createDataFrame([rec(1, 1, 599), rec(2, 2, 600), rec(3, 3, None)], STATION_RECORD)
    assert sorted(r.window_start for r in newest_per_station_window(df).collect()) == [0, 600]


def test_ties_go_to_greatest_remaining_columns_nulls_lowest(spark):
    df = spark.createDataFrame(
        [rec(5, 1, 100), rec(None, 9, 100), rec(7, 0, 100), rec(1, 1, None), rec(0, 0, 50, sid=None), rec(9, 9, None, sid=None)],
        STATION_RECORD,
    )
    rows = {r.station_id: r for r in newest_per_station(df).collect()}
    assert rows["1"].bikes_available == 7
    assert rows[None].last_updated == 50


def test_result_does_not_depend_on_order_or_partitioning(spark):
    rng = random.Random(3)
    data = [rec(rng.randint(-1, 5), rng.randint(0, 5), rng.choice([None, rng.randint(0, 50)]), str(rng.randint(0, 6))) for _ in range(400)]
    base = sorted(map(tuple, newest_per_station(spark.createDataFrame(data, STATION_RECORD)).collect()), key=str)
    for parts in (1, 3, 17):
        shuffled = data[:]
        rng.shuffle(shuffled)
        df = spark.createDataFrame(shuffled, STATION_RECORD).repartition(parts)
        assert sorted(map(tuple, newest_per_station(df).collect()), key=str) == base


def test_previous_in_order_equals_a_full_window(spark):
    rng = random.Random(5)
    rows = [(f"k{rng.randint(0, 3)}", rng.randint(0, 100000), rng.randint(0, 1000), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k STRING, t BIGINT, v INT, i INT")
    got = previous_in_order(df, ["k"], "t", ["t", "v", "i"], ["v", "i"], bucket_seconds=7000, seq_col="seq")
    got = {r.i: (r.seq, r.prev_v, r.prev_i) for r in got.collect()}
    want = {}
    for k in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2], r[3]))
        for n, r in enumerate(ordered):
            prev = ordered[n - 1] if n else None
            want[r[3]] = (n + 1, prev[2] if prev else None, prev[3] if prev else None)
    assert got == want
    back = previous_in_order(df, ["k"], "t", ["t", "v", "i"], ["i"], bucket_seconds=7000, descending=True, prefix="next_")
    nexts = {r.i: r.next_i for r in back.collect()}
    for k in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2], r[3]))
        for n, r in enumerate(ordered):
            assert nexts[r[3]] == (ordered[n + 1][3] if n + 1 < len(ordered) else None)


def test_newest_per_key_plans_partial_aggregation(spark, capsys):
    df = spark.range(1000).select((F.col("id") % 7).alias("k"), F.col("id").alias("t"), F.lit("x").alias("v"))
    newest = newest_per_key(df, ["k"], ["t"])
    capsys.readouterr()
    newest.explain()
    plan = capsys.readouterr().out
    assert plan.count("Aggregate") >= 2 and "Exchange hashpartitioning(k" in plan
