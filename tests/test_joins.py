"""Interval and as-of joins against known answers and brute force."""

import random

from pyspark.sql import functions as F

from dockline.operators.joins import asof_join, interval_join

STATUS = "bikes_available INT, docks_available INT, is_renting BOOLEAN, is_returning BOOLEAN, last_updated BIGINT, station_id STRING"
INFO = "station_id STRING, name STRING, latitude DOUBLE, longitude DOUBLE, last_updated BIGINT"


def status_rows(spark, times, station="72"):
    # Made-up status rows of one station at the given times.
    return spark.createDataFrame([(1, 2, True, True, t, station) for t in times], STATUS)


def test_interval_join_equals_brute_force(spark):
    rng = random.Random(7)
    left = [(f"k{rng.randint(0, 3)}", rng.randint(0, 2000), i) for i in range(300)] + [(None, 5, 999), ("k1", None, 998)]
    right = [(f"k{rng.randint(0, 3)}", rng.randint(0, 2000), i) for i in range(120)]
    ldf = spark.createDataFrame(left, "k STRING, t BIGINT, lid INT")
    rdf = spark.createDataFrame(right, "k STRING, rt BIGINT, rid INT")
    for lo, hi in [(0, 90), (-30, 45), (10, 500)]:
        got = sorted((r.lid, r.rid) for r in interval_join(ldf, rdf, "k", "t", "rt", lo, hi).collect())
        want = sorted(
            (li, ri)
            for (lk, lt, li) in left
            for (rk, rt, ri) in right
            if lk is not None and lk == rk and lt is not None and rt + lo <= lt <= rt + hi
        )
        assert got == want
        anti = sorted(r.lid for r in interval_join(ldf, rdf, "k", "t", "rt", lo, hi, how="left_anti").collect())
        assert anti == sorted(set(x for _, _, x in left) - {li for li, _ in want})


def test_asof_join_equals_brute_force(spark):
    rng = random.Random(11)
    left = [(f"k{rng.randint(0, 2)}", rng.randint(0, 20000), i) for i in range(200)] + [(None, 5, 900), ("k0", None, 901)]
    right = [(f"k{rng.randint(0, 2)}", rng.randint(0, 20000), rng.choice(["a", "b", None])) for _ in range(60)]
    right += [("k0", 7000, "z"), ("k0", 7000, "y")]
    ldf = spark.createDataFrame(left, "k STRING, t BIGINT, lid INT")
    rdf = spark.createDataFrame(right, "k STRING, rt BIGINT, v STRING")
    got = sorted(
        (r.lid, r.rt, r.v) for r in asof_join(ldf, rdf, "k", "t", "rt", ["v"], ["rt", "v"], bucket_seconds=1000).collect()
    )

    def best(k, t):
        if k is None or t is None:
            return (None, None)
        cands = [(rt, v) for (rk, rt, v) in right if rk == k and rt <= t]
        if not cands:
            return (None, None)
        return max(cands, key=lambda c: (c[0], c[1] is not None, c[1] or ""))

    want = sorted((li, *best(k, t)) for (k, t, li) in left)
    assert got == want


def test_interval_join_plan_has_no_nested_loop(spark, capsys):
    ldf = spark.range(100).select(F.col("id").cast("string").alias("k"), F.col("id").alias("t"))
    rdf = spark.range(100).select(F.col("id").cast("string").alias("k"), F.col("id").alias("rt"))
    joined = interval_join(ldf, rdf, "k", "t", "rt")
    capsys.readouterr()
    joined.explain()
    assert "NestedLoop" not in capsys.readouterr().out
