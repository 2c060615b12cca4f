"""Snapshot drops, flag flapping and position drift on small made-up inputs."""

from dockline.plans.snapshot_drops import snapshot_drops
from dockline.plans.station_health import flag_flips, haversine_meters, position_moves
from dockline.schemas import STATION_RECORD

STATUS = "bikes_available INT, docks_available INT, is_renting BOOLEAN, is_returning BOOLEAN, last_updated BIGINT, station_id STRING"
INFO = "station_id STRING, name STRING, latitude DOUBLE, longitude DOUBLE, last_updated BIGINT"


def test_a_poll_missing_stations_is_reported(spark):
    # Made-up polls: the second lacks station c, the third is complete again.
    rows = [(1, 1, True, True, t, s) for t, ss in ((100, "abc"), (110, "ab"), (120, "abc")) for s in ss]
    rows += [(1, 1, True, True, 110, "a")]
    out = snapshot_drops(spark.createDataFrame(rows, STATUS)).collect()
    assert [tuple(r) for r in out] == [(110, 100, 2, 3, 1)]


def test_flag_flips_count_changes_within_an_hour(spark):
    # Made-up records of one station: renting flips three times in the first hour.
    flags = [(0, True), (10, False), (20, True), (30, False), (4000, False)]
    rows = [(1, 1, r, True, t, "s", "n", 1.0, 2.0) for t, r in flags]
    out = {r.hour_start: r for r in flag_flips(spark.createDataFrame(rows, STATION_RECORD)).collect()}
    assert list(out) == [0] and out[0].renting_flips == 3 and out[0].records == 4


def test_position_moves_report_relocations_only(spark):
    # Made-up information rows: a rename in place, then a move of about 111 m north.
    rows = [("s", "A", 40.0, -74.0, 10), ("s", "B", 40.0, -74.0, 20), ("s", "B", 40.001, -74.0, 30)]
    out = position_moves(spark.createDataFrame(rows, INFO), 50.0).collect()
    assert len(out) == 1 and out[0].valid_from == 30 and 110 < out[0].moved_meters < 112


def test_haversine_of_one_degree_of_latitude(spark):
    from pyspark.sql import functions as F

    d = spark.range(1).select(haversine_meters(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.0))).first()[0]
    assert abs(d - 111195) < 5
