"""Service levels on small made-up station records."""

from pyspark.sql import functions as F

from dockline.plans.service_levels import service_levels, station_service_levels
from dockline.schemas import STATION_RECORD


def test_states_hold_until_the_next_record_and_split_at_midnight(spark):
    # Made-up records: a gap above ten minutes, a copy, a tie, unknown values and a night.
    a = [(0, 1, True, 1000), (4, 1, True, 1060), (4, 1, True, 1060), (3, 0, False, 1060), (0, 1, True, 2000)]
    b = [(None, 0, False, 86300), (1, 1, None, 86500), (1, 1, True, 86510)]
    rows = [(n, d, r, True, t, s, "n", 1.0, 2.0) for s, part in (("a", a), ("b", b), (None, a)) for n, d, r, t in part]
    found = service_levels(spark.createDataFrame(rows, STATION_RECORD).withColumn("feed", F.lit("f"))).collect()
    assert sorted(map(tuple, found)) == [
        ("f", "a", "1970-01-01", 660, 60, 0, 0),
        ("f", "b", "1970-01-01", 100, 0, 100, 100),
        ("f", "b", "1970-01-02", 110, 0, 100, 100),
    ]


def test_no_station_has_more_seconds_than_a_day(spark, data_dir):
    found = station_service_levels(spark, f"{data_dir}/sf0.001").toPandas()
    assert len(found) and found["known_seconds"].between(1, 86400).all()
