"""Trip flows on small made-up bike counts."""

from dockline.plans.trip_flows import station_trip_flows, trip_flows

COUNTS = "feed STRING, station_id STRING, last_updated BIGINT, bikes_available INT"


def test_falls_are_rentals_and_rises_are_returns(spark):
    # Made-up counts: 5, 3, 3, 7 in one hour and 6 in the next, with a copy, a tie and unusable rows.
    rows = [("f", "s", t, n) for t, n in ((2400, 7), (0, 5), (700, 3), (700, 1), (1500, 3), (1500, 3), (3600, 6), (800, -1), (900, None), (None, 4))]
    found = trip_flows(spark.createDataFrame([*rows, ("f", None, 5, 1), ("g", "s", 5, 1)], COUNTS)).collect()
    assert sorted(map(tuple, found)) == [("f", "s", 0, 4, 2, 4), ("f", "s", 3600, 1, 1, 0), ("g", "s", 0, 1, 0, 0)]


def test_flows_over_the_feeds_have_one_row_per_station_hour(spark, data_dir):
    found = station_trip_flows(spark, f"{data_dir}/sf0.001").toPandas()
    assert len(found) and not found.duplicated(["feed", "station_id", "hour_start"]).any()
