"""Nearest alternatives against all distances, on made-up stations."""

import math
import random

from dockline.plans.alternatives import alternatives, station_alternatives

SCHEMA = "station_id STRING, latitude DOUBLE, longitude DOUBLE, bikes_available INT, docks_available INT, is_renting BOOLEAN, is_returning BOOLEAN"


def metres(a, b):
    lat, lon, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, h)))


def test_alternatives_against_all_distances(spark):
    rng = random.Random(4)
    cities = [(37.7, -122.4), (43.3, 5.4), (-17.8, 179.99), (89.9, 20.0)]  # one at the date line, one at the pole
    rows = []
    for i in range(400):
        lat, lon = cities[i % 4]
        lat, lon = min(90.0, lat + rng.gauss(0, 0.05)), lon + rng.gauss(0, 0.05)
        bikes = 0 if i % 4 == 1 else rng.choice([0, 0, 3])  # one city has no bikes at all
        rows.append((f"s{i}", lat, lon, bikes, rng.choice([0, 5]), rng.random() < 0.8, rng.random() < 0.8))
    rows += [("s0b", *rows[0][1:3], 4, 4, True, True), ("s0a", *rows[0][1:3], 5, 5, True, True)]
    rows += [("lost", None, 1.0, 0, 1, True, True), ("unknown", 1.0, 1.0, None, None, None, None)]
    want = {}
    for r in rows:
        for need, count, flag in (("bike", 3, 5), ("dock", 4, 6)):
            if r[count] == 0:
                others = [(metres(r[1:3], o[1:3]), o[0], o[count]) for o in rows if r[1] is not None and o[1] is not None and (o[count] or 0) > 0 and o[flag]]
                want[r[0], need] = min(others, default=(None, None, None))
    found = {(r.station_id, r.need): (r.distance_m, r.alternative_id, r.available) for r in alternatives(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == want.keys()
    for key, (distance, *rest) in want.items():
        assert list(found[key][1:]) == rest, key
        assert distance is None or math.isclose(found[key][0], distance, abs_tol=1e-3)


def test_a_degree_apart_and_no_candidates(spark):
    rows = [("a", 10.0, 20.0, 0, 0, True, True), ("b", 11.0, 20.0, 2, 0, True, True)]
    found = {(r.station_id, r.need): r for r in alternatives(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert math.isclose(found["a", "bike"].distance_m, 111194.93, abs_tol=0.01)
    assert found["a", "dock"].alternative_id is None and found["b", "dock"].alternative_id is None and len(found) == 3
    assert alternatives(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_empty_or_full_station_has_its_rows(spark, data_dir):
    found = station_alternatives(spark, f"{data_dir}/sf0.01").toPandas()
    assert len(found) and not found.duplicated(["station_id", "need"]).any()
