"""The nearest station that can help where one is empty or full.

Stations are points on a sphere of radius 1, and space is cut into cubes that halve with each
level. The search goes from coarse to fine: a station looks only into cubes that hold a candidate and
that may be nearer than the farthest corner of some other such cube. So it meets a few cubes per level
and the candidates of the last ones, however far away they are and however many there are in all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.plans.marts import station_mart_snapshot
from dockline.sources.tables import stored

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")
#: Levels of cubes that are searched; a cube of the last one is about 800 m wide.
LEVELS = (2, 4, 6, 8, 10, 12, 14)
#: Covers rounding in the distances to cubes.
MARGIN = 1e-9


def great_circle_m(lat: Column, lon: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in metres between two positions in degrees (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat, lat2) + F.cos(F.radians(lat)) * F.cos(F.radians(lat2)) * half(lon, lon2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _with_point(rows: DataFrame) -> DataFrame:
    """``rows`` with the point ``x``, ``y``, ``z`` of their latitude and longitude."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return rows.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cube(level: int) -> Column:
    """The cube of ``level`` that holds the point, as its number along each axis."""
    return F.struct(*[F.least(F.floor((F.col(a) + 1) * 2.0 ** (level - 1)), F.lit(2**level - 1)).cast("int").alias(a) for a in AXES])


def _reach(level: int, nearest: bool) -> Column:
    """Squared distance from the point to the nearest or the farthest place in ``cube``."""
    side = 2.0 ** (1 - level)
    parts = []
    for a in AXES:
        low = F.col(f"cube.{a}") * side - 1
        below, above = low - F.col(a), F.col(a) - low - side
        parts.append(F.greatest(below, above, F.lit(0.0)) if nearest else F.greatest(F.abs(below), F.abs(above)))
    return reduce(lambda s, p: s + p * p, parts, F.lit(0.0))


def nearest_candidates(needs: DataFrame, candidates: DataFrame) -> DataFrame:
    """The nearest of ``candidates`` for each row of ``needs``, both with ``need``, ``station_id`` and a position.

    Returns ``station_id``, ``need``, ``alternative_id``, ``distance_m`` and the candidate's ``available``.
    Candidates have the same ``need``; at equal distances the smallest id is taken. Rows without a
    candidate are left out. Neither side may have NULL positions or repeat a station.
    """
    needs, candidates = _with_point(needs), _with_point(candidates)
    key = ["need", "station_id"]
    point = [*key, "latitude", "longitude", *AXES]
    search = needs.select(*point, F.lit(None).cast("struct<x:int,y:int,z:int>").alias("cube"))
    above = 0
    for level in LEVELS:
        cubes = candidates.select("need", _cube(above).alias("parent"), _cube(level).alias("cube")).distinct()
        inside = F.lit(True) if above == 0 else F.col("s.cube") == F.col("c.parent")
        pairs = search.alias("s").join(cubes.alias("c"), (F.col("s.need") == F.col("c.need")) & inside)
        pairs = pairs.select(*[f"s.{c}" for c in point], "c.cube")
        found = pairs.groupBy(*point).agg(
            F.min(_reach(level, nearest=False)).alias("far"),
            F.collect_list(F.struct(_reach(level, nearest=True).alias("near"), "cube")).alias("cubes"),
        )
        close = F.filter("cubes", lambda c: c["near"] <= F.col("far") + MARGIN)
        search = found.select(*point, F.explode(F.transform(close, lambda c: c["cube"])).alias("cube"))
        above = level
    others = candidates.select(
        "need", F.col("station_id").alias("alternative_id"), "available", F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"), _cube(above).alias("cube")
    )
    distance = great_circle_m(F.col("latitude"), F.col("longitude"), F.col("lat2"), F.col("lon2"))
    best = F.min(F.struct(distance.alias("distance_m"), "alternative_id", "available")).alias("best")
    return search.join(others, ["need", "cube"]).groupBy(*key).agg(best).select(*key, "best.*")


def alternatives(stations: DataFrame) -> DataFrame:
    """For every station without bikes or docks the nearest other one that has some.

    ``stations`` has one row per station in the layout of the station mart. One row per station and
    ``need`` ('bike' or 'dock'); the other columns are NULL without any candidate or position. A candidate
    must rent out (take back) bikes.
    """
    kinds = {"bike": ("bikes_available", "is_renting"), "dock": ("docks_available", "is_returning")}
    each = F.explode(
        F.array(*[F.struct(F.lit(need).alias("need"), F.col(count).alias("available"), F.col(flag).alias("open")) for need, (count, flag) in kinds.items()])
    )
    rows = stored(stations.where("station_id is not null").select("station_id", "latitude", "longitude", each.alias("kind")).select("*", "kind.*").drop("kind"), "station-needs")
    placed = rows.where("latitude is not null and longitude is not null")
    needs = rows.where("available = 0").select("station_id", "need")
    found = nearest_candidates(placed.where("available = 0"), placed.where("available > 0 and open"))
    return needs.join(found, ["station_id", "need"], "left").select("station_id", "need", "alternative_id", "distance_m", "available")


def station_alternatives(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest station with a bike or a free dock for every empty or full one of the three city feeds."""
    return alternatives(station_mart_snapshot(spark, folder))
