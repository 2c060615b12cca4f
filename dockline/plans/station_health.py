"""Station health: flapping availability flags and stations that moved.

A flag that flips back and forth within an hour points at a faulty dock controller; a
station whose published position jumps between information versions points at a data
error or a relocated station. Both come from bucketed ordered scans, so a busy station's
history never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.operators.ordered import TEN_MINUTES, previous_in_order
from dockline.plans import common
from dockline.plans.stations import info_versions
from dockline.schemas import RECORD_COLUMNS

HOUR = 3600
EARTH_RADIUS_METERS = 6_371_008.8


def haversine_meters(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in meters between two positions given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_METERS) * F.asin(F.sqrt(a))


def flag_flips(records: DataFrame, min_flips: int = 2) -> DataFrame:
    """Per station and hour: records, and flips of each flag relative to the previous record.

    Input is distinct records with a station id and a time, ordered per station as in the
    change log (time, then the other columns, NULL first). Only hours with at least
    ``min_flips`` flips of either flag are reported.
    """
    rows = records.where(F.col("station_id").isNotNull() & F.col("last_updated").isNotNull()).dropDuplicates()
    order = ["last_updated"] + [c for c in RECORD_COLUMNS if c not in ("station_id", "last_updated")]
    scanned = previous_in_order(
        rows, ["station_id"], "last_updated", order, ["is_renting", "is_returning", "last_updated"],
        bucket_seconds=TEN_MINUTES,
    )

    def flipped(c: str) -> Column:
        return F.col("prev_last_updated").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))

    per_hour = scanned.groupBy(
        "station_id", (F.floor(F.col("last_updated") / HOUR) * HOUR).cast("long").alias("hour_start")
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(flipped("is_renting")).alias("renting_flips"),
        F.count_if(flipped("is_returning")).alias("returning_flips"),
    )
    return per_hour.where(
        (F.col("renting_flips") >= min_flips) | (F.col("returning_flips") >= min_flips)
    ).select(
        "station_id", "hour_start", F.col("records").cast("long"),
        F.col("renting_flips").cast("long"), F.col("returning_flips").cast("long"),
    )


def station_flag_flapping(spark: SparkSession, folder: str, min_flips: int = 2) -> DataFrame:
    """Station-hours of the flat record stream where a flag flipped at least twice."""
    return flag_flips(common.flat_record_rows(spark, folder), min_flips)


def position_moves(info: DataFrame, min_meters: float = 50.0) -> DataFrame:
    """Information versions whose position is at least ``min_meters`` from the previous version's."""
    versions = info_versions(info).select("station_id", "valid_from", "name", "latitude", "longitude")
    scanned = previous_in_order(
        versions, ["station_id"], "valid_from", ["valid_from", "name", "latitude", "longitude"],
        ["latitude", "longitude"], bucket_seconds=30 * 86400,
    )
    moved = haversine_meters(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    return scanned.withColumn("moved_meters", moved).where(F.col("moved_meters") >= F.lit(min_meters)).select(
        "station_id", "valid_from", "prev_latitude", "prev_longitude", "latitude", "longitude", "moved_meters"
    )


def station_info_drift(spark: SparkSession, folder: str, min_meters: float = 50.0) -> DataFrame:
    """GBFS stations whose published position moved at least 50 m between versions."""
    return position_moves(common.gbfs_information_rows(spark, folder), min_meters)
