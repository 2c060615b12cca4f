"""Partial snapshots: status polls that lack stations the previous poll carried.

Every GBFS status poll is meant to list the whole network. A poll whose station set is
missing stations of the poll before it points at a truncated or partial snapshot. Polls
are ordered by their feed time with the bucketed ordered scan, and the missing stations
come from an anti-join of the previous poll's stations against the current ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.operators.ordered import previous_in_order
from dockline.plans import common
from dockline.session import shared_dir

HOUR = 3600


def snapshot_drops(status: DataFrame) -> DataFrame:
    """``(poll_time, previous_poll_time, stations, previous_stations, missing_stations)``.

    ``status`` holds decoded status rows; a poll is the set of non-NULL station ids
    sharing one feed time (redelivered copies add nothing). Only polls missing at least
    one station of the previous poll are returned.
    """
    # The poll members feed three branches; a reliable checkpoint in the shared folder
    # cuts the lineage so the messages are decoded once.
    shared_dir(status.sparkSession)
    members = (
        status.where(F.col("station_id").isNotNull() & F.col("last_updated").isNotNull())
        .select(F.col("last_updated").alias("poll_time"), "station_id")
        .distinct()
        .checkpoint()
    )
    polls = members.groupBy("poll_time").agg(F.count(F.lit(1)).alias("stations")).withColumn("_feed", F.lit(1))
    ordered = previous_in_order(
        polls, ["_feed"], "poll_time", ["poll_time"], ["poll_time", "stations"], bucket_seconds=HOUR
    ).where(F.col("prev_poll_time").isNotNull())
    pairs = ordered.select("poll_time", F.col("prev_poll_time").alias("previous_poll_time"),
                           "stations", F.col("prev_stations").alias("previous_stations"))
    previous_members = pairs.select("poll_time", "previous_poll_time").join(
        members.withColumnRenamed("poll_time", "previous_poll_time"), "previous_poll_time"
    )
    missing = previous_members.join(members, ["poll_time", "station_id"], "left_anti").groupBy("poll_time").agg(
        F.count(F.lit(1)).alias("missing_stations")
    )
    return pairs.join(missing, "poll_time").select(
        "poll_time", "previous_poll_time", F.col("stations").cast("long"),
        F.col("previous_stations").cast("long"), F.col("missing_stations").cast("long"),
    )


def status_snapshot_drops(spark: SparkSession, folder: str) -> DataFrame:
    """GBFS status polls missing stations that the previous poll listed."""
    return snapshot_drops(common.gbfs_status_rows(spark, folder))
