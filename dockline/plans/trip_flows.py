"""Rentals and returns per station and hour, estimated from its bike counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.operators.ordered import TEN_MINUTES, previous_in_order
from dockline.plans.feeds import tagged_feeds

HOUR = 3600


def trip_flows(records: DataFrame) -> DataFrame:
    """Observations, rentals and returns per feed, station and hour of ``records``.

    A fall of the bike count from one observation to the next counts as rentals and a rise as
    returns, in the hour of the later one. Rows without a station, a time or a count of 0 or
    more are left out; of several rows at one time the greatest count is the observation.
    """
    usable = F.col("station_id").isNotNull() & F.col("last_updated").isNotNull() & (F.col("bikes_available") >= 0)
    keys = ["feed", "station_id"]
    counts = records.where(usable).groupBy(*keys, "last_updated").agg(F.max("bikes_available").cast("long").alias("bikes"))
    steps = previous_in_order(counts, keys, "last_updated", ["last_updated"], ["bikes"], bucket_seconds=TEN_MINUTES)
    rise = F.coalesce(F.col("bikes") - F.col("prev_bikes"), F.lit(0))
    hour = (F.floor(F.col("last_updated") / HOUR) * HOUR).cast("long")
    return steps.groupBy(*keys, hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.sum(F.greatest(-rise, F.lit(0))).cast("long").alias("rentals"),
        F.sum(F.greatest(rise, F.lit(0))).cast("long").alias("returns"),
    )


def station_trip_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated rentals and returns per station and hour over the three city feeds."""
    return trip_flows(tagged_feeds(spark, folder))
