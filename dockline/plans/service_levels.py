"""How long each station was empty, full or closed to renters on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.operators.latest import newest_per_key
from dockline.operators.ordered import DAY, TEN_MINUTES, previous_in_order
from dockline.plans.feeds import tagged_feeds
from dockline.schemas import RECORD_COLUMNS


def service_levels(records: DataFrame, longest_hold: int = 600) -> DataFrame:
    """Seconds in each state per feed, station and UTC date of ``records``.

    A record's state holds until the station's next record, but for ``longest_hold`` seconds at
    most; the rest of a longer gap is unknown. Of several records at one time the greatest counts.
    """
    keys = ["feed", "station_id"]
    usable = records.where(F.col("station_id").isNotNull() & F.col("last_updated").isNotNull())
    states = newest_per_key(usable, [*keys, "last_updated"], [], ["feed", *RECORD_COLUMNS])
    # Scanned from the newest on, the record before is the next one in time.
    steps = previous_in_order(states, keys, "last_updated", ["last_updated"], ["last_updated"], bucket_seconds=TEN_MINUTES, descending=True)
    start = F.col("last_updated")
    held = steps.where("prev_last_updated is not null").withColumn("until", F.least("prev_last_updated", start + longest_hold))
    held = held.withColumn("day", F.explode(F.sequence(F.floor(start / DAY), F.floor((F.col("until") - 1) / DAY))))
    seconds = F.least("until", (F.col("day") + 1) * DAY) - F.greatest(start, F.col("day") * DAY)
    spent = lambda condition: F.sum(F.when(condition, seconds).otherwise(0)).cast("long")
    return held.groupBy(*keys, F.date_from_unix_date(F.col("day").cast("int")).cast("string").alias("date")).agg(
        F.sum(seconds).cast("long").alias("known_seconds"),
        spent(F.col("bikes_available") == 0).alias("empty_seconds"),
        spent(F.col("docks_available") == 0).alias("full_seconds"),
        spent(~F.col("is_renting")).alias("closed_seconds"),
    )


def station_service_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds empty, full and closed per station and day over the three city feeds."""
    return service_levels(tagged_feeds(spark, folder))
