"""Decoding jobs: one station row per station element of every good feed message.

The batch jobs over ``feed_messages`` skip bad messages (``on_error="drop"``), since the
table holds the bus's dirty history; pass ``on_error="fail"`` to stop on the first one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.operators import decode as d
from dockline.operators.union import union_feeds as _union
from dockline.operators.union import union_tagged
from dockline.plans import common
from dockline.schemas import CITYBIKES_TOPICS, FLAT_RECORD_FEED, GBFS_STATUS_TOPIC
from dockline.sources.tables import read_table


def gbfs_status(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """GBFS station status: bikes (e-bikes not added), docks, 0/1 flags, feed time."""
    return common.gbfs_status_rows(spark, folder, on_error)


def gbfs_status_ebikes(spark: SparkSession, folder: str) -> DataFrame:
    """Permissive GBFS status: e-bikes counted as bikes, any producer, bad messages skipped."""
    return d.decode_messages(
        common.messages(spark, folder, [GBFS_STATUS_TOPIC]),
        d.GBFS_STATUS_ANY_PRODUCER,
        d.STATUS_EBIKES,
        lenient=True,
    )


def gbfs_information(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """GBFS station information: name and position per station per poll."""
    return common.gbfs_information_rows(spark, folder, on_error)


def citybikes_status(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """CityBikes v2 status of the San Francisco feed; both flag keys required."""
    return d.decode_messages(
        common.messages(spark, folder, [CITYBIKES_TOPICS[0]]),
        d.CITYBIKES_STATUS_ROUTES,
        d.STATUS,
        on_error,
    )


def citybikes_information(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """CityBikes v2 name and position rows of the San Francisco feed."""
    return d.decode_messages(
        common.messages(spark, folder, [CITYBIKES_TOPICS[0]]),
        d.CITYBIKES_INFORMATION_ROUTES,
        d.INFORMATION,
        on_error,
    )


def citybikes_records(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """Nine-column station records from both CityBikes city feeds; absent flags are true."""
    return common.citybikes_record_rows(spark, folder, on_error)


def citybikes_all_networks(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """Station records of every registered CityBikes network, tagged with its network id."""
    registry = (
        read_table(spark, folder, "feed_registry")
        .where(F.col("dialect") == "citybikes_v2")
        .select("topic", "network_id")
        .distinct()
    )
    tagged = read_table(spark, folder, "feed_messages").join(registry, "topic", "inner")
    return d.decode_messages(
        tagged, d.CITYBIKES_RECORD_ROUTES, d.RECORD, on_error, keep=["network_id"]
    )


def flat_station_records(spark: SparkSession, folder: str) -> DataFrame:
    """Flat JSON station records decoded by field name, one row per message."""
    return common.flat_record_rows(spark, folder)


def route_status(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """Status messages routed by producer id to the GBFS or CityBikes decoder."""
    return common.routed_status_rows(spark, folder, on_error)


def route_information(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """Information messages routed by producer id to the GBFS or CityBikes decoder."""
    return common.routed_information_rows(spark, folder, on_error)


def station_records_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded flat records encoded back to one keyless JSON message each."""
    return d.encode_flat_records(common.flat_record_rows(spark, folder))


def union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The three city feeds stacked into one station-record table, every row kept."""
    return _union([common.flat_record_rows(spark, folder), common.citybikes_record_rows(spark, folder)])


def tagged_feeds(spark: SparkSession, folder: str) -> DataFrame:
    flat = common.flat_record_rows(spark, folder)
    citybikes = common.citybikes_record_rows(spark, folder, keep_topic=True).withColumnRenamed(
        "topic", "feed"
    )
    return union_tagged([(FLAT_RECORD_FEED, flat), (None, citybikes)])


def union_feeds_tagged(spark: SparkSession, folder: str) -> DataFrame:
    """The city feeds stacked with a leading ``feed`` column (the topic of each row)."""
    return tagged_feeds(spark, folder)
