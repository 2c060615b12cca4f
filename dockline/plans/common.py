"""Inputs shared by the batch jobs: decoded feeds read from the platform's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.operators import decode as d
from dockline.schemas import (
    CITYBIKES_TOPICS,
    GBFS_INFORMATION_TOPIC,
    GBFS_STATUS_TOPIC,
)
from dockline.sources.tables import read_table, spread_small_scan


def messages(spark: SparkSession, folder: str, topics: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """``feed_messages``, optionally only the given topics (pushed to the Parquet scan)."""
    df = read_table(spark, folder, "feed_messages")
    if topics is not None:
        df = df.where(F.col("topic").isin(*topics))
    return spread_small_scan(df)


def gbfs_status_rows(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    return d.decode_messages(
        messages(spark, folder, [GBFS_STATUS_TOPIC]), d.GBFS_STATUS_ROUTES, d.STATUS, on_error
    )


def gbfs_information_rows(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    return d.decode_messages(
        messages(spark, folder, [GBFS_INFORMATION_TOPIC]),
        d.GBFS_INFORMATION_ROUTES,
        d.INFORMATION,
        on_error,
    )


def routed_status_rows(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    return d.decode_messages(
        messages(spark, folder, [GBFS_STATUS_TOPIC, CITYBIKES_TOPICS[0]]),
        d.STATUS_ROUTER,
        d.STATUS,
        on_error,
    )


def routed_information_rows(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    return d.decode_messages(
        messages(spark, folder, [GBFS_INFORMATION_TOPIC, CITYBIKES_TOPICS[0]]),
        d.INFORMATION_ROUTER,
        d.INFORMATION,
        on_error,
    )


def citybikes_record_rows(
    spark: SparkSession, folder: str, on_error: str = "drop", keep_topic: bool = False
) -> DataFrame:
    return d.decode_messages(
        messages(spark, folder, list(CITYBIKES_TOPICS)),
        d.CITYBIKES_RECORD_ROUTES,
        d.RECORD,
        on_error,
        keep=["topic"] if keep_topic else None,
    )


def flat_record_rows(spark: SparkSession, folder: str) -> DataFrame:
    return d.decode_flat_records(read_table(spark, folder, "station_records", spread=True))


def latest_epoch_seconds(df: DataFrame, ts_col: str) -> int:
    """The newest value of a timestamp column in epoch seconds (one aggregated value)."""
    value = df.agg(F.unix_seconds(F.max(ts_col))).first()[0]
    return int(value) if value is not None else 0
