"""Station marts: newest record per station, per window, per feed, and views over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.operators.latest import TEN_MINUTES, newest_per_key, newest_per_window
from dockline.operators.ordered import TEN_MINUTES as BUCKET_SECONDS
from dockline.operators.ordered import previous_in_order
from dockline.operators.probes import MAX_AGE_SECONDS, audit_records, lower_median
from dockline.plans import common
from dockline.plans.feeds import tagged_feeds, union_feeds
from dockline.schemas import KEYED_RECORD_COLUMNS, RECORD_COLUMNS
from dockline.sinks.files import write_mart_csv
from dockline.sources.tables import read_table

STATE_COLUMNS = ["bikes_available", "docks_available", "is_renting", "is_returning"]


def newest_per_station(records: DataFrame) -> DataFrame:
    """Newest record per station id (NULL ids form one group), station id first."""
    return newest_per_key(records, ["station_id"], ["last_updated"], KEYED_RECORD_COLUMNS)


def newest_per_station_window(records: DataFrame, width_seconds: int = TEN_MINUTES) -> DataFrame:
    """Newest record per station and tumbling window, with ``window_start`` first."""
    return newest_per_window(records, ["station_id"], "last_updated", width_seconds, RECORD_COLUMNS)


def latest_per_station(spark: SparkSession, folder: str) -> DataFrame:
    """Newest flat station record per station over the whole record stream."""
    return newest_per_station(common.flat_record_rows(spark, folder))


def latest_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Newest flat station record per station and ten-minute window, window shown."""
    return newest_per_station_window(common.flat_record_rows(spark, folder))


def station_mart_windowed(spark: SparkSession, folder: str) -> DataFrame:
    """The windowed mart: newest record per station per ten-minute window, three feeds."""
    return newest_per_station_window(union_feeds(spark, folder)).select(*RECORD_COLUMNS)


def station_mart_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The default mart: every station once with its newest record over three feeds."""
    return newest_per_station(union_feeds(spark, folder))


def publish_snapshot_mart(spark: SparkSession, folder: str, root: str, batch_id: int = 0) -> str:
    """Write the default mart as one headed CSV file, canonical column order, as the new
    current version under ``root``; return its folder."""
    return write_mart_csv(station_mart_snapshot(spark, folder).select(*RECORD_COLUMNS), root, batch_id)


def publish_windowed_mart(spark: SparkSession, folder: str, root: str, batch_id: int = 0) -> str:
    """Write the windowed mart as one headed CSV file as the new current version under ``root``."""
    return write_mart_csv(station_mart_windowed(spark, folder), root, batch_id)


def snapshot_now(spark: SparkSession, folder: str) -> int:
    """The audit clock for snapshot probes: the newest arrival on the feeds read."""
    sr = read_table(spark, folder, "station_records").select("kafka_ts")
    fm = common.messages(spark, folder).select("kafka_ts")
    return common.latest_epoch_seconds(sr.unionByName(fm), "kafka_ts")


def audit_station_snapshot(spark: SparkSession, folder: str, now: int | None = None) -> DataFrame:
    """The five row-level probes run directly on the newest-per-station snapshot."""
    now = snapshot_now(spark, folder) if now is None else now
    return audit_records(station_mart_snapshot(spark, folder), now)


def empty_or_full_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations whose newest record shows no bikes to rent or no docks to return to."""
    snap = station_mart_snapshot(spark, folder).where(F.col("station_id").isNotNull())
    empty = F.coalesce(F.col("bikes_available") == 0, F.lit(False))
    full = F.coalesce(F.col("docks_available") == 0, F.lit(False))
    return snap.where(empty | full).select(
        "station_id",
        empty.alias("is_empty"),
        full.alias("is_full"),
        "bikes_available",
        "docks_available",
        "last_updated",
    )


def network_availability_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes and docks each feed offers per ten-minute window, from newest station rows."""
    rows = tagged_feeds(spark, folder).where(
        F.col("station_id").isNotNull() & F.col("last_updated").isNotNull()
    )
    newest = newest_per_window(
        rows, ["feed", "station_id"], "last_updated", TEN_MINUTES, ["feed"] + RECORD_COLUMNS
    )
    return newest.groupBy("feed", "window_start").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("bikes_available").cast("long").alias("bikes"),
        F.sum("docks_available").cast("long").alias("docks"),
        F.count_if(F.coalesce(F.col("is_renting"), F.lit(False))).alias("renting_stations"),
    )


def freshness_per_feed(spark: SparkSession, folder: str, now: int | None = None) -> DataFrame:
    """The freshness probe applied to each city feed's newest station records."""
    now = snapshot_now(spark, folder) if now is None else now
    rows = tagged_feeds(spark, folder).where(F.col("station_id").isNotNull())
    newest = newest_per_key(rows, ["feed", "station_id"], ["last_updated"], ["feed"] + RECORD_COLUMNS)
    per_feed = newest.groupBy("feed").agg(
        F.count(F.lit(1)).alias("stations"), lower_median("last_updated").alias("_m")
    )
    age = (F.lit(now).cast("long") - F.col("_m")).cast("long")
    return per_feed.select(
        "feed",
        F.col("stations").cast("long"),
        age.alias("age"),
        (age.isNull() | (age > MAX_AGE_SECONDS)).alias("failed"),
    )


def station_state_changes(spark: SparkSession, folder: str) -> DataFrame:
    """A change log of flat records: a row whenever a station's bikes, docks or flags change."""
    rows = (
        common.flat_record_rows(spark, folder)
        .where(F.col("station_id").isNotNull() & F.col("last_updated").isNotNull())
        .dropDuplicates()
    )
    order = ["last_updated"] + [c for c in RECORD_COLUMNS if c not in ("station_id", "last_updated")]
    # Flat records are re-sent continually and one hub may carry a large share of them,
    # so the timeline is cut into ten-minute buckets.
    scanned = previous_in_order(
        rows, ["station_id"], "last_updated", order, STATE_COLUMNS, bucket_seconds=BUCKET_SECONDS, seq_col="seq"
    )
    same = F.lit(True)
    for c in STATE_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    return scanned.where((F.col("seq") == 1) | ~same).select(
        "station_id",
        "seq",
        "last_updated",
        *STATE_COLUMNS,
        "prev_bikes_available",
        "prev_docks_available",
    )
