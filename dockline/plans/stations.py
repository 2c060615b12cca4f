"""Station directory and the history of station names and positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.operators.ordered import previous_in_order
from dockline.plans import common

ATTRIBUTES = ["name", "latitude", "longitude"]
HISTORY_COLUMNS = ["station_id", "valid_from", "valid_to", "name", "latitude", "longitude", "is_current"]


def station_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Each GBFS station's newest name and position, first sighting and version count."""
    info = common.gbfs_information_rows(spark, folder).where(F.col("station_id").isNotNull())
    # One aggregate over one decode: the newest row, the first sighting and the number
    # of distinct (name, position) versions.
    per_station = info.groupBy("station_id").agg(
        F.max(F.struct("last_updated", *ATTRIBUTES)).alias("_newest"),
        F.min("last_updated").alias("first_seen"),
        F.count_distinct(F.struct(*ATTRIBUTES)).alias("versions"),
    )
    return per_station.select(
        "station_id",
        *[F.col(f"_newest.{c}").alias(c) for c in ATTRIBUTES],
        F.col("_newest.last_updated").alias("last_updated"),
        "first_seen",
        F.col("versions").cast("long"),
    )


def info_versions(info: DataFrame) -> DataFrame:
    """Validity intervals of station attributes from information rows.

    A version is a maximal run of consecutive rows (by time, then attributes ascending,
    NULL first) with equal name and position; ``valid_to`` is the next version's start.
    Also returns ``last_seen``, the time of the run's last row, so later rows can be merged
    without the raw history.
    """
    rows = info.where(F.col("station_id").isNotNull() & F.col("last_updated").isNotNull()).select(
        "station_id", "last_updated", *ATTRIBUTES
    )
    order = ["last_updated"] + ATTRIBUTES
    scanned = previous_in_order(
        rows, ["station_id"], "last_updated", order, ATTRIBUTES + ["last_updated"], seq_col="_seq"
    )
    same = F.lit(True)
    for c in ATTRIBUTES:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    # A version starts where the attributes change; the row before a start closes the
    # previous version, so each start carries the previous version's last time.
    starts = scanned.where((F.col("_seq") == 1) | ~same).select(
        "station_id",
        F.col("last_updated").alias("valid_from"),
        *ATTRIBUTES,
        F.col("prev_last_updated").alias("_closes_previous"),
    )
    nexts = previous_in_order(
        starts, ["station_id"], "valid_from", ["valid_from"] + ATTRIBUTES,
        ["valid_from", "_closes_previous"], descending=True, prefix="next_",
    )
    newest = rows.groupBy("station_id").agg(F.max("last_updated").alias("_newest"))
    return nexts.join(newest, "station_id").select(
        "station_id",
        "valid_from",
        F.col("next_valid_from").alias("valid_to"),
        *ATTRIBUTES,
        F.col("next_valid_from").isNull().alias("is_current"),
        F.coalesce(F.col("next__closes_previous"), F.col("_newest")).alias("last_seen"),
    )


def merge_info_history(history: DataFrame, new_info: DataFrame, all_info: DataFrame | None = None) -> DataFrame:
    """Merge new information rows into a history table made by ``info_versions``.

    ``history`` is the stored table (read back from where the last merge wrote it). Each
    stored version stands for its first and last row; together with the new rows they
    rebuild exactly the versions the full raw history would give, as long as no new row is older
    than its station's last stored one. A late row may fall inside a stored version, whose rows
    in between are not kept; stations with late rows are rebuilt from ``all_info``, every
    information row so far. Without it, late rows are left out.
    """
    seen = history.groupBy("station_id").agg(F.max("last_seen").alias("_seen"))
    placed = new_info.select("station_id", "last_updated", *ATTRIBUTES).join(seen, "station_id", "left")
    late = F.coalesce(F.col("last_updated") < F.col("_seen"), F.lit(False))
    if all_info is None:
        new_info = placed.where(~late)
    else:
        stations = placed.where(late).select("station_id").distinct()
        again = all_info.select("station_id", "last_updated", *ATTRIBUTES).join(stations, "station_id", "left_semi")
        history = history.join(stations, "station_id", "left_anti")
        new_info = new_info.select("station_id", "last_updated", *ATTRIBUTES).unionByName(again).distinct()
    firsts = history.select("station_id", F.col("valid_from").alias("last_updated"), *ATTRIBUTES)
    lasts = history.select("station_id", F.col("last_seen").alias("last_updated"), *ATTRIBUTES)
    rows = firsts.unionByName(lasts).unionByName(new_info.select("station_id", "last_updated", *ATTRIBUTES))
    return info_versions(rows)


def station_info_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals of every GBFS station's name and position."""
    return info_versions(common.gbfs_information_rows(spark, folder)).select(*HISTORY_COLUMNS)
