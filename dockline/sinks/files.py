"""File sinks for the station jobs.

The archive appends Parquet partitioned by date and reports the rows it wrote from the
write itself (an observed metric, not a second scan). Results that replace earlier ones
(marts, snapshots) are written as new versions and committed in a commit table; readers
take the newest committed version, so nobody sees a half-written result and nothing is
deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

ARCHIVE_SCHEMA = "raw_payload STRING, date STRING"
BATCH_LOG_SCHEMA = "batch_id BIGINT, path STRING, rows BIGINT, query STRING, committed_at TIMESTAMP"
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: Parquet options for whole messages. One message may hold megabytes of text that compress well, and a
#: reader takes up to 4,096 rows of a row group at once, so row groups are small and their size is checked often.
MESSAGE_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.block.size.row.check.min": "10",
    "parquet.page.size.row.check.min": "10",
}


def write_archive(raw: DataFrame, path: str, name: str = "archive") -> int:
    """Append ``(raw_payload, date)`` rows as Parquet partitioned by ``date``; return rows written."""
    observed = Observation(name)
    raw.select("raw_payload", "date").observe(observed, F.count(F.lit(1)).alias("rows")).write.mode(
        "append"
    ).partitionBy("date").parquet(path)
    return int(observed.get["rows"])


def read_archive(spark: SparkSession, path: str, day: str | None = None) -> DataFrame:
    """An archive as ``(raw_payload, date)``; with ``day`` only that partition is read."""
    df = spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    return df if day is None else df.where(F.col("date") == F.lit(day))


def _token() -> str:
    return uuid.uuid4().hex[:12]


def write_version(
    df: DataFrame,
    root: str,
    batch_id: int,
    fmt: str = "parquet",
    files: int | None = None,
    name: str = "version",
    query: str = "",
    publish_empty: bool = True,
) -> str:
    """Write ``df`` as a new version under ``root`` and commit it; return its folder.

    A version is written to a fresh folder and then recorded in the commit table
    ``<root>/_commits``. Nothing is deleted or overwritten, so a reader (``latest_version``)
    always finds a complete result, and a write cut short by a lost executor or a restart
    leaves only an uncommitted folder behind. ``query`` names the streaming query whose batch
    this is, by its checkpoint. Without ``publish_empty``, a version without rows isn't committed,
    so readers keep the previous one.
    """
    spark = df.sparkSession
    root = root.rstrip("/")
    path = f"{root}/versions/batch_id={batch_id}/run={_token()}"
    observed = Observation(f"{name}-{batch_id}-{_token()}")
    out = df.observe(observed, F.count(F.lit(1)).alias("rows"))
    if files:
        out = out.repartition(files)
    writer = out.write.mode("errorifexists")
    if fmt == "csv":
        # Names keep their leading and trailing blanks; Spark's CSV writer trims by default.
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    elif fmt == "text":
        writer.text(path)
    else:
        writer.parquet(path)
    rows = int(observed.get["rows"])
    if rows == 0 and not publish_empty:
        return path
    log = spark.createDataFrame([(batch_id, path, rows, query)], BATCH_LOG_SCHEMA.rpartition(",")[0])
    log.withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(f"{root}/_commits")
    return path


def ensure_commit_table(spark: SparkSession, root: str, schema: str = BATCH_LOG_SCHEMA, name: str = "_commits") -> None:
    """Create ``<root>/<name>`` empty if it does not exist yet (appending no rows is a no-op
    otherwise), so the first lookup of a starting job reads an empty table."""
    spark.createDataFrame([], schema).write.mode("append").parquet(f"{root.rstrip('/')}/{name}")


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    """The commit table under ``root``; None only when there is none. Any other error stops the job,
    as a snapshot made without its predecessor would lose rows."""
    try:
        return spark.read.schema(BATCH_LOG_SCHEMA).parquet(f"{root.rstrip('/')}/_commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def last_batch(spark: SparkSession, root: str, query: str) -> int:
    """The last batch that ``query`` committed under ``root``, -1 before its first."""
    log = _commits(spark, root)
    newest = None if log is None else log.where(F.col("query") == query).agg(F.max("batch_id")).first()[0]
    return -1 if newest is None else int(newest)


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """``(batch_id, folder)`` of the newest committed version under ``root``, or None."""
    log = _commits(spark, root)
    if log is None:
        return None
    row = log.agg(F.max(F.struct("committed_at", "batch_id", "path")).alias("b")).first()
    if row is None or row["b"] is None:
        return None
    return int(row["b"]["batch_id"]), row["b"]["path"]


def write_mart_csv(df: DataFrame, root: str, batch_id: int = 0, files: int = 1, publish_empty: bool = True) -> str:
    """Publish ``df`` as the current mart: one headed CSV file (by default) in a new version.

    The newest committed version replaces the previous one for readers; the repartition
    only narrows the final write, so the work before it stays parallel.
    """
    return write_version(df, root, batch_id, fmt="csv", files=files, name="mart", publish_empty=publish_empty)


def write_batch_folder(df: DataFrame, root: str, batch_id: int, files: int = 1) -> str:
    """Write one micro-batch's mart into its own committed folder, unless it has no rows."""
    return write_version(df, root, batch_id, fmt="csv", files=files, name="mart-batch", publish_empty=False)


def latest_batch_path(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest committed micro-batch, or None before the first commit."""
    last = latest_version(spark, root)
    return None if last is None else last[1]


def json_messages(df: DataFrame, key_col: str | None = None) -> DataFrame:
    """Rows as bus messages: ``value`` is the row as a JSON object (NULL fields left out).

    With ``key_col`` the messages are keyed by that column, which is left out of the value.
    """
    if key_col is None:
        return df.select(F.lit(None).cast("string").alias("key"), F.to_json(F.struct(*df.columns)).alias("value"))
    rest = [c for c in df.columns if c != key_col]
    return df.select(F.col(key_col).cast("string").alias("key"), F.to_json(F.struct(*rest)).alias("value"))


def write_messages(messages: DataFrame, path: str | None = None, kafka: dict | None = None) -> None:
    """Publish ``(key, value)`` messages to Kafka when ``kafka`` options are given, else as text.

    ``kafka`` holds the connector options, e.g. ``{"kafka.bootstrap.servers": ..., "topic": ...}``.
    """
    if kafka:
        messages.write.format("kafka").options(**kafka).save()
    elif path:
        messages.select("value").write.mode("append").text(path)
    else:
        raise ValueError("give a Kafka topic or a path")
