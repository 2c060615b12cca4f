"""Audit jobs over the mart CSV files: typed reads, schema inference and probes.

Each mart file is one row of ``mart_files`` holding the whole CSV text. The jobs split
files into lines and fields in parallel and group by file id, so any number of files is
audited in one job and a file with no data lines still gets every probe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.functions.csvtext import data_lines
from dockline.operators import probes as p
from dockline.plans.common import latest_epoch_seconds
from dockline.sources.tables import read_table


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mart_files")


def audit_clock(spark: SparkSession, folder: str) -> int:
    """The audit clock: when the newest mart file was written, in epoch seconds."""
    return latest_epoch_seconds(_files(spark, folder), "written_at")


def mart_csv_fixed_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every mart file's data lines as typed records, columns bound by position."""
    return p.mart_records(_files(spark, folder))


def mart_csv_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Each mart file's header names with the types inferred from its own values."""
    return p.mart_inferred_types(_files(spark, folder))


def _single_probe(spark: SparkSession, folder: str, probe: str, now: int | None = None) -> DataFrame:
    files = _files(spark, folder)
    if probe in (p.MISTYPED_FIELDS, p.MISNAMED_FIELDS):
        wide = p.mart_schema_probes(files)
    else:
        now = audit_clock(spark, folder) if now is None and probe == p.FRESHNESS else (now or 0)
        rows = p.row_probe_values(p.mart_records(files), now, ["file_id"])
        wide = files.select("file_id").join(rows, "file_id", "left")
        if probe != p.FRESHNESS:
            wide = wide.withColumn(probe, F.coalesce(F.col(probe), F.lit(0)).cast("long"))
    value = F.col(probe).cast("long")
    return wide.select(
        "file_id", value.alias("value"), p.failed_of(F.lit(probe), value).alias("failed")
    )


def probe_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per mart file: station ids that occur on two or more data lines."""
    return _single_probe(spark, folder, p.DUPLICATED_IDS)


def probe_mistyped_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Per mart file: coordinate positions whose values are not inferred as DOUBLE."""
    return _single_probe(spark, folder, p.MISTYPED_FIELDS)


def probe_misnamed_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Per mart file: coordinate positions whose header is not latitude, longitude."""
    return _single_probe(spark, folder, p.MISNAMED_FIELDS)


def probe_null_latitude(spark: SparkSession, folder: str) -> DataFrame:
    """Per mart file: data lines with a missing or unreadable latitude."""
    return _single_probe(spark, folder, p.NULL_LATITUDE)


def probe_null_longitude(spark: SparkSession, folder: str) -> DataFrame:
    """Per mart file: data lines with a missing or unreadable longitude."""
    return _single_probe(spark, folder, p.NULL_LONGITUDE)


def probe_negative_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per mart file: data lines with a negative bike or dock count."""
    return _single_probe(spark, folder, p.NEGATIVE_COUNTS)


def probe_freshness(spark: SparkSession, folder: str, now: int | None = None) -> DataFrame:
    """Per mart file: now minus the lower median update time; fails above 600 s."""
    return _single_probe(spark, folder, p.FRESHNESS, now)


def probe_freshness_approx(
    spark: SparkSession, folder: str, now: int | None = None, relative_error: float = 0.25
) -> DataFrame:
    """Freshness from a quantile sketch: bounded memory per file, rank error ``relative_error``."""
    files = _files(spark, folder)
    now = audit_clock(spark, folder) if now is None else now
    rows = p.row_probe_values(
        p.mart_records(files), now, ["file_id"], median="approx", relative_error=relative_error
    )
    value = F.col(p.FRESHNESS).cast("long")
    return files.select("file_id").join(rows, "file_id", "left").select(
        "file_id", value.alias("value"), p.failed_of(F.lit(p.FRESHNESS), value).alias("failed")
    )


def audit_mart_files(spark: SparkSession, folder: str, now: int | None = None) -> DataFrame:
    """The seven probes for every mart file: value, unit and verdict per probe."""
    now = audit_clock(spark, folder) if now is None else now
    return p.mart_probe_rows(_files(spark, folder), now)


def audit_verdict(spark: SparkSession, folder: str, now: int | None = None) -> DataFrame:
    """Pass or fail per mart file, with the failing probes in report order."""
    return p.verdicts(audit_mart_files(spark, folder, now), ["file_id"])


def probe_metrics(
    spark: SparkSession, folder: str, now: int | None = None, job_flow_id: str = "local"
) -> DataFrame:
    """Each mart file's probe results as monitoring metric rows."""
    return p.probe_metric_rows(audit_mart_files(spark, folder, now), job_flow_id, ["file_id"])


def mart_latest_file(spark: SparkSession, folder: str) -> DataFrame:
    """The newest mart file a reader should use, with its number of data lines."""
    files = _files(spark, folder)
    # Find the newest file by its small key first, then fetch only that file's text.
    key = files.agg(F.max(F.struct("written_at", "file_id")).alias("k")).select(
        F.col("k.file_id").alias("file_id")
    )
    newest = files.join(F.broadcast(key), "file_id")
    return newest.select(
        "file_id",
        "batch_id",
        "written_at",
        "path",
        F.size(data_lines(F.col("csv_text"))).cast("long").alias("data_lines"),
    )


def schema_probe_values(inferred_columns: list[tuple[str, str]]) -> dict[str, int]:
    """Mistyped and misnamed coordinate positions from a file's own header and types.

    ``inferred_columns`` is the ``(name, type)`` list of a mart read with inferred types; a
    missing position counts as both mistyped and misnamed.
    """
    mistyped = misnamed = 0
    for position, expected in ((p.LATITUDE_POSITION, "latitude"), (p.LONGITUDE_POSITION, "longitude")):
        if len(inferred_columns) < position:
            mistyped += 1
            misnamed += 1
            continue
        name, dtype = inferred_columns[position - 1]
        mistyped += dtype != "double"
        misnamed += name != expected
    return {p.MISTYPED_FIELDS: mistyped, p.MISNAMED_FIELDS: misnamed}


def audit_mart_path(spark: SparkSession, path: str, now: int, job_flow_id: str = "local") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Audit a mart CSV folder on storage: ``(probe rows, verdict, metric rows)``.

    The row probes run on the records bound by position; the schema probes read the
    file's own header and inferred types, so swapped or mistyped columns are caught.
    """
    from dockline.sources.mart_csv import read_mart, read_mart_inferred

    records = read_mart(spark, path)
    schema = schema_probe_values(read_mart_inferred(spark, path).dtypes)
    rows = p.audit_records(records, now)
    schema_rows = spark.createDataFrame(
        [(name, value > 0, value, p.COUNT_UNIT) for name, value in schema.items()],
        "probe STRING, failed BOOLEAN, value BIGINT, unit STRING",
    )
    probes = rows.unionByName(schema_rows).withColumn("mart", F.lit(path))
    return probes, p.verdicts(probes, ["mart"]), p.probe_metric_rows(probes, job_flow_id, ["mart"])
