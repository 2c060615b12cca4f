"""Data-quality probes over station records and over mart CSV files.

A probe reports ``(probe, failed, value, unit)``. Count probes fail when their value is
above zero; the freshness probe reports ``now`` minus the lower median of the stations'
update times in seconds and fails above 600 seconds, or when no time is known.

All probes of one table come from one pass: a single grouped aggregate computes the NULL,
negative and freshness values together, and one grouped count finds repeated ids. Grouping
columns (a file id, a feed) let the same code audit many marts at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.functions.csvtext import csv_fields, data_lines, header_line
from dockline.schemas import RECORD_COLUMNS

DUPLICATED_IDS = "duplicated-station-ids"
MISTYPED_FIELDS = "mistyped-fields"
MISNAMED_FIELDS = "misnamed-fields"
NULL_LATITUDE = "null-latitude"
NULL_LONGITUDE = "null-longitude"
NEGATIVE_COUNTS = "negative-counts"
FRESHNESS = "station-last-updated-age"

# Probe names in report order.
REPORT_ORDER = [
    DUPLICATED_IDS,
    MISTYPED_FIELDS,
    MISNAMED_FIELDS,
    NULL_LATITUDE,
    NULL_LONGITUDE,
    NEGATIVE_COUNTS,
    FRESHNESS,
]
ROW_PROBES = [DUPLICATED_IDS, NULL_LATITUDE, NULL_LONGITUDE, NEGATIVE_COUNTS, FRESHNESS]

MAX_AGE_SECONDS = 600
COUNT_UNIT = "Count"
SECONDS_UNIT = "Seconds"

# Positions (1-based) of latitude and longitude in the canonical record layout.
LATITUDE_POSITION = 8
LONGITUDE_POSITION = 9

_INT_PATTERN = r"^[+-]?[0-9]+$"
_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def lower_median(col: str) -> Column:
    """The smallest value v with at least half of the non-NULL values <= v (exact)."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col})").cast("long")


def approx_median(col: str, relative_error: float = 0.25) -> Column:
    """A value whose rank lies within ``relative_error * n`` of the median (a sketch)."""
    accuracy = max(int(round(1.0 / relative_error)), 1)
    return F.percentile_approx(F.col(col), F.lit(0.5), F.lit(accuracy)).cast("long")


def unit_of(probe: Column) -> Column:
    return F.when(probe == F.lit(FRESHNESS), F.lit(SECONDS_UNIT)).otherwise(F.lit(COUNT_UNIT))


def failed_of(probe: Column, value: Column, max_age: int = MAX_AGE_SECONDS) -> Column:
    return F.when(
        probe == F.lit(FRESHNESS), value.isNull() | (value > F.lit(max_age))
    ).otherwise(F.coalesce(value > 0, F.lit(False)))


def row_probe_values(
    records: DataFrame,
    now: int,
    group_cols: list[str] | None = None,
    median: str = "exact",
    relative_error: float = 0.25,
) -> DataFrame:
    """One wide row per group with the five row-level probe values as BIGINT columns.

    Groups without any data row do not appear; join the result to the full list of
    groups and fill the counts with 0 where needed.
    """
    g = group_cols or []
    med = lower_median("last_updated") if median == "exact" else approx_median("last_updated", relative_error)
    stats = records.groupBy(*g).agg(
        F.count_if(F.col("latitude").isNull()).alias(NULL_LATITUDE),
        F.count_if(F.col("longitude").isNull()).alias(NULL_LONGITUDE),
        F.count_if(
            F.coalesce(F.col("bikes_available") < 0, F.lit(False))
            | F.coalesce(F.col("docks_available") < 0, F.lit(False))
        ).alias(NEGATIVE_COUNTS),
        (F.lit(now).cast("long") - med).alias(FRESHNESS),
    )
    repeated = (
        records.where(F.col("station_id").isNotNull())
        .groupBy(*g, "station_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .groupBy(*g)
        .agg(F.count(F.lit(1)).alias(DUPLICATED_IDS))
    )
    # Stack the two partial results and fold them into one row per group; with no group
    # columns this is a global aggregate, so an empty table still reports every probe.
    others = [NULL_LATITUDE, NULL_LONGITUDE, NEGATIVE_COUNTS, FRESHNESS]
    stacked = stats.withColumn(DUPLICATED_IDS, F.lit(None).cast("long")).unionByName(
        repeated.select(*g, DUPLICATED_IDS, *[F.lit(None).cast("long").alias(p) for p in others])
    )
    folded = stacked.groupBy(*g).agg(*[F.max(p).alias(p) for p in [DUPLICATED_IDS] + others])
    return folded.select(
        *g,
        F.coalesce(F.col(DUPLICATED_IDS), F.lit(0)).cast("long").alias(DUPLICATED_IDS),
        *[
            F.coalesce(F.col(p), F.lit(0)).cast("long").alias(p)
            for p in (NULL_LATITUDE, NULL_LONGITUDE, NEGATIVE_COUNTS)
        ],
        F.col(FRESHNESS).cast("long").alias(FRESHNESS),
    )


def to_probe_rows(wide: DataFrame, probes: list[str], group_cols: list[str] | None = None) -> DataFrame:
    """Unpivot wide probe values into ``(group..., probe, failed, value, unit)`` rows."""
    g = group_cols or []
    long = wide.unpivot(g, probes, "probe", "value")
    return long.select(
        *g,
        "probe",
        failed_of(F.col("probe"), F.col("value")).alias("failed"),
        F.col("value").cast("long").alias("value"),
        unit_of(F.col("probe")).alias("unit"),
    )


def audit_records(records: DataFrame, now: int) -> DataFrame:
    """The five row-level probes over a station-record table, one row per probe."""
    wide = row_probe_values(records, now)
    return to_probe_rows(wide, ROW_PROBES)


# ---------------------------------------------------------------- mart CSV files


def _int_text(f: Column, low: int, high: int) -> Column:
    as_long = f.try_cast("long")
    return f.rlike(_INT_PATTERN) & as_long.isNotNull() & as_long.between(low, high)


def _typed(f: Column, kind: str) -> Column:
    """A CSV field as ``kind``; NULL when empty or not of that type."""
    if kind == "int":
        return F.when(f.rlike(_INT_PATTERN), f.try_cast("int"))
    if kind == "long":
        return F.when(f.rlike(_INT_PATTERN), f.try_cast("long"))
    if kind == "double":
        return F.when(f.rlike(_NUMBER_PATTERN), f.try_cast("double"))
    if kind == "boolean":
        low = F.lower(f)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    return F.when(f != "", f)


_RECORD_KINDS = ["int", "int", "boolean", "boolean", "long", "string", "string", "double", "double"]


def mart_data_lines(mart_files: DataFrame) -> DataFrame:
    """``(file_id, line_no, fields)``: one row per data line, fields split and unquoted."""
    return mart_files.select(
        "file_id", F.posexplode(data_lines(F.col("csv_text"))).alias("_pos", "_line")
    ).select(
        "file_id",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        csv_fields(F.col("_line")).alias("fields"),
    )


def bind_records(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Fields bound by position to the nine record columns, unparseable values NULL."""
    keep = keep if keep is not None else ["file_id", "line_no"]
    cols = [
        _typed(F.try_element_at(F.col("fields"), F.lit(i + 1)), kind).alias(name)
        for i, (name, kind) in enumerate(zip(RECORD_COLUMNS, _RECORD_KINDS))
    ]
    return lines.select(*keep, *cols)


def mart_records(mart_files: DataFrame) -> DataFrame:
    """Every mart file's data lines as typed station records with file id and line number."""
    return bind_records(mart_data_lines(mart_files))


def mart_inferred_types(mart_files: DataFrame) -> DataFrame:
    """``(file_id, position, column_name, inferred_type)`` per header field of every file.

    The type is the first of INT, BIGINT, DOUBLE, BOOLEAN and STRING that every non-empty
    value at that position parses as; a position with no non-empty value is STRING.
    """
    header = mart_files.select(
        "file_id", F.posexplode(csv_fields(header_line(F.col("csv_text")))).alias("_p", "column_name")
    ).select("file_id", (F.col("_p") + 1).cast("int").alias("position"), "column_name")
    values = (
        mart_data_lines(mart_files)
        .select("file_id", F.posexplode("fields").alias("_p", "v"))
        .where(F.col("v") != "")
        .select("file_id", (F.col("_p") + 1).cast("int").alias("position"), "v")
    )
    v = F.col("v")
    kinds = values.groupBy("file_id", "position").agg(
        F.bool_and(_int_text(v, -(2**31), 2**31 - 1)).alias("_int"),
        F.bool_and(_int_text(v, -(2**63), 2**63 - 1)).alias("_long"),
        F.bool_and(v.rlike(_NUMBER_PATTERN) & v.try_cast("double").isNotNull()).alias("_double"),
        F.bool_and(F.lower(v).isin("true", "false")).alias("_bool"),
    )
    inferred = (
        F.when(F.col("_int"), "INT")
        .when(F.col("_long"), "BIGINT")
        .when(F.col("_double"), "DOUBLE")
        .when(F.col("_bool"), "BOOLEAN")
        .otherwise("STRING")
    )
    return header.join(kinds, ["file_id", "position"], "left").select(
        "file_id", "position", "column_name", inferred.alias("inferred_type")
    )


def mart_schema_probes(mart_files: DataFrame) -> DataFrame:
    """``(file_id, mistyped-fields, misnamed-fields)`` from each file's own header and values."""
    types = mart_inferred_types(mart_files).where(
        F.col("position").isin(LATITUDE_POSITION, LONGITUDE_POSITION)
    )
    per_file = types.groupBy("file_id").agg(
        F.count_if(F.col("inferred_type") == "DOUBLE").alias("_typed_ok"),
        F.count_if(
            ((F.col("position") == LATITUDE_POSITION) & (F.col("column_name") == "latitude"))
            | ((F.col("position") == LONGITUDE_POSITION) & (F.col("column_name") == "longitude"))
        ).alias("_named_ok"),
    )
    return mart_files.select("file_id").join(per_file, "file_id", "left").select(
        "file_id",
        (F.lit(2) - F.coalesce(F.col("_typed_ok"), F.lit(0))).cast("long").alias(MISTYPED_FIELDS),
        (F.lit(2) - F.coalesce(F.col("_named_ok"), F.lit(0))).cast("long").alias(MISNAMED_FIELDS),
    )


def mart_probe_values(
    mart_files: DataFrame, now: int, median: str = "exact", relative_error: float = 0.25
) -> DataFrame:
    """One wide row per mart file with all seven probe values, in report order."""
    files = mart_files.select("file_id", "csv_text")
    row_values = row_probe_values(
        mart_records(files), now, ["file_id"], median=median, relative_error=relative_error
    )
    schema_values = mart_schema_probes(files)
    out = schema_values.join(row_values, "file_id", "left")
    return out.select(
        "file_id",
        *[
            F.coalesce(F.col(p), F.lit(0)).cast("long").alias(p) if p != FRESHNESS else F.col(p)
            for p in REPORT_ORDER
        ],
    )


def mart_probe_rows(mart_files: DataFrame, now: int) -> DataFrame:
    """``(file_id, probe, failed, value, unit)``: the seven probes for every mart file."""
    return to_probe_rows(mart_probe_values(mart_files, now), REPORT_ORDER, ["file_id"])


def verdicts(probe_rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group: ``passed`` and the failing probe names in report order."""
    order = F.array(*[F.lit(p) for p in REPORT_ORDER])
    failed = probe_rows.groupBy(*group_cols).agg(
        F.collect_set(F.when(F.col("failed"), F.col("probe"))).alias("_failed")
    )
    names = F.filter(order, lambda p: F.array_contains(F.col("_failed"), p))
    return failed.select(*group_cols, (F.size(names) == 0).alias("passed"), names.alias("failed_probes"))


def probe_metric_rows(probe_rows: DataFrame, job_flow_id: str, group_cols: list[str] | None = None) -> DataFrame:
    """Probe results as monitoring metric rows, one per probe, passed or failed."""
    g = group_cols or []
    return probe_rows.select(
        *g,
        F.lit("stationMart-monitoring").alias("namespace"),
        F.col("probe").alias("metric"),
        F.col("value").cast("double").alias("value"),
        F.col("unit"),
        F.create_map(F.lit("JobFlowId"), F.lit(job_flow_id)).alias("dimensions"),
    )
