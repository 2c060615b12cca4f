"""Reading mart CSV files from storage: fixed schema, inferred schema, or as a stream."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from dockline.schemas import STATION_RECORD

CSV_READ_OPTIONS = {"header": "true", "escape": '"'}


def read_mart(spark: SparkSession, path: str, keep_on_disk: bool = False) -> DataFrame:
    """A mart folder or file as station records, columns bound by position to the record
    layout whatever the header says. ``keep_on_disk`` persists it for repeated audits."""
    df = spark.read.schema(STATION_RECORD).options(**CSV_READ_OPTIONS).csv(path)
    return df.persist(StorageLevel.DISK_ONLY) if keep_on_disk else df


def read_mart_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A mart with column names from its header and types inferred from its values."""
    return spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "true").csv(path)


def stream_mart_files(spark: SparkSession, folder: str) -> DataFrame:
    """Mart CSV files landing in ``folder`` as a stream of station records."""
    return spark.readStream.schema(STATION_RECORD).options(**CSV_READ_OPTIONS).csv(folder)
