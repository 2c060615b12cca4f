"""Monitoring jobs over streaming-query listener events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockline.operators import metrics as m
from dockline.sources.tables import read_table


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "query_events")


def progress_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Listener events as monitoring metric rows (running flag, input rows, rates)."""
    return m.progress_metric_rows(_events(spark, folder))


def query_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per streaming query: runs, restarts, failed stops, batches, input rows, liveness."""
    return m.query_run_summary(_events(spark, folder))


def watermark_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per stateful query: rows dropped behind the watermark and the largest state seen."""
    return m.watermark_drops(_events(spark, folder))
