"""Trigger handling shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from dockline.session import session_settings

#: Keeps a query's state on the executors' disks, with a fixed amount of memory for all stores of an executor.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting the rows would look every key up before it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Once idle stores fill the shared memory, every write to another one is flushed by itself. So a join has one
    # store per partition instead of four, and no store holds back more than 1 MB of writes.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "1",
}


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply ``trigger`` (e.g. ``{"availableNow": True}`` or ``{"processingTime": "10 seconds"}``).

    Without one the query runs micro-batches back to back, like the feed jobs do.
    """
    return writer.trigger(**trigger) if trigger else writer


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk; the session's own settings are put back afterwards.

    A query takes its settings when it starts, and one that resumes keeps the kind of state it began with.
    """
    with session_settings(spark, DISK_STATE):
        yield
