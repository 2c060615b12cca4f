"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.session import new_output_dir, shared_dir

#: Characters of text that functions in Python work on at once, about.
TEXT_RUN = 1 << 18
#: White space as the corpus jobs read it: blank, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    The result has no lineage, survives lost executors, and Catalyst knows its size, so a
    later join broadcasts it only when it is small.
    """
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession, label: str) -> Iterator[str]:
    """A new name: tables ``written`` with labels ``<name>/...`` inside the block are deleted after it.

    What is needed later must be written elsewhere before the block ends.
    """
    name = f"{label}-{uuid.uuid4().hex[:12]}"
    try:
        yield name
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark).rstrip('/')}/{name}")
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def chunks(texts: list, limit: int) -> Iterator[list[int]]:
    """Positions of ``texts`` in runs whose total length stays near ``limit``."""
    run, size = [], 0
    for i, t in enumerate(texts):
        run.append(i)
        size += len(t)
        if size >= limit:
            yield run
            run, size = [], 0
    if run:
        yield run


def freed(batches: Iterator) -> Iterator:
    """``batches``, with the memory of each given back after it.

    Python workers live on for later stages, and would keep what their largest batch took.
    """
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()
        if trim:
            trim(0)
