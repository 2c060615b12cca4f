"""Embeddings as vectors of whole numbers, and sums of arrays over all of them.

Whole numbers make scores and distances exact, and equal however the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.llm.common import written

#: Scaled vectors are shorter than this, so that four times a squared distance fits a long.
MAX_LENGTH = 2.0**29


def common_width(vectors: DataFrame) -> int:
    """The most common number of components of ``embedding``, the greater one on a tie; 1 without any."""
    widths = vectors.groupBy(F.size("embedding").alias("width")).count().where("width > 0")
    first = widths.orderBy(F.desc("count"), F.desc("width")).first()
    return first["width"] if first else 1


def whole_vectors(vectors: DataFrame, scale: int, width: int | None = None, offset: int = 0) -> DataFrame:
    """``vec_id`` and ``values``: each component x of ``embedding`` as ``floor(scale * x) + offset``.

    Left out are vectors that are NULL or empty, hold NULL or non-finite components, have a length
    of ``2**29 / scale`` or more, or, where ``width`` is given, another number of components.
    """
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: (F.floor(x * scale) + offset).cast("int"))
    squares = F.aggregate(F.col("embedding").cast("array<double>"), F.lit(0.0), lambda sum_, x: sum_ + x * x * scale * scale)
    sound = vectors.where(F.coalesce((squares < MAX_LENGTH**2) & (F.size("embedding") > 0), F.lit(False)))
    if width is not None:
        sound = sound.where(F.size("embedding") == width)
    return written(sound.select("vec_id", whole.alias("values")), "whole-vectors")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The equally long arrays of an Arrow column as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), len(flat) // max(1, len(column)))


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of the flat arrays that ``part`` makes of batches of ``values``; empty without rows.

    ``kind`` is the SQL type of the numbers. Each task adds up its own batches, so what is
    shuffled and reaches the driver depends on the size of the array, not on the rows.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(matrix(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "value": total})

    parts = rows.select("values").mapInArrow(add_up, f"at long, value {kind}")
    return parts.groupBy("at").agg(F.sum("value").alias("value")).toPandas().sort_values("at")["value"].to_numpy()
