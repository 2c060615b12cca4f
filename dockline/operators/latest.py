"""Newest row per key, optionally per tumbling window.

The newest row is the greatest ``struct(order columns..., remaining columns...)``. Spark
orders structs field by field with NULL lowest, so one ``max`` gives a total,
deterministic order: the given time first, then every other column as a tie-break. The
aggregate runs partially on each partition before the shuffle, so a station that sends a
third of all rows still reaches the shuffle as one partial row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.functions.timeparse import window_start

TEN_MINUTES = 600


def newest_per_key(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    columns: list[str] | None = None,
) -> DataFrame:
    """One row per ``keys`` group: the row greatest in ``order``, then in the other columns.

    ``columns`` fixes the output column order (keys included); by default, ``keys``
    followed by the remaining columns in input order. Ties on ``order`` go to the row
    greatest in the remaining columns compared in ``columns`` order, NULL lowest.
    """
    columns = columns or keys + [c for c in df.columns if c not in keys]
    rest = [c for c in columns if c not in keys and c not in order]
    newest = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_newest")
    return df.groupBy(*keys).agg(newest).select(
        *[F.col(c) if c in keys else F.col("_newest")[c].alias(c) for c in columns]
    )


def newest_per_window(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    width_seconds: int = TEN_MINUTES,
    columns: list[str] | None = None,
    window_col: str = "window_start",
) -> DataFrame:
    """Newest row per key and epoch-aligned tumbling window ``[start, start + width)``.

    Rows with a NULL time belong to no window and are dropped. The window start, in epoch
    seconds, is the first output column.
    """
    columns = columns or [c for c in df.columns]
    windowed = df.where(F.col(time_col).isNotNull()).withColumn(
        window_col, window_start(F.col(time_col), width_seconds)
    )
    return newest_per_key(windowed, [window_col] + keys, [time_col], [window_col] + columns)
