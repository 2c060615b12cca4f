"""Per-key ordered scans that never hold a whole key in one task.

Change logs and validity intervals need, for every row, its position in its key's
timeline and the row just before it. A window over the whole key would put a station's
entire history, or a hot station's third of the data, into one task. Here the timeline is
cut into time buckets: a window inside each (key, bucket) gives the local position and
predecessor, and a running window over one summary row per (key, bucket) supplies the
count of earlier rows and the last row of the previous bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86400
TEN_MINUTES = 600


def _order_cols(cols: list[str], descending: bool) -> list[Column]:
    if descending:
        return [F.col(c).desc_nulls_last() for c in cols]
    return [F.col(c).asc_nulls_first() for c in cols]


def previous_in_order(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    order: list[str],
    carry: list[str],
    bucket_seconds: int = DAY,
    descending: bool = False,
    seq_col: str | None = None,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value on the preceding row of the
    same key in ``order`` (ascending, NULL first; or descending, NULL last). The first row
    of a key gets NULL. ``seq_col`` adds the 1-based position of the row in that order.

    ``order`` must start with ``time_col`` and should be total; neither ``time_col`` nor
    the keys may be NULL (filter such rows first).

    ``bucket_seconds`` bounds the rows one window task sorts: a key's rows in one bucket.
    Choose it so that a bucket of the busiest key fits a task comfortably.
    """
    if order[0] != time_col:
        raise ValueError("order must start with the time column")
    b = "_b"
    staged = df.withColumn(b, F.floor(F.col(time_col) / F.lit(bucket_seconds)))
    local = Window.partitionBy(*keys, b).orderBy(*_order_cols(order, descending))
    staged = staged.withColumn("_rn", F.row_number().over(local))
    for c in carry:
        staged = staged.withColumn(f"_lp_{c}", F.lag(c).over(local))

    ordered_struct = F.struct(*[F.col(c) for c in order + [x for x in carry if x not in order]])
    last = F.min(ordered_struct) if descending else F.max(ordered_struct)
    summary = staged.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_n"), last.alias("_last"))
    bucket_order = F.col(b).desc() if descending else F.col(b).asc()
    across = Window.partitionBy(*keys).orderBy(bucket_order)
    summary = summary.select(
        *keys,
        b,
        F.coalesce(
            F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.lag("_last").over(across).alias("_prev_last"),
    )
    # An equi-join on (keys, bucket): the windowed rows are already hash-partitioned on
    # exactly these columns, so only the small summary side is shuffled.
    out = staged.join(summary, [*keys, b], "inner")
    for c in carry:
        out = out.withColumn(
            f"{prefix}{c}",
            F.when(F.col("_rn") == 1, F.col("_prev_last")[c]).otherwise(F.col(f"_lp_{c}")),
        )
    if seq_col:
        out = out.withColumn(seq_col, (F.col("_offset") + F.col("_rn")).cast("long"))
    drop = [b, "_rn", "_offset", "_prev_last"]
    drop += [f"_lp_{c}" for c in carry]
    return out.drop(*drop)
