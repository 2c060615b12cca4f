"""Joins on a key and an event-time relation: the interval join and the as-of join.

Both cut each key's timeline into fixed time buckets and join on ``(key, bucket)``. A
plain equi-join on the key would compare every pair of rows of a station, which grows
with the square of its history; with buckets, each comparison group holds a bounded slice
of time, and a hot station spreads over as many groups as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


_HOW = {"inner": "inner", "left": "left_outer", "left_anti": "left_anti", "left_semi": "left_semi"}


def _bucket(seconds: Column, width: int) -> Column:
    return F.floor(seconds / F.lit(width))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    lower_seconds: int = 0,
    upper_seconds: int = 90,
    how: str = "inner",
) -> DataFrame:
    """Pair each left row with every right row of equal ``key`` (NULL never matches) where
    ``right_time + lower <= left_time <= right_time + upper``, both bounds inclusive.

    ``right`` must not share column names with ``left`` apart from ``key``; its key column
    is dropped from the result. ``how`` is ``"inner"``, ``"left"`` (unmatched left rows
    kept once with NULL right columns), ``"left_semi"`` (left rows with a partner) or
    ``"left_anti"`` (left rows without one). Repeated rows give repeated pairs.
    """
    if how not in _HOW:
        raise ValueError(f"how must be one of {sorted(_HOW)}")
    width = max(upper_seconds - lower_seconds, 1)
    right_key = "_right_key"
    left_b = left.withColumn("_bucket", _bucket(F.col(left_time), width))
    # A right row can pair with left times in [t + lower, t + upper], which spans at most
    # two buckets; the row is copied into each of them.
    right_b = (
        right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull())
        .withColumnRenamed(key, right_key)
        .withColumn(
            "_bucket",
            F.explode(
                F.sequence(
                    _bucket(F.col(right_time) + F.lit(lower_seconds), width),
                    _bucket(F.col(right_time) + F.lit(upper_seconds), width),
                )
            ),
        )
        .withColumnRenamed("_bucket", "_right_bucket")
    )
    condition = (
        (F.col(key) == F.col(right_key))
        & (F.col("_bucket") == F.col("_right_bucket"))
        & (F.col(left_time) >= F.col(right_time) + F.lit(lower_seconds))
        & (F.col(left_time) <= F.col(right_time) + F.lit(upper_seconds))
    )
    joined = left_b.join(right_b, condition, _HOW[how])
    return joined.drop("_bucket", "_right_bucket", right_key)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    right_order: list[str],
    right_columns: list[str],
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Attach to each left row the newest right row of equal ``key`` at or before its time.

    Among right rows at the same time the one greatest in ``right_order`` (NULL lowest)
    wins. There is no age limit. Every left row appears once, repeated rows included; a
    row without a partner has NULL right columns. ``right_columns`` are the right columns
    to attach (``right_time`` may be among them under another name via a select).

    The newest partner inside the row's own time bucket comes from a window over that
    bucket; otherwise it is the newest right row of an earlier bucket, found by a running
    window over one summary row per (key, bucket). No task sees a whole key's history.
    """
    W = bucket_seconds
    # The info struct sorts by time, then by ``right_order``, then by the other columns.
    info_fields = [right_time] + right_order
    info_fields += [c for c in right_columns if c not in info_fields]
    r = (
        right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull())
        .select(
            F.col(key).alias("_k"),
            F.col(right_time).alias("_t"),
            F.lit(0).alias("_kind"),
            F.struct(*[F.col(c) for c in info_fields]).alias("_info"),
        )
    )
    left_cols = left.columns
    l_all = left.withColumn("_k", F.col(key)).withColumn("_t", F.col(left_time))
    l_ok = l_all.where(F.col("_k").isNotNull() & F.col("_t").isNotNull())
    l_none = l_all.where(F.col("_k").isNull() | F.col("_t").isNull())

    info_type = r.schema["_info"].dataType
    l_tagged = l_ok.select(
        *[F.col(c) for c in left_cols],
        "_k",
        "_t",
        F.lit(1).alias("_kind"),
        F.lit(None).cast(info_type).alias("_info"),
    )
    stacked = l_tagged.unionByName(r, allowMissingColumns=True).withColumn(
        "_b", _bucket(F.col("_t"), W)
    )
    order = [F.col("_t"), F.col("_kind"), F.col("_info").asc_nulls_first()]
    w = (
        Window.partitionBy("_k", "_b")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    stacked = stacked.withColumn("_in_bucket", F.last("_info", ignorenulls=True).over(w))
    lefts = stacked.where(F.col("_kind") == 1)

    # Newest right row per (key, bucket), carried forward to later buckets of the key.
    summary = (
        r.withColumn("_b", _bucket(F.col("_t"), W))
        .groupBy("_k", "_b")
        .agg(F.max("_info").alias("_last"))
        .select("_k", "_b", "_last", F.lit(False).alias("_has_left"))
    )
    left_buckets = lefts.select("_k", "_b").distinct().select(
        "_k", "_b", F.lit(None).cast(info_type).alias("_last"), F.lit(True).alias("_has_left")
    )
    sw = (
        Window.partitionBy("_k")
        .orderBy("_b")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = (
        summary.unionByName(left_buckets)
        .groupBy("_k", "_b")
        .agg(F.max("_last").alias("_last"), F.max("_has_left").alias("_has_left"))
        .withColumn("_carry", F.last("_last", ignorenulls=True).over(sw))
        .where(F.col("_has_left"))
        .select("_k", "_b", "_carry")
    )
    matched = lefts.join(carry, ["_k", "_b"], "left").withColumn(
        "_partner", F.coalesce(F.col("_in_bucket"), F.col("_carry"))
    )
    out_cols = [F.col(c) for c in left_cols] + [
        F.col("_partner")[c].alias(c) for c in right_columns
    ]
    none_cols = [F.col(c) for c in left_cols] + [
        F.lit(None).cast(info_type[c].dataType).alias(c) for c in right_columns
    ]
    return matched.select(*out_cols).unionByName(l_none.select(*none_cols))
