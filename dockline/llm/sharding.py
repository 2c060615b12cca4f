"""Reproducible shuffle of a corpus into shards of equal row counts.

Rows get global numbers 0..N-1, a keyed Feistel permutation scrambles the numbers, and shard
and slot follow from the scrambled number by division. Given N and the seed, the place of
any row number can be computed without looking at other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockline.llm.common import let

#: Buckets in which rows are numbered; each needs one sort of about N / BUCKETS narrow rows.
BUCKETS = 4096
ROUNDS = 6


def feistel(number: Column, rows: Column, width: Column, seed: int) -> Column:
    """Image of ``number`` under a keyed permutation of 0..``rows``-1.

    The number is split into two digits (of radix ceil(rows/width) and ``width``), and each
    round adds a hash of one digit to the other, which is a permutation of the slightly
    larger range ceil(rows/width) * width. An image outside 0..rows-1 is permuted again until
    it falls inside; such a walk meets only numbers from the excess, so it ends within
    ``excess`` steps.
    """
    height = F.ceil(rows / width)

    def permute(x: Column) -> Column:
        def step(digits: Column, r: Column) -> Column:
            high = F.pmod(digits.high + F.pmod(F.xxhash64(digits.low, r, F.lit(seed)), height), height)
            return let(
                high,
                lambda h: F.struct(
                    h.alias("high"),
                    F.pmod(digits.low + F.pmod(F.xxhash64(h, -r, F.lit(seed)), width), width).alias("low"),
                ),
            )

        start = F.struct(F.floor(x / width).alias("high"), F.pmod(x, width).alias("low"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda d: d.high * width + d.low)

    excess = height * width - rows
    return let(
        permute(number),
        lambda first: F.when(first < rows, first).otherwise(
            F.aggregate(F.sequence(F.lit(1).cast("long"), excess), first, lambda x, _: F.when(x < rows, x).otherwise(permute(x)))
        ),
    )


def number_rows(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``df`` with ``row_number_`` (0..N-1, gapless) and ``rows_`` (N).

    The numbering depends only on the values of ``keys`` and ``order``, not on how the data is
    partitioned. Rows equal in both are interchangeable.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS))
    counts = df.groupBy(bucket.alias("bucket_")).agg(F.count("*").alias("n_"))
    everything = Window.orderBy("bucket_")  # at most BUCKETS rows
    offsets = counts.select(
        "bucket_",
        (F.sum("n_").over(everything) - F.col("n_")).alias("offset_"),
        F.sum("n_").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("rows_"),
    )
    within = Window.partitionBy("bucket_").orderBy(*keys, *order)
    return (
        df.withColumn("bucket_", bucket)
        .withColumn("place_", F.row_number().over(within))
        .join(F.broadcast(offsets), "bucket_")  # at most BUCKETS rows
        .withColumn("row_number_", F.col("offset_") + F.col("place_") - 1)
        .drop("bucket_", "place_", "offset_")
    )


def shuffle_into_shards(df: DataFrame, keys: list[str], shards: int, order: list[str] | None = None, seed: int = 7) -> DataFrame:
    """``df`` with ``shard`` (0..shards-1) and ``slot`` (gapless from 0 within its shard).

    Shards hold row counts at most one apart. ``keys`` identify a row; ``order`` breaks ties
    between rows with equal keys. NULL keys are numbered like any value, an empty table gives
    an empty result, and columns of ``df`` named ``shard`` or ``slot`` are replaced.
    """
    order = order or []
    # The row travels in one column, so that none of its names can clash.
    rows = df.drop("shard", "slot")
    names = [f"key{i}_" for i in range(len(keys) + len(order))]
    packed = rows.select(F.struct(*[rows[c] for c in rows.columns]).alias("row_"), *[rows[c].alias(n) for c, n in zip(keys + order, names)])
    numbered = number_rows(packed, names[: len(keys)], names[len(keys) :])
    count = F.col("rows_")
    place = feistel(F.col("row_number_"), count, F.ceil(F.sqrt(count.cast("double"))), seed)
    return numbered.select("row_", place.alias("place_")).select(
        "row_.*", F.pmod("place_", F.lit(shards)).cast("int").alias("shard"), F.floor(F.col("place_") / shards).cast("long").alias("slot")
    )
