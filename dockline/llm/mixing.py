"""Mixing the sources of a corpus to target weights.

Each source gets a budget of words. A budget above the source's size takes every document
once or more (complete epochs); what is left of it is drawn without replacement by
Efraimidis-Spirakis sampling: documents are ordered by exponential keys scaled by their
quality, and taken in that order until the budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockline.llm.common import written

#: Ranges of the sampling key for which sizes are summed per source before any ordering.
KEY_RANGES = 4096
#: Weights given to the sources in code-point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)


def text_quality(text: Column, words: Column) -> Column:
    """Sampling weight of a document: 1 when its words are as long as words of prose, down
    to 0.5 for very short or very long ones."""
    mean = F.length(text) / F.greatest(words, F.lit(1))
    return F.coalesce(F.lit(1.0) - F.least(F.abs(mean - 6.5) / 20, F.lit(0.5)), F.lit(0.5))


def source_budgets(sizes: DataFrame, total_share: float, max_epochs: int, weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """Word budget per source, from one row per source (``source``, ``source_size``).

    All budgets add up to ``total_share`` of all words, shared by weight. A source's budget
    stops at ``max_epochs`` times its size, and the excess goes to the others by weight until
    none is above. Sources are weighted in code-point order, NULL last.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    limits = sizes.withColumn("weight", weight).withColumn("limit", (F.col("source_size") * max_epochs).cast("double"))
    # A source is full when an equal share per weight of what fuller sources leave exceeds its limit.
    fullest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) * total_share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    shares = limits.withColumn("share", left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    full = F.col("limit") <= F.col("share") * F.col("weight")
    rate = F.max(F.when(~full, F.col("share"))).over(every)
    return shares.select("source", "source_size", F.when(full, F.col("limit")).otherwise(rate * F.col("weight")).alias("target"))


def mix(
    docs: DataFrame,
    size: str = "size",
    quality: str = "quality",
    total_share: float = 1.5,
    max_epochs: int = 2,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    seed: int = 11,
) -> DataFrame:
    """``docs`` with ``source_size_``, ``target_`` and ``copies_``, how often the mix takes each document.

    ``docs`` has ``doc_id``, ``source``, a column of sizes in words and one of sampling weights above 0;
    columns with the names of the new ones are replaced. Every source's taken words differ from its
    target by half a document at most, and no document is taken more than ``max_epochs`` times. The
    choice depends on ``doc_id`` and ``seed`` alone, so reruns agree; among rows with equal ids the
    order is by size. Documents without words are taken once per complete epoch, and NULL is a
    source of its own.

    Only documents in the one key range where a source's budget ends are ordered and summed
    one by one; all others are decided by the sums of whole ranges.
    """
    # The row travels in one column, so that none of its names can clash.
    docs = docs.drop("source_size_", "target_", "copies_")
    packed = F.struct(*[docs[c] for c in docs.columns]).alias("row_")
    rows = docs.select(packed, "doc_id", "source", docs[size].alias("size_"), docs[quality].alias("quality_"))
    # u^(1/w) falls as the exponential key -ln(u)/w rises, and stays between 0 and 1.
    draw = F.pow((F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 1) / float(1 << 52), F.lit(1.0) / F.col("quality_"))
    keyed = rows.withColumn("draw_", draw).withColumn("range_", F.floor((F.lit(1.0) - F.col("draw_")) * KEY_RANGES).cast("int"))
    ranges = written(keyed.groupBy("source", "range_").agg(F.sum("size_").alias("size_")), "mix-ranges")
    sizes = ranges.groupBy("source").agg(F.sum("size_").alias("source_size"))
    budgets = source_budgets(sizes, total_share, max_epochs, weights)
    size = F.greatest(F.col("source_size"), F.lit(1))
    # A hair is added so that a budget of exactly whole epochs isn't rounded below them.
    budgets = budgets.withColumn("epochs", F.floor(F.col("target") / size + 1e-9)).withColumn(
        "rest", F.greatest(F.col("target") - F.col("epochs") * F.col("source_size"), F.lit(0.0))
    )
    running = Window.partitionBy("source").orderBy("range_")  # at most KEY_RANGES rows per source
    ends = (
        ranges.withColumn("before", F.sum("size_").over(running) - F.col("size_"))
        .join(budgets.withColumnRenamed("source", "source_"), F.col("source").eqNullSafe(F.col("source_")))
        .groupBy("source")
        .agg(
            F.first("source_size").alias("source_size_"),
            F.first("target").alias("target_"),
            F.first("epochs").alias("epochs_"),
            F.first("rest").alias("rest_"),
            F.max(F.when(F.col("before") <= F.col("rest"), F.struct("range_", "before"))).alias("end_"),
        )
        .withColumnRenamed("source", "of_")
    )
    ends = written(ends, "mix-budgets")  # one row per source, broadcast only while small
    joined = keyed.join(ends, F.col("source").eqNullSafe(F.col("of_"))).drop("of_")
    at_end = F.col("range_") == F.col("end_.range_")
    order = Window.partitionBy("source").orderBy(F.col("draw_").desc(), "doc_id", "size_")  # one key range per source
    middle = F.col("end_.before") + F.sum("size_").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size_") / 2
    last = joined.where(at_end).withColumn("chosen_", middle < F.col("rest_"))
    others = joined.where(~at_end).withColumn("chosen_", (F.col("range_") < F.col("end_.range_")) & (F.col("rest_") > 0))
    chosen = (F.col("chosen_") & (F.col("size_") > 0)).cast("int")
    return (
        others.unionByName(last)
        .select("row_.*", "source_size_", "target_", (F.col("epochs_") + chosen).cast("int").alias("copies_"))
    )
