"""Near-duplicate vectors within each label: exact threshold pairs from cover trees.

Equal vectors are collapsed first. A few pivots split each label into cells, whose covering radii
tell which pairs of cells can hold close vectors at all. Cells above a fixed size are cut into
blocks, and each remaining pair of blocks is one unit of work of bounded size, in which two
cover trees are traversed together.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.llm.common import written
from dockline.llm.components import connected_components
from dockline.llm.covertree import close_pairs, distance

#: Vectors in a block, about.
BLOCK = 2048
MAX_PIVOTS = 512


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.array([np.asarray(v, dtype=float) for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _forest(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the smallest row that links (``i``, ``j``) connect it to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def link_vectors(vectors: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for each row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Vectors with equal labels link when their cosine is ``min_cosine`` or more. Vectors that are NULL,
    empty, zero or hold NULL or non-finite numbers link with nothing, nor do those with a NULL
    label, and vectors of different lengths don't link. Equal vectors link with one another.
    """
    whole = F.col("embedding").cast("array<double>")
    sound = F.col("label").isNotNull() & F.coalesce(
        F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(whole, lambda x: x != 0), F.lit(False)
    )
    key = [F.xxhash64("label", "embedding").alias("a"), F.xxhash64("embedding", "label").alias("b")]
    rows = vectors.select("vec_id", "label", "embedding", sound.alias("sound"), *key)
    classes = rows.where("sound").groupBy("a", "b").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"), F.first("label").alias("label")
    )
    classes = written(classes.withColumn("size", F.size("embedding")), "vector-classes")

    largest = classes.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0
    size = classes.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    wanted = min(MAX_PIVOTS, -(-largest // BLOCK))
    picked = classes.where(F.col("size") == (size[0] if size else 0)).orderBy(F.xxhash64("a"), "id").limit(wanted)
    sample = picked.select("embedding").toPandas()["embedding"]
    pivots = _unit(sample) if len(sample) else np.zeros((0, 0))

    @F.pandas_udf("cell int, far double")
    def nearest(batch: pd.Series) -> pd.DataFrame:
        cells = np.full((len(batch), 2), [0, 2.0])  # vectors of another length share cell 0, which then has the greatest radius
        fits = np.array([len(v) == pivots.shape[1] for v in batch], bool)
        if fits.any():
            apart = distance(_unit(batch[fits]), pivots)
            cells[fits] = np.stack([apart.argmin(axis=1), apart.min(axis=1)], axis=1)
        return pd.DataFrame({"cell": cells[:, 0].astype("i4"), "far": cells[:, 1]})

    placed = written(classes.select("id", "copies", "embedding", "label", "size", nearest("embedding").alias("at")).select("*", "at.*").drop("at"), "vector-cells")
    cells = placed.groupBy("label", "size", "cell").agg(F.max("far").alias("radius"), F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    apart = distance(pivots, pivots) if len(pivots) else np.zeros((1, 1))
    near = float(np.sqrt(2 - 2 * min_cosine)) + 1e-7

    @F.pandas_udf("boolean")
    def may_link(x: pd.Series, y: pd.Series, reach: pd.Series) -> pd.Series:
        return pd.Series(apart[x, y] <= reach + near)

    cells = written(cells, "cells")
    blocks = cells.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    other = blocks.select("label", "size", F.col("cell").alias("cell2"), F.col("radius").alias("radius2"), F.col("block").alias("block2"))
    pairs = blocks.join(other, ["label", "size"]).where(F.struct("cell", "block") <= F.struct("cell2", "block2"))
    pairs = pairs.where(may_link("cell", "cell2", F.col("radius") + F.col("radius2")))
    # A pair of equal blocks needs its vectors once.
    sides = F.when((F.col("cell") == F.col("cell2")) & (F.col("block") == F.col("block2")), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))
    pairs = pairs.select("label", "size", F.struct("cell", "block", "cell2", "block2").alias("pair"), F.explode(sides).alias("side"))
    pairs = pairs.select(
        "label", "size", F.xxhash64("label", "size", "pair").alias("pair"), "side",
        F.when(F.col("side") == 0, F.col("pair.cell")).otherwise(F.col("pair.cell2")).alias("cell"),
        F.when(F.col("side") == 0, F.col("pair.block")).otherwise(F.col("pair.block2")).alias("block"),
    )

    def traverse(work: pd.DataFrame) -> pd.DataFrame:
        sides = [work[work["side"] == s] for s in (0, 1)]
        units = [_unit(s["embedding"]) if len(s) else None for s in sides]
        alone = units[1] is None
        i, j = close_pairs(units[0], units[0] if alone else units[1], min_cosine)
        if alone:
            i, j = i[i != j], j[i != j]
        else:  # number the rows of both sides in one run, and take each link from either end
            j = j + len(units[0])
            i, j = np.concatenate([i, j]), np.concatenate([j, i])
        both = pd.concat(sides)
        ids, copies = both["id"].to_numpy(), both["copies"].to_numpy()
        linked = np.bincount(i, weights=copies[j], minlength=len(both)).astype("i8")
        roots = ids[_forest(len(both), i, j)]
        return pd.DataFrame({"id": ids, "linked": linked, "root": roots})[linked > 0]

    numbered = placed.join(cells.select("label", "size", "cell", "blocks"), ["label", "size", "cell"])
    numbered = numbered.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).select("label", "size", "cell", "block", "id", "copies", "embedding")
    work = numbered.join(pairs, ["label", "size", "cell", "block"]).select("pair", "side", "id", "copies", "embedding")
    links = written(work.groupBy("pair").applyInPandas(traverse, "id long, linked long, root long"), "vector-links")
    components = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("linked").alias("linked"))
    found = classes.select("a", "b", "id", "copies").join(counts, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
    found = found.select("a", "b", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    mine = rows.select("vec_id", F.when(F.col("sound"), F.col("a")).alias("a"), "b")
    return mine.join(found, ["a", "b"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
