"""Exact top-k search by inner product, block at a time.

Similar vectors are laid next to each other and cut into blocks. A block keeps, per component, the
greatest and the smallest value of its vectors, so that the sum of a query's greatest
possible terms bounds the score of every vector in it. Each query takes the blocks in falling order
of that bound and stops when it is below the query's k-th score so far.

Across tasks, a query first meets the shard that holds it, which is made of similar vectors. The
k-th score found there is where its search of all other shards starts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockline.llm.common import written
from dockline.llm.vectors import matrix, whole_vectors

#: Vectors in a block, in a shard and queries in a batch, about. One task holds a shard and a batch at a time.
BLOCK = 256
SHARD = 16384
BATCH = 8192
MAX_PIVOTS = 512
#: Below any score of two vectors.
NOTHING = -(2**62)


def exact(rows: np.ndarray) -> np.ndarray:
    """``rows`` of whole numbers as floats if their inner products are exact so, else as integers."""
    longest = np.square(rows, dtype=float).sum(axis=1).max(initial=0)
    return rows.astype(float if longest < 2.0**52 else "i8")


def nearest_pivot(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The number of the pivot at the smallest distance from each row."""
    return (np.square(pivots).sum(axis=1) - 2 * (rows @ pivots.T)).argmin(axis=1)


def best_in_blocks(queries: np.ndarray, own: np.ndarray, floors: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the ``ids`` and scores of its ``k`` best ``vectors``, ties to the smaller id.

    Vectors with the query's ``own`` id don't count, nor do scores below its entry in ``floors``.
    """
    some = vectors[:: max(1, len(vectors) // (len(vectors) // BLOCK + 1))].astype(float)
    order = np.argsort(nearest_pivot(vectors.astype(float), some), kind="stable")
    vectors, ids = vectors[order], ids[order]
    starts = np.arange(0, len(vectors), BLOCK)
    greatest, smallest = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ greatest.T + np.minimum(queries, 0) @ smallest.T
    found = []
    for query, me, floor, bound in zip(queries, own, floors, bounds):
        top_ids, top = np.zeros(0, "i8"), np.zeros(0, "i8")
        for b in np.argsort(-bound, kind="stable"):
            if bound[b] < floor:
                break
            block = slice(starts[b], starts[b] + BLOCK)
            scores = vectors[block] @ query
            good = (scores >= floor) & (ids[block] != me)
            if good.any():
                top_ids, top = np.append(top_ids, ids[block][good]), np.append(top, scores[good].astype("i8"))
                best = np.lexsort((top_ids, -top))[:k]
                top_ids, top = top_ids[best], top[best]
                floor = max(floor, top[-1]) if len(top) == k else floor
        found.append((top_ids, top))
    return found


def _search_groups(work: DataFrame, keys: list[str], k: int) -> DataFrame:
    """``row``, ``vec_id`` and ``score`` of the best vectors of every query within its group of ``work``."""

    def search(group: pa.Table) -> pa.Table:
        asks = group["floor"].is_valid().to_numpy()
        rows, ids = exact(matrix(group["values"])), group["vec_id"].to_numpy()
        floors = group["floor"].fill_null(0).to_numpy()[asks]
        found = best_in_blocks(rows[asks], ids[asks], floors, rows[~asks], ids[~asks], k) if asks.any() and not asks.all() else []
        counts = [len(scores) for _, scores in found]
        return pa.table(
            {
                "row": np.repeat(group["row"].to_numpy()[asks][: len(found)], counts).astype("i8"),
                "vec_id": np.concatenate([i for i, _ in found] or [np.zeros(0)]).astype("i8"),
                "score": np.concatenate([s for _, s in found] or [np.zeros(0)]).astype("i8"),
            }
        )

    return work.groupBy(*keys).applyInArrow(search, "row long, vec_id long, score long")


def _shards(rows: DataFrame, total: int) -> tuple[DataFrame, int]:
    """``rows`` with the ``shard`` of similar vectors that each lies in, and the number of shards.

    At most MAX_PIVOTS vectors, picked by a hash, serve as pivots. The vectors nearest to a
    pivot form one shard, or several if they are more than SHARD.
    """
    picked = rows.orderBy(F.xxhash64("row"), "row").limit(min(MAX_PIVOTS, -(-total // SHARD))).collect()
    pivots = np.array([r["values"] for r in picked], float)

    @F.pandas_udf("int")
    def cell(values: pd.Series) -> pd.Series:
        return pd.Series(nearest_pivot(np.stack(values).astype(float), pivots))

    rows = written(rows.withColumn("cell", cell("values")), "search-cells")
    sizes = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}
    parts = [-(-sizes.get(c, 0) // SHARD) for c in range(len(pivots))]
    firsts = [sum(parts[:c]) for c in range(len(pivots))]
    at = lambda numbers: F.element_at(F.lit(numbers), F.col("cell") + 1)
    return rows.withColumn("shard", (at(firsts) + F.pmod(F.xxhash64("row"), at(parts))).cast("int")).drop("cell"), sum(parts)


def top_matches(vectors: DataFrame, asks: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows of ``vectors`` (``vec_id``, ``embedding``) with the highest inner product for each query.

    Queries are the rows for which ``asks``, an expression of ``vec_id``, is true; a row with the
    query's own id is no match. Components count as whole multiples of ``1 / scale``, rounded down;
    ``whole_vectors`` says which vectors take no part, and rows without an id take none. A shorter vector counts as if zeros
    followed. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go to the
    smaller id. A query has fewer rows when there are fewer other vectors, and rows that
    repeat a query's id each have matches of their own.
    """
    rows = whole_vectors(vectors.where("vec_id is not null"), scale)
    total, width = rows.agg(F.count("*"), F.max(F.size("values"))).first()
    padded = F.concat("values", F.array_repeat(F.lit(0), F.lit(width or 0) - F.size("values")))
    rows = written(rows.select(F.monotonically_increasing_id().alias("row"), "vec_id", padded.alias("values")), "search-rows")
    if not total:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.col("row").alias("score"))
    rows, shards = _shards(rows, total)
    queries = rows.where(asks)
    batches = -(-queries.count() // BATCH)

    columns = ["row", "vec_id", "values", "floor"]
    none = F.lit(None).cast("long").alias("floor")
    at_home = queries.select("shard", "row", "vec_id", "values", F.lit(NOTHING).alias("floor")).union(rows.select("shard", "row", "vec_id", "values", none))
    home = written(_search_groups(at_home, ["shard"], k), "matches-at-home")

    floors = home.groupBy("row").agg(F.when(F.count("*") == k, F.min("score")).alias("floor"))
    away = queries.join(floors, "row", "left").withColumn("floor", F.coalesce("floor", F.lit(NOTHING)))
    other = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("shard"))
    away = away.withColumn("batch", F.pmod(F.xxhash64("row"), F.lit(max(1, batches))).cast("int")).withColumn("shard", F.explode(other))
    every = rows.select("*", none).withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(max(1, batches) - 1))))
    away = _search_groups(away.select("batch", "shard", *columns).union(every.select("batch", "shard", *columns)), ["batch", "shard"], k)

    ranked = home.union(away).withColumn("rank", F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")))
    asked = queries.select("row", F.col("vec_id").alias("query_id"))
    return ranked.where(F.col("rank") <= k).join(asked, "row").select("query_id", "rank", "vec_id", "score")
