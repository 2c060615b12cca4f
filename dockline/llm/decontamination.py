"""Finding benchmark items in documents by greedy string tiling.

Windows of five words that a document shares with a benchmark item are seeds. They are found by a join,
so neither side has to fit anywhere; a bitmap of fixed size keeps most windows of clean documents out
of it. Of each document and item that share enough seeds, the longest common run of free words is
marked as a tile, again and again, by running Karp-Rabin hashes. The share of an item's words
under tiles tells how much of it the document holds, in whatever order its parts stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.llm.common import TEXT_RUN, chunks, freed, written
from dockline.llm.wordhash import PUNCTUATION, rolling_hashes, run_hashes, word_hashes

#: Shortest tile, in words.
MIN_TILE = 5
#: Bits of the bitmap; with very many seeds it lets more windows into the join, but loses none.
BITMAP = 1 << 24
#: Between the places of two seeds that don't follow each other.
GAP = -(1 << 40)


def tile(places: np.ndarray, seeds: np.ndarray, item: np.ndarray, min_tile: int = MIN_TILE) -> int:
    """Words of an item that tiles cover.

    ``item`` has the item's seeds in order, and ``seeds`` those that stand at ``places`` in a document. Of equally
    long tiles the one that comes first in the document and then in the item is marked.
    """
    order = np.argsort(places, kind="stable")
    breaks = np.flatnonzero(np.diff(places[order]) > 1) + 1
    at = [np.insert(places[order], breaks, GAP), np.arange(len(item))]
    hashes = [np.insert(seeds[order], breaks, 0).view(np.uint64), item.view(np.uint64)]
    free = [at[0] >= 0, np.ones(len(item), bool)]

    def common(length: int) -> tuple[int, int] | None:
        """Where the first common run of ``length`` free seeds starts on both sides."""
        runs = []
        for h, f in zip(hashes, free):
            filled = np.concatenate([[0], np.cumsum(f)])
            whole = np.flatnonzero(filled[length:] - filled[:-length] == length) if length <= len(h) else np.zeros(0, int)
            runs.append((whole, rolling_hashes(h, length)[whole] if len(whole) else np.zeros(0, np.uint64)))
        (doc_at, doc), (item_at, own) = runs
        first = np.flatnonzero(np.isin(doc, own))
        return (doc_at[first[0]], item_at[np.flatnonzero(own == doc[first[0]])[0]]) if len(first) else None

    covered, longest = 0, len(item)
    while longest:
        length, start = 0, None
        while length < longest:  # a common run of some length holds shorter ones
            middle = (length + longest + 1) // 2
            found = common(middle)
            length, longest, start = (middle, longest, found) if found else (length, middle - 1, start)
        if start is None:
            break
        words = length + min_tile - 1
        covered += words
        for a, f, s in zip(at, free, start):
            f[(a > a[s] - min_tile) & (a < a[s] + words)] = False
    return covered


def text_key(text: Column) -> list[Column]:
    """``a`` and ``b``, a 128-bit digest of ``text``; NULL counts as empty."""
    whole = F.coalesce(text, F.lit(""))
    return [F.xxhash64(whole).alias("a"), F.xxhash64(F.lit(1), whole).alias("b")]


def _seeds(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The hashes of all windows of each text, in order."""
    for run in chunks([t or "" for t in texts], TEXT_RUN):
        words, begins = word_hashes([texts[i] for i in run], PUNCTUATION)
        windows = run_hashes(words, MIN_TILE).view(np.int64)
        for first, last in zip(begins[:-1].tolist(), begins[1:].tolist()):
            yield windows[first : max(first, last - MIN_TILE + 1)]


def item_seeds(benchmark: DataFrame) -> DataFrame:
    """``item``, ``item_id`` and the ``seeds`` of each different row of ``benchmark`` with five words or more."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in freed(batches):
            yield batch[["item", "item_id"]].assign(seeds=list(_seeds(batch["text"].tolist())))

    rows = benchmark.select(F.xxhash64("item_id", "text").alias("item"), F.col("item_id").cast("long").alias("item_id"), "text").dropDuplicates(["item"])
    return written(rows.mapInPandas(cut, "item long, item_id long, seeds array<long>").where(F.size("seeds") > 0), "item-seeds")


def bitmap(seeds: DataFrame) -> np.ndarray:
    """BITMAP booleans, true where the last bits of a ``seed`` point."""
    bit = F.pmod(F.col("seed"), F.lit(BITMAP))
    numbers = seeds.groupBy(F.floor(bit / 64).alias("at")).agg(F.expr(f"bit_or(shiftleft(1L, cast(pmod(seed, 64) as int)))").alias("bits")).toPandas()
    words = np.zeros(BITMAP // 64, np.int64)
    words[numbers["at"].to_numpy(np.int64)] = numbers["bits"]
    return np.unpackbits(words.view(np.uint8), bitorder="little").astype(bool)


def held_items(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """The items of ``benchmark`` (``item_id``, ``text``) that each different text of ``docs`` (``text``) holds.

    One row per text that holds any: its ``text_key`` and ``items``, structs of ``item_id`` and ``share``, the
    covered part of the item's words, at least ``min_share``. Words are runs of letters and digits, in lower
    case. NULL and empty texts hold nothing; items below five words cannot be told from common
    phrases and are never found. Equal texts count once, and so do equal items.
    """
    items = item_seeds(benchmark)
    seeds = written(items.select("item", F.explode("seeds").alias("seed")).distinct(), "seeds")
    maybe = np.packbits(bitmap(seeds))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = np.unpackbits(maybe).astype(bool)
        for batch in freed(batches):
            found = []
            for a, b, windows in zip(batch["a"], batch["b"], _seeds(batch["text"].tolist())):
                at = np.flatnonzero(known[windows & (BITMAP - 1)])
                if len(at):
                    found.append(pd.DataFrame({"a": a, "b": b, "at": at, "seed": windows[at]}))
            if found:
                yield pd.concat(found)

    hits = docs.select(*text_key(docs["text"]), docs["text"].alias("text")).mapInPandas(look_up, "a long, b long, at long, seed long")
    pairs = hits.distinct().join(seeds, "seed").groupBy("a", "b", "item").agg(F.collect_list(F.struct("at", "seed")).alias("hits"))
    pairs = pairs.join(items, "item")
    words = F.size("seeds") + MIN_TILE - 1
    pairs = pairs.where(F.size(F.array_distinct("hits.seed")) * MIN_TILE >= words * min_share)

    @F.pandas_udf("long")
    def covered(places: pd.Series, found: pd.Series, own: pd.Series) -> pd.Series:
        return pd.Series([tile(np.array(p), np.array(s), np.array(i)) for p, s, i in zip(places, found, own)], dtype="int64")

    shares = pairs.select("a", "b", "item_id", (covered("hits.at", "hits.seed", "seeds") / words).alias("share"))
    # A generator of one keeps the filter from tiling again.
    shares = shares.select("a", "b", F.explode(F.array(F.struct("item_id", "share"))).alias("held")).where(F.col("held.share") >= min_share)
    return written(shares.groupBy("a", "b").agg(F.array_sort(F.collect_list("held")).alias("items")), "held-items")
