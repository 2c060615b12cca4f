"""Near-duplicate documents by the Jaccard similarity of their word shingles: a grouped prefix join.

Two sets can only be as similar as asked if the first few elements of both, in one global order,
have an element in common. So each set is indexed under this prefix alone, rare shingles first.
Documents with the same set are collapsed into one, those with the same prefix and size into
groups; groups that share a prefix element are paired, and their members are compared exactly.

Groups of thousands of near copies would give millions of pairs. Therefore a first round
compares every set only with the smallest one it shares a prefix element with. The second round
compares each set outside the largest part of a shingle with the most alike of many members of such
parts. The last round compares all pairs that are left between sets not yet connected, which loses
no component.
Most pairs just below the threshold fall to a sketch: a few words of bits in which every element
of a set flips one. Two sketches differ in no more bits than the sets differ in elements.
Shingles that many groups share are cut into blocks, and a task compares two blocks by sketches as
long as the sets need, so that thousands of texts just below the threshold leave few pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.llm.common import TEXT_RUN, chunks, freed, passing_tables, written
from dockline.llm.components import connected_components
from dockline.llm.wordhash import WORD_BASE, run_hashes, scramble, word_hashes

#: A shingle in more prefixes than this is common and comes last in the global order.
COMMON = 32
#: The list of common shingles that each task holds never exceeds this number.
MOST_COMMON = 1_000_000
#: 64-bit numbers in a sketch.
SKETCH = 4
#: Groups that share a shingle are compared in blocks when there are more than this.
CROWD = 64
#: Expected number of groups in a block.
BLOCK = 1024
#: Longest sketch in bits; it only decides how many pairs are left to the exact comparison.
LONGEST_SKETCH = 1 << 15
#: Largest number of ids that is broadcast to pick documents.
BROADCAST_IDS = 2_000_000


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted hashes; a text of fewer words is one shingle."""
    for run in chunks([t or "" for t in texts], TEXT_RUN):
        words, begins = word_hashes([texts[i] for i in run])
        hashes = run_hashes(words, width)
        for first, last in zip(begins[:-1].tolist(), begins[1:].tolist()):
            if last - first >= width:
                yield np.unique(hashes[first : last - width + 1])
            elif last > first:
                short = reduce(lambda h, w: h * WORD_BASE + w, words[first:last, None], np.full(1, last - first, np.uint64))
                yield scramble(scramble(short))
            else:
                yield np.zeros(0, np.uint64)


def prefix_length(n: int, percent: int) -> int:
    """Elements of a set of size ``n`` of which a similar set must have one."""
    return n - -(-percent * n // 100) + 1 if n else 0


def sketch(s: np.ndarray, width: int = 64 * SKETCH) -> np.ndarray:
    """``width`` bits (a power of two) that are 1 where an odd number of elements of ``s`` fall."""
    odd = np.bincount((s & np.uint64(width - 1)).astype(np.intp), minlength=width) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def close_sketches(left: str, right: str, n: str, m: str, percent: int) -> Column:
    """Whether sets of sizes ``n`` and ``m`` may have the similarity, by the sketches of two groups.

    ``left`` and ``right`` start the names of the columns with the bits that are 1 in all (``_all0``...)
    and in any (``_any0``...) of a group's sketches. Only bits count in which all members of one group
    differ from all of the other.
    """
    differ = " + ".join(
        f"bit_count(({left}_all{k} & ~{right}_any{k}) | ({right}_all{k} & ~{left}_any{k}))" for k in range(SKETCH)
    )
    return F.expr(f"({differ}) * {100 + percent} <= ({n} + {m}) * {100 - percent}")


def group_sketches(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The bits of ``close_sketches`` for each group of ``df`` (``x``, ``sketch``), and the ``x`` of a group of one."""
    bits = [F.expr(f"bit_{how}(sketch[{k}])").alias(f"{name}_{word}{k}") for how, word in (("and", "all"), ("or", "any")) for k in range(SKETCH)]
    return df.groupBy(*keys).agg(*bits, F.when(F.count("x") == 1, F.min("x")).alias(f"{name}_x"))


def one_sketch(name: str) -> list[Column]:
    """The same columns for a group of one set."""
    return [F.col("sketch")[k].alias(f"{name}_{word}{k}") for word in ("all", "any") for k in range(SKETCH)]


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def common_shingles(docs: DataFrame, width: int, percent: int) -> np.ndarray:
    """Sorted hashes of the shingles that stand in the most prefixes when ordered by hash."""

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in freed(batches):
            kept = []
            for s in shingle_sets(batch["text"].tolist(), width):
                p = prefix_length(len(s), percent)
                kept.append(s[: p + p // 4 + 4])  # some more, as those move up when common ones go last
            values, counts = np.unique(np.concatenate(kept), return_counts=True) if kept else (np.zeros(0, np.uint64), [])
            yield pd.DataFrame({"shingle": _signed(values), "n": np.asarray(counts, np.int64)})

    counts = docs.select("text").mapInPandas(first, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    repeated = written(counts.where(F.col("n") > COMMON), "shingle-counts")
    total = repeated.agg(F.sum("n")).first()[0] or 0
    # At most total / limit shingles are above the limit, so the list has a fixed bound.
    rows = repeated.where(F.col("n") > total / MOST_COMMON).select("shingle").toPandas()
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))


def indexed_sets(docs: DataFrame, common: np.ndarray, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``n`` (set size), ``a`` and ``b`` (a 128-bit digest of the set), its ``sketch`` and its ``prefix``."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in freed(batches):
            rows = []
            for s in shingle_sets(batch["text"].tolist(), width):
                last = np.isin(s, common, assume_unique=True) if len(common) and len(s) else np.zeros(len(s), bool)
                prefix = np.concatenate([s[~last], s[last]])[: prefix_length(len(s), percent)]
                digest = np.frombuffer(xxhash.xxh3_128_digest(s.tobytes()), np.int64)
                rows.append((len(s), int(digest[0]), int(digest[1]), sketch(s), _signed(prefix)))
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), pd.DataFrame(rows, columns=["n", "a", "b", "sketch", "prefix"])], axis=1)

    return docs.select("doc_id", "text").mapInPandas(index, "doc_id long, n long, a long, b long, sketch array<long>, prefix array<long>")


def rows_in_pairs(df: DataFrame, key: str, pairs: DataFrame, place: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` stands in ``pairs`` (``x``, ``y``); ``place`` names the ``passing_tables``."""
    ids = written(pairs.select(F.col("x").alias("id")).union(pairs.select("y")).distinct(), f"{place}/pair-ids")
    wanted = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return df.join(wanted, df[key] == wanted["id"], "left_semi")


def possible_pairs(pairs: DataFrame, classes: DataFrame, percent: int, place: str) -> DataFrame:
    """Those ``pairs`` (``x``, ``y``) that may have the similarity, by their prefixes.

    The prefix that ends first in the global order shows all common elements up to there, so two
    sets share no more than the elements common to both prefixes and the rest of one set.
    """
    needed = written(rows_in_pairs(classes.select("x", "n", "prefix"), "x", pairs, place), f"{place}/pair-prefixes")
    joined = pairs.join(needed.withColumnRenamed("prefix", "left"), "x").join(needed.toDF("y", "m", "right"), "y")
    most = F.size(F.array_intersect("left", "right")) + F.greatest(F.col("n") - F.size("left"), F.col("m") - F.size("right"))
    return joined.where(most * (100 + percent) >= (F.col("n") + F.col("m")) * percent).select("x", "y")


def similar_pairs(docs: DataFrame, pairs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Those ``pairs`` (``x``, ``y``: ids in ``classes``) whose sets have the similarity, compared exactly."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in freed(batches):
            yield pd.DataFrame({"id": batch["doc_id"], "shingles": [s.tobytes() for s in shingle_sets(batch["text"].tolist(), width)]})

    @F.pandas_udf("boolean")
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in freed(batches):
            found = []
            for x, y in zip(left, right):
                both = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                found.append(100 * both >= percent * ((len(x) + len(y)) // 8 - both))
            yield pd.Series(found, dtype=bool)

    with passing_tables(docs.sparkSession, "comparison") as place:
        pairs = written(possible_pairs(written(pairs, f"{place}/pairs"), classes, percent, place), f"{place}/possible-pairs")
        texts = rows_in_pairs(docs.select("doc_id", "text"), "doc_id", pairs, place)
        full = written(texts.mapInPandas(sets, "id long, shingles binary").dropDuplicates(["id"]), f"{place}/shingle-sets")
        joined = pairs.join(full.select(F.col("id").alias("x"), F.col("shingles").alias("left")), "x")
        joined = joined.join(full.select(F.col("id").alias("y"), F.col("shingles").alias("right")), "y")
        return written(joined.where(similar("left", "right")).select(F.col("x").alias("a"), F.col("y").alias("b")), "similar")


def long_sketches(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``id`` and ``bits``: a sketch of at least two bits per shingle for the documents in ``ids`` (``x``)."""

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in freed(batches):
            found = []
            for s in shingle_sets(batch["text"].tolist(), width):
                found.append(sketch(s, min(max(64, 1 << (2 * len(s)).bit_length()), LONGEST_SKETCH)).tobytes())
            yield pd.DataFrame({"id": batch["doc_id"], "bits": found})

    with passing_tables(docs.sparkSession, "sketched") as place:
        texts = rows_in_pairs(docs.select("doc_id", "text"), "doc_id", ids.withColumn("y", F.col("x")), place)
        return written(texts.mapInPandas(bits, "id long, bits binary").dropDuplicates(["id"]), "long-sketches")


def folded(bits: list[bytes | None]) -> dict[int, np.ndarray]:
    """For each length in ``bits``, in 64-bit words, all sketches of that length or more folded to it."""
    longest = [np.frombuffer(b or b"", np.uint64) for b in bits]
    found = {}
    for words in {len(b) for b in longest if len(b)}:
        found[words] = np.zeros((len(bits), words), np.uint64)
        for row, b in zip(found[words], longest):
            if len(b) >= words:
                row[:] = np.bitwise_xor.reduce(b.reshape(-1, words), axis=0)
    return found


def close_in_blocks(f: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Pairs of rows of two blocks, or of one with itself, that may have the similarity.

    Rows are groups in one part: size ``n``, the bits of ``close_sketches`` and, for groups of one
    set, its long sketch ``bits``.
    """
    n, part, block = (f[c].to_numpy(np.int64) for c in ("n", "part", "block"))
    all_, any_ = (f[[f"left_{word}{k}" for k in range(SKETCH)]].to_numpy(np.int64).astype(np.uint64) for word in ("all", "any"))
    long = folded(f["bits"].tolist())
    words = np.array([len(b or b"") // 8 for b in f["bits"]])
    second = np.flatnonzero(block == f["high"].iloc[0])
    same = f["low"].iloc[0] == f["high"].iloc[0]
    left, right = [], []
    for i in np.flatnonzero(block == f["low"].iloc[0]):
        j = second[second > i] if same else second
        j = j[(part[j] != part[i]) & (100 * n[j] >= percent * n[i]) & (100 * n[i] >= percent * n[j])]
        differ = np.bitwise_count((all_[i] & ~any_[j]) | (all_[j] & ~any_[i])).sum(axis=1, dtype=np.int64)
        j = j[differ * (100 + percent) <= (n[i] + n[j]) * (100 - percent)]
        shared = np.minimum(words[i], words[j])
        differ = np.zeros(len(j), np.int64)
        for length in np.unique(shared[shared > 0]).tolist():
            at = shared == length
            differ[at] = np.bitwise_count(long[length][i] ^ long[length][j[at]]).sum(axis=1, dtype=np.int64)
        j = j[differ * (100 + percent) <= (n[i] + n[j]) * (100 - percent)]
        left.append(np.where(part[j] > part[i], i, j))
        right.append(np.where(part[j] > part[i], j, i))
    a, b = (f[["g", "h", "part"]].iloc[np.concatenate([*rows, np.zeros(0, np.intp)]).astype(np.intp)] for rows in (left, right))
    return pd.concat([a.reset_index(drop=True), b.reset_index(drop=True).set_axis(["g2", "h2", "part2"], axis=1)], axis=1)


def crowded_pairs(docs: DataFrame, parts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs of ``parts`` (with ``crowd``, how many share the shingle) that may have the similarity.

    The rows of a shingle are dealt to blocks of about BLOCK, and each row goes to every pair of
    blocks that has its own, so no task holds more than two blocks of a shingle at once.
    """
    parts = written(parts, "crowded-parts")
    singles = parts.where("left_x is not null").select(F.col("left_x").alias("x")).distinct()
    parts = parts.join(long_sketches(docs, singles, width), F.col("left_x") == F.col("id"), "left")
    blocks = F.ceil(F.col("crowd") / BLOCK)
    dealt = parts.withColumn("block", F.pmod(F.xxhash64("group", "part"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.select(
        "shingle", "group.*", "part", "n", "bits", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        *[f"left_{word}{k}" for word in ("all", "any") for k in range(SKETCH)],
    )
    found = dealt.groupBy("shingle", "low", "high").applyInPandas(
        lambda f: close_in_blocks(f, percent), "g long, h long, part long, g2 long, h2 long, part2 long"
    )
    return found.select(F.struct("g", "h").alias("group"), "part", F.struct(F.col("g2").alias("g"), F.col("h2").alias("h")).alias("group2"), "part2")


def largest_part_hubs(members: DataFrame) -> DataFrame:
    """Pairs of each set ``x`` in ``members`` (``shingle``, ``x``, ``part``) with a member ``y`` of the largest part of its shingle.

    Every shingle offers another member, so a set meets about as many as it has prefix elements.
    """
    parts = members.groupBy("shingle", "part").agg(F.count("x").alias("size"), F.min(F.struct(F.xxhash64("x", "shingle"), "x"))["x"].alias("y"))
    hubs = parts.groupBy("shingle").agg(F.max(F.struct("size", "part", "y")).alias("hub")).select("shingle", "hub.part", "hub.y")
    found = members.join(hubs.withColumnRenamed("part", "largest"), "shingle")
    return found.where("part <> largest").select("x", "y").distinct()


def near_duplicates(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row of ``docs`` (``doc_id``, ``text``).

    Documents link when their sets of ``width``-word shingles have a Jaccard similarity of ``percent``
    or more; ``component_id`` is the smallest id reachable by links. Documents without words, and
    those without an id, link with nothing. Ids should be unique: rows that repeat an id share a
    component. Shingles are compared by 64-bit hashes.
    """
    with passing_tables(docs.sparkSession, "indexed") as place:
        indexed = written(indexed_sets(docs, common_shingles(docs, width, percent), width, percent), f"{place}/sets")
        usable = indexed.where((F.col("n") > 0) & F.col("doc_id").isNotNull())
        firsts = [F.first(c).alias(c) for c in ("n", "sketch", "prefix")]
        classes = usable.groupBy("a", "b").agg(F.min("doc_id").alias("x"), *firsts)
        classes = written(classes, "set-classes")
        sets = written(indexed.select("doc_id", "n", "a", "b"), "sets")
    near = (F.col("n") * 100 >= F.col("m") * percent) & (F.col("m") * 100 >= F.col("n") * percent)
    near &= close_sketches("left", "right", "n", "m", percent)

    # Most shingles stand in one prefix only; the others go on, with the smallest set that has them.
    members = classes.select("x", F.explode("prefix").alias("shingle"))
    hubs = members.groupBy("shingle").agg(F.min("x").alias("y"), F.max("x").alias("last")).where("y < last").drop("last")
    members = written(members.join(written(hubs, "hubs"), "shingle"), "shared-shingles")

    # First round: each set with one other, the smallest set for most of its prefix elements.
    votes = members.where("x > y").groupBy("x", "y").count()
    votes = votes.join(classes.select("x", "n", *one_sketch("left")), "x")
    votes = votes.join(classes.select(F.col("x").alias("y"), F.col("n").alias("m"), *one_sketch("right")), "y").where(near)
    best = votes.groupBy("x").agg(F.max_by("y", F.struct("count", -F.col("y"))).alias("y"))
    links = similar_pairs(docs, best, classes, width, percent)
    known = connected_components(links).withColumnRenamed("node", "x")

    # Only shingles that stand in several parts can still connect some.
    placed = members.select("shingle", "x").join(known, "x", "left").select("shingle", "x", F.coalesce("component", "x").alias("part"))
    apart = placed.groupBy("shingle").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p < q").select("shingle")
    members = written(placed.join(written(apart, "parted-shingles"), "shingle"), "parted-members")

    # Second round: each set outside the largest part of a shingle with the most alike member of such parts.
    alike = largest_part_hubs(members).join(classes.select("x", "n", *one_sketch("left")), "x")
    alike = alike.join(classes.select(F.col("x").alias("y"), F.col("n").alias("m"), *one_sketch("right")), "y").where(near)
    apart_by = F.expr(" + ".join(f"bit_count(left_all{k} ^ right_all{k})" for k in range(SKETCH))) / (F.col("n") + F.col("m"))
    best = alike.groupBy("x").agg(F.min_by("y", F.struct(apart_by, "y")).alias("y"))
    links = links.union(similar_pairs(docs, best, classes, width, percent))
    known = connected_components(links).withColumnRenamed("node", "x")
    members = members.drop("part")

    # Last round: all pairs of groups with a common prefix element and members not yet connected.
    group = F.struct(F.xxhash64("n", "prefix").alias("g"), F.xxhash64("prefix", "n").alias("h"))
    own = classes.select("x", "n", "sketch", group.alias("group")).join(known, "x", "left")
    own = written(own.select("x", "n", "sketch", "group", F.coalesce("component", "x").alias("part")), "set-parts")
    parts = members.join(own.drop("sketch"), "x").groupBy("shingle", "group", "part").agg(F.first("n").alias("n"))
    mixed = parts.groupBy("shingle").agg(F.min("part").alias("p"), F.max("part").alias("q"), F.count("*").alias("crowd"))
    mixed = mixed.where("p < q").select("shingle", "crowd")
    parts = parts.join(mixed, "shingle").join(group_sketches(own, ["group", "part"], "left"), ["group", "part"])
    parts = written(parts, "group-parts")
    renamed = {"group": "group2", "part": "part2", "n": "m"} | {c: c.replace("left", "right") for c in parts.columns if c.startswith("left")}
    few = parts.where(F.col("crowd") <= CROWD).drop("crowd")
    paired = few.join(few.withColumnsRenamed(renamed), "shingle").where((F.col("part") < F.col("part2")) & near)
    paired = paired.select("group", "part", "group2", "part2").union(crowded_pairs(docs, parts.where(F.col("crowd") > CROWD), width, percent))
    paired = written(paired.distinct(), "group-pairs")

    one = own.select("x", "n", "group", "part", *one_sketch("left"))
    other = one.withColumnsRenamed({"x": "y"} | {c: renamed[c] for c in one.columns if c in renamed})
    expanded = paired.join(one, ["group", "part"]).join(other, ["group2", "part2"]).where(near)
    more = expanded.select("x", "y").distinct()
    found = connected_components(links.union(similar_pairs(docs, more, classes, width, percent)))

    named = classes.join(found.withColumnRenamed("node", "x"), "x", "left").select("a", "b", F.coalesce("component", "x").alias("component"))
    return sets.join(named, ["a", "b"], "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
