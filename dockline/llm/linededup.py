"""Deleting later copies of line runs that repeat within or across documents.

Every document is a sequence of line numbers, and each of its suffixes goes from one line to the
last. Prefix doubling sorts the suffixes of the whole corpus: ranks by the first line come from a
global sort of the lines, and ranks by 2n lines from a sort of pairs of ranks by n lines. Suffixes
that begin with the same lines form one interval in that order, which two overlapping ranks name.
In each interval of enough words the earliest suffix stays, and the others are later copies.

Suffixes that share their first n lines with no other are alone in their interval; they leave the
work, so each step sorts only what still repeats.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.llm.common import WORD, let, written


def _lines(text: Column) -> Column:
    """The lines of ``text`` that hold words: ``at`` (line number), ``words`` and a 128-bit hash ``a``, ``b``."""
    line = lambda line, i: F.struct(
        i.alias("at"), F.regexp_count(line, F.lit(WORD)).alias("words"), F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b")
    )
    return F.filter(F.transform(F.split(text, "\n", -1), line), lambda x: x["words"] > 0)


def _runs(seq: Column, min_words: int) -> Column:
    """The runs in ``seq`` with ``min_words`` words that are shortest from their first line or up to their last.

    ``seq`` holds a document's repeated lines: ``i`` (place among its lines with words), ``at`` and
    ``words``. Runs don't reach over lines that are missing there. Structs of ``i``, ``n`` (lines with
    words), ``start`` and ``end`` (line numbers, end exclusive). Every longer run is a union of these.
    """

    def last_line(j: Column) -> Column:
        """Position of the line that ends the shortest run from position ``j``; NULL without one."""
        return F.aggregate(
            F.slice(seq, j + 1, F.lit(min_words)),
            F.struct(F.lit(0).alias("words"), F.lit(0).alias("n")),
            lambda s, x: F.when(s["words"] >= min_words, s).otherwise(F.struct((s["words"] + x["words"]).alias("words"), (s["n"] + 1).alias("n"))),
            lambda s: F.when(s["words"] >= min_words, j + s["n"] - 1),
        )

    def run(j: Column, last: Column) -> Column:
        first, final = F.get(seq, j), F.get(seq, last)
        whole = final["i"] - first["i"] == last - j
        return F.when(
            whole, F.struct(first["i"].alias("i"), (last - j + 1).alias("n"), first["at"].alias("start"), (final["at"] + 1).alias("end"))
        )

    def runs(lasts: Column) -> Column:
        # A run up to a line before the one that ends the next start's run is too short without its first line.
        # A line that is long enough alone is also taken with the next, for the blank lines between them.
        until = lambda last, j: F.greatest(last, F.coalesce(F.get(lasts, j + 1), F.size(seq)) - 1, F.least(j + 1, F.size(seq) - 1))
        from_line = lambda last, j: F.when(last.isNotNull(), F.transform(F.sequence(last, until(last, j)), lambda end: run(j, end)))
        return F.filter(F.flatten(F.filter(F.transform(lasts, from_line), lambda r: r.isNotNull())), lambda r: r.isNotNull())

    return let(F.transform(seq, lambda _, j: last_line(j)), runs)


def _ranked(rows: DataFrame, keys: list[str], label: str) -> DataFrame:
    """``keys`` that several places in ``rows`` (``place``: a hash of each) have, with their ``rank`` in global order.

    Ranks rise with the keys and have gaps. Only different keys are sorted, so a key that a third of all
    rows have is one row here.
    """
    groups = rows.groupBy(*keys).agg(F.min("place").alias("low_"), F.max("place").alias("high_")).where("low_ < high_")
    return written(groups.select(*keys).orderBy(*keys).withColumn("rank", F.monotonically_increasing_id()), label)


def suffix_ranks(lines: DataFrame, longest: int) -> DataFrame:
    """Ranks of the suffixes in ``lines`` (``doc``, ``i``, ``rank`` of the line) by their first 1, 2, 4, ... lines.

    One row per suffix and ``level``, up to 2 ** ``level`` = ``longest`` lines, while another suffix
    begins with the same lines.
    """
    levels = [lines.select("doc", "i", F.lit(0).alias("level"), "rank")]
    for level in range(1, longest.bit_length()):
        half = levels[-1].select("doc", "i", F.col("rank").alias("first"))
        rest = half.select("doc", (F.col("i") - (1 << level - 1)).alias("i"), F.col("first").alias("second"))
        pairs = written(half.join(rest, ["doc", "i"]).withColumn("place", F.xxhash64("doc", "i")), "suffix-pairs")
        ranks = _ranked(pairs, ["first", "second"], "suffix-ranks")
        if ranks.isEmpty():
            break
        levels.append(pairs.join(ranks, ["first", "second"]).select("doc", "i", F.lit(level).alias("level"), "rank"))
    return reduce(DataFrame.union, levels)


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Later copies of line runs in ``docs`` (``doc_id``, ``text``): one row per document with any.

    Returns ``doc_id``, ``text_hash`` and ``deleted``, the disjoint ranges of line numbers that the
    copies cover. A maximal repeated run of ``min_words`` words or more is covered whole, with the
    blank lines between two of its lines. The earliest copy is the one with the smallest ``doc_id``,
    then the smallest line. Rows equal in id and text count as one document.
    """
    text = F.coalesce("text", F.lit(""))
    lines = docs.select(F.struct("doc_id", F.xxhash64(text).alias("text_hash")).alias("doc"), F.posexplode(_lines(text)).alias("i", "line"))
    lines = written(lines.select("doc", "i", "line.*", F.xxhash64("doc", "i").alias("place")), "lines")
    repeated = lines.join(_ranked(lines, ["a", "b"], "line-ranks"), ["a", "b"])
    seqs = repeated.groupBy("doc").agg(F.array_sort(F.collect_set(F.struct("i", "at", "words", "rank"))).alias("seq"))  # one document's lines
    seqs = written(seqs.withColumn("runs", _runs(F.col("seq"), min_words)).where(F.size("runs") > 0), "repeated-lines")

    # A shortest run has min_words lines at most, as each has a word, or two.
    ranks = suffix_ranks(seqs.select("doc", F.inline("seq")), max(min_words, 2))
    runs = seqs.select("doc", F.inline("runs")).withColumn("level", F.floor(F.log2(F.col("n").cast("double")) + 1e-9).cast("int"))
    runs = runs.join(ranks.withColumnRenamed("rank", "first"), ["doc", "i", "level"])
    runs = runs.withColumn("i", F.expr("i + n - shiftleft(1, level)")).join(ranks.withColumnRenamed("rank", "second"), ["doc", "i", "level"])
    runs = written(runs.select("doc", "start", "end", "n", "first", "second"), "run-intervals")
    place = F.struct("doc", "start")
    intervals = runs.groupBy("n", "first", "second").agg(F.min(place).alias("earliest"), F.max(place).alias("latest")).where("earliest < latest")
    later = runs.join(intervals.drop("latest"), ["n", "first", "second"]).where(place > F.col("earliest"))

    def merge(ranges: Column, r: Column) -> Column:
        last = F.try_element_at(ranges, F.lit(-1))
        return F.when(last.isNull() | (r["start"] > last["end"]), F.concat(ranges, F.array(r))).otherwise(
            F.concat(
                F.slice(ranges, F.lit(1), F.size(ranges) - 1),
                F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], r["end"]).alias("end"))),
            )
        )

    ranges = F.array_sort(F.collect_set(F.struct("start", "end")))  # one document's lines
    merged = F.aggregate(ranges, F.expr("cast(array() as array<struct<start:int,end:int>>)"), merge)
    return later.groupBy("doc").agg(merged.alias("deleted")).select("doc.*", "deleted")


def delete_repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut out of ``text``; adds ``deleted_lines_``.

    Documents keep all other lines and columns (a column named ``deleted_lines_`` is replaced). A text that is one big copy becomes empty, and
    a NULL text stays NULL. A line run that repeats itself without a gap keeps its first period.
    """
    docs = docs.drop("deleted_lines_")
    copies = repeated_runs(docs.select("doc_id", "text"), min_words)
    copies = written(copies.select(F.col("doc_id").alias("of_"), F.col("text_hash").alias("hash_"), "deleted"), "line-runs")
    text = F.coalesce(docs["text"], F.lit(""))
    kept = F.filter(
        F.split(docs["text"], "\n", -1),
        lambda _, i: ~F.exists(copies["deleted"], lambda r: (i >= r["start"]) & (i < r["end"])),
    )
    # A merge join at every size: the plan and its cost don't change when the copies outgrow a broadcast.
    joined = docs.join(copies.hint("merge"), docs["doc_id"].eqNullSafe(copies["of_"]) & (F.xxhash64(text) == copies["hash_"]), "left")
    lines = F.aggregate(copies["deleted"], F.lit(0), lambda n, r: n + r["end"] - r["start"])
    return joined.select(
        *[F.when(copies["deleted"].isNull(), docs[c]).otherwise(F.array_join(kept, "\n")).alias(c) if c == "text" else docs[c] for c in docs.columns],
        F.coalesce(lines, F.lit(0)).alias("deleted_lines_"),
    )
