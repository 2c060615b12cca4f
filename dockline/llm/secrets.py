"""Finding secrets in texts: keys of known form, and hard-to-guess values beside credential words."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockline.llm.common import freed, lower_ascii, written
from dockline.llm.guesscost import COMMON_WORDS, guess_costs

#: Kinds of known form, in the order in which equal starts are listed.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "credential")

#: A word that announces a credential, up to the value beside it. The value may itself be such a word. A short
#: one must not be the end of another word.
CREDENTIAL = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|bearer|auth|api[ _-]?key|(?:access|private|client|account)[ _-]?key|(?<![a-z])pin|login)"""
    r"""["'\]]{0,2}(?:\s*(?::=|=>|[:=])|\x20+is\x20)\s*["'`]?(?=[^\s"'`<>,;]{6})""",
    re.I | re.A,
)
VALUE = re.compile(r"""[^\s"'`<>,;]+""", re.A)

#: Most words that ``frequent_words`` returns.
MAX_WORDS = 50_000

SCHEMA = "n_assign long, n_access long, n_hex long, n_credential long, spans array<struct<kind:string,start:int,end:int>>"


def frequent_words(docs: DataFrame, text: str = "text", least: int = 3) -> list[str]:
    """COMMON_WORDS, then the words that stand ``least`` times or more in ``docs``, most frequent first.

    Words are runs of 4 to 16 letters of any alphabet, A-Z in lower case. At most MAX_WORDS are returned,
    so their number doesn't grow with the corpus. A password of digits or signs is never among them.
    """
    words = docs.select(F.explode(F.regexp_extract_all(lower_ascii(F.col(text)), F.lit(r"(?<!\p{L})\p{L}{4,16}(?!\p{L})"), F.lit(0))).alias("word"))
    counts = written(words.groupBy("word").count().where(F.col("count") >= least), "word-counts")
    # Only counts that leave at most MAX_WORDS words are asked for, so no more of them reach the driver.
    levels = counts.groupBy("count").agg(F.count("*").alias("words"))
    running = Window.orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per count
    least = levels.withColumn("words", F.sum("words").over(running)).where(F.col("words") <= MAX_WORDS).agg(F.min("count")).first()[0]
    if least is None:
        return list(COMMON_WORDS)
    found = counts.where(F.col("count") >= least).collect()
    return [*COMMON_WORDS, *(r["word"] for r in sorted(found, key=lambda r: (-r["count"], r["word"])))]


def find_secrets(text: str, ranks: dict[str, int], longest: int, min_cost: float) -> list[tuple[str, int, int]]:
    """Secrets in ``text`` as (kind, start, end), in code points, end exclusive.

    Values of the kind ``credential`` cost 10^``min_cost`` guesses or more, and no span of another
    kind covers all of one. Of values inside each other the longest stays.
    """
    known = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    known += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    known += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    inside = sorted((start, end) for _, start, end in known)
    at, reach, end, taken, scored = 0, 0, 0, False, ""
    found = known
    for m in CREDENTIAL.finditer(text):
        start = m.end()
        if start >= end:  # values that start inside this one end with it
            end, taken, scored = VALUE.match(text, start).end(), False, ""
        while at < len(inside) and inside[at][0] <= start:
            reach = max(reach, inside[at][1])
            at += 1
        if taken or end <= reach:
            continue
        value = text[start:end]
        if not scored.startswith(value):  # in a repeated text the costs are known
            scored, costs = value, guess_costs(value, ranks, longest)
        taken = costs[len(value)] >= min_cost
        if taken:
            found.append(("credential", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame, keys: list[str], text: str = "text", words: list[str] | None = None, min_cost: float = 9.0) -> DataFrame:
    """The columns ``keys`` of ``docs`` with counts per kind and ``spans`` of all secrets in ``text``.

    ``words`` are common words, most frequent first. NULL counts as an empty text, which has no
    secrets. Rows are independent, so repeated rows give repeated results.
    """
    ranks = {w: i + 1 for i, w in reversed(list(enumerate(words or COMMON_WORDS)))}
    longest = max(map(len, ranks), default=0)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in freed(batches):
            found = [find_secrets(t or "", ranks, longest, min_cost) for t in batch.pop("text__")]
            for kind in KINDS:
                batch[f"n_{kind}"] = [sum(s[0] == kind for s in spans) for spans in found]
            batch["spans"] = [[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in found]
            yield batch

    source = docs.select(*keys, docs[text].alias("text__"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "text__")
    return source.mapInPandas(scan, f"{schema}, {SCHEMA}")
