"""Finding license statements in texts with ordered signature rules.

Texts are reduced to lower-case words joined by single blanks, so one rule covers every
punctuation and line break. Each rule is gated by a keyword, and only rules whose keyword
stands in the text are matched. Overlapping detections are then resolved: one that lies inside
another is dropped, and of two that overlap in part the rule that comes first wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.llm.common import free_name, let, lower_ascii

#: What separates words: ASCII characters other than letters and digits.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
NOT_SEPARATOR = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

#: Exact phrases, each with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Licenses: label, keyword that must stand in the text, pattern of the name.
LICENSES = [
    ("mit", "mit", "(?:mit|mit x11)"),
    ("mit", "expat", "expat"),
    ("mit-0", "mit", "(?:mit 0|mit no attribution)"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("apache-2", "apache", "apache(?: software)?(?: license)?(?: version)? (?:2 0|2|v2|v2 0)"),
    ("gpl-1", "general", "(?:gnu )?general public license(?: gpl)?(?: version)? v?1(?: 0)?"),
    ("gpl-2", "general", "(?:gnu )?general public license(?: gpl)?(?: version)? v?2(?: 0)?"),
    ("gpl-3", "general", "(?:gnu )?general public license(?: gpl)?(?: version)? v?3(?: 0)?"),
    ("gpl-2", "gpl", "(?:gnu )?gpl(?: version)? v?2(?: 0)?(?: only| or later)?"),
    ("gpl-3", "gpl", "(?:gnu )?gpl(?: version)? v?3(?: 0)?(?: only| or later)?"),
    ("gpl-2", "gplv2", "gplv2"),
    ("gpl-3", "gplv3", "gplv3"),
    ("gpl", "general", "gnu general public license"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public license(?: lgpl)?(?: version)? v?2 1"),
    ("lgpl-3", "lesser", "(?:gnu )?lesser general public license(?: lgpl)?(?: version)? v?3(?: 0)?"),
    ("lgpl-2", "library", "(?:gnu )?library general public license(?: version)? v?2(?: 0)?"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl(?: version)? v?2 1(?: only| or later)?"),
    ("lgpl-3", "lgpl", "(?:gnu )?lgpl(?: version)? v?3(?: 0)?(?: only| or later)?"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public license"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("agpl-3", "affero", "(?:gnu )?affero general public license(?: version)? v?3(?: 0)?"),
    ("agpl-3", "agpl", "(?:gnu )?agpl(?: version)? v?3(?: 0)?(?: only| or later)?"),
    ("agpl", "affero", "(?:gnu )?affero general public license"),
    ("gfdl", "documentation", "(?:gnu )?free documentation license(?: version)?(?: 1 [1-3])?"),
    ("bsd-2", "bsd", "(?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd)"),
    ("bsd-2", "freebsd", "freebsd"),
    ("bsd-3", "bsd", "(?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4", "bsd", "(?:bsd 4 clause|4 clause bsd|four clause bsd|original bsd)"),
    ("0bsd", "0bsd", "0bsd"),
    ("bsd", "bsd", "bsd(?: style)?"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "(?:zlib|zlib libpng)"),
    ("boost-1", "boost", "boost software(?: license)?(?: version)?(?: 1 0)?"),
    ("boost-1", "bsl", "bsl 1 0"),
    ("busl-1.1", "business", "business source(?: license)?(?: version)?(?: 1 1)?"),
    ("mpl-1.1", "mozilla", "mozilla public(?: license)?(?: version)? v?1 1"),
    ("mpl-2", "mozilla", "mozilla public(?: license)?(?: version)? v?2(?: 0)?"),
    ("mpl-2", "mpl", "mpl(?: version)? v?2(?: 0)?"),
    ("epl-1", "eclipse", "eclipse public(?: license)?(?: version)? v?1(?: 0)?"),
    ("epl-2", "eclipse", "eclipse public(?: license)?(?: version)? v?2(?: 0)?"),
    ("cddl-1", "cddl", "cddl(?: 1 [01])?"),
    ("cddl-1", "development", "common development and distribution license(?: 1 [01])?"),
    ("eupl", "european", "european union public licen[cs]e(?: v?1 [12])?"),
    ("eupl", "eupl", "eupl(?: v?1 [12])?"),
    ("artistic-2", "artistic", "artistic(?: license)? 2(?: 0)?"),
    ("artistic", "artistic", "artistic"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("psf-2", "python", "python software foundation(?: license)?(?: version)?(?: 2)?"),
    ("postgresql", "postgresql", "postgresql"),
    ("openssl", "openssl", "openssl"),
    ("ms-pl", "microsoft", "microsoft public"),
    ("ofl-1.1", "ofl", "(?:sil )?ofl(?: 1 1)?"),
    ("ofl-1.1", "sil", "sil open font(?: license)?(?: version)?(?: 1 1)?"),
    ("odbl", "odbl", "odbl(?: v?1 0)?"),
    ("odbl", "database", "open (?:data commons open )?database(?: license)?(?: v?1 0)?"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "cc", "cc 0(?: 1 0)?"),
    ("cc-by", "cc", "cc by(?: [1-4] [05])?"),
    ("cc-by-sa", "cc", "cc by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc", "cc by nd(?: [1-4] [05])?"),
    ("cc-by-nc", "cc", "cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by", "creative", "creative commons attribution(?: [1-4] [05])?"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("cc-by-nd", "creative", "creative commons attribution no ?deriv(?:ative)?s(?: works)?(?: [1-4] [05])?"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "creative", "creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "creative", "creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1-4] [05])?"),
]

#: Sentences that name a license, best evidence first: certainty, pattern around the name.
SENTENCES = [
    (1.0, "spdx license identifier {}"),
    (0.95, "(?:licen[cs]ed|released|distributed|published|available|provided|covered|redistributed|shared)(?: [^ ]+){{0,4}}? under(?: the)?(?: terms of)?(?: the)?(?: conditions of)?(?: the)? {}(?: international| unported)?(?: public)?(?: licen[cs]e)?"),
    (0.8, "{}(?: international| unported)?(?: public)? licen[cs]e"),
    (0.7, "licen[cs]e(?: is| type| name)?(?: the)? {}"),
]

#: Statements without a license's name: label, keyword, certainty, pattern.
NOTICES = [
    ("mit", "permission", 0.9, "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission", 0.9, "permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution", 0.9, "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl", "redistribute", 0.85, "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("apache-2", "apache", 0.8, "apache license(?: version)? (?:2 0|2)"),
    ("gpl-2", "general", 0.8, "gnu general public license(?: version)? (?:2 0|2)"),
    ("gpl-3", "general", 0.8, "gnu general public license(?: version)? (?:3 0|3)"),
    ("cc-by-nc", "cc", 0.75, "cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", 0.75, "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc", 0.75, "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-sa", "cc", 0.75, "cc by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc", 0.75, "cc by nd(?: [1-4] [05])?"),
    ("cc-by", "cc", 0.7, "cc by [1-4] [05]"),
    ("cc0", "cc0", 0.75, "cc0(?: 1 0)?"),
    ("public-domain", "domain", 0.7, "(?:dedicated to|released into|placed in|in) the public domain"),
    ("proprietary", "reserved", 0.5, "all rights reserved"),
]


def rules() -> list[tuple[int, str, str, float, str]]:
    """All rules in order: priority, keyword, label, certainty, pattern over joined words."""
    named = [(key, label, sure, sentence.format(name)) for sure, sentence in SENTENCES for label, key, name in LICENSES]
    notices = [(key, label, sure, pattern) for label, key, sure, pattern in NOTICES]
    return [(i, *r) for i, r in enumerate(sorted(named + notices, key=lambda r: -r[2]))]


def cue() -> str:
    """Pattern that finds a place in every text in which a phrase or a rule has one, before the text is reduced to words.

    It is made from the phrases and rules themselves, with any word in the place of a license's name.
    Of sentences that begin with the name only the last word is looked for, so that most words fail at once.
    """
    sentences = [s.split(" ")[-1] if s.startswith("{}") else s.format("[^ ]+") for _, s in SENTENCES]
    patterns = [*PHRASES, *sentences, *[n[-1] for n in NOTICES]]
    raw = "|".join(patterns).replace("[^ ]", NOT_SEPARATOR).replace(" ", f"{SEPARATOR}+")
    return f"(?i)(?<!{NOT_SEPARATOR})(?:{raw})(?!{NOT_SEPARATOR})"


def find(words: Column, pattern: Column | str) -> Column:
    """Places of ``pattern`` in blank-joined ``words``: structs of first word and word after the last."""
    whole = F.concat(F.lit("(?<![^ ])(?:"), F.lit(pattern) if isinstance(pattern, str) else pattern, F.lit(")(?![^ ])"))
    blanks = lambda s: F.length(s) - F.length(F.replace(s, F.lit(" "), F.lit("")))

    def step(seen: Column, pair: Column) -> Column:
        start = seen["blanks"] + blanks(pair["before"])
        end = start + blanks(pair["hit"])
        return F.struct(
            end.cast("int").alias("blanks"),
            F.concat(seen["places"], F.array(F.struct(start.cast("int").alias("start"), (end + 1).cast("int").alias("end")))).alias("places"),
        )

    hits = F.regexp_extract_all(words, whole, F.lit(0))
    nothing = F.struct(F.lit(0).alias("blanks"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("places"))
    pairs = let(hits, lambda h: F.arrays_zip(F.slice(F.split(words, whole, -1), F.lit(1), F.size(h)).alias("before"), h.alias("hit")))
    return F.when(F.regexp_like(words, whole), F.aggregate(pairs, nothing, step, lambda s: s["places"])).otherwise(nothing["places"])


def detections(words: Column) -> Column:
    """What all rules find in blank-joined ``words``, overlaps resolved, in text order."""
    table = rules()
    keys = F.array(*[F.lit(k) for k in sorted({r[1] for r in table})])
    every = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("priority", "key", "label", "sure", "pattern"), r)]) for r in table])
    present = F.array_intersect(keys, F.split(words, " "))
    found = let(
        present,
        lambda p: F.flatten(
            F.transform(
                F.filter(every, lambda r: F.array_contains(p, r["key"])),
                lambda r: F.transform(
                    find(words, r["pattern"]),
                    lambda at: F.struct(
                        at["start"].alias("start"), (-at["end"]).alias("minus_end"), r["priority"].alias("priority"), r["label"].alias("label"), r["sure"].alias("sure")
                    ),
                ),
            )
        ),
    )
    kind = "array<struct<start:int,minus_end:int,priority:int,label:string,sure:double>>"

    def resolve(kept: Column, d: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))
        return (
            F.when(last.isNull() | (d["start"] >= -last["minus_end"]), F.concat(kept, F.array(d)))
            .when((d["minus_end"] < last["minus_end"]) & (d["priority"] < last["priority"]), F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(d)))
            .otherwise(kept)
        )

    return F.aggregate(F.array_sort(found), F.expr(f"cast(array() as {kind})"), resolve)


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``license_scan_``, a struct of what the column ``text`` says about licenses.

    Fields: ``n_words``; ``phrases``, the places of the exact phrases (label, start, end, in
    words from 0, end exclusive); ``found``, the detections of the rules that remain (label,
    start, minus_end, priority, sure). NULL and empty texts have no words and no places. Texts
    in which no phrase or rule can have a place are only counted.
    """
    words = F.trim(F.regexp_replace(lower_ascii(F.col(text)), f"{SEPARATOR}+", " "))
    labelled = lambda w, phrase, label: F.transform(
        find(w, phrase), lambda at: F.struct(F.lit(label).alias("label"), at["start"].alias("start"), at["end"].alias("end"))
    )
    phrases = lambda w: F.flatten(F.array(*[labelled(w, phrase, label) for phrase, label in PHRASES.items()]))
    scan = F.when(F.col(text).rlike(cue()), let(words, lambda w: F.struct(phrases(w).alias("phrases"), detections(w).alias("found"))))
    n_words = F.coalesce(F.regexp_count(text, F.lit(f"{NOT_SEPARATOR}+")), F.lit(0)).cast("long")
    # An array of one is unpacked by a generator, so the scan runs once however many fields are read.
    docs, name = docs.drop("license_scan_"), free_name(docs, "scan_")
    scanned = docs.select("*", F.explode(F.array(F.struct(n_words.alias("n_words"), scan.alias("scan")))).alias(name))
    return scanned.select(
        *[docs[c] for c in docs.columns],
        F.struct(
            F.col(f"{name}.n_words").alias("n_words"),
            F.coalesce(F.col(f"{name}.scan.phrases"), F.expr("array()")).alias("phrases"),
            F.coalesce(F.col(f"{name}.scan.found"), F.expr("array()")).alias("found"),
        ).alias("license_scan_"),
    )
