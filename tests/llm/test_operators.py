"""The corpus operators on small rows made up for the tests, against plain Python."""

import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dockline.llm import decontamination, embeddings, guesscost, jaccard, langid, licenses, linededup, mixing, secrets, sharding, tokenfiles
from dockline.llm.common import word_count
from dockline.llm.components import connected_components
from dockline.session import new_output_dir

#: Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n int, prefix string, row_ int, deleted string"


def table(spark, texts, sources=None, langs=None):
    rows = [(i, t, (langs or [None])[i % len(langs or [1])], (sources or ["s"])[i % len(sources or [1])], 0, "p", 1, "d") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(4000)]
    return lambda n: " ".join(rng.choices(words, k=n))


def test_shards_are_even_gapless_and_independent_of_partitioning(spark, prose):
    docs = table(spark, [None, "", *[prose(3) for _ in range(198)], "x", "x"])
    placed = sharding.shuffle_into_shards(docs, ["doc_id"], 24)
    rows = placed.collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(24)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert {len(v) for v in slots.values()} <= {8, 9} and len(rows) == 202
    again = sharding.shuffle_into_shards(docs.repartition(7), ["doc_id"], 24).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in rows} == {(r.doc_id, r.shard, r.slot) for r in again}
    assert placed.columns == [*docs.columns, "shard", "slot"]
    assert sharding.shuffle_into_shards(docs.limit(0), ["doc_id"], 24).count() == 0


def test_feistel_is_a_permutation(spark):
    for n in (1, 2, 3, 10, 97, 1000):
        x = spark.range(n).select(sharding.feistel(F.col("id"), F.lit(n).cast("long"), F.ceil(F.sqrt(F.lit(float(n)))), 3).alias("x"))
        assert sorted(r.x for r in x.collect()) == list(range(n))


def test_mix_meets_its_targets(spark, prose):
    docs = table(spark, [None, *[prose(i % 9) for i in range(600)]], sources=["a", "b", None, "c", "a", "a"])
    docs = docs.withColumn("size", word_count(F.col("text"))).withColumn("quality", F.lit(1.0))
    rows = mixing.mix(docs).collect()
    assert len(rows) == 601 and all(0 <= r.copies_ <= 2 for r in rows)
    total = sum(r.size for r in rows)
    assert math.isclose(sum({r.source: r.target_ for r in rows}.values()), 1.5 * total)
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r.source == source]
        assert own[0].source_size_ == sum(r.size for r in own)
        assert abs(sum(r.size * r.copies_ for r in own) - own[0].target_) <= 5
    assert mixing.mix(docs.limit(0)).count() == 0


def test_license_places_and_overlaps(spark):
    texts = ["Released under the MIT\nLicense; again under the mit-license.", "licensed under CC BY-NC-SA 4.0", None, "", "mit der Lizenz", "Apache License, Version 2.0 " * 400]
    rows = [r.license_scan_ for r in licenses.scan_licenses(table(spark, texts)).orderBy("doc_id").collect()]
    assert [(p.label, p.start, p.end) for p in rows[0].phrases] == [("mit", 1, 5), ("mit", 6, 10)]
    assert [d.label for d in rows[1].found] == ["cc-by-nc-sa"]
    assert [(r.n_words, r.phrases, r.found) for r in rows[2:5]] == [(0, [], []), (0, [], []), (3, [], [])]
    assert len(rows[5].phrases) == 400 and {d.label for d in rows[5].found} == {"apache-2"}


def wordings(pattern):
    """Texts that ``pattern`` matches: each choice of each group once, optional parts left out elsewhere."""
    pattern = re.sub(r"\(\?: \[\^ \]\+\)\{0,4\}\?|(?<=\w)\?(?= ?\w)", "", pattern)
    pattern = re.sub(r"\[(\w)[^]]*\]", r"\1", pattern)
    group = re.compile(r"\(\?:([^()]*)\)(\??)")
    shortest = lambda p: group.sub(lambda m: "" if m[2] else m[1].split("|")[0], p)
    found = {shortest(pattern)}
    for m in group.finditer(pattern):
        found |= {shortest(pattern[: m.start()]) + choice + shortest(pattern[m.end() :]) for choice in m[1].split("|")}
    return found


def test_each_license_rule_finds_a_text_that_holds_nothing_else(spark):
    names = {name: wordings(name) for _, _, name in licenses.LICENSES}
    texts = {w for notice in licenses.NOTICES for w in wordings(notice[-1])}
    for _, sentence in licenses.SENTENCES:
        first, *others = sorted(wordings(sentence.format("NAME")))
        texts |= {first.replace("NAME", w) for name in names.values() for w in name} | {o.replace("NAME", "gpl") for o in others}
    texts |= {"Released under the GPL v3", "distributed under GPLv2", "shared under Expat", "(provided under: FreeBSD)"}
    rows = licenses.scan_licenses(table(spark, sorted(texts)).repartition(4)).select("text", "license_scan_").collect()
    assert [r.text for r in rows if [d.start for d in r.license_scan_.found] != [0]] == []


def test_line_runs_against_brute_force(spark, prose):
    lines = [prose(n) for n in (1, 1, 2, 2, 3, 3, 3, 4, 5, 7, 9)]
    rng = random.Random(2)
    texts = [None, "", "\n\n", *["\n".join(rng.choice([*lines, ""]) for _ in range(rng.randint(1, 12))) for _ in range(60)], "a\n" * 30, "a\n" * 30]
    seen, want = set(), []
    for text in texts:
        own = (text or "").split("\n")
        full = [i for i, line in enumerate(own) if line.split()]
        gone = set()
        for a in range(len(full)):
            for b in range(a, len(full)):
                if sum(len(own[i].split()) for i in full[a : b + 1]) >= 6:
                    run = tuple(own[i] for i in full[a : b + 1])
                    if run in seen:
                        gone.update(range(full[a], full[b] + 1))
                    seen.add(run)
        want.append((None if text is None else "\n".join(x for i, x in enumerate(own) if i not in gone), len(gone)))
    found = linededup.delete_repeated_runs(table(spark, texts), min_words=6).orderBy("doc_id").collect()
    assert [(r.text, r.deleted_lines_) for r in found] == want


def test_a_copied_text_goes_to_its_last_line(spark, prose):
    text = "\n".join(prose(n) for n in (10, 22, 93, 2))
    found = linededup.delete_repeated_runs(table(spark, [text, text])).orderBy("doc_id").collect()
    assert [(r.text, r.deleted_lines_) for r in found] == [(text, 0), ("", 4)]


def test_guess_costs_follow_patterns():
    ranks = {w: i + 1 for i, w in enumerate(guesscost.COMMON_WORDS)}
    cost = lambda v: guesscost.guess_cost(v, ranks, 12)
    assert cost("") == 0
    assert max(map(cost, ["password1", "qwertyuiop", "aaaaaaaaaaaaaaaa", "2024-05-06", "letmein1999"])) < 7
    assert min(map(cost, ["x9$Kq2!vLmZp", "uG7#tqPz0wRb"])) > 12
    assert cost("p4ssw0rd") < cost("pkzswxrd")


def test_secrets_of_each_kind(spark):
    key = "AKIA" + "Z9" * 8  # no real key
    texts = [f'é {key} Password="abc-123" token=a', "pwd => x9$Kq2!vLmZp, pin: 12345678", "ab12" * 6, None, "", "the password is wrong"]
    rows = secrets.scan_secrets(table(spark, texts), ["doc_id"]).orderBy("doc_id").collect()
    spans = [[tuple(s) for s in r.spans] for r in rows]
    assert spans[0] == [("access", 2, 22), ("assign", 23, 40)]
    assert spans[1] == [("credential", 7, 19)]
    assert spans[2] == [("hex", 0, 24)] and spans[3:] == [[], [], []]


def credentials(text):
    ranks = {w: i + 1 for i, w in enumerate(guesscost.COMMON_WORDS)}
    return [text[a:b] for kind, a, b in secrets.find_secrets(text, ranks, 12, 9.0) if kind == "credential"]


def test_credentials_that_another_span_covers_in_part():
    # The passwords are made up for the test.
    assert credentials('password = "Summer#9$kQ2!vLm"') == ["Summer#9$kQ2!vLm"]
    assert credentials('password = "x9kQ2vLmZp7w"') == []


def test_ordinary_words_are_no_credentials(spark):
    # The password is made up for the test.
    texts = ["the password is required", "auth: required", "spin: x9$Kq2!vLmZp", "Passwort, password: Schlüsselbund"]
    known = ["something is required", "required", "Der Schlüsselbund", "schlüsselbund schlüsselbund", None, ""]
    words = secrets.frequent_words(table(spark, texts + known), least=2)
    assert {"required", "schlüsselbund"} <= set(words) and "x9$kq2!vlmzp" not in words
    rows = secrets.scan_secrets(table(spark, texts), ["doc_id"], words=words).collect()
    assert [r.n_credential for r in rows] == [0] * 4
    assert credentials("password:       x9$Kq2!vLmZp") == credentials("pin = x9$Kq2!vLmZp") == ["x9$Kq2!vLmZp"]
    assert secrets.frequent_words(table(spark, texts).limit(0)) == guesscost.COMMON_WORDS


def test_credentials_below_another_credential_word():
    # The passwords are made up for the test.
    for word in ("credentials", "auth", "login", "secret"):
        assert credentials(f"{word}:\n  password: x9$Kq2!vLmZp\n") == ["x9$Kq2!vLmZp"]
    assert credentials("token=password=x9$Kq2!vLmZp") == ["password=x9$Kq2!vLmZp"]
    assert credentials("login=" * 5000) == []


def test_language_network_on_held_out_texts(spark):
    rng = random.Random(1)
    parts = {"x": ["the", "ing", "and", "ou"], "y": ["sch", "keit", "ung", "ü"], "z": ["ción", "que", "los", "ñ"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(80))
    langs = [["x", "y", "z"][i % 3] for i in range(240)]
    docs = table(spark, [text(lang) for lang in langs], langs=["x", "y", "z"])
    net = langid.language_model(docs, F.col("doc_id") < 180)
    tested = docs.where("doc_id >= 180").select("lang", langid.language_of(net)("text").alias("p")).collect()
    assert np.mean([r.lang == r.p.lang for r in tested]) > 0.95
    assert langid.classify([None, "", "12 %", "the" * 50_000], net)[:3] == [("und", 0.0)] * 3
    assert langid.language_model(docs.limit(0), F.lit(True)) is None and langid.classify(["a"], None) == [("und", 0.0)]


def test_documents_without_labels_stay_when_they_have_a_letter(spark):
    docs = table(spark, ["two words", "é 1", None, "", "12 %"])
    kept = corpus_pipeline.keep_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1] and kept.columns == docs.columns


def test_reordered_benchmark_passages_are_found(spark, prose):
    item, other = prose(40), prose(30)
    words = item.split()
    moved = " ".join([*words[20:], prose(30), *words[:20]])
    texts = [f"{prose(50)} {item} {prose(9)}", moved, " ".join(words[:12]), prose(500), None, "", item.upper().replace(" ", ", ") * 3]
    benchmark = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "of the")], "item_id long, text string")
    docs = table(spark, texts)
    found = decontamination.held_items(docs, benchmark)
    items = {(r.a, r.b): [x.item_id for x in r["items"]] for r in found.collect()}
    keys = docs.select(*decontamination.text_key(docs["text"])).collect()
    assert [items.get(tuple(k), []) for k in keys] == [[7], [7], [], [], [], [], [7]] and len(items) == 3
    assert decontamination.held_items(docs, benchmark.limit(0)).isEmpty() and decontamination.held_items(docs.limit(0), benchmark).isEmpty()


def plain_tiling(doc, item):
    """Words of ``item`` under tiles, from all common runs of free words."""
    used_doc, used_item, covered = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(doc)):
            for j in range(len(item)):
                n = 0
                while i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n] and i + n not in used_doc and j + n not in used_item:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best
        if n < 5:
            return covered
        used_doc |= set(range(-i, -i + n))
        used_item |= set(range(-j, -j + n))
        covered += n


def test_tiling_against_all_common_runs():
    rng = random.Random(6)
    for _ in range(60):
        item = rng.choices("abc", k=rng.randint(5, 40))
        doc = [w for _ in range(3) for w in [*rng.choices("abcx", k=rng.randint(0, 15)), *item[rng.randrange(len(item)) :]]]
        seeds = [np.array([hash(tuple(t[i : i + 5])) for i in range(len(t) - 4)], np.int64) for t in (doc, item)]
        shared = np.flatnonzero(np.isin(seeds[0], seeds[1]))
        assert decontamination.tile(shared, seeds[0][shared], seeds[1]) == plain_tiling(doc, item)
    same = np.zeros(16_000, np.int64)
    assert decontamination.tile(np.arange(16_000), same, same[:396]) == 400


def test_token_files_round_trip(spark, prose):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "Don't\tstop,\x1cé é ΣΑΣ x", *[prose(40) for _ in range(50)], "a b\n" * 5000]
    folder = new_output_dir(spark, "tokens-test")
    manifest = tokenfiles.write_tokens(table(spark, texts).repartition(5), folder, path, 1, by_word=True).orderBy("part").collect()
    plain = tokenfiles.Encoder(path, 1, by_word=False).encode([t or "" for t in texts])
    start = 0
    for r, ids in zip(tokenfiles.read_tokens(spark, folder).orderBy("doc_id").collect(), plain, strict=True):
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    one = tokenfiles.TokenFile(folder, manifest[-1].file)
    assert one.read(len(one.ids) - 1) == plain[-1]


def test_simple_words_go_straight_to_the_model(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    simple = ["Straße,", "ÉTÉ", "$$$", "word", "a_", "end.)", "", "ÿþÐ!?"]
    others = ["it's", "a1", "x-y", "e\u0301.", "ΑΣ.", "a<|endoftext|>", "<|endoftext|>", "<|ENDOFTEXT|>", "dogs'", "…a"]
    plain = tokenfiles.Encoder(path, 1, by_word=False).encode(simple + others)
    encoder, slow = tokenfiles.Encoder(path, 1, by_word=True), []
    encoded = encoder._encoded
    monkeypatch.setattr(encoder, "_encoded", lambda words: slow.extend(words) or encoded(words))
    assert encoder.encode(simple + others) == plain and sorted(slow) == sorted(others)


@pytest.mark.parametrize("crowd", [jaccard.CROWD, 20])
def test_near_duplicates_against_brute_force(spark, prose, monkeypatch, crowd):
    monkeypatch.setattr(jaccard, "CROWD", crowd)
    monkeypatch.setattr(jaccard, "BLOCK", 50)
    rng = random.Random(3)
    texts = [None, "", "one two", "ONE  two", "one"]
    for _ in range(12):
        base = prose(rng.randint(20, 150)).split()
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = prose(1)
            texts.append(" ".join(copy))
    base = prose(150).split()  # one large group of copies, many of them just below the threshold
    for _ in range(120):
        copy = list(base)
        for _ in range(rng.randint(1, 6)):
            copy[rng.randrange(len(copy))] = prose(1)
        texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = jaccard.near_duplicates(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == [(len(s), g) for s, g in zip(sets, group)]
    assert jaccard.near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_near_duplicates_keep_no_shingles_on_disk(spark, prose, tmp_path, monkeypatch):
    monkeypatch.setattr("dockline.session.shared_dir", lambda _: str(tmp_path))
    monkeypatch.setattr("dockline.llm.common.shared_dir", lambda _: str(tmp_path), raising=False)
    text = prose(400)
    found = jaccard.near_duplicates(table(spark, [text, f"{text} more", prose(400)])).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == [0, 0, 2]
    kept = {c for f in tmp_path.iterdir() for c in spark.read.parquet(str(f)).columns}
    assert "shingles" not in kept and len([f for f in tmp_path.iterdir() if "prefix" in spark.read.parquet(str(f)).columns]) == 1


def test_vector_links_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 20)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + rng.normal(size=8) * 0.09).tolist() for i in range(150)]
    rows = [(i, v, i % 2) for i, v in enumerate([*vectors, vectors[0], vectors[0]])]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, vectors[0], None), (2001, [1.0, 2.0], 0)]
    found = embeddings.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    x = np.array([np.float32(v) for _, v, _ in rows[:152]], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.98) & np.equal.outer(np.arange(152) % 2, np.arange(152) % 2) & ~np.eye(152, dtype=bool)
    group = np.arange(152)
    for _ in range(152):
        group = np.array([min([group[i], *group[links[i]]]) for i in range(152)])
    by_id = {r.vec_id: (r.n_links, r.component_id) for r in found}
    assert [by_id[i] for i in range(152)] == list(zip(links.sum(1).tolist(), group.tolist()))
    assert all(v == (0, k) for k, v in by_id.items() if k >= 1000) and len(found) == len(rows)


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 60)] + [(3, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(101, 141)}, **{i: 7 for i in range(20, 60)}}
