"""From raw documents to a shuffled, sharded training mix.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written and read
again before the next stage, so a failed run loses one stage at most. All stages but the last
return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockline.llm import decontamination, jaccard, langid, mixing, sharding
from dockline.llm.common import free_name, word_count, written
from dockline.sources.tables import read_table

SHARDS = 24
#: A text is in a language whose probability is at least this many times that of a blind guess.
CLEARER_THAN_CHANCE = 1.5


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language.

    Those without text or without a letter go, and those that the network finds little more likely in
    any one language than by chance. Without labelled texts to learn from, every document with
    a letter stays. Rows are judged one by one, so repeated rows stay or go together.
    """
    net = langid.language_model(docs, F.lit(True))
    if net is None:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    found = langid.language_of(net)("text")
    return docs.where(found["score"] >= min(1.0, CLEARER_THAN_CHANCE / len(net.languages)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies; of rows that repeat an id one.

    Documents without words, NULL texts included, are near copies of nothing and stay.
    """
    groups = written(jaccard.near_duplicates(docs, width=5, percent=80).select("doc_id", "component_id"), "near-copies")
    copies = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("copy_"))
    repeated = written(groups.groupBy(F.col("doc_id").alias("again_")).count().where("count > 1 and again_ is not null"), "repeated-ids")
    kept = docs.join(copies, docs["doc_id"] == copies["copy_"], "left_anti")
    # Only rows with a repeated id are ordered; as a rule there are none, and no text is moved.
    once = kept.join(repeated, kept["doc_id"] == repeated["again_"], "left_anti")
    place = free_name(docs, "place")
    again = kept.join(repeated, kept["doc_id"] == repeated["again_"], "left_semi")
    again = again.withColumn(place, F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))).where(F.col(place) == 1)
    return once.union(again.drop(place))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold less than half of every benchmark item; empty and NULL texts hold none."""
    held = decontamination.held_items(docs, read_table(spark, folder, "benchmark"))
    a, b = decontamination.text_key(docs["text"])
    return docs.join(held, (a == held["a"]) & (b == held["b"]), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them, from not at all to twice.

    NULL is a source of its own. Documents without words, NULL texts included, stay once or twice where
    their whole source does, and go where only a part of it is taken.
    """
    size, quality = free_name(docs, "size"), free_name(docs, "quality")
    sized = docs.withColumn(size, word_count(docs["text"]))
    mixed = mixing.mix(sized.withColumn(quality, mixing.text_quality(sized["text"], sized[size])), size, quality)
    copies = F.expr("sequence(1, copies_)")
    return mixed.where("copies_ > 0").withColumn("copies_", F.explode(copies)).select(*docs.columns)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the shard and the slot at which a training run reads them.

    Every row gets a slot of its own, those with NULLs and repeated rows included.
    """
    return sharding.shuffle_into_shards(docs, ["doc_id"], SHARDS, order=["text"])


STAGES = [
    ("language", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_documents),
    ("mix", mix_sources),
    ("shards", shuffle_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after the other, over the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
