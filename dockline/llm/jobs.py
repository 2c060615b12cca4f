"""Corpus jobs over a folder of tables; each takes ``(spark, folder)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm import centroids, decontamination, embeddings, jaccard, langid, licenses, linededup, mixing, search, secrets, sharding, tokenfiles, whitening
from dockline.llm.common import word_count, written
from dockline.llm.vectors import common_width, whole_vectors
from dockline.session import new_output_dir
from dockline.sources.tables import read_table


def shard_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, for a reproducible shuffled read order."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
    placed = sharding.shuffle_into_shards(docs, ["doc_id"], shards, order=["size", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    docs = read_table(spark, folder, "documents").withColumn("size", word_count(F.col("text")))
    docs = docs.select("doc_id", "source", "size", mixing.text_quality(F.col("text"), F.col("size")).alias("quality"))
    return mixing.mix(docs).select(
        "doc_id",
        "size",
        F.col("source_size_").alias("source_size"),
        F.col("target_").alias("target"),
        (F.col("size") * F.col("copies_")).alias("taken"),
        "source",
    )


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document, with the places of the exact license phrases."""
    docs = licenses.scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    scan = F.col("license_scan_")
    starts = F.transform(scan.phrases, lambda p: p.start)
    base = F.transform(scan.phrases, lambda p: p.label)
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    sure = F.array_max(F.transform(scan.found, lambda d: d.sure))
    return docs.select(
        "doc_id",
        scan.n_words.alias("n_words"),
        F.size(scan.phrases).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, F.transform(scan.found, lambda d: d.label))).alias("labels"),
        F.greatest(F.when(F.size(scan.phrases) > 0, 0.9).otherwise(0.0), F.coalesce(sure, F.lit(0.0))).alias("score"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the later copies of line runs that repeat across the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cleaned = linededup.delete_repeated_runs(docs)
    return cleaned.select("doc_id", "text", F.col("deleted_lines_").cast("long").alias("deleted_lines"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and spans of known forms, and of costly passwords.

    The words of the documents themselves tell which values are ordinary words.
    """
    docs = read_table(spark, folder, "documents")
    found = secrets.scan_secrets(docs, ["doc_id"], words=secrets.frequent_words(docs))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = joined(F.filter("spans", lambda s: s.kind != "credential"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2(base, 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"), "n_credential"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predict = langid.language_of(langid.language_model(docs, ~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold half of a benchmark item or more, with the items and their covered shares."""
    docs = read_table(spark, folder, "documents")
    held = decontamination.held_items(docs, read_table(spark, folder, "benchmark"))
    found = docs.select("doc_id", *decontamination.text_key(docs["text"])).join(held, ["a", "b"])
    return found.select("doc_id", F.array_max("items.share").alias("share"), "items")


def tokenized_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Writes the token ids of all documents to seekable files and returns what the files hold.

    ``tokenizer`` defaults to the word tokenizer in the folder that TOKENIZER_DIR names.
    """
    path = new_output_dir(spark, "tokens")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenfiles.write_tokens(read_table(spark, folder, "documents"), path, tokenizer, end_id=1, by_word=True)
    return tokenfiles.read_tokens(spark, path)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles have a Jaccard similarity of 0.85 or more."""
    return jaccard.near_duplicates(read_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.98 or more; one of each group is kept."""
    links = embeddings.link_vectors(read_table(spark, folder, "embeddings"))
    return links.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def most_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the highest inner product for every 50th id."""
    return search.top_matches(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings, with the spread of each and a digest of its centroid."""
    assigned, centres = centroids.cluster_vectors(read_table(spark, folder, "embeddings"))
    assigned = written(assigned, "clusters")
    spread = {r["cluster"]: r["spread"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centres]
    of_cluster = lambda values, kind: F.element_at(F.lit(values).cast(f"array<{kind}>"), F.col("cluster") + 1)
    return assigned.select(
        "vec_id",
        "cluster",
        "distance",
        of_cluster([spread.get(c, 0) for c in range(len(centres))], "long").alias("cluster_inertia"),
        F.lit(sum(spread.values())).cast("long").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings on their 32 main axes with unit variance, one row per vector and axis."""
    vectors = read_table(spark, folder, "embeddings")
    rows = whole_vectors(vectors, 64, common_width(vectors), offset=1_000_000)
    found = whitening.fit_whitening(rows)
    if found is None:
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    whitened = whitening.whiten_vectors(rows, found).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return whitened.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(found.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.lit(found.explained.tolist()), F.col("at") + 1).alias("explained"),
        F.lit(whitening.identity_error(rows, found)).alias("identity_error"),
    )
