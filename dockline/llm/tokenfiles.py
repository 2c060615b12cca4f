"""Token ids of a corpus in seekable zstandard files.

Each document is one independent zstandard frame of little-endian unsigned 32-bit ids. A file
ends with two skippable frames: the documents' ids, and a seek table in the public seekable
format of zstandard (compressed size, size and checksum of every frame). Any zstandard tool
can read the files, and a reader that knows the table decompresses only the documents it wants.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockline.llm.common import chunks

IDS_MAGIC = 0x184D2A50
TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
#: Stands for a NULL document id.
NO_ID = -(1 << 63)
#: Distinct words whose ids a Python worker keeps in memory.
KNOWN_WORDS = 800_000
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyzÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
MARKS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
#: Letters, then marks. An apostrophe is no mark, as tokenizers treat contractions on their own.
SIMPLE_WORD = re.compile(f"([{LETTERS}]*)([{re.escape(MARKS)}]*)")


class Encoder:
    """Ids of texts as bytes.

    With ``by_word``, words between blanks and line feeds are encoded once and their ids joined.
    That is right for tokenizers that drop white space, and much faster. Where the tokenizer cuts simple
    words only between letters and marks, its model encodes those two parts directly.
    """

    def __init__(self, path: str, end_id: int, by_word: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.end = struct.pack("<I", end_id)
        self.by_word = by_word
        self.known: dict[str, bytes] = {}
        self.spelling = self._spelling() if by_word else None

    def _pieces(self, text: str) -> list[str]:
        """What the model gets to see of ``text``."""
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))]

    def _spelling(self) -> dict[int, str] | None:
        """How the model sees each letter and mark; None if the tokenizer does more to simple words."""
        added = self.tokenizer.get_added_tokens_decoder().values()
        if not self.tokenizer.normalizer or not self.tokenizer.pre_tokenizer or any(SIMPLE_WORD.fullmatch(a.content) for a in added):
            return None
        spelling = {ord(c): "".join(self._pieces(c)) for c in LETTERS + MARKS}
        return spelling if self._pieces(LETTERS + MARKS) == [LETTERS.translate(spelling), MARKS.translate(spelling)] else None

    def _encoded_words(self, words: list[str]) -> dict[str, bytes]:
        found, others = {}, []
        tokenize, spelling = self.tokenizer.model.tokenize, self.spelling
        for word in words:
            simple = spelling and SIMPLE_WORD.fullmatch(word)
            if simple:
                ids = [token.id for part in simple.groups() if part for token in tokenize(part.translate(spelling))]
                found[word] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                others.append(word)
        found.update(zip(others, self._encoded(others)))
        return found

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return [ids + self.end for ids in self._encoded(texts)]
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list(set().union(*split).difference(self.known))
        self.known.update(self._encoded_words(new))
        return [b"".join(map(self.known.__getitem__, words)) + self.end for words in split]


@cache
def shared_encoder(path: str, end_id: int, by_word: bool) -> Encoder:
    """One encoder for all tasks of a Python worker, so that later tasks know the words of earlier ones."""
    return Encoder(path, end_id, by_word)


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, by_word: bool = False, level: int = 1) -> DataFrame:
    """Write ``docs`` (``doc_id``, ``text``) to token files in ``folder``, in ascending order of id.

    Returns the manifest, which is also kept in ``folder``: one row per file with ``part`` (its place in
    the order), ``file``, ``docs`` and ``tokens``. ``end_id`` follows each document. NULL texts are
    written as empty ones, and documents without an id come first. A task that runs again
    writes a new file, and the manifest names only files of tasks that succeeded. ``folder``
    must be new and within reach of every executor; ``tokenizer`` is a file that each of them has.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, packer = shared_encoder(tokenizer, end_id, by_word), zstandard.ZstdCompressor(level=level)
        store, root = fs.FileSystem.from_uri(folder)
        part, out, name = TaskContext.get().partitionId(), None, ""
        ids, table, tokens = [], [], 0
        for batch in batches:
            if out is None:
                name = f"part-{part:05d}-{uuid.uuid4().hex[:8]}.zst"
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            texts = batch["text"].tolist()
            ids.append(batch["doc_id"].to_numpy())
            for run in chunks(texts, 1 << 20):
                for data in encoder.encode([texts[i] for i in run]):
                    frame = packer.compress(data)
                    out.write(frame)
                    table.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
                    tokens += len(data) // 4
        if out is not None:
            out.write(_skippable(IDS_MAGIC, np.concatenate(ids).astype("<i8").tobytes()))
            footer = struct.pack("<IBI", len(table), HAS_CHECKSUMS, SEEKABLE_MAGIC)
            out.write(_skippable(TABLE_MAGIC, np.array(table, ENTRY).tobytes() + footer))
            out.close()
            yield pd.DataFrame({"part": [part], "file": [name], "docs": [len(table)], "tokens": [tokens]})

    rows = docs.select(F.coalesce(docs["doc_id"], F.lit(NO_ID)).cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    path = f"{folder.rstrip('/')}/manifest"
    ordered.mapInPandas(write, "part int, file string, docs long, tokens long").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


class TokenFile:
    """Reads single documents of one token file."""

    def __init__(self, folder: str, name: str):
        store, root = fs.FileSystem.from_uri(folder)
        self.source = store.open_input_file(f"{root}/{name}")
        end = self.source.size()
        count, _, magic = struct.unpack("<IBI", self.source.read_at(9, end - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{name} has no seek table")
        at = end - 9 - ENTRY.itemsize * count
        self.table = np.frombuffer(self.source.read_at(ENTRY.itemsize * count, at), ENTRY)
        self.ids = np.frombuffer(self.source.read_at(8 * count, at - 8 - 8 * count), "<i8")
        self.starts = np.concatenate([[0], np.cumsum(self.table["packed"], dtype=np.int64)])
        self.first_token = np.concatenate([[0], np.cumsum(self.table["size"] // 4, dtype=np.int64)])
        self.unpacker = zstandard.ZstdDecompressor()

    def read(self, position: int) -> bytes:
        """Ids of the document at ``position``, after a check against the frame's checksum."""
        return self.read_range(position, position + 1)[0]

    def read_range(self, first: int, last: int) -> list[bytes]:
        packed = self.source.read_at(int(self.starts[last] - self.starts[first]), int(self.starts[first]))
        found = []
        for i in range(first, last):
            at = int(self.starts[i] - self.starts[first])
            data = self.unpacker.decompress(packed[at : at + int(self.table["packed"][i])])
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.table["checksum"][i]:
                raise ValueError(f"document {self.ids[i]} is damaged")
            found.append(data)
        return found


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the token files in ``folder``: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it in the corpus; ``ids_crc32`` is taken over the
    document's ids as they stand in the file.
    """
    manifest = spark.read.parquet(f"{folder.rstrip('/')}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = manifest.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, offset in zip(batch["file"], batch["offset"]):
                source = TokenFile(folder, name)
                for first in range(0, len(source.ids), 256):
                    last = min(first + 256, len(source.ids))
                    yield pd.DataFrame(
                        {
                            "doc_id": pd.Series([None if i == NO_ID else i for i in source.ids[first:last].tolist()], dtype="Int64"),
                            "start": source.first_token[first:last] + offset,
                            "n_tokens": (source.table["size"][first:last] // 4).astype("i8"),
                            "ids_crc32": [zlib.crc32(data) for data in source.read_range(first, last)],
                        }
                    )

    spread = files.repartition(max(1, manifest.count()))
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
