"""Language identification with a small convolutional network over bytes.

A text is cut into fixed-length windows of its UTF-8 bytes. Filters of several widths slide
over each window, the largest response of each filter goes to a softmax layer, and the
windows' log-probabilities add up to the text's. The network is trained in numpy on the driver
from a bounded sample of labelled texts; the whole text of every document is then classified on
the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockline.llm.common import chunks, freed

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Labelled texts per language that the network learns from, and windows of each.
SAMPLE_TEXTS = 600
SAMPLE_WINDOWS = 4
EPOCHS = 4

#: Filters that reach offset k; the others have weight 0 there.
REACH = np.repeat([[w > k for w in WIDTHS] for k in range(max(WIDTHS))], FILTERS, axis=1)


@dataclass
class ByteNetwork:
    """Weights of a network; ``taps[k]`` holds, per byte, what it adds at offset ``k`` of each filter."""

    languages: list[str]
    taps: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    #: Arrays reused between calls; allocating them anew takes longer than filling them.
    buffers: dict = field(default_factory=dict, repr=False)

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Filter responses at each position, (positions, windows, filters), until the next call."""
        at = windows.T.astype(np.intp)
        length = len(at) - len(self.taps) + 1
        shape = (length, len(windows), len(self.bias))
        if shape not in self.buffers:
            self.buffers[shape] = np.empty((2, *shape), "f4")
        total, part = self.buffers[shape]
        np.take(self.taps[0], at[:length], axis=0, out=total, mode="clip")
        for k, tap in enumerate(self.taps[1:], 1):
            total += np.take(tap, at[k : k + length], axis=0, out=part, mode="clip")
        return total

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        hidden = np.maximum(self.responses(windows).max(axis=0) + self.bias, 0)
        scores = hidden @ self.out + self.out_bias
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def cut(data: bytes) -> np.ndarray:
    """All of ``data`` in windows of WINDOW bytes; blanks fill the last."""
    n = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(n * WINDOW), np.uint8).reshape(n, WINDOW)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 3) -> ByteNetwork:
    """A network fitted by Adam to ``windows`` (n, WINDOW) with ``labels`` (positions in ``languages``)."""
    rng = np.random.default_rng(seed)
    f = len(WIDTHS) * FILTERS
    taps = [(rng.normal(0, 0.3, (256, f)) * reach).astype("f4") for reach in REACH]
    net = ByteNetwork(languages, taps, np.zeros(f, "f4"), rng.normal(0, 0.1, (f, len(languages))).astype("f4"), np.zeros(len(languages), "f4"))
    weights = [*net.taps, net.bias, net.out, net.out_bias]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), 64):
            x, y = windows[order[at : at + 64]], labels[order[at : at + 64]]
            responses = net.responses(x)
            where = responses.argmax(axis=0)
            peak = np.take_along_axis(responses, where[None], 0)[0] + net.bias
            hidden = np.maximum(peak, 0)
            scores = hidden @ net.out + net.out_bias
            error = np.exp(scores - scores.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ net.out.T) * (peak > 0)
            gradients = []
            for k, reach in enumerate(REACH):
                part = np.zeros((256, f), "f4")
                np.add.at(part, (np.take_along_axis(x, where + k, 1), np.arange(f)), back * reach)
                gradients.append(part)
            gradients += [back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for w, g, m, s in zip(weights, gradients, means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def sample_windows(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Training windows from ``labelled`` (``id``, ``text``, ``lang``), with labels and languages.

    SAMPLE_TEXTS texts per language are picked by a hash of ``id``, and SAMPLE_WINDOWS windows
    spread over each text; only those come to the driver. Texts whose hash makes them unlikely to be
    among the picked ones are left behind before anything is moved.
    """
    # One row per language, as many as the network has outputs.
    counts = F.broadcast(labelled.groupBy(F.col("lang").alias("of")).agg(F.count("*").alias("texts")))
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 32)) / float(1 << 32)
    likely = labelled.withColumn("draw", draw).join(counts, F.col("lang") == F.col("of")).where(F.col("draw") * F.col("texts") <= 2 * SAMPLE_TEXTS)

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in freed(batches):
            cuts = []
            for text in batch["text"]:
                every = cut(text.encode("utf-8", "replace"))
                chosen = every[np.unique(np.linspace(0, len(every) - 1, SAMPLE_WINDOWS).astype(int))]
                cuts.append([w.tobytes() for w in chosen])
            yield batch[["draw", "id", "lang"]].assign(windows=cuts)

    cuts = likely.select("draw", "id", "lang", "text").mapInPandas(windows, "draw double, id long, lang string, windows array<binary>")
    pick = Window.partitionBy("lang").orderBy("draw", "id", "windows")
    picked = cuts.withColumn("place", F.row_number().over(pick)).where(F.col("place") <= SAMPLE_TEXTS)
    rows = sorted(tuple(r) for r in picked.select(F.explode("windows").alias("window"), "lang").collect())
    languages = sorted({lang for _, lang in rows})
    data = np.frombuffer(b"".join(w for w, _ in rows), np.uint8).reshape(len(rows), WINDOW)
    return data, np.array([languages.index(lang) for _, lang in rows], int), languages


def classify(texts: list[str | None], net: ByteNetwork | None) -> list[tuple[str, float]]:
    """Language and probability of each text; ``und`` and 0 for one that is None or has no letter."""
    found = [("und", 0.0)] * len(texts)
    spoken = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if net else []
    data = [texts[i].encode("utf-8", "replace") for i in spoken]
    for run in chunks(data, 16 * WINDOW):
        total = np.zeros((len(run), len(net.languages)))
        windows = [cut(data[i]) for i in run]
        owner = np.repeat(np.arange(len(run)), [len(w) for w in windows])
        every = np.concatenate(windows)
        for at in range(0, len(every), 16):
            np.add.at(total, owner[at : at + 16], net.log_probabilities(every[at : at + 16]))
        mean = total / np.bincount(owner, minlength=len(run))[:, None]
        for i, scores in zip(run, mean):
            odds = np.exp(scores - scores.max())
            found[spoken[i]] = (net.languages[int(odds.argmax())], float(odds.max() / odds.sum()))
    return found


def language_model(docs: DataFrame, learn: Column, key: str = "doc_id") -> ByteNetwork | None:
    """A network learned from the rows of ``docs`` where ``learn`` holds and text and lang are known.

    None when there is no such row.
    """
    labelled = docs.where(learn & F.col("text").isNotNull() & F.col("lang").isNotNull())
    windows, labels, languages = sample_windows(labelled.select(F.col(key).alias("id"), "text", "lang"))
    return train(windows, labels, languages) if languages else None


def language_of(net: ByteNetwork | None) -> Callable[[Column], Column]:
    """A column function from a text to a struct of ``lang`` and ``score`` (0 to 1)."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in freed(texts):
            yield pd.DataFrame(classify(batch.tolist(), net), columns=["lang", "score"])

    return predict
