"""Identify a text's language with a small convolutional network over its bytes.

Filters of several widths run over fixed-length windows of bytes; each filter
keeps its strongest answer in a window, and a softmax layer turns these into
language probabilities. Windows cover the whole text.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchkit.llm.toxicity import in_training
from watchkit.runtime import read_table

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
#: Windows that are scored together.
WINDOWS_AT_ONCE = 1024
UNDETERMINED = "und"


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into windows padded with zeros: (windows, row of each, bytes in each)."""
    starts = [(row, i) for row, t in enumerate(texts) for i in range(0, len(t), WINDOW_BYTES)]
    pieces = [texts[row][i : i + WINDOW_BYTES] for row, i in starts]
    data = b"".join(p.ljust(WINDOW_BYTES, b"\0") for p in pieces)
    rows = np.fromiter((row for row, _ in starts), np.int64, len(starts))
    used = np.fromiter(map(len, pieces), np.int64, len(starts))
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW_BYTES), rows, used


def some_windows(text: bytes, most: int) -> list[bytes]:
    """At most ``most`` windows of a text, drawn from all of it; equal texts give equal windows."""
    places = np.arange(0, len(text), WINDOW_BYTES)
    if len(places) > most:
        places = np.sort(np.random.default_rng(crc32(text)).choice(places, most, replace=False))
    return [text[i : i + WINDOW_BYTES] for i in places]


class ByteNetwork:
    """Byte embedding, convolutions, max pooling and softmax, trained with Adam."""

    def __init__(self, languages: list[str], filters: int = 16, size: int = 8, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.p = {"embed": draw.normal(0, 0.5, (256, size))}
        for w in WIDTHS:
            self.p[f"filter{w}"] = draw.normal(0, (w * size) ** -0.5, (w * size, filters))
            self.p[f"bias{w}"] = np.zeros(filters)
        self.p["out"] = draw.normal(0, 0.1, (len(WIDTHS) * filters, len(languages)))
        self.p["out_bias"] = np.zeros(len(languages))

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int = 600, batch: int = 64, rate: float = 0.01):
        draw = np.random.default_rng(11)
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            picked = draw.integers(0, len(windows), batch)
            for k, g in self.gradients(windows[picked], labels[picked]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                size = np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8
                self.p[k] -= rate * (1 - step / (steps + 1)) * mean[k] / (1 - 0.9**step) / size
        self.tables = self.lookup_tables()

    def gradients(self, x: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        n, size = len(x), self.p["embed"].shape[1]
        pooled, kept = [], {}
        for w in WIDTHS:
            spans = np.lib.stride_tricks.sliding_window_view(x, w, axis=1)
            inputs = self.p["embed"][spans].reshape(n, -1, w * size)
            answers = inputs @ self.p[f"filter{w}"] + self.p[f"bias{w}"]
            best = answers.argmax(1)
            top = np.take_along_axis(answers, best[:, None], 1)[:, 0]
            kept[w] = (spans, inputs, best, top > 0)
            pooled.append(np.maximum(top, 0))
        hidden = np.concatenate(pooled, 1)
        error = softmax(hidden @ self.p["out"] + self.p["out_bias"])
        error[np.arange(n), labels] -= 1
        error /= n
        grads = {"out": hidden.T @ error, "out_bias": error.sum(0), "embed": np.zeros_like(self.p["embed"])}
        back = np.split(error @ self.p["out"].T, len(WIDTHS), 1)
        rows = np.arange(n)[:, None]
        for w, g in zip(WIDTHS, back):
            spans, inputs, best, active = kept[w]
            g = g * active
            grads[f"filter{w}"] = np.einsum("nf,nfi->if", g, inputs[rows, best])
            grads[f"bias{w}"] = g.sum(0)
            to_input = (g[..., None] * self.p[f"filter{w}"].T).reshape(-1, size)
            np.add.at(grads["embed"], spans[rows, best].reshape(-1), to_input)
        return grads

    def lookup_tables(self) -> dict[int, list[np.ndarray]]:
        """Each filter's answer to every byte pair (or byte), so that scoring only adds table rows."""
        size, tables = self.p["embed"].shape[1], {}
        for w in WIDTHS:
            single = [self.p["embed"] @ self.p[f"filter{w}"][i * size : (i + 1) * size] for i in range(w)]
            tables[w] = [
                (single[i][:, None] + single[i + 1][None]).reshape(65536, -1).astype(np.float32) if i + 1 < w else single[i].astype(np.float32)
                for i in range(0, w, 2)
            ]
        return tables

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pairs = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        pooled = []
        for w in WIDTHS:
            last = WINDOW_BYTES - w + 1
            answers = self.tables[w][0][pairs[:, :last]]
            if w > 2:
                source = pairs if w % 2 == 0 else windows
                answers += self.tables[w][1][source[:, 2 : 2 + last]]
            pooled.append(np.maximum(answers.max(1) + self.p[f"bias{w}"], 0))
        return softmax(np.concatenate(pooled, 1) @ self.p["out"] + self.p["out_bias"])

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Language probabilities of each text: the mean over its windows, weighted by their bytes."""
        total = np.zeros((len(texts), len(self.languages)))
        windows, rows, used = windows_of(texts)
        for i in range(0, len(windows), WINDOWS_AT_ONCE):
            part = slice(i, i + WINDOWS_AT_ONCE)
            np.add.at(total, rows[part], self.probabilities(windows[part]) * used[part, None])
        return total / np.maximum(1, total.sum(1, keepdims=True))


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit_language(docs: DataFrame, texts_per_language: int = 400, windows_per_text: int = 48) -> ByteNetwork:
    """Train the network on at most ``texts_per_language`` training documents of each language.

    The sample takes the documents with the smallest hash of their id and draws
    at most ``windows_per_text`` windows from all over each text. Windows that
    are mostly empty are only learned from where a language has no others. Rows
    without text, id or language are not learned from.
    """

    @F.pandas_udf("array<binary>")
    def drawn_windows(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: some_windows(t.encode(), windows_per_text))

    usable = docs.select("doc_id", "lang").where(in_training() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts_per_language)
    ids = F.broadcast(chosen.select("doc_id").distinct())
    rows = docs.select("doc_id", "lang", "text").join(ids, "doc_id").where("lang is not null and text is not null")
    sample = rows.select("doc_id", "lang", F.explode(drawn_windows("text")).alias("window")).toPandas()
    sample = sample.sort_values(["doc_id", "window"])
    languages = sorted(sample["lang"].unique())
    network = ByteNetwork(languages or [UNDETERMINED])
    windows, owner, used = windows_of([bytes(w) for w in sample["window"]])
    labels = np.searchsorted(languages, sample["lang"].to_numpy(str))[owner] if len(sample) else owner
    longest = np.zeros(len(languages), np.int64)
    np.maximum.at(longest, labels, used)
    full = (used >= WINDOW_BYTES // 4) | (longest[labels] < WINDOW_BYTES // 4)
    if full.any():
        shares = np.bincount(labels[full], minlength=len(languages))
        draw = np.random.default_rng(5).choice(
            np.flatnonzero(full), 20_000, p=(1 / shares[labels[full]]) / (1 / shares[labels[full]]).sum()
        )
        network.train(windows[draw], labels[draw])
    else:
        network.tables = network.lookup_tables()
    return network


def with_language(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``lang_pred`` and its probability ``lang_score``; every row and column stays.

    A text that is null or has no letter gets ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = shared.value.predict([t.encode() for t in texts])
        names = np.array(shared.value.languages, object)
        return pd.DataFrame({"lang": names[found.argmax(1)], "score": found.max(1)})

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_found", identify(F.when(has_letter, F.col("text")).otherwise("")))
    return found.select(
        *docs.columns,
        F.when(has_letter, F.col("_found.lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(has_letter, F.col("_found.score")).otherwise(0.0).alias("lang_score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return with_language(docs.select("doc_id", "text"), fit_language(docs)).select(
        "doc_id", (~in_training()).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
