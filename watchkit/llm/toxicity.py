"""Score texts for toxicity after undoing disguised spelling.

Look-alike characters, stretched letters and spaced-out words are read as a
noisy channel: each disguised word becomes a lattice of possible letters, and
the most likely path under a character language model is the restored word. A
logistic regression over the beginnings of restored words gives the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby
from os.path import commonprefix
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchkit.llm.membership import key_filter, labelled, possible
from watchkit.llm.storage import bounded_batches, merged_parts, stored
from watchkit.runtime import read_table

#: Letters that each look-alike character may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
#: Characters put between the letters of a word to hide it.
SEPARATORS = ".-_*~'"
STRETCHED = re.compile(r"(.)\1\1")
EDGE = re.compile(r"^[\W_]+|[\W_]+$")
#: Letters read between two looks at what all likely paths have in common.
SETTLED_EVERY = 64
#: Single letters in a row that count as one spaced-out word.
SPACED_LETTERS = 4
BEGINNINGS = range(4, 10)
#: Words whose features a worker remembers at most.
REMEMBERED_WORDS = 100_000
#: Words whose beginnings a worker remembers at most while features are counted.
REMEMBERED_BEGINNINGS = 100_000
#: Toxic texts that must share a beginning before it can be a feature.
LEAST_TOXIC = 5


def trigram_counts(words: Counter) -> Counter:
    """How often three characters follow each other in words of letters only, with the blanks around them."""
    trigrams = Counter()
    for word, n in words.items():
        if word.isalpha():
            padded = f"  {word} "
            for i in range(len(padded) - 2):
                trigrams[padded[i : i + 3]] += n
    return trigrams


class SpellingModel:
    """A character trigram model of plain words."""

    def __init__(self, words: Counter):
        self.learn(trigram_counts(words))

    def learn(self, trigrams: Counter) -> None:
        self.trigrams, self.pairs = trigrams, Counter()
        for letters, n in trigrams.items():
            self.pairs[letters[:2]] += n

    def cost(self, before: str, letter: str) -> float:
        return -math.log((self.trigrams[before + letter] + 0.05) / (self.pairs[before] + 5))

    @staticmethod
    def readings(mark: str, n: int) -> list[tuple[str, float]]:
        """What ``n`` equal characters in a row may stand for, with penalties."""
        if mark in SEPARATORS:
            return [("", 0.5)]
        letters = LOOKALIKES.get(mark, "") + (mark if mark.isalpha() or mark not in LOOKALIKES else "")
        copies = [1, 2] if n > 2 else [n]
        return [(letter * k, 0.2 * (mark != letter)) for letter in letters for k in copies]

    def restore(self, word: str) -> str:
        """The likeliest plain spelling of a lower-case word (Viterbi over its letter lattice)."""
        if word.isalpha() and not STRETCHED.search(word):
            return word
        paths, settled = {"  ": (0.0, "")}, []
        for step, run in enumerate(re.finditer(r"(.)\1*", word), 1):
            options = self.readings(run[1], len(run[0]))
            reached: dict[str, tuple[float, str]] = {}
            for before, (total, text) in paths.items():
                for letters, penalty in options:
                    state, cost = before, total + penalty
                    for letter in letters:
                        cost += self.cost(state, letter)
                        state = state[1] + letter
                    if state not in reached or (cost, text + letters) < reached[state]:
                        reached[state] = (cost, text + letters)
            paths = reached
            if step % SETTLED_EVERY == 0:  # keeps the time linear in the word's length
                settled.append(commonprefix([text for _, text in paths.values()]))
                paths = {before: (total, text[len(settled[-1]) :]) for before, (total, text) in paths.items()}
        return "".join(settled) + min((total + self.cost(before, " "), text) for before, (total, text) in paths.items())[1]

    def plain(self, word: str) -> str:
        """A word as in a text, restored without the marks around it unless it is plain."""
        return word if word.isalpha() and not STRETCHED.search(word) else self.restore(EDGE.sub("", word) or word)


def plain_words(text: str) -> list[str]:
    """Lower-case words, with spaced-out words joined."""
    words = text.lower().split()
    single = [i for i, w in enumerate(words) if len(w) == 1 and (w.isalnum() or w in LOOKALIKES)]
    if len(single) < SPACED_LETTERS:
        return words
    joined, end = [], 0
    for _, run in groupby(enumerate(single), lambda p: p[1] - p[0]):
        run = [i for _, i in run]
        if len(run) >= SPACED_LETTERS:
            joined += [*words[end : run[0]], "".join(words[run[0] : run[-1] + 1])]
            end = run[-1] + 1
    return joined + words[end:]


def beginnings(word: str) -> Iterator[str]:
    """The features of one restored word: the word and its first letters."""
    yield word + " "
    for n in BEGINNINGS:
        if len(word) >= n:
            yield word[:n]


class ToxicityModel(dict):
    """Logistic regression over how often words with telling beginnings occur.

    As a mapping it gives the feature numbers of a word, worked out once.
    """

    def __init__(self, spelling: SpellingModel, features: list[str]):
        super().__init__()
        self.spelling = spelling
        self.index = {f: i for i, f in enumerate(features)}
        self.first_letters = {f[:4] for f in features}
        self.coefficients = [0.0] * (len(features) + 1)

    def __missing__(self, word: str) -> tuple[int, ...]:
        plain = self.spelling.plain(word) + " "
        found = ()
        if plain[:4] in self.first_letters:
            found = tuple({self.index[f] for f in beginnings(plain[:-1]) if f in self.index})
        if len(self) < REMEMBERED_WORDS:
            self[word] = found
        return found

    def __reduce__(self):
        return restored_model, (self.__dict__,)

    def values(self, text: str | None) -> dict[int, float]:
        """The features found in a text, by number; a null text counts as empty."""
        counts = Counter(chain.from_iterable(filter(None, map(self.__getitem__, plain_words(text or "")))))
        return {i: 1 + math.log(n) for i, n in counts.items()}

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        z = self.coefficients[-1] + sum(self.coefficients[i] * x for i, x in self.values(text).items())
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def restored_model(state: dict) -> ToxicityModel:
    """A model as sent to a worker: without the words seen so far."""
    model = ToxicityModel.__new__(ToxicityModel)
    model.__dict__.update(state)
    return model


def in_training(doc_id: str = "doc_id") -> F.Column:
    """Rows that may be learned from: the checksum of the id leaves one in four held out."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 != 2


def fit_spelling(texts: DataFrame) -> SpellingModel:
    """The spelling model of all words in ``text``; only counts of trigrams reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in merged_parts(batches):
            words = Counter()
            for text in batch.column("text"):
                words.update(plain_words(text.as_py()))
            found = trigram_counts(words)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["letters", "n"])

    counts = texts.select("text").mapInArrow(count, "letters string, n long").groupBy("letters").agg(F.sum("n").alias("n")).toPandas()
    spelling = SpellingModel(Counter())
    spelling.learn(Counter(dict(zip(counts["letters"], counts["n"].tolist()))))
    return spelling


def common_beginnings(texts: DataFrame, spelling: Broadcast) -> Broadcast:
    """A filter of the beginnings, by checksum, that at least ``LEAST_TOXIC`` toxic texts share.

    Most words occur once, so only numbers are counted here; names and the other
    texts are looked at for the few beginnings that pass.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in merged_parts(batches):
            found = [np.empty(0, np.int64)]
            for text in batch.column("text"):
                own = {crc32(b.encode()) for word in set(plain_words(text.as_py())) for b in beginnings(spelling.value.plain(word))}
                found.append(np.fromiter(own, np.int64, len(own)))
            keys, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n.astype(np.int64))], ["key", "n"])

    counted = texts.where("toxic = 1").select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return key_filter(counted.where(F.col("n") >= LEAST_TOXIC).select("key"))


def telling_beginnings(texts: DataFrame, spelling: SpellingModel, n_toxic: int, n_other: int, features: int = 300) -> list[str]:
    """The beginnings of restored words whose share of ``toxic`` texts exceeds that of others most.

    Of beginnings found in equally many texts of both kinds only the longest counts.
    """
    shared = texts.sparkSession.sparkContext.broadcast(spelling)
    common = common_beginnings(texts, shared)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[str, ...]] = {}
        for batch in merged_parts(batches):
            found = Counter(), Counter()
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                own = set()
                for word in set(plain_words(text.as_py())):
                    if word not in known:
                        if len(known) >= REMEMBERED_BEGINNINGS:
                            known.clear()
                        plain = shared.value.plain(word)
                        known[word] = tuple(b for b in beginnings(plain) if possible(common.value, crc32(b.encode())))
                    own.update(known[word])
                found[toxic].update(own)
            names = list(found[0].keys() | found[1].keys())
            counts = [pa.array([side[f] for f in names], pa.int64()) for side in found]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *counts], ["feature", "other", "toxic"])

    counted = texts.select("text", "toxic").mapInArrow(count, "feature string, other long, toxic long").groupBy("feature")
    counted = counted.agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).where(F.col("toxic") >= LEAST_TOXIC)
    longest = F.max_by("feature", F.struct(F.length("feature"), "feature")).alias("feature")
    told = counted.groupBy("toxic", "other", F.substring("feature", 1, 4)).agg(longest)
    gain = F.col("toxic") / max(1, n_toxic) - F.col("other") / max(1, n_other)
    return [r["feature"] for r in told.orderBy(gain.desc(), "feature").limit(features).collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model on all labelled training documents.

    Spelling, features and the regression are counted or fitted where the texts
    are; the driver gets the model only. Rows without a label, text or id are not
    learned from.
    """
    bounded_batches(docs.sparkSession)
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(
        F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & in_training()
    )
    known = stored(known.groupBy("doc_id").agg(F.max("toxic").alias("label")), "known_labels")
    texts = labelled(docs.select("doc_id", "text").where("text is not null"), known)
    texts = stored(texts.select("text", F.col("label").alias("toxic")), "labelled_texts")
    totals = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    spelling = fit_spelling(texts)
    model = ToxicityModel(spelling, telling_beginnings(texts, spelling, totals.get(1, 0), totals.get(0, 0)))
    if not totals:
        return model
    shared, size = docs.sparkSession.sparkContext.broadcast(model), max(1, len(model.index))
    vector = F.udf(lambda text: Vectors.sparse(size, shared.value.values(text)), VectorUDT())
    rows = stored(texts.select(F.col("toxic").cast("double").alias("label"), vector("text").alias("features")), "toxicity_features")
    # The penalty is that of one row, whatever the number of rows.
    fitted = LogisticRegression(regParam=1 / sum(totals.values()), standardization=False).fit(rows)
    model.coefficients = [*fitted.coefficients.toArray().tolist(), fitted.intercept]
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add each text's toxicity from 0 to 1; every row and column stays."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn(column, toxicity(F.col("text")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Keep the documents whose toxicity is below the threshold, unchanged."""
    scored = with_toxicity(docs, fit_toxicity(docs, labels), "_toxicity")
    return scored.where(F.col("_toxicity") < threshold).drop("_toxicity")


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, for filtering training text."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return with_toxicity(docs.select("doc_id", "text"), model, "score").select(
        "doc_id",
        (~in_training()).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
