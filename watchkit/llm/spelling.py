"""Group words that differ by a single edit, and find the common form of rare spellings.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. What the edit leaves untouched is a shared start and a shared end
that together cover the longer word but for one letter. Either the first or the
second half of the shorter word is therefore found in both, so words meet in
groups with an equal half only. Within a group, blocks of words are laid out as
matrices of letters, one aligned at the start and one at the end, and the
matrices of two blocks are compared as a whole. A large group becomes many
pairs of blocks, each a row of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchkit.llm.storage import small_parts, stored

#: Words are runs of these letters, all of which take one byte in Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}
SHORTEST = 5
FEWEST_USES = 3
#: A rare spelling yields to a near word with so many times its uses.
TIMES_AS_COMMON = 2
#: Words of one block, on average; compared blocks hold at most this many cells at a time.
BLOCK_WORDS = 2048
CELLS = 1 << 20
#: Different words a task counts before it passes the counts on.
COUNTED_TOGETHER = 100_000


def word_counts(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``word, n``: uses of every word with at least ``shortest`` letters, A-Z in lower case."""
    runs = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            columns = [pa.array(list(uses), pa.string()), pa.array(list(uses.values()), pa.int64())]
            uses.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in small_parts(batches):
            for text in batch.column("text"):
                uses.update(runs.findall((text.as_py() or "").translate(LOWER)))
            if len(uses) > COUNTED_TOGETHER:
                yield counted()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letters(words: list[bytes], width: int, aligned, empty: bytes) -> np.ndarray:
    """One row of letters per word, filled up with ``empty``."""
    return np.frombuffer(b"".join(aligned(w, width, empty) for w in words), np.uint8).reshape(len(words), width)


def shared_letters(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many letters every row of ``a`` and every row of ``b`` share from the first column on."""
    equal = np.ones((len(a), len(b)), bool)
    shared = np.zeros(equal.shape, np.uint8 if a.shape[1] < 256 else np.int32)
    for x, y in zip(a.T, b.T):
        equal &= x[:, None] == y
        if not equal.any():
            break
        shared += equal
    return shared


def near_pairs(a: list[bytes], b: list[bytes], length: int, by_start: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``a`` and ``b`` of all words that are one edit apart, the shorter one having ``length`` letters.

    A pair that shares the first half of the shorter word is found by its start
    only, any other by its end only.
    """
    width = length + 1
    long_a, long_b = (np.array([len(w) > length for w in words]) for words in (a, b))
    starts, ends = letters(b, width, bytes.ljust, b"\1"), letters(b, width, bytes.rjust, b"\1")[:, ::-1]
    rows = max(1, CELLS // len(b))
    for first in range(0, len(a), rows):
        part = a[first : first + rows]
        longer = long_a[first : first + rows, None]
        start = shared_letters(letters(part, width, bytes.ljust, b"\0"), starts)
        end = shared_letters(letters(part, width, bytes.rjust, b"\0")[:, ::-1], ends)
        near = start + end.astype(np.int32) >= length - 1 + (longer | long_b)
        near &= ((start >= length // 2) == by_start) & ~(longer & long_b) & ((start < length) | longer | long_b)
        i, j = np.nonzero(near)
        yield i + first, j


def nearest_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a pair of blocks, the number of near words in the other and the most common of them."""
    for batch in small_parts(batches):
        found = {"word": [], "n_near": [], "form": [], "form_n": []}
        for row in range(batch.num_rows):
            length, by_start, own, other, members = (batch.column(c)[row] for c in ("length", "by_start", "block", "other", "members"))
            words, uses, blocks = (members.values.field(c).to_pylist() for c in ("word", "n", "in_block"))
            order = sorted(range(len(words)), key=lambda i: (-uses[i], words[i]))  # the preferred form first
            spelled = [words[i].encode("latin-1") for i in order]
            sides = [[k for k, i in enumerate(order) if blocks[i] == side.as_py()] for side in (own, other)]
            if not all(sides):
                continue
            one, two = (np.array(s) for s in sides)
            pairs = [(one[i], two[j]) for i, j in near_pairs(*([spelled[k] for k in s] for s in sides), length.as_py(), by_start.as_py())]
            left, right = (np.concatenate(x) for x in zip(*pairs))
            if own != other:  # a block compared with itself has each pair in both directions
                left, right = np.append(left, right), np.append(right, left)
            best = np.full(len(order), len(order))
            np.minimum.at(best, left, right)
            n_near = np.bincount(left, minlength=len(order))
            for k in np.flatnonzero(n_near):
                form = order[best[k]]
                for column, value in zip(found.values(), (words[order[k]], n_near[k], words[form], uses[form])):
                    column.append(value)
        types = (pa.string(), pa.int64(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(found.values(), types)], list(found))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n``: near words of ``word, n`` rows, and the most common of them.

    Ties go to the word that comes first in code-point order. Words without near
    words have no row.
    """
    size, word = F.length("word"), F.col("word")

    def halves(length):
        head = F.floor(length / 2).cast("int")
        by_start, by_end = word.substr(F.lit(1), head), word.substr(size - length + head + 1, length - head)
        return [F.struct(length.alias("length"), F.lit(side).alias("by_start"), F.xxhash64(half).alias("half")) for side, half in ((True, by_start), (False, by_end))]

    # Each word may be the shorter one of a pair or, with a letter more, the longer one.
    key = ["length", "by_start", "half"]
    listed = words.select("word", "n", F.explode(F.array(*halves(size), *halves(size - 1))).alias("key")).select("word", "n", "key.*")
    groups = listed.groupBy(*key).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    n_blocks = F.ceil(F.col("members") / BLOCK_WORDS).cast("int")
    met = listed.join(groups.select(*key, n_blocks.alias("blocks")), key)
    met = met.withColumn("in_block", F.pmod(F.xxhash64("word", F.lit(7)), "blocks").cast("int"))
    met = met.withColumn("with_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = [F.least("in_block", "with_block").alias("block"), F.greatest("in_block", "with_block").alias("other")]
    tiles = met.groupBy(*key, *pair).agg(F.collect_list(F.struct("word", "n", "in_block")).alias("members"))
    found = tiles.mapInArrow(nearest_words, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), F.col("form"))).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")
    )


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: follow ``word, form`` rows from form to form to the last.

    Every round doubles the steps taken, and a form is more common than its
    word, so a few rounds reach every end.
    """
    ways, moved = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots"), True
    while moved:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = stored(ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_roots")
        moved = not ways.where("moved").isEmpty()
        ways = ways.select("word", "root")
    return ways


def spelling_forms(docs: DataFrame, fewest: int = FEWEST_USES, times: int = TIMES_AS_COMMON) -> DataFrame:
    """The words of all texts with their near words and the form each should take.

    Returns ``word, form, root, n, n_near, form_n``. ``form`` is the most common
    near word if it has at least ``times`` the word's uses, else null; ``root``
    is the last form that forms lead to. Words with fewer than ``fewest`` uses
    are left out, null and empty texts have no words, and columns other than
    ``text`` are ignored.
    """
    words = stored(word_counts(docs).where(F.col("n") >= fewest), "word_counts")
    judged = words.join(near_words(words), "word", "left").withColumn("common", F.coalesce(F.col("form_n") >= times * F.col("n"), F.lit(False)))
    judged = stored(judged.select(
        "word", F.when(F.col("common"), F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("common"), F.col("form_n")).alias("form_n"),
    ), "spelling_forms")
    ends = roots(judged.where("form is not null"))
    return judged.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
