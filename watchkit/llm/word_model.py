"""Score texts with a hierarchical Pitman-Yor model of words.

A word is drawn in the restaurant of its context, the last two bytes of the
word before it. Restaurants whose contexts end in the same byte share a parent,
and all parents share the root. Gibbs sampling seats the words of the training
texts; every table counts as one customer of the parent restaurant. Texts are
scored with the predictive probabilities averaged over the sampled seatings.

Words are dealt to tasks by hash. A task holds the counts of its words in all
contexts, so it can seat them knowing only the restaurants' totals, a table of
fixed size. Common words are scored where their texts are read, so that no task
has to hold all places where such a word occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchkit.llm.shingles import LOWER, word_hashes
from watchkit.llm.storage import merged_parts, small_parts, stored, text_blocks
from watchkit.runtime import read_table

DISCOUNT, STRENGTH = 0.7, 1.0
SAMPLES = 3
#: How often all words are seated to learn the restaurants' totals.
TOTALS_ROUNDS = 2
#: Customers seated one by one; later ones in runs that grow with the table count's certainty.
SEATED_SINGLY = 32
END_OF_TEXT = np.uint64(0x5A17)
#: Restaurants are numbered: contexts of two bytes, then of one, then the root.
PAIRS, SINGLES = 1 << 16, 1 << 8
ROOT = PAIRS + SINGLES
DOCUMENTS_PER_GROUP = 6_000
FEWEST_GROUPS = 24
#: Words with more uses than this are scored where their texts are read.
COMMON_USES = 1_000_000
#: Pair counts a task gathers before it adds them up.
PAIRS_AT_ONCE = 1_000_000


def placed_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, context and row of every word and text end in a batch."""
    words, contexts, rows = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for first, end, data, offsets in text_blocks(batch.column("text")):
        hashes, ends, bounds = word_hashes(data, offsets)
        plain = np.concatenate([LOWER[data], [0, 0]]).astype(np.int64)
        after = (plain[ends - 2] << 8) + plain[ends - 1]
        n = np.diff(bounds)
        owner = np.repeat(np.arange(first, end), n)
        # Each text's words, then its end; a word's context is what stands before it.
        place = np.append(owner, np.arange(first, end)).argsort(kind="stable")
        last = np.append(after, np.zeros(end - first, np.int64))[place]
        words.append(np.append(hashes, np.full(end - first, END_OF_TEXT))[place])
        contexts.append(np.append(0, last[:-1]))
        rows.append(np.repeat(np.arange(first, end), n + 1))
    return np.concatenate(words), np.concatenate(contexts), np.concatenate(rows)


def group_of(word: np.ndarray, groups: int) -> np.ndarray:
    return (word >> np.uint64(32)).astype(np.int64) % groups


def added_up(parts: list[tuple]) -> tuple[np.ndarray, ...]:
    """Distinct pairs of word and context, ordered, with their summed training and total uses."""
    word, context, trained, uses = map(np.concatenate, zip(*parts))
    order = np.lexsort((context, word))
    word, context = word[order], context[order]
    new = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (context[1:] != context[:-1]))[: len(word)])
    if not len(new):
        return word, context, trained, uses
    return word[new], context[new], np.add.reduceat(trained[order], new), np.add.reduceat(uses[order], new)


PAIR_KINDS = {"words": np.uint64, "contexts": np.uint16, "trained": np.int64, "uses": np.int64}
PAIR_COUNTS = "part long, words binary, contexts binary, trained binary, uses binary"


def packed_pairs(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array([part for part, _ in rows], pa.int64())]
    for j, kind in enumerate(PAIR_KINDS.values()):
        columns.append(pa.array([pairs[j].astype(kind).tobytes() for _, pairs in rows], pa.binary()))
    return pa.RecordBatch.from_arrays(columns, ["part", *PAIR_KINDS])


def read_pairs(row: dict) -> tuple[np.ndarray, ...]:
    word, context, trained, uses = (np.frombuffer(row[name], kind) for name, kind in PAIR_KINDS.items())
    return word, context.astype(np.int64), trained, uses


def pair_counts(groups: int):
    """A task that counts the pairs of word and context in a batch of texts, packed by group."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in merged_parts(batches):
            word, context, row = placed_words(batch)
            trained = ~batch.column("held_out").to_numpy(zero_copy_only=False)[row]
            pairs = added_up([(word, context, trained.astype(np.int64), np.ones(len(word), np.int64))])
            part = group_of(pairs[0], groups)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(groups + 1))
            yield packed_pairs([(k, [x[order[cuts[k] : cuts[k + 1]]] for x in pairs]) for k in range(groups) if cuts[k] < cuts[k + 1]])

    return count


def summed_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each group; what is held grows with the distinct pairs only."""
    held: dict[int, list[tuple]] = {}
    for batch in small_parts(batches):
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            parts = held.setdefault(row["part"], [])
            parts.append(read_pairs(row))
            if sum(len(p[0]) for p in parts[1:]) > max(PAIRS_AT_ONCE, len(parts[0][0])):
                parts[:] = [added_up(parts)]
    while held:
        part, parts = held.popitem()
        yield packed_pairs([(part, added_up(parts))])


def occurrences(groups: int, common):
    """A task that deals the words of a batch of texts, without the common ones, to groups, packed by word."""
    names = ["part", "words", "uses", "places", "contexts", "documents", "held_out"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in merged_parts(batches):
            word, context, row = placed_words(batch)
            rare = ~np.isin(word, common.value.words)
            word, context, row = word[rare], context[rare], row[rare]
            part = group_of(word, groups)
            order = np.lexsort((word, part))
            word, context, row, part = word[order], context[order], row[order], part[order]
            cuts = np.searchsorted(part, np.arange(groups + 1))
            packed = []
            for k in range(groups):
                a, b = cuts[k], cuts[k + 1]
                distinct, uses = np.unique(word[a:b], return_counts=True)
                packed.append((k, distinct, uses.astype(np.uint32), row[a:b].astype(np.uint16), context[a:b].astype(np.uint16)))
            ids = batch.column("doc_id").to_numpy().astype(np.int64).tobytes()
            marks = batch.column("held_out").to_numpy(zero_copy_only=False).tobytes()
            columns = [pa.array([p[0] for p in packed], pa.int64())]
            columns += [pa.array([p[j].tobytes() for p in packed], pa.binary()) for j in range(1, 5)]
            columns += [pa.array([x] * groups, pa.binary()) for x in (ids, marks)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return deal


PACKED = "part long, words binary, uses binary, places binary, contexts binary, documents binary, held_out binary"


def tables_for(customers: np.ndarray, opening: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Seat customers who want the same dish; ``opening`` is the weight of a new table for it."""
    tables, seated, width = np.minimum(customers, 1), 1, 1
    waiting = np.flatnonzero(customers > 1)
    while len(waiting):
        t = tables[waiting]
        middle = seated + (width - 1) / 2
        chance = opening[waiting] / (opening[waiting] + np.maximum(middle - DISCOUNT * t, 1e-9))
        run = np.minimum(width, customers[waiting] - seated)
        tables[waiting] += draw.binomial(run, chance)
        seated += width
        width = max(1, seated // 8) if seated >= SEATED_SINGLY else 1
        waiting = waiting[customers[waiting] > seated]
    return tables


class Seating:
    """Training counts of a task's words, and the seatings sampled for them."""

    def __init__(self, word: np.ndarray, context: np.ndarray, counts: np.ndarray, n_words: int, totals: np.ndarray, seed: int):
        self.n_words = n_words
        order = np.argsort(context * n_words + word)
        pair, self.counts = (context * n_words + word)[order], counts[order]
        self.pair = pair
        self.restaurant, self.word = pair // n_words, pair % n_words
        self.single, self.to_single = np.unique(self.restaurant % SINGLES * n_words + self.word, return_inverse=True)
        self.single_word = self.single % n_words
        self.single_restaurant = PAIRS + self.single // n_words
        self.draw = np.random.default_rng(seed)
        self.customers, self.tables = totals
        self.vocabulary = max(1.0, self.tables[ROOT])

    def predictive(self, restaurant, customers, tables, parent):
        """Probability of a word in a restaurant, given its own customers and tables there."""
        new = (STRENGTH + DISCOUNT * self.tables[restaurant]) * parent
        return (np.maximum(customers - DISCOUNT * tables, 0) + new) / (STRENGTH + self.customers[restaurant])

    def sample(self) -> Iterator[tuple]:
        """Seat everyone again and again; yields counts and probabilities of every level."""
        uniform = 1 / (self.vocabulary + 1)
        share = np.bincount(self.word, self.counts, self.n_words) / max(1.0, self.customers[:PAIRS].sum())
        upper = share[self.single_word]
        while True:
            opening = (STRENGTH + DISCOUNT * self.tables[self.restaurant]) * upper[self.to_single]
            t2 = tables_for(self.counts, opening, self.draw)
            c1 = np.bincount(self.to_single, t2, len(self.single)).astype(np.int64)
            t1 = tables_for(c1, (STRENGTH + DISCOUNT * self.tables[self.single_restaurant]) * share[self.single_word], self.draw)
            c0 = np.bincount(self.single_word, t1, self.n_words)
            # The root's parent is uniform, where a second table for a word is rare: one each.
            share = self.predictive(ROOT, c0, np.minimum(c0, 1), uniform)
            upper = self.predictive(self.single_restaurant, c1, t1, share[self.single_word])
            yield t2, c1, t1, c0, share, upper


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """All occurrences of a group's words, for each group in the partition."""
    held: dict[int, list[dict]] = {}
    for batch in small_parts(batches):
        for row in batch.to_pylist():
            held.setdefault(row["part"], []).append(row)
    while held:
        part, rows = held.popitem()
        read = lambda name, kind: [np.frombuffer(r[name], kind) for r in rows]
        names, word = np.unique(np.concatenate(read("words", np.uint64)), return_inverse=True)
        word = np.repeat(word, np.concatenate(read("uses", np.uint32)))
        context = np.concatenate(read("contexts", np.uint16)).astype(np.int64)
        yield part, len(names), word, context, read("places", np.uint16), read("documents", np.int64), read("held_out", bool)


def trained_pairs(row: dict) -> tuple[np.ndarray, ...]:
    """Distinct training words of a group, and number, context and count of each pair."""
    word, context, trained, _ = read_pairs(row)
    some = trained > 0
    names, number = np.unique(word[some], return_inverse=True)
    return names, number, context[some], trained[some]


def restaurant_totals(shared):
    """A task that counts customers and tables of every restaurant.

    Without earlier totals there is one table for each different word.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in small_parts(batches) for r in batch.to_pylist()):
            names, word, context, counts = trained_pairs(row)
            if not len(word):
                continue
            seating = Seating(word, context, counts, len(names), np.zeros((2, ROOT + 1)) if shared is None else shared.value, row["part"])
            if shared is None:
                t2, t1 = np.ones(len(seating.pair)), np.ones(len(seating.single))
                c1 = np.bincount(seating.to_single, minlength=len(seating.single))
            else:
                for _, (t2, c1, t1, *_) in zip(range(SAMPLES), seating.sample()):
                    pass
            customers, tables = np.zeros(ROOT + 1), np.zeros(ROOT + 1)
            customers[:PAIRS], tables[:PAIRS] = (np.bincount(seating.restaurant, x, PAIRS) for x in (seating.counts, t2))
            customers[PAIRS:ROOT], tables[PAIRS:ROOT] = (
                np.bincount(seating.single_restaurant - PAIRS, x, SINGLES) for x in (c1, t1)
            )
            customers[ROOT], tables[ROOT] = t1.sum(), len(names)
            used = np.flatnonzero(customers)
            columns = [pa.array(x) for x in (used, customers[used].astype(np.int64), tables[used].astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["restaurant", "customers", "tables"])

    return count


def all_totals(pairs: DataFrame, shared) -> np.ndarray:
    """Customers and tables of every restaurant over all groups."""
    counted = pairs.mapInArrow(restaurant_totals(shared), "restaurant long, customers long, tables long")
    found = counted.groupBy("restaurant").agg(F.sum("customers").alias("customers"), F.sum("tables").alias("tables")).toPandas()
    totals = np.zeros((2, ROOT + 1))
    totals[:, found["restaurant"].to_numpy(np.int64)] = found[["customers", "tables"]].to_numpy(float).T
    return totals


class CommonWords(NamedTuple):
    """Scores of common words in every context where they occur."""

    words: np.ndarray  # sorted
    seen: np.ndarray  # training uses of each word
    pairs: np.ndarray  # sorted: place in words, then context
    scores: np.ndarray


def common_scores(shared, most: int):
    """A task that scores the words with more than ``most`` uses, one row for each."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in small_parts(batches) for r in batch.to_pylist()):
            word, context, trained, uses = read_pairs(row)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            for a, b in zip(first, np.append(first[1:], len(word))):
                if uses[a:b].sum() > most:
                    some = a + np.flatnonzero(trained[a:b])
                    seating = Seating(np.zeros(len(some), np.int64), context[some], trained[some], 1, shared.value, row["part"])
                    values = np.log10(mean_predictive(seating, context[a:b], np.zeros(b - a, np.int64)))
                    columns = [pa.array([x], t) for x, t in (
                        (int(word[a : a + 1].view(np.int64)[0]), pa.int64()), (int(trained[a:b].sum()), pa.int64()),
                        (context[a:b].tobytes(), pa.binary()), (values.tobytes(), pa.binary()),
                    )]
                    yield pa.RecordBatch.from_arrays(columns, ["word", "seen", "contexts", "scores"])

    return score


def common_words(pairs: DataFrame, shared) -> CommonWords:
    rows = pairs.mapInArrow(common_scores(shared, COMMON_USES), "word long, seen long, contexts binary, scores binary").collect()
    rows.sort(key=lambda r: r["word"] % (1 << 64))
    keys = [i * PAIRS + np.frombuffer(r["contexts"], np.int64) for i, r in enumerate(rows)]
    return CommonWords(
        np.array([r["word"] for r in rows], np.int64).view(np.uint64),
        np.array([r["seen"] for r in rows], np.int64),
        np.concatenate([np.empty(0, np.int64), *keys]),
        np.concatenate([np.empty(0), *(np.frombuffer(r["scores"]) for r in rows)]),
    )


SCORES = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"]


def scores_of_common_words(shared, common):
    """A task that sums the scores of the common words of each text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals = common.value, shared.value
        base = np.log10((known.seen + 0.5) / (totals[0, :PAIRS].sum() + 0.5 * (totals[1, ROOT] + 1)))
        for batch in merged_parts(batches):
            word, context, row = placed_words(batch)
            some = np.isin(word, known.words)
            at, row = np.searchsorted(known.words, word[some]), row[some]
            values = known.scores[np.searchsorted(known.pairs, at * PAIRS + context[some])]
            n = np.bincount(row, minlength=batch.num_rows)
            sums = [np.bincount(row, x, batch.num_rows) for x in (known.seen[at] > 0, base[at], values)]
            used = np.flatnonzero(n)
            columns = [batch.column(c).to_numpy(zero_copy_only=False)[used] for c in ("doc_id", "held_out")]
            columns += [n[used], sums[0][used].astype(np.int64), sums[1][used].astype(float), sums[2][used].astype(float)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], SCORES)

    return score


def mean_predictive(seating: Seating, restaurant: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Probability of words in restaurants, averaged over the sampled seatings."""
    find = lambda keys, wanted: np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    pair, single = restaurant * seating.n_words + word, restaurant % SINGLES * seating.n_words + word
    at1, at2 = find(seating.single, single), find(seating.pair, pair)
    has1 = seating.single[at1] == single if len(seating.single) else np.zeros(len(pair), bool)
    has2 = seating.pair[at2] == pair if len(seating.pair) else np.zeros(len(pair), bool)
    mean = np.zeros(len(pair))
    for i, (t2, c1, t1, _, root, _) in zip(range(SAMPLES + 1), seating.sample()):
        if i:  # the first seating only starts the chain
            c1, t1, c2, t2 = (np.where(h, x[a] if len(x) else 0, 0) for h, a, x in ((has1, at1, c1), (has1, at1, t1), (has2, at2, seating.counts), (has2, at2, t2)))
            upper = seating.predictive(PAIRS + restaurant % SINGLES, c1, t1, root[word])
            mean += seating.predictive(restaurant, c2, t2, upper) / SAMPLES
    return mean


def partial_scores(shared):
    """A task that scores all occurrences of its words and sums them by document."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = shared.value
        n_train, vocabulary = totals[0, :PAIRS].sum(), totals[1, ROOT]
        for part, n_words, word, context, places, documents, held_out in unpacked(batches):
            marks = np.concatenate([h[p] for h, p in zip(held_out, places)])
            seen = np.bincount(word[~marks], minlength=n_words)
            trained, counts = np.unique((context * n_words + word)[~marks], return_counts=True)
            seating = Seating(trained % max(1, n_words), trained // max(1, n_words), counts, n_words, totals, part)
            pair, use = np.unique(context * n_words + word, return_inverse=True)
            mean = mean_predictive(seating, pair // max(1, n_words), pair % max(1, n_words))
            base = np.log10((seen + 0.5) / (n_train + 0.5 * (vocabulary + 1)))
            values, start = np.log10(mean)[use], 0
            for place, ids, held in zip(places, documents, held_out):
                of = slice(start, start + len(place))
                n = np.bincount(place, minlength=len(ids))
                sums = [np.bincount(place, x, len(ids)) for x in (seen[word[of]] > 0, base[word[of]], values[of])]
                some, start = np.flatnonzero(n), start + len(place)
                known, by_count, by_model = (x[some] for x in sums)
                columns = [ids[some], held[some], n[some], known.astype(np.int64), by_count.astype(float), by_model.astype(float)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], SCORES)

    return score


def with_word_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score whole texts by a model of the rows that are not held out.

    ``doc_id`` must be unique; rows without one are left out. A null text is
    empty: its end alone is scored. Returns ``doc_id, held_out, n_tokens,
    n_known, train_tokens, base_score, score``, with log10 probabilities.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    groups = max(FEWEST_GROUPS, docs.count() // DOCUMENTS_PER_GROUP)
    context = docs.sparkSession.sparkContext
    pairs = docs.mapInArrow(pair_counts(groups), PAIR_COUNTS).repartition(groups, "part").mapInArrow(summed_pairs, PAIR_COUNTS)
    pairs = stored(pairs, "word_pairs")
    totals = all_totals(pairs, None)
    for _ in range(TOTALS_ROUNDS):
        totals = all_totals(pairs, context.broadcast(totals))
    shared = context.broadcast(totals)
    common = context.broadcast(common_words(pairs, shared))
    shape = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    parts = docs.mapInArrow(occurrences(groups, common), PACKED).repartition(groups, "part").mapInArrow(partial_scores(shared), shape)
    if len(common.value.words):
        parts = parts.union(docs.mapInArrow(scores_of_common_words(shared, common), shape))
    sums = parts.groupBy("doc_id", "held_out").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
    n_train = F.lit(int(totals[0, :PAIRS].sum())).cast("long").alias("train_tokens")
    return sums.select("doc_id", "held_out", "n_tokens", "n_known", n_train, "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, for finding text that is unlike the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return with_word_scores(read_table(spark, data_dir, "documents"), held_out)
