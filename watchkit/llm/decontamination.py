"""Find benchmark items that occur in documents, whole and with a few edits.

An item that occurs with at most e edits holds at least one of e + 1 pieces
unchanged. One pass over a text finds all exact pieces of all items; each hit
is then verified by bit-parallel edit distance around the place it points to.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchkit.runtime import read_table

#: Characters of benchmark text searched for in one pass over the documents.
ITEM_CHARACTERS_PER_PASS = 8_000_000
EDITS_PER_CHARACTER = 0.06
FOUND_ITEMS = "array<struct<item_id: long, edits: int, end: long>>"


def plain(text: str) -> str:
    """Lower case with single spaces, so that case and layout are no edits."""
    return " ".join(text.lower().split())


def edit_distance_within(pattern: str, text: str) -> tuple[int, int]:
    """Fewest edits between ``pattern`` and any part of ``text``, and the end of that part (Myers)."""
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    all_ones, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, distance = all_ones, 0, len(pattern)
    best = (distance, 0)
    for end, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        same = equal | down
        diagonal = (((equal & up) + up) ^ up) | equal
        more = down | ~(diagonal | up) & all_ones
        fewer = up & diagonal
        distance += bool(more & last) - bool(fewer & last)
        more, fewer = more << 1 & all_ones, fewer << 1 & all_ones
        up = fewer | ~(same | more) & all_ones
        down = more & same
        best = min(best, (distance, end))
    return best


class ItemFinder:
    """Searches texts for all items at once."""

    def __init__(self, items: tuple[tuple[int, str], ...], edits_per_character: float):
        self.items = [(item_id, text, int(len(text) * edits_per_character)) for item_id, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for row, (_, text, edits) in enumerate(self.items):
            cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((row, start))
        self.pieces = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.pieces.add_word(piece, (len(piece), uses))
        if pieces:
            self.pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, int]]:
        """(item id, edits, end of the passage) of each item found, at its best place."""
        if not text or not self.items:
            return []
        text, best, tried = plain(text), {}, set()
        for end, (length, uses) in self.pieces.iter(text):
            for row, offset in uses:
                item_id, item, edits = self.items[row]
                start = end + 1 - length - offset
                if (row, start) in tried or best.get(row, (1, 0))[0] == 0:
                    continue
                tried.add((row, start))
                lowest = max(0, start - edits)
                passage = text[lowest : max(0, start) + len(item) + edits]
                if passage[start - lowest : start - lowest + len(item)] == item:
                    distance, stop = 0, start - lowest + len(item)
                else:
                    distance, stop = edit_distance_within(item, passage)
                if distance <= edits:
                    best[row] = min(best.get(row, (edits + 1, 0)), (distance, lowest + stop))
        return [(self.items[row][0], distance, end) for row, (distance, end) in sorted(best.items())]


@lru_cache(maxsize=1)
def item_finder(items: tuple[tuple[int, str], ...], edits_per_character: float) -> ItemFinder:
    """The worker's finder, kept between tasks."""
    return ItemFinder(items, edits_per_character)


def item_search(items: Broadcast, edits_per_character: float):
    """A column function that finds the broadcast items in texts."""

    @F.pandas_udf(FOUND_ITEMS)
    def search(texts: pd.Series) -> pd.Series:
        finder = item_finder(items.value, edits_per_character)
        fields = ("item_id", "edits", "end")
        return pd.Series([[dict(zip(fields, f)) for f in finder.find(t)] for t in texts], dtype=object)

    return search


def with_found_items(docs: DataFrame, items: DataFrame, edits_per_character: float = EDITS_PER_CHARACTER) -> DataFrame:
    """Add ``found_items``: an array of (item_id, edits, end) for each benchmark item in the text.

    Every row and column stays. Null and empty texts and items match nothing;
    of items with the same text each is reported. Benchmarks larger than one
    pass can hold are searched in several passes of bounded size.
    """
    items = items.select(F.col("item_id").cast("long"), "text").where("trim(text) <> ''")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + size // ITEM_CHARACTERS_PER_PASS
    found = F.array().cast(FOUND_ITEMS)
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        texts = tuple(sorted((r["item_id"] if r["item_id"] is not None else -1, plain(r["text"])) for r in part if plain(r["text"])))
        search = item_search(docs.sparkSession.sparkContext.broadcast(texts), edits_per_character)
        found = F.concat(found, search(F.col("text")))
    return docs.withColumn("found_items", found)


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Keep the documents that hold no benchmark item, unchanged."""
    return with_found_items(docs, items).where(F.size("found_items") == 0).drop("found_items")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its number of edits."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_found_items(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("found_items").alias("f")).select("doc_id", "f.item_id", "f.edits", "f.end")
