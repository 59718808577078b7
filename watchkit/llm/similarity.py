"""Group documents whose sets of word shingles are similar, without losing a link.

Two similar sets share one of their rarest shingles, so sets meet in the index
lists of those shingles only. In every list all sets are compared with one of
them, the hub: the set with the fewest shingles that no other set is listed
under, so that among near copies it is close to the text they all come from. What is known about the hub then answers for the others: sets
linked to it are in its group already, and sets far from it cannot be linked to
sets near it. Only the pairs left over are compared with each other. Bit
signatures give an upper bound of a pair's similarity and skip most comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchkit.llm.components import connected
from watchkit.llm.hashing import mix
from watchkit.llm.membership import key_filter, matching, possible, without
from watchkit.llm.shingles import shingle_sets
from watchkit.llm.storage import bounded_batches, merged_parts, small_parts, stored
from watchkit.runtime import read_table

WORDS = 5
PERCENT = 75
#: A shingle in more than one of so many documents is frequent and comes late in the index order.
FREQUENT_ONE_IN = 1000
#: Bits of a shingle, and of a set's id, that tell whether several sets are listed under a shingle. Shingles that
#: agree in theirs only pass the filter needlessly, which looks at 26 bits; two sets agree once in 2.8e14 pairs.
SHINGLE_BITS, SET_BITS = 40, 48


def signature(shingles: np.ndarray) -> np.ndarray:
    """Parities of how many shingles fall on each bit; about two bits for a shingle."""
    bits = 64 << max(0, (len(shingles) // 32).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def set_print(shingles: np.ndarray) -> int:
    """A 64-bit fingerprint of a whole set."""
    size = np.array([len(shingles)], np.uint64)
    return int(mix(size + mix(shingles).sum(dtype=np.uint64)).view(np.int64)[0])


def set_profiles(words: int):
    """A task that describes each text's shingle set and names shingles frequent in a part of the texts."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in merged_parts(batches):
            sets = [s for _, s in shingle_sets(batch.column("text"), words)]
            prints = [set_print(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(prints, pa.int64()),
                    pa.array([signature(s) for s in sets], pa.list_(pa.int64())),
                    pa.nulls(len(sets), pa.int64()),
                ],
                ["doc_id", "n_shingles", "set_id", "signature", "frequent"],
            )
            different = list({p: s for p, s in zip(prints, sets)}.values())
            shingles, counts = np.unique(np.concatenate(different or [np.empty(0, np.uint64)]), return_counts=True)
            often = counts > max(2, len(different) // FREQUENT_ONE_IN)
            empty = pa.nulls(int(often.sum()))
            yield pa.RecordBatch.from_arrays(
                [
                    empty.cast(batch.schema.field("doc_id").type),
                    pa.array(counts[often].astype(np.int64)),
                    empty.cast(pa.int64()),
                    empty.cast(pa.list_(pa.int64())),
                    pa.array(shingles[often].view(np.int64)),
                ],
                ["doc_id", "n_shingles", "set_id", "signature", "frequent"],
            )

    return profile


def index_entries(frequent, words: int, percent: int, shared=None):
    """A task that lists each set under the shingles that a similar set must share one of.

    With ``shared``, a filter of shingles that several sets are listed under,
    entries under other shingles are left out. ``place`` orders sets by how many
    entries that were, then by a part of their id.
    """

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = frequent.value
        for batch in merged_parts(batches):
            entries: dict[int, np.ndarray] = {}
            places: dict[int, np.ndarray] = {}
            sizes: dict[int, int] = {}
            alone: dict[int, int] = {}
            for _, s in shingle_sets(batch.column("text"), words):
                if len(s) and (name := set_print(s)) not in entries:
                    place = np.minimum(np.searchsorted(known, s), len(known) - 1)
                    rank = np.where(known[place] == s, counts[place], 0)
                    listed = s[np.lexsort((s, rank))[: len(s) - -(-percent * len(s) // 100) + 1]].view(np.int64)
                    sizes[name] = len(s)
                    places[name] = np.arange(len(listed)) if shared is None else np.flatnonzero(possible(shared.value, listed))
                    entries[name] = listed[places[name]]
                    alone[name] = min(len(listed) - len(entries[name]), (1 << 15) - 1) << 48 | name & ((1 << 48) - 1)
            if entries:
                listed = [len(e) for e in entries.values()]
                ids, n, order = (np.repeat(np.array(list(x), np.int64), listed) for x in (entries, sizes.values(), alone.values()))
                shingle, place = (np.concatenate(list(x.values())) for x in (entries, places))
                columns = [pa.array(x) for x in (shingle, ids, n - place, n, order)]
                yield pa.RecordBatch.from_arrays(columns, ["shingle", "set_id", "rest", "n", "place"])

    return enter


def met_hubs(entries: DataFrame) -> DataFrame:
    """The entries of lists with several sets, but for the hub's own, each with its hub, the hub's size and the list's.

    Entries are shuffled once, by shingle, which serves to drop copies, to choose
    the hubs and to meet them.
    """
    lists, together = entries.repartition("shingle").distinct(), Window.partitionBy("shingle")
    hub = F.min_by(F.struct("set_id", "n"), "place").over(together).alias("hub")
    own = ["shingle", "set_id", "rest", "n"]
    met = lists.select(*own, hub, F.count("*").over(together).alias("sets")).where("sets > 1 and set_id <> hub.set_id")
    return met.select(*own, F.col("hub.set_id").alias("hub"), F.col("hub.n").alias("hub_n"), "sets")


def different_shingles(a: Column, b: Column) -> Column:
    """A lower bound of how many shingles two sets do not share, from their signatures."""

    def folded(x: Column, size: Column) -> Column:
        half = F.zip_with(F.slice(x, 1, size), F.slice(x, size + 1, size), lambda p, q: F.coalesce(p, F.lit(0)).bitwiseXOR(F.coalesce(q, F.lit(0))))
        return F.when(F.size(x) > size, half).otherwise(x)

    size = F.least(F.size(a), F.size(b))
    bits = F.zip_with(folded(a, size), folded(b, size), lambda p, q: F.bit_count(p.bitwiseXOR(q)).cast("long"))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda total, n: total + n)


def compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add ``apart``, a lower bound of the sets' distance, to pairs ``a, b`` whose sizes allow a link."""
    one, two = (
        sets.select(F.col("set_id").alias(k), F.col("n").alias(f"n_{k}"), F.col("signature").alias(f"s_{k}")) for k in "ab"
    )
    total, unshared = F.col("n_a") + F.col("n_b"), different_shingles(F.col("s_a"), F.col("s_b"))
    both = pairs.join(one, "a").join(two, "b").withColumn("unshared", F.greatest(unshared, F.abs(F.col("n_a") - F.col("n_b"))))
    apart = 2 * F.col("unshared") / (total + F.col("unshared"))
    return both.select("a", "b", apart.alias("apart"), (100 * (total - F.col("unshared")) >= percent * (total + F.col("unshared"))).alias("likely"))


def verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are truly similar."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(sets.select("set_id", "doc_id"), "set_id")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches):
            found = [s.view(np.int64) for _, s in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), pa.array(found, pa.list_(pa.int64()))], ["set_id", "shingles"])

    texts = matching(docs.select("doc_id", "text"), stored(needed, "compared_documents")).select("set_id", "text")
    full = stored(texts.mapInArrow(shingle, "set_id long, shingles array<long>").dropDuplicates(["set_id"]), "compared_sets")
    one, two = (full.select(F.col("set_id").alias(k), F.col("shingles").alias(f"s_{k}")) for k in "ab")
    shared = F.size(F.array_intersect("s_a", "s_b"))
    union = F.size("s_a") + F.size("s_b") - shared
    return pairs.join(one, "a").join(two, "b").where(100 * shared >= percent * union).select("a", "b")


def similar_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents that a chain of similar pairs connects.

    Returns ``doc_id, n_shingles, component_id`` for every row; the component is
    the smallest ``doc_id`` reachable. Texts without words are similar to
    nothing and stay alone, as do rows whose ``doc_id`` is null.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    docs = docs.select("doc_id", "text")
    shape = "doc_id long, n_shingles long, set_id long, signature array<long>, frequent long"
    rows = stored(docs.mapInArrow(set_profiles(words), shape), "shingle_profiles")
    profiles = rows.where("frequent is null")
    sets = profiles.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature")
    )
    sets = stored(sets, "shingle_sets")

    # At most FREQUENT_ONE_IN times the mean set size can be this frequent.
    least = sets.count() // FREQUENT_ONE_IN // 2
    counted = rows.where("frequent is not null").groupBy("frequent").agg(F.sum("n_shingles").alias("n")).where(F.col("n") > least)
    frequent = counted.toPandas()
    known = np.append(frequent["frequent"].to_numpy(np.int64).view(np.uint64), np.uint64(0))
    order = np.argsort(known)
    shared = spark.sparkContext.broadcast((known[order], np.append(frequent["n"].to_numpy(np.int64), 0)[order]))

    texts = docs.where("doc_id is not null").select("text")
    shape = "shingle long, set_id long, rest long, n long, place long"
    entries = texts.mapInArrow(index_entries(shared, words, percent), shape)
    short, name = (F.col(c).bitwiseAND(F.lit((1 << n) - 1)) for c, n in (("shingle", SHINGLE_BITS), ("set_id", SET_BITS)))
    listed = entries.select(short.alias("shingle"), name.alias("set_id")).groupBy("shingle")
    several = listed.agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).where("first < last")
    entries = texts.mapInArrow(index_entries(shared, words, percent, key_filter(several.select("shingle"))), shape)
    met = stored(met_hubs(entries), "met_hubs")

    # Sets of very different sizes are neither linked nor near.
    like_size = 100 * F.least("n", "hub_n") >= (2 * percent - 100) * F.greatest("n", "hub_n")
    to_hub = compared(met.where(like_size).select(F.col("set_id").alias("a"), F.col("hub").alias("b")).distinct(), sets, percent)
    to_hub = stored(to_hub, "hub_distances")
    links = stored(verified(to_hub.where("likely").select("a", "b"), docs, sets, words, percent), "hub_links")
    groups = connected(links)

    # What the hub does not answer: pairs of other sets, not linked to it, and near ones against its links.
    near = F.col("apart") <= 2 * (1 - percent / 100)
    seen = to_hub.join(links.withColumn("linked", F.lit(True)), ["a", "b"], "left").select(
        F.col("a").alias("set_id"), F.col("b").alias("hub"), F.coalesce("linked", F.lit(False)).alias("linked"), near.alias("near")
    )
    grouped = met.where("sets > 2").join(seen, ["set_id", "hub"], "left").fillna(False, ["linked", "near"])
    grouped = grouped.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left")
    grouped = grouped.select("shingle", "set_id", "n", "rest", "linked", "near", F.coalesce("component", "set_id").alias("component"))
    one, two = (grouped.select("shingle", *(F.col(c).alias(f"{c}_{k}") for c in grouped.columns[1:])) for k in "ab")
    open_pairs = one.where("not linked_a").join(two, "shingle").where(
        "component_a <> component_b and "
        # In the list of their first common shingle, two sets share at most what follows it in both.
        f"{100 + percent} * least(rest_a, rest_b) >= {percent} * (n_a + n_b) and (("
        "not linked_b and set_id_a < set_id_b) or (linked_b and near_a))"
    )
    open_pairs = open_pairs.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct()
    left_over = stored(compared(open_pairs, sets, percent).where("likely").select("a", "b"), "open_pairs")
    more = verified(left_over, docs, sets, words, percent)

    members = connected(links.union(more)).withColumnRenamed("id", "set_id")
    placed = sets.select("set_id", "doc_id").join(members, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = placed.join(smallest, "component").select("set_id", "component_id")
    found = profiles.select("doc_id", "n_shingles", "set_id").join(ids, "set_id", "left")
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    return found.select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def drop_similar(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones, unchanged."""
    groups = similar_groups(docs)
    return without(docs, stored(groups.where("doc_id <> component_id").select("doc_id"), "similar_documents"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return similar_groups(read_table(spark, data_dir, "documents"))
