"""Remove passages that occurred earlier, byte for byte.

A passage counts as repeated from ``LENGTH`` bytes on. Every string of that
length contains an anchor: its stretch of ``ANCHOR`` bytes with the smallest
hash. Equal strings have equal anchors, so only the surroundings of anchors
that occur more than once are looked at. Equal surroundings are repeats as a
whole. Where surroundings differ, their suffixes are sorted to find the strings
that they share. An anchor with very many different surroundings would gather
them in one task; there each string is hashed and compared by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchkit.llm.hashing import mix, prefix_hashes, span_hashes
from watchkit.llm.membership import key_filter, may_hold, possible
from watchkit.llm.storage import BLOCK_BYTES, merged_parts, small_parts, stored, text_blocks
from watchkit.llm.suffixes import sort_families
from watchkit.runtime import read_table

LENGTH = 100
ANCHOR = 32
#: Bytes beside an anchor that every string around it holds on one side or the other.
SIDE = (LENGTH - ANCHOR) // 2
PLACE_BITS = 24
#: Different surroundings of one anchor that are sorted together at most.
MOST_SORTED = 10_000


class Surroundings(NamedTuple):
    """The strings around each anchor: ``count`` of them, from ``start`` on, in text ``row``."""

    row: np.ndarray
    start: np.ndarray  # within the row's text
    count: np.ndarray
    anchor: np.ndarray  # hash of the anchor
    content: np.ndarray  # hash of the anchor and everything around it
    at: np.ndarray  # start within the block
    anchor_at: np.ndarray


def surroundings(data: np.ndarray, offsets: np.ndarray, first_row: int) -> tuple[Surroundings, np.ndarray]:
    """Anchors of a block of texts with the strings they stand for, and the block's prefix hashes."""
    prefix = prefix_hashes(data)
    places = np.arange(max(0, len(data) - ANCHOR + 1))
    hashes = mix(span_hashes(prefix, places, places + ANCHOR))
    low = np.uint64((1 << PLACE_BITS) - 1)
    # The place in the low bits makes the leftmost of equal anchors the smallest.
    least, width, span = (hashes & ~low) | (places.astype(np.uint64) & low), 1, LENGTH - ANCHOR + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if span > width:
        least = np.minimum(least[: width - span], least[span - width :])
    chosen = (least & low).astype(np.int64)
    sizes = np.diff(offsets)
    strings = np.maximum(0, sizes - LENGTH + 1)
    starts = np.repeat(offsets[:-1] - np.cumsum(strings) + strings, strings) + np.arange(strings.sum())
    rows = np.repeat(np.arange(len(sizes)), strings)
    chosen = chosen[starts] + (starts >> PLACE_BITS << PLACE_BITS)
    chosen += np.where(chosen < starts, 1 << PLACE_BITS, 0)
    new = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(rows, prepend=-1) != 0))
    count = np.diff(np.append(new, len(starts)))
    at, anchor_at, row = starts[new], chosen[new], rows[new]
    content = mix(span_hashes(prefix, at, at + count + LENGTH - 1) + mix((anchor_at - at).astype(np.uint64) * np.uint64(4096) + count.astype(np.uint64)))
    return Surroundings(row + first_row, at - offsets[row], count, hashes[anchor_at], content, at, anchor_at), prefix


def merged_spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join spans of a document that overlap or touch."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if not len(doc):
        return doc, start, end
    number = np.cumsum(np.diff(doc, prepend=doc[:1]) != 0)
    shift = number * (int(end.max()) + 2)
    reach = np.maximum.accumulate(end + shift)
    new = np.append(True, (start + shift)[1:] > reach[:-1])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(doc) - 1)
    return doc[new], start[new], (reach - shift)[last]


def record(names: list[str], columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


def anchor_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each anchor occurs in a batch."""
    for batch in merged_parts(batches):
        found = [surroundings(data, offsets, first)[0].anchor for first, _, data, offsets in text_blocks(batch.column("text"))]
        anchors, counts = np.unique(np.concatenate(found or [np.empty(0, np.uint64)]), return_counts=True)
        yield record(["anchor", "n"], [anchors.view(np.int64), counts.astype(np.int64)])


def repeated_surroundings(repeated):
    """A task that lists the surroundings of repeated anchors.

    Of equal surroundings in a batch only the first is listed; the others are
    repeats and come as spans, with a null anchor.
    """
    names = ["anchor", "content", "doc_id", "start", "end"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in merged_parts(batches):
            parts = [surroundings(data, offsets, first)[0] for first, _, data, offsets in text_blocks(batch.column("text"))]
            if not parts:
                continue
            s = Surroundings(*map(np.concatenate, zip(*parts)))
            doc = batch.column("doc_id").to_numpy()[s.row]
            order = np.lexsort((s.start, doc, s.content))
            doc, start, count, anchor, content = (x[order] for x in (doc, s.start, s.count, s.anchor, s.content))
            end = start + count + LENGTH - 1
            new = np.append(True, content[1:] != content[:-1])[: len(content)]
            original = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            later = (doc != doc[original]) | (start != start[original])
            spans = merged_spans(doc[later], start[later], end[later])
            yield record(names, [pa.nulls(len(spans[0]), pa.int64()), pa.nulls(len(spans[0]), pa.int64()), *spans])
            kept = new & possible(repeated.value, anchor.view(np.int64))
            yield record(names, [anchor[kept].view(np.int64), content[kept].view(np.int64), doc[kept], start[kept], end[kept]])

    return find


def surrounding_bytes(wanted):
    """A task that gives the bytes of wanted surroundings, in two parts.

    The strings that reach far to the left of the anchor share the bytes on its
    left, the others those on its right; ``family`` is the hash of the anchor
    and these bytes.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in merged_parts(batches):
            rows: dict[tuple[int, int], tuple] = {}
            for first, _, data, offsets in text_blocks(batch.column("text")):
                s, prefix = surroundings(data, offsets, first)
                _, once = np.unique(s.content, return_index=True)
                once = once[possible(wanted.value, s.content[once].view(np.int64))]
                at, anchor_at, content = s.at[once], s.anchor_at[once], s.content[once].view(np.int64)
                middle = np.clip(anchor_at - SIDE + 1, at, at + s.count[once])
                for side, (a, b) in enumerate(((at, middle), (middle, at + s.count[once]))):
                    some = np.flatnonzero(b > a)
                    left = anchor_at[some] - (SIDE if side == 0 else 0)
                    family = mix(span_hashes(prefix, left, left + ANCHOR + SIDE) + np.uint64(side)).view(np.int64)
                    for i, f in zip(some, family):
                        rows.setdefault(
                            (int(content[i]), side),
                            (int(content[i]), int(f), int(a[i] - at[i]), int(anchor_at[i] - a[i]), data[a[i] : b[i] + LENGTH - 1].tobytes()),
                        )
            columns = list(zip(*rows.values())) or [[]] * 5
            types = [pa.int64()] * 4 + [pa.binary()]
            yield record(["content", "family", "shift", "before", "bytes"], [pa.array(c, t) for c, t in zip(columns, types)])

    return cut


def shared_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find, in whole families, the strings that are not their first occurrence."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    parts = 1 + table.nbytes // BLOCK_BYTES
    part = table.column("family").to_numpy().view(np.uint64) % np.uint64(parts)
    for i in range(parts):
        rows = table.take(pa.array(np.flatnonzero(part == i)))
        if rows.num_rows:
            yield record(["doc_id", "start", "end"], later_occurrences(rows))


def later_occurrences(table: pa.Table) -> list[np.ndarray]:
    """Sort the suffixes of each family and give the spans of all but the first of equal strings."""
    family, doc, start, before = (table.column(c).to_numpy() for c in ("family", "doc_id", "start", "before"))
    data = np.frombuffer(b"".join(table.column("bytes").to_pylist()), np.uint8)
    sizes = pc.binary_length(table.column("bytes")).to_numpy().astype(np.int64)
    count = sizes - LENGTH + 1
    row = np.repeat(np.arange(len(sizes)), count)
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    suffix = (np.cumsum(sizes) - sizes)[row] + step
    # Equal strings lie equally far before their anchor.
    kind = mix(family.view(np.uint64)[row] + mix((before[row] - step + 4096).astype(np.uint64))).view(np.int64)
    order, equal = sort_families(data, suffix, kind, LENGTH)
    group = np.cumsum(~equal)
    doc, start = doc[row[order]], (start[row] + step)[order]
    ranked = np.lexsort((start, doc, group))
    group, doc, start = group[ranked], doc[ranked], start[ranked]
    first = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1]), np.arange(len(group)), 0))
    later = (doc != doc[first]) | (start != start[first])
    return list(merged_spans(doc[later], start[later], start[later] + LENGTH))


def anchor_strings(common):
    """A task that lists the strings around common anchors, each once in a batch.

    Later occurrences in the batch come as spans, with a null anchor.
    """
    names = ["anchor", "string", "doc_id", "start", "end"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in merged_parts(batches):
            ids, parts = batch.column("doc_id").to_numpy(), []
            for first, _, data, offsets in text_blocks(batch.column("text")):
                s, prefix = surroundings(data, offsets, first)
                some = np.flatnonzero(possible(common.value, s.anchor.view(np.int64)))
                count = s.count[some]
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                of = np.repeat(some, count)
                at = s.at[of] + step
                string = mix(span_hashes(prefix, at, at + LENGTH) + mix((s.anchor_at[of] - at).astype(np.uint64)))
                parts.append((s.anchor[of].view(np.int64), string.view(np.int64), ids[s.row[of]], s.start[of] + step))
            if not parts:
                continue
            anchor, string, doc, start = map(np.concatenate, zip(*parts))
            order = np.lexsort((start, doc, string, anchor))
            anchor, string, doc, start = (x[order] for x in (anchor, string, doc, start))
            new = np.append(True, (anchor[1:] != anchor[:-1]) | (string[1:] != string[:-1]))[: len(anchor)]
            original = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            later = (doc != doc[original]) | (start != start[original])
            spans = merged_spans(doc[later], start[later], start[later] + LENGTH)
            yield record(names, [pa.nulls(len(spans[0]), pa.int64()), pa.nulls(len(spans[0]), pa.int64()), *spans])
            yield record(names, [anchor[new], string[new], doc[new], start[new], start[new] + LENGTH])

    return find


def spans_at_common_anchors(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    """Spans of the strings around the given anchors that are not their first occurrence."""
    shape = "anchor long, string long, doc_id long, start long, end long"
    found = stored(docs.mapInArrow(anchor_strings(key_filter(anchors)), shape), "anchor_strings")
    listed = found.where("anchor is not null")
    firsts = listed.groupBy("anchor", "string").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
    later = listed.join(firsts.where("n > 1"), ["anchor", "string"]).where(F.struct("doc_id", "start") != F.col("first"))
    return found.where("anchor is null").union(later.select(found.columns)).select("doc_id", "start", "end")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte spans ``doc_id, start, end`` covered by strings that occur earlier; spans may overlap."""
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    counts = docs.select("text").mapInArrow(anchor_counts, "anchor long, n long")
    repeated = key_filter(counts.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"))
    shape = "anchor long, content long, doc_id long, start long, end long"
    found = stored(docs.mapInArrow(repeated_surroundings(repeated), shape), "repeated_surroundings")

    listed = found.where("anchor is not null")
    originals = listed.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    originals = stored(originals, "first_surroundings")
    spans = found.where("anchor is null").select("doc_id", "start", "end")
    copies = listed.join(originals, ["anchor", "content"]).where(F.struct("doc_id", "start") != F.col("first"))

    several = originals.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    common = stored(several.where(F.col("n") > MOST_SORTED).select("anchor"), "common_anchors")
    if not common.isEmpty():
        spans = spans.union(spans_at_common_anchors(docs, common))
    several = several.where(F.col("n") <= MOST_SORTED)
    differing = stored(originals.join(several.select("anchor"), "anchor").select("content", "first.*"), "differing_surroundings")
    wanted = key_filter(differing.select("content"))
    parts = docs.select("text").mapInArrow(
        surrounding_bytes(wanted), "content long, family long, shift long, before long, bytes binary"
    )
    parts = parts.dropDuplicates(["content", "shift"]).join(differing, "content")
    placed = parts.select("family", "doc_id", (F.col("start") + F.col("shift")).alias("start"), "before", "bytes")
    shared = placed.repartition("family").mapInArrow(shared_strings, "doc_id long, start long, end long")
    return spans.union(copies.select("doc_id", "start", "end")).union(stored(shared, "shared_strings"))


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take each row's spans out of its text."""
    for batch in small_parts(batches):
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            data, kept, end = (text or "").encode(), [], 0
            removed = runs = 0
            for start, stop in sorted((s["start"], s["end"]) for s in spans or []):
                runs += start > end or not runs
                kept.append(data[end : max(start, end)])
                removed += max(0, stop - max(start, end))
                end = max(end, stop)
            rows.append((removed, runs, b"".join(kept) + data[end:]))
        removed, runs, kept = zip(*rows) if rows else ((), (), ())
        columns = [pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())]
        yield record(["row", "n_removed", "n_spans", "kept"], [batch.column("row"), *columns])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Take out of every text the bytes that belong to an earlier occurrence of the same passage.

    A byte goes if a string of 100 bytes around it also starts earlier, in a
    document with a smaller ``doc_id`` or earlier in the same one. Returns
    ``row`` (all columns but the text), ``n_removed, n_spans, kept``, with
    ``kept`` the remaining bytes. Null texts are empty; rows without a
    ``doc_id`` keep their text and are compared with nothing; rows with the
    same ``doc_id`` are one document.
    """
    spans = stored(repeated_spans(docs), "repeated_spans").groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    spans = stored(spans, "document_spans")
    affected = may_hold(key_filter(spans.select(F.xxhash64("doc_id"))), F.xxhash64("doc_id"))
    carried = docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))
    none = F.lit(0).cast("long")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    whole = carried.where(~affected).select("row", none.alias("n_removed"), none.alias("n_spans"), text.alias("kept"))
    shape = StructType([carried.schema["row"]]).add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    matched = carried.where(affected).join(spans, "doc_id", "left").select("row", "text", "spans")
    return whole.union(matched.mapInArrow(cut_spans, shape))


def readable(kept: pd.Series) -> pd.Series:
    """Bytes as text; a character that lost some of its bytes goes as a whole."""
    return kept.map(lambda b: b.decode("utf-8", "ignore"))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """All documents with repeated passages taken out of their texts."""
    kept = without_repeats(docs).select("row.*", F.pandas_udf(readable, "string")("kept").alias("_kept"))
    return kept.select(*(F.col("_kept").alias("text") if c == "text" else F.col(c) for c in docs.columns))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and the checksum of the rest."""
    docs = read_table(spark, data_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    kept = without_repeats(docs.select("doc_id", "text", size))
    return kept.select("row.*", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
