"""Pack tokenized documents into as few fixed-length training sequences as possible.

The plan needs only how many pieces have each length, a table no longer than a
sequence. Each length's gap is filled exactly by one, two or three other
lengths while they last; what remains is placed by best fit. Spark then numbers
the pieces of each length and looks every piece's place up in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchkit.llm.storage import small_parts, stored
from watchkit.llm.tokens import word_encoder, default_tokenizer, tokenizer_definition
from watchkit.runtime import read_table

SEQUENCE_TOKENS = 1024
END_ID = 2
#: Pieces of one length that are numbered together in one group.
NUMBERED_TOGETHER = 10_000


def complements(gap: int, left: np.ndarray) -> Iterator[tuple[int, ...]]:
    """One, two or three available lengths that sum to ``gap``, large ones first."""
    if left[gap]:
        yield (gap,)
    for first in range(gap - 1, 0, -1):
        rest = gap - first
        if not left[first]:
            continue
        if rest <= first and left[rest]:
            yield first, rest
    for first in range(gap - 2, 0, -1):
        if not left[first]:
            continue
        rest = gap - first
        seconds = np.arange(min(first, rest - 1), (rest + 1) // 2 - 1, -1)
        for second in seconds[(left[seconds] > 0) & (left[rest - seconds] > 0)]:
            yield first, int(second), rest - int(second)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how many sequences use each, for ``counts`` pieces by length."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: list[tuple[tuple[int, ...], int]] = []

    def take(lengths: tuple[int, ...]) -> None:
        used, times = np.unique(lengths, return_counts=True)
        n = int((left[used] // times).min())
        if n:
            left[used] -= n * times
            plan.append((lengths, n))

    for length in range(capacity, 0, -1):
        gap = capacity - length
        if left[length] and not gap:
            take((length,))
        elif left[length]:
            for others in complements(gap, left):
                take((length, *others))
                if not left[length]:
                    break
        while left[length]:  # best fit: the largest piece that still fits, again and again
            lengths, room = [length], gap
            left[length] -= 1
            while room and (fits := np.flatnonzero(left[: room + 1])).size:
                lengths.append(int(fits[-1]))
                left[fits[-1]] -= 1
                room -= lengths[-1]
            for used in lengths:
                left[used] += 1
            take(tuple(lengths))
    return plan


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Encode every text, end it with ``end_id`` and cut what is longer than a sequence."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))
    end = np.uint32(end_id).astype("<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        for batch in small_parts(batches):
            rows = []
            for row, text in enumerate(batch.column("text")):
                ids = memoryview(encoder.ids(text.as_py() or "") + end)
                n = len(ids) // 4
                start, piece = 0, 0
                while start < n:
                    length = (n - start) % capacity or capacity
                    rows.append((row, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
                    start, piece = start + length, piece + 1
            row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``. A null or empty text is the end id alone; repeated
    rows are packed as often as they occur; no rows give no pieces.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id), "token_pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}

    slots, next_rank, sequence = [], dict.fromkeys(counts, 0), 0
    for lengths, n in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append(((length << 44) + next_rank[length], sequence, offset))
            next_rank[length] += n
            offset += length
        sequence += n
    places = spark.sparkContext.broadcast(np.array(sorted(slots), np.int64).reshape(-1, 3).T)

    groups = 1 + sum(counts.values()) // NUMBERED_TOGETHER
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        salted.groupBy("length", "salt")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    )
    numbered = salted.withColumn(
        "rank", F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1
    ).join(earlier, ["length", "salt"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, sequences, offsets = places.value
        for batch in batches:
            key = (batch.column("length").to_numpy() << 44) + batch.column("rank").to_numpy()
            slot = np.searchsorted(first, key, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequences[slot] + key - first[slot]), pa.array(offsets[slot])],
                [*batch.schema.names[:5], "sequence_id", "offset"],
            )

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ranked = numbered.select(*columns, (F.col("rank") + F.col("earlier")).alias("rank"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 1024-token training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
