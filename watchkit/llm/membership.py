"""A filter of fixed size that tells which keys may be in a large table.

It lets a scan drop most rows that a join would drop, before they are shuffled.
It never rejects a key of the table; some others pass, so the join follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of every filter, whatever the table's size: 8 MB.
BITS = 1 << 26


def key_filter(keys: DataFrame) -> Broadcast:
    """Build the filter from the 64-bit hashes in the only column of ``keys``."""
    spark, bit = keys.sparkSession, F.col("key").bitwiseAND(F.lit(BITS - 1))
    words = keys.toDF("key").groupBy(F.shiftright(bit, 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")
    )
    bitmap = np.zeros(BITS // 64, np.int64)
    for row in words.mapInArrow(packed_words, "words binary, bits binary").toLocalIterator():
        bitmap[np.frombuffer(row["words"], np.int32)] = np.frombuffer(row["bits"], np.int64)
    return spark.sparkContext.broadcast(bitmap)


def packed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of numbered words as two byte strings, which the driver reads without rows."""
    for batch in batches:
        words, bits = batch.column("word").to_numpy().astype(np.int32), batch.column("bits").to_numpy()
        columns = [pa.array([words.tobytes()], pa.binary()), pa.array([bits.tobytes()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["words", "bits"])


def possible(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the signed 64-bit hashes may be in the table."""
    bit = keys & (BITS - 1)
    return (bitmap[bit >> 6] >> (bit & 63)) & 1 == 1


def may_hold(keys: Broadcast, key: Column) -> Column:
    """True where the 64-bit hash ``key`` may be in the table."""

    @F.pandas_udf("boolean")
    def test(hashes: pd.Series) -> pd.Series:
        return pd.Series(possible(keys.value, hashes.to_numpy(np.int64)))

    return test(key)


def matching(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Inner join on ``doc_id`` that shuffles only documents that may match."""
    wanted = key_filter(keys.select(F.xxhash64("doc_id").alias("key")))
    return docs.where(may_hold(wanted, F.xxhash64("doc_id"))).join(keys, "doc_id")


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the documents whose ``doc_id`` is in ``keys``; only possible matches are shuffled."""
    wanted = key_filter(keys.select(F.xxhash64("doc_id").alias("key")))
    doubtful = may_hold(wanted, F.xxhash64("doc_id"))
    return docs.where(~doubtful).unionByName(docs.where(doubtful).join(keys.select("doc_id"), "doc_id", "left_anti").select(docs.columns))


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join on ``doc_id`` with ``doc_id, label`` rows, one for each id, whose label is 0 or 1.

    Filters of the ids with either label tell the label of nearly every document
    where it is read. Only documents that they cannot settle are shuffled.
    """
    hashed = F.xxhash64("doc_id")
    zero, one = (key_filter(labels.where(F.col("label") == n).select(hashed)) for n in (0, 1))
    guess = guessed_label(zero, one, hashed)
    mistaken = docs.select("doc_id", guess.alias("_guess")).where("_guess is not null").join(labels, "doc_id", "left_anti")
    doubted = may_hold(key_filter(mistaken.select(hashed)), hashed)
    guessed = docs.withColumn("_guess", guess).where("_guess is not null").withColumn("_doubted", doubted | (F.col("_guess") < 0))
    settled = guessed.where("not _doubted").select(*docs.columns, F.col("_guess").alias("label"))
    return settled.unionByName(guessed.where("_doubted").select(docs.columns).join(labels, "doc_id"))


def guessed_label(zero: Broadcast, one: Broadcast, key: Column) -> Column:
    """0 or 1 where only that filter may hold the hash ``key``, -1 where both may, null where neither does."""

    @F.pandas_udf("int")
    def guess(hashes: pd.Series) -> pd.Series:
        held = possible(zero.value, hashes.to_numpy(np.int64)) + 2 * possible(one.value, hashes.to_numpy(np.int64))
        return pd.Series(held).map({1: 0, 2: 1, 3: -1}).astype("Int32")

    return guess(key)
