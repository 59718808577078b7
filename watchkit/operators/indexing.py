"""Consecutive row numbering and key dictionaries at scale.

A global ``row_number()`` window runs in a single task, and
``monotonically_increasing_id`` leaves gaps. Here rows are range-partitioned
and sorted by the ordering, each row gets its position inside its partition,
and a tiny table of partition sizes (one row per partition) turns those into
global offsets. The range boundaries come from sampling, so the partitioned
and numbered rows are checkpointed once before they are read twice; that
keeps the numbering stable even if tasks are retried or executors are lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchkit.runtime import checkpoint_dir

INT32_MAX = 2147483647


def assign_row_index(
    df: DataFrame,
    order_by: Sequence[Column],
    index_col: str = "row_index",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``index_col``: each row's 0-based position under ``order_by``.

    Every row gets its own number, repeated rows included; rows that tie in
    the ordering get adjacent numbers in input order, so the result is
    repeatable whenever ties are identical rows. Ties are spread over range
    partitions like any other rows, so a hot key does not fill one task.
    The index is a bigint.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part_id = F.spark_partition_id()
    # A unique tie-breaker lets the range partitioner split even one key that
    # holds a large share of the rows; tied rows keep adjacent numbers.
    order = [*order_by, F.col("_tie")]
    ranged = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", part_id)
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(part_id.cast("bigint"), 33))
        .checkpoint(eager=True)
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return ranged.join(F.broadcast(offsets), "_part").select(
        *[F.col(c) for c in df.columns], (F.col("_offset") + F.col("_local")).alias(index_col)
    )


def checked_int(index: Column, what: str) -> Column:
    """Narrow a bigint index to int, failing the job if it does not fit."""
    return F.when(index > F.lit(INT32_MAX), F.raise_error(F.lit(f"{what} exceeds 32 bits"))).otherwise(
        index.cast("int")
    )


def key_index_dictionary(indexed: DataFrame, key: str, index_col: str) -> DataFrame:
    """One row per non-null key with the largest index among its rows.

    When the index follows row order, this is "the last row of a repeated key
    wins". Partial aggregation keeps a hot key cheap.
    """
    return indexed.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(index_col).alias(index_col))
