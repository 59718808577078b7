"""Intermediate tables and text blocks shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from watchkit.runtime import work_path

#: Bytes of text a task turns into number arrays at a time (a longer text forms a block alone).
BLOCK_BYTES = 1 << 18
#: Rows and bytes of an Arrow batch that a task works on at a time (a larger row forms a part alone).
PART_ROWS, PART_BYTES = 1000, 2 << 20
#: The same for tasks that bring equal rows of a part together before they are shuffled.
MERGED_ROWS, MERGED_BYTES = 2000, 4 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return it as read back.

    Later uses read the files instead of computing the rows again, and a lost
    executor costs only the files' next read.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_batches(spark: SparkSession) -> None:
    """Let Spark send texts to Python in batches of about the size of the parts that tasks work on.

    By default a batch has up to 64 MB, which the executor and the Python worker
    then hold at the same time. A limit set by the user stays.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if key not in spark.conf.getAll:
        spark.conf.set(key, str(MERGED_BYTES - MERGED_BYTES // 16))  # a batch ends with the row that passes the limit


def small_parts(
    batches: Iterator[pa.RecordBatch], most_rows: int = PART_ROWS, most_bytes: int = PART_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into parts of bounded size, so that what a task holds does not grow with them.

    After the last part, memory that the worker no longer uses goes back to the
    machine, as the worker stays alive and shares it with the executor's heap.
    """
    for batch in batches:
        rows = max(1, min(most_rows, most_bytes * batch.num_rows // max(1, batch.nbytes)))
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)
    batch = None
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def merged_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Larger parts, for tasks that add up or drop equal rows within each."""
    return small_parts(batches, MERGED_ROWS, MERGED_BYTES)


def text_blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of whole texts: (first row, end row, bytes, offsets).

    Null texts count as empty. Offsets start at 0 and have one more entry than
    the block has rows.
    """
    column = pc.fill_null(column, "").cast(pa.large_binary())
    n = len(column)
    if n == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        end = min(end, n)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end
