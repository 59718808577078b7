"""Stream sources over stored tables, and result tables merged batch by batch.

A streaming job here reads a table folder (or a single Parquet file) with
the file stream source, processes each micro-batch with ``foreachBatch`` and
merges it into a stored result table. Each merge writes a new version of
the table, named by the batch id, computed from the previous version and
the batch. Re-running a batch after a failure (Structured Streaming replays
an uncommitted batch with the same data) rewrites the same version from the
same inputs, so a restart from the checkpoint neither loses nor repeats
rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def _stream_path(path: str) -> str:
    """A glob matching ``path``; the file source needs a folder or a glob, not a file."""
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder of files, or one file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(_stream_path(path))


class VersionedTable:
    """A result table stored as one Parquet version per merged batch.

    ``merge(batch_id, updates, combine)`` writes version ``batch_id`` as
    ``combine(previous, updates)``; ``previous`` is version ``batch_id - 1``
    (``None`` for the first batch). Versions are complete tables, so readers
    always see a committed state.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def version_path(self, batch_id: int) -> str:
        return f"{self.path}/v{batch_id:010d}"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))

    def previous(self, batch_id: int) -> DataFrame | None:
        if batch_id <= 0:
            return None
        path = self.version_path(batch_id - 1)
        if not self._exists(path):
            raise RuntimeError(f"version {batch_id - 1} of {self.path} is missing")
        return self.spark.read.schema(self.schema).parquet(path)

    def merge(self, batch_id: int, updates: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        merged = combine(self.previous(batch_id), updates)
        merged.write.mode("overwrite").parquet(self.version_path(batch_id))

    def latest_id(self) -> int | None:
        """The batch id of the newest committed version, if there is one."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return None
        names = [s.getPath().getName() for s in fs.listStatus(hpath)]
        ids = sorted((int(name[1:]) for name in names if name.startswith("v")), reverse=True)
        return next((i for i in ids if self._exists(self.version_path(i))), None)

    def latest(self) -> DataFrame:
        """The newest committed version (an empty table if nothing was merged)."""
        newest = self.latest_id()
        if newest is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.version_path(newest))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and re-raise its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


class PartitionedVersionedTable:
    """A result table whose partitions are versioned separately.

    Batch ``B`` writes ``{path}/batch=B/{partition}=v`` only for the
    partition values ``v`` present in its updates, computed from the newest
    earlier version of each of those partitions. Untouched partitions are
    never rewritten, so the cost of a batch follows the partitions it
    touches (for watch histories: the current date plus a few late ones),
    not the size of the whole table. Replaying a batch rewrites the same
    folders from the same inputs.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition: str = "stat_date"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition = partition

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self, before: int | None = None) -> dict[str, tuple[int, str]]:
        """``{partition value: (batch, folder)}`` of the newest committed version."""
        jvm, fs = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        newest: dict[str, tuple[int, str]] = {}
        if not fs.exists(root):
            return newest
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not name.startswith("batch="):
                continue
            batch = int(name.split("=", 1)[1])
            folder = f"{self.path}/{name}"
            if (before is not None and batch >= before) or not fs.exists(jvm.org.apache.hadoop.fs.Path(folder + "/_SUCCESS")):
                continue
            for part in fs.listStatus(status.getPath()):
                pname = part.getPath().getName()
                if pname.startswith(self.partition + "="):
                    value = pname.split("=", 1)[1]
                    if value not in newest or newest[value][0] < batch:
                        newest[value] = (batch, f"{folder}/{pname}")
        return newest

    def _read(self, versions: dict[str, tuple[int, str]], values: list[str] | None = None) -> DataFrame | None:
        paths = [p for v, (_, p) in sorted(versions.items()) if values is None or v in values]
        if not paths:
            return None
        cols = [c.strip().split(" ")[0] for c in self.schema.split(",")]
        df = self.spark.read.option("basePath", self.path).parquet(*paths)
        return df.select(*cols).to(self.spark.createDataFrame([], self.schema).schema)

    def merge(self, batch_id: int, updates: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        touched = [str(r[0]) for r in updates.select(self.partition).distinct().collect()]
        if not touched:
            return
        previous = self._read(self._versions(before=batch_id), touched)
        merged = combine(previous, updates)
        merged.write.mode("overwrite").partitionBy(self.partition).parquet(f"{self.path}/batch={batch_id:010d}")

    def latest(self) -> DataFrame:
        """Every partition at its newest committed version."""
        current = self._read(self._versions())
        return current if current is not None else self.spark.createDataFrame([], self.schema)
