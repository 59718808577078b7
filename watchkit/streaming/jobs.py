"""Streaming jobs: running counts and upserts over tables that keep growing.

Every job reads its table with the file stream source, checkpoints its
progress in ``checkpoint`` and keeps its result in a stored table that is
merged batch by batch (see :class:`VersionedTable`; tables keyed by date
rewrite only the dates a batch touches, see
:class:`PartitionedVersionedTable`). Run with the
``availableNow`` trigger each job processes whatever has arrived and stops;
run again with the same folders it resumes where it stopped.

Each job takes ``source`` (the table's files) and ``state`` (a folder for
the checkpoint and result tables); the ``(spark, data_dir)`` entry points
below pick fresh folders under the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchkit.operators import interactions as ix
from watchkit.plans.logs import LOG_KEYWORD_LINE_COUNTS_SQL
from watchkit.plans.ratings import MOST_ACTIVE_RATERS_REPORT_SQL
from watchkit.plans.watch import PER_DATE_ITEMS_CTE
from watchkit.runtime import work_path
from watchkit.sources import ratings
from watchkit.streaming.tables import PartitionedVersionedTable, VersionedTable, read_stream, run_to_end

COUNTS_BY_DATE_ITEM = "stat_date int, item_id int, n bigint"
LATEST_FEATURES = "imei string, stat_date int, feature string, load_ts timestamp_ntz"
KEYWORD_COUNTS = "keyword string, n bigint"
RATER_COUNTS = "fromUserId bigint, ct bigint"


def _add_counts(keys: list[str]):
    """Combine step that adds batch counts ``n`` to stored counts by ``keys``."""

    def combine(previous: DataFrame | None, updates: DataFrame) -> DataFrame:
        if previous is None:
            return updates
        both = previous.unionByName(updates)
        return both.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("n"))

    return combine


def _start(stream: DataFrame, handler, checkpoint: str, trigger_once: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


# ---------------------------------------------------------------------------
# Running interaction counts per (date, item).
# ---------------------------------------------------------------------------


def run_snapshot_item_counts(
    spark: SparkSession, source: str, state: str, max_files_per_trigger: int | None = None
) -> PartitionedVersionedTable:
    """Keep ``n`` per (stat_date, item_id): valid tokens in rows of that date.

    Every batch is parsed (tokens as for one snapshot), counted per key with
    partial aggregation, and added to the stored counts. Late rows count
    whatever their delay.
    """
    schema = spark.read.parquet(source).schema
    table = PartitionedVersionedTable(spark, f"{state}/result", COUNTS_BY_DATE_ITEM)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = ix.parse_interactions(batch, ["stat_date"])
        counts = rows.groupBy("stat_date", "item_id").agg(F.count(F.lit(1)).alias("n"))
        table.merge(batch_id, counts, _add_counts(["stat_date", "item_id"]))

    stream = read_stream(spark, source, schema, max_files_per_trigger)
    run_to_end(_start(stream, handle, f"{state}/checkpoint"))
    return table


def stream_snapshot_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running (date, item) interaction counts after the whole table has streamed in."""
    table = run_snapshot_item_counts(spark, f"{data_dir}/watch_features.parquet", work_path(spark, "stream_item_counts"))
    return table.latest()


#: DuckDB: the same counts over the whole table at once.
STREAM_SNAPSHOT_ITEM_COUNTS_SQL = PER_DATE_ITEMS_CTE + (
    "SELECT stat_date, item_id, count(*) AS n FROM items GROUP BY stat_date, item_id"
)


# ---------------------------------------------------------------------------
# Latest history per (device, date).
# ---------------------------------------------------------------------------


def _keep_latest(previous: DataFrame | None, updates: DataFrame) -> DataFrame:
    """One row per (imei, stat_date): greatest load_ts, then greatest feature (null lowest)."""
    rows = updates if previous is None else previous.unionByName(updates)
    best = rows.groupBy("imei", "stat_date").agg(F.max(F.struct("load_ts", "feature")).alias("_w"))
    return best.select("imei", "stat_date", F.col("_w.feature").alias("feature"), F.col("_w.load_ts").alias("load_ts"))


def run_latest_device_features(
    spark: SparkSession, source: str, state: str, max_files_per_trigger: int | None = None
) -> PartitionedVersionedTable:
    """Upsert streamed histories into a table keyed by (imei, stat_date).

    A row replaces the stored one when its load_ts is greater, or equal with
    a greater feature. The rule is a maximum, so the final table is the same
    for any batch sizes or arrival order. Rows with a null imei are skipped.
    """
    schema = spark.read.parquet(source).schema
    table = PartitionedVersionedTable(spark, f"{state}/result", LATEST_FEATURES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("imei").isNotNull()).select("imei", "stat_date", "feature", "load_ts")
        table.merge(batch_id, _keep_latest(None, rows), _keep_latest)

    stream = read_stream(spark, source, schema, max_files_per_trigger)
    run_to_end(_start(stream, handle, f"{state}/checkpoint"))
    return table


def stream_latest_device_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest history per (device, date) after the whole table has streamed in."""
    table = run_latest_device_features(
        spark, f"{data_dir}/watch_features.parquet", work_path(spark, "stream_latest_features")
    )
    return table.latest()


#: DuckDB: the winning row per key over the whole table.
STREAM_LATEST_DEVICE_FEATURES_SQL = """
SELECT imei, stat_date, feature, load_ts FROM (
    SELECT imei, stat_date, feature, load_ts,
           row_number() OVER (PARTITION BY imei, stat_date ORDER BY load_ts DESC, feature DESC NULLS LAST) AS r
    FROM watch_features WHERE imei IS NOT NULL
) WHERE r = 1
"""


# ---------------------------------------------------------------------------
# Keyword line counts over the log.
# ---------------------------------------------------------------------------


def run_log_keyword_counts(
    spark: SparkSession,
    source: str,
    state: str,
    keywords: Sequence[str] = ("a", "b"),
    max_files_per_trigger: int | None = None,
) -> VersionedTable:
    """Keep, per keyword, the number of lines containing it (once per line)."""
    unique = list(dict.fromkeys(keywords))
    schema = spark.read.parquet(source).schema
    table = VersionedTable(spark, f"{state}/result", KEYWORD_COUNTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.agg(*[F.count_if(F.col("line").contains(F.lit(k))).alias(f"k{i}") for i, k in enumerate(unique)])
        pairs = F.array(*[F.struct(F.lit(k).alias("keyword"), F.col(f"k{i}").alias("n")) for i, k in enumerate(unique)])
        table.merge(batch_id, counts.select(F.inline(pairs)), _add_counts(["keyword"]))

    stream = read_stream(spark, source, schema, max_files_per_trigger)
    run_to_end(_start(stream, handle, f"{state}/checkpoint"))
    return table


def stream_log_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword line counts after the whole log has streamed in."""
    table = run_log_keyword_counts(spark, f"{data_dir}/app_log_lines.parquet", work_path(spark, "stream_log_keywords"))
    return table.latest()


#: DuckDB: the same counts over the whole log at once.
STREAM_LOG_KEYWORD_COUNTS_SQL = LOG_KEYWORD_LINE_COUNTS_SQL


# ---------------------------------------------------------------------------
# Ratings per rater, with a per-batch quarantine.
# ---------------------------------------------------------------------------


def run_rating_activity(
    spark: SparkSession, source: str, state: str, max_files_per_trigger: int | None = None
) -> VersionedTable:
    """Keep ``ct`` per rater over streamed rating lines.

    Each batch's invalid lines are written to ``{state}/quarantine/batch=N``
    (overwritten if the batch is replayed), and its valid rows are counted
    and added to the stored counts.
    """
    schema = spark.read.parquet(source).schema
    table = VersionedTable(spark, f"{state}/result", RATER_COUNTS)

    def combine(previous: DataFrame | None, updates: DataFrame) -> DataFrame:
        if previous is None:
            return updates
        return previous.unionByName(updates).groupBy("fromUserId").agg(F.sum("ct").cast("bigint").alias("ct"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = ratings.classify_rating_lines(batch).persist()
        try:
            ratings.rejected_lines(classified).write.mode("overwrite").parquet(f"{state}/quarantine/batch={batch_id}")
            counts = ratings.typed_ratings(classified).groupBy("fromUserId").agg(F.count(F.lit(1)).alias("ct"))
            table.merge(batch_id, counts, combine)
        finally:
            classified.unpersist()

    stream = read_stream(spark, source, schema, max_files_per_trigger)
    run_to_end(_start(stream, handle, f"{state}/checkpoint"))
    return table


def top_raters(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k raters with the highest ``ct``, ties by smaller id."""
    return counts.orderBy(F.desc("ct"), F.asc("fromUserId")).limit(k)


def stream_rating_activity_top(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most active raters after all rating lines have streamed in."""
    table = run_rating_activity(spark, f"{data_dir}/rating_lines.parquet", work_path(spark, "stream_rater_activity"))
    return top_raters(table.latest(), k)


#: DuckDB: the ten most active raters over all lines at once.
STREAM_RATING_ACTIVITY_TOP_SQL = MOST_ACTIVE_RATERS_REPORT_SQL


# ---------------------------------------------------------------------------
# Per-date item counts closed by a watermark.
# ---------------------------------------------------------------------------


def run_daily_item_counts_watermarked(
    spark: SparkSession,
    source: str,
    state: str,
    lateness: str = "2 days",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-date item counts that close each date after ``lateness``.

    The event time of a row is 00:00 of its stat_date. The watermark trails
    the newest date seen by ``lateness``; a date's counts are emitted once,
    when the watermark passes the end of the date, and rows of a date older
    than the watermark are dropped. Emitted counts are appended to
    ``{state}/result``.
    """
    schema = spark.read.parquet(source).schema
    stream = read_stream(spark, source, schema, max_files_per_trigger)
    timed = stream.withColumn(
        "event_time", F.to_timestamp(F.col("stat_date").cast("string"), "yyyyMMdd")
    ).withWatermark("event_time", lateness)
    rows = ix.parse_interactions(timed, ["event_time", "stat_date"])
    counts = rows.groupBy(F.window("event_time", "1 day"), "stat_date", "item_id").agg(F.count(F.lit(1)).alias("n"))
    out = counts.select("stat_date", "item_id", "n")
    query = (
        out.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{state}/result")
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return spark.read.schema(COUNTS_BY_DATE_ITEM).parquet(f"{state}/result")


def stream_daily_item_counts_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed per-date item counts after the whole table has streamed in."""
    return run_daily_item_counts_watermarked(
        spark, f"{data_dir}/watch_features.parquet", work_path(spark, "stream_daily_item_counts")
    )
