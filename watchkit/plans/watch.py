"""Jobs over the device watch histories and the item catalogue.

Each public function takes a session and the folder holding the tables
(``watch_features.parquet``, ``watch_catalog.parquet``) plus its own
parameters, and returns a DataFrame. Where a result can be stated in SQL, a
DuckDB query over the same tables sits next to the job as ``*_SQL``; the
tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchkit.operators import catalog as cat
from watchkit.operators import interactions as ix
from watchkit.operators import quality, sketches
from watchkit.operators.indexing import assign_row_index, checked_int
from watchkit.operators.evaluate import binary_metrics, clamp_binarize
from watchkit.operators.recommend import item_popularity, popular_unseen, popularity_scores
from watchkit.operators.split import holdout_split as split_rows
from watchkit.runtime import read_table, work_path
from watchkit.sources.files import catalog_snapshot
from watchkit.sources.sinks import empty_partition, write_partitioned_by_date, write_table
from watchkit.streaming.tables import VersionedTable

DEFAULT_DATE = 20260314
DEFAULT_SEED = 42
#: The device id many devices report when the real one is unavailable; it
#: has rows on every date, so it is the default device to look up.
PLACEHOLDER_IMEI = "000000000000000"


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watch_features")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watch_catalog")


def _snapshot_items(spark: SparkSession, data_dir: str, date: int) -> DataFrame:
    """``item_id, weight`` of one date's valid tokens.

    Item-level figures do not depend on user ids, so they skip the user
    numbering (and its checkpoint) and parse the date's rows directly.
    """
    return ix.parse_interactions(ix.snapshot(_features(spark, data_dir), date), [])


def _snapshot_users(spark: SparkSession, data_dir: str, date: int) -> DataFrame:
    """What each history of one date adds up to, without user ids."""
    return ix.user_weights(ix.snapshot(_features(spark, data_dir), date))


def _all_item_rows(features: DataFrame) -> DataFrame:
    """``stat_date, item_id`` per valid token of every date (no user ids needed)."""
    return ix.parse_interactions(features, ["stat_date"]).select("stat_date", "item_id")


# ---------------------------------------------------------------------------
# Scan, parse and index.
# ---------------------------------------------------------------------------

#: DuckDB: one date's interaction rows; the shared prefix of most checks below.
SNAPSHOT_INTERACTIONS_CTE = r"""
WITH snap AS (
    SELECT imei, feature, stat_date, load_ts,
           CAST(row_number() OVER (ORDER BY imei ASC NULLS FIRST, feature ASC NULLS FIRST) - 1 AS INTEGER) AS user_id
    FROM watch_features WHERE stat_date = 20260314
), tokens AS (
    SELECT user_id, unnest(list_filter(string_split(coalesce(feature, ''), ' '), lambda t: t <> '')) AS token
    FROM snap
), interactions AS (
    SELECT user_id,
           CAST(TRY_CAST(split_part(token, ':', 1) AS HUGEINT) AS INTEGER) AS item_id,
           TRY_CAST(split_part(token, ':', 2) AS DOUBLE) AS weight
    FROM tokens
    WHERE regexp_full_match(token, '[0-9]+:[+-]?[0-9]+(\.[0-9]+)?')
      AND length(ltrim(split_part(token, ':', 1), '0')) <= 10
      AND coalesce(TRY_CAST(nullif(ltrim(split_part(token, ':', 1), '0'), '') AS BIGINT), 0) <= 2147483647
), names AS (
    SELECT column_index, max(name) AS name FROM watch_catalog WHERE stat_date = 20260314 GROUP BY column_index
), item_counts AS (
    SELECT item_id, count(*) AS n FROM interactions GROUP BY item_id
), user_totals AS (
    SELECT user_id, sum(weight) AS total FROM interactions GROUP BY user_id
)
"""


def watch_snapshot_scan(spark: SparkSession, data_dir: str, date: int = DEFAULT_DATE) -> DataFrame:
    """One date's stored watch histories exactly as stored, late rows included."""
    return ix.snapshot(_features(spark, data_dir), date)


WATCH_SNAPSHOT_SCAN_SQL = "SELECT imei, feature, stat_date FROM watch_features WHERE stat_date = 20260314"


def snapshot_interactions(spark: SparkSession, data_dir: str, date: int = DEFAULT_DATE) -> DataFrame:
    """One date's histories as ``user_id, item_id, weight`` interaction rows.

    Users are stored rows numbered in (imei, feature) order; tokens are the
    non-empty space-separated pieces of ``feature``; malformed tokens are
    dropped (see :func:`feature_token_quarantine` for the list).
    """
    return ix.snapshot_interactions(_features(spark, data_dir), date)


SNAPSHOT_INTERACTIONS_SQL = SNAPSHOT_INTERACTIONS_CTE + "SELECT user_id, item_id, weight FROM interactions"


def feature_token_quarantine(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every malformed history token of every date, with its row and position.

    The quarantine is written as a Parquet table (to ``output`` or a fresh
    folder under the checkpoint folder) and returned as read back.
    """
    bad = ix.invalid_tokens(_features(spark, data_dir), ["stat_date", "imei"])
    path = output or work_path(spark, "feature_token_quarantine")
    write_table(bad.select("stat_date", "imei", F.col("position").cast("int"), "token"), path)
    return spark.read.parquet(path)


FEATURE_TOKEN_QUARANTINE_SQL = r"""
SELECT stat_date, imei, CAST(pos AS INTEGER) AS position, token
FROM (
    SELECT stat_date, imei,
           unnest(list_filter(string_split(coalesce(feature, ''), ' '), lambda t: t <> '')) AS token,
           unnest(range(1, len(list_filter(string_split(coalesce(feature, ''), ' '), lambda t: t <> '')) + 1)) AS pos
    FROM watch_features
)
WHERE NOT (regexp_full_match(token, '[0-9]+:[+-]?[0-9]+(\.[0-9]+)?')
      AND length(ltrim(split_part(token, ':', 1), '0')) <= 10
      AND coalesce(TRY_CAST(nullif(ltrim(split_part(token, ':', 1), '0'), '') AS BIGINT), 0) <= 2147483647)
"""


def device_index_dictionary(spark: SparkSession, data_dir: str, date: int = DEFAULT_DATE) -> DataFrame:
    """``imei -> user_id`` of one date; a repeated device keeps its last row's id."""
    users = ix.index_users(ix.snapshot(_features(spark, data_dir), date))
    return ix.device_dictionary(users).select("imei", "user_id")


DEVICE_INDEX_DICTIONARY_SQL = SNAPSHOT_INTERACTIONS_CTE + """
SELECT imei, max(user_id) AS user_id FROM snap WHERE imei IS NOT NULL GROUP BY imei
"""


# ---------------------------------------------------------------------------
# Profiles and rankings of one snapshot.
# ---------------------------------------------------------------------------


def interaction_summary(spark: SparkSession, data_dir: str, date: int = DEFAULT_DATE) -> DataFrame:
    """Rows, distinct users and distinct items of one snapshot."""
    return ix.interaction_summary(_snapshot_users(spark, data_dir, date), _snapshot_items(spark, data_dir, date))


INTERACTION_SUMMARY_SQL = SNAPSHOT_INTERACTIONS_CTE + """
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
FROM interactions
"""


def unit_total_users(spark: SparkSession, data_dir: str, date: int = DEFAULT_DATE, total: float = 1.0) -> DataFrame:
    """Users whose weights sum exactly to ``total``."""
    return ix.unit_total_users(_snapshot_users(spark, data_dir, date), total)


UNIT_TOTAL_USERS_SQL = SNAPSHOT_INTERACTIONS_CTE + "SELECT count(*) FILTER (WHERE total = 1.0) AS n FROM user_totals"


def unit_weight_users(spark: SparkSession, data_dir: str, date: int = DEFAULT_DATE, weight: float = 1.0) -> DataFrame:
    """Users with at least one interaction of exactly ``weight``."""
    return ix.unit_weight_users(_snapshot_users(spark, data_dir, date), weight)


UNIT_WEIGHT_USERS_SQL = SNAPSHOT_INTERACTIONS_CTE + (
    "SELECT count(DISTINCT user_id) AS n FROM interactions WHERE weight = 1.0"
)


def heavy_users(spark: SparkSession, data_dir: str, date: int = DEFAULT_DATE, above: float = 20.0) -> DataFrame:
    """Users whose summed weight is strictly above ``above``."""
    return ix.heavy_users(snapshot_interactions(spark, data_dir, date), above)


HEAVY_USERS_SQL = SNAPSHOT_INTERACTIONS_CTE + "SELECT user_id, total FROM user_totals WHERE total > 20.0"


def singleton_item_count(spark: SparkSession, data_dir: str, date: int = DEFAULT_DATE) -> DataFrame:
    """Items with exactly one interaction row."""
    return ix.singleton_item_count(_snapshot_items(spark, data_dir, date))


SINGLETON_ITEM_COUNT_SQL = SNAPSHOT_INTERACTIONS_CTE + "SELECT count(*) FILTER (WHERE n = 1) AS n FROM item_counts"


def long_tail_items(spark: SparkSession, data_dir: str, date: int = DEFAULT_DATE, below: int = 1910) -> DataFrame:
    """Items with fewer than ``below`` rows, rarest first."""
    return ix.long_tail_items(_snapshot_items(spark, data_dir, date), below)


LONG_TAIL_ITEMS_SQL = SNAPSHOT_INTERACTIONS_CTE + (
    "SELECT item_id, n FROM item_counts WHERE n < 1910 ORDER BY n, item_id"
)


def user_total_weight_histogram(spark: SparkSession, data_dir: str, date: int = DEFAULT_DATE) -> DataFrame:
    """How many users reach each summed weight."""
    return ix.user_total_histogram(_snapshot_users(spark, data_dir, date))


USER_TOTAL_WEIGHT_HISTOGRAM_SQL = SNAPSHOT_INTERACTIONS_CTE + (
    "SELECT total, count(*) AS n_users FROM user_totals GROUP BY total"
)


def snapshot_profile_report(spark: SparkSession, data_dir: str, date: int = DEFAULT_DATE) -> DataFrame:
    """Sizes, light and heavy users and rare items of one snapshot, in one row."""
    return ix.snapshot_profile(_snapshot_users(spark, data_dir, date), _snapshot_items(spark, data_dir, date))


SNAPSHOT_PROFILE_REPORT_SQL = SNAPSHOT_INTERACTIONS_CTE + """
SELECT (SELECT count(*) FROM interactions) AS n_rows,
       (SELECT count(*) FROM user_totals) AS n_users,
       (SELECT count(*) FROM item_counts) AS n_items,
       (SELECT count(*) FROM user_totals WHERE total = 1.0) AS unit_total_users,
       (SELECT count(DISTINCT user_id) FROM interactions WHERE weight = 1.0) AS unit_weight_users,
       (SELECT count(*) FROM user_totals WHERE total > 20.0) AS heavy_users,
       (SELECT count(*) FROM item_counts WHERE n = 1) AS singleton_items,
       (SELECT count(*) FROM item_counts WHERE n < 1910) AS long_tail_items
"""


def snapshot_top_items_named(spark: SparkSession, data_dir: str, date: int = DEFAULT_DATE, k: int = 100) -> DataFrame:
    """The k most-watched items of one date, by interaction rows, with names."""
    counts = ix.item_counts(_snapshot_items(spark, data_dir, date))
    top = ix.top_items(counts, k)
    named = cat.attach_names(top, cat.item_names(_catalog(spark, data_dir), date))
    return named.select(F.col("rank").cast("int"), "item_id", "name", "n")


SNAPSHOT_TOP_ITEMS_NAMED_SQL = SNAPSHOT_INTERACTIONS_CTE + """
SELECT CAST(rank AS INTEGER) AS rank, item_id, name, n FROM (
    SELECT c.item_id, c.n, nm.name, row_number() OVER (ORDER BY c.n DESC, c.item_id) AS rank
    FROM item_counts c LEFT JOIN names nm ON nm.column_index = c.item_id
) WHERE rank <= 100
"""


def item_popularity_named(spark: SparkSession, data_dir: str, date: int = DEFAULT_DATE) -> DataFrame:
    """Every item of one date with its row count, name and popularity rank.

    The ranking is one global order over the items of a date; the item count
    is bounded by the catalogue, not by the interactions.
    """
    counts = ix.item_counts(_snapshot_items(spark, data_dir, date))
    # Ranks come from the distributed row numbering, not a single-task window.
    ranked = assign_row_index(counts, [F.desc("n"), F.asc("item_id")], "_r").withColumn("rank", F.col("_r") + 1)
    named = cat.attach_names(ranked, cat.item_names(_catalog(spark, data_dir), date))
    return named.select("item_id", "name", "n", F.col("rank").cast("int"))


ITEM_POPULARITY_NAMED_SQL = SNAPSHOT_INTERACTIONS_CTE + """
SELECT c.item_id, nm.name, c.n, CAST(row_number() OVER (ORDER BY c.n DESC, c.item_id) AS INTEGER) AS rank
FROM item_counts c LEFT JOIN names nm ON nm.column_index = c.item_id
"""


def user_top_watched_named(spark: SparkSession, data_dir: str, date: int = DEFAULT_DATE, k: int = 10) -> DataFrame:
    """Each user's k heaviest interactions (ties by item id), with names."""
    inter = snapshot_interactions(spark, data_dir, date)
    w = Window.partitionBy("user_id").orderBy(F.desc("weight"), F.asc("item_id"))
    top = inter.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    named = cat.attach_names(top, cat.item_names(_catalog(spark, data_dir), date))
    return named.select("user_id", F.col("rank").cast("int"), "item_id", "name", "weight")


USER_TOP_WATCHED_NAMED_SQL = SNAPSHOT_INTERACTIONS_CTE + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, name, weight FROM (
    SELECT i.user_id, i.item_id, i.weight, nm.name,
           row_number() OVER (PARTITION BY i.user_id ORDER BY i.weight DESC, i.item_id) AS rank
    FROM interactions i LEFT JOIN names nm ON nm.column_index = i.item_id
) WHERE rank <= 10
"""


# ---------------------------------------------------------------------------
# Every date at once.
# ---------------------------------------------------------------------------


def per_date_top_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most-watched items of every date (ties by smaller item id)."""
    rows = _all_item_rows(_features(spark, data_dir))
    counts = rows.groupBy("stat_date", "item_id").agg(F.count(F.lit(1)).alias("n"))
    top = ix.top_items(counts, k, partition_by=["stat_date"])
    return top.select("stat_date", F.col("rank").cast("int"), "item_id", "n")


PER_DATE_ITEMS_CTE = r"""
WITH tokens AS (
    SELECT stat_date, unnest(list_filter(string_split(coalesce(feature, ''), ' '), lambda t: t <> '')) AS token
    FROM watch_features
), items AS (
    SELECT stat_date, CAST(TRY_CAST(split_part(token, ':', 1) AS HUGEINT) AS INTEGER) AS item_id
    FROM tokens
    WHERE regexp_full_match(token, '[0-9]+:[+-]?[0-9]+(\.[0-9]+)?')
      AND length(ltrim(split_part(token, ':', 1), '0')) <= 10
      AND coalesce(TRY_CAST(nullif(ltrim(split_part(token, ':', 1), '0'), '') AS BIGINT), 0) <= 2147483647
)
"""

PER_DATE_TOP_ITEMS_SQL = PER_DATE_ITEMS_CTE + """
SELECT stat_date, CAST(rank AS INTEGER) AS rank, item_id, n FROM (
    SELECT stat_date, item_id, n, row_number() OVER (PARTITION BY stat_date ORDER BY n DESC, item_id) AS rank
    FROM (SELECT stat_date, item_id, count(*) AS n FROM items GROUP BY 1, 2)
) WHERE rank <= 10
"""


def daily_interaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: stored rows, interactions, users, items, malformed tokens, devices."""
    features = _features(spark, data_dir)
    return quality.daily_profile(features, _all_item_rows(features))


DAILY_INTERACTION_PROFILE_SQL = r"""
WITH rows AS (
    SELECT stat_date, imei, list_filter(string_split(coalesce(feature, ''), ' '), lambda t: t <> '') AS toks
    FROM watch_features
), flagged AS (
    SELECT stat_date, imei,
           len(list_filter(toks, lambda t: regexp_full_match(t, '[0-9]+:[+-]?[0-9]+(\.[0-9]+)?')
               AND length(ltrim(split_part(t, ':', 1), '0')) <= 10
               AND coalesce(TRY_CAST(nullif(ltrim(split_part(t, ':', 1), '0'), '') AS BIGINT), 0) <= 2147483647)) AS n_valid,
           len(toks) AS n_tok
    FROM rows
), items AS (
    SELECT stat_date, CAST(TRY_CAST(split_part(token, ':', 1) AS HUGEINT) AS INTEGER) AS item_id
    FROM (SELECT stat_date, unnest(toks) AS token FROM rows)
    WHERE regexp_full_match(token, '[0-9]+:[+-]?[0-9]+(\.[0-9]+)?')
      AND length(ltrim(split_part(token, ':', 1), '0')) <= 10
      AND coalesce(TRY_CAST(nullif(ltrim(split_part(token, ':', 1), '0'), '') AS BIGINT), 0) <= 2147483647
)
SELECT f.stat_date, count(*) AS n_stored, CAST(sum(n_valid) AS BIGINT) AS n_rows,
       count(*) FILTER (WHERE n_valid > 0) AS n_users,
       coalesce((SELECT count(DISTINCT item_id) FROM items i WHERE i.stat_date = f.stat_date), 0) AS n_items,
       CAST(sum(n_tok - n_valid) AS BIGINT) AS n_invalid, count(DISTINCT imei) AS n_devices
FROM flagged f GROUP BY f.stat_date
"""


def catalog_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction counts of items missing from the same date's catalogue."""
    rows = _all_item_rows(_features(spark, data_dir))
    return cat.coverage_gaps(rows, _catalog(spark, data_dir)).select("stat_date", "item_id", "n")


CATALOG_COVERAGE_GAPS_SQL = PER_DATE_ITEMS_CTE + """
SELECT stat_date, item_id, count(*) AS n FROM items i
WHERE NOT EXISTS (SELECT 1 FROM watch_catalog c WHERE c.stat_date = i.stat_date AND c.column_index = i.item_id)
GROUP BY stat_date, item_id
"""


def catalog_index_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue indexes listed twice or more in one date, with their distinct names."""
    return cat.index_conflicts(_catalog(spark, data_dir))


CATALOG_INDEX_CONFLICTS_SQL = """
SELECT stat_date, column_index, count(*) AS n_rows, count(DISTINCT name) AS n_names
FROM watch_catalog GROUP BY stat_date, column_index HAVING count(*) >= 2
"""


def catalog_table_snapshot(
    spark: SparkSession,
    table: str,
    date: int = DEFAULT_DATE,
    columns: Sequence[str] = ("column_index", "name", "code"),
) -> DataFrame:
    """Chosen columns of one date of an item catalogue kept as a catalog table.

    The table is partitioned by stat_date, so the date filter prunes the
    scan to that date's files; only the chosen columns are read.
    """
    return catalog_snapshot(spark, table, list(columns), date)


def catalog_current_names(
    spark: SparkSession, data_dir: str, output: str | None = None, dates: Sequence[int] | None = None
) -> DataFrame:
    """Merge daily catalogue snapshots, date by date, into one stored dictionary.

    Each date (every date, or only ``dates``) is reduced to one entry per
    index and upserted into the dictionary stored at ``output``, if there is
    one already: a new date costs one merge, and a repeated one changes
    nothing. Every merge writes a new Parquet version, so a failed merge never
    leaves a half-written table. The list of dates is collected to drive the
    loop; it is one value per date.
    """
    catalog = _catalog(spark, data_dir)
    if dates is not None:
        catalog = catalog.where(F.col("stat_date").isin([int(d) for d in dates]))
    table = VersionedTable(spark, output or work_path(spark, "catalog_current_names"), cat.ENTRY_SCHEMA)
    newest = table.latest_id()
    version = 0 if newest is None else newest + 1
    for (date,) in catalog.select("stat_date").distinct().orderBy("stat_date").collect():
        table.merge(version, cat.day_entries(catalog, date), cat.merge_entries)
        version += 1
    return table.latest()


CATALOG_CURRENT_NAMES_SQL = """
WITH span AS (
    SELECT column_index, min(stat_date) AS first_date, max(stat_date) AS last_date FROM watch_catalog GROUP BY column_index
)
SELECT s.column_index, max(c.code) AS code, max(c.name) AS name, s.first_date, s.last_date
FROM span s JOIN watch_catalog c ON c.column_index = s.column_index AND c.stat_date = s.last_date
GROUP BY s.column_index, s.first_date, s.last_date
"""


def duplicate_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: stored rows, exact repeats and devices with several distinct rows."""
    return quality.duplicate_rows(_features(spark, data_dir))


DUPLICATE_SNAPSHOT_ROWS_SQL = """
WITH d AS (SELECT imei, feature, stat_date, load_ts, count(*) AS copies FROM watch_features GROUP BY ALL)
SELECT stat_date, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(sum(copies) - count(*) AS BIGINT) AS n_exact_repeats,
       (SELECT count(*) FROM (SELECT imei FROM d d2 WHERE d2.stat_date = d.stat_date AND imei IS NOT NULL
                              GROUP BY imei HAVING count(*) >= 2)) AS n_repeated_devices
FROM d GROUP BY stat_date
"""


def late_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: stored rows, rows loaded two or more days late, largest delay in hours."""
    return quality.late_rows(_features(spark, data_dir))


LATE_SNAPSHOT_ROWS_SQL = """
SELECT stat_date, count(*) AS n_rows,
       count(*) FILTER (WHERE load_ts >= strptime(CAST(stat_date AS VARCHAR), '%Y%m%d') + INTERVAL 2 DAY) AS n_late,
       max(epoch_us(load_ts) - epoch_us(strptime(CAST(stat_date AS VARCHAR), '%Y%m%d') + INTERVAL 1 DAY)) / 3.6e9
           AS max_delay_hours
FROM watch_features GROUP BY stat_date
"""


def approx_distinct_devices_per_date(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per date (HyperLogLog++, 1% standard error)."""
    est = sketches.approx_distinct_per_group(_features(spark, data_dir), "stat_date", "imei", rsd)
    return est.select("stat_date", F.col("approx_count").alias("approx_devices"))


def approx_item_count_quantiles(
    spark: SparkSession, data_dir: str, date: int = DEFAULT_DATE, qs: Sequence[float] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Approximate quantiles of rows per item in one snapshot."""
    counts = ix.item_counts(_snapshot_items(spark, data_dir, date))
    return sketches.approx_quantiles(counts, "n", qs).select("q", F.col("value").cast("bigint"))


def approx_heavy_hitter_items(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Items holding at least ``share`` of the interactions of all dates together."""
    rows = _all_item_rows(_features(spark, data_dir))
    return sketches.heavy_hitters(rows, "item_id", share).select("item_id", F.col("est_n").cast("bigint"))


# ---------------------------------------------------------------------------
# Lookups.
# ---------------------------------------------------------------------------


def device_history_lookup(spark: SparkSession, data_dir: str, imei: str = PLACEHOLDER_IMEI) -> DataFrame:
    """All valid interactions of one device string across every date.

    The device predicate is pushed to the Parquet scan.
    """
    rows = _features(spark, data_dir).where(F.col("imei") == F.lit(imei))
    return ix.parse_interactions(rows, ["stat_date", "load_ts"])


DEVICE_HISTORY_LOOKUP_SQL = r"""
SELECT stat_date, load_ts, CAST(TRY_CAST(split_part(token, ':', 1) AS HUGEINT) AS INTEGER) AS item_id,
       TRY_CAST(split_part(token, ':', 2) AS DOUBLE) AS weight
FROM (SELECT stat_date, load_ts, unnest(list_filter(string_split(coalesce(feature, ''), ' '), lambda t: t <> '')) AS token
      FROM watch_features WHERE imei = '000000000000000')
WHERE regexp_full_match(token, '[0-9]+:[+-]?[0-9]+(\.[0-9]+)?')
  AND length(ltrim(split_part(token, ':', 1), '0')) <= 10
  AND coalesce(TRY_CAST(nullif(ltrim(split_part(token, ':', 1), '0'), '') AS BIGINT), 0) <= 2147483647
"""


# ---------------------------------------------------------------------------
# Train/test split and the popularity stand-in model.
# ---------------------------------------------------------------------------


def holdout_split(spark: SparkSession, data_dir: str, date: int = DEFAULT_DATE, seed: int = DEFAULT_SEED) -> DataFrame:
    """One date's interactions, each marked 'train' (80%) or 'test' by a key hash."""
    return split_rows(snapshot_interactions(spark, data_dir, date), seed)


HOLDOUT_SPLIT_SQL = SNAPSHOT_INTERACTIONS_CTE + """
SELECT user_id, item_id, weight,
       CASE WHEN ('x' || substr(md5('42:' || user_id || ':' || item_id), 1, 8))::BIT::UBIGINT / 4294967296.0 < 0.8
            THEN 'train' ELSE 'test' END AS split
FROM interactions
"""


def heldout_pairs_for_users(
    spark: SparkSession,
    data_dir: str,
    users: Sequence[int] | None = None,
    date: int = DEFAULT_DATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Held-out rows of the listed users (all users when no list is given).

    The list becomes a small table joined with a left-semi join, so a user
    listed twice counts once and an unknown user yields nothing.
    """
    test = holdout_split(spark, data_dir, date, seed).where(F.col("split") == "test")
    if users is not None:
        wanted = spark.createDataFrame([(int(u),) for u in users], "user_id int").distinct()
        test = test.join(F.broadcast(wanted), "user_id", "left_semi")
    return test.select("item_id", "user_id")


HELDOUT_PAIRS_FOR_USERS_SQL = SNAPSHOT_INTERACTIONS_CTE + """
SELECT item_id, user_id FROM interactions
WHERE ('x' || substr(md5('42:' || user_id || ':' || item_id), 1, 8))::BIT::UBIGINT / 4294967296.0 >= 0.8
"""


def user_history_names(
    spark: SparkSession,
    data_dir: str,
    users: Sequence[int] | None = None,
    part: str = "all",
    date: int = DEFAULT_DATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """The named watch history of the listed users, all of it or its held-out part."""
    if part not in ("all", "test"):
        raise ValueError("part must be 'all' or 'test'")
    rows = holdout_split(spark, data_dir, date, seed)
    if part == "test":
        rows = rows.where(F.col("split") == "test")
    if users is not None:
        wanted = spark.createDataFrame([(int(u),) for u in users], "user_id int").distinct()
        rows = rows.join(F.broadcast(wanted), "user_id", "left_semi")
    named = cat.attach_names(rows, cat.item_names(_catalog(spark, data_dir), date))
    return named.select("user_id", "item_id", "name", "weight")


USER_HISTORY_NAMES_SQL = SNAPSHOT_INTERACTIONS_CTE + """
SELECT i.user_id, i.item_id, nm.name, i.weight FROM interactions i LEFT JOIN names nm ON nm.column_index = i.item_id
"""


def _split_frames(spark: SparkSession, data_dir: str, date: int, seed: int):
    rows = holdout_split(spark, data_dir, date, seed)
    return rows, rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def popular_unseen_items(
    spark: SparkSession, data_dir: str, date: int = DEFAULT_DATE, seed: int = DEFAULT_SEED, k: int = 10
) -> DataFrame:
    """Per user, the k most popular training items the user has not seen."""
    rows, train, _ = _split_frames(spark, data_dir, date, seed)
    return popular_unseen(rows, item_popularity(train), k)


POPULAR_UNSEEN_ITEMS_SQL = SNAPSHOT_INTERACTIONS_CTE + """
, split AS (
    SELECT *, ('x' || substr(md5('42:' || user_id || ':' || item_id), 1, 8))::BIT::UBIGINT / 4294967296.0 < 0.8 AS is_train
    FROM interactions
), pop AS (SELECT item_id, count(*) AS pop FROM split WHERE is_train GROUP BY item_id)
, users AS (SELECT DISTINCT user_id FROM interactions)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM (
    SELECT u.user_id, p.item_id, p.pop AS score,
           row_number() OVER (PARTITION BY u.user_id ORDER BY p.pop DESC, p.item_id) AS rank
    FROM users u JOIN pop p ON true
    WHERE NOT EXISTS (SELECT 1 FROM interactions s WHERE s.user_id = u.user_id AND s.item_id = p.item_id)
) WHERE rank <= 10
"""


def popularity_scored_heldout(
    spark: SparkSession, data_dir: str, date: int = DEFAULT_DATE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Held-out rows scored by item popularity, clamped to [0, 1] and binarized at 0.5."""
    _, train, test = _split_frames(spark, data_dir, date, seed)
    scored = popularity_scores(test, item_popularity(train))
    return clamp_binarize(scored).select("user_id", "item_id", "score", "clamped", "predicted", "label")


POPULARITY_SCORED_HELDOUT_SQL = SNAPSHOT_INTERACTIONS_CTE + """
, split AS (
    SELECT *, ('x' || substr(md5('42:' || user_id || ':' || item_id), 1, 8))::BIT::UBIGINT / 4294967296.0 < 0.8 AS is_train
    FROM interactions
), pop AS (SELECT item_id, count(*) AS pop FROM split WHERE is_train GROUP BY item_id)
, scored AS (
    SELECT t.user_id, t.item_id, 2.0 * p.pop / (SELECT max(pop) FROM pop) AS score, t.weight AS label
    FROM split t JOIN pop p ON p.item_id = t.item_id WHERE NOT t.is_train
)
SELECT user_id, item_id, score, least(greatest(score, 0.0), 1.0) AS clamped,
       CAST(CASE WHEN least(greatest(score, 0.0), 1.0) > 0.5 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS predicted, label
FROM scored
"""


def popularity_binary_metrics(
    spark: SparkSession, data_dir: str, date: int = DEFAULT_DATE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Error, exact matches and curve areas of the popularity stand-in on held-out rows."""
    return binary_metrics(popularity_scored_heldout(spark, data_dir, date, seed))


# ---------------------------------------------------------------------------
# Writing every date's interactions.
# ---------------------------------------------------------------------------


def snapshot_interactions_table_write(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dates: Sequence[int] | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Write interactions of every date (or only ``dates``) to a date-partitioned table.

    Users are numbered within each date exactly as for one snapshot. Dynamic
    partition overwrite replaces only the dates being written, so rerunning
    a date leaves the others untouched; a rerun date without a valid token
    ends up empty. Malformed tokens of the written dates go to a quarantine
    table. Returns the rows written in this run, per date that has any.
    """
    features = _features(spark, data_dir)
    if dates is not None:
        features = features.where(F.col("stat_date").isin([int(d) for d in dates]))
    path = output or work_path(spark, "snapshot_interactions")
    rows = features.select("imei", "feature", "stat_date")
    order = [F.col("stat_date").asc(), *ix.user_order()]
    indexed = assign_row_index(rows, order, "_g")
    starts = indexed.groupBy("stat_date").agg(F.min("_g").alias("_start"))
    users = indexed.join(F.broadcast(starts), "stat_date").withColumn(
        "user_id", checked_int(F.col("_g") - F.col("_start"), "user_id")
    )
    inter = ix.parse_interactions(users, ["stat_date", "user_id"])
    inter = inter.select("user_id", "item_id", "weight", "stat_date")
    write_partitioned_by_date(inter, path)
    asked = dates if dates is not None else [r[0] for r in features.select("stat_date").distinct().collect()]
    filled = {r[0] for r in ix.rows_with_items(features).select("stat_date").distinct().collect()}
    for date in {int(d) for d in asked} - filled:
        empty_partition(inter, path, date)
    bad = ix.invalid_tokens(features, ["stat_date", "imei"])
    write_table(bad, quarantine or work_path(spark, "snapshot_token_quarantine"))
    written = spark.read.schema(inter.schema).parquet(path).where(F.col("stat_date").isin(sorted(filled)))
    return written.groupBy("stat_date").agg(F.count(F.lit(1)).alias("n_rows"))


SNAPSHOT_INTERACTIONS_TABLE_WRITE_SQL = PER_DATE_ITEMS_CTE + (
    "SELECT stat_date, count(*) AS n_rows FROM items GROUP BY stat_date"
)
