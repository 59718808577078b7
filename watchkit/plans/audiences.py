"""Jobs about who watches what together, and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchkit.operators import audiences
from watchkit.operators import catalog as cat
from watchkit.operators import interactions as ix
from watchkit.plans.watch import DEFAULT_DATE, SNAPSHOT_INTERACTIONS_CTE
from watchkit.runtime import read_table


def co_watched_items_named(spark: SparkSession, data_dir: str, date: int = DEFAULT_DATE, k: int = 10) -> DataFrame:
    """For every item of one date, the k items whose users overlap most with its own, with names."""
    sets = audiences.item_sets(ix.snapshot(read_table(spark, data_dir, "watch_features"), date))
    names = cat.item_names(read_table(spark, data_dir, "watch_catalog"), date)
    similar = cat.attach_names(audiences.similar_audiences(sets, k), names, "other_item_id")
    return similar.select("item_id", "rank", "other_item_id", F.col("name").alias("other_name"), "n_both", "similarity")


CO_WATCHED_ITEMS_NAMED_SQL = SNAPSHOT_INTERACTIONS_CTE + """
, audience AS (SELECT DISTINCT user_id, item_id FROM interactions
), sizes AS (SELECT item_id, count(*) AS n FROM audience GROUP BY item_id
), pairs AS (
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS n_both
    FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2
), scored AS (
    SELECT p.*, n_both / (s.n + o.n - n_both) AS similarity
    FROM pairs p JOIN sizes s ON s.item_id = p.item_id JOIN sizes o ON o.item_id = p.other_item_id
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, other_item_id) AS INTEGER) AS rank FROM scored
)
SELECT item_id, rank, other_item_id, name AS other_name, n_both, similarity
FROM ranked LEFT JOIN names ON column_index = other_item_id WHERE rank <= 10
"""


def device_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the devices first seen on each date, how many are seen on each later date."""
    return audiences.retention(read_table(spark, data_dir, "watch_features").select("imei", "stat_date"))


DEVICE_RETENTION_COHORTS_SQL = """
WITH seen AS (SELECT DISTINCT imei, stat_date FROM watch_features WHERE imei IS NOT NULL
), first_seen AS (SELECT imei, min(stat_date) AS cohort_date FROM seen GROUP BY imei
), sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM first_seen GROUP BY cohort_date)
SELECT cohort_date, stat_date AS active_date, cohort_size, count(*) AS n_devices, count(*) / cohort_size AS share
FROM seen JOIN first_seen USING (imei) JOIN sizes USING (cohort_date) GROUP BY cohort_date, stat_date, cohort_size
"""
