"""Grouped statistics over customer accounts.

States are compared exactly as stored: 'ca', ' CA' and 'CA' are different
groups and a null state is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchkit.operators.stats import group_count, group_stddev, replace_column
from watchkit.runtime import read_table


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts")


def state_discount_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population standard deviation of discounts per state (numerically stable)."""
    return group_stddev(_accounts(spark, data_dir), ["state"], "discount", "stddev")


STATE_DISCOUNT_STDDEV_SQL = "SELECT state, stddev_pop(discount) AS stddev FROM accounts GROUP BY state"


def state_account_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored account rows per state."""
    return group_count(_accounts(spark, data_dir), ["state"], "n")


STATE_ACCOUNT_COUNTS_SQL = "SELECT state, count(*) AS n FROM accounts GROUP BY state"


def account_discount_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account row with ``discount`` replaced in place by ``transformed = discount + 1``."""
    return replace_column(_accounts(spark, data_dir), "discount", lambda c: c + F.lit(1.0), "transformed")


ACCOUNT_DISCOUNT_TRANSFORM_SQL = "SELECT id, name, sales, discount + 1 AS transformed, state FROM accounts"


def state_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, after dropping exact repeated rows: counts, sales total, mean and spreads."""
    distinct = _accounts(spark, data_dir).distinct()
    return distinct.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.sum("sales").alias("total_sales"),
        F.avg("sales").alias("avg_sales"),
        F.stddev_pop("sales").alias("sales_stddev"),
        F.stddev_pop("discount").alias("discount_stddev"),
    )


STATE_SALES_STATS_SQL = """
SELECT state, count(*) AS n_rows, count(DISTINCT id) AS n_ids, sum(sales) AS total_sales, avg(sales) AS avg_sales,
       stddev_pop(sales) AS sales_stddev, stddev_pop(discount) AS discount_stddev
FROM (SELECT DISTINCT * FROM accounts) GROUP BY state
"""


def account_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids stored more than once with differing contents: stored rows and distinct versions."""
    versions = _accounts(spark, data_dir).groupBy("id", "name", "sales", "discount", "state").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    return (
        versions.groupBy("id")
        .agg(F.sum("_copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_versions") >= 2)
    )


ACCOUNT_ID_CONFLICTS_SQL = """
SELECT id, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM (SELECT id, name, sales, discount, state, count(*) AS copies FROM accounts GROUP BY ALL)
GROUP BY id HAVING count(*) >= 2
"""
