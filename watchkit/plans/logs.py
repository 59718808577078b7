"""Line counts over the application log text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchkit.operators.stats import keyword_line_counts, line_counts
from watchkit.runtime import read_table

DEFAULT_KEYWORDS = ("a", "b")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_log_lines")


def log_keyword_line_counts(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Lines containing each keyword (case-sensitive substring), read once for all keywords."""
    return keyword_line_counts(_lines(spark, data_dir), keywords)


LOG_KEYWORD_LINE_COUNTS_SQL = """
SELECT 'a' AS keyword, count(*) FILTER (WHERE contains(line, 'a')) AS n FROM app_log_lines
UNION ALL
SELECT 'b' AS keyword, count(*) FILTER (WHERE contains(line, 'b')) AS n FROM app_log_lines
"""


def log_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored log lines, and the empty ones separately."""
    return line_counts(_lines(spark, data_dir))


LOG_LINE_COUNT_SQL = "SELECT count(*) AS n_lines, count(*) FILTER (WHERE length(line) = 0) AS n_empty FROM app_log_lines"


#: A log record: time, [thread], level, logger and message, each group but the last without spaces.
LOG_RECORD = r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}):[0-9]{2}:[0-9]{2},[0-9]{3} \[[^\]]*\] ([^ ]+) +([^ ]+) - "


def log_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records per hour, level and logger; all other lines are counted in one row of nulls."""
    part = lambda i: F.when(F.col("line").rlike(LOG_RECORD), F.regexp_extract("line", LOG_RECORD, i))
    records = _lines(spark, data_dir).select(part(1).alias("hour"), part(2).alias("level"), part(3).alias("logger"))
    return records.groupBy("hour", "level", "logger").agg(F.count(F.lit(1)).alias("n"))


LOG_HOURLY_ACTIVITY_SQL = r"""
WITH parsed AS (
    SELECT regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}):[0-9]{2}:[0-9]{2},[0-9]{3} \[[^\]]*\] ([^ ]+) +([^ ]+) - ',
                          ['hour', 'level', 'logger']) AS r
    FROM app_log_lines
)
SELECT nullif(r.hour, '') AS hour, nullif(r.level, '') AS level, nullif(r.logger, '') AS logger, count(*) AS n FROM parsed GROUP BY 1, 2, 3
"""
