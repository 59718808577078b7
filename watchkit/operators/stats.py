"""Grouped statistics, column transforms and text line counts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_count(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per group; null is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_stddev(df: DataFrame, keys: Sequence[str], column: str, name: str = "stddev") -> DataFrame:
    """Population standard deviation of the non-null values per group.

    Spark's ``stddev_pop`` updates mean and squared deviations incrementally
    (Welford), so it stays exact for values with a large common offset,
    where ``sqrt(E[x^2] - E[x]^2)`` cancels to 0 or NaN. One value gives 0;
    a group without values gives null.
    """
    return df.groupBy(*keys).agg(F.stddev_pop(column).alias(name))


def replace_column(df: DataFrame, column: str, fn: Callable[[Column], Column], new_name: str) -> DataFrame:
    """Swap ``column`` for ``fn(column)`` named ``new_name``, at the same position."""
    return df.select(*[fn(F.col(c)).alias(new_name) if c == column else F.col(c) for c in df.columns])


def keyword_line_counts(lines: DataFrame, keywords: Sequence[str], line_col: str = "line") -> DataFrame:
    """``keyword, n``: lines containing each keyword, in one pass over the text.

    Matching is a case-sensitive substring test; a line counts once per
    keyword however often it contains it. A keyword listed twice gives one
    row. All counts come from one aggregation, then are unpivoted.
    """
    unique = list(dict.fromkeys(keywords))
    if not unique:
        return lines.sparkSession.createDataFrame([], "keyword string, n bigint")
    counts = lines.agg(*[F.count_if(F.col(line_col).contains(F.lit(k))).alias(f"k{i}") for i, k in enumerate(unique)])
    pairs = F.array(*[F.struct(F.lit(k).alias("keyword"), F.col(f"k{i}").alias("n")) for i, k in enumerate(unique)])
    return counts.select(F.inline(pairs))


def line_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row ``n_lines, n_empty``; a line of only white space is not empty."""
    return lines.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.length(F.col(line_col)) == 0).alias("n_empty"),
    )
