"""Approximate summaries with bounded error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(df: DataFrame, group: str, column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per group, relative standard error ``rsd``.

    Each task keeps one fixed-size sketch per group and the sketches merge
    after the shuffle, so memory does not grow with the distinct count.
    """
    return df.groupBy(group).agg(F.approx_count_distinct(column, rsd).cast("double").alias("approx_count"))


def approx_quantiles(values: DataFrame, column: str, qs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """``q, value`` rows from one Greenwald-Khanna sketch of ``column``.

    The rank error is at most ``1 / accuracy`` of the row count.
    """
    qs = [float(q) for q in qs]
    est = values.agg(F.percentile_approx(column, qs, accuracy).alias("_v"))
    return est.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value")))
    )


def heavy_hitters(items: DataFrame, column: str, share: float = 0.01) -> DataFrame:
    """Values holding at least ``share`` of all rows, with estimated counts ``est_n``.

    One frequent-items sketch of fixed size per task, merged after the
    shuffle. It follows ``200 / share`` values, so a count is off by less than
    a fiftieth of the threshold; values down to 95% of the threshold are kept
    so that none above it is missed.
    """
    least = 0.95 * share
    sketch = F.expr(f"approx_top_k(`{column}`, {int(1 / least) + 1}, {int(200 / share)})")
    found = items.agg(sketch.alias("top"), F.count(F.lit(1)).alias("total")).select("total", F.inline("top"))
    return found.where(F.col("count") >= least * F.col("total")).select(F.col("item").alias(column), F.col("count").alias("est_n"))
