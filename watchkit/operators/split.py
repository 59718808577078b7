"""Repeatable train/test split of interaction rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchkit.functions.hashing import unit_hash


def holdout_split(
    interactions: DataFrame,
    seed: int = 42,
    train_share: float = 0.8,
    keys: tuple[str, ...] = ("user_id", "item_id"),
) -> DataFrame:
    """Add ``split`` = 'train' or 'test' to every row.

    ``randomSplit`` depends on how rows are partitioned; here the split is a
    function of the row's keys only (see :func:`unit_hash`), so it is the
    same on any cluster, rows with equal keys share a split, and the split
    is disjoint and exhaustive. No shuffle is involved.
    """
    h = unit_hash(seed, *[F.col(k) for k in keys])
    return interactions.withColumn("split", F.when(h < F.lit(float(train_share)), "train").otherwise("test"))
