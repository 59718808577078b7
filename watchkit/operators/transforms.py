"""Generic row operators: projection, substring filters, key lookups, previews, UDFs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Keep ``columns`` in order; a mapping renames ``{old: new}`` as it selects."""
    if isinstance(columns, Mapping):
        return df.select(*[F.col(old).alias(new) for old, new in columns.items()])
    return df.select(*columns)


def filter_contains(df: DataFrame, column: str, needle: str) -> DataFrame:
    """Rows whose ``column`` contains ``needle`` (case-sensitive literal substring)."""
    return df.where(F.col(column).contains(F.lit(needle)))


def lookup_by_key(df: DataFrame, key: str, value) -> DataFrame:
    """All rows with one key value; the predicate reaches the scan when possible."""
    return df.where(F.col(key) == F.lit(value))


def row_count(df: DataFrame) -> DataFrame:
    """One row ``n``: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def preview_rows(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows under ``order_by`` (a repeatable top-n, planned without a full sort)."""
    return df.orderBy(*order_by).limit(n)


def scalar_udf(
    df: DataFrame,
    column: str,
    fn: Callable[[pd.Series], pd.Series],
    return_type: str,
    name: str | None = None,
) -> DataFrame:
    """Replace ``column`` (in place, optionally renamed) by a vectorized Python function of it.

    ``fn`` receives whole Arrow batches as pandas Series, so Python runs once
    per batch, not per row. Prefer a built-in expression (see
    :func:`watchkit.operators.stats.replace_column`) whenever one exists.
    """
    udf = F.pandas_udf(fn, return_type)
    target = name or column
    return df.select(*[udf(F.col(c)).alias(target) if c == column else F.col(c) for c in df.columns])
