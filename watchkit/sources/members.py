"""Headerless ``id,name`` member lines to a typed member table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchkit.functions.parsing import as_int, trim_whitespace

MEMBER_SCHEMA = "id int, name string"


def classify_member_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``id``, ``name`` and ``reason`` (null when valid) to every line.

    A line is split on commas. It is valid with two or more fields when
    field 1, trimmed of white space, is a 32-bit integer. ``name`` is field 2
    exactly as written; anything after a second comma is ignored. ``reason``
    is 'fields' without a comma, else 'id'.
    """
    parts = F.split(F.col(line_col), ",")
    ident = as_int(trim_whitespace(F.get(parts, 0)))
    reason = F.when(F.size(parts) < 2, F.lit("fields")).when(ident.isNull(), F.lit("id"))
    return lines.select(
        F.col(line_col).alias("line"),
        ident.alias("id"),
        F.get(parts, 1).alias("name"),
        reason.alias("reason"),
    )


def typed_members(classified: DataFrame) -> DataFrame:
    """Valid rows as ``id, name``; an id on two lines gives two rows."""
    return classified.where(F.col("reason").isNull()).select("id", "name")


def rejected_members(classified: DataFrame) -> DataFrame:
    """Invalid lines, exactly as stored, with their reason."""
    return classified.where(F.col("reason").isNotNull()).select("line", "reason")


def member_names(members: DataFrame) -> DataFrame:
    """``id, name`` with one row per id: the greatest name in code-point order."""
    return members.groupBy("id").agg(F.max("name").alias("name"))
