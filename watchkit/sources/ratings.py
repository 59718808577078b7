"""Headerless ``fromUserId,toUserId,rating`` text lines to typed ratings.

Lines are validated with column expressions (no per-row Python): each line
is either a typed row or a quarantined line with the first reason it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchkit.functions.parsing import as_bigint, as_finite_decimal, trim_chars

RATING_SCHEMA = "fromUserId bigint, toUserId bigint, rating double"


def _fields(line: Column) -> dict[str, Column]:
    parts = F.split(line, ",")
    f1 = trim_chars(F.get(parts, 0))
    f2 = trim_chars(F.get(parts, 1))
    f3 = trim_chars(F.get(parts, 2))
    return {
        "n": F.size(parts),
        "from": as_bigint(f1),
        "to": as_bigint(f2),
        "rating": as_finite_decimal(f3),
    }


def classify_rating_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add typed fields and ``reason`` (null for a valid line) to every line.

    ``reason`` is the first failure: 'fields' (fewer than three fields),
    'id' (field 1 or 2 not an integer), 'rating' (field 3 not a finite
    decimal). Fields are trimmed of spaces, tabs and carriage returns;
    fields after the third are ignored.
    """
    f = _fields(F.col(line_col))
    reason = (
        F.when(f["n"] < 3, F.lit("fields"))
        .when(f["from"].isNull() | f["to"].isNull(), F.lit("id"))
        .when(f["rating"].isNull(), F.lit("rating"))
    )
    return lines.select(
        F.col(line_col).alias("line"),
        f["from"].alias("fromUserId"),
        f["to"].alias("toUserId"),
        f["rating"].alias("rating"),
        reason.alias("reason"),
    )


def typed_ratings(classified: DataFrame) -> DataFrame:
    """Valid rows of :func:`classify_rating_lines` as ``fromUserId, toUserId, rating``."""
    return classified.where(F.col("reason").isNull()).select("fromUserId", "toUserId", "rating")


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Invalid lines with their reason, exactly as stored."""
    return classified.where(F.col("reason").isNotNull()).select("line", "reason")


def strict_ratings(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed ratings that fail the job on the first invalid line."""
    classified = classify_rating_lines(lines, line_col)
    failure = F.raise_error(F.concat(F.lit("invalid rating line ("), F.col("reason"), F.lit("): "), F.col("line")))
    # A filter runs whatever columns are read, even for a count.
    valid = F.when(F.col("reason").isNotNull(), failure.cast("boolean")).otherwise(F.lit(True))
    return classified.where(valid).select("fromUserId", "toUserId", "rating")


def ratings_to_json(ratings: DataFrame) -> DataFrame:
    """One ``json`` text per rating: ``{"fromUserId":A,"toUserId":B,"rating":R}``.

    Keys keep that order with no spaces; ``R`` is written without a fraction
    when it is whole (7) and with one when not (7.5).
    """
    r = F.col("rating")
    rating_text = F.when(r == F.rint(r), F.format_string("%.0f", r)).otherwise(r.cast("string"))
    text = F.concat(
        F.lit('{"fromUserId":'), F.col("fromUserId").cast("string"),
        F.lit(',"toUserId":'), F.col("toUserId").cast("string"),
        F.lit(',"rating":'), rating_text, F.lit("}"),
    )
    return ratings.select(text.alias("json"))
