"""Labelled point lines and clustering points to typed, validated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchkit.functions.parsing import as_finite_number


def _tokens(line: Column) -> Column:
    """Pieces of ``line`` between runs of spaces, outer spaces ignored."""
    trimmed = F.btrim(line, F.lit(" "))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " +"))


def classify_point_lines(lines: DataFrame, dims: int = 10, line_col: str = "line") -> DataFrame:
    """Add ``label``, ``features`` and ``reason`` (null when valid) to each line.

    Reasons, first that applies: 'empty' (no tokens), 'fields' (fewer than
    ``dims + 1`` tokens), 'label' (first token is not a number equal to 1 or
    -1), 'value' (a kept feature is not a finite number). Tokens after the
    first ``dims + 1`` are ignored.
    """
    # Each stage names its result, and Spark keeps stages apart when merging
    # them would repeat the work, so every line is split and every number
    # parsed exactly once.
    split = lines.select(F.col(line_col).alias("line"), _tokens(F.col(line_col)).alias("_toks"))
    parsed = split.select(
        "line",
        F.size("_toks").alias("_n"),
        as_finite_number(F.get(F.col("_toks"), 0)).alias("label"),
        F.transform(F.slice(F.col("_toks"), 2, dims), as_finite_number).alias("features"),
    )
    label = F.col("label")
    reason = (
        F.when(F.col("_n") == 0, F.lit("empty"))
        .when(F.col("_n") < dims + 1, F.lit("fields"))
        .when(label.isNull() | ~label.isin(1.0, -1.0), F.lit("label"))
        .when(F.exists("features", lambda v: v.isNull()), F.lit("value"))
    )
    return parsed.select("line", "label", "features", reason.alias("reason"))


def labeled_points(classified: DataFrame) -> DataFrame:
    """Valid rows as ``label double, features array<double>``."""
    return classified.where(F.col("reason").isNull()).select("label", "features")


def rejected_points(classified: DataFrame) -> DataFrame:
    """Rejected lines, as stored, with the first reason they fail."""
    return classified.where(F.col("reason").isNotNull()).select("line", "reason")


def point_status(features: Column, dims: int = 10) -> Column:
    """'null_features', 'wrong_length', 'null_element', 'nan_element' or 'valid'."""
    return (
        F.when(features.isNull(), F.lit("null_features"))
        .when(F.size(features) != dims, F.lit("wrong_length"))
        .when(F.exists(features, lambda v: v.isNull()), F.lit("null_element"))
        .when(F.exists(features, lambda v: F.isnan(v)), F.lit("nan_element"))
        .otherwise(F.lit("valid"))
    )


POINT_STATUSES = ("null_features", "wrong_length", "null_element", "nan_element", "valid")


def valid_points(points: DataFrame, dims: int = 10, features_col: str = "features") -> DataFrame:
    """Points whose features are usable: exactly ``dims`` non-null, non-NaN values."""
    return points.where(point_status(F.col(features_col), dims) == "valid")
