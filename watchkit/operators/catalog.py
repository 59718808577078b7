"""The item catalogue: names for item indexes, its daily snapshots and their merge.

The catalogue is a dimension table (one snapshot of item rows per date) that
is small next to the watch histories and does not grow with them.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchkit.operators.transforms import scalar_udf

#: One entry per item index of the merged dictionary.
ENTRY_SCHEMA = "column_index bigint, code string, name string, first_date int, last_date int"

#: One version of an item: the dates on which it was listed with the same code and name.
VERSION_SCHEMA = "column_index bigint, valid_from int, last_seen int, code string, name string, n_dates bigint, is_current boolean"


def item_names(catalog: DataFrame, date: int) -> DataFrame:
    """``column_index, name`` at one date: the greatest non-null name per index.

    Repeated indexes collapse to one row, and an index whose names are all
    null keeps a null name.
    """
    return (
        catalog.where(F.col("stat_date") == F.lit(date))
        .groupBy("column_index")
        .agg(F.max("name").alias("name"))
    )


def attach_names(df: DataFrame, names: DataFrame, item_col: str = "item_id") -> DataFrame:
    """Left-join ``name`` onto ``df`` by item index; unknown items get null.

    The row count never changes because ``names`` has one row per index.
    """
    dim = names.select(F.col("column_index").alias("_ix"), "name")
    return df.join(dim, F.col(item_col).cast("bigint") == F.col("_ix"), "left").drop("_ix")


def index_conflicts(catalog: DataFrame) -> DataFrame:
    """``stat_date, column_index, n_rows, n_names`` for indexes listed twice or more in a date."""
    return (
        catalog.groupBy("stat_date", "column_index")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("name").alias("n_names"))
        .where(F.col("n_rows") >= 2)
    )


def day_entries(catalog: DataFrame, date: int) -> DataFrame:
    """One date of the catalogue reduced to one entry per index, in merge form."""
    return (
        catalog.where(F.col("stat_date") == F.lit(date))
        .groupBy("column_index")
        .agg(
            F.max("code").alias("code"),
            F.max("name").alias("name"),
            F.min("stat_date").alias("first_date"),
            F.max("stat_date").alias("last_date"),
        )
    )


def merge_entries(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` catalogue entries into ``current`` by ``column_index``.

    The entry of the later ``last_date`` wins; on an equal ``last_date`` the
    greater name and code are kept. ``first_date`` is the earliest seen. The
    merge is commutative and idempotent, so applying daily snapshots in any
    order, or twice, gives the same table. Without ``current`` the incoming
    entries are the table.
    """
    if current is None:
        return incoming
    a, b = current.alias("a"), incoming.alias("b")
    joined = a.join(b, F.col("a.column_index") == F.col("b.column_index"), "full_outer")

    def pick(field: str):
        later_a = F.col("a.last_date") > F.col("b.last_date")
        later_b = F.col("b.last_date") > F.col("a.last_date")
        return (
            F.when(F.col("b.column_index").isNull(), F.col(f"a.{field}"))
            .when(F.col("a.column_index").isNull(), F.col(f"b.{field}"))
            .when(later_a, F.col(f"a.{field}"))
            .when(later_b, F.col(f"b.{field}"))
            .otherwise(F.greatest(F.col(f"a.{field}"), F.col(f"b.{field}")))
        )

    return joined.select(
        F.coalesce(F.col("a.column_index"), F.col("b.column_index")).alias("column_index"),
        pick("code").alias("code"),
        pick("name").alias("name"),
        F.least(F.col("a.first_date"), F.col("b.first_date")).alias("first_date"),
        F.greatest(F.col("a.last_date"), F.col("b.last_date")).alias("last_date"),
    )


def current_names(catalog: DataFrame) -> DataFrame:
    """The merged dictionary in one aggregation (same rows as merging every date).

    Per index: the latest date, and the greatest name and code among rows of
    that date.
    """
    latest = catalog.groupBy("column_index").agg(
        F.min("stat_date").alias("first_date"), F.max("stat_date").alias("last_date")
    )
    at_latest = catalog.join(latest, "column_index").where(F.col("stat_date") == F.col("last_date"))
    return at_latest.groupBy("column_index", "first_date", "last_date").agg(
        F.max("code").alias("code"), F.max("name").alias("name")
    ).select("column_index", "code", "name", "first_date", "last_date")


def coverage_gaps(item_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """``stat_date, item_id, n`` for interactions whose index is not in that date's catalogue.

    A catalogue row with a null name still counts as present.
    """
    counts = item_rows.groupBy("stat_date", "item_id").agg(F.count(F.lit(1)).alias("n"))
    listed = catalog.select("stat_date", F.col("column_index").alias("_ix")).distinct()
    return counts.join(
        listed,
        (counts["stat_date"] == listed["stat_date"]) & (counts["item_id"].cast("bigint") == listed["_ix"]),
        "left_anti",
    )


def item_versions(catalog: DataFrame) -> DataFrame:
    """All versions of every item, in the form of ``VERSION_SCHEMA``.

    An item has one entry per date that lists it, with the greatest code and
    non-null name of its rows. Successive entries with equal code and name are one
    version. Each item's entries are ordered by themselves, one per date.
    """
    entries = catalog.groupBy("column_index", "stat_date").agg(F.max("code").alias("code"), F.max("name").alias("name"))
    by_date = Window.partitionBy("column_index").orderBy("stat_date")
    changed = ~F.lag(F.struct("code", "name")).over(by_date).eqNullSafe(F.struct("code", "name"))
    runs = entries.withColumn("_new", changed.cast("int")).withColumn("_run", F.sum("_new").over(by_date))
    versions = runs.groupBy("column_index", "_run", "code", "name").agg(
        F.min("stat_date").alias("valid_from"), F.max("stat_date").alias("last_seen"), F.count(F.lit(1)).alias("n_dates")
    )
    latest = F.max("_run").over(Window.partitionBy("column_index"))
    return versions.select("column_index", "valid_from", "last_seen", "code", "name", "n_dates", (F.col("_run") == latest).alias("is_current"))


def extend_versions(history: DataFrame | None, day: DataFrame) -> DataFrame:
    """Add the catalogue rows of one date to stored versions, which are read but not rebuilt.

    The date must not be earlier than any stored one. Items that the latest date
    has already been added for stay as they are, so adding it again changes
    nothing. An item's current version is prolonged if code and name are the same,
    otherwise it ends and a new one starts.
    """
    entries = item_versions(day)
    if history is None:
        return entries
    current = history.where("is_current").select("column_index", "last_seen", "code", "name")
    old, new = current.alias("o"), entries.alias("e")
    met = new.join(old, F.col("e.column_index") == F.col("o.column_index"), "left").where(
        F.col("o.last_seen").isNull() | (F.col("e.last_seen") > F.col("o.last_seen"))
    )
    same = F.col("o.column_index").isNotNull() & F.struct("e.code", "e.name").eqNullSafe(F.struct("o.code", "o.name"))
    news = met.select("e.*", same.alias("_same"))
    seen = news.select("column_index", F.col("last_seen").alias("_date"), "_same")
    kept = history.join(seen, "column_index", "left")
    touched = F.col("is_current") & F.col("_date").isNotNull()
    prolonged = touched & F.col("_same")
    kept = kept.select(
        "column_index", "valid_from", F.when(prolonged, F.col("_date")).otherwise(F.col("last_seen")).alias("last_seen"), "code", "name",
        F.when(prolonged, F.col("n_dates") + 1).otherwise(F.col("n_dates")).alias("n_dates"),
        (F.col("is_current") & ~(touched & ~F.col("_same"))).alias("is_current"),
    )
    return kept.unionByName(news.where("not _same").drop("_same"))


def title_key(titles: pd.Series) -> pd.Series:
    """Titles with equal keys differ at most in case, in width and in outer or repeated blanks."""
    def key(title: str) -> str:
        folded = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", title).casefold())
        return re.sub("[ \t\r\n]+", " ", folded).strip(" ")

    return titles.map(key)


def title_groups(catalog: DataFrame, date: int, key: Callable[[pd.Series], pd.Series] = title_key) -> DataFrame:
    """``title_key, n_items, item_ids``: the items of one date whose titles have the same key.

    ``key`` is any function from a batch of texts to their keys; it is called
    once for every distinct title and item. Items without a title are left out.
    """
    titles = catalog.where((F.col("stat_date") == date) & F.col("name").isNotNull()).select("name", "column_index").distinct()
    keyed = scalar_udf(titles, "name", key, "string", "title_key")
    groups = keyed.groupBy("title_key").agg(F.array_sort(F.collect_set("column_index")).alias("item_ids"))
    return groups.select("title_key", F.size("item_ids").cast("bigint").alias("n_items"), "item_ids")
