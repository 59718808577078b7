"""Watch histories to interaction rows, and the profiles computed from them.

A stored watch-history row is ``(imei, feature, stat_date, load_ts)`` where
``feature`` is a sparse vector written as space-separated ``item:weight``
tokens. One date's rows become users (one per stored row, in a fixed order)
and each valid token becomes an interaction ``(user_id, item_id, weight)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchkit.functions.parsing import nonempty_tokens, token_is_valid, token_item, token_weight
from watchkit.operators.indexing import assign_row_index, checked_int, key_index_dictionary


def user_order() -> list:
    """Row order that defines user ids: device string, then history, both
    ascending by code point with nulls first."""
    return [F.col("imei").asc_nulls_first(), F.col("feature").asc_nulls_first()]


def snapshot(features: DataFrame, date: int) -> DataFrame:
    """One date's stored rows, untouched: ``imei, feature, stat_date``.

    The date predicate reaches the Parquet scan (and prunes partitions when
    the table is partitioned by ``stat_date``).
    """
    return features.where(F.col("stat_date") == F.lit(date)).select("imei", "feature", "stat_date")


def index_users(snapshot_rows: DataFrame) -> DataFrame:
    """Give each stored row of one snapshot its user id.

    The id is the row's 0-based position when rows are sorted by ``imei``
    then ``feature``. Every row takes an id, even one without valid tokens,
    and two rows of one device are two users. Fails if an id needs more
    than 32 bits (factor models use int ids).
    """
    indexed = assign_row_index(snapshot_rows, user_order(), "_row_index")
    cols = [c for c in snapshot_rows.columns]
    return indexed.select(*cols, checked_int(F.col("_row_index"), "user_id").alias("user_id"))


def explode_tokens(rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row per non-empty token of ``feature``: ``keep`` columns, ``position`` (1-based), ``token``."""
    return rows.select(*keep, F.posexplode(nonempty_tokens(F.col("feature"))).alias("_pos", "token")).select(
        *keep, (F.col("_pos") + 1).alias("position"), "token"
    )


def parse_interactions(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Valid tokens of ``feature`` as ``keep`` columns plus ``item_id, weight``.

    Invalid tokens are dropped; an item repeated in one row stays repeated.
    """
    token = F.explode(F.filter(nonempty_tokens(F.col("feature")), token_is_valid)).alias("token")
    return rows.select(*keep, token).select(
        *keep, token_item(F.col("token")).alias("item_id"), token_weight(F.col("token")).alias("weight")
    )


def rows_with_items(rows: DataFrame) -> DataFrame:
    """The stored rows that hold at least one valid token; each is read up to its first."""
    return rows.where(F.exists(nonempty_tokens(F.col("feature")), token_is_valid))


def invalid_tokens(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Malformed tokens with their 1-based position among non-empty tokens."""
    return explode_tokens(rows, keep).where(~token_is_valid(F.col("token")))


def snapshot_interactions(features: DataFrame, date: int) -> DataFrame:
    """Interaction rows ``user_id, item_id, weight`` of one date."""
    users = index_users(snapshot(features, date))
    return parse_interactions(users, ["user_id"])


def device_dictionary(indexed_users: DataFrame) -> DataFrame:
    """``imei -> user_id`` for one date: the last row of a repeated device wins."""
    return key_index_dictionary(indexed_users, "imei", "user_id")


# ---------------------------------------------------------------------------
# Profiles of one snapshot's interactions.
# ---------------------------------------------------------------------------


def user_weights(rows: DataFrame) -> DataFrame:
    """``items, total, weights``: what each stored history row with valid tokens adds up to.

    A user is one stored row, so figures that name no user need neither user ids
    nor a shuffle by user.
    """
    tokens = rows.select(F.filter(nonempty_tokens(F.col("feature")), token_is_valid).alias("tokens")).where(F.size("tokens") > 0)
    weights = tokens.select(F.size("tokens").alias("items"), F.transform("tokens", token_weight).alias("weights"))
    total = F.aggregate("weights", F.lit(0.0), lambda sum_, w: sum_ + w)
    return weights.select("items", total.alias("total"), "weights")


def interaction_summary(users: DataFrame, items: DataFrame) -> DataFrame:
    """One row ``n_rows, n_users, n_items`` from :func:`user_weights` and the ``item_id`` of all interactions."""
    one = F.lit(1).alias("_one")  # both sides have a single row
    n_rows = F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("n_rows")
    by_user = users.agg(n_rows, F.count(F.lit(1)).alias("n_users")).select("*", one)
    by_item = items.agg(F.count_distinct("item_id").alias("n_items")).select("*", one)
    return by_user.join(by_item, "_one").select("n_rows", "n_users", "n_items")


def user_totals(interactions: DataFrame) -> DataFrame:
    """``user_id, total``: summed weight per user, repeats included."""
    return interactions.groupBy("user_id").agg(F.sum("weight").alias("total"))


def item_counts(interactions: DataFrame) -> DataFrame:
    """``item_id, n``: interaction rows per item, weights ignored."""
    return interactions.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))


def unit_total_users(users: DataFrame, total: float = 1.0) -> DataFrame:
    """One row ``n``: users whose ``total`` is exactly the given one."""
    return users.agg(F.count_if(F.col("total") == F.lit(float(total))).alias("n"))


def unit_weight_users(users: DataFrame, weight: float = 1.0) -> DataFrame:
    """One row ``n``: users with any of their ``weights`` exactly ``weight``."""
    return users.agg(F.count_if(F.array_contains("weights", float(weight))).alias("n"))


def heavy_users(interactions: DataFrame, above: float = 20.0) -> DataFrame:
    """``user_id, total`` for users whose summed weight is strictly above ``above``."""
    return user_totals(interactions).where(F.col("total") > F.lit(float(above)))


def singleton_item_count(interactions: DataFrame) -> DataFrame:
    """One row ``n``: items that occur in exactly one interaction row."""
    return item_counts(interactions).agg(F.count_if(F.col("n") == 1).alias("n"))


def long_tail_items(interactions: DataFrame, below: int = 1910) -> DataFrame:
    """``item_id, n`` of items with fewer than ``below`` rows, rarest first."""
    return item_counts(interactions).where(F.col("n") < F.lit(below)).orderBy("n", "item_id")


def user_total_histogram(users: DataFrame) -> DataFrame:
    """``total, n_users``: how many users reach each summed weight."""
    return users.groupBy("total").agg(F.count(F.lit(1)).alias("n_users"))


def snapshot_profile(users: DataFrame, item_rows: DataFrame, above: float = 20.0, below: int = 1910) -> DataFrame:
    """All the pre-training figures of one snapshot in one row.

    The figures of :func:`user_weights` rows need no shuffle, those of the
    ``item_id`` rows one with partial aggregation before it.
    """
    users = users.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(F.col("total") == F.lit(1.0)).alias("unit_total_users"),
        F.count_if(F.array_contains("weights", 1.0)).alias("unit_weight_users"),
        F.count_if(F.col("total") > F.lit(float(above))).alias("heavy_users"),
    ).withColumn("_one", F.lit(1))
    items = (
        item_counts(item_rows)
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_items"),
            F.count_if(F.col("n") == 1).alias("singleton_items"),
            F.count_if(F.col("n") < F.lit(below)).alias("long_tail_items"),
        )
        .withColumn("_one", F.lit(1))
    )
    # Both sides are single-row global aggregates joined on a constant key.
    return users.join(items, "_one").select(
        "n_rows", "n_users", "n_items", "unit_total_users", "unit_weight_users", "heavy_users",
        "singleton_items", "long_tail_items",
    )


def top_items(counts: DataFrame, k: int, partition_by: list[str] | None = None) -> DataFrame:
    """Keep the ``k`` largest ``n`` (ties by smaller ``item_id``), numbered in ``rank``.

    With ``partition_by`` the ranking restarts in each group. Spark plans the
    ``rank <= k`` filter as a group limit before the shuffle, so only k rows
    per group and partition travel.
    """
    w = Window.orderBy(F.desc("n"), F.asc("item_id"))
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(F.desc("n"), F.asc("item_id"))
        return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    # One global ranking: take the top k without a full sort, then number them.
    top = counts.orderBy(F.desc("n"), F.asc("item_id")).limit(k)
    return top.withColumn("rank", F.row_number().over(w))
