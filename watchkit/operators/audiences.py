"""Items with a similar audience, and devices that come back.

Both work on what one stored row or one device adds up to, so no row per pair
and no user numbering is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchkit.functions.parsing import nonempty_tokens, token_is_valid, token_item

#: Items of one user that are paired in one step; longer sets are cut into pieces of this size.
PIECE_ITEMS = 100
#: Dates held in one number, the sign left out.
DATES_PER_WORD = 63


def item_sets(rows: DataFrame) -> DataFrame:
    """``items``: the distinct valid items of each stored history row, ascending; rows without any drop out."""
    valid = F.filter(nonempty_tokens(F.col("feature")), token_is_valid)
    return rows.select(F.array_sort(F.array_distinct(F.transform(valid, token_item))).alias("items")).where(F.size("items") > 0)


def paired_pieces(sets: DataFrame) -> DataFrame:
    """``one, two``: pieces of item sets which together hold each pair of items of a set once, the smaller in ``one``.

    A set of up to ``PIECE_ITEMS`` items is paired with itself where it is read.
    The pairs of pieces of a longer one are spread over the cluster, so a user
    with thousands of items does not keep one task busy with millions of pairs.
    """
    short = sets.where(F.size("items") <= PIECE_ITEMS).select(F.col("items").alias("one"), F.col("items").alias("two"))
    last = F.floor((F.size("items") - 1) / PIECE_ITEMS).cast("int")
    pieces = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("items", i * PIECE_ITEMS + 1, PIECE_ITEMS))
    long = sets.where(F.size("items") > PIECE_ITEMS).select(pieces.alias("pieces"))
    long = long.select("pieces", F.posexplode("pieces").alias("place", "one"))
    long = long.select("one", F.explode(F.slice("pieces", F.col("place") + 1, F.size("pieces"))).alias("two"))
    return short.unionByName(long.repartition("one", "two"))


def shared_users(sets: DataFrame) -> DataFrame:
    """``one, two, n_both``: in how many item sets two items (``one < two``) are found together."""
    one = paired_pieces(sets).select(F.explode("one").alias("one"), "two")
    pairs = one.select("one", F.explode("two").alias("two")).where("one < two")
    return pairs.groupBy("one", "two").agg(F.count(F.lit(1)).alias("n_both"))


def similar_audiences(sets: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, other_item_id, n_both, similarity``: each item's k most similar by shared users.

    Similarity is the number of users of both items divided by the users of
    either. Ties go to the smaller item; items that share no user have no row.
    """
    sizes = sets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    pairs = shared_users(sets)
    for side in ("one", "two"):
        pairs = pairs.join(sizes.select(F.col("item").alias(side), F.col("n").alias(f"n_{side}")), side)
    scored = pairs.withColumn("similarity", F.col("n_both") / (F.col("n_one") + F.col("n_two") - F.col("n_both")))
    ways = [F.struct(F.col(a).alias("item_id"), F.col(b).alias("other_item_id")) for a, b in (("one", "two"), ("two", "one"))]
    both = scored.select(F.explode(F.array(*ways)).alias("way"), "n_both", "similarity").select("way.*", "n_both", "similarity")
    best = Window.partitionBy("item_id").orderBy(F.desc("similarity"), F.asc("other_item_id"))
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("item_id", F.col("rank").cast("int").alias("rank"), "other_item_id", "n_both", "similarity")


def retention(rows: DataFrame) -> DataFrame:
    """``cohort_date, active_date, cohort_size, n_devices, share`` of the devices in ``imei, stat_date`` rows.

    A device belongs to the cohort of its first date. Its dates are one bit each
    in a set that every task merges before the shuffle, so a device with many
    rows sends one set per task. Devices with equal sets are then counted
    together. The list of dates reaches the driver, one value per date. Rows
    without ``imei`` are left out.
    """
    dates = sorted(r[0] for r in rows.where("imei is not null").select("stat_date").distinct().collect())
    shape = "cohort_date int, active_date int, cohort_size bigint, n_devices bigint, share double"
    if not dates:
        return rows.sparkSession.createDataFrame([], shape)

    def dates_of(word: int) -> Column:
        bit = F.lit(0).cast("bigint")
        for i, date in enumerate(dates[word * DATES_PER_WORD : (word + 1) * DATES_PER_WORD]):
            bit = F.when(F.col("stat_date") == date, F.lit(1 << i).cast("bigint")).otherwise(bit)
        return bit

    words = [f"dates_{w}" for w in range(-(-len(dates) // DATES_PER_WORD))]
    marked = rows.where("imei is not null").select("imei", *(dates_of(w).alias(name) for w, name in enumerate(words)))
    devices = marked.groupBy("imei").agg(*(F.bit_or(w).alias(w) for w in words))
    alike = devices.groupBy(*words).agg(F.count(F.lit(1)).alias("n"))
    seen = [
        F.when(F.col(words[i // DATES_PER_WORD]).bitwiseAND(F.lit(1 << i % DATES_PER_WORD)) != 0, F.lit(date))
        for i, date in enumerate(dates)
    ]
    active = alike.select("n", F.array_compact(F.array(*seen)).alias("dates"))
    pairs = active.select(F.col("dates")[0].alias("cohort_date"), F.explode("dates").alias("active_date"), "n")
    counts = pairs.groupBy("cohort_date", "active_date").agg(F.sum("n").alias("n_devices"))
    sizes = counts.where("cohort_date = active_date").select("cohort_date", F.col("n_devices").alias("cohort_size"))
    return counts.join(sizes, "cohort_date").select(
        "cohort_date", "active_date", "cohort_size", "n_devices", (F.col("n_devices") / F.col("cohort_size")).alias("share")
    )
