"""Implicit-feedback recommenders: the factor model and a popularity stand-in.

The factor model is blocked ALS with implicit preferences (Hu, Koren and
Volinsky, 2008), kept as a Spark MLlib model. Scoring, ranking and filtering are joins,
windows and anti-joins over the factor tables, so nothing per user reaches
the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchkit.functions.vectors import dot
from watchkit.operators.factors import als_rounds
from watchkit.operators.indexing import assign_row_index
from watchkit.runtime import work_path

#: Users and items that one task scores against each other.
USERS_TOGETHER, ITEMS_TOGETHER = 20_000, 20_000
#: Users whose scores a task holds at a time, and pairs that it scores exactly at a time.
USERS_AT_ONCE, PAIRS_AT_ONCE = 200, 50_000
#: Groups of items whose best scores tell which items may be among a user's best.
GROUPS = 512
#: User-item pairs of the users that one task solves, and systems that it solves at a time.
PAIRS_TOGETHER, SOLVED_AT_ONCE = 500_000, 200
#: Training pairs of one block of users or items while a model is fitted.
PAIRS_IN_BLOCK = 3_000_000


def pair_weights(interactions: DataFrame) -> DataFrame:
    """``user_id, item_id, weight`` with one row per pair, weights summed.

    Confidence in implicit ALS is ``1 + alpha * r`` per pair, so repeated
    rows of a pair are summed before fitting.
    """
    return interactions.groupBy("user_id", "item_id").agg(F.sum("weight").alias("weight"))


def als_train(
    interactions: DataFrame,
    rank: int = 100,
    iterations: int = 10,
    reg: float = 0.02,
    alpha: float = 1.0,
    seed: int = 42,
    user_blocks: int | None = None,
    item_blocks: int | None = None,
) -> ALSModel:
    """Fit implicit-feedback ALS on ``user_id, item_id, weight`` rows.

    MLlib draws the first vectors, and the rounds of :func:`als_rounds` give the
    vectors that MLlib's own rounds do, up to rounding. Block counts default to
    the number of task slots, or to more where a block would get more than
    ``PAIRS_IN_BLOCK`` pairs. Factor values depend on seed and blocking, so they
    are compared by structure and held-out quality, never by value.
    """
    pairs = stored(pair_weights(interactions), "training_pairs")
    parts = max(interactions.sparkSession.sparkContext.defaultParallelism, -(-pairs.count() // PAIRS_IN_BLOCK))
    n_users, n_items = user_blocks or parts, item_blocks or parts
    als = ALS(
        rank=rank,
        maxIter=0,
        regParam=reg,
        alpha=alpha,
        implicitPrefs=True,
        userCol="user_id",
        itemCol="item_id",
        ratingCol="weight",
        seed=seed,
        coldStartStrategy="drop",
        numUserBlocks=n_users,
        numItemBlocks=n_items,
        intermediateStorageLevel="MEMORY_AND_DISK",
        finalStorageLevel="MEMORY_AND_DISK",
    )
    start = als.fit(pairs)
    if not iterations:
        return start
    users, items = als_rounds(pairs, start.userFactors, rank, iterations, reg, alpha, n_users, n_items)
    return with_factors(start, userFactors=users, itemFactors=items)


def factor_table(model: ALSModel) -> DataFrame:
    """``side, id, features`` with one row per user ('user') and item ('item')."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("int").alias("id"), "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("int").alias("id"), "features")
    return users.unionByName(items)


def factor_counts(user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """One row ``n_users, n_items``: how many ids received a vector."""
    users = user_factors.agg(F.count(F.lit(1)).alias("n_users")).withColumn("_one", F.lit(1))
    items = item_factors.agg(F.count(F.lit(1)).alias("n_items")).withColumn("_one", F.lit(1))
    return users.join(items, "_one").select("n_users", "n_items")


def predict_pairs(user_factors: DataFrame, item_factors: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``score`` = user·item factor dot product; pairs with an unknown id drop out.

    Adaptive execution broadcasts the item side if its bytes allow it, and
    otherwise splits the partitions of very popular items.
    """
    u = user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("_uf"))
    i = item_factors.select(F.col("id").alias("item_id"), F.col("features").alias("_if"))
    return (
        pairs.join(u, "user_id")
        .join(i, "item_id")
        .withColumn("score", dot(F.col("_uf"), F.col("_if")))
        .drop("_uf", "_if")
    )


def recommend_top_k(model: ALSModel, k: int = 10, users: DataFrame | None = None) -> DataFrame:
    """``user_id, rank, item_id, score``: each user's k best items, seen items included.

    Ranks follow score descending, then item id ascending.
    """
    return _best_items(model, k, users, None)


def recommend_unseen_refilled(model: ALSModel, history: DataFrame, k: int = 10, users: DataFrame | None = None) -> DataFrame:
    """``user_id, rank, item_id, score``: each user's k best items among those not in ``history``.

    Unlike dropping seen items from a fixed top k, every user gets k items
    whenever the model knows k items the user has not seen. Seen items are left
    out while a user is scored, so a long history costs no longer list. Ranks
    follow score descending, then item id ascending.
    """
    return _best_items(model, k, users, history)


def _best_items(model: ALSModel, k: int, users: DataFrame | None, history: DataFrame | None) -> DataFrame:
    """Score blocks of users against blocks of items, and rank the k best items of each block.

    Both blocks of a task are bounded, and a user leaves it with k items, so
    neither memory nor the rows sent on depend on how many items there are or how
    many a user has seen.
    """
    asked = model.userFactors.select(F.col("id").cast("int").alias("user_id"), "features")
    items = model.itemFactors.select(F.col("id").cast("int").alias("item_id"), "features")
    if users is not None:
        asked = asked.join(users.select(F.col("user_id").cast("int")).distinct(), "user_id", "left_semi")
    user_blocks = F.lit(-(-model.userFactors.count() // USERS_TOGETHER) or 1)
    item_blocks = F.lit(-(-items.count() // ITEMS_TOGETHER) or 1)
    if history is None:
        asked = asked.withColumn("seen", F.array().cast("array<int>"))
    else:
        seen = history.groupBy("user_id").agg(F.collect_set(F.col("item_id").cast("int")).alias("seen"))
        asked = asked.join(seen, "user_id", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<int>")))
    user_block, item_block = F.pmod(F.xxhash64("user_id"), user_blocks), F.pmod(F.xxhash64("item_id"), item_blocks)
    asked = asked.select("*", user_block.alias("user_block"), F.explode(F.sequence(F.lit(0), item_blocks - 1)).alias("item_block"))
    items = items.select("*", item_block.cast("int").alias("item_block"), F.explode(F.sequence(F.lit(0), user_blocks - 1)).alias("user_block"))
    blocks = [F.col("user_block").cast("int"), F.col("item_block")]

    def best(asked: pa.Table, items: pa.Table) -> pa.Table:
        parts = [pa.table({"user_id": pa.array([], pa.int32()), "item_id": pa.array([], pa.int32()), "score": pa.array([], pa.float64())})]
        if asked.num_rows and items.num_rows:
            ids, y = items["item_id"].to_numpy(), _matrix(items["features"])
            order = np.argsort(ids)
            ids, y = ids[order], y[order]
            for start in range(0, asked.num_rows, USERS_AT_ONCE):
                part = asked.slice(start, USERS_AT_ONCE)
                lists = part["seen"].combine_chunks()
                rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                places = np.searchsorted(ids, lists.flatten().to_numpy())
                known = np.append(ids, -1)[places] == lists.flatten().to_numpy()
                user, item, score = _best_pairs(_matrix(part["features"]), y, k, (rows[known], places[known]))
                parts.append(pa.table({"user_id": part["user_id"].to_numpy()[user], "item_id": ids[item], "score": score}))
        return pa.concat_tables(parts)

    found = asked.groupBy(*blocks).cogroup(items.groupBy(*blocks)).applyInArrow(best, "user_id int, item_id int, score double")
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("item_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "item_id", "score")


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The rows of a column of equally long float vectors."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy().reshape(len(vectors), -1) if len(vectors) else np.empty((0, 0), np.float32)


def _best_pairs(x: np.ndarray, y: np.ndarray, k: int, seen: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of ``x``, row of ``y`` and dot product of the k best ``y`` of each ``x``, ties by the smaller row.

    ``seen`` pairs of rows are left out. A matrix product in single precision
    finds all pairs that its rounding allows among the best; these are then
    scored exactly, so that equal vectors tie.
    """
    rough = x @ y.T
    rough[seen] = -np.inf
    rounding = 2 * x.shape[1] * np.finfo(np.float32).eps * np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1).max()
    least = np.maximum(_kth_at_least(rough, k) - rounding, np.finfo(np.float32).min)
    user, item = np.divmod(np.flatnonzero(rough >= least[:, None].astype(np.float32)), len(y))
    score = np.empty(len(user))
    for start in range(0, len(user), PAIRS_AT_ONCE):
        part = slice(start, start + PAIRS_AT_ONCE)
        score[part] = (x[user[part]].astype(float) * y[item[part]]).sum(axis=1)
    order = np.lexsort((item, -score, user))
    user, item, score = user[order], item[order], score[order]
    place = np.arange(len(user)) - np.searchsorted(user, user)
    return user[place < k], item[place < k], score[place < k]


def _kth_at_least(scores: np.ndarray, k: int) -> np.ndarray:
    """A lower bound of each row's k-th largest score, mostly that score itself.

    The k-th largest of the maxima of separate groups of columns is one, and
    finding maxima takes a fraction of the time of ordering whole rows.
    """
    groups = max(GROUPS, k)
    whole = scores.shape[1] // groups * groups
    if whole:
        most = scores[:, :whole].reshape(len(scores), -1, groups).max(axis=1)
        scores = np.concatenate([most, scores[:, whole:]], axis=1)
    place = max(0, scores.shape[1] - k)
    return np.partition(scores, place, axis=1)[:, place]


def solved_users(
    interactions: DataFrame, item_factors: DataFrame, reg: float = 0.02, alpha: float = 1.0
) -> DataFrame:
    """``id, features``: a vector for each user of ``interactions``, with the item factors held fixed.

    A vector x minimizes the objective of implicit ALS for one user with the
    summed weights r: the sum over all items of ``(1 + alpha |r|) (p - x.y)^2``,
    where p is 1 if r is positive and else 0, plus ``reg |x|^2`` times the number
    of items with positive r. Items without factors are ignored, and users who
    have no others get no vector. Users are solved in blocks, and each block is
    sent every item it needs once. A user's items are read in item order, so
    equal histories give equal vectors.
    """
    first = item_factors.select(F.size("features")).first()
    if first is None:
        return interactions.sparkSession.createDataFrame([], "id int, features array<float>")
    histories, needed = _history_blocks(stored(pair_weights(interactions), "pairs"))
    return _solved_blocks(histories, needed, item_factors, first[0], reg, alpha)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows as written once to the shared checkpoint folder, so that later steps read them."""
    path = work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _history_blocks(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``id, block, watched``, one row per user with the items in order, and the distinct ``block, item_id``."""
    slots = pairs.sparkSession.sparkContext.defaultParallelism
    blocks = max(3 * slots, -(-pairs.count() // PAIRS_TOGETHER))
    block = F.pmod(F.xxhash64("user_id"), F.lit(blocks)).cast("int").alias("block")
    item = F.struct(F.col("item_id").cast("int").alias("item_id"), F.col("weight").cast("double").alias("weight"))
    watched = pairs.groupBy("user_id").agg(F.array_sort(F.collect_list(item)).alias("watched"))
    histories = stored(watched.select(F.col("user_id").cast("int").alias("id"), block, "watched"), "histories")
    return histories, stored(pairs.select(block, F.col("item_id").cast("int").alias("item_id")).distinct(), "needed_items")


def _squares(vectors: DataFrame, size: int) -> np.ndarray:
    """The sum of ``y y'`` over all vectors: one matrix per task, added in a fixed order so that it is repeatable."""

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                y = _matrix(batch.column("features")).astype(float)
                total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = vectors.select(F.col("features").cast("array<float>").alias("features")).mapInArrow(squares, "total binary").collect()
    return sum((np.frombuffer(part) for part in sorted(p[0] for p in parts)), np.zeros(size * size)).reshape(size, size)


def _solve(left: np.ndarray, right: np.ndarray, liked: np.ndarray, reg: float) -> np.ndarray:
    """Solve one regularized system per row; a vector without anything liked is zero."""
    diagonal = np.arange(left.shape[1])
    left[liked == 0] = np.eye(left.shape[1])
    left[:, diagonal, diagonal] += reg * liked[:, None]
    return np.linalg.solve(left, right[:, :, None])[:, :, 0]


def _solved_blocks(histories: DataFrame, needed: DataFrame, item_factors: DataFrame, size: int, reg: float, alpha: float) -> DataFrame:
    """``id, features``: the users of each block solved from the items that the block needs."""
    everything = _squares(item_factors, size)
    factors = item_factors.select(F.col("id").cast("int").alias("item_id"), F.col("features").cast("array<float>").alias("features"))

    def solve(users: pa.Table, items: pa.Table) -> pa.Table:
        users, items = users.sort_by("id"), items.sort_by("item_id")
        ids, watched = items["item_id"].to_numpy(), users["watched"].combine_chunks()
        user = np.repeat(np.arange(len(watched)), watched.value_lengths().to_numpy())
        item, weight = (watched.flatten().field(i).to_numpy() for i in (0, 1))
        place = np.searchsorted(ids, item)
        known = np.append(ids, -1)[place] == item
        user, place, weight = user[known], place[known], weight[known]
        kept, starts = np.unique(user, return_index=True)
        ends, found = np.append(starts[1:], len(user)), [np.empty((0, size))]
        y = _matrix(items["features"]).astype(float) if len(kept) else None
        for first in range(0, len(kept), SOLVED_AT_ONCE):
            some = range(first, min(first + SOLVED_AT_ONCE, len(kept)))
            left, right, liked = np.tile(everything, (len(some), 1, 1)), np.empty((len(some), size)), np.empty(len(some))
            for n, i in enumerate(some):
                own, r = y[place[starts[i] : ends[i]]], weight[starts[i] : ends[i]]
                extra = alpha * np.abs(r)
                left[n] += (own.T * extra) @ own
                right[n], liked[n] = ((1 + extra) * (r > 0)) @ own, (r > 0).sum()
            found.append(_solve(left, right, liked, reg))
        x = np.concatenate(found).astype(np.float32)
        vectors = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * size, x.ravel())
        return pa.table({"id": users["id"].take(pa.array(kept)), "features": vectors})

    sent = needed.join(factors, "item_id")
    return histories.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(solve, "id int, features array<float>")


def with_factors(model: ALSModel, **factors: DataFrame) -> ALSModel:
    """The model with other ``userFactors`` or ``itemFactors``: ``id, features`` rows in place of its own.

    A saved model keeps its vectors in tables of their own, which are written
    anew in a fresh copy; ``model`` and its files stay as they are.
    """
    path = work_path(next(iter(factors.values())).sparkSession, "model_with_factors")
    model.write().save(path)
    for side, vectors in factors.items():
        vectors.select("id", "features").write.mode("overwrite").parquet(f"{path}/{side}")
    return ALSModel.load(path)


def drop_seen(recommendations: DataFrame, history: DataFrame) -> DataFrame:
    """Remove recommended items the user already has (anti-join on user and item)."""
    seen = history.select("user_id", "item_id").distinct()
    return recommendations.join(seen, ["user_id", "item_id"], "left_anti")


# ---------------------------------------------------------------------------
# Popularity stand-in model.
# ---------------------------------------------------------------------------


def item_popularity(train: DataFrame) -> DataFrame:
    """``item_id, pop``: number of training rows per item."""
    return train.groupBy("item_id").agg(F.count(F.lit(1)).alias("pop"))


def popularity_scores(test: DataFrame, popularity: DataFrame) -> DataFrame:
    """Score test rows by ``2 * pop / top``; rows of items without training rows drop out.

    ``top`` is the largest popularity. The join multiplies repeated test rows.
    """
    top = popularity.agg(F.max("pop")).scalar()
    scores = popularity.select("item_id", (F.lit(2.0) * F.col("pop") / top).alias("score"))
    pairs = test.select("user_id", "item_id").distinct().join(scores, "item_id")
    return test.join(pairs, ["user_id", "item_id"]).select("user_id", "item_id", "score", F.col("weight").alias("label"))


def popular_unseen(users_history: DataFrame, popularity: DataFrame, k: int = 10) -> DataFrame:
    """Per user, the k most popular items the user has not seen, refilled to k.

    Items rank by ``pop`` descending then ``item_id``; ``score`` is ``pop``.

    A user who has seen m of the ranked items finds the answer among the
    first k + m ranks, so each user expands exactly k + m candidate ranks
    (never the full user-by-item product): the work is linear in users plus
    interactions. The ranked item list has one row per item.
    """
    order = [F.desc("pop"), F.asc("item_id")]
    ranked = assign_row_index(popularity.where(F.col("pop") > 0), order, "_g0").select(
        "item_id", "pop", (F.col("_g0") + 1).alias("_g")
    )
    n_items = ranked.agg(F.count(F.lit(1))).first()[0]
    ranked_dim = ranked
    seen = users_history.select("user_id", "item_id").distinct()
    users = users_history.select("user_id").distinct()
    seen_ranked = seen.join(ranked_dim, "item_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("_m"))
    depth = F.least(F.lit(k) + F.coalesce(F.col("_m"), F.lit(0)), F.lit(n_items))
    candidates = users.join(seen_ranked, "user_id", "left").select(
        "user_id", F.explode(F.sequence(F.lit(1), depth)).alias("_g")
    ).where(F.lit(n_items) > 0)
    named = candidates.join(ranked_dim, "_g").join(seen, ["user_id", "item_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy("_g")
    return (
        named.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("user_id", F.col("rank").cast("int").alias("rank"), "item_id", F.col("pop").alias("score"))
    )
