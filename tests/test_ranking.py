"""Ranked lists: ties, refilling, quality measures, and vectors of new users."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS, ALSModel

from watchkit.operators import recommend
from watchkit.runtime import work_path


@pytest.fixture(scope="module")
def tied_model(spark):
    """A model in which the items 100 to 139 have the same score for every user; 1 and 2 are better."""
    rows = spark.createDataFrame([(1, 100, 1.0), (2, 101, 1.0)], "user_id int, item_id int, weight double")
    path = work_path(spark, "tied_model")
    recommend.als_train(rows, rank=2, iterations=1).write().save(path)
    items = [(i, [1.0, 0.5]) for i in range(100, 140)] + [(1, [2.0, 0.0]), (2, [3.0, 0.0])]
    users = [(1, [1.0, 0.0]), (2, [1.0, 0.0])]
    for name, vectors in (("itemFactors", items), ("userFactors", users)):
        spark.createDataFrame(vectors, "id int, features array<float>").write.mode("overwrite").parquet(f"{path}/{name}")
    return ALSModel.load(path)


def test_tied_items_are_refilled_by_smallest_id(spark, tied_model):
    history = spark.createDataFrame([(2, 2, 1.0), (2, 100, 1.0), (2, 103, 1.0)], "user_id int, item_id int, weight double")
    lists: dict[int, list[int]] = {}
    for r in recommend.recommend_unseen_refilled(tied_model, history, k=10).orderBy("user_id", "rank").collect():
        lists.setdefault(r.user_id, []).append(r.item_id)
    assert lists == {1: [2, 1, *range(100, 108)], 2: [1, 101, 102, *range(104, 111)]}


def test_blocks_of_users_and_items_give_the_lists_of_all_pairs(spark, tied_model, monkeypatch):
    draw = np.random.default_rng(3)
    vectors = {side: draw.normal(size=(n, 2)).astype(np.float32) for side, n in (("user", 7), ("item", 50))}
    path = work_path(spark, "blocks_model")
    tied_model.write().save(path)
    for side, x in vectors.items():
        rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id int, features array<float>")
        rows.write.mode("overwrite").parquet(f"{path}/{side}Factors")
    model = ALSModel.load(path)
    seen = {u: set(range(0, 50, u + 1)) for u in range(1, 7)} | {0: set(range(48))}
    history = spark.createDataFrame([(u, i) for u, items in seen.items() for i in items], "user_id int, item_id int")
    monkeypatch.setattr(recommend, "USERS_TOGETHER", 3)
    monkeypatch.setattr(recommend, "ITEMS_TOGETHER", 8)
    monkeypatch.setattr(ALSModel, "recommendForUserSubset", lambda *_: pytest.fail("asks for lists as long as the histories"))
    found: dict[int, list[int]] = {}
    for r in recommend.recommend_unseen_refilled(model, history, k=4).orderBy("user_id", "rank").collect():
        found.setdefault(r.user_id, []).append(r.item_id)
    score = vectors["user"].astype(float) @ vectors["item"].T.astype(float)
    assert found == {u: sorted(set(range(50)) - seen[u], key=lambda i: (-score[u, i], i))[:4] for u in range(7)}


def test_vectors_of_new_users_minimize_the_objective(spark):
    draw = np.random.default_rng(5)
    y = {i: draw.normal(size=4).astype(np.float32).astype(float) for i in range(12)}
    items = spark.createDataFrame([(i, v.tolist()) for i, v in y.items()], "id int, features array<float>")
    weights = {7: {1: 2.0, 3: 1.5, 5: -1.0}, 8: {0: 1.0, 99: 4.0}, 9: {99: 1.0}, 10: {3: 1.5, 5: -1.0, 1: 2.0}}
    rows = [(u, i, w / 2) for u, row in weights.items() for i, w in row.items()] * 2  # repeated rows are summed
    found = {r.id: np.array(r.features) for r in recommend.solved_users(
        spark.createDataFrame(rows, "user_id int, item_id int, weight double"), items, reg=0.3, alpha=2.0
    ).collect()}
    assert set(found) == {7, 8, 10} and (found[7] == found[10]).all()

    for user in (7, 8):
        def gradient(x):
            r = {i: weights[user].get(i, 0.0) for i in y}
            slope = 2 * 0.3 * sum(v > 0 for v in r.values()) * x
            return slope - sum(2 * (1 + 2.0 * abs(r[i])) * ((r[i] > 0) - x @ y[i]) * y[i] for i in y)

        assert np.abs(gradient(found[user])).max() < 1e-4 < np.abs(gradient(found[user] + 0.01)).max()


def test_users_are_solved_without_a_vector_per_watched_item(spark):
    items = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(9)], "id int, features array<float>")
    rows = spark.createDataFrame([(u, i, 1.0) for u in range(3) for i in range(9)], "user_id int, item_id int, weight double")
    plan = recommend.solved_users(rows, items)._jdf.queryExecution().analyzed().toString()
    assert "collect_list" not in plan  # histories gathered with their items' vectors are rank times as large


def test_rounds_in_blocks_give_the_vectors_of_mllib(spark):
    # Made-up histories: lengths from 1 to 30 on both sides of the rank, and some weights that are not positive.
    draw = np.random.default_rng(5)
    rows = [(u, int(i), float(draw.integers(-1, 5))) for u in range(60) for i in draw.permutation(40)[: 1 + u % 30]]
    pairs = spark.createDataFrame(rows, "user_id int, item_id int, weight double")
    ours = recommend.als_train(pairs, rank=8, iterations=3, reg=0.1, alpha=2.0, seed=3, user_blocks=3, item_blocks=2)
    als = ALS(rank=8, maxIter=3, regParam=0.1, alpha=2.0, implicitPrefs=True, userCol="user_id", itemCol="item_id", ratingCol="weight", seed=3)
    theirs = als.setParams(numUserBlocks=3, numItemBlocks=2).fit(pairs.repartition(1))
    score = lambda model: {(u.id, i.id): np.dot(u.features, i.features) for u in model.userFactors.collect() for i in model.itemFactors.collect()}
    found, expected = score(ours), score(theirs)
    assert found.keys() == expected.keys()
    assert max(abs(found[p] - expected[p]) for p in expected) < 1e-3


def test_best_pairs_among_more_items_than_groups():
    draw = np.random.default_rng(4)
    x, y = draw.normal(size=(5, 3)).astype(np.float32), draw.normal(size=(1300, 3)).astype(np.float32)
    y[600:650] = y[7]  # equal vectors go by the smaller row
    user, item, _ = recommend._best_pairs(x, y, 60, (np.array([0, 0]), np.array([7, 9])))
    for u in range(5):
        exact = (x[u].astype(float) * y).sum(axis=1)
        exact[[7, 9] if u == 0 else []] = -np.inf
        assert item[user == u].tolist() == np.lexsort((np.arange(1300), -exact))[:60].tolist()
