"""Small hand-built cases for the operators, including the edge cases each one promises."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from watchkit.functions.parsing import token_is_valid
from watchkit.operators import catalog as cat
from watchkit.operators import interactions as ix
from watchkit.operators import learn, recommend, similarity, sketches, stats
from watchkit.operators.evaluate import binary_metrics, clamp_binarize
from watchkit.operators.indexing import assign_row_index, key_index_dictionary
from watchkit.operators.split import holdout_split
from watchkit.sources import jsontext, members, points, ratings


def test_member_lines_parse_and_reject(spark):
    lines = spark.createDataFrame([("2,x,y",), ("oops,x",), ("7",), (" 3 ,Ann, Jr",), ("4,",)], "line string")
    c = members.classify_member_lines(lines)
    assert sorted(members.typed_members(c).collect()) == [Row(id=2, name="x"), Row(id=3, name="Ann"), Row(id=4, name="")]
    assert sorted(members.rejected_members(c).collect()) == [Row(line="7", reason="fields"), Row(line="oops,x", reason="id")]


def test_rating_lines_reasons_and_strict_mode(spark):
    lines = spark.createDataFrame(
        [("1,2,7",), (" 3 , 4 ,7.5\r",), ("5,6,8,web",), ("",), ("a,2,3",), ("1,2,",), ("1,2",), ("1,2,NaN",)],
        "line string",
    )
    c = ratings.classify_rating_lines(lines)
    assert sorted(ratings.typed_ratings(c).collect()) == [
        Row(fromUserId=1, toUserId=2, rating=7.0),
        Row(fromUserId=3, toUserId=4, rating=7.5),
        Row(fromUserId=5, toUserId=6, rating=8.0),
    ]
    assert dict((r.line, r.reason) for r in ratings.rejected_lines(c).collect()) == {
        "": "fields", "a,2,3": "id", "1,2,": "rating", "1,2": "fields", "1,2,NaN": "rating",
    }
    with pytest.raises(Exception):
        ratings.strict_ratings(lines).collect()
    assert ratings.strict_ratings(lines.limit(1)).count() == 1


def test_json_reencode_and_schema_inference(spark):
    rows = spark.createDataFrame([(1, 2, 3.0), (1, 3, 3.5)], ratings.RATING_SCHEMA)
    texts = ratings.ratings_to_json(rows)
    assert sorted(r.json for r in texts.collect()) == [
        '{"fromUserId":1,"toUserId":2,"rating":3}',
        '{"fromUserId":1,"toUserId":3,"rating":3.5}',
    ]
    fields = jsontext.infer_flat_schema(texts)
    assert fields == [("fromUserId", "bigint"), ("rating", "double"), ("toUserId", "bigint")]
    back = jsontext.parse_json_texts(texts, fields)
    assert sorted(back.select("fromUserId", "toUserId", "rating").collect()) == sorted(rows.collect())
    whole = jsontext.infer_flat_schema(ratings.ratings_to_json(rows.limit(1)))
    assert dict(whole)["rating"] == "bigint"


def test_tokens_repeated_items_empty_and_malformed(spark):
    rows = spark.createDataFrame(
        [("d1", "3:1 3:2 "), ("d2", ""), ("d3", "3"), ("d4", None), ("d5", "07:1.5  12:x 4294967296:1 2147483647:-2")],
        "imei string, feature string",
    )
    got = sorted(tuple(r) for r in ix.parse_interactions(rows, ["imei"]).collect())
    assert got == [("d1", 3, 1.0), ("d1", 3, 2.0), ("d5", 7, 1.5), ("d5", 2147483647, -2.0)]
    bad = sorted(tuple(r) for r in ix.invalid_tokens(rows, ["imei"]).collect())
    assert bad == [("d3", 1, "3"), ("d5", 2, "12:x"), ("d5", 3, "4294967296:1")]


def test_row_index_is_consecutive_and_partition_independent(spark):
    keys = spark.createDataFrame([("a",), ("a",), ("b",)], "k string")
    for parts in (1, 2, 5):
        got = sorted(tuple(r) for r in assign_row_index(keys.repartition(parts), [F.col("k")], "i", parts).collect())
        assert got == [("a", 0), ("a", 1), ("b", 2)]
    d = key_index_dictionary(assign_row_index(keys, [F.col("k")], "i"), "k", "i")
    assert sorted(tuple(r) for r in d.collect()) == [("a", 1), ("b", 2)]
    many = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v"))
    ids = [r.i for r in assign_row_index(many, [F.col("v")], "i", 7).orderBy("v").collect()]
    assert ids == list(range(1000))


def test_user_ids_follow_device_then_history(spark):
    snap = spark.createDataFrame(
        [("b", "1:1", 1), (None, "2:1", 1), ("a", "3:1", 1), ("a", None, 1), ("a", "3:1", 1)],
        "imei string, feature string, stat_date int",
    )
    users = ix.index_users(snap)
    got = sorted((r.user_id, r.imei, r.feature) for r in users.collect())
    assert got == [(0, None, "2:1"), (1, "a", None), (2, "a", "3:1"), (3, "a", "3:1"), (4, "b", "1:1")]
    assert sorted(tuple(r) for r in ix.device_dictionary(users).select("imei", "user_id").collect()) == [("a", 3), ("b", 4)]


def test_holdout_split_is_repeatable_across_partitionings(spark):
    rows = spark.range(0, 2000).select(
        (F.col("id") % 97).cast("int").alias("user_id"), (F.col("id") % 13).cast("int").alias("item_id"), F.lit(1.0).alias("weight")
    )
    a = sorted(tuple(r) for r in holdout_split(rows.repartition(2)).collect())
    b = sorted(tuple(r) for r in holdout_split(rows.repartition(5)).collect())
    assert a == b and len(a) == 2000
    by_key = {}
    for u, i, _, s in a:
        by_key.setdefault((u, i), set()).add(s)
    assert all(len(v) == 1 for v in by_key.values())
    share = sum(1 for r in a if r[3] == "test") / len(a)
    assert 0.1 < share < 0.3


def test_attach_names_keeps_rows_and_collapses_dictionary(spark):
    inter = spark.createDataFrame([(0, 1), (0, 2), (1, 1)], "user_id int, item_id int")
    catalog = spark.createDataFrame(
        [("V1", "b", 1, 5), ("V1", "a", 1, 5), ("V9", "z", 9, 5), ("V1", "old", 2, 4)],
        "code string, name string, column_index bigint, stat_date int",
    )
    named = cat.attach_names(inter, cat.item_names(catalog, 5))
    assert sorted(tuple(r) for r in named.collect()) == [(0, 1, "b"), (0, 2, None), (1, 1, "b")]


def test_catalog_merge_is_order_free_and_idempotent(spark):
    catalog = spark.createDataFrame(
        [("V1", "a", 1, 1), ("V1", "b", 1, 2), ("V2", None, 2, 2), ("V2", "x", 2, 1), ("V3", "c", 3, 1)],
        "code string, name string, column_index bigint, stat_date int",
    )
    d1, d2 = cat.day_entries(catalog, 1), cat.day_entries(catalog, 2)
    forward = sorted(tuple(r) for r in cat.merge_entries(d1, d2).collect())
    backward = sorted(tuple(r) for r in cat.merge_entries(d2, d1).collect())
    twice = sorted(tuple(r) for r in cat.merge_entries(cat.merge_entries(d1, d2), d2).collect())
    direct = sorted(tuple(r) for r in cat.current_names(catalog).collect())
    assert forward == backward == twice == direct
    assert (2, "V2", None, 1, 2) in forward


def test_unit_and_heavy_user_counts(spark):
    inter = spark.createDataFrame(
        [(0, 1, 0.5), (0, 2, 0.5), (1, 1, 1.0), (1, 2, 2.0), (2, 3, 1.0), (2, 3, 1.0), (3, 1, 20.0), (4, 1, 20.5)],
        "user_id int, item_id int, weight double",
    )
    users = ix.user_weights(spark.createDataFrame([("1:0.5 2:0.5",), ("1:1 2:2",), ("3:1  3:1",), ("1:20",), ("1:20.5 x",), ("",), (None,)], "feature string"))
    assert ix.unit_total_users(users).first().n == 1
    assert ix.unit_weight_users(users).first().n == 2
    assert {tuple(r) for r in ix.user_total_histogram(users).collect()} == {(1.0, 1), (3.0, 1), (2.0, 1), (20.0, 1), (20.5, 1)}
    assert tuple(ix.snapshot_profile(users, inter).first()) == (8, 5, 3, 1, 2, 1, 0, 3)
    assert [r.user_id for r in ix.heavy_users(inter).collect()] == [4]
    assert ix.singleton_item_count(inter).first().n == 0


def test_population_stddev_is_stable(spark):
    df = spark.createDataFrame(
        [("x", 500.0), ("x", 200.0), ("x", 0.0), ("one", 3.0), ("tenths", 0.1), ("tenths", 0.1), ("tenths", 0.1),
         ("big", 1e9 + 1), ("big", 1e9 + 2), ("big", 1e9 + 3), ("none", None)],
        "state string, discount double",
    )
    got = {r.state: r.stddev for r in stats.group_stddev(df, ["state"], "discount").collect()}
    assert got["x"] == pytest.approx(205.480467, abs=1e-6)
    assert got["one"] == 0.0
    assert got["tenths"] == pytest.approx(0.0, abs=1e-12)
    assert got["big"] == pytest.approx(0.816497, abs=1e-6)
    assert got["none"] is None


def test_replace_column_and_keyword_counts(spark):
    df = spark.createDataFrame([(1, 2.0, "s"), (2, None, "t")], "id int, discount double, state string")
    out = stats.replace_column(df, "discount", lambda c: c + 1, "transformed")
    assert out.columns == ["id", "transformed", "state"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, 3.0, "s"), (2, None, "t")]
    lines = spark.createDataFrame([("aa",), ("ab",), ("A",), ("",), ("b",)], "line string")
    got = {r.keyword: r.n for r in stats.keyword_line_counts(lines, ["a", "b", "a"]).collect()}
    assert got == {"a": 2, "b": 2}
    assert tuple(stats.line_counts(lines).first()) == (5, 1)


def test_recommendations_drop_seen_and_popularity_refill(spark):
    recs = spark.createDataFrame([(0, 1, 1, 0.9), (0, 2, 2, 0.8)], "user_id int, rank int, item_id int, score double")
    seen = spark.createDataFrame([(0, 1, 1.0)], "user_id int, item_id int, weight double")
    assert [(r.rank, r.item_id) for r in recommend.drop_seen(recs, seen).collect()] == [(2, 2)]
    pop = spark.createDataFrame([(1, 30), (2, 20), (3, 10)], "item_id int, pop bigint")
    got = recommend.popular_unseen(seen, pop, k=2).orderBy("rank").collect()
    assert [(r.rank, r.item_id, r.score) for r in got] == [(1, 2, 20), (2, 3, 10)]


def test_popular_unseen_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    hist = [(int(u), int(i), 1.0) for u, i in zip(rng.integers(0, 40, 400), rng.integers(0, 30, 400))]
    seen = spark.createDataFrame(hist, "user_id int, item_id int, weight double")
    pops = {}
    for _, i, _ in hist:
        pops[i] = pops.get(i, 0) + 1
    pop = spark.createDataFrame(list(pops.items()), "item_id int, pop bigint")
    got = {(r.user_id, r.rank): r.item_id for r in recommend.popular_unseen(seen, pop, k=5).collect()}
    order = sorted(pops, key=lambda i: (-pops[i], i))
    want = {}
    for u in {u for u, _, _ in hist}:
        s = {i for uu, i, _ in hist if uu == u}
        for rank, item in enumerate([i for i in order if i not in s][:5], start=1):
            want[(u, rank)] = item
    assert got == want


def test_cosine_and_top_k(spark):
    vecs = spark.createDataFrame(
        [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 1.0]), (3, [0.0, 0.0])], "id int, features array<double>"
    )
    sims = {r.id: r.similarity for r in similarity.cosine_to_query(vecs, 0).collect()}
    assert sims[0] == pytest.approx(1.0) and sims[1] == pytest.approx(0.707107, abs=1e-6)
    assert sims[2] == pytest.approx(0.0) and sims[3] is None
    top = similarity.top_k_similar(similarity.cosine_to_query(vecs, 0), 4).collect()
    assert [r.id for r in top] == [0, 1, 2, 3] and [r.rank for r in top] == [1, 2, 3, 4]
    assert similarity.cosine_to_query(vecs, 99).count() == 0


def test_clamp_binarize_drops_null_and_nan(spark):
    scored = spark.createDataFrame(
        [(-0.2,), (0.5,), (0.51,), (1.7,), (float("nan"),), (None,)], "score double"
    )
    got = [r.predicted for r in clamp_binarize(scored).orderBy("score").collect()]
    assert got == [0.0, 0.0, 1.0, 1.0]


def test_binary_metrics_closed_forms(spark):
    rows = [(1.0, 1.0)] * 3 + [(1.0, 0.0)] + [(0.0, 1.0)] * 2 + [(0.0, 0.0)] * 4
    m = binary_metrics(spark.createDataFrame(rows, "predicted double, label double")).first()
    assert m.n == 10 and m.n_correct == 7
    assert m.rmse == pytest.approx(0.547723, abs=1e-6)
    assert m.auc_roc == pytest.approx(0.7) and m.auc_pr == pytest.approx(0.7)
    old = binary_metrics(spark.createDataFrame(rows, "predicted double, label double"), pr_starts_at_one=True).first()
    assert old.auc_pr == pytest.approx(0.775)
    only_pos = binary_metrics(spark.createDataFrame([(1.0, 1.0), (0.0, 1.0)], "predicted double, label double")).first()
    assert only_pos.auc_roc is None
    none_pred = binary_metrics(spark.createDataFrame([(0.0, 1.0), (0.0, 0.0)], "predicted double, label double")).first()
    assert none_pred.auc_roc == pytest.approx(0.5) and none_pred.auc_pr == pytest.approx(0.5)


def test_logreg_rounds(spark):
    pts = spark.createDataFrame([(1.0, [1.0, 2.0]), (-1.0, [-1.0, 0.0])], "label double, features array<double>")
    assert learn.logreg_gradient_descent(pts, dims=2, iterations=1) == pytest.approx([1.0, 1.0])
    assert learn.logreg_gradient_descent(pts, dims=2, iterations=2) == pytest.approx([1.316367, 1.094852], abs=1e-6)


def test_logreg_matches_numpy(spark):
    # Both per-round strategies: array lambdas (small inputs) and generated arithmetic.
    rng = np.random.default_rng(7)
    y = np.where(rng.random(300) < 0.5, -1.0, 1.0)
    x = rng.normal(0.7 * y[:, None], 1.0, size=(300, 3))
    pts = spark.createDataFrame([(float(a), [float(v) for v in b]) for a, b in zip(y, x)], "label double, features array<double>")
    w = np.zeros(3)
    for _ in range(4):
        w = w - ((1 / (1 + np.exp(-y * (x @ w))) - 1) * y) @ x * 0.01
    assert learn.logreg_gradient_descent(pts, dims=3, iterations=4, step=0.01) == pytest.approx(list(w), rel=1e-9)


def test_kmeans_assign_ties_and_two_rounds(spark):
    one = spark.createDataFrame([(1, [1.0])], "point_id int, features array<double>")
    r = learn.kmeans_assign(one, [[0.0], [2.0]]).first()
    assert (r.cluster, r.distance) == (1, 1.0)
    pts = spark.createDataFrame([(i, [float(v)]) for i, v in enumerate([0, 2, 10, 12])], "point_id int, features array<double>")
    centers, _ = learn.kmeans_train(pts, k=3, dims=1, max_rounds=2, initial=[[0.0], [10.0], [100.0]])
    assert centers == [[1.0], [11.0], [100.0]]


def test_kmeans_seeds_skip_repeated_vectors_and_need_k(spark):
    pts = spark.createDataFrame(
        [(5, [1.0, 1.0]), (1, [2.0, 2.0]), (3, [2.0, 2.0]), (9, [3.0, 3.0])], "point_id int, features array<double>"
    )
    assert learn.kmeans_initial_centers(pts, 3) == [[2.0, 2.0], [1.0, 1.0], [3.0, 3.0]]
    with pytest.raises(ValueError):
        learn.kmeans_initial_centers(pts, 4)


def test_kmeans_seeds_look_past_many_repeats(spark):
    rows = [(i, [1.0, 2.0]) for i in range(20)] + [(20, [float("nan"), 0.0]), (21, [float("nan"), -0.0]), (22, [3.0, 4.0])]
    pts = spark.createDataFrame(rows, "point_id long, features array<double>")
    seeds = learn.kmeans_initial_centers(pts, 3)
    assert [seeds[0], seeds[2]] == [[1.0, 2.0], [3.0, 4.0]]
    assert np.isnan(seeds[1][0])


def test_kmeans_matches_numpy(spark):
    # Both per-round strategies: array lambdas (small inputs) and generated arithmetic.
    rng = np.random.default_rng(11)
    x = np.concatenate([rng.normal(c, 1.0, size=(60, 2)) for c in (0, 8, 16)])
    pts = spark.createDataFrame([(i, [float(a), float(b)]) for i, (a, b) in enumerate(x)], "point_id int, features array<double>")
    init = [list(x[0]), list(x[1]), list(x[2])]
    got, _ = learn.kmeans_train(pts, k=3, dims=2, initial=init)
    c = np.array(init)
    for _ in range(100):
        a = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
        n = np.array([x[a == j].mean(0) if (a == j).any() else c[j] for j in range(3)])
        moved = ((n - c) ** 2).sum()
        c = n
        if moved <= 0.001:
            break
    assert np.allclose(np.array(got), c)


def test_point_lines_parse(spark):
    lines = spark.createDataFrame(
        [("+1 1 2 3",), ("-1.0  4 5 6 7",), ("",), ("1 2",), ("0 1 2 3",), ("1 1 NaN 3",), ("1 1 2 x",)], "line string"
    )
    c = points.classify_point_lines(lines, dims=3)
    got = sorted((r.label, tuple(r.features)) for r in points.labeled_points(c).collect())
    assert got == [(-1.0, (4.0, 5.0, 6.0)), (1.0, (1.0, 2.0, 3.0))]
    reasons = {r.line: r.reason for r in points.rejected_points(c).collect()}
    assert reasons == {"": "empty", "1 2": "fields", "0 1 2 3": "label", "1 1 NaN 3": "value", "1 1 2 x": "value"}


def test_point_status(spark):
    df = spark.createDataFrame(
        [(None,), ([1.0],), ([1.0, None],), ([1.0, float("nan")],), ([1.0, 2.0],)], "features array<double>"
    )
    got = [r.s for r in df.select(points.point_status(F.col("features"), 2).alias("s")).collect()]
    assert got == ["null_features", "wrong_length", "null_element", "nan_element", "valid"]


def test_als_recovers_planted_groups(spark):
    rows = [
        (u, i, 1.0)
        for u in range(40)
        for i in range(20)
        if u % 2 == i % 2 and (u // 2 + i // 2) % 5 != 0
    ]
    inter = spark.createDataFrame(rows, "user_id int, item_id int, weight double")
    model = recommend.als_train(inter, rank=2, iterations=10, reg=0.02, seed=42, user_blocks=2, item_blocks=2)
    counts = recommend.factor_counts(model.userFactors, model.itemFactors).first()
    assert (counts.n_users, counts.n_items) == (40, 20)
    recs = recommend.recommend_top_k(model, 10).collect()
    for r in recs:
        assert r.item_id % 2 == r.user_id % 2
    per_user = {}
    for r in recs:
        per_user.setdefault(r.user_id, []).append(r.score)
    assert all(s == sorted(s, reverse=True) for s in per_user.values())
    assert not math.isnan(recs[0].score)


def test_refilled_recommendations_match_brute_force(spark):
    # Users see from 1 to 29 of 30 items, so their depth tiers differ; one
    # user has seen all items but two; history also names an item the model
    # does not know (99) and holds a repeated row.
    rng = np.random.default_rng(7)
    train = [(u, i, float(rng.integers(1, 4))) for u in range(12) for i in range(30) if i <= 2 * u + 1 and i % 7 != u % 7]
    train += [(11, i, 1.0) for i in range(28)] + [(3, 2, 1.0), (5, 28, 2.0), (6, 29, 1.0)]
    history_only = [(0, 99, 1.0), (1, 5, 1.0), (2, 29, 1.0)]
    inter = spark.createDataFrame(train, "user_id int, item_id int, weight double")
    history = spark.createDataFrame(train + history_only, "user_id int, item_id int, weight double")
    model = recommend.als_train(inter, rank=3, iterations=5, reg=0.05, seed=1, user_blocks=2, item_blocks=3)
    k = 4
    got = recommend.recommend_unseen_refilled(model, history, k).collect()

    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    seen = {}
    for u, i, _ in train + history_only:
        seen.setdefault(u, set()).add(i)
    expected = {}
    for u, uf in users.items():
        scored = sorted(((-float(uf @ f), i) for i, f in items.items() if i not in seen.get(u, set())))
        expected[u] = [i for _, i in scored[:k]]
    by_user = {}
    for r in sorted(got, key=lambda r: (r.user_id, r.rank)):
        by_user.setdefault(r.user_id, []).append(r.item_id)
    assert by_user == {u: v for u, v in expected.items() if v}
    assert len(by_user[11]) == 2
    assert all(len(v) == k for u, v in by_user.items() if u != 11)


def test_top_k_similar_can_leave_out_the_query(spark):
    vecs = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 1.0]), (4, [0.0, 0.0]), (5, [1.0, 0.0])], "id int, features array<double>"
    )
    sims = similarity.cosine_to_query(vecs, 1)
    kept = [r.id for r in similarity.top_k_similar(sims, 3).collect()]
    dropped = similarity.top_k_similar(sims, 3, exclude=1).collect()
    assert kept == [1, 5, 2]
    assert [r.id for r in dropped] == [5, 2, 3] and [r.rank for r in dropped] == [1, 2, 3]


def test_nearest_centre_and_ties(spark):
    # Made-up points: exact ties between centres, a point on a centre, negatives and large values.
    pts = [(1, [0.0, 0.0]), (2, [1.0, 1.0]), (3, [2.0, 0.0]), (4, [-3.5, 1e6]), (5, [0.5, 0.5]), (6, [1.0, 0.0])]
    centers = [[0.0, 0.0], [2.0, 0.0], [1.0, 1.0]]
    df = spark.createDataFrame(pts, "point_id int, features array<double>")
    coords = learn.coordinate_columns(df, 2, keep=["point_id"])
    by_columns = sorted(tuple(r) for r in learn.nearest_center_columns(coords, centers, 2).collect())
    clusters = {r[0]: r[-2] for r in by_columns}
    assert clusters[1] == 1 and clusters[3] == 2 and clusters[2] == 3
    assert clusters[6] == 1  # equally far from centres 1, 2 and 3: the lowest number wins


def test_cluster_sums_follow_the_nearest_centre(spark):
    # Made-up points: one as far from all centres, two in the second cluster, none in the third.
    points = spark.createDataFrame([(1.0, 0.0), (2.0, 0.0), (2.0, -1.0), (0.0, 0.5)], "_x0 double, _x1 double").repartition(3)
    found = learn.cluster_sums(points, [[0.0, 0.0], [2.0, 0.0], [1.0, 1.0]]).orderBy("cluster").collect()
    assert [tuple(r) for r in found] == [(1, 2, 1.0, 0.5), (2, 2, 4.0, -1.0)]


def test_strict_ratings_fail_under_count(spark):
    lines = spark.createDataFrame([("1,2,3",), ("bad",), ("4,5,6",)], "line string")
    with pytest.raises(Exception, match="invalid rating line"):
        ratings.strict_ratings(lines).count()


def test_tokens_and_numbers_do_not_end_in_line_breaks(spark):
    tokens = spark.createDataFrame([("5:1",), ("5:1\r",), ("6:2\n",)], "t string")
    assert [r[0] for r in tokens.select(token_is_valid(F.col("t"))).collect()] == [True, False, False]


def test_large_whole_ratings_have_no_fraction_in_json(spark):
    rows = spark.createDataFrame([(1, 2, 1e15), (1, 2, 7.5)], "fromUserId long, toUserId long, rating double")
    texts = [r.json for r in ratings.ratings_to_json(rows).collect()]
    assert texts == ['{"fromUserId":1,"toUserId":2,"rating":1000000000000000}', '{"fromUserId":1,"toUserId":2,"rating":7.5}']


def test_recommendations_tied_at_the_last_rank_keep_the_smaller_items(spark):
    # 40 items with the same watchers get the same factors, and so the same scores.
    rows = [(u, i, 1.0) for u in range(8) for i in range(100, 140)]
    model = recommend.als_train(spark.createDataFrame(rows, "user_id int, item_id int, weight double"), rank=4, iterations=2)
    items = recommend.recommend_top_k(model, 10).where("user_id = 3").orderBy("rank").collect()
    assert len({r["score"] for r in items}) == 1
    assert [r["item_id"] for r in items] == list(range(100, 110))


def test_heavy_hitters_among_more_values_than_the_sketch_follows(spark):
    item = F.when(F.col("id") % 50 == 0, 7).when(F.col("id") % 125 == 1, 9).otherwise(F.col("id") + 100)
    found = sketches.heavy_hitters(spark.range(200_000).select(item.cast("int").alias("item_id")), "item_id").collect()
    assert [r.item_id for r in found] == [7]
    assert abs(found[0].est_n - 4000) <= 200
    assert sketches.heavy_hitters(spark.range(0).select("id"), "id").collect() == []
