"""Audiences, retention, influence, name history, title groups and held-out classification on hand-made rows."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from watchkit.operators import audiences, evaluate, influence
from watchkit.operators import catalog as cat
from watchkit.plans import catalog, logs, points, ratings
from watchkit.streaming.tables import VersionedTable


def saved(spark, folder: str, name: str, rows: list, schema: str) -> str:
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def test_long_histories_are_paired_in_pieces(spark):
    draw = random.Random(1)
    sets = [sorted(draw.sample(range(400), n)) for n in (350, 250, 101, 100, 3, 1)] * 2
    df = spark.createDataFrame([(s,) for s in sets], "items array<int>")
    counts: dict[tuple, int] = {}
    for s in sets:
        for pair in combinations(s, 2):
            counts[pair] = counts.get(pair, 0) + 1
    assert {(r.one, r.two): r.n_both for r in audiences.shared_users(df).collect()} == counts
    pieces = audiences.paired_pieces(df).selectExpr("max(size(one) * size(two)) as most").first()
    assert pieces.most <= audiences.PIECE_ITEMS**2


def test_similar_audiences_of_a_hand_worked_case(spark):
    rows = spark.createDataFrame([("1:1 2:1 1:3 x",), ("1:2 2:1",), ("1:1 3:1",), ("2:5",), ("",), (None,)], "feature string")
    found = audiences.similar_audiences(audiences.item_sets(rows), k=1).collect()
    assert {tuple(r) for r in found} == {(1, 1, 2, 2, 0.5), (2, 1, 1, 2, 0.5), (3, 1, 1, 1, 1 / 3)}


def test_retention_over_many_dates(spark):
    rows = [("a", d) for d in range(1, 131)] * 2 + [("b", 2), ("b", 130), (" b", 2), (None, 1)]
    found = {(r.cohort_date, r.active_date): (r.cohort_size, r.n_devices, r.share) for r in audiences.retention(spark.createDataFrame(rows, "imei string, stat_date int")).collect()}
    assert found == {(1, d): (1, 1, 1.0) for d in range(1, 131)} | {(2, 2): (2, 2, 1.0), (2, 130): (2, 1, 0.5)}
    assert audiences.retention(spark.createDataFrame([], "imei string, stat_date int")).count() == 0


@pytest.mark.parametrize("together", [10_000, 3])
def test_influence_equals_a_direct_solution(spark, monkeypatch, together):
    monkeypatch.setattr(influence, "LINKS_TOGETHER", together)
    draw = random.Random(2)
    links = {(0, b): 1.0 + b % 3 for b in range(1, 60)} | {(draw.randrange(40), 100 + draw.randrange(9)): 0.5 for _ in range(50)}
    links |= {(a, a + 1): 2.0 for a in range(5, 30)}
    ids = sorted({i for pair in links for i in pair})
    n, follow = len(ids), np.zeros((len(ids), len(ids)))
    for (a, b), w in links.items():
        follow[ids.index(b), ids.index(a)] = w
    totals = follow.sum(0)
    follow = np.where(totals > 0, follow / np.where(totals > 0, totals, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * follow, np.full(n, 0.15 / n))
    found = {r.id: r.score for r in influence.influence(spark.createDataFrame([(*p, w) for p, w in links.items()], "a long, b long, weight double")).collect()}
    assert set(found) == set(ids) and sum(found.values()) == pytest.approx(1)
    assert all(abs(found[i] / w - 1) < 0.001 for i, w in zip(ids, want))
    assert influence.influence(spark.createDataFrame([], "a long, b long, weight double")).count() == 0


def test_influence_of_members(spark, scratch):
    lines = ["1,2,8", "1,2,6", "1,3,7", "2,1,5", "3,3,9", "4,1,-1", "oops"]
    saved(spark, scratch, "member_lines", [("1,Ann",), ("1,Zoe",), ("2,Bo",)], "line string")
    once, twice, doubled = (
        {r.member_id: (r.name, r.score) for r in ratings.member_influence_scores(spark, saved(spark, scratch, "rating_lines", [(x,) for x in rows], "line string")).collect()}
        for rows in (lines, lines * 2, ["1,2,16", "1,2,12", "1,3,14", *lines[3:]])
    )
    assert {i: name for i, (name, _) in once.items()} == {1: "Zoe", 2: "Bo", 3: None}
    for other in (twice, doubled):
        assert all(other[i][1] == pytest.approx(once[i][1]) for i in once)


CATALOG = [
    ("V1", "a", 1, 20260301), ("V1", "b", 1, 20260301), ("V1", "b", 1, 20260303), ("V1", None, 1, 20260304), ("V1", "b", 1, 20260305),
    ("V2", None, 2, 20260302), ("V2", None, 2, 20260305), ("V3", "c ", 3, 20260303), ("V3", "c", 3, 20260304), ("V9", "n", 9, 20260305),
]
CATALOG_SCHEMA = "code string, name string, column_index bigint, stat_date int"


def test_name_history_by_date_equals_one_build(spark, scratch):
    folder = saved(spark, scratch, "watch_catalog", CATALOG, CATALOG_SCHEMA)
    want = {
        (1, 20260301, 20260303, "V1", "b", 2, False), (1, 20260304, 20260304, "V1", None, 1, False), (1, 20260305, 20260305, "V1", "b", 1, True),
        (2, 20260302, 20260305, "V2", None, 2, True), (3, 20260303, 20260303, "V3", "c ", 1, False), (3, 20260304, 20260304, "V3", "c", 1, True),
        (9, 20260305, 20260305, "V9", "n", 1, True),
    }
    rows = lambda df: {tuple(r) for r in df.collect()}
    table = spark.read.parquet(f"{folder}/watch_catalog.parquet")
    assert rows(cat.item_versions(table)) == want
    history = VersionedTable(spark, os.path.join(scratch, "history"), cat.VERSION_SCHEMA)
    for date in (20260301, 20260302, 20260303, 20260304, 20260304, 20260305, 20260305):
        catalog.add_catalog_date(history, table, date)
    assert rows(history.latest()) == want
    with pytest.raises(ValueError):
        catalog.add_catalog_date(history, table, 20260304)
    # The job builds a new history, and only extends a stored one.
    stored = os.path.join(scratch, "stored")
    assert rows(catalog.catalog_name_history(spark, folder, stored)) == want == rows(catalog.catalog_name_history(spark, folder, stored))


def test_titles_are_grouped_by_any_function(spark, scratch):
    titles = ["Straße 7", "STRASSE ７ ", "strasse\t\n 7", "Café", "Cafe", None, "  "]
    folder = saved(spark, scratch, "watch_catalog", [("V", t, i, 20260314) for i, t in enumerate(titles)] * 2 + [("V", "cafe", 77, 20260301)], CATALOG_SCHEMA)
    found = {r.title_key: (r.n_items, r.item_ids) for r in catalog.catalog_title_groups(spark, folder).collect()}
    assert found == {"strasse 7": (3, [0, 1, 2]), "café": (1, [3]), "cafe": (1, [4]), "": (1, [6])}

    def first_letter(batch: pd.Series) -> pd.Series:
        return batch.str[:1]

    found = {r.title_key: r.item_ids for r in catalog.catalog_title_groups(spark, folder, key=first_letter).collect()}
    assert found == {"S": [0, 1], "s": [2], "C": [3, 4], " ": [6]}


def test_area_equals_counting_all_pairs(spark):
    draw = random.Random(4)
    rows = [(draw.choice([0.1, 0.5, draw.random()]), draw.random() < 0.3) for _ in range(400)]
    won = [(a > b) + (a == b) / 2 for a, up in rows if up for b, other in rows if not other]
    scored = spark.createDataFrame(rows, "score double, positive boolean")
    assert evaluate.ranked_area(scored) == pytest.approx(sum(won) / len(won))
    assert evaluate.ranked_area(scored.where("positive")) is None and evaluate.ranked_area(scored.where("false")) is None


def test_held_out_points_are_classified(spark, scratch):
    draw = random.Random(5)
    lines = [f"{y} " + " ".join(f"{y * 0.7 + draw.gauss(0, 1):.2f}" for _ in range(10)) for y in (1, -1) * 150] + ["", "1 2 3"]
    found = points.logreg_holdout_evaluation(spark, saved(spark, scratch, "point_lines", [(x,) for x in lines * 2], "line string")).first()
    trains = lambda line: int(hashlib.md5(f"42:{line}".encode()).hexdigest()[:8], 16) / 2**32 < 0.8
    rows = {side: np.array([[float(v) for v in x.split()] for x in lines * 2 if len(x) > 9 and trains(x) == side]) for side in (True, False)}
    w = np.zeros(10)
    y, x = rows[True][:, 0], rows[True][:, 1:]
    for _ in range(5):
        w -= ((1 / (1 + np.exp(-y * (x @ w))) - 1) * y) @ x
    y, score = rows[False][:, 0], rows[False][:, 1:] @ w
    pairs = score[y > 0][:, None] - score[y < 0]
    assert (found.n_train, found.n_test, found.n_correct) == (len(rows[True]), len(y), ((score > 0) == (y > 0)).sum())
    assert found.accuracy == found.n_correct / found.n_test and found.auc == pytest.approx(((pairs > 0) + (pairs == 0) / 2).mean())


def test_log_records_are_told_from_other_lines(spark, scratch):
    lines = [
        "2026-03-01 07:05:09,123 [main] INFO  app.Loader - started", "2026-03-01 07:59:09,123 [] INFO app.Loader - ",
        "2026-03-01 07:05:09,123 [main] INFO app.Loader started", " 2026-03-01 07:05:09,123 [main] INFO app.Loader - x", "", "\tat app.Loader",
    ]
    found = {tuple(r) for r in logs.log_hourly_activity(spark, saved(spark, scratch, "app_log_lines", [(x,) for x in lines], "line string")).collect()}
    assert found == {("2026-03-01 07", "INFO", "app.Loader", 2), (None, None, None, 4)}
