from __future__ import annotations

import numpy as np

from watchkit.llm.neighbours import nearest
from watchkit.llm.quotations import reply_threads


def test_recall_against_brute_force(spark):
    x = np.random.default_rng(0).normal(size=(1500, 24))
    x[100:130] = x[7]  # equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id % 50 = 0")).toPandas()
    hits = 0
    for query, answer in found.groupby("query_id"):
        distance = np.sqrt(((x - x[query]) ** 2).sum(1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(len(x)), distance))[:10]
        hits += len(set(best) & set(answer.vec_id))
        assert answer.sort_values("rank").score.is_monotonic_increasing and np.allclose(distance[answer.vec_id], answer.score)
    assert hits >= 0.9 * len(found) and len(found) == 300
    assert nearest(vectors.where("false"), vectors).count() == 0


def test_quotes_order_a_conversation(spark):
    # Made-up messages: 1 answers 0, 2 answers 1 and quotes both, 3 answers 0, 4 quotes something unknown.
    texts = ["Shall we  meet?\nAt noon.", "> shall we meet?\nYes.", "> > Shall we meet?\n> Yes.\nGood.", "> At noon.\nToo late.", "> Who?\nMe.", None]
    rows = [(1, i, "user", t) for i, t in enumerate(texts)] + [(2, 0, "user", "Yes."), (None, None, None, "> Yes.")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.turn): (r.root_turn, r.depth, r.parent_turn, r.text) for r in reply_threads(messages).collect()}
    assert found == {
        (1, 0): (0, 0, None, "Shall we  meet?\nAt noon."), (1, 1): (0, 1, 0, "Yes."), (1, 2): (0, 2, 1, "Good."),
        (1, 3): (0, 1, 0, "Too late."), (1, 4): (4, 0, None, "Me."), (1, 5): (5, 0, None, None),
        (2, 0): (0, 0, None, "Yes."), (None, None): (None, 0, None, ""),
    }
    assert reply_threads(messages.where("false")).count() == 0


def test_repeated_lines_are_quoted_from_the_latest_message(spark):
    # Made-up messages: 4 quotes "ok" from 3; 5 quotes both lines of 0, one of which 3 wrote again; 8 quotes all of 0 after 6 and 7.
    texts = ["Lunch?\nok", "ok", "Now?", "OK", "> ok\nFine.", "> Lunch?\n> ok\nGladly.", "lunch?", "ok", "> Lunch?\n> ok\nStill yes."]
    messages = spark.createDataFrame([(1, i, "user", t) for i, t in enumerate(texts)], "conv_id long, turn long, role string, text string")
    found = {r.turn: r.parent_turn for r in reply_threads(messages).collect() if r.parent_turn is not None}
    assert found == {4: 3, 5: 0, 8: 0}
