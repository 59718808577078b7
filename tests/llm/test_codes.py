"""Codes, errors and codebooks equal those of plain k-means over all vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from watchkit.llm import codes


def plain_codes(x: np.ndarray, parts: int = 8, entries: int = 16, rounds: int = 6):
    """Codes, errors and codebooks of whole-number vectors in the order of their ids."""
    code, error, books = [], 0, []
    for part in np.split(x, parts, axis=1):
        book = part[:entries].copy()
        for i in range(rounds + 1):
            distance = ((part[:, None] - book) ** 2).sum(2)
            nearest = distance.argmin(1)
            for k in set(nearest) if i < rounds else ():
                book[k] = part[nearest == k].sum(0) // (nearest == k).sum()
        code.append(nearest)
        error = error + distance.min(1)
        books.append(book)
    return np.array(code).T, error, np.array(books)


@pytest.mark.parametrize("leaf", [128, 3])
def test_trees_find_the_nearest_entry_of_all_points(monkeypatch, leaf):
    monkeypatch.setattr(codes, "LEAF_POINTS", leaf)
    draw = np.random.default_rng(6)
    points = np.concatenate([draw.integers(-20, 20, (500, 3)), draw.integers(900, 920, (300, 3)), np.full((90, 3), 7)])
    tree, entries = codes.Tree(points), np.array([[0, 0, 0], [7, 7, 7], [0, 0, 0], [910, 910, 910], [910, 910, 911], [-9, 3, 5]])
    balls = np.frombuffer(tree.packed()).reshape(-1, 9)
    nearest, whole = np.full(len(points), -1), 0
    for ranges, totals, entry in codes.owners(balls, points[tree.order], entries):
        for (a, b), total, e in zip(ranges, totals, entry):
            members = tree.order[a:b]
            assert total.tolist() == [b - a, *points[members].sum(0)] and (nearest[members] == -1).all()
            nearest[members], whole = e, whole + (b - a > 1)
    assert (nearest == ((points[:, None] - entries) ** 2).sum(2).argmin(1)).all() and whole


@pytest.mark.parametrize("block", [4096, 200])
def test_codes_equal_plain_k_means(spark, monkeypatch, block):
    monkeypatch.setattr(codes, "BLOCK_VECTORS", block)
    draw = np.random.default_rng(3)
    x = draw.normal(size=(700, 16)) * draw.choice([0.01, 1, 30], size=(700, 1))
    x[5], x[100:300] = x[4], x[3]  # equal entries and a large group of copies
    x[400:500] = np.round(x[400:500])  # ties
    odd = [(900, None, 1), (901, [None] + [1.0] * 15, 1), (902, [float("nan")] * 16, 1), (903, [float("inf")] * 16, None), (904, [1.0], 1)]
    rows = [(i, v.tolist(), None if i % 5 else i % 3) for i, v in enumerate(x)] + odd
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    found, books = codes.compressed(vectors)
    code, error, want = plain_codes(np.floor(x * 4096).astype(np.int64))
    assert (books == want).all()
    assert {r.vec_id: (tuple(r.code), r.error) for r in found.collect()} == {i: (tuple(c), e) for i, (c, e) in enumerate(zip(code, error))}


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(2, [0.5] * 8, None), (1, [0.25] * 8, 4)], "vec_id long, embedding array<float>, label int")
    found, books = codes.compressed(vectors)
    assert books.shape == (8, 2, 1) and {r.vec_id: (bytes(r.code), r.error) for r in found.collect()} == {1: (b"\0" * 8, 0), 2: (b"\1" * 8, 0)}
    found, books = codes.compressed(vectors.where("false"))
    assert found.count() == 0 and books.size == 0


def test_digests_of_the_sample_table(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet").orderBy("vec_id").toPandas()
    code, error, books = plain_codes(np.floor(np.stack(table.embedding).astype(float) * 4096).astype(np.int64))
    by_label = {k: error[table.label == k].sum() for k in set(table.label)}
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    want = {i: (bytes(c.astype(np.uint8)).hex(), e, by_label[k], digest) for i, c, e, k in zip(table.vec_id, code, error, table.label)}
    assert {r.vec_id: tuple(r)[1:] for r in codes.embedding_codes(spark, sf0001).collect()} == want
