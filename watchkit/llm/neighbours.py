"""Approximate nearest neighbours by counting collisions on random projections.

Every projection keeps its vectors sorted. Around a query, windows of a width
in proportion to the search radius open in all of them; a vector that lies in
enough windows is verified by its true distance. The radius grows, and the
windows with it, until enough verified vectors lie within it.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchkit.llm.storage import stored
from watchkit.runtime import read_table

PROJECTIONS = 64
#: Width of a window on each side, in search radii.
REACH = 1.0
#: Chance that a vector at exactly the search radius is verified.
CERTAINTY = 0.97
GROWTH = 1.08
#: Vectors indexed together, and queries answered in one pass over the vectors.
VECTORS_PER_INDEX = 50_000
QUERIES_PER_PASS = 20_000


class CollisionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 3):
        self.vectors = vectors
        self.directions = np.random.default_rng(seed).normal(size=(vectors.shape[1], PROJECTIONS))
        projected = vectors @ self.directions
        self.order = np.argsort(projected, axis=0).T.copy()
        self.sorted = np.take_along_axis(projected.T, self.order, 1)
        hit = 2 * NormalDist().cdf(REACH) - 1
        spread = (PROJECTIONS * hit * (1 - hit)) ** 0.5
        self.enough = int(PROJECTIONS * hit - NormalDist().inv_cdf(CERTAINTY) * spread)
        # A radius that few vectors lie within: a low quantile of distances to one of them.
        distances = np.linalg.norm(vectors - vectors[0], axis=1)
        self.smallest = max(np.quantile(distances, min(1.0, 10 / len(vectors))) / 2, distances.max() * 1e-3, 1e-12)

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of verified vectors, holding the ``k`` nearest with high probability."""
        n = len(self.vectors)
        centre = query @ self.directions
        low = high = np.array([np.searchsorted(s, c) for s, c in zip(self.sorted, centre)])
        hits, verified = np.zeros(n, np.uint8), np.zeros(n, bool)
        rows, distances, radius = np.empty(0, np.int64), np.empty(0), self.smallest
        while True:
            new_low = np.array([np.searchsorted(s, c - REACH * radius) for s, c in zip(self.sorted, centre)])
            new_high = np.array([np.searchsorted(s, c + REACH * radius, "right") for s, c in zip(self.sorted, centre)])
            for order, a, b, c, d in zip(self.order, new_low, low, high, new_high):
                hits[order[a:b]] += 1
                hits[order[c:d]] += 1
            low, high = new_low, new_high
            found = np.flatnonzero((hits >= self.enough) & ~verified)
            verified[found] = True
            rows = np.concatenate([rows, found])
            distances = np.concatenate([distances, np.sqrt(((self.vectors[found] - query) ** 2).sum(1))])
            if len(rows) == n or (distances <= radius).sum() >= k:
                return rows, distances
            radius *= GROWTH


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is not null, not zero and holds only finite numbers."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of every query by Euclidean distance, approximately.

    Both tables hold ``vec_id, embedding``. Returns ``query_id, rank, vec_id,
    score``; a query's own id is no candidate, ties go to the smaller id, and
    vectors that are null, zero, not finite or of another length take no part.
    Of equal vectors only the ``k + 1`` smallest ids can be among the nearest,
    so no more of them are searched.
    """
    spark = vectors.sparkSession
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = usable_vectors(vectors).withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1)
    searched = stored(distinct.select("vec_id", "embedding"), "searched_vectors")
    asked = stored(usable_vectors(queries), "query_vectors")
    passes = 1 + asked.count() // QUERIES_PER_PASS
    found = None
    for i in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).toPandas().sort_values("vec_id")
        shared = spark.sparkContext.broadcast(
            (rows["vec_id"].to_numpy(np.int64), [np.array(v, float) for v in rows["embedding"]])
        )
        part = searched.mapInArrow(block_search(shared, k), "query_id long, vec_id long, score double")
        found = part if found is None else found.unionByName(part)
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def block_search(queries, k: int):
    """A task that indexes its vectors in blocks and answers all queries on each."""

    def answer(ids: np.ndarray, vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
        index = CollisionIndex(vectors)
        results = []
        for query_id, query in zip(*queries.value):
            if len(query) == vectors.shape[1]:
                rows, distances = index.search(query, k + 1)
                others = ids[rows] != query_id
                best = np.lexsort((ids[rows][others], distances[others]))[:k]
                results.append((np.full(len(best), query_id), ids[rows][others][best], distances[others][best]))
        if results:
            columns = [pa.array(np.concatenate(c)) for c in zip(*results)]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            ids, column = batch.column("vec_id").to_numpy(), batch.column("embedding")
            sizes = column.value_lengths().to_numpy()
            for size in np.unique(sizes):
                same = np.flatnonzero(sizes == size)
                values = column.take(pa.array(same)).flatten().to_numpy().astype(float).reshape(-1, size)
                held = waiting.setdefault(int(size), [])
                held.append((ids[same], values))
                if sum(len(i) for i, _ in held) >= VECTORS_PER_INDEX:
                    yield from answer(*map(np.concatenate, zip(*waiting.pop(int(size)))))
        for held in waiting.values():
            yield from answer(*map(np.concatenate, zip(*held)))

    return search


def embedding_neighbours(spark: SparkSession, data_dir: str, every: int = 100) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, to review what a model finds alike."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0))
