"""Full-batch logistic regression and Lloyd's k-means as Spark aggregations.

Each training round is one aggregation over the points: the current model
(10 weights, or k centres of 10 coordinates) travels with the tasks, every task folds its points into partial sums, and only the
new model (a few dozen numbers) returns to the driver. The points are
persisted once and reread each round, so plans do not grow with the rounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchkit.functions.vectors import literal_vector


def _cache_spread(points: DataFrame) -> DataFrame:
    """Persist ``points`` spread over at least as many partitions as task slots.

    Every round rereads the cached points, so a small input stored in one
    file would otherwise keep each round on a single core. Larger inputs
    keep their partitioning (no extra shuffle).
    """
    slots = points.sparkSession.sparkContext.defaultParallelism
    spread = points.repartition(slots) if points.rdd.getNumPartitions() < slots else points
    return spread.persist(StorageLevel.MEMORY_AND_DISK)


def logreg_gradient_descent(
    points: DataFrame,
    dims: int = 10,
    iterations: int = 5,
    step: float = 1.0,
    initial: Sequence[float] | None = None,
) -> list[float]:
    """Weights after ``iterations`` full-batch gradient steps on labels of +1/-1.

    Each round: ``w <- w - step * sum((1 / (1 + exp(-y * w.x)) - 1) * y * x)``.
    No intercept, penalty or early stop. The gradient is summed, not
    averaged, so it grows with the number of points; ``step`` scales it.
    """
    w = [0.0] * dims if initial is None else [float(v) for v in initial]
    if len(w) != dims:
        raise ValueError("initial weights must have one value per dimension")
    cached = _cache_spread(coordinate_columns(points, dims, keep=["label"]))
    xs = [f"_x{i}" for i in range(dims)]
    try:
        for _ in range(iterations):
            dot_sql = " + ".join(f"{x} * ({_sql_double(v)})" for x, v in zip(xs, w))
            coef_sql = f"(1.0D / (1.0D + exp(-(label * ({dot_sql})))) - 1.0D) * label"
            # The per-point factor is projected first, so it is computed once per point.
            scaled = cached.selectExpr(f"{coef_sql} AS _coef", *xs)
            grads = scaled.agg(*[F.sum(F.col("_coef") * F.col(x)).alias(f"g{i}") for i, x in enumerate(xs)]).first()
            w = [w[i] - step * (grads[f"g{i}"] or 0.0) for i in range(dims)]
    finally:
        cached.unpersist()
    return w


def weights_table(spark: SparkSession, weights: Sequence[float], value_col: str = "weight") -> DataFrame:
    """``dim, value_col`` rows of a small model vector."""
    vec = literal_vector(weights)
    dim = F.col("id").cast("int")
    return spark.range(len(weights)).select(dim.alias("dim"), F.get(vec, dim).alias(value_col))


def kmeans_initial_centers(
    points: DataFrame, k: int, id_col: str = "point_id", coords: Sequence[str] | None = None
) -> list[list[float]]:
    """The first ``k`` distinct coordinate vectors in ascending point id order.

    Each pass takes the ``k`` points of smallest id among those that do not
    repeat a chosen vector. A pass finds at least one new vector, mostly all
    of them, and moves no more than ``k`` rows of each task. Vectors are read
    from ``features``, or from the double columns ``coords`` when given.
    Fails when fewer than k distinct vectors exist.
    """
    vector = F.array(*coords) if coords else F.col("features")
    vectors = points.select(id_col, vector.cast("array<double>").alias("_vector"))
    chosen: dict[tuple, list[float]] = {}
    while len(chosen) < k:
        seeds = [F.array(*[F.lit(v).cast("double") for v in seed]) for seed in chosen.values()]
        rest = vectors.where(~F.col("_vector").isin(seeds)) if seeds else vectors
        found = rest.orderBy(id_col).limit(k).collect()
        if not found:
            raise ValueError(f"k-means needs {k} distinct points, found {len(chosen)}")
        for row in found:
            # Equal as in SQL: NaN equals NaN, and -0.0 equals 0.0.
            key = tuple("NaN" if math.isnan(v) else v for v in row["_vector"])
            if len(chosen) < k:
                chosen.setdefault(key, list(row["_vector"]))
    return list(chosen.values())


def _sql_double(v: float) -> str:
    return f"{v!r}D" if math.isfinite(v) else f"double('{v}')"


def coordinate_columns(points: DataFrame, dims: int, keep: Sequence[str] = (), features_col: str = "features") -> DataFrame:
    """``keep`` columns plus ``_x0 .. _x{dims-1}``: the feature array as plain double columns."""
    return points.select(
        *keep, *[F.get(F.col(features_col), i).cast("double").alias(f"_x{i}") for i in range(dims)]
    )


def nearest_center_columns(coords: DataFrame, centers: Sequence[Sequence[float]], dims: int) -> DataFrame:
    """Add ``cluster`` (1-based, lowest on ties) and ``distance`` (squared) to rows of ``_x*`` columns.

    Distances are plain arithmetic on double columns with the centres as
    constants, so they run in generated code (array lambdas would be
    interpreted row by row). Each distance is a named column and the
    minimum is picked in a later step, so each is computed once. Ties go to
    the lower cluster number, as does an all-NaN row. The generated code
    changes with the centres, so a training loop compiles once per round: a
    fixed cost that large inputs repay many times over.
    """
    keep = list(coords.columns)
    dists = []
    for c, center in enumerate(centers):
        values = [_sql_double(float(v)) for v in center]
        terms = " + ".join(f"(_x{i} - ({v})) * (_x{i} - ({v}))" for i, v in enumerate(values))
        dists.append(f"{terms} AS _d{c + 1}")
    names = [f"_d{c + 1}" for c in range(len(centers))]
    with_d = coords.selectExpr(*keep, *dists)
    with_min = with_d.selectExpr(*keep, *names, f"least({', '.join(names)}) AS distance")
    pick = "CASE " + " ".join(f"WHEN {d} = distance THEN {c + 1}" for c, d in enumerate(names)) + " END"
    return with_min.selectExpr(*keep, f"CAST({pick} AS INT) AS cluster", "distance")


def kmeans_assign(points: DataFrame, centers: Sequence[Sequence[float]], id_col: str = "point_id") -> DataFrame:
    """``id_col, cluster, distance`` for the nearest centre (1-based, lowest on ties).

    The centres are constants in the expressions, so assignment needs no shuffle.
    """
    dims = len(centers[0]) if centers else 0
    coords = coordinate_columns(points, dims, keep=[id_col])
    return nearest_center_columns(coords, centers, dims).select(id_col, "cluster", "distance")


def cluster_sums(coords: DataFrame, centers: Sequence[Sequence[float]]) -> DataFrame:
    """``cluster, _n, s0, s1, ..``: number and coordinate sums of the points nearest to each centre.

    Assigns as :func:`nearest_center_columns` does, a batch of points at a time.
    Nothing is compiled for new centres, so rounds of a training loop cost the
    same however many there are.
    """
    names = ["_n", *(f"s{i}" for i in range(len(coords.columns)))]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(names), len(centers)))
        for batch in batches:
            xs = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            distances = np.array([sum((x - v) * (x - v) for x, v in zip(xs, center)) for center in centers])
            nearest = np.where(np.isnan(distances), np.inf, distances).argmin(axis=0)
            totals += [np.bincount(nearest, x, len(centers)) for x in (np.ones(len(nearest)), *xs)]
        found = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(found + 1, pa.int32()), *map(pa.array, totals[:, found])], ["cluster", *names])

    parts = coords.mapInArrow(add_up, "cluster int, " + ", ".join(f"{name} double" for name in names))
    return parts.groupBy("cluster").agg(*(F.sum(name).alias(name) for name in names))


def kmeans_train(
    points: DataFrame,
    k: int = 10,
    dims: int = 10,
    tolerance: float = 0.001,
    max_rounds: int = 100,
    initial: Sequence[Sequence[float]] | None = None,
    id_col: str = "point_id",
) -> tuple[list[list[float]], int]:
    """Lloyd's k-means: ``(centres, rounds run)``.

    Each round assigns every point to its nearest centre and moves each
    centre to the mean of its points; a centre with no points stays. Stops
    after the first round whose summed squared centre movement is at most
    ``tolerance``, or after ``max_rounds``. A dense cluster costs nothing
    extra: each task adds up its points per cluster before the
    shuffle, so a hot cluster sends one partial sum per task.
    """
    cached = _cache_spread(coordinate_columns(points, dims, keep=[id_col]))
    xs = [f"_x{i}" for i in range(dims)]
    try:
        seeds = initial if initial is not None else kmeans_initial_centers(cached, k, id_col, xs)
        centers = [list(c) for c in seeds]
        rounds = 0
        while rounds < max_rounds:
            rounds += 1
            sums = cluster_sums(cached.select(*xs), centers).collect()
            new = [list(c) for c in centers]
            for r in sums:
                c = int(r["cluster"]) - 1
                new[c] = [r[f"s{i}"] / r["_n"] for i in range(dims)]
            moved = sum((a - b) ** 2 for old, nw in zip(centers, new) for a, b in zip(old, nw))
            centers = new
            if moved <= tolerance or math.isnan(moved):
                break
    finally:
        cached.unpersist()
    return centers, rounds


def centers_table(spark: SparkSession, centers: Sequence[Sequence[float]]) -> DataFrame:
    """``cluster, dim, value`` rows, clusters from 1."""
    dims = len(centers[0]) if centers else 0
    flat = literal_vector([v for center in centers for v in center])
    i = F.col("id").cast("int")
    return spark.range(len(centers) * dims).select(
        (F.floor(i / F.lit(dims)).cast("int") + F.lit(1)).alias("cluster"),
        F.pmod(i, F.lit(dims)).alias("dim"),
        F.get(flat, i).alias("value"),
    )


def cluster_sizes(points: DataFrame, centers: Sequence[Sequence[float]], id_col: str = "point_id") -> DataFrame:
    """``cluster, n_points, cost`` for every cluster 1..k, empty ones included."""
    spark = points.sparkSession
    assigned = kmeans_assign(points, centers, id_col)
    stats = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_points"), F.sum("distance").alias("cost"))
    all_clusters = spark.range(1, len(centers) + 1).select(F.col("id").cast("int").alias("cluster"))
    return all_clusters.join(F.broadcast(stats), "cluster", "left").select(
        "cluster",
        F.coalesce(F.col("n_points"), F.lit(0)).cast("bigint").alias("n_points"),
        F.coalesce(F.col("cost"), F.lit(0.0)).alias("cost"),
    )
