"""Learning jobs: logistic regression on labelled point lines, k-means on points.

``point_lines`` holds space-separated text (label, then features);
``feature_points`` holds ``point_id, features array<double>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchkit.functions.hashing import unit_hash
from watchkit.functions.vectors import dot_literal
from watchkit.operators import learn
from watchkit.operators.evaluate import ranked_area
from watchkit.operators.similarity import cosine_to_query, top_k_similar
from watchkit.runtime import read_table
from watchkit.sources import points as pts

DIMS = 10


def _point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "point_lines")


def _feature_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_points")


def labeled_points_scan(spark: SparkSession, data_dir: str, dims: int = DIMS) -> DataFrame:
    """Valid point lines as ``label`` (+1 or -1) and ``features`` (``dims`` numbers)."""
    return pts.labeled_points(pts.classify_point_lines(_point_lines(spark, data_dir), dims))


#: DuckDB: point lines split on runs of spaces and judged.
POINT_LINES_CTE = r"""
WITH t AS (
    SELECT line,
           CASE WHEN trim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
                ELSE regexp_split_to_array(trim(line, ' '), ' +') END AS toks
    FROM point_lines
), c AS (
    SELECT line, toks,
           CASE WHEN regexp_full_match(toks[1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(toks[1] AS DOUBLE) END AS label,
           list_transform(toks[2:11], lambda x: CASE WHEN regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(x AS DOUBLE) END) AS feats
    FROM t
), judged AS (
    SELECT line, label, feats,
           CASE WHEN len(toks) = 0 THEN 'empty'
                WHEN len(toks) < 11 THEN 'fields'
                WHEN label IS NULL OR label NOT IN (1.0, -1.0) THEN 'label'
                WHEN list_count(feats) < 10 OR len(list_filter(feats, lambda v: isinf(v) OR isnan(v))) > 0 THEN 'value'
           END AS reason
    FROM c
)
"""

LABELED_POINTS_SCAN_SQL = POINT_LINES_CTE + "SELECT label, feats AS features FROM judged WHERE reason IS NULL"


def point_line_quarantine(spark: SparkSession, data_dir: str, dims: int = DIMS) -> DataFrame:
    """Rejected point lines with the first reason they fail."""
    return pts.rejected_points(pts.classify_point_lines(_point_lines(spark, data_dir), dims))


POINT_LINE_QUARANTINE_SQL = POINT_LINES_CTE + "SELECT line, reason FROM judged WHERE reason IS NOT NULL"


def logreg_gradient_descent(
    spark: SparkSession,
    data_dir: str,
    iterations: int = 5,
    step: float = 1.0,
    initial: list[float] | None = None,
) -> DataFrame:
    """Logistic-regression weights after fixed full-batch gradient steps, one row per dimension.

    Lines are parsed once; the parsed points are persisted and each round
    is a single aggregation over them.
    """
    points = labeled_points_scan(spark, data_dir)
    weights = learn.logreg_gradient_descent(points, DIMS, iterations, step, initial)
    return learn.weights_table(spark, weights, "weight")


def logreg_holdout_evaluation(
    spark: SparkSession, data_dir: str, train_share: float = 0.8, seed: int = 42, iterations: int = 5, step: float = 1.0
) -> DataFrame:
    """Fit logistic-regression weights on training points and classify held-out ones.

    A point's side follows from a hash of its stored line, so equal lines share
    one. Returns ``n_train, n_test, n_correct, accuracy, auc`` in one row.
    """
    valid = pts.classify_point_lines(_point_lines(spark, data_dir)).where("reason is null")
    points = valid.select("label", "features", (unit_hash(seed, F.col("line")) < train_share).alias("trains"))
    weights = learn.logreg_gradient_descent(points.where("trains"), DIMS, iterations, step)
    positive = (F.col("label") > 0).alias("positive")
    scored = points.where("not trains").select(positive, dot_literal(F.col("features"), weights).alias("score"))
    right = F.count_if((F.col("score") > 0) == F.col("positive")).alias("n_correct")
    n_train = points.where("trains").agg(F.count(F.lit(1)).alias("n_train"), F.lit(1).alias("_one"))
    tested = scored.agg(F.count(F.lit(1)).alias("n_test"), right, F.lit(1).alias("_one"))
    auc = F.lit(ranked_area(scored)).cast("double").alias("auc")
    accuracy = F.try_divide("n_correct", "n_test").alias("accuracy")
    return n_train.join(tested, "_one").select("n_train", "n_test", "n_correct", accuracy, auc)


def feature_point_validation(spark: SparkSession, data_dir: str, dims: int = DIMS) -> DataFrame:
    """How many points are usable for clustering, and why the others are not.

    All five statuses are always listed (0 allowed).
    """
    counts = _feature_points(spark, data_dir).groupBy(pts.point_status(F.col("features"), dims).alias("status")).agg(
        F.count(F.lit(1)).alias("n")
    )
    statuses = spark.createDataFrame([(s,) for s in pts.POINT_STATUSES], "status string")
    return statuses.join(F.broadcast(counts), "status", "left").select(
        "status", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


FEATURE_POINT_VALIDATION_SQL = """
WITH s AS (
    SELECT CASE WHEN features IS NULL THEN 'null_features'
                WHEN len(features) <> 10 THEN 'wrong_length'
                WHEN list_count(features) <> len(features) THEN 'null_element'
                WHEN len(list_filter(features, lambda x: isnan(x))) > 0 THEN 'nan_element'
                ELSE 'valid' END AS status
    FROM feature_points
), k(status) AS (VALUES ('null_features'), ('wrong_length'), ('null_element'), ('nan_element'), ('valid'))
SELECT k.status, (SELECT count(*) FROM s WHERE s.status = k.status) AS n FROM k
"""


def _valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return pts.valid_points(_feature_points(spark, data_dir), DIMS).select("point_id", "features")


def kmeans_clustering(
    spark: SparkSession, data_dir: str, k: int = 10, tolerance: float = 0.001, max_rounds: int = 100
) -> DataFrame:
    """Final k-means centres, one row per (cluster, dim)."""
    centers, _ = learn.kmeans_train(_valid_points(spark, data_dir), k, DIMS, tolerance, max_rounds)
    return learn.centers_table(spark, centers)


def kmeans_assign_points(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Every valid point's nearest initial centre and squared distance to it."""
    points = _valid_points(spark, data_dir)
    centers = learn.kmeans_initial_centers(points, k)
    return learn.kmeans_assign(points, centers)


KMEANS_ASSIGN_POINTS_SQL = """
WITH v AS (
    SELECT point_id, features FROM feature_points
    WHERE features IS NOT NULL AND len(features) = 10 AND list_count(features) = 10
      AND len(list_filter(features, lambda x: isnan(x))) = 0
), firsts AS (
    SELECT features, min(point_id) AS first_id FROM v GROUP BY features
), c AS (
    SELECT features AS center, CAST(row_number() OVER (ORDER BY first_id) AS INTEGER) AS cluster
    FROM firsts ORDER BY first_id LIMIT 10
), d AS (
    SELECT v.point_id, c.cluster,
           list_sum(list_transform(range(1, 11), lambda i: (v.features[i] - c.center[i]) * (v.features[i] - c.center[i])))
               AS distance
    FROM v, c
)
SELECT point_id, arg_min(cluster, (distance, cluster)) AS cluster, min(distance) AS distance
FROM d GROUP BY point_id
"""


def kmeans_cluster_sizes(
    spark: SparkSession, data_dir: str, k: int = 10, tolerance: float = 0.001, max_rounds: int = 100
) -> DataFrame:
    """Points and within-cluster cost of each cluster after k-means converges."""
    points = _valid_points(spark, data_dir)
    centers, _ = learn.kmeans_train(points, k, DIMS, tolerance, max_rounds)
    return learn.cluster_sizes(points, centers)


def _default_query(points: DataFrame) -> int | None:
    first = points.agg(F.min("point_id")).first()[0]
    return None if first is None else int(first)


def point_cosine_to_query(spark: SparkSession, data_dir: str, query: int | None = None) -> DataFrame:
    """Cosine similarity of every valid point to the point ``query``.

    Without ``query`` the valid point with the smallest id is used.
    """
    points = _valid_points(spark, data_dir)
    q = _default_query(points) if query is None else query
    return cosine_to_query(points, q, "point_id", "features")


POINT_COSINE_TO_QUERY_SQL = """
WITH v AS (
    SELECT point_id, features FROM feature_points
    WHERE features IS NOT NULL AND len(features) = 10 AND list_count(features) = 10
      AND len(list_filter(features, lambda x: isnan(x))) = 0
), q AS (SELECT features AS qf FROM v ORDER BY point_id LIMIT 1)
SELECT point_id,
       CASE WHEN list_dot_product(features, features) = 0 OR list_dot_product(qf, qf) = 0 THEN NULL
            ELSE list_dot_product(features, qf) / (sqrt(list_dot_product(features, features)) * sqrt(list_dot_product(qf, qf)))
       END AS similarity
FROM v, q
"""


def point_similar_top_k(
    spark: SparkSession, data_dir: str, query: int | None = None, k: int = 10, include_query: bool = True
) -> DataFrame:
    """The k points most similar in cosine to ``query`` (itself included unless ``include_query`` is false)."""
    points = _valid_points(spark, data_dir)
    q = _default_query(points) if query is None else query
    sims = cosine_to_query(points, q, "point_id", "features")
    return top_k_similar(sims, k, "point_id", None if include_query else q)
