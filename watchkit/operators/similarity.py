"""Nearest neighbours of one vector by cosine similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchkit.functions.vectors import cosine


def cosine_to_query(vectors: DataFrame, query_id, id_col: str = "id", vec_col: str = "features") -> DataFrame:
    """``id_col, similarity`` of every vector to the vector of ``query_id``.

    The query vector is one row, attached to every row through a broadcast
    equi-join on a constant key; an unknown query id gives no rows. The
    similarity is null when either vector has zero length.
    """
    query = vectors.where(F.col(id_col) == F.lit(query_id)).select(F.col(vec_col).alias("_q")).limit(1)
    query = query.withColumn("_one", F.lit(1))
    return (
        vectors.withColumn("_one", F.lit(1))
        .join(F.broadcast(query), "_one")
        .select(F.col(id_col), cosine(F.col(vec_col), F.col("_q")).alias("similarity"))
    )


def top_k_similar(similarities: DataFrame, k: int = 10, id_col: str = "id", exclude=None) -> DataFrame:
    """``rank, id_col, similarity`` of the k most similar, nulls last, ties by smaller id.

    The query itself is kept unless its id is passed as ``exclude``.
    ``orderBy(...).limit(k)`` plans as a top-k without a full sort.
    """
    if exclude is not None:
        similarities = similarities.where(F.col(id_col) != F.lit(exclude))
    top = similarities.orderBy(F.desc_nulls_last("similarity"), F.asc(id_col)).limit(k)
    w = Window.orderBy(F.desc_nulls_last("similarity"), F.asc(id_col))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), id_col, "similarity")
