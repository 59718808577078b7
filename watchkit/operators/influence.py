"""Scores of the nodes of a weighted graph by the scores of the nodes that point to them."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links of one node that are joined with its score together; more are spread over several groups.
LINKS_TOGETHER = 10_000


def influence(links: DataFrame, follow: float = 0.85, precision: float = 0.001) -> DataFrame:
    """``id, score``: the share of time a random walk over ``a, b, weight`` links spends at each node.

    From a node the walk follows one of its links with probability ``follow``,
    chosen by weight, and otherwise goes to any node at random, as it always does
    from a node without links. Weights must be positive and pairs distinct.

    Every round computes all scores anew from the last ones. A round that
    changes no score by more than ``precision`` times the share that each node
    gets at random proves that all scores lie within that relative distance of
    the solution: the remaining error is what the walk makes of the last change,
    and of the random shares it makes the scores themselves.
    """
    given = links.groupBy("a").agg(F.sum("weight").alias("total"), F.count(F.lit(1)).alias("n"))
    groups = F.ceil(F.col("n") / LINKS_TOGETHER).cast("int").alias("groups")
    nodes = links.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(given.select(F.col("a").alias("id"), "total", groups), "id", "left")
    nodes = nodes.checkpoint()
    n = nodes.count()
    if not n:
        return nodes.select("id", F.lit(0.0).alias("score"))
    shares = links.join(given.select("a", "total", groups), "a").select(
        "a", F.pmod(F.xxhash64("b"), "groups").cast("int").alias("group"), "b", (F.col("weight") / F.col("total")).alias("share")
    )
    # The links stay where they are, in the order of the join; a round moves scores only.
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = shares.repartition(parts, "a", "group").sortWithinPartitions("a", "group").persist(StorageLevel.MEMORY_AND_DISK)

    at_random = (1 - follow) / n
    scores = nodes.select("*", F.lit(1 / n).alias("score"))
    resting = F.sum(F.when(F.col("groups").isNull(), F.col("score")))
    rest = scores.agg(resting).first()[0] or 0.0
    while True:
        sent = scores.where("groups is not null").select(F.col("id").alias("a"), "score", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"))
        received = shares.join(sent, ["a", "group"]).groupBy(F.col("b").alias("id")).agg(F.sum(F.col("share") * F.col("score")).alias("received"))
        score = F.lit(at_random + follow * rest / n) + follow * F.coalesce("received", F.lit(0.0))
        change = F.abs(F.col("new") - F.col("score"))
        scores = scores.join(received, "id", "left").withColumn("new", score).select("id", "total", "groups", F.col("new").alias("score"), change.alias("change")).checkpoint()
        most, rest = scores.agg(F.max("change"), resting).first()
        rest = rest or 0.0
        if most <= precision * at_random:
            shares.unpersist()
            return scores.select("id", "score")
