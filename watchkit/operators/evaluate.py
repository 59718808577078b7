"""Scoring held-out rows: clamping, binarizing and the summary metrics.

Every metric is computed in a single aggregation over the scored rows. The
curve areas of a 0/1 prediction have closed forms in the four confusion
counts, so no sort over the scores is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def clamp_binarize(scored: DataFrame, score: str = "score", threshold: float = 0.5) -> DataFrame:
    """Add ``clamped`` (score limited to [0, 1]) and ``predicted`` (1.0 if above ``threshold``).

    Rows with a null or NaN score are dropped first: Spark's ``least`` and
    ``greatest`` would turn both into 1.0, a silent positive.
    """
    s = F.col(score)
    valid = scored.where(s.isNotNull() & ~F.isnan(s))
    clamped = F.least(F.greatest(s, F.lit(0.0)), F.lit(1.0))
    return valid.withColumn("clamped", clamped).withColumn(
        "predicted", F.when(F.col("clamped") > F.lit(float(threshold)), 1.0).otherwise(0.0)
    )


def binary_metrics(
    scored: DataFrame, predicted: str = "predicted", label: str = "label", pr_starts_at_one: bool = False
) -> DataFrame:
    """One row ``n, n_correct, rmse, auc_roc, auc_pr`` for a 0/1 prediction.

    ``rmse`` and ``n_correct`` compare the prediction with the raw label.
    Positives are labels above 0.5. With recall r, precision p,
    false-positive rate f and positive share b: ROC area = (1 + r - f) / 2 and
    PR area = r*p + (1 - r)*(p + b)/2, the trapezoids of the curves through
    the single operating point. With nothing predicted positive the point is
    taken as r = f = 1, p = b. The ROC area is null when only one class
    occurs. With ``pr_starts_at_one`` the precision-recall curve starts at
    precision 1 instead of p (older MLlib releases), giving
    r*(1 + p)/2 + (1 - r)*(p + b)/2.
    """
    y = F.col(label)
    p = F.col(predicted)
    pos = y > F.lit(0.5)
    counts = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(p == y).alias("n_correct"),
        F.sqrt(F.avg((p - y) * (p - y))).alias("rmse"),
        F.count_if((p == 1.0) & pos).alias("tp"),
        F.count_if((p == 1.0) & ~pos).alias("fp"),
        F.count_if((p != 1.0) & pos).alias("fn"),
        F.count_if((p != 1.0) & ~pos).alias("tn"),
    )
    tp, fp, fn, tn, n = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn", "n"))
    none_predicted = (F.col("tp") + F.col("fp")) == 0
    b = F.try_divide(tp + fn, n)
    r = F.when(none_predicted, F.lit(1.0)).otherwise(F.try_divide(tp, tp + fn))
    f = F.when(none_predicted, F.lit(1.0)).otherwise(F.try_divide(fp, fp + tn))
    prec = F.when(none_predicted, b).otherwise(F.try_divide(tp, tp + fp))
    one_class = ((F.col("tp") + F.col("fn")) == 0) | ((F.col("fp") + F.col("tn")) == 0)
    return counts.select(
        "n",
        "n_correct",
        "rmse",
        F.when(one_class, F.lit(None).cast("double")).otherwise((F.lit(1.0) + r - f) / 2).alias("auc_roc"),
        (r * ((F.lit(1.0) if pr_starts_at_one else prec) + prec) / 2 + (F.lit(1.0) - r) * (prec + b) / 2).alias("auc_pr"),
    )


def ranked_area(scored: DataFrame) -> float | None:
    """Area under the ROC curve of ``score, positive`` rows, exactly as over all pairs.

    It is the share of pairs of a positive and a negative row in which the
    positive one has the higher score, equal scores counting one half; null if
    either kind is missing. Rows are counted per distinct score first. The scores
    are then range-partitioned, summed up within their partition, and shifted by
    the totals of earlier partitions, so no task orders all scores.
    """
    up, down = (F.count_if(c).cast("decimal(38,0)") for c in (F.col("positive"), ~F.col("positive")))
    counts = scored.groupBy("score").agg(up.alias("up"), down.alias("down"))
    # Range bounds are sampled, so the partitions are fixed by a checkpoint.
    ranged = counts.repartitionByRange("score").withColumn("part", F.spark_partition_id()).checkpoint()
    parts = ranged.groupBy("part").agg(F.sum("down").alias("all_down"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    earlier = parts.select("part", F.coalesce(F.sum("all_down").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("part").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ordered = ranged.withColumn("below", F.coalesce(F.sum("down").over(within), F.lit(0))).join(F.broadcast(earlier), "part")
    lower = F.col("earlier") + F.col("below") + F.col("down") / 2
    won, n_up, n_down = ordered.agg(F.sum(F.col("up").cast("double") * lower.cast("double")), F.sum("up"), F.sum("down")).first()
    return won / (float(n_up) * float(n_down)) if n_up and n_down else None
