"""Exact ranking metrics as DataFrame jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.session import scratch_table

RANGES = 4096


def exact_auc(scored: DataFrame, score_col: str, label_col: str = "label") -> DataFrame:
    """One row (auc, n_pos, n_neg): the probability that a random positive outscores a random
    negative, ties counting one half; NULL when a class is empty.

    Rows first collapse to one row per distinct score (partial aggregation, so repeated scores cost
    nothing to shuffle). The running count of negatives then runs over the distinct scores, within
    ranges of equal width; what lies below a range comes from a table of at most ``RANGES`` + 2 rows.
    The sum is kept in integers (twice the Mann-Whitney statistic) and divided once at the end.
    """
    per_score = scratch_table(scored.groupBy(F.col(score_col).alias("s")).agg(
        F.sum(F.when(F.col(label_col) == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label_col) == 0, 1).otherwise(0)).cast("bigint").alias("neg")), "score_counts")
    low, high = per_score.agg(F.min(F.col("s").cast("double")), F.max(F.col("s").cast("double"))).first()
    place = (F.col("s").cast("double") - low) / (high - low) * RANGES if low is not None and low != high else F.lit(0.0)
    ranged = per_score.withColumn("range", F.when(F.col("s").isNull(), -1).otherwise(
        F.floor(F.nanvl(place, F.lit(float(RANGES)))).cast("int")))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    lower = ranged.groupBy("range").agg(F.sum("neg").alias("neg")).select(
        "range", F.coalesce(F.sum("neg").over(earlier), F.lit(0)).alias("lower"))
    below = Window.partitionBy("range").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    with_below = ranged.join(F.broadcast(lower), "range").withColumn(
        "neg_below", F.col("lower") + F.coalesce(F.sum("neg").over(below), F.lit(0)))
    totals = with_below.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.coalesce(F.sum(F.col("pos") * (F.col("neg_below") * 2 + F.col("neg"))), F.lit(0)).alias("twice_u"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("twice_u").cast("double") / (F.col("n_pos") * F.col("n_neg") * 2).cast("double"))
    return totals.select(auc.alias("auc"), "n_pos", "n_neg")
