"""Preference labels, labelled pairs and the exact seeded train/validate/test split."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.operators.indexing import global_positions, hash_bucket

# A brand is labelled preferred when its view total's percent rank within the shopper reaches this.
PREFER_CUT = 0.5


def preference_labels(activity: DataFrame, cut: float = PREFER_CUT) -> DataFrame:
    """(pcid, brand, is_prefer) over all shoppers: 1 when the ascending percent rank of the
    shopper's view total for the brand is at least ``cut``.

    Partial aggregation collapses a hot shopper's daily rows before the shuffle; the rank window
    then holds at most one row per brand.
    """
    totals = (activity.where(F.col("pcid").isNotNull() & F.col("brd_id").isNotNull())
              .groupBy("pcid", "brd_id").agg(F.sum("view_cnt").alias("views")))
    rank = F.percent_rank().over(Window.partitionBy("pcid").orderBy(F.col("views").asc_nulls_first()))
    return totals.select("pcid", F.col("brd_id").alias("brand"),
                         F.when(rank >= F.lit(cut), 1).otherwise(0).cast("int").alias("is_prefer"))


def labelled_pairs(labels: DataFrame, cohort: DataFrame) -> DataFrame:
    """(pcid, brand, istarget): every label row, repeats included; the distinct cohort is
    attached by a left join and filters nothing."""
    users = cohort.select(F.col("userid")).distinct()
    joined = labels.join(users, labels["pcid"] == users["userid"], "left")
    return joined.select("pcid", "brand", F.col("is_prefer").alias("istarget"))


def _cut(n: F.Column, fraction: Fraction) -> F.Column:
    """floor(n * fraction) in exact integer arithmetic."""
    return F.floor(n * F.lit(fraction.numerator) / F.lit(fraction.denominator)).cast("bigint")


def split_dataset(pairs: DataFrame, seed: int = 42, fractions: tuple[float, float, float] = (0.6, 0.2, 0.2),
                  bucket_bits: int = 8) -> DataFrame:
    """Adds ``split``: exactly floor(f1*n) train rows, floor((f1+f2)*n) - floor(f1*n) validate,
    the rest test.

    Rows are ordered by a seeded 64-bit hash of their content (a pseudo-random shuffle) and cut at
    those positions. Positions come from :func:`global_positions`, so the membership depends only
    on seed and content, never on partitioning. Exact repeated rows hash alike and sit side by
    side, so which copy lands where cannot be told apart.
    """
    f1 = Fraction(str(fractions[0])).limit_denominator(10 ** 6)
    f12 = f1 + Fraction(str(fractions[1])).limit_denominator(10 ** 6)
    cols = pairs.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    placed = global_positions(pairs.withColumn("_h", h), hash_bucket(F.col("_h"), bucket_bits),
                              [F.col("_h")] + [F.col(c).asc_nulls_first() for c in cols], total_col="_n")
    pos, n = F.col("pos"), F.col("_n")
    split = (F.when(pos < _cut(n, f1), "train").when(pos < _cut(n, f12), "validate").otherwise("test"))
    return placed.select(*cols, split.alias("split"))
