"""Long-term recall: per cohort shopper, rank brands by a score fused from two percent ranks.

Plan shape: the cohort semi-join and the (pcid, brd_id) aggregate run with map-side partial
aggregation, so a hot shopper's many daily rows collapse before the shuffle. After that each
shopper holds at most one row per brand, so the per-shopper windows are bounded by the brand
dimension. The three windows share the ``pcid`` partitioning (one exchange), and the top-k
filter on ``row_number`` plans as a ``WindowGroupLimit``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.functions.rounding import round_half_up
from affinity.functions.scores import preference_score


def restrict_to_cohort(facts: DataFrame, cohort: DataFrame, key: str = "pcid") -> DataFrame:
    """Rows of ``facts`` whose ``key`` equals a cohort ``userid`` exactly.

    A semi join: repeated cohort entries neither multiply rows nor change sums; NULL never matches.
    """
    users = cohort.select(F.col("userid").alias(key))
    return facts.join(users, on=key, how="left_semi")


def day_range(activity: DataFrame, begin: str | None = None, end: str | None = None) -> DataFrame:
    """Rows with ``begin <= dt < end`` (``yyyyMMdd`` strings); pushed down to the scan."""
    if begin is not None:
        activity = activity.where(F.col("dt") >= F.lit(begin))
    if end is not None:
        activity = activity.where(F.col("dt") < F.lit(end))
    return activity


def user_brand_totals(activity: DataFrame, cohort: DataFrame) -> DataFrame:
    """(pcid, brd_id, view_cnt, positive_cnt) over all given days for cohort shoppers.

    ``positive_cnt`` is sum(cart_cnt) + sum(ord_cnt), NULL when either sum is NULL.
    """
    facts = restrict_to_cohort(activity.select("pcid", "brd_id", "view_cnt", "cart_cnt", "ord_cnt"), cohort)
    return facts.groupBy("pcid", "brd_id").agg(
        F.sum("view_cnt").alias("view_cnt"),
        (F.sum("cart_cnt") + F.sum("ord_cnt")).alias("positive_cnt"))


def user_percent_ranks(totals: DataFrame) -> DataFrame:
    """Ascending per-shopper percent ranks of both totals, NULLs first, rounded half up."""
    by_view = Window.partitionBy("pcid").orderBy(F.col("view_cnt").asc_nulls_first())
    by_positive = Window.partitionBy("pcid").orderBy(F.col("positive_cnt").asc_nulls_first())
    return totals.select(
        "pcid", "brd_id",
        round_half_up(F.percent_rank().over(by_view)).alias("n_view"),
        round_half_up(F.percent_rank().over(by_positive)).alias("n_positive"))


def preference_scores(ranks: DataFrame, undefined_score: float | None = None) -> DataFrame:
    return ranks.select("pcid", "brd_id", "n_view", "n_positive",
                        preference_score(F.col("n_view"), F.col("n_positive"), undefined_score).alias("score"))


def recall_top_k(scores: DataFrame, k: int = 10) -> DataFrame:
    """(userid, rnk, brand, score): score descending with NULLs last, then n_view descending.

    Full ties are broken by brand id so reruns agree; the order among them is otherwise free.
    """
    order = Window.partitionBy("pcid").orderBy(
        F.col("score").desc_nulls_last(), F.col("n_view").desc_nulls_last(), F.col("brd_id").asc_nulls_last())
    ranked = scores.withColumn("rnk", F.row_number().over(order))
    return ranked.where(F.col("rnk") <= k).select(
        F.col("pcid").alias("userid"), F.col("rnk").cast("int").alias("rnk"),
        F.col("brd_id").alias("brand"), "score")


def recall(activity: DataFrame, cohort: DataFrame, k: int = 10,
           undefined_score: float | None = None) -> DataFrame:
    """The whole recall chain on the given activity rows."""
    totals = user_brand_totals(activity, cohort)
    scores = preference_scores(user_percent_ranks(totals), undefined_score)
    return recall_top_k(scores, k)
