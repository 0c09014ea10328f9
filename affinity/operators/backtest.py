"""How well ranked brands foretell later carts and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.operators.recall import recall, restrict_to_cohort


def popular_brands(activity: DataFrame, k: int) -> DataFrame:
    """(brand, rnk): the ``k`` brands that most shoppers carted or ordered, ties by brand id."""
    bought = activity.where(F.col("brd_id").isNotNull() & F.col("pcid").isNotNull() & ((F.col("cart_cnt") > 0) | (F.col("ord_cnt") > 0)))
    counts = bought.select("pcid", "brd_id").distinct().groupBy("brd_id").count().orderBy(F.desc("count"), "brd_id").limit(k)
    return counts.select(F.col("brd_id").alias("brand"), F.row_number().over(Window.orderBy(F.desc("count"), "brd_id")).alias("rnk"))


def backtest(activity: DataFrame, cohort: DataFrame, cutoff: str, k: int = 10) -> DataFrame:
    """(method, k, shoppers, hit_rate, recall) of the long-term recall and of one popular list for everyone.

    Lists are made from the days before ``cutoff`` (yyyyMMdd) and held against what the same shoppers cart or order from then
    on. Shoppers count if they have rows before it and such a brand after it. Without any, both rates are null.
    """
    own = restrict_to_cohort(activity, cohort)
    past = own.where(F.col("dt") < cutoff)
    wanted = F.sum(F.coalesce("cart_cnt", F.lit(0)) + F.coalesce("ord_cnt", F.lit(0)))
    relevant = (own.where((F.col("dt") >= cutoff) & F.col("brd_id").isNotNull()).groupBy("pcid", "brd_id").agg(wanted.alias("n")).where("n > 0")
                .join(past.select("pcid"), "pcid", "left_semi").select(F.col("pcid").alias("userid"), F.col("brd_id").alias("brand")))
    sizes = relevant.groupBy("userid").agg(F.count(F.lit(1)).alias("size"))
    lists = recall(past, cohort, k).where("score IS NOT NULL").select("userid", "brand", "rnk")
    hits = (lists.join(relevant, ["userid", "brand"]).withColumn("method", F.lit("recall")).unionByName(
        relevant.join(popular_brands(past, k), "brand").withColumn("method", F.lit("popular"))))
    # a hit counts at its rank and all later ones; a shopper as hit from the first on
    first = F.row_number().over(Window.partitionBy("method", "userid").orderBy("rnk")) == 1
    by_rank = hits.join(sizes, "userid").withColumn("first", first).groupBy("method", "rnk").agg(
        F.count_if("first").alias("hit"), F.sum(1 / F.col("size")).alias("found"))
    grid = activity.sparkSession.range(1, k + 1).select(F.explode(F.array(F.lit("recall"), F.lit("popular"))).alias("method"), F.col("id").cast("int").alias("k"))
    so_far = grid.join(by_rank.select("method", "rnk", "hit", "found"), "method", "left").where("rnk IS NULL OR rnk <= k").groupBy("method", "k").agg(
        F.sum("hit").alias("hit"), F.sum("found").alias("found"))
    shoppers = sizes.agg(F.count(F.lit(1)).alias("shoppers"))
    rates = [F.when(F.col("shoppers") > 0, F.coalesce(c, F.lit(0)) / F.col("shoppers")).alias(name) for c, name in (("hit", "hit_rate"), ("found", "recall"))]
    return grid.join(so_far, ["method", "k"], "left").join(shoppers).select("method", "k", "shoppers", *rates)
