"""Brands alike by the shoppers they share: a self-join on shoppers, spread so that no task holds all pairs of one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.operators.skew import BLOCK, spread
from affinity.session import scratch_table

#: Brands of a shopper on one side of a task's pairs, about; a shopper with more is split.
BRANDS_PER_TASK = 256


def similar_brands(activity: DataFrame, k: int = 10, brands_per_task: int = BRANDS_PER_TASK) -> DataFrame:
    """(brd_id, rnk, other_brd_id, shared, similarity): each brand's ``k`` most similar others.

    ``shared`` counts the shoppers that two brands have in common, and ``similarity`` divides it by the shoppers of
    either. Counts are combined before each shuffle, so that what travels is bounded by the pairs of brands, not of visits.
    """
    known = activity.where(F.col("pcid").isNotNull() & F.col("brd_id").isNotNull())
    visits = scratch_table(known.select("pcid", "brd_id").distinct(), "brand_shoppers")
    shoppers = visits.groupBy("brd_id").agg(F.count(F.lit(1)).alias("n"))
    left, right = spread(visits, visits.select("pcid", F.col("brd_id").alias("other_brd_id")), ["pcid"], ["brd_id"], brands_per_task)
    shared = left.join(right, ["pcid", BLOCK]).where("brd_id < other_brd_id").groupBy("brd_id", "other_brd_id").agg(F.count(F.lit(1)).alias("shared"))
    pairs = (shared.join(shoppers, "brd_id").join(shoppers.select(F.col("brd_id").alias("other_brd_id"), F.col("n").alias("m")), "other_brd_id")
             .select("brd_id", "other_brd_id", "shared", (F.col("shared") / (F.col("n") + F.col("m") - F.col("shared"))).alias("similarity")))
    both = pairs.select("*", F.explode(F.array(F.struct("brd_id", "other_brd_id"), F.struct(F.col("other_brd_id").alias("brd_id"), F.col("brd_id").alias("other_brd_id"))))
                        .alias("way")).select("way.*", "shared", "similarity")
    order = Window.partitionBy("brd_id").orderBy(F.desc("similarity"), "other_brd_id")
    return both.withColumn("rnk", F.row_number().over(order)).where(F.col("rnk") <= k).select("brd_id", "rnk", "other_brd_id", "shared", "similarity")
