"""The listed product that stands for a recommended brand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_fitting_product(ranked: DataFrame, listings: DataFrame, products: DataFrame, views: DataFrame, shares: DataFrame) -> DataFrame:
    """Adds ``prd_id`` to rows of (userid, brand, ...): of the brand's listed products, the one that fits the shopper best.

    The product whose category has the highest share in the shopper's views comes first, then the one with the most
    viewers, then the lowest id. Unknown products and categories have share 0. Rows of brands without a listed product
    drop out. Within a category the choice is the same for all shoppers, so it is made once a brand, and a row compares no
    more entries than there are categories.
    """
    listed = listings.select(F.col("brd_id").alias("brand"), "prd_id").dropna().distinct()
    seen = views.select("prd_id", "pcid").dropna().join(listed.select("prd_id"), "prd_id", "left_semi").distinct()
    viewers = seen.groupBy("prd_id").agg(F.count("*").alias("viewers"))
    known = listed.join(products.select("prd_id", "cate1"), "prd_id", "left").join(viewers, "prd_id", "left")
    first = F.max(F.struct(F.coalesce("viewers", F.lit(0)).alias("viewers"), (-F.col("prd_id")).alias("minus_id")))
    offers = (known.groupBy("brand", "cate1").agg(first.alias("first"))
              .groupBy("brand").agg(F.collect_list(F.struct("cate1", "first.viewers", "first.minus_id")).alias("offers")))
    tastes = shares.groupBy(F.col("pcid").alias("userid")).agg(F.map_from_entries(F.collect_list(F.struct("cate1", "share"))).alias("tastes"))
    best = F.array_max(F.transform("offers", lambda o: F.struct(
        F.coalesce(F.try_element_at("tastes", o["cate1"]), F.lit(0.0)).alias("share"), o["viewers"].alias("viewers"), o["minus_id"].alias("minus_id"))))
    return ranked.join(offers, "brand").join(tastes, "userid", "left").withColumn("prd_id", -best["minus_id"]).drop("offers", "tastes")
