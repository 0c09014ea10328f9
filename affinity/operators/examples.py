"""Feature vectors for (shopper, brand) pairs, shared by training and scoring.

Both paths use :func:`assemble_pairs`, so a pair gets the same vector whether it is a labelled
example or a candidate. Profile tables are keyed by shopper and by brand; the brand profile is
bounded by the brand dimension and the optimizer broadcasts it when its size allows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions.sparse import join_features


def assemble_pairs(pairs: DataFrame, user_key: str, brand_key: str, user_features: DataFrame,
                   brand_features: DataFrame, match_index: int) -> DataFrame:
    """Adds ismatch and features; pairs lacking either profile are dropped."""
    users = user_features.select(F.col("pcid").alias(user_key), F.col("feat1").alias("_uf"),
                                 F.col("feat2").alias("_ud"))
    brands = brand_features.select(F.col("brd_id").alias(brand_key), F.col("feat1").alias("_bf"),
                                   F.col("feat2").alias("_bd"))
    joined = pairs.join(users, on=user_key, how="inner").join(brands, on=brand_key, how="inner")
    ismatch = F.when(F.arrays_overlap("_ud", "_bd"), 1).otherwise(0).cast("int")
    joined = joined.withColumn("ismatch", ismatch)
    joined = joined.withColumn("features", join_features(F.col("_uf"), F.col("_bf"), F.col("ismatch"), match_index))
    return joined.drop("_uf", "_ud", "_bf", "_bd")


def pair_margins(pairs: DataFrame, user_features: DataFrame, brand_features: DataFrame, sums: Callable[[Column], Column],
                 margin: Callable[[Column, Column, Column], Column], user_key: str = "userid") -> DataFrame:
    """``pairs`` (a shopper's key and brand) with their ``margin``; pairs lacking either profile are dropped.

    ``sums`` sees each profile's feature text once, before the joins; ``margin`` combines a shopper's and a brand's sums and
    whether the two share a dominant category.
    """
    users = user_features.select(F.col("pcid").alias(user_key), sums(F.col("feat1")).alias("_us"), F.col("feat2").alias("_ud"))
    brands = brand_features.select(F.col("brd_id").alias("brand"), sums(F.col("feat1")).alias("_bs"), F.col("feat2").alias("_bd"))
    ismatch = F.when(F.arrays_overlap("_ud", "_bd"), 1).otherwise(0)
    return pairs.join(users, user_key).join(brands, "brand").select(user_key, "brand", margin(F.col("_us"), F.col("_bs"), ismatch).alias("margin"))


def training_examples(split_pairs: DataFrame, user_features: DataFrame, brand_features: DataFrame,
                      match_index: int) -> DataFrame:
    """(pcid, brand, label, split, ismatch, features) for split pairs with both profiles."""
    assembled = assemble_pairs(split_pairs, "pcid", "brand", user_features, brand_features, match_index)
    return assembled.select("pcid", "brand", F.col("istarget").cast("int").alias("label"), "split",
                            "ismatch", "features")


def candidate_tokens(candidates: DataFrame) -> DataFrame:
    """(userid, brand): one row per comma-separated token, verbatim. Empty tokens and repeats
    stay; an empty list gives one empty token; a NULL list gives none."""
    return candidates.select("userid", F.explode(F.split("brand", ",")).alias("brand"))


def scoring_vectors(tokens: DataFrame, user_features: DataFrame, brand_features: DataFrame,
                    match_index: int) -> DataFrame:
    """(userid, brand, ismatch, features) for candidate tokens with both profiles; repeats stay."""
    assembled = assemble_pairs(tokens, "userid", "brand", user_features, brand_features, match_index)
    return assembled.select("userid", "brand", "ismatch", "features")


def example_lines(examples: DataFrame) -> DataFrame:
    """Sparse text lines ``label i:v ...`` (no label when the label is NULL)."""
    line = F.when(F.col("label").isNull(), F.col("features")).otherwise(
        F.concat(F.col("label").cast("string"), F.lit(" "), F.col("features")))
    return examples.select(line.alias("value"), *[c for c in examples.columns if c == "split"])
