"""Reranking: score candidate pairs, name them, keep each shopper's best k.

Unnamed brands drop *before* the cut, so every kept slot is displayable; a brand with two names
and a repeated candidate token each take their own slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from affinity.functions.fixed_fm import pair_margin, profile_sums
from affinity.operators.brands import attach_brand
from affinity.operators.examples import pair_margins
from affinity.operators.lists import pack_ranked

RERANK_DEPTH = 8


def fixed_model_margins(pairs: DataFrame, users: DataFrame, brands: DataFrame, match_index: int, weights: Row | None = None) -> DataFrame:
    """(userid, brand, margin decimal(18,6)) of candidate pairs under the formula-defined reference model."""
    return pair_margins(pairs, users, brands, lambda text: profile_sums(text, weights),
                        lambda user, brand, ismatch: pair_margin(user, brand, ismatch, match_index, weights))


def rank_named(scored: DataFrame, dimension: DataFrame, score_col: str = "margin", k: int = RERANK_DEPTH,
               key: str = "userid") -> DataFrame:
    """(userid, rn, brand, <score_col>, brd_nm, cnt): named rows, best ``k`` per shopper.

    Equal scores are ordered by brand id then name, so reruns agree.
    """
    named = attach_brand(scored, dimension)
    order = Window.partitionBy(key).orderBy(F.col(score_col).desc_nulls_last(), F.col("brand").asc(),
                                            F.col("brd_nm").asc())
    ranked = named.withColumn("rn", F.row_number().over(order).cast("int")).where(F.col("rn") <= k)
    return ranked.select(F.col(key).alias("userid"), "rn", "brand", score_col, "brd_nm", "cnt")


def margin_text(margin: Column) -> Column:
    """A margin in plain notation with six decimals (0.902532, -0.000100)."""
    return margin.cast("decimal(18,6)").cast("string")


def pack_reranked(ranked: DataFrame, score_col: str = "margin", product_col: str | None = None) -> DataFrame:
    return pack_ranked(ranked, "rn", margin_text(F.col(score_col)), product_col=product_col)


def top_entry(ranked: DataFrame, score_col: str = "margin") -> DataFrame:
    """Each shopper's first-ranked row."""
    return ranked.where(F.col("rn") == 1).select("userid", "brand", "brd_nm", score_col)
