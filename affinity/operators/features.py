"""Category profiles of shoppers and brands, and the feature layout built from them.

Vector layout for a vocabulary of N top-level categories (width 2N + 2):

    0 .. N-1    the shopper's category shares
    N .. 2N-1   the brand's category shares
    2N          unused
    2N+1        1 when shopper and brand share a dominant category

Profiles stay long-form (entity, category, share) until publication: no pivot, no dense vector
until a model needs one. Shares are normalised with a window per entity; an entity holds at
most one row per category, so these windows are bounded by the vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.functions.rounding import round_half_even
from affinity.functions.sparse import dominant_positions, encode_entries
from affinity.operators.recall import restrict_to_cohort


def category_vocabulary(section_views: DataFrame) -> DataFrame:
    """(cate1, pos): distinct non-NULL section codes over all shoppers and days, numbered 0..N-1
    in ascending code order.

    The numbering window runs over the distinct codes only (a few hundred), not over facts.
    """
    codes = section_views.where(F.col("sect_b_cd").isNotNull()).select(F.col("sect_b_cd").alias("cate1")).distinct()
    return codes.select("cate1", (F.row_number().over(Window.orderBy("cate1")) - 1).cast("int").alias("pos"))


def feature_layout(vocabulary: DataFrame) -> DataFrame:
    """The one-row layout (pcid_emb = 0, brand_emb = N, ismatch = 2N + 1)."""
    n = F.count(F.lit(1))
    return vocabulary.agg(F.lit(0).cast("bigint").alias("pcid_emb"), n.alias("brand_emb"),
                          (n * 2 + 1).alias("ismatch"))


def user_category_views(section_views: DataFrame, cohort: DataFrame) -> DataFrame:
    """(pcid, cate1, view_cnt): summed section views per cohort shopper and code."""
    rows = restrict_to_cohort(section_views.select("pcid", "sect_b_cd", "view_cnt"), cohort)
    return rows.groupBy("pcid", F.col("sect_b_cd").alias("cate1")).agg(F.sum("view_cnt").alias("view_cnt"))


def brand_category_visitors(product_views: DataFrame, product: DataFrame) -> DataFrame:
    """(brd_id, cate1, visitors): distinct shoppers per brand and category, all shoppers.

    The distinct count plans as two hash aggregations keyed first on (brd_id, cate1, pcid), so a
    heavy brand's visitors spread over many tasks before the final count.
    """
    joined = product_views.select("pcid", "prd_id").join(
        product.where(F.col("brd_id").isNotNull() & F.col("cate1").isNotNull()).select("prd_id", "brd_id", "cate1"),
        on="prd_id", how="inner")
    return joined.groupBy("brd_id", "cate1").agg(F.count_distinct("pcid").alias("visitors"))


def category_shares(counts: DataFrame, key: str, count_col: str, vocabulary: DataFrame) -> DataFrame:
    """(key, cate1, pos, share) with share = count / entity total, rounded half-even to 2 places.

    Codes outside the vocabulary and NULL counts are dropped before totals; zero shares are
    omitted, so entities whose total is 0 or whose shares all round to 0 are absent.
    """
    rows = (counts.where(F.col("cate1").isNotNull() & F.col(count_col).isNotNull())
            .join(vocabulary, on="cate1", how="inner"))
    total = F.sum(count_col).over(Window.partitionBy(key))
    shares = rows.select(key, "cate1", "pos",
                         round_half_even(F.try_divide(F.col(count_col).cast("double"), total.cast("double"))).alias("share"))
    return shares.where(F.col("share") > 0)


def profile_features(shares: DataFrame, key: str, offset: int | Column = 0) -> DataFrame:
    """(key, feat1, feat2): sparse share text in ascending position (indices shifted by
    ``offset``) and the dominant positions plus 2."""
    entries = F.sort_array(F.collect_list(F.struct(F.col("pos").alias("pos"), F.col("share").alias("share"))))
    grouped = shares.groupBy(key).agg(entries.alias("entries"))
    return grouped.select(key, encode_entries(F.col("entries"), offset).alias("feat1"),
                          dominant_positions(F.col("entries")).alias("feat2"))


def category_pivot(counts: DataFrame, key: str, count_col: str, codes: list[int]) -> DataFrame:
    """One row per entity, one zero-filled column ``c<code>`` per vocabulary code.

    ``codes`` are passed explicitly (the vocabulary is small) so the pivot needs no extra job.
    """
    wide = counts.where(F.col("cate1").isin(codes)).groupBy(key).pivot("cate1", codes).agg(F.sum(count_col))
    renamed = wide.select(key, *[F.coalesce(F.col(str(c)), F.lit(0)).cast("bigint").alias(f"c{c}") for c in codes])
    return renamed
