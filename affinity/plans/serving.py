"""The serving table: one brand to show for every cohort shopper."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators import brands as B
from affinity.operators import recall as R
from affinity.plans.learned import top_brand_display
from affinity.plans.long_term import ranked_named
from affinity.session import output_root
from affinity.sources.sinks import read_table, write_table
from affinity.sources.tables import Tables

DISPLAY_TABLE = "cohort_brand_display"


def with_fallbacks(cohort: DataFrame, reranked: DataFrame, recalled: DataFrame, totals: DataFrame, dimension: DataFrame) -> DataFrame:
    """(userid, source, brand, brd_nm) for each distinct shopper of ``cohort``.

    The reranked top brand comes first, then the best recalled brand, then the named brand with most shoppers in ``totals``,
    which is the same for all. Without any named brand, shoppers without a list get no row.
    """
    best = F.min_by(F.struct("brand", "brd_nm"), F.struct("rnk", "brand", "brd_nm"))
    recall = recalled.groupBy("userid").agg(best.alias("recall"))
    rerank = reranked.groupBy("userid").agg(F.min(F.struct("brand", "brd_nm")).alias("rerank"))
    visitors = totals.where(F.col("pcid").isNotNull()).groupBy(F.col("brd_id").alias("brand")).agg(F.count(F.lit(1)).alias("shoppers"))
    named = dimension.groupBy("brand").agg(F.min("brd_nm").alias("brd_nm"))
    popular = named.join(visitors, "brand", "left").orderBy(F.desc_nulls_last("shoppers"), "brand").select("brand", "brd_nm").first()
    usual = F.lit(None).cast("struct<brand:string,brd_nm:string>") if popular is None else F.struct(
        F.lit(popular["brand"]).alias("brand"), F.lit(popular["brd_nm"]).alias("brd_nm"))
    shown = cohort.where(F.col("userid").isNotNull()).select("userid").distinct().join(rerank, "userid", "left").join(recall, "userid", "left").select(
        "userid", F.when(F.col("rerank").isNotNull(), "rerank").when(F.col("recall").isNotNull(), "recall").otherwise("popular").alias("source"),
        F.coalesce("rerank", "recall", usual).alias("shown"))
    return shown.where(F.col("shown").isNotNull()).select("userid", "source", "shown.*")


def cohort_brand_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the serving table, replacing the old one, and returns it."""
    t, root = Tables(spark, tables_dir), output_root(spark, tables_dir)
    shown = with_fallbacks(t.target_users, top_brand_display(spark, tables_dir), ranked_named(t), R.user_brand_totals(t.cust_brand_daily, t.target_users),
                           B.brand_dimension(t.deal_item_extra, t.brand_master))
    write_table(shown, root, DISPLAY_TABLE)
    return read_table(spark, root, DISPLAY_TABLE)
