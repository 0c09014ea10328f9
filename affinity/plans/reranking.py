"""Reranking jobs under the formula-defined reference model.

Published lists are scored from a saved bundle (vocabulary, layout, both profiles and the model's
weights), without reading the view history. The nightly run saves a new bundle, and scoring builds one only when
there is none; if one of its parts is missing, scoring fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from affinity.functions.fixed_fm import weight_table
from affinity.operators import brands as B
from affinity.operators import examples as EX
from affinity.operators import rerank as RR
from affinity.operators.products import with_fitting_product
from affinity.plans.long_term import ranked_named
from affinity.plans.profiles import Profiles, build_profiles, load_profiles, publish_profiles, user_shares
from affinity.plans.training import candidate_vectors
from affinity.session import output_root, scratch_table
from affinity.sources.sinks import complete_version, current_version, new_version, read_table, write_table
from affinity.sources.tables import Tables

RERANKED_TABLE = "brand_reranked_list"
BUNDLE_FOLDER = "reference_bundle"
DEFAULT_SAVED_ON = "20241020"


def save_bundle(t: Tables, profiles: Profiles, name: str = BUNDLE_FOLDER) -> str:
    """Saves profiles with the reference model's weights for scoring and returns their folder."""
    folder = new_version(output_root(t.spark, t.folder), name)
    saved = publish_profiles(t.spark, folder, profiles)
    write_table(weight_table(t.spark, saved.width), folder, "model")
    return complete_version(t.spark, folder)


def saved_bundle(t: Tables, saved_on: str | None = None) -> tuple[Profiles, Row]:
    """Profiles and model weights as saved; with ``saved_on`` (yyyyMMdd) from the views before that day only."""
    name = f"{BUNDLE_FOLDER}_{saved_on}" if saved_on else BUNDLE_FOLDER
    folder = current_version(t.spark, output_root(t.spark, t.folder), name)
    if folder is None:
        past = t if saved_on is None else t.replacing(
            sect_view_daily=t.sect_view_daily.where(F.col("dt") < saved_on),
            prd_view_daily=t.prd_view_daily.where(F.col("dt") < saved_on))
        folder = save_bundle(t, build_profiles(past), name)
    return load_profiles(t.spark, folder), read_table(t.spark, folder, "model").first()


def _ranked_fixed(t: Tables, profiles: Profiles | None = None, weights: Row | None = None) -> DataFrame:
    profiles = profiles or build_profiles(t)
    margins = RR.fixed_model_margins(EX.candidate_tokens(t.sterm_candidates), profiles.users, profiles.brands, profiles.match_index, weights)
    return RR.rank_named(margins, B.brand_dimension(t.deal_item_extra, t.brand_master))


def rerank_ranked_fixed_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ranked_fixed(Tables(spark, tables_dir))


def brand_reranked_list_fixed_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores candidates from the saved bundle and publishes the packed list."""
    t = Tables(spark, tables_dir)
    packed = RR.pack_reranked(_ranked_fixed(t, *saved_bundle(t)))
    return spark.read.orc(write_table(packed, output_root(spark, tables_dir), RERANKED_TABLE + "_fixed_model"))


def reranked_list_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the packed list with a product for each brand, the one that fits the shopper best; returns the entries."""
    t = Tables(spark, tables_dir)
    profiles = build_profiles(t)
    entries = scratch_table(with_fitting_product(_ranked_fixed(t, profiles), t.deal_item_extra, t.product_master, t.prd_view_daily,
                                                 user_shares(t, profiles.vocabulary)), "reranked_products")
    write_table(RR.pack_reranked(entries, product_col="prd_id"), output_root(spark, tables_dir), RERANKED_TABLE + "_fixed_model")
    return entries.select("userid", "rn", "brand", "brd_nm", "prd_id")


def rerank_from_saved_bundle(spark: SparkSession, tables_dir: str, saved_on: str = DEFAULT_SAVED_ON) -> DataFrame:
    """Today's candidates, ranked by profiles and a model that were saved on an earlier day."""
    t = Tables(spark, tables_dir)
    return _ranked_fixed(t, *saved_bundle(t, saved_on))


def top_brand_fixed_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RR.top_entry(_ranked_fixed(Tables(spark, tables_dir)))


def rerank_recall_list_fixed_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-term recall brands, reranked by the reference model: recall feeds reranking."""
    t = Tables(spark, tables_dir)
    profiles = build_profiles(t)
    pairs = ranked_named(t).select("userid", "brand").distinct()
    margins = RR.fixed_model_margins(pairs, profiles.users, profiles.brands, profiles.match_index)
    return RR.rank_named(margins, B.brand_dimension(t.deal_item_extra, t.brand_master))


def recall_rerank_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shopper: distinct brands in the named long-term recall list, in the reference-model
    reranked short-term list, and in both. Shows how far reranking moves a shopper's brands."""
    t = Tables(spark, tables_dir)
    recall = ranked_named(t).select("userid", "brand").distinct().withColumn("_r", F.lit(1))
    rerank = _ranked_fixed(t).select("userid", "brand").distinct().withColumn("_k", F.lit(1))
    both = recall.join(rerank, on=["userid", "brand"], how="full_outer")
    return both.groupBy("userid").agg(
        F.count("_r").alias("recall_brands"), F.count("_k").alias("reranked_brands"),
        F.count(F.when(F.col("_r").isNotNull() & F.col("_k").isNotNull(), F.lit(1))).alias("shared"))


def candidate_scoring_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shopper: candidate tokens, tokens with both profiles, and those also named."""
    t = Tables(spark, tables_dir)
    profiles = build_profiles(t)
    tokens = EX.candidate_tokens(t.sterm_candidates)
    vectors = candidate_vectors(t, profiles)
    named_brands = B.brand_dimension(t.deal_item_extra, t.brand_master).select("brand").distinct()
    flagged = vectors.join(named_brands.withColumn("_named", F.lit(1)), on="brand", how="left")
    scored = flagged.groupBy("userid").agg(F.count(F.lit(1)).alias("scorable"),
                                           F.count("_named").alias("named"))
    counts = tokens.groupBy("userid").agg(F.count(F.lit(1)).alias("tokens"))
    joined = counts.join(scored, on="userid", how="left")
    return joined.select("userid", "tokens", F.coalesce("scorable", F.lit(0)).cast("bigint").alias("scorable"),
                         F.coalesce("named", F.lit(0)).cast("bigint").alias("named"))
