"""A preference model whose labels share no history with its features.

Profiles are built from the days before a cutoff, labels from the days after it, and all pairs of a shopper stand in one split,
so that validation and test tell how the model does on shoppers and days that it has not seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators import examples as EX
from affinity.operators import fm as FM
from affinity.plans.learned import finish_bundle, new_bundle
from affinity.plans.profiles import build_profiles, publish_profiles
from affinity.session import scratch_table
from affinity.sources.tables import Tables

DEFAULT_CUTOFF = "20241013"
SETTINGS = FM.FMSettings(passes=40, step_size=0.1, reg_param=0.001)


def shopper_split(userid: Column, seed: int) -> Column:
    """train, validate or test for about 60, 20 and 20% of the shoppers."""
    place = F.pmod(F.xxhash64(F.lit(seed), userid), F.lit(100))
    return F.when(place < 60, "train").when(place < 80, "validate").otherwise("test")


def examples_before(t: Tables, cutoff: str, seed: int, profiles) -> DataFrame:
    """(userid, brand, split, label, ismatch, features): candidate pairs, and whether the shopper viewed the brand from ``cutoff`` on."""
    pairs = EX.candidate_tokens(t.sterm_candidates).distinct()
    later = t.cust_brand_daily.where((F.col("dt") >= cutoff) & (F.col("view_cnt") > 0)).select(
        F.col("pcid").alias("userid"), F.col("brd_id").alias("brand"), F.lit(1).alias("visited")).distinct()
    rows = EX.scoring_vectors(pairs, profiles.users, profiles.brands, profiles.match_index).join(later, ["userid", "brand"], "left")
    return rows.select("userid", "brand", shopper_split(F.col("userid"), seed).alias("split"), F.coalesce("visited", F.lit(0)).alias("label"), "ismatch", "features")


def later_visit_model(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF, seed: int = 42, settings: FM.FMSettings = SETTINGS) -> DataFrame:
    """Trains and saves the model with its vocabulary, layout, profiles and AUCs; (userid, brand, split, label, probability) of every pair."""
    t = Tables(spark, tables_dir)
    past = t.replacing(sect_view_daily=t.sect_view_daily.where(F.col("dt") < cutoff), prd_view_daily=t.prd_view_daily.where(F.col("dt") < cutoff))
    folder = new_bundle(spark, tables_dir, "_later_visits")
    profiles = publish_profiles(spark, folder, build_profiles(past))
    rows = scratch_table(FM.with_vectors(examples_before(t, cutoff, seed, profiles), profiles.width), "later_visits")
    train = rows.where("split = 'train'")
    if train.select("label").distinct().count() < 2:
        raise ValueError(f"the training pairs need visited and unvisited brands from {cutoff} on")
    model = FM.train(train, profiles.width, settings, seed)
    finish_bundle(spark, folder, model, [(settings.text(), *[FM.auc(model, rows.where(F.col("split") == name), profiles.width) for name in ("validate", "test")])])
    return FM.probabilities(model, rows, profiles.width).select("userid", "brand", "split", "label", "probability")
