"""Category vocabulary, layout and the published shopper and brand profiles.

Scoring must use the positions the model was trained with, so the vocabulary is published next
to the feature tables and the model, and later runs can build profiles against it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators import features as FT
from affinity.session import output_root, scratch_table
from affinity.sources.sinks import read_table, write_table
from affinity.sources.tables import Tables

VOCABULARY_TABLE = "category_vocabulary"
LAYOUT_TABLE = "feature_layout"
USER_FEATURES_TABLE = "user_features"
BRAND_FEATURES_TABLE = "brand_features"
SAVED_VOCABULARY_CUTOFF = "20241020"


@dataclass
class Profiles:
    vocabulary: DataFrame
    size: int
    users: DataFrame
    brands: DataFrame

    @property
    def match_index(self) -> int:
        return 2 * self.size + 1

    @property
    def width(self) -> int:
        return 2 * self.size + 2


def user_shares(t: Tables, vocabulary: DataFrame) -> DataFrame:
    views = FT.user_category_views(t.sect_view_daily, t.target_users)
    return FT.category_shares(views, "pcid", "view_cnt", vocabulary)


def brand_shares(t: Tables, vocabulary: DataFrame) -> DataFrame:
    visitors = FT.brand_category_visitors(t.prd_view_daily, t.product_master)
    return FT.category_shares(visitors, "brd_id", "visitors", vocabulary)


def build_profiles(t: Tables, vocabulary: DataFrame | None = None) -> Profiles:
    """Lazy profiles over a vocabulary computed once.

    The vocabulary is read by its count and by both share computations; built from the section
    views, it is written once as a scratch table so the fact table is scanned for it only once.
    """
    vocab = vocabulary if vocabulary is not None else scratch_table(
        FT.category_vocabulary(t.sect_view_daily), "category_vocabulary")
    n = vocab.count()
    users = FT.profile_features(user_shares(t, vocab), "pcid")
    brands = FT.profile_features(brand_shares(t, vocab), "brd_id", offset=n)
    return Profiles(vocab, n, users, brands)


def publish_profiles(spark: SparkSession, root: str, profiles: Profiles) -> Profiles:
    """Writes vocabulary, layout and both feature tables (full overwrite) and returns them read back."""
    write_table(profiles.vocabulary, root, VOCABULARY_TABLE)
    write_table(FT.feature_layout(read_table(spark, root, VOCABULARY_TABLE)), root, LAYOUT_TABLE)
    write_table(profiles.users, root, USER_FEATURES_TABLE)
    write_table(profiles.brands, root, BRAND_FEATURES_TABLE)
    return load_profiles(spark, root)


def load_profiles(spark: SparkSession, root: str) -> Profiles:
    vocab = read_table(spark, root, VOCABULARY_TABLE)
    layout = read_table(spark, root, LAYOUT_TABLE).first()
    return Profiles(vocab, int(layout["brand_emb"]), read_table(spark, root, USER_FEATURES_TABLE),
                    read_table(spark, root, BRAND_FEATURES_TABLE))


def category_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.category_vocabulary(Tables(spark, tables_dir).sect_view_daily)


def feature_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.feature_layout(category_vocabulary(spark, tables_dir))


def category_feature_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves the vocabulary and the one-row layout (replacing old ones); returns the vocabulary."""
    root = output_root(spark, tables_dir)
    write_table(category_vocabulary(spark, tables_dir), root, VOCABULARY_TABLE)
    vocab = read_table(spark, root, VOCABULARY_TABLE)
    write_table(FT.feature_layout(vocab), root, LAYOUT_TABLE)
    return vocab.select("cate1", "pos")


def user_category_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return FT.user_category_views(t.sect_view_daily, t.target_users)


def brand_category_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return FT.brand_category_visitors(t.prd_view_daily, t.product_master)


def user_category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return user_shares(t, FT.category_vocabulary(t.sect_view_daily))


def brand_category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return brand_shares(t, FT.category_vocabulary(t.sect_view_daily))


def user_category_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves the user feature table (replacing the old one) and returns it."""
    root = output_root(spark, tables_dir)
    t = Tables(spark, tables_dir)
    vocab = FT.category_vocabulary(t.sect_view_daily)
    write_table(FT.profile_features(user_shares(t, vocab), "pcid"), root, USER_FEATURES_TABLE)
    return read_table(spark, root, USER_FEATURES_TABLE)


def brand_category_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves the brand feature table (replacing the old one) and returns it."""
    root = output_root(spark, tables_dir)
    t = Tables(spark, tables_dir)
    vocab = FT.category_vocabulary(t.sect_view_daily)
    n = vocab.count()
    write_table(FT.profile_features(brand_shares(t, vocab), "brd_id", offset=n), root, BRAND_FEATURES_TABLE)
    return read_table(spark, root, BRAND_FEATURES_TABLE)


def user_features_saved_vocabulary(spark: SparkSession, tables_dir: str,
                                   cutoff: str = SAVED_VOCABULARY_CUTOFF) -> DataFrame:
    """User profiles against a vocabulary saved from the days before ``cutoff``; codes first seen
    later are dropped before totals, so positions match the saved vocabulary."""
    root = output_root(spark, tables_dir)
    t = Tables(spark, tables_dir)
    saved_name = f"{VOCABULARY_TABLE}_before_{cutoff}"
    write_table(FT.category_vocabulary(t.sect_view_daily.where(F.col("dt") < F.lit(cutoff))), root, saved_name)
    saved = read_table(spark, root, saved_name)
    return FT.profile_features(user_shares(t, saved), "pcid")


def category_pivot_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(entity, id, c<code>...): shoppers' section views and brands' distinct visitors, one
    zero-filled column per vocabulary code."""
    t = Tables(spark, tables_dir)
    codes = [r["cate1"] for r in FT.category_vocabulary(t.sect_view_daily).orderBy("cate1").collect()]
    users = FT.category_pivot(FT.user_category_views(t.sect_view_daily, t.target_users), "pcid", "view_cnt", codes)
    brands = FT.category_pivot(FT.brand_category_visitors(t.prd_view_daily, t.product_master),
                               "brd_id", "visitors", codes)
    return (users.select(F.lit("user").alias("entity"), F.col("pcid").alias("id"), *[f"c{c}" for c in codes])
            .unionByName(brands.select(F.lit("brand").alias("entity"), F.col("brd_id").alias("id"),
                                       *[f"c{c}" for c in codes])))
