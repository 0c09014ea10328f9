"""Labels, the seeded split and labelled feature vectors, plus the reference-model checks on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions.fixed_fm import fixed_margin, sigmoid
from affinity.operators import examples as EX
from affinity.operators import labels as LB
from affinity.operators import rerank as RR
from affinity.operators.metrics import exact_auc
from affinity.plans.profiles import Profiles, build_profiles
from affinity.session import output_root
from affinity.sources.sinks import complete_version, new_version
from affinity.sources.sparse_text import read_examples, write_examples
from affinity.sources.tables import Tables

SPLIT_SEED = 42
EXAMPLES_FOLDER = "fm_examples"


def preference_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LB.preference_labels(Tables(spark, tables_dir).cust_brand_daily)


def labelled_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return LB.labelled_pairs(t.prefer_labels, t.target_users)


def split_pairs(t: Tables, seed: int = SPLIT_SEED) -> DataFrame:
    return LB.split_dataset(LB.labelled_pairs(t.prefer_labels, t.target_users), seed=seed)


def split_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_pairs(Tables(spark, tables_dir))


def examples_for(t: Tables, profiles: Profiles, seed: int = SPLIT_SEED) -> DataFrame:
    return EX.training_examples(split_pairs(t, seed), profiles.users, profiles.brands, profiles.match_index)


def fm_training_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes one text folder per split and returns the examples."""
    t = Tables(spark, tables_dir)
    examples = examples_for(t, build_profiles(t))
    complete_version(spark, write_examples(examples, new_version(output_root(spark, tables_dir), EXAMPLES_FOLDER)))
    return examples


def sparse_text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The example lines written as text and parsed back into (label, features map)."""
    t = Tables(spark, tables_dir)
    path = write_examples(examples_for(t, build_profiles(t)),
                          new_version(output_root(spark, tables_dir), EXAMPLES_FOLDER + "_roundtrip"))
    return read_examples(spark, path)


def candidate_brand_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EX.candidate_tokens(Tables(spark, tables_dir).sterm_candidates)


def candidate_vectors(t: Tables, profiles: Profiles) -> DataFrame:
    return EX.scoring_vectors(EX.candidate_tokens(t.sterm_candidates), profiles.users, profiles.brands,
                              profiles.match_index)


def candidate_scoring_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return candidate_vectors(t, build_profiles(t))


def fixed_fm_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    profiles = build_profiles(t)
    return RR.fixed_model_margins(EX.candidate_tokens(t.sterm_candidates), profiles.users, profiles.brands, profiles.match_index)


def fixed_fm_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    examples = examples_for(t, build_profiles(t))
    return examples.select("pcid", "brand", "label", sigmoid(fixed_margin(F.col("features"))).alias("probability"))


def fixed_fm_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    examples = examples_for(t, build_profiles(t))
    return exact_auc(examples.select("label", fixed_margin(F.col("features")).alias("margin")), "margin")
