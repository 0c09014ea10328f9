"""Short-term jobs: dwell models on the eligible matrix, candidate generation, and the end-to-end
path from a week of product views to the one brand shown per shopper."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.operators import als as ALS
from affinity.operators import holdout as HO
from affinity.operators import rerank as RR
from affinity.operators import short_term as ST
from affinity.operators import svdpp as SV
from affinity.plans.event_jobs import matrix
from affinity.plans.learned import trained_ranked
from affinity.session import output_root, scratch_table
from affinity.sources.sinks import complete_version, new_version, write_table
from affinity.sources.tables import Tables

PREDICTION_SCHEMA = T.StructType([
    T.StructField("pcid", T.StringType()), T.StructField("brd_id", T.StringType()),
    T.StructField("dwell_sec", T.DoubleType()), T.StructField("predicted", T.DoubleType())])
FACTORS_FOLDER = "svdpp_factors"
CANDIDATES_TABLE = "sterm_candidates_model"
CANDIDATE_DEPTH = 10
# A fixed, small configuration whose result can be reproduced step for step elsewhere.
FIXED_STEPS = SV.SVDppSettings(rank=4, steps=5, learning_rate=0.5, reg=0.02, init_scale=0.1, seed=11)


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def stored_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eligible dwell matrix, computed once: fitting and scoring read it several times."""
    return scratch_table(matrix(Tables(spark, tables_dir)), "dwell_matrix")


def fit_dwell_model(spark: SparkSession, tables_dir: str, settings: SV.SVDppSettings = SV.SVDppSettings(),
                    ratings: DataFrame | None = None):
    """(model, ratings) fitted on the eligible matrix; model is None when the matrix is empty.
    The factors and standardisation are saved for later scoring."""
    ratings = ratings if ratings is not None else stored_matrix(spark, tables_dir)
    if ratings.isEmpty():
        return None, ratings
    model = SV.fit(ratings, settings)
    folder = new_version(output_root(spark, tables_dir), FACTORS_FOLDER)
    write_table(model.users, folder, "users", fmt="parquet")
    write_table(model.brands, folder, "brands", fmt="parquet")
    write_table(spark.createDataFrame([(model.mean, model.std)], "mean double, std double"), folder, "scale",
                fmt="parquet")
    complete_version(spark, folder)
    return model, ratings


def svdpp_dwell_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, ratings = fit_dwell_model(spark, tables_dir)
    if model is None:
        return _empty(spark, PREDICTION_SCHEMA)
    return model.predict_observed(ratings)


def svdpp_fixed_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions after exactly ``FIXED_STEPS.steps`` steps from the fixed hashed start."""
    ratings = stored_matrix(spark, tables_dir)
    if ratings.isEmpty():
        return _empty(spark, PREDICTION_SCHEMA)
    return SV.fit(ratings, FIXED_STEPS).predict_observed(ratings)


def als_dwell_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings = stored_matrix(spark, tables_dir)
    if ratings.isEmpty():
        return _empty(spark, PREDICTION_SCHEMA)
    return ALS.fit_predict(ratings)


def compare_dwell_models(ratings: DataFrame, settings: SV.SVDppSettings = SV.SVDppSettings(),
                         test_percent: int = 20, seed: int = 13) -> DataFrame:
    """(model, test_pairs, rmse) of the global mean, SVD++ and ALS on held-out pairs of ``ratings``.

    Every model is scored on the same test pairs: those whose shopper and brand occur in training.
    """
    spark = ratings.sparkSession
    train, test = HO.split_pairs(ratings.select("pcid", "brd_id", "dwell_sec"), test_percent, seed)
    test = HO.scorable(test, train)
    schema = "model string, test_pairs bigint, rmse double"
    if train.isEmpty() or test.isEmpty():
        return spark.createDataFrame([(m, 0, None) for m in ("global_mean", "svdpp", "als")], schema)
    mean = train.agg(F.avg("dwell_sec")).first()[0]
    svd = SV.fit(train, settings).predict_observed(test)
    als = ALS.fit_predict(train, pairs=test)
    rows = [HO.rmse_row("global_mean", test.withColumn("predicted", F.lit(mean))),
            HO.rmse_row("svdpp", svd), HO.rmse_row("als", als)]
    out = rows[0]
    for row in rows[1:]:
        out = out.unionByName(row)
    return out


def dwell_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_dwell_models(stored_matrix(spark, tables_dir))


def ranked_candidates(spark: SparkSession, tables_dir: str, k: int = CANDIDATE_DEPTH) -> DataFrame:
    model, ratings = fit_dwell_model(spark, tables_dir)
    if model is None:
        return _empty(spark, ST.OUTPUT_SCHEMA)
    return ST.candidates(model, ratings, k)


def short_term_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked candidates; also publishes one comma-joined list per shopper, best first."""
    ranked = ranked_candidates(spark, tables_dir)
    write_table(ST.candidate_lists(ranked), output_root(spark, tables_dir), CANDIDATES_TABLE)
    return ranked


def short_term_to_top_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dwell -> eligibility -> SVD++ -> candidate lists -> trained-FM rerank -> one brand per shopper."""
    ranked = ranked_candidates(spark, tables_dir)
    root = output_root(spark, tables_dir)
    path = write_table(ST.candidate_lists(ranked), root, CANDIDATES_TABLE)
    top = RR.top_entry(trained_ranked(spark, tables_dir, spark.read.orc(path)))
    return top.select("userid", "brand", "brd_nm", F.col("margin").alias("score"))
