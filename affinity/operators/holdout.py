"""Held-out evaluation of dwell models: a seeded pair split and RMSE over the pairs every model
can score (shopper and brand both seen in training)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.operators.svdpp import shopper_side


def split_pairs(ratings: DataFrame, test_percent: int = 20, seed: int = 13) -> tuple[DataFrame, DataFrame]:
    """(train, test) by a hash of (seed, pcid, brd_id): stable across runs and partitionings."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("pcid"), F.col("brd_id")), F.lit(100))
    tagged = ratings.withColumn("_test", bucket < F.lit(test_percent))
    return tagged.where(~F.col("_test")).drop("_test"), tagged.where(F.col("_test")).drop("_test")


def scorable(test: DataFrame, train: DataFrame) -> DataFrame:
    """Test pairs whose shopper and brand both occur in ``train``."""
    shoppers = train.select("pcid").distinct()
    brands = train.select("brd_id").distinct()
    return test.join(shopper_side(shoppers), "pcid", "left_semi").join(brands, "brd_id", "left_semi")


def rmse_row(model: str, predictions: DataFrame, truth: str = "dwell_sec", pred: str = "predicted") -> DataFrame:
    """One row (model, test_pairs, rmse) over ``predictions``."""
    return predictions.agg(
        F.lit(model).alias("model"), F.count(F.lit(1)).alias("test_pairs"),
        F.sqrt(F.avg((F.col(pred) - F.col(truth)) ** 2)).alias("rmse"))
