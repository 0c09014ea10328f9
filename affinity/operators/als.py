"""Alternating least squares baseline for the dwell matrix (Spark ML ``ALS``, explicit ratings).

ALS needs integer ids. Dense ids come from :func:`global_positions` over the distinct ids, so
numbering never runs in a single task. Ratings meet the shoppers' ids and factors in sort-merge
joins, so neither passes through the driver.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.operators.indexing import global_positions, hash_bucket
from affinity.operators.svdpp import shopper_side, standardise
from affinity.session import ensure_checkpoint_dir


def dense_ids(df: DataFrame, key: str, id_col: str, bucket_bits: int = 6) -> DataFrame:
    """(key, id_col): 0-based integer ids for the distinct non-NULL keys."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    h = F.xxhash64(F.col(key))
    placed = global_positions(keys, hash_bucket(h, bucket_bits), [h, F.col(key)], pos_col=id_col)
    return placed.select(key, F.col(id_col).cast("int").alias(id_col))


def fit_predict(ratings: DataFrame, rank: int = 8, max_iter: int = 10, reg: float = 0.1, seed: int = 7,
                pairs: DataFrame | None = None) -> DataFrame:
    """(pcid, brd_id, dwell_sec, predicted) for every training pair, or for ``pairs`` (shopper and
    brand seen in training; others are dropped), predictions in seconds."""
    ensure_checkpoint_dir(ratings.sparkSession)
    data, mean, std = standardise(ratings.select("pcid", "brd_id", "dwell_sec"))
    users = shopper_side(dense_ids(data, "pcid", "uid"))
    brands = dense_ids(data, "brd_id", "iid")
    indexed = data.join(users, "pcid").join(brands, "brd_id")
    als = ALS(userCol="uid", itemCol="iid", ratingCol="r", rank=rank, maxIter=max_iter, regParam=reg,
              seed=seed, nonnegative=False, implicitPrefs=False, coldStartStrategy="nan", checkpointInterval=5)
    model = als.fit(indexed)
    target = indexed if pairs is None else pairs.select("pcid", "brd_id", "dwell_sec").join(
        users, "pcid").join(brands, "brd_id")
    scored = model.transform(shopper_side(target)).where(~F.isnan("prediction"))
    return scored.select("pcid", "brd_id", "dwell_sec",
                         (F.col("prediction").cast("double") * F.lit(std) + F.lit(mean)).alias("predicted"))
