"""Short-term candidates: per eligible shopper, the k best eligible brands by dwell.

score = observed dwell for a visited pair, the SVD++ prediction otherwise. Every shopper is scored
against every eligible brand, so the work is (shoppers x brands). Shoppers and brands are dealt to
blocks of bounded size, and each task takes one block of either: it scores them with one matrix
product and emits the k best of each shopper, and a window per shopper merges those of all brand blocks. No
(shopper, brand) cross product is materialised or shuffled, and no factors pass through the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.operators.svdpp import SVDppModel

OUTPUT_SCHEMA = T.StructType([
    T.StructField("pcid", T.StringType()),
    T.StructField("rnk", T.IntegerType()),
    T.StructField("brd_id", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("observed", T.BooleanType()),
])
# Shoppers and brands in a block, about.
SHOPPERS, BRANDS = 5_000, 5_000


def _best_in_block(mean: float, std: float, k: int):
    def score(shoppers: pd.DataFrame, brands: pd.DataFrame) -> pd.DataFrame:
        if shoppers.empty or brands.empty:
            return pd.DataFrame(columns=OUTPUT_SCHEMA.fieldNames())
        brands = brands.sort_values("brd_id", ignore_index=True)
        ids, keep = brands["brd_id"].to_numpy(), min(k, len(brands))
        place = {brand: i for i, brand in enumerate(ids)}
        scores = (shoppers["bu"].to_numpy()[:, None] + brands["bi"].to_numpy() + np.stack(shoppers["pz"]) @ np.stack(brands["q"]).T) * std + mean
        seen = np.zeros(scores.shape, dtype=bool)
        for row, (visited, dwell) in enumerate(zip(shoppers["seen_brands"], shoppers["seen_dwell"])):
            own = [(place[brand], value) for brand, value in zip(visited, dwell) if brand in place]
            if own:
                columns, values = zip(*own)
                scores[row, list(columns)], seen[row, list(columns)] = values, True
        # best score first; equal scores by brand id
        columns = np.argsort(-scores, axis=1, kind="stable")[:, :keep].reshape(-1)
        rows = np.repeat(np.arange(len(shoppers)), keep)
        return pd.DataFrame({"pcid": shoppers["pcid"].to_numpy()[rows], "rnk": np.tile(np.arange(1, keep + 1, dtype=np.int32), len(shoppers)),
                             "brd_id": ids[columns], "score": scores[rows, columns], "observed": seen[rows, columns]})

    return score


def candidates(model: SVDppModel, ratings: DataFrame, k: int = 10, shoppers_per_block: int = SHOPPERS, brands_per_block: int = BRANDS) -> DataFrame:
    """(pcid, rnk, brd_id, score, observed) for every shopper of ``ratings``."""
    seen = ratings.groupBy("pcid").agg(
        F.sort_array(F.collect_list(F.struct("brd_id", "dwell_sec"))).alias("seen"))
    shoppers = model.users.join(seen, "pcid").select(
        "pcid", "bu", F.zip_with("p", "z", lambda a, b: a + b).alias("pz"),
        F.col("seen.brd_id").alias("seen_brands"), F.col("seen.dwell_sec").alias("seen_dwell"))
    parts, blocks = -(-model.users.count() // shoppers_per_block), -(-model.brands.count() // brands_per_block)
    if not parts or not blocks:
        return ratings.sparkSession.createDataFrame([], OUTPUT_SCHEMA)

    def dealt(key: str, n: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = shoppers.withColumn("part", dealt("pcid", parts)).withColumn("block", every(blocks))
    right = model.brands.select("brd_id", "bi", "q", dealt("brd_id", blocks).alias("block")).withColumn("part", every(parts))
    best = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInPandas(_best_in_block(model.mean, model.std, k), OUTPUT_SCHEMA)
    order = Window.partitionBy("pcid").orderBy(F.col("score").desc(), F.col("brd_id"))
    return (best.withColumn("rnk", F.row_number().over(order).cast("int")).where(F.col("rnk") <= k)
            .select(*OUTPUT_SCHEMA.fieldNames()))


def candidate_lists(ranked: DataFrame) -> DataFrame:
    """(userid, brand): one comma-joined list per shopper, best first (the candidate-table format)."""
    grouped = ranked.groupBy("pcid").agg(F.sort_array(F.collect_list(F.struct("rnk", "brd_id"))).alias("e"))
    return grouped.select(F.col("pcid").alias("userid"),
                          F.array_join(F.transform("e", lambda x: x["brd_id"]), ",").alias("brand"))
