"""SVD++ (Koren, KDD 2008) of dwell time, fitted by full-batch gradient steps on DataFrames.

Prediction for shopper u and brand i, on standardised dwell:

    r_hat = b_u + b_i + q_i . (p_u + |N(u)|^(-1/2) * sum_{j in N(u)} y_j)

where N(u) is the set of brands u visited. Fitting minimises squared error with an L2 penalty.
Each step averages every parameter's gradient over the ratings it appears in (a diagonal
preconditioner), so brands with thousands of visitors and shoppers with three brands move at
comparable rates under one learning rate. Predictions are mapped back to seconds with the
training mean and standard deviation.

Distribution: ratings and shopper parameters are stored in the same buckets by shopper, so a step joins
and averages them per shopper without a shuffle. Brand parameters are one row per eligible brand and are
broadcast when their count is within ``MAX_BROADCAST_BRANDS`` (checked once per fit), otherwise joined by
a shuffle on brand. Per-brand gradients are means over possibly millions of shoppers, computed as partial
aggregates, never by collecting a group; up to that number of brands, only they are shuffled. Each step
ends by writing both parameter tables to Parquet under the cluster's checkpoint folder and reading
them back. That cuts the lineage of the loop and, unlike ``checkpoint()``, also resets the size
estimates: a checkpoint keeps the estimate of the plan it replaced, which multiplies through the
joins of every step until planning itself runs out of memory after a few dozen steps.
Initial factors are a fixed function of (seed, id, factor), so a run is reproducible.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.session import ensure_checkpoint_dir


# Largest brand-parameter table that is broadcast: rank-8 factors take about 200 bytes per brand, and each step sends them
# through the driver three times.
MAX_BROADCAST_BRANDS = 20_000
# Ratings in a bucket of shoppers, about; a task takes one bucket.
RATINGS_PER_BUCKET = 250_000


def shopper_side(shoppers: DataFrame) -> DataFrame:
    """A table that grows with the shoppers, as a join side that is never broadcast: each broadcast would send it through the driver."""
    return shoppers.hint("merge")


def brand_side(brands: DataFrame, n_brands: int) -> DataFrame:
    """The brand parameters as a broadcast join side when their row count allows it."""
    return F.broadcast(brands) if n_brands <= MAX_BROADCAST_BRANDS else brands


@dataclass(frozen=True)
class SVDppSettings:
    rank: int = 8
    steps: int = 15
    learning_rate: float = 0.5
    reg: float = 0.02
    init_scale: float = 0.1
    seed: int = 7


def _add(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def _scale(a: Column, s: Column) -> Column:
    return F.transform(a, lambda x: x * s)


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def _mean_vector(a: Column, rank: int, weight: Column | float = 1.0) -> Column:
    return F.array(*[F.avg(a[f] * weight) for f in range(rank)])


def _sum_vector(a: Column, rank: int) -> Column:
    return F.array(*[F.sum(a[f]) for f in range(rank)])


def _init_factors(key: Column, rank: int, seed: int, scale: float, salt: int) -> Column:
    """Fixed pseudo-random start in [-scale/2, scale/2] from a hash of (seed, salt, key, factor)."""
    return F.transform(F.sequence(F.lit(0), F.lit(rank - 1)), lambda f: (
        (F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), key, f), F.lit(2001)) - 1000).cast("double") / 2000.0 * scale))


@dataclass
class SVDppModel:
    users: DataFrame   # pcid, bu, p, z
    brands: DataFrame  # brd_id, bi, q, y
    mean: float
    std: float
    n_brands: int

    def predict_observed(self, ratings: DataFrame) -> DataFrame:
        """(pcid, brd_id, dwell_sec, predicted) for the given pairs, in seconds."""
        joined = ratings.join(shopper_side(self.users), "pcid").join(brand_side(self.brands, self.n_brands), "brd_id")
        std_pred = F.col("bu") + F.col("bi") + _dot(F.col("q"), _add(F.col("p"), F.col("z")))
        return joined.select("pcid", "brd_id", "dwell_sec",
                             (std_pred * F.lit(self.std) + F.lit(self.mean)).alias("predicted"))


def standardise(ratings: DataFrame) -> tuple[DataFrame, float, float]:
    stats = ratings.agg(F.avg("dwell_sec").alias("m"), F.stddev_pop("dwell_sec").alias("s")).first()
    mean = float(stats["m"] or 0.0)
    std = float(stats["s"] or 0.0) or 1.0
    return ratings.withColumn("r", (F.col("dwell_sec") - F.lit(mean)) / F.lit(std)), mean, std


def _implicit(ratings: DataFrame, brands: DataFrame, n_brands: int, rank: int) -> DataFrame:
    """(pcid, n, z) with z = |N(u)|^(-1/2) * sum of y over the shopper's brands."""
    rated = ratings.select("pcid", "brd_id").join(brand_side(brands.select("brd_id", "y"), n_brands), "brd_id")
    agg = rated.groupBy("pcid").agg(F.count(F.lit(1)).alias("n"), _sum_vector(F.col("y"), rank).alias("ysum"))
    return agg.select("pcid", "n", _scale(F.col("ysum"), F.lit(1.0) / F.sqrt(F.col("n"))).alias("z"))


class _StepStore:
    """Parquet copies of the loop's tables in a folder of this fit under the checkpoint folder.

    Tables with a shopper column are bucketed by it. Spark knows buckets only from its catalog, so such a table has an
    entry there until it is read back; the files stay.
    """

    def __init__(self, spark, buckets: int) -> None:
        self.spark, self.buckets, self.fit_id = spark, buckets, uuid.uuid4().hex
        self.root = f"{ensure_checkpoint_dir(spark).rstrip('/')}/svdpp-{self.fit_id}"

    def cut(self, df: DataFrame, name: str, step: int) -> DataFrame:
        path = f"{self.root}/{name}-{step}"
        if "pcid" not in df.columns:
            df.write.mode("overwrite").parquet(path)
            return self.spark.read.parquet(path)
        table = f"spark_catalog.default.svdpp_{self.fit_id}_{name}_{step}"
        (df.repartition(self.buckets, "pcid").write.format("parquet").bucketBy(self.buckets, "pcid")
         .option("path", path).saveAsTable(table))
        stored = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        return stored


def fit(ratings: DataFrame, settings: SVDppSettings = SVDppSettings()) -> SVDppModel:
    """Fits on (pcid, brd_id, dwell_sec) rows; one row per pair."""
    spark = ratings.sparkSession
    store = _StepStore(spark, max(spark.sparkContext.defaultParallelism, -(-ratings.count() // RATINGS_PER_BUCKET)))
    data, mean, std = standardise(ratings.select("pcid", "brd_id", "dwell_sec"))
    data = store.cut(data.select("pcid", "brd_id", "r"), "ratings", 0)
    s = settings
    users = data.select("pcid").distinct().select(
        "pcid", F.lit(0.0).alias("bu"), _init_factors(F.col("pcid"), s.rank, s.seed, s.init_scale, 1).alias("p"))
    brands = data.select("brd_id").distinct().select(
        "brd_id", F.lit(0.0).alias("bi"), _init_factors(F.col("brd_id"), s.rank, s.seed, s.init_scale, 2).alias("q"),
        F.array_repeat(F.lit(0.0), s.rank).alias("y"))
    users, brands = store.cut(users, "users", 0), store.cut(brands, "brands", 0)
    n_brands = brands.count()
    lr, reg = F.lit(s.learning_rate), F.lit(s.reg)
    for step in range(1, s.steps + 1):
        shoppers = users.join(shopper_side(_implicit(data, brands, n_brands, s.rank)), "pcid")
        full = (data.join(shopper_side(shoppers), "pcid").join(brand_side(brands, n_brands), "brd_id")
                .withColumn("pz", _add(F.col("p"), F.col("z"))))
        full = full.withColumn("e", F.col("r") - (F.col("bu") + F.col("bi") + _dot(F.col("q"), F.col("pz"))))
        per_user = full.groupBy("pcid").agg(
            F.first("bu").alias("bu"), F.first("p").alias("p"), F.first("n").alias("n"),
            F.avg("e").alias("me"), _mean_vector(F.col("q"), s.rank, F.col("e")).alias("meq"))
        per_brand = full.groupBy("brd_id").agg(
            F.avg("e").alias("me"), _mean_vector(F.col("pz"), s.rank, F.col("e")).alias("mepz"))
        # Gradient for y_j: mean over visitors u of |N(u)|^(-1/2) * sum_i e_ui q_i = sqrt(n_u) * meq_u.
        g = per_user.select("pcid", _scale(F.col("meq"), F.sqrt(F.col("n"))).alias("g"))
        per_implicit = data.select("pcid", "brd_id").join(shopper_side(g), "pcid").groupBy("brd_id").agg(
            _mean_vector(F.col("g"), s.rank).alias("mg"))
        new_users = per_user.select(
            "pcid", (F.col("bu") + lr * (F.col("me") - reg * F.col("bu"))).alias("bu"),
            _add(F.col("p"), _scale(_add(F.col("meq"), _scale(F.col("p"), -reg)), lr)).alias("p"))
        new_brands = (brands.join(per_brand, "brd_id").join(per_implicit, "brd_id").select(
            "brd_id", (F.col("bi") + lr * (F.col("me") - reg * F.col("bi"))).alias("bi"),
            _add(F.col("q"), _scale(_add(F.col("mepz"), _scale(F.col("q"), -reg)), lr)).alias("q"),
            _add(F.col("y"), _scale(_add(F.col("mg"), _scale(F.col("y"), -reg)), lr)).alias("y")))
        users, brands = store.cut(new_users, "users", step), store.cut(new_brands, "brands", step)
    final_users = users.join(shopper_side(_implicit(data, brands, n_brands, s.rank)), "pcid").select("pcid", "bu", "p", "z")
    return SVDppModel(store.cut(final_users, "users", s.steps + 1), brands, mean, std, n_brands)
