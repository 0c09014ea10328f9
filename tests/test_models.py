"""Learning tests on planted signal, and exactness of chunked candidate scoring."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F
from affinity.operators import als as ALS
from affinity.operators import holdout as HO
from affinity.operators import short_term as ST
from affinity.operators import svdpp as SV


def _planted_dwell(spark, folder, shoppers: int = 60, brands: int = 12, seed: int = 3):
    """Dwell = 300 * taste(shopper) * appeal(brand) + 60 * noise; each shopper sees 6 brands.

    The rows go through a Parquet file, as the dwell matrix does in the jobs.
    """
    rnd = random.Random(seed)
    taste = [rnd.uniform(0.2, 2.0) for _ in range(shoppers)]
    appeal = [rnd.uniform(0.2, 2.0) for _ in range(brands)]
    rows = []
    for u in range(shoppers):
        for b in rnd.sample(range(brands), 6):
            rows.append((f"u{u:03d}", f"b{b:02d}", 300.0 * taste[u] * appeal[b] + 60.0 * rnd.gauss(0, 1)))
    path = str(folder / f"dwell-{seed}.parquet")
    spark.createDataFrame(rows, "pcid string, brd_id string, dwell_sec double").write.parquet(path)
    return spark.read.parquet(path)


def _rmse(df, pred: str, truth: str = "dwell_sec") -> float:
    return math.sqrt(df.select(F.avg((F.col(pred) - F.col(truth)) ** 2)).first()[0])


def test_svdpp_beats_the_global_mean(spark, tmp_path):
    ratings = _planted_dwell(spark, tmp_path)
    model = SV.fit(ratings, SV.SVDppSettings(rank=2, steps=40, learning_rate=0.5, reg=0.01))
    predicted = model.predict_observed(ratings)
    mean = ratings.select(F.avg("dwell_sec")).first()[0]
    baseline = _rmse(predicted.withColumn("m", F.lit(mean)), "m")
    assert predicted.count() == ratings.count()
    assert _rmse(predicted, "predicted") < 0.7 * baseline


def test_chunked_candidates_equal_one_pass(spark, tmp_path):
    ratings = _planted_dwell(spark, tmp_path, shoppers=25, brands=9, seed=5)
    model = SV.fit(ratings, SV.SVDppSettings(rank=2, steps=5))
    one = ST.candidates(model, ratings, k=4)
    chunked = ST.candidates(model, ratings, k=4, shoppers_per_block=3, brands_per_block=2)
    cols = ["pcid", "rnk", "brd_id", "observed"]
    assert sorted(map(tuple, one.select(cols).collect())) == sorted(map(tuple, chunked.select(cols).collect()))
    observed = {(r["pcid"], r["brd_id"]): r["dwell_sec"] for r in ratings.collect()}
    for r in one.where("observed").collect():
        assert r["score"] == observed[(r["pcid"], r["brd_id"])]
    assert one.groupBy("pcid").count().where("count != 4").count() == 0


def test_dwell_models_beat_the_mean_on_held_out_pairs(spark, tmp_path):
    from affinity.plans.short_term_jobs import compare_dwell_models
    ratings = _planted_dwell(spark, tmp_path, shoppers=80, brands=10, seed=8)
    result = {r["model"]: r for r in compare_dwell_models(
        ratings, SV.SVDppSettings(rank=2, steps=40, learning_rate=0.5, reg=0.01)).collect()}
    assert set(result) == {"global_mean", "svdpp", "als"}
    pairs = {r["test_pairs"] for r in result.values()}
    assert len(pairs) == 1 and pairs.pop() > 0
    assert result["svdpp"]["rmse"] < result["global_mean"]["rmse"]
    assert result["als"]["rmse"] < result["global_mean"]["rmse"]


def test_svdpp_steps_never_broadcast_shopper_parameters(spark, monkeypatch):
    ratings = spark.createDataFrame([(f"u{u}", f"b{b}", float(u * b % 7)) for u in range(20) for b in range(4)],
                                    "pcid string, brd_id string, dwell_sec double")
    plans, cut = [], SV._StepStore.cut

    def recorded(self, df, name, step):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut(self, df, name, step)

    monkeypatch.setattr(SV._StepStore, "cut", recorded)
    model = SV.fit(ratings, SV.SVDppSettings(rank=2, steps=1))
    plans.append(model.predict_observed(ratings)._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin [pcid" in plan for plan in plans)
    assert not any("BroadcastHashJoin [pcid" in plan for plan in plans)


def test_svdpp_steps_shuffle_no_ratings_and_no_shoppers(spark, tmp_path, monkeypatch):
    plans, cut = {}, SV._StepStore.cut

    def recorded(self, df, name, step):
        plans[name, step] = df._jdf.queryExecution().executedPlan().toString()
        return cut(self, df, name, step)

    monkeypatch.setattr(SV._StepStore, "cut", recorded)
    SV.fit(_planted_dwell(spark, tmp_path, shoppers=30, brands=8, seed=6), SV.SVDppSettings(rank=2, steps=2))
    assert {("users", 1), ("users", 2), ("users", 3), ("brands", 1), ("brands", 2)} <= plans.keys()
    steps = [plan for (_, step), plan in plans.items() if step]
    assert not any("hashpartitioning(pcid" in plan for plan in steps)
    assert not [table.name for table in spark.catalog.listTables("spark_catalog.default") if table.name.startswith("svdpp_")]


def test_comparing_dwell_models_broadcasts_no_shoppers(spark, tmp_path, monkeypatch):
    ratings = _planted_dwell(spark, tmp_path, shoppers=30, brands=8, seed=4)
    train, test = HO.split_pairs(ratings)
    trained_on, fit = [], ALS.ALS.fit
    monkeypatch.setattr(ALS.ALS, "fit", lambda self, df: trained_on.append(df) or fit(self, df))
    results = [HO.scorable(test, train), ALS.fit_predict(train, pairs=HO.scorable(test, train))]
    for df in results + trained_on:
        assert df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
        assert "SortMergeJoin [pcid" in plan
        assert "BroadcastHashJoin [pcid" not in plan and "BroadcastHashJoin [uid" not in plan
