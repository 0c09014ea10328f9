"""Properties of the jobs on the shared test tables and on small built inputs."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from affinity.operators import labels as LB
from affinity.operators.upsert import TotalsTable
from affinity.plans import event_jobs, long_term, profiles, reranking, training
from affinity.session import output_root
from affinity.sources.sinks import read_table, replace_partitions
from affinity.sources.sparse_text import encode_map, parse_lines
from affinity.sources.tables import SHOP_EVENTS, SchemaMismatch, read_declared
from tests.compare import duck


def test_split_is_partition_independent_and_seeded(spark, sf001):
    pairs = training.labelled_pairs(spark, sf001)
    a = LB.split_dataset(pairs.repartition(1), seed=5)
    b = LB.split_dataset(pairs.repartition(7), seed=5)
    c = LB.split_dataset(pairs, seed=6)
    key = ["pcid", "brand", "istarget", "split"]
    ra = sorted(map(tuple, a.select(key).collect()))
    assert ra == sorted(map(tuple, b.select(key).collect()))
    assert ra != sorted(map(tuple, c.select(key).collect()))
    n = pairs.count()
    counts = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    assert counts["train"] == n * 6 // 10
    assert counts["validate"] == n * 8 // 10 - n * 6 // 10
    assert sum(counts.values()) == n


def test_recall_bounds_and_laws(spark, sf001):
    top = long_term.recall_top10(spark, sf001)
    per_user = top.groupBy("userid").agg(F.count("*").alias("n"), F.max("rnk").alias("mx"),
                                         F.countDistinct("rnk").alias("d"))
    assert per_user.where("n > 10 OR mx <> n OR d <> n").count() == 0
    assert top.where("score < 0 OR score > 1").count() == 0
    scores = long_term.user_brand_preference_scores(spark, sf001)
    assert scores.where("n_view = 0.5 AND n_positive = 0.5 AND score <> 0.5").count() == 0
    assert scores.where("n_view = 1.0 AND n_positive > 0 AND score <> 1.0").count() == 0


def test_packed_lists_are_aligned(spark, sf001):
    for packed in (long_term.brand_recall_list(spark, sf001), reranking.brand_reranked_list_fixed_model(spark, sf001)):
        bad = packed.where(
            (F.size(F.split("brand", ",")) != F.size(F.split("score", ",")))
            | (F.size(F.split("brand", ",")) != F.size(F.split("cnt", ","))))
        assert bad.count() == 0
        assert packed.where(F.col("prdid") != "").count() == 0


def test_reranked_lists_hold_one_to_eight(spark, sf001):
    ranked = reranking.rerank_ranked_fixed_model(spark, sf001)
    assert ranked.groupBy("userid").count().where("count < 1 OR count > 8").count() == 0


def test_sparse_text_roundtrip(spark, sf001):
    examples = training.fm_training_examples(spark, sf001)
    match_index = profiles.feature_layout(spark, sf001).first()["ismatch"]
    lines = examples.select(F.concat(F.col("label").cast("string"), F.lit(" "), F.col("features")).alias("value"))
    parsed = parse_lines(lines)
    again = parsed.select(F.concat(F.col("label").cast("string"), F.lit(" "),
                                   encode_map(F.col("features"), match_index)).alias("v"))
    assert sorted(r.value for r in lines.collect()) == sorted(r.v for r in again.collect())
    unlabelled = parse_lines(spark.createDataFrame([("0:0.5 7:1",)], "value string")).first()
    assert unlabelled.label is None and unlabelled.features == {0: 0.5, 7: 1.0}
    assert training.sparse_text_roundtrip(spark, sf001).count() == examples.count()


def test_coverage_law(spark, sf001):
    cov = reranking.candidate_scoring_coverage(spark, sf001)
    assert cov.where("NOT (tokens >= scorable AND scorable >= named AND named >= 0)").count() == 0


def test_upsert_is_idempotent_and_order_free(spark, tmp_path, sf001):
    activity = spark.read.parquet(os.path.join(sf001, "cust_brand_daily.parquet"))
    days = sorted(r.dt for r in activity.select("dt").distinct().collect())[:6]
    forward = TotalsTable(spark, str(tmp_path / "a")).apply_days(activity, days)
    table_b = TotalsTable(spark, str(tmp_path / "b"))
    table_b.apply_days(activity, list(reversed(days[:3])))
    backward = table_b.apply_days(activity, list(reversed(days)) + days[:2])
    key = ["pcid", "brd_id", "view_cnt", "cart_cnt", "ord_cnt", "days"]
    assert sorted(map(tuple, forward.select(key).collect())) == sorted(map(tuple, backward.select(key).collect()))
    assert table_b.applied() == (set(days), 2)  # one snapshot for each merge, however many days it took


def test_day_rerun_replaces_only_that_day(spark, sf001):
    full = event_jobs.daily_user_brand_rollup(spark, sf001)
    schema = full.schema
    rows = full.collect()
    key = ["dt", "pcid", "brd_id", "view_cnt", "cart_cnt", "ord_cnt", "order_amt"]
    before = sorted(tuple(r[k] for k in key) for r in rows)
    root = output_root(spark, sf001)
    # Damage the day as an interrupted run might (a few rows left), then rerun it twice.
    damaged = spark.createDataFrame([r for r in rows if r["dt"] == "20241015"][:3], schema)
    replace_partitions(damaged, root, "daily_user_brand", "dt", ["20241015"])
    event_jobs.daily_rollup_day_rerun(spark, sf001, day="20241015")
    rerun = event_jobs.daily_rollup_day_rerun(spark, sf001, day="20241015")
    after = read_table(spark, root, "daily_user_brand", "parquet", schema).select(key)
    assert sorted(map(tuple, after.collect())) == before
    assert rerun.count() == sum(1 for r in rows if r["dt"] == "20241015")


def test_declared_schema_mismatch_fails(spark, tmp_path):
    path = str(tmp_path / "bad.parquet")
    pq.write_table(pa.table({"event_id": ["x"], "pcid": ["p"]}), path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, SHOP_EVENTS)


def test_ingest_covers_every_event_once(spark, sf001):
    clean = event_jobs.ingest_shop_events(spark, sf001)
    quarantined = event_jobs.quarantined_events(spark, sf001)
    ids = clean.select("event_id").union(quarantined.select("event_id"))
    distinct = duck(sf001).execute("SELECT count(DISTINCT event_id) FROM shop_events").fetchone()[0]
    assert ids.count() == distinct == ids.distinct().count()
    assert clean.where(~F.col("event_type").isin("view", "click", "cart", "order")).count() == 0


def test_approximations_within_bounds(spark, sf001):
    exact = {(r.brd_id, r.cate1): r.visitors for r in profiles.brand_category_visitors(spark, sf001).collect()}
    approx = {(r.brd_id, r.cate1): r.visitors_est for r in event_jobs.approx_brand_category_visitors(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())
    con = duck(sf001)
    quant = event_jobs.approx_dwell_quantiles(spark, sf001).collect()
    values = {}
    for brd, dwell in con.execute("""
        WITH f AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) rn
                   FROM shop_events) WHERE rn = 1)
        SELECT p.brd_id, f.dwell_sec FROM f JOIN product_master p USING (prd_id)
        WHERE lower(trim(f.event_type, ' ' || chr(9))) = 'view' AND f.dwell_sec IS NOT NULL AND p.brd_id IS NOT NULL
        """).fetchall():
        values.setdefault(brd, []).append(dwell)

    def q(vals, x):
        vals = sorted(vals)
        need = x * len(vals)
        for i, v in enumerate(vals, start=1):
            if i >= need:
                return v
        return vals[-1]

    for row in quant:
        vals = values[row.brd_id]
        assert row.views == len(vals)
        assert q(vals, 0.49) <= row.dwell_p50 <= q(vals, 0.51)
        assert q(vals, 0.89) <= row.dwell_p90 <= q(vals, 0.91)
        assert row.dwell_p50 in vals and row.dwell_p90 in vals


def test_score_file_roundtrip(spark, tmp_path):
    from affinity.sources.sinks import read_scores, write_scores
    rows = [("u1", "b1", 0.1 + 0.2), ("u2", "", -1e-7), ("u3", "b3", 123456.789012345), ("u4", "b4", None),
            (" u ", 'a"b', 1.0), (None, ' "q" ', 2.0), ("\\", "x y", 3.0)]
    schema = "userid string, brand string, score double"
    path = write_scores(spark.createDataFrame(rows, schema), str(tmp_path / "scores"))
    back = read_scores(spark, path, schema).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)
