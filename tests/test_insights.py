"""Hand-worked cases of similar brands, dwell before orders, the backtest and the serving table. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from affinity.operators import backtest, purchases, similar
from affinity.plans import later_visits, serving
from affinity.sources.tables import CUST_BRAND_DAILY, PRODUCT_MASTER, SHOP_EVENTS, TARGET_USERS
from tests.compare import rows_of


def test_similar_brands_of_a_shopper_who_visits_all(spark):
    """One shopper with 60 brands, whose pairs are split over many blocks, beside three with two brands."""
    visits = [("all", f"b{i:02d}") for i in range(60)] + [(u, b) for u in ("x", "y", "z") for b in ("b00", "b01")] + [("x", "b00"), (None, "b00"), ("x", None)]
    rows = spark.createDataFrame(visits, "pcid string, brd_id string")
    got = similar.similar_brands(rows, k=60, brands_per_task=7)
    assert got.count() == 60 * 59
    first = {r.brd_id: r for r in got.where("rnk = 1").collect()}
    assert (first["b00"].other_brd_id, first["b00"].shared, first["b00"].similarity) == ("b01", 4, 1.0)
    assert (first["b07"].other_brd_id, first["b07"].shared, first["b07"].similarity) == ("b02", 1, 1.0)
    assert rows_of(got) == rows_of(similar.similar_brands(rows, k=60))


@pytest.mark.parametrize("views_per_task", [10_000, 1])
def test_views_at_the_ends_of_the_window(spark, views_per_task):
    order = dt.datetime(2024, 10, 10, 12)
    week, tick = dt.timedelta(days=7), dt.timedelta(microseconds=1)
    views = [(order - week, 1, 5.0), (order - week - tick, 1, 50.0), (order, 1, 50.0), (order - tick, 1, None), (order - tick, 2, 7.5), (order - week, 3, 1.0)]
    events = [(i, "p", "view", prd, None, at, at, dwell, None) for i, (at, prd, dwell) in enumerate(views)]
    events += [(100, "p", "order", 1, None, order, order, None, 9), (101, "q", "order", 1, None, order, order, None, 9),
               (102, "p", "order", 4, None, order, order, None, 9), (103, None, "order", 1, None, order, order, None, 9)]
    products = spark.createDataFrame([(i, f"b{i}", 1, "n") for i in range(1, 5)], PRODUCT_MASTER)
    got = purchases.dwell_before_order(spark.createDataFrame(events, SHOP_EVENTS), products, views_per_task=views_per_task).orderBy("event_id").collect()
    assert [tuple(r)[4:] for r in got] == [(3, 2, 5.0, 2), (0, 0, 0.0, None), (3, 0, 0.0, None)]


def test_backtest(spark):
    """b1 is viewed and bought most before the cutoff; u bought b1 and b9 after it, v bought b2, w nothing."""
    past = [(u, b, views, cart, 0, "20241001") for u in "uvw" for b, views, cart in (("b1", 9, 3), ("b2", 5, 1), ("b3", 1, 0))]
    future = [("u", "b1", 0, 1, 0, "20241020"), ("u", "b9", 0, 0, 2, "20241021"), ("v", "b2", 1, None, 1, "20241022"), ("v", None, 1, 1, 1, "20241022"), ("w", "b1", 5, 0, 0, "20241022")]
    rows = spark.createDataFrame(past + future, CUST_BRAND_DAILY)
    cohort = spark.createDataFrame([("u", "A"), ("u", "B"), ("v", None), ("w", "A")], TARGET_USERS)
    got = {(r.method, r.k): (r.shoppers, r.hit_rate, r.recall) for r in backtest.backtest(rows, cohort, "20241020", k=3).collect()}
    assert got["popular", 1] == (2, 0.5, 0.25)
    assert got["popular", 2] == got["popular", 3] == (2, 1.0, 0.75)
    assert got["recall", 3] == (2, 1.0, 0.75)
    none = backtest.backtest(rows, cohort, "20250101", k=2).collect()
    assert sorted(map(tuple, none)) == [("popular", 1, 0, None, None), ("popular", 2, 0, None, None), ("recall", 1, 0, None, None), ("recall", 2, 0, None, None)]


def test_serving_fallbacks(spark):
    def frame(rows, schema):
        return spark.createDataFrame(rows, schema)

    cohort = frame([("a", "A"), ("a", "B"), ("b", None), ("c", "A"), (None, "A")], TARGET_USERS)
    reranked = frame([("a", "b1", "One"), ("z", "b1", "One")], "userid string, brand string, brd_nm string")
    recalled = frame([("a", 1, "b2", "Two"), ("b", 3, "b1", "One"), ("b", 2, "b2", "Two")], "userid string, rnk int, brand string, brd_nm string")
    totals = frame([("x", "b9"), ("y", "b9"), ("x", "b3"), ("y", "b3"), ("x", "b2"), ("y", "b2")], "pcid string, brd_id string")
    names = frame([("b1", "One", 1), ("b2", "Two", 1), ("b3", "Three", 1), ("b3", "THREE", 1)], "brand string, brd_nm string, cnt long")
    got = serving.with_fallbacks(cohort, reranked, recalled, totals, names)
    assert rows_of(got) == {("a", "rerank", "b1", "One"): 1, ("b", "recall", "b2", "Two"): 1, ("c", "popular", "b2", "Two"): 1}


def test_later_visits_keep_shoppers_apart(spark, sf001):
    rows = later_visits.later_visit_model(spark, sf001).cache()
    assert rows.groupBy("userid").agg(F.count_distinct("split").alias("n")).where("n > 1").count() == 0
    assert rows.groupBy("userid", "brand").count().where("count > 1").count() == 0
    assert rows.where("probability < 0 OR probability > 1 OR probability IS NULL").count() == 0
    assert {r.split for r in rows.select("split").distinct().collect()} == {"train", "validate", "test"}
