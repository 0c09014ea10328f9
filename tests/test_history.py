"""The history of recall lists, extended day by day, against its reference SQL over all days."""

from pyspark.sql import functions as F

from affinity.operators.history import extend_history, lists_as_of
from affinity.plans.long_term_sql import RECALL_LIST_HISTORY
from affinity.sources.tables import Tables
from tests.compare import duck, rows_of, sql_rows


def test_day_by_day_equals_all_days_at_once(spark, odd, tmp_path):
    t = Tables(spark, odd)
    days = sorted(r.dt for r in t.cust_brand_daily.select("dt").distinct().collect())
    steps = [days[len(days) // 2], days[-2], days[-2], days[-1], days[-1]]  # some days together, some twice
    cohort = t.target_users.where(F.crc32("userid") % 3 != 0)  # the others join on the last days
    for step, day in enumerate(steps):
        activity = t.cust_brand_daily.where(F.col("dt") <= day)
        got = rows_of(extend_history(activity, cohort if step < 3 else t.target_users, str(tmp_path)))
    assert got == sql_rows(duck(odd), RECALL_LIST_HISTORY)


def test_runs_end_when_another_brand_takes_the_rank(spark, tmp_path):
    rows = [("a", "x", "20240101", 5), ("a", "y", "20240101", 1), ("a", "y", "20240103", 9), ("a", "x", "20240104", 1), ("b", None, "20240102", 1)]
    activity = spark.createDataFrame([(*r, r[3], r[3]) for r in rows], "pcid string, brd_id string, dt string, view_cnt long, cart_cnt long, ord_cnt long")
    cohort = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), (None,)], "userid string")
    got = sorted(tuple(r) for r in extend_history(activity, cohort, str(tmp_path)).collect() if r.rnk == 1)
    assert got == [("a", 1, "20240101", "20240103", "x"), ("a", 1, "20240103", None, "y"), ("b", 1, "20240102", None, None)]
    left = extend_history(activity, cohort.where("userid = 'b'"), str(tmp_path))
    assert [r.userid for r in left.collect()] == ["b"]


def test_more_shopper_days_are_ranked_by_more_tasks(spark):
    activity = spark.createDataFrame([(f"u{u}", f"b{b}", f"2024010{d}", b + d, 1, 0) for u in range(4) for b in range(3) for d in range(1, 6)],
                                     "pcid string, brd_id string, dt string, view_cnt long, cart_cnt long, ord_cnt long")
    moments = activity.groupBy("pcid").agg(F.collect_set("dt").alias("days"), F.count(F.lit(1)).alias("facts"))
    one, many = lists_as_of(activity, moments), lists_as_of(activity, moments, totals_per_task=20)
    assert (one.rdd.getNumPartitions(), many.rdd.getNumPartitions()) == (1, 4 * 5 * 15 // 20 + 1)
    assert rows_of(one) == rows_of(many) and one.count() == 4 * 5 * 3
