"""Small hand-worked cases with known answers, including odd rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from affinity.functions.fixed_fm import fixed_margin, sigmoid
from affinity.functions.sparse import join_features
from affinity.operators import brands as B
from affinity.operators import examples as EX
from affinity.operators import features as FT
from affinity.operators import labels as LB
from affinity.operators import recall as R
from affinity.operators.lists import pack_ranked
from affinity.plans.long_term import date_window

ACTIVITY = "pcid string, brd_id string, view_cnt bigint, cart_cnt bigint, ord_cnt bigint, dt string"


def _recall_input(spark):
    rows = [("u1", "1", 10, 0, 0, "20240101"), ("u1", "2", 8, 2, 1, "20240101"), ("u1", "3", 5, 1, 0, "20240101"),
            ("u1", "4", 2, 1, 1, "20240101"), ("u1", "5", 1, 0, 0, "20240101"),
            ("u2", "9", 3, 0, 0, "20240101"),
            (None, "1", 99, 9, 9, "20240101"), ("nobody", "1", 5, 5, 5, "20240101")]
    cohort = spark.createDataFrame([("u1",), ("u1",), ("u2",)], "userid string")
    return spark.createDataFrame(rows, ACTIVITY), cohort


def test_recall_hand_case(spark):
    activity, cohort = _recall_input(spark)
    scores = R.preference_scores(R.user_percent_ranks(R.user_brand_totals(activity, cohort)))
    got = {(r.pcid, r.brd_id): (r.n_view, r.n_positive, r.score) for r in scores.collect()}
    assert got[("u1", "1")] == (1.0, 0.0, None)
    assert got[("u1", "2")] == (0.75, 1.0, 1.0)
    assert got[("u1", "3")] == (0.5, 0.5, 0.5)
    assert got[("u1", "4")] == (0.25, 0.75, 0.5)
    assert got[("u1", "5")] == (0.0, 0.0, 0.0)
    # A shopper with one brand: both ranks 0, score 0.0, row kept.
    assert got[("u2", "9")] == (0.0, 0.0, 0.0)
    assert not any(k[0] in (None, "nobody") for k in got)
    top = R.recall_top_k(scores)
    assert [r.brand for r in top.where("userid = 'u1'").orderBy("rnk").collect()] == ["2", "3", "4", "5", "1"]
    zero = R.recall_top_k(R.preference_scores(R.user_percent_ranks(R.user_brand_totals(activity, cohort)), 0.0))
    assert [r.brand for r in zero.where("userid = 'u1'").orderBy("rnk").collect()] == ["2", "3", "4", "1", "5"]


def test_packed_recall_list_drops_null_scores_after_cut(spark):
    activity, cohort = _recall_input(spark)
    items = spark.createDataFrame([(i, str(b)) for i, b in enumerate([1, 2, 2, 3, 4, 5, 9])], "deal_id long, brd_id string")
    # Made-up brand names; brand 4 has two names, one with the list delimiter inside.
    names = spark.createDataFrame([("1", "One"), ("2", "Two"), ("3", "Three"), ("4", "Four"), ("4", "FOUR ^x"),
                                   ("5", "Five"), ("5", None), (None, "Orphan")], "brand_cd string, brand_nm string")
    dim = B.brand_dimension(items, names)
    top = R.recall_top_k(R.preference_scores(R.user_percent_ranks(R.user_brand_totals(activity, cohort))))
    named = B.attach_brand(top.where(F.col("score").isNotNull()), dim)
    packed = {r.userid: r for r in pack_ranked(named, "rnk", F.col("score").cast("string")).collect()}
    u1 = packed["u1"]
    assert u1.brand == "2,3,4,4,5"
    assert u1.score == "1.0,0.5,0.5,0.5,0.0"
    assert u1.brd_nm == "Two^Three^FOUR ^x^Four^Five"
    assert u1.cnt == "2,1,1,1,1"
    assert u1.prdid == ""


def test_twelve_brands_best_unnamed_gives_nine_entries(spark):
    rows = [("u", f"b{i:02d}", 100 - i, 100 - i, 0, "20240101") for i in range(12)]
    activity = spark.createDataFrame(rows, ACTIVITY)
    cohort = spark.createDataFrame([("u",)], "userid string")
    items = spark.createDataFrame([(i, f"b{i:02d}") for i in range(1, 12)], "deal_id long, brd_id string")
    names = spark.createDataFrame([(f"b{i:02d}", f"N{i}") for i in range(1, 12)], "brand_cd string, brand_nm string")
    top = R.recall_top_k(R.preference_scores(R.user_percent_ranks(R.user_brand_totals(activity, cohort))))
    named = B.attach_brand(top.where(F.col("score").isNotNull()), B.brand_dimension(items, names))
    assert named.count() == 9


def test_feature_hand_case(spark):
    vocab = FT.category_vocabulary(spark.createDataFrame(
        [("x", c, 1, "d") for c in (40, 10, 30, 20, 20)] + [("x", None, 1, "d")],
        "pcid string, sect_b_cd int, view_cnt bigint, dt string"))
    assert [(r.cate1, r.pos) for r in vocab.orderBy("pos").collect()] == [(10, 0), (20, 1), (30, 2), (40, 3)]
    assert FT.feature_layout(vocab).first().asDict() == {"pcid_emb": 0, "brand_emb": 4, "ismatch": 9}
    user_counts = spark.createDataFrame([("u", 10, 1), ("u", 20, 23), ("u", 40, 16), ("z", 10, 0), ("z", 20, 0)],
                                        "pcid string, cate1 int, view_cnt bigint")
    brand_counts = spark.createDataFrame([("b", 20, 1), ("b", 30, 7), ("b", 99, 50)],
                                         "brd_id string, cate1 int, visitors bigint")
    users = FT.profile_features(FT.category_shares(user_counts, "pcid", "view_cnt", vocab), "pcid")
    brands = FT.profile_features(FT.category_shares(brand_counts, "brd_id", "visitors", vocab), "brd_id", offset=4)
    u = users.collect()
    b = brands.collect()
    assert [(r.pcid, r.feat1, r.feat2) for r in u] == [("u", "0:0.02 1:0.57 3:0.4", [3, 5])]
    # The out-of-vocabulary code 99 is dropped before totals.
    assert [(r.brd_id, r.feat1, r.feat2) for r in b] == [("b", "5:0.12 6:0.88", [3, 4])]
    pair = spark.createDataFrame([("u", "b")], "userid string, brand string")
    vec = EX.scoring_vectors(pair, users, brands, 9).first()
    assert vec.ismatch == 1
    assert vec.features == "0:0.02 1:0.57 3:0.4 5:0.12 6:0.88 9:1"
    scored = spark.createDataFrame([(vec.features,)], "features string").select(
        fixed_margin(F.col("features")).alias("m"), sigmoid(fixed_margin(F.col("features"))).alias("p")).first()
    assert scored.m == Decimal("0.902532")
    assert round(scored.p, 6) == 0.711470


def test_share_rounding_edges(spark):
    vocab = spark.createDataFrame([(1, 0), (2, 1), (3, 2)], "cate1 int, pos int")
    counts = spark.createDataFrame([("a", 1, 19), ("a", 2, 181), ("c", 1, 1), ("c", 2, 299), ("d", 3, 23), ("d", 1, 17)],
                                   "pcid string, cate1 int, view_cnt bigint")
    shares = {(r.pcid, r.cate1): r.share for r in FT.category_shares(counts, "pcid", "view_cnt", vocab).collect()}
    assert shares[("a", 1)] == 0.1            # 19 of 200 is dominant
    assert ("c", 1) not in shares              # 1 of 300 rounds to 0 and is omitted
    assert shares[("d", 3)] == 0.57            # 23/40: half to even
    feats = {r.pcid: r.feat2 for r in FT.profile_features(FT.category_shares(counts, "pcid", "view_cnt", vocab),
                                                          "pcid").collect()}
    assert feats["a"] == [2, 3]


def test_candidate_tokens_verbatim(spark):
    # Made-up candidate lists with repeats, a trailing comma, blanks, an empty list and a NULL list.
    lists = spark.createDataFrame([("u", "7,7,"), ("v", ""), ("w", None), ("x", " 004311,4311")],
                                  "userid string, brand string")
    got = sorted((r.userid, r.brand) for r in EX.candidate_tokens(lists).collect())
    assert got == [("u", ""), ("u", "7"), ("u", "7"), ("v", ""), ("x", " 004311"), ("x", "4311")]


@pytest.mark.parametrize("n, sizes", [(1, (0, 0, 1)), (7, (4, 1, 2)), (10, (6, 2, 2)), (0, (0, 0, 0))])
def test_split_sizes(spark, n, sizes):
    pairs = spark.createDataFrame([(f"p{i}", "b", i % 2) for i in range(n)], "pcid string, brand string, istarget int")
    split = LB.split_dataset(pairs, seed=3)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert (counts.get("train", 0), counts.get("validate", 0), counts.get("test", 0)) == sizes


def test_date_window():
    assert date_window("2020-03-01") == ("20200224", "20200302")
    assert date_window("2024-10-26") == ("20241020", "20241027")


def test_join_features_without_match(spark):
    df = spark.createDataFrame([("0:0.5", "5:1.0", 0)], "u string, b string, m int")
    assert df.select(join_features(F.col("u"), F.col("b"), F.col("m"), 9)).first()[0] == "0:0.5 5:1.0"
