"""Which product stands for a brand, case by case, and how the published list shows it."""

from pyspark.sql import functions as F

from affinity.operators.products import with_fitting_product
from affinity.operators.rerank import pack_reranked


def test_share_then_viewers_then_lowest_id(spark):
    ranked = spark.createDataFrame([("u", 1, "A", 0.5, "a", 3), ("u", 2, "B", 0.4, "b", 2), ("u", 3, "A", 0.3, "a2", 3), ("new", 1, "A", 0.1, "a", 3),
                                    ("u", 4, "none", 0.1, "n", 1)], "userid string, rn int, brand string, margin double, brd_nm string, cnt long")
    listings = spark.createDataFrame([("A", 1), ("A", 2), ("A", 2), ("A", 3), ("B", 5), ("B", 4), ("B", 9), ("b", 7), (None, 8)], "brd_id string, prd_id long")
    products = spark.createDataFrame([(1, "food"), (2, "toys"), (3, "toys"), (4, None), (5, "books")], "prd_id long, cate1 string")  # 9 is unknown
    views = spark.createDataFrame([(1, "x"), (1, "y"), (1, "z"), (3, "x"), (3, "x"), (3, None), (2, "x")], "prd_id long, pcid string")
    shares = spark.createDataFrame([("u", "toys", 0.6), ("u", "food", 0.4)], "pcid string, cate1 string, share double")
    got = with_fitting_product(ranked, listings, products, views, shares)
    # A: toys before food, 2 and 3 have one viewer each; B: no share, no viewers; a shopper without views sees the most viewed
    assert sorted((r.userid, r.rn, r.prd_id) for r in got.collect()) == [("new", 1, 1), ("u", 1, 2), ("u", 2, 4), ("u", 3, 2)]
    packed = pack_reranked(got.where(F.col("userid") == "u"), product_col="prd_id").first()
    assert (packed.brand, packed.prdid) == ("A,B,A", "2,4,2")
