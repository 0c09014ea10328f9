"""Top inner products against a full comparison."""

import numpy as np
import pytest

from affinity.llm.voronoi import top_inner_products


@pytest.mark.parametrize("spread", [2, 40])
def test_matches_full_comparison(spark, spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-300, 300, (8, 6))
    vectors = [(centres[i % 8] + rng.integers(-spread, spread + 1, 6)).tolist() for i in range(600)]
    vectors[100:180] = [vectors[100]] * 80
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, "x"), (1001, [1, None, 2, 3, 4, 5], "x"), (None, vectors[0], "x"), (1002, [9] * 7, "x"), (1003, [], "x")]
    data = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, vec string")
    queries = data.where("vec_id % 25 = 0 OR vec_id IS NULL")
    queries = queries.unionAll(queries.limit(3))
    want = {}
    for q in range(0, 600, 25):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)[:10]
        want |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores, 1)}
    for chunk_rows in (20_000, 70):
        got = top_inner_products(queries, data, chunk_rows=chunk_rows).collect()
        assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in got} == want and len(got) == len(want)


def test_small_and_empty_tables(spark):
    data = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in top_inner_products(data.where("vec_id = 1"), data).collect()] == [(1, 1, 2, 11)]
    assert top_inner_products(data.limit(0), data).collect() == []
    assert top_inner_products(data, data.limit(0)).collect() == []


def test_repeated_rows_of_a_query_hide_no_neighbours(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-50, 51, 3).tolist()) for i in range(200)] + [(500, [9000, 9000, 9000])] * 15
    data = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    want = sorted((-9000 * sum(v), i) for i, v in rows[:200])[:10]
    got = top_inner_products(data.where("vec_id = 500"), data).orderBy("rank").collect()
    assert [(-r.score, r.vec_id) for r in got] == want
