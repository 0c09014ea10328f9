"""Exact search for the highest inner products, as a kNN join over Voronoi cells.

A few vectors serve as pivots; every vector belongs to the cell of its nearest pivot. A cell's
summary is its number of vectors and its radius. For a query q and a cell with pivot p and radius r,
every inner product lies within ``q.p - |q|r`` and ``q.p + |q|r``. Cells whose lower bounds already
promise enough vectors give the query a score to beat, and cells whose upper bound is below it cannot
matter. Data go only to groups of queries in which some query needs their cell; there, chunks of
bounded size are solved with one matrix product each, and the best of all chunks are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.session import scratch_table


def _matrix(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), "<f8").reshape(len(packed), -1)


def choose_pivots(data: DataFrame, pivots: int, sample_rows: int = 2000) -> np.ndarray:
    """Vectors far from each other, out of a seeded sample of at most ``sample_rows`` rows."""
    rows = data.orderBy(F.xxhash64(F.lit(7), "id")).limit(sample_rows).select("vec").toPandas()["vec"].map(bytes)
    sample = _matrix(pd.Series(sorted(set(rows))))
    chosen, apart = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(pivots, len(sample)):
        apart = np.minimum(apart, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(apart.argmax()))
    return sample[chosen]


def _to_cells(pivots: np.ndarray):
    @F.pandas_udf("cell int, apart double")
    def cell(packed: pd.Series) -> pd.DataFrame:
        rows = _matrix(packed)
        apart = np.stack([((rows - p) ** 2).sum(axis=1) for p in pivots], axis=1)
        return pd.DataFrame({"cell": apart.argmin(axis=1).astype("int32"), "apart": np.sqrt(apart.min(axis=1))})

    return cell


def _needed_cells(pivots: np.ndarray, counts: np.ndarray, radii: np.ndarray):
    """Cells that can hold one of the best vectors of a query, as many as its second column says."""
    @F.pandas_udf("array<int>")
    def needed(packed: pd.Series, wanted: pd.Series) -> pd.Series:
        rows, wanted = _matrix(packed), wanted.to_numpy()
        centre, spread = rows @ pivots.T, np.linalg.norm(rows, axis=1)[:, None] * radii * (1 + 1e-9) + 1e-6
        low = centre - spread
        order = np.argsort(-low, axis=1)
        enough = (np.cumsum(counts[order], axis=1) >= wanted[:, None]).argmax(axis=1)
        beat = np.take_along_axis(low, order, axis=1)[np.arange(len(rows)), enough]
        beat[counts.sum() < wanted] = -np.inf
        return pd.Series([np.flatnonzero(n & (counts > 0)).astype("int32") for n in centre + spread >= beat[:, None]])

    return needed


def _best_of_chunk(k: int):
    def solve(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(data):
            data = data.sort_values("id", kind="stable")
            ids, vectors = data["id"].to_numpy(), _matrix(data["vec"]).T
            for at in range(0, len(queries), 256):
                block = queries.iloc[at:at + 256]
                own = block["id"].to_numpy()[:, None] == ids[None, :]
                scores = np.where(own, -np.inf, _matrix(block["vec"]) @ vectors)
                if len(ids) > 4 * k:  # whatever ties with the last place stays in, so that ids decide below
                    last = np.partition(scores, -k, axis=1)[:, -k][:, None]
                    row, col = np.nonzero((scores >= last) & ~own)
                else:
                    row, col = np.nonzero(~own)
                best = pd.DataFrame({"query_id": block["id"].to_numpy()[row], "vec_id": ids[col], "score": scores[row, col]})
                best = best.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                found.append(best.groupby("query_id").head(k))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return solve


def top_inner_products(queries: DataFrame, data: DataFrame, k: int = 10, pivots: int = 12, chunk_rows: int = 20_000,
                       id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` best rows of ``data``, ties to the smaller id.

    Vectors are arrays of whole numbers whose inner products stay below 2^53, so doubles hold them
    exactly. Rows with a null id, a null vector or a null component take no part, nor do vectors of
    another length than most of ``data``. Rows of ``data`` with the query's own id are no
    candidates. Repeated queries count once; repeated rows of ``data`` are separate candidates.
    Fewer than ``k`` candidates are all returned. Other columns are not read.
    """
    def plain(df: DataFrame) -> DataFrame:
        whole = F.col(vector_col).isNotNull() & ~F.exists(vector_col, lambda x: x.isNull())
        return df.where(F.col(id_col).isNotNull() & whole).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vec"))

    usual = plain(data).groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    length = usual["n"] if usual else 0
    packed = F.pandas_udf(lambda vecs: pd.Series([np.asarray(v, "<f8").tobytes() for v in vecs]), "binary")
    if not length:
        return (plain(data).limit(0).select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"),
                                            F.lit(0).cast("long").alias("score")))
    own = scratch_table(plain(data).where(F.size("vec") == length).select("id", packed("vec").alias("vec")), "vectors")
    asked = plain(queries).where(F.size("vec") == length).groupBy("id").agg(F.min("vec").alias("vec"))
    # a query's own rows are no candidates, but the cells' numbers include them
    repeats = own.select("id").join(asked.select("id"), "id").groupBy("id").agg(F.count("*").alias("repeats"))
    asked = asked.join(repeats, "id", "left").select(
        "id", packed("vec").alias("vec"), (F.lit(k) + F.coalesce("repeats", F.lit(0))).alias("wanted"))

    points = choose_pivots(own, pivots)
    data_cells = own.withColumn("at", _to_cells(points)("vec")).select("id", "vec", "at.*")
    counts, radii = np.zeros(len(points), np.int64), np.zeros(len(points))
    for r in data_cells.groupBy("cell").agg(F.count("*").alias("n"), F.max("apart").alias("radius")).collect():
        counts[r.cell], radii[r.cell] = r.n, r.radius  # one row for each pivot
    query_cells = scratch_table(
        asked.withColumn("at", _to_cells(points)("vec"))
        .select("id", "vec", F.col("at.cell").alias("team"), _needed_cells(points, counts, radii)("vec", "wanted").alias("cells")), "queries")
    # at most pivots x pivots rows
    needs = [(r.team, r.cell, r.n) for r in query_cells.select("team", F.explode("cells").alias("cell"))
             .groupBy("team", "cell").agg(F.count("*").alias("n")).collect()]
    if not needs:
        needs = [(-1, -1, 0)]
    rows_for = {team: int(sum(counts[c] for t, c, _ in needs if t == team)) for team, *_ in needs}
    chunks = F.create_map(*[F.lit(int(x)) for t, n in rows_for.items() for x in (t, -(-n // chunk_rows) or 1)])
    teams_of = F.create_map(*[x for cell in {c for _, c, _ in needs} for x in (
        F.lit(int(cell)), F.array(*[F.lit(int(t)) for t, c, _ in needs if c == cell]))])

    sent = data_cells.select("id", "vec", F.explode(F.try_element_at(teams_of, F.col("cell"))).alias("team"))
    sent = sent.withColumn("chunk", F.pmod(F.xxhash64("id"), F.element_at(chunks, F.col("team"))).cast("int"))
    asking = query_cells.where(F.size("cells") > 0).select(
        "id", "vec", "team", F.explode(F.sequence(F.lit(0), F.element_at(chunks, F.col("team")) - 1)).alias("chunk"))
    partial = (asking.groupBy("team", "chunk").cogroup(sent.groupBy("team", "chunk"))
               .applyInPandas(_best_of_chunk(k), "query_id long, vec_id long, score long"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return partial.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
