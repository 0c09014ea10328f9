"""Column functions on sparse feature text against plain-Python statements of the same rules."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from affinity.functions.fixed_fm import BIAS_TENTHS, FACTORS, fixed_margin
from affinity.functions.sparse import dense_features

WIDTH = 12


def _texts(n: int = 300, seed: int = 4) -> list[str]:
    rnd = random.Random(seed)
    texts = ["", "0:1", f"{WIDTH - 1}:0.5", "0:0.01 1:0.02 2:0.03", " ".join(f"{i}:0.5" for i in range(WIDTH))]
    for _ in range(n):
        idx = sorted(rnd.sample(range(WIDTH), rnd.randint(1, WIDTH)))
        texts.append(" ".join(f"{i}:{rnd.choice(['0.01', '0.1', '0.25', '0.99', '1', '1.0'])}" for i in idx))
    return texts


def _dense(text: str) -> list[float]:
    out = [0.0] * WIDTH
    for token in filter(None, text.split(" ")):
        i, v = token.split(":")
        out[int(i)] = float(v)
    return out


def _margin(text: str) -> Decimal:
    """w0 + sum w_i x_i + sum_{i<j} x_i x_j <v_i, v_j>, with the fixed model's weight rules."""
    xs = [(int(i), Decimal(v)) for i, v in (t.split(":") for t in filter(None, text.split(" ")))]
    total = Decimal(BIAS_TENTHS) / 10
    total += sum(Decimal((7 * i) % 11 - 5) / 10 * x for i, x in xs)
    for a in range(len(xs)):
        for b in range(a + 1, len(xs)):
            (i, xi), (j, xj) = xs[a], xs[b]
            dot = sum(Decimal(((3 * i + 5 * f) % 7 - 3) * ((3 * j + 5 * f) % 7 - 3)) / 100 for f in range(FACTORS))
            total += xi * xj * dot
    return total.quantize(Decimal("0.000001"))


def test_dense_vectors_and_fixed_margins_match_plain_statements(spark):
    texts = _texts()
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, features string")
    rows = df.select("k", dense_features(F.col("features"), WIDTH).alias("dense"),
                     fixed_margin(F.col("features")).alias("margin")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["k"]]
        assert r["dense"] == _dense(text), text
        assert r["margin"] == _margin(text), text
