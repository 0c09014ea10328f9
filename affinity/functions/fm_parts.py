"""Sums by which a factorization machine scores a pair of profiles.

The pairwise term of a factorization machine is ``(|sum_i v_i x_i|^2 - sum_i |v_i x_i|^2) / 2``, and both sums, like the linear
one, add up over parts of the features. So each profile's few sums are computed once, and a pair only adds them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from affinity.functions.sparse import parse_tokens


def part_sums(features: Column, value: Callable[[Column], Column], linear: Callable[[Column], Column], factor: Callable[[Column, int], Column],
              factors: int, finish: Callable[[Column], Column] | None = None) -> Column:
    """(lin, s0, s1, ..., q) of a sparse feature text: the linear sum, one sum for each factor, and the sum of squares."""
    entries = F.transform(parse_tokens(features), lambda e: F.struct(e["idx"].cast("bigint").alias("i"), value(e["txt"]).alias("x")))
    zero = value(F.lit("0"))
    start = F.struct(*[zero.alias(name) for name in ("lin", *(f"s{f}" for f in range(factors)), "q")])

    def step(sums: Column, e: Column) -> Column:
        terms = [factor(e["i"], f) * e["x"] for f in range(factors)]
        return F.struct((sums["lin"] + linear(e["i"]) * e["x"]).alias("lin"), *[(sums[f"s{f}"] + term).alias(f"s{f}") for f, term in enumerate(terms)],
                        sum((term * term for term in terms), sums["q"]).alias("q"))

    return F.aggregate(entries, start, step, finish) if finish else F.aggregate(entries, start, step)


def linear_sum(parts: list[Column | dict[str, Column]]) -> Column:
    """The linear term of features whose sums are given in parts."""
    return sum((p["lin"] for p in parts[1:]), parts[0]["lin"])


def twice_pairwise(parts: list[Column | dict[str, Column]], factors: int) -> Column:
    """Twice the pairwise term of features whose sums are given in parts."""
    total = -sum((p["q"] for p in parts[1:]), parts[0]["q"])
    for f in range(factors):
        s = sum((p[f"s{f}"] for p in parts[1:]), parts[0][f"s{f}"])
        total = total + s * s
    return total
