"""A formula-defined degree-2 factorization machine, used as a fixed reference model.

margin = w0 + sum_i w_i x_i + sum_{i<j} x_i x_j sum_f v_if v_jf, with

    w0   = 0.1
    w_i  = ((7 * i) mod 11 - 5) / 10
    v_if = ((3 * i + 5 * f) mod 7 - 3) / 10,   f = 0 .. 3

Feature values are multiples of 0.01, so every margin is an exact multiple of 1e-6. The margin is
computed in integers (values times 100, weights times 10) and returned as decimal(18,6), which
makes it exact and independent of summation order. The pairwise term uses the identity
sum_{i<j} a_i a_j = ((sum a_i)^2 - sum a_i^2) / 2 per factor, so it is linear in the number of
non-zero features.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from affinity.functions.fm_parts import linear_sum, part_sums, twice_pairwise

# Reference model constants: bias in tenths, factor count, linear weight rule and factor rule.
BIAS_TENTHS = 1
FACTORS = 4


def linear_weight_tenths(i: Column) -> Column:
    return F.pmod(i * 7, F.lit(11)) - 5


def factor_weight_tenths(i: Column, f: int | Column) -> Column:
    return F.pmod(i * 3 + f * 5, F.lit(7)) - 3


def weight_table(spark: SparkSession, width: int) -> DataFrame:
    """The model for feature vectors of ``width``, as one row: bias, linear and factor weights, all in tenths."""
    places = F.sequence(F.lit(0), F.lit(width - 1))
    return spark.range(1).select(
        F.lit(BIAS_TENTHS).alias("bias"), F.transform(places, linear_weight_tenths).alias("linear"),
        F.transform(F.sequence(F.lit(0), F.lit(FACTORS - 1)), lambda f: F.transform(places, lambda i: factor_weight_tenths(i, f))).alias("factors"))


def _hundredths(txt: Column) -> Column:
    return (txt.cast("decimal(20,6)") * F.lit(100)).cast("bigint")


def _saved_weights(weights: Row) -> tuple[int, Callable[[Column], Column], Callable[[Column, int], Column]]:
    linear, factors = F.lit(weights.linear), [F.lit(f) for f in weights.factors]
    return weights.bias, lambda i: F.get(linear, i.cast("int")), lambda i, f: F.get(factors[f], i.cast("int"))


def _model(weights: Row | None) -> tuple[int, Callable[[Column], Column], Callable[[Column, int], Column]]:
    return (BIAS_TENTHS, linear_weight_tenths, factor_weight_tenths) if weights is None else _saved_weights(weights)


def _micros(parts: list[Column], bias: int) -> Column:
    # twice the pairwise sum is even: it is halved exactly
    return F.lit(bias * 100000).cast("bigint") + linear_sum(parts) * 1000 + F.shiftright(twice_pairwise(parts, FACTORS), 1)


def _decimal(micros: Column) -> Column:
    return (micros.cast("decimal(18,0)") / F.lit(1000000)).cast("decimal(18,6)")


def profile_sums(features: Column, weights: Row | None = None) -> Column:
    """The sums of one profile's features, in integers, for :func:`pair_margin`."""
    _, linear, factor = _model(weights)
    return part_sums(features, _hundredths, linear, factor, FACTORS)


def pair_margin(user: Column, brand: Column, ismatch: Column, match_index: int, weights: Row | None = None) -> Column:
    """Exact margin of a pair from the sums of both profiles and whether they match."""
    bias, linear, factor = _model(weights)
    flag, place = F.when(ismatch == 1, 100).otherwise(0).cast("bigint"), F.lit(match_index)  # hundredths, as all values
    terms = [factor(place, f) * flag for f in range(FACTORS)]
    match = {"lin": linear(place) * flag, "q": sum((t * t for t in terms[1:]), terms[0] * terms[0])} | {f"s{f}": t for f, t in enumerate(terms)}
    return _decimal(_micros([user, brand, match], bias))


def margin_micros(features: Column, weights: Row | None = None) -> Column:
    """The margin times 1e6 as a bigint, from a sparse feature text.

    ``weights`` is the row of a saved :func:`weight_table`; without it the formulas are used. The text is parsed once.
    """
    bias, linear, factor = _model(weights)
    return part_sums(features, _hundredths, linear, factor, FACTORS, lambda sums: _micros([sums], bias))


def fixed_margin(features: Column, weights: Row | None = None) -> Column:
    """Exact decimal(18,6) margin of the reference model."""
    return _decimal(margin_micros(features, weights))


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin.cast("double")))
