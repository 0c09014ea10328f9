"""The fused long-term preference score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from affinity.functions.rounding import round_half_up


def preference_score(v: Column, p: Column, undefined_score: float | None = None) -> Column:
    """``round(v*p / (v*p + (1-v)*(1-p)), 2)`` on already rounded percent ranks.

    The denominator is 0 only at (v, p) = (1, 0) or (0, 1); the score is then NULL, or
    ``undefined_score`` when given. A NULL rank always gives a NULL score.
    """
    numerator = v * p
    denominator = numerator + (F.lit(1.0) - v) * (F.lit(1.0) - p)
    score = round_half_up(F.try_divide(numerator, denominator))
    if undefined_score is None:
        return score
    undefined = v.isNotNull() & p.isNotNull() & (denominator == F.lit(0.0))
    return F.when(undefined, F.lit(float(undefined_score))).otherwise(score)
