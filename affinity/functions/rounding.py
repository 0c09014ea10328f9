"""The two rounding rules used by the job.

Ranks and scores round half away from zero on the shortest decimal form of the double
(1/8 -> 0.13, 23/40 -> 0.58); Spark's ``round`` on a double does exactly that.
Category shares round the computed value times 100 to the nearest integer, halves to even
(23/40 -> 0.57), which is ``rint(x * 100) / 100``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, scale: int = 2) -> Column:
    return F.round(col, scale)


def round_half_even(col: Column, scale: int = 2) -> Column:
    factor = float(10 ** scale)
    return F.rint(col * F.lit(factor)) / F.lit(factor)
