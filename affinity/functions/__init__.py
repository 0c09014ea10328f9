"""Column expressions shared by the operators. All are built-in Spark functions (JVM side)."""

from affinity.functions.rounding import round_half_even, round_half_up
from affinity.functions.scores import preference_score

__all__ = ["round_half_even", "round_half_up", "preference_score"]
