"""Joins on keys of which some hold very many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = "block"


def spread(many: DataFrame, few: DataFrame, keys: list[str], within: list[str], rows: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with a column ``block``, to be joined on ``keys`` and ``block`` instead of ``keys``.

    Rows of ``many`` that share their keys are dealt by a hash of ``within`` to blocks of about ``rows`` rows; rows of
    ``few`` go to every block of their keys. Keys with up to ``rows`` rows have one block, so only hot keys repeat rows of ``few``.
    """
    hot = many.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / rows).cast("int").alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = many.join(hot, keys, "left").withColumn(BLOCK, F.pmod(F.xxhash64(*within), blocks).cast("int")).drop("blocks")
    copied = few.join(hot, keys, "left").withColumn(BLOCK, F.explode(F.sequence(F.lit(0), blocks - 1))).drop("blocks")
    return dealt, copied
