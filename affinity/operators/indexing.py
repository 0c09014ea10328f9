"""Global positions without a single-partition window.

A ``row_number()`` over the whole table runs in one task. Instead rows are cut into a bounded
number of buckets by a key that is monotone in the wanted order; each bucket is numbered by its
own window, and a small table of per-bucket offsets (one row per bucket, a size fixed by the
``buckets`` parameter) is broadcast back. Positions are exact and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_positions(df: DataFrame, bucket: Column, order: list[Column], pos_col: str = "pos",
                     total_col: str | None = None) -> DataFrame:
    """Adds ``pos`` = 0-based position in the order (bucket, *order); optionally the row total.

    ``bucket`` must be an integer column with a small number of distinct values.
    """
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                            F.sum("_n").over(Window.partitionBy()).alias("_total"))
    within = Window.partitionBy("_bucket").orderBy(*order)
    placed = tagged.join(F.broadcast(offsets), on="_bucket", how="inner")
    placed = placed.withColumn(pos_col, F.col("_offset") + F.row_number().over(within) - 1)
    if total_col:
        placed = placed.withColumnRenamed("_total", total_col)
    else:
        placed = placed.drop("_total")
    return placed.drop("_bucket", "_offset")


def hash_bucket(h: Column, bits: int) -> Column:
    """Monotone bucket of a signed 64-bit hash: its top ``bits`` bits, 2**bits equal-width ranges."""
    return F.shiftright(h, 64 - bits).cast("int")
