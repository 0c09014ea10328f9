"""Published lists: one row per shopper with ranked entries packed as delimited text.

Each shopper's entries are bounded by the list depth (k ranks, a few names per brand), so the
per-shopper ``collect_list`` never grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIST_SEPARATOR = ","
NAME_SEPARATOR = "^"


def pack_ranked(ranked: DataFrame, rank_col: str, score_text: Column,
                key: str = "userid", product_col: str | None = None) -> DataFrame:
    """(userid, brand, score, brd_nm, cnt, prdid), entries in rank order; prdid is empty without a ``product_col``.

    brand, score, cnt and prdid are joined by ','; names by '^'. Names are not escaped, so the typed
    long form stays the unambiguous version of the list.
    """
    entry = F.struct(F.col(rank_col).alias("r"), F.col("brd_nm").alias("nm"), F.col("brand").alias("b"),
                     score_text.alias("s"), F.col("cnt").cast("string").alias("c"),
                     (F.col(product_col).cast("string") if product_col else F.lit("")).alias("p"))
    grouped = ranked.groupBy(key).agg(F.sort_array(F.collect_list(entry)).alias("entries"))

    def field(name: str, sep: str) -> Column:
        return F.array_join(F.transform("entries", lambda e: e[name]), sep)

    return grouped.select(
        F.col(key).alias("userid"),
        field("b", LIST_SEPARATOR).alias("brand"),
        field("s", LIST_SEPARATOR).alias("score"),
        field("nm", NAME_SEPARATOR).alias("brd_nm"),
        field("c", LIST_SEPARATOR).alias("cnt"),
        (field("p", LIST_SEPARATOR) if product_col else F.lit("")).alias("prdid"))


def unpack_list(packed: DataFrame) -> DataFrame:
    """Splits a packed list back into one row per entry (position from 1)."""
    zipped = F.arrays_zip(
        F.split("brand", LIST_SEPARATOR).alias("brand"),
        F.split("score", LIST_SEPARATOR).alias("score"),
        F.split("brd_nm", "\\" + NAME_SEPARATOR).alias("brd_nm"),
        F.split("cnt", LIST_SEPARATOR).alias("cnt"))
    return packed.select("userid", F.posexplode(zipped).alias("pos", "e")).select(
        "userid", (F.col("pos") + 1).alias("pos"), "e.brand", "e.score", "e.brd_nm", "e.cnt")
