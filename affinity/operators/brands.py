"""Brand dimension: listed item counts joined to usable names.

The dimension is keyed by brand and does not grow with activity, so joins against it are left
to the optimizer's size-checked broadcast (``autoBroadcastJoinThreshold`` and AQE runtime stats)
rather than forced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def brand_item_counts(items: DataFrame) -> DataFrame:
    """(brd_id, cnt): rows per brand id, a NULL id included as its own group."""
    return items.groupBy("brd_id").agg(F.count(F.lit(1)).alias("cnt"))


def brand_names(brand_info: DataFrame) -> DataFrame:
    """Distinct (brand_cd, brand_nm) pairs with both present, compared exactly."""
    return (brand_info.where(F.col("brand_cd").isNotNull() & F.col("brand_nm").isNotNull())
            .select("brand_cd", "brand_nm").distinct())


def brand_dimension(items: DataFrame, brand_info: DataFrame) -> DataFrame:
    """(brand, brd_nm, cnt) for brands with both items and a usable name; two names give two rows."""
    counts = brand_item_counts(items).where(F.col("brd_id").isNotNull())
    names = brand_names(brand_info)
    return counts.join(names, counts["brd_id"] == names["brand_cd"], "inner").select(
        F.col("brd_id").alias("brand"), F.col("brand_nm").alias("brd_nm"), F.col("cnt"))


def attach_brand(rows: DataFrame, dimension: DataFrame, key: str = "brand") -> DataFrame:
    """Adds brd_nm and cnt; rows whose brand has no dimension row are dropped."""
    return rows.join(dimension.withColumnRenamed("brand", key), on=key, how="inner")
