"""Running long-term totals per (pcid, brd_id), merged with new days of counters.

Storage is plain columnar files, so the merge is made idempotent by versioning:

    <root>/<name>/version=<k>/     full snapshot after the k-th merge
    <root>/<name>_log/             one row per applied day: (dt, version)

A merge takes all days that are not applied yet, however many, in one pass: it writes snapshot k+1
(overwriting any leftover of an interrupted attempt), then appends their log rows as one file. That
file is the commit point: a day in the log is never applied again, and readers take the snapshot of
the highest logged version.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.sources.sinks import table_path

TOTALS_SCHEMA = T.StructType([
    T.StructField("pcid", T.StringType()),
    T.StructField("brd_id", T.StringType()),
    T.StructField("view_cnt", T.LongType()),
    T.StructField("cart_cnt", T.LongType()),
    T.StructField("ord_cnt", T.LongType()),
    T.StructField("days", T.LongType()),
])
LOG_SCHEMA = T.StructType([T.StructField("dt", T.StringType()), T.StructField("version", T.LongType())])


def days_totals(activity: DataFrame, days: list[str]) -> DataFrame:
    """Totals of the given days and the number of them on which a pair has a row."""
    rows = activity.where(F.col("dt").isin(days) & F.col("pcid").isNotNull() & F.col("brd_id").isNotNull())
    counters = ("view_cnt", "cart_cnt", "ord_cnt")
    daily = rows.groupBy("pcid", "brd_id", "dt").agg(*[F.sum(c).alias(c) for c in counters])
    return daily.groupBy("pcid", "brd_id").agg(*[F.sum(c).alias(c) for c in counters], F.count("*").alias("days"))


def _add(a: Column, b: Column) -> Column:
    """NULL-skipping sum of two partial sums: NULL only when both are NULL."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def merge_totals(current: DataFrame, added: DataFrame) -> DataFrame:
    cur = current.alias("c")
    new = added.alias("d")
    joined = cur.join(new, (F.col("c.pcid") == F.col("d.pcid")) & (F.col("c.brd_id") == F.col("d.brd_id")), "full")
    return joined.select(
        F.coalesce("c.pcid", "d.pcid").alias("pcid"), F.coalesce("c.brd_id", "d.brd_id").alias("brd_id"),
        *[_add(F.col(f"c.{c}"), F.col(f"d.{c}")).alias(c) for c in ("view_cnt", "cart_cnt", "ord_cnt")],
        (F.coalesce(F.col("c.days"), F.lit(0)) + F.coalesce(F.col("d.days"), F.lit(0))).cast("bigint").alias("days"))


class TotalsTable:
    """The versioned totals table at ``<root>/<name>``."""

    def __init__(self, spark: SparkSession, root: str, name: str = "user_brand_totals"):
        self.spark = spark
        self.path = table_path(root, name)
        self.log_path = table_path(root, name + "_log")

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def applied(self) -> tuple[set[str], int]:
        """Applied days and the latest committed version (0 when empty)."""
        rows = self.log().collect()
        return {r["dt"] for r in rows}, max((r["version"] for r in rows), default=0)

    def snapshot(self, version: int) -> DataFrame:
        if version == 0:
            return self.spark.createDataFrame([], TOTALS_SCHEMA)
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(f"{self.path}/version={version}")

    def current(self) -> DataFrame:
        return self.snapshot(self.applied()[1])

    def apply_days(self, activity: DataFrame, days: list[str]) -> DataFrame:
        """Merges all days that are not applied yet in one pass; returns the latest snapshot."""
        done, version = self.applied()
        new = [day for day in dict.fromkeys(days) if day not in done]
        if new:
            merged = merge_totals(self.snapshot(version), days_totals(activity, new))
            version += 1
            merged.write.mode("overwrite").parquet(f"{self.path}/version={version}")
            log = self.spark.createDataFrame([(day, version) for day in new], LOG_SCHEMA)
            log.coalesce(1).write.mode("append").parquet(self.log_path)
        return self.snapshot(version)
