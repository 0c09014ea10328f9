"""Jobs that extend and check the recommendations: similar brands, dwell before orders, a backtest of the recall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from affinity.operators import backtest as BT
from affinity.operators import purchases as PU
from affinity.operators import similar as SI
from affinity.plans.event_jobs import clean_events
from affinity.sources.tables import Tables

DEFAULT_CUTOFF = "20241020"


def similar_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten brands that share most of each brand's shoppers."""
    return SI.similar_brands(Tables(spark, tables_dir).cust_brand_daily)


def dwell_before_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every order, how the ordered brand ranked by the shopper's dwell in the seven days before."""
    return PU.dwell_before_order(clean_events(spark, tables_dir), Tables(spark, tables_dir).product_master)


def recall_backtest(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Hit rate and recall of the recall lists on later carts and orders, beside those of a popular list."""
    t = Tables(spark, tables_dir)
    return BT.backtest(t.cust_brand_daily, t.target_users, cutoff)
