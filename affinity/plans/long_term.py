"""Long-term recall jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame; publishing jobs also write
their table under :func:`affinity.session.output_root`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators import brands as B
from affinity.operators import history as H
from affinity.operators import recall as R
from affinity.operators.lists import pack_ranked
from affinity.session import output_root
from affinity.sources.sinks import write_table
from affinity.sources.tables import Tables

RECALL_DEPTH = 10
DEFAULT_TARGET_DATE = "2024-10-26"
RECALL_TABLE = "brand_recall_list"


def date_window(target_date: str, days: int = 7) -> tuple[str, str]:
    """(begin, end) as ``yyyyMMdd`` for the ``days`` days ending on ``target_date`` (yyyy-MM-dd):
    begin = target - (days-1), end = target + 1, end exclusive."""
    target = _dt.date.fromisoformat(target_date)
    begin = target - _dt.timedelta(days=days - 1)
    end = target + _dt.timedelta(days=1)
    return begin.strftime("%Y%m%d"), end.strftime("%Y%m%d")


def _scores(t: Tables, undefined_score: float | None = None, begin: str | None = None,
            end: str | None = None) -> DataFrame:
    activity = R.day_range(t.cust_brand_daily, begin, end)
    return R.preference_scores(R.user_percent_ranks(R.user_brand_totals(activity, t.target_users)), undefined_score)


def user_brand_activity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.user_brand_totals(t.cust_brand_daily, t.target_users)


def user_brand_percent_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.user_percent_ranks(R.user_brand_totals(t.cust_brand_daily, t.target_users))


def user_brand_preference_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scores(Tables(spark, tables_dir))


def recall_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.recall_top_k(_scores(Tables(spark, tables_dir)), RECALL_DEPTH)


def recall_undefined_score_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.recall_top_k(_scores(Tables(spark, tables_dir), undefined_score=0.0), RECALL_DEPTH)


def recall_top10_window(spark: SparkSession, tables_dir: str,
                        target_date: str = DEFAULT_TARGET_DATE) -> DataFrame:
    """Top-ten recall over the seven daily partitions ending on ``target_date`` only."""
    begin, end = date_window(target_date)
    return R.recall_top_k(_scores(Tables(spark, tables_dir), begin=begin, end=end), RECALL_DEPTH)


def brand_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.brand_item_counts(Tables(spark, tables_dir).deal_item_extra)


def brand_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.brand_names(Tables(spark, tables_dir).brand_master)


def brand_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return B.brand_dimension(t.deal_item_extra, t.brand_master)


def ranked_named(t: Tables, k: int = RECALL_DEPTH) -> DataFrame:
    """Top-k recall rows that survive the name join, NULL scores dropped after the cut."""
    top = R.recall_top_k(_scores(t), k).where(F.col("score").isNotNull())
    named = B.attach_brand(top, B.brand_dimension(t.deal_item_extra, t.brand_master))
    return named.select("userid", "rnk", "brd_nm", "brand", "score", "cnt")


def recall_ranked_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranked_named(Tables(spark, tables_dir))


def recall_list(t: Tables) -> DataFrame:
    """The packed recall list; scores print as the shortest decimal of the double."""
    return pack_ranked(ranked_named(t), "rnk", F.col("score").cast("string"))


def brand_recall_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the recall list (ORC, full overwrite) and returns the published table."""
    root = output_root(spark, tables_dir)
    path = write_table(recall_list(Tables(spark, tables_dir)), root, RECALL_TABLE)
    return spark.read.orc(path)


def recall_list_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brings the history of recall lists up to date and returns it: which brand held which rank on which days."""
    t = Tables(spark, tables_dir)
    return H.extend_history(t.cust_brand_daily, t.target_users, output_root(spark, tables_dir), RECALL_DEPTH)
