"""Each shopper's recall list as of every past day, kept as runs of days.

A row says that a brand held a rank from ``valid_from`` until the day ``valid_to``, or still holds it if that is null. The
table is partitioned by ``valid_to``: a new day writes the open rows and the rows that it closes, and no older ones.

A list changes only on days on which its shopper was active, so only those days are looked at. Which days the table has
taken in needs no log: all up to the latest ``valid_from`` are in, and later ones have changed nothing yet. Taking in a day
twice therefore changes nothing, also after a stop halfway. Days must come in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.operators.recall import preference_scores, recall_top_k, restrict_to_cohort, user_percent_ranks
from affinity.session import scratch_table
from affinity.sources.sinks import read_table, replace_partitions, table_exists

TABLE = "recall_list_history"
SCHEMA = T.StructType([T.StructField("userid", T.StringType()), T.StructField("rnk", T.IntegerType()), T.StructField("valid_from", T.StringType()),
                       T.StructField("valid_to", T.StringType()), T.StructField("brand", T.StringType())])

#: Totals of a brand on a day that one task ranks, at most about; each takes some hundred bytes in every sort.
TOTALS_PER_TASK = 2_000_000


def lists_as_of(activity: DataFrame, moments: DataFrame, k: int = 10, totals_per_task: int = TOTALS_PER_TASK) -> DataFrame:
    """(userid, rnk, valid_from, brand): the ``k`` best brands as of each day that ``moments`` names for a shopper.

    ``moments`` are (pcid, days, facts), ``facts`` being the number of the shopper's activity rows. A shopper has a total for each
    brand so far on each of these days, so the totals outgrow the activity; their number decides how many tasks rank them.
    """
    so_far = Window.partitionBy("pcid", "brd_id").orderBy("dt")
    daily = activity.groupBy("pcid", "brd_id", "dt").agg(*[F.sum(c).alias(c) for c in ("view_cnt", "cart_cnt", "ord_cnt")])
    totals = daily.select("pcid", "brd_id", "dt", F.sum("view_cnt").over(so_far).alias("view_cnt"),
                          (F.sum("cart_cnt").over(so_far) + F.sum("ord_cnt").over(so_far)).alias("positive_cnt"), F.lead("dt").over(so_far).alias("next"))
    # a brand's totals hold until its next active day
    holding = F.filter("days", lambda day: (day >= F.col("dt")) & (F.col("next").isNull() | (day < F.col("next"))))
    each_day = totals.join(moments, "pcid").select("pcid", "brd_id", "view_cnt", "positive_cnt", F.explode(holding).alias("day"))
    most = moments.agg(F.sum(F.size("days") * F.col("facts"))).first()[0] or 0
    dealt = each_day.withColumn("pcid", F.struct("pcid", "day")).repartition(most // totals_per_task + 1, "pcid")
    top = recall_top_k(preference_scores(user_percent_ranks(dealt)), k)
    return top.select(F.col("userid.pcid").alias("userid"), "rnk", F.col("userid.day").alias("valid_from"), "brand")


def runs_of_days(lists: DataFrame) -> DataFrame:
    """Joins days in a row on which the same brand, or none, holds a rank."""
    by_day = Window.partitionBy("userid", "rnk").orderBy("valid_from")
    before = lists.withColumn("before", F.lag(F.struct("brand")).over(by_day))
    starts = before.where(F.col("before").isNull() | ~F.col("before.brand").eqNullSafe(F.col("brand")))
    return starts.select("userid", "rnk", "valid_from", F.lead("valid_from").over(by_day).alias("valid_to"), "brand")


def extend_history(activity: DataFrame, cohort: DataFrame, root: str, k: int = 10) -> DataFrame:
    """Takes the days of ``activity`` that are new into the history table under ``root``; returns the cohort's rows.

    Shoppers who are new in the cohort get their whole history. Those who leave it are followed on, so that they can come back.
    """
    spark = activity.sparkSession
    history = read_table(spark, root, TABLE, "parquet", SCHEMA) if table_exists(spark, root, TABLE) else spark.createDataFrame([], SCHEMA)
    still = history.where(F.col("valid_to").isNull())
    taken = still.agg(F.max("valid_from")).first()[0]
    known = still.select("userid").distinct()
    facts = restrict_to_cohort(activity.select("pcid", "brd_id", "dt", "view_cnt", "cart_cnt", "ord_cnt"), cohort.select("userid").unionByName(known))
    due = facts.select("pcid", "dt").join(known.select(F.col("userid").alias("pcid"), F.lit(True).alias("known")), "pcid", "left")
    new_day = F.when(F.col("known").isNull() | (F.col("dt") > F.lit(taken)), F.col("dt"))
    moments = scratch_table(due.groupBy("pcid").agg(F.collect_set(new_day).alias("days"), F.count(F.lit(1)).alias("facts")).where(F.size("days") > 0), "list_days")
    if not moments.isEmpty():
        changing = moments.select(F.col("pcid").alias("userid"))
        lists = lists_as_of(facts.join(moments.select("pcid"), "pcid", "left_semi"), moments, k)
        going_on = still.join(changing, "userid", "left_semi").select(*lists.columns)
        new = scratch_table(runs_of_days(lists.unionByName(going_on)), "list_runs")
        closed = [r[0] for r in new.select("valid_to").where(F.col("valid_to").isNotNull()).distinct().collect()]  # at most one row a day
        stay = still.join(changing, "userid", "left_anti").unionByName(history.where(F.col("valid_to").isin(closed)))
        replace_partitions(new.unionByName(stay), root, TABLE, "valid_to", [None, *closed])
        history = read_table(spark, root, TABLE, "parquet", SCHEMA)
    return restrict_to_cohort(history, cohort, "userid").select(*SCHEMA.fieldNames())
