"""What shoppers looked at before they bought: a join of orders with the views of the hours before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.operators.events import with_brand
from affinity.operators.skew import BLOCK, spread

#: Views of one shopper and day in a task, about; a day with more is split.
VIEWS_PER_TASK = 10_000


def dwell_before_order(clean: DataFrame, product: DataFrame, days: int = 7, views_per_task: int = VIEWS_PER_TASK) -> DataFrame:
    """(event_id, pcid, brd_id, event_ts, brands, views, dwell_sec, dwell_rank): how each ordered brand ranked before the order.

    The window holds the shopper's views from ``days`` times 24 hours before the order up to, but not at, its time.
    Views and orders meet by shopper and calendar day, so an order looks at ``days`` + 1 days only. Brands rank by their dwell
    in the window, missing dwell as 0; an ordered brand without a view has no rank.
    """
    known = with_brand(clean.where(F.col("pcid").isNotNull()), product)
    orders = known.where("event_type = 'order'").select("event_id", "pcid", "brd_id", "event_ts")
    views = known.where("event_type = 'view'").select("pcid", F.to_date("event_ts").alias("day"), F.col("event_ts").alias("viewed"),
                                                      F.col("brd_id").alias("seen"), F.coalesce("dwell_sec", F.lit(0.0)).alias("dwell"), "prd_id")
    day = F.to_date("event_ts")
    asked = orders.select("event_id", "pcid", "event_ts", F.explode(F.sequence(F.date_sub(day, days), day)).alias("day"))
    views, asked = spread(views, asked, ["pcid", "day"], ["prd_id", "viewed"], views_per_task)
    before = (F.col("viewed") < F.col("event_ts")) & (F.col("viewed") >= F.col("event_ts") - F.expr(f"INTERVAL {days * 24} HOURS"))
    seen = asked.join(views, ["pcid", "day", BLOCK]).where(before).groupBy("event_id", "seen").agg(
        F.count(F.lit(1)).alias("views"), F.round(F.sum("dwell"), 3).alias("dwell_sec"))
    brand = F.struct("seen", "views", "dwell_sec")  # an order's list has one entry for each brand seen, not for each view
    lists = seen.groupBy("event_id").agg(F.collect_list(brand).alias("seen"))
    found = orders.join(lists, "event_id", "left").withColumn("own", F.when(F.size("seen") > 0, F.try_element_at(
        F.filter("seen", lambda b: b["seen"] == F.col("brd_id")), F.lit(1))))
    longer = F.size(F.filter("seen", lambda b: b["dwell_sec"] > F.col("own.dwell_sec")))
    return found.select("event_id", "pcid", "brd_id", "event_ts", F.greatest(F.size("seen"), F.lit(0)).cast("long").alias("brands"),
                        F.coalesce("own.views", F.lit(0)).cast("long").alias("views"), F.coalesce("own.dwell_sec", F.lit(0.0)).alias("dwell_sec"),
                        F.when(F.col("own").isNotNull(), longer + 1).cast("long").alias("dwell_rank"))
