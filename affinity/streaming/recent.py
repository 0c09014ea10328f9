"""Each shopper's most recently visited brands, kept current from the event stream.

The state is the last view of each brand that a shopper has visited, which only ever grows. The result therefore does not
depend on the order of events, on batches or on repeated delivery. Every brand is a part of its own, so that a shopper with
very many events is updated by many tasks, and the state grows with the pairs of shopper and brand, not with the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.operators.events import normalised_type, with_brand

DEPTH = 10
#: ``part`` is the brand id.
SCHEMA = "pcid string, part string, last_view timestamp_ntz"


def recent_brands(events: DataFrame, product: DataFrame) -> DataFrame:
    """Stream of changed last views (``SCHEMA``) from a stream of raw events; :func:`ranked` makes the lists."""
    seen = (normalised_type(F.col("event_type")) == "view") & F.col("pcid").isNotNull() & F.col("event_ts").isNotNull()
    return with_brand(events.where(seen), product).groupBy("pcid", F.col("brd_id").alias("part")).agg(F.max("event_ts").alias("last_view"))


def ranked(views: DataFrame) -> DataFrame:
    """(pcid, rnk, brd_id, last_view): each shopper's ``DEPTH`` latest brands, equal times by brand."""
    order = Window.partitionBy("pcid").orderBy(F.desc("last_view"), "part")
    return views.withColumn("rnk", F.row_number().over(order)).where(F.col("rnk") <= DEPTH).select("pcid", "rnk", F.col("part").alias("brd_id"), "last_view")
