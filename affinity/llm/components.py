"""Connected components of a link table, by alternating large-star and small-star steps.

Every step is a few joins and aggregations over the links, so no component is ever gathered in one
task. Each round is written to the checkpoint folder, which cuts the lineage and survives a lost
executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.session import scratch_table


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """(node, root) for every node of ``links``; root is the smallest node of its component.

    ``links``: two columns of one orderable type, in any order and with repeats. Rows with a null
    end or with two equal ends link nothing and are left out. No links: an empty result.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    stars = scratch_table(links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                          .distinct(), "links")
    before = None
    for _ in range(max_rounds):
        mark = stars.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if mark == before or mark[0] == 0:
            break
        before, stars = mark, scratch_table(_small_star(_large_star(stars)), "links")
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return (stars.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
            .unionByName(stars.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()))


def _large_star(links: DataFrame) -> DataFrame:
    """Hangs every larger neighbour of a node on the smallest neighbour."""
    both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        links.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hangs a node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("hi").agg(F.min("lo").alias("m"))
    others = links.join(least, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return others.unionByName(least.select("hi", F.col("m").alias("lo"))).distinct()
