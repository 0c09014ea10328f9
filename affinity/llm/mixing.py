"""Mixing sources of a corpus to target weights, with a cap on how often a source repeats.

Targets follow capped water-filling: every source gets its share of the budget by weight; sources
above their cap (a number of epochs of their own size) are clamped there, and what they leave is
shared by the weights of the others, until no source is above its cap. Sources are clamped in the
order of cap over weight, so running sums over that order find the final level in one pass: it rises
with every source that has to be clamped, and would fall with the next.

A source whose target is 2.4 times its size takes every document twice and four tenths of its words
once more. Those come from a seeded order of its documents, up to the boundary; the boundary falls
inside one of many hash buckets, and only that bucket is ordered document by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.session import scratch_table

#: Hash buckets of each source; sums over them place the boundary.
BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, budget: float | None = None) -> DataFrame:
    """``sources`` (weight, size, cap) with ``target`` added, the shares of ``budget``.

    Without a budget the sum of sizes is shared. One row for each source; a source with weight or
    cap 0 gets 0. If all caps together are below the budget, each source gets its cap.
    """
    ratio = F.when(F.col("weight") > 0, F.col("cap") / F.col("weight"))
    order = Window.orderBy(F.col("_ratio").asc_nulls_first(), "_tie").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy(F.col("_ratio").asc_nulls_first(), "_tie").rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    total = F.sum("size").over(whole) if budget is None else F.lit(float(budget))
    clamped = F.coalesce(F.sum(F.when(F.col("weight") > 0, F.col("cap"))).over(order), F.lit(0.0))
    level = (total - clamped) / F.sum("weight").over(rest)
    levelled = (sources.withColumn("_ratio", ratio).withColumn("_tie", F.xxhash64(*sources.columns))
                .withColumn("_level", F.when(F.col("_ratio").isNotNull(), level))
                .withColumn("_level", F.max(F.when(F.col("_level") < F.col("_ratio"), F.col("_level"))).over(whole)))
    share = F.least(F.col("cap"), F.col("weight") * F.coalesce("_level", F.lit(float("inf"))))
    return levelled.withColumn("target", F.when(F.col("weight") > 0, share).otherwise(0.0).cast("double")).drop(
        "_ratio", "_tie", "_level")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: float = 3, seed: int = 42,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                result_col: str = "mix") -> DataFrame:
    """``docs`` with a struct column: size, source_size, target and ``copies``, how often the mix takes the document.

    Sources in code-point order, null last, carry ``weights`` in turn and share the size of the
    whole corpus in words. The words a source gives differ from its target by at most one document
    (and its repeated rows). The order is seeded by id and text, so reruns agree. Null texts have
    size 0. A column of ``docs`` named ``result_col`` is replaced.
    """
    order = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    # the row is measured and named once; later joins need neither its text nor a unique id
    keyed = docs.withColumn(result_col, F.struct(word_count(F.col(text_col)).alias("size"), order.alias("order")))
    rows = scratch_table(keyed.select(F.col(source_col).alias("source"), F.col(f"{result_col}.*")), "mix_sizes")
    cut = scratch_table(_cuts(rows, weights, max_epochs), "mix_cuts")
    new = max(keyed.columns, key=len)  # names that begin with the longest one are free
    plan = cut.select(F.col("source").alias(f"{new}_source"), F.struct("source_size", "target", "whole", "last").alias(f"{new}_cut"))
    joined = keyed.join(plan, F.col(source_col).eqNullSafe(F.col(f"{new}_source")))
    own, cut = F.col(result_col), F.col(f"{new}_cut")
    copies = cut["whole"] + (own["order"] <= cut["last"]).cast("int")
    return joined.withColumn(result_col, F.struct(
        own["size"].alias("size"), cut["source_size"].alias("source_size"), cut["target"].alias("target"),
        F.coalesce(copies, cut["whole"]).alias("copies"))).drop(f"{new}_source", f"{new}_cut")


def _cuts(rows: DataFrame, weights: tuple[float, ...], max_epochs: float) -> DataFrame:
    """For each source: its target, whole repetitions, and the last place of the order that is taken once more."""
    bucket = F.shiftright("order", 64 - BUCKETS.bit_length() + 1)
    sums = rows.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = (sums.groupBy("source").agg(F.sum("size").alias("size"))
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  (turn % len(weights) + 1).cast("int")))
               .withColumn("cap", F.col("size") * F.lit(float(max_epochs))))
    epochs = F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0.0)
    sources = scratch_table(water_fill(sources).select(
        "source", F.col("size").alias("source_size"), "target", F.floor(epochs).cast("int").alias("whole"),
        (F.col("target") - F.floor(epochs) * F.col("size")).alias("more")), "mix_targets")

    before = F.coalesce(F.sum("size").over(Window.partitionBy("source").orderBy("bucket")
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    mine = F.col("r.source").eqNullSafe(F.col("s.source"))
    edge = (sums.withColumn("before", before).alias("r").join(sources.alias("s"), mine)
            .where("more > 0 AND before < more AND more <= before + size")
            .select("r.source", "bucket", "before", "more"))
    inside = (rows.alias("r").join(edge.alias("s"), mine & (bucket == F.col("s.bucket")))
              .select("r.source", "order", F.col("r.size").alias("size"), "before", "more"))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("order"))
    # a document counts as taken if the boundary lies past its middle
    last = (inside.withColumn("upto", upto).withColumn("taken", F.col("upto") - F.col("size") / 2 <= F.col("more"))
            .groupBy("source").agg(F.max(F.when(F.col("taken"), F.col("order"))).alias("last"),
                                   (F.min("order") - 1).alias("none")))
    return (sources.alias("s").join(last.alias("r"), mine, "left")
            .select("s.source", "source_size", "target", "whole", F.coalesce("last", "none").alias("last")))
