"""Streaming rollups over the clean event stream.

Lateness is judged by arrival time: an event counts for a day (or a week window) only if it
arrived before that period's limit. Each counted row is keyed by a one-day window ending at its
period's limit, and the watermark follows arrival time (see :func:`with_arrival_clock`). Because
the log arrives in ``ingest_ts`` order, once arrivals pass a period's limit the period is
complete and its state is dropped.

The daily brand rollup runs in append mode: each day is emitted once, when final. Days that are still open when
the log has ended are final, too; :func:`open_brand_views` has them. The weekly
dwell rollup runs in update mode into a changelog (see :func:`start_changelog`), so windows that
are still open when the input is drained are visible as they stand, and later batches replace them.

Distinct viewers are counted in two chained aggregations (per shopper, then per brand), so state
holds counts rather than sets of shoppers.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An event counts for its day if it arrives before the end of that day plus this many hours.
DAY_LATENESS_HOURS = 48
# An event counts for a week window if it arrives before the window end plus this many hours.
WEEK_LATENESS_HOURS = 24
WEEK_DAYS = 7


# State lies on disk, not on the heap, and each batch stores only what it changed.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _keep_state_on_disk(spark: SparkSession) -> None:
    """For queries that start anew; one that goes on keeps the kind of store that it began with."""
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)


def _branded_views(clean: DataFrame, product: DataFrame) -> DataFrame:
    branded = product.where(F.col("brd_id").isNotNull()).select("prd_id", "brd_id")
    return clean.where(F.col("event_type") == "view").join(branded, "prd_id", "inner")


def _arrival(col: str = "ingest_ts") -> F.Column:
    return F.col(col).cast("timestamp")


def with_arrival_clock(counted: DataFrame, clean: DataFrame) -> DataFrame:
    """Counted rows plus one zero-weight tick per event at its arrival time.

    The query's watermark must follow arrival time, but the counted rows are keyed by their
    period's limit, which lies ahead of arrival. So the counted rows get a watermark with a very
    long delay (never the larger one) and the ticks one with no delay; under the ``max`` policy
    the global watermark is the latest arrival. A period's state is emitted once arrivals pass
    its limit, and a row is only dropped as late when it arrived after its limit anyway.
    """
    spark = counted.sparkSession
    spark.conf.set("spark.sql.streaming.multipleWatermarkPolicy", "max")
    data = counted.withColumn("tick", F.lit(False)).withWatermark("c", "3650 days")
    ticks = clean.select(_arrival().alias("c"), F.lit(True).alias("tick"))
    for field in counted.schema.fields:
        if field.name != "c":
            ticks = ticks.withColumn(field.name, F.lit(None).cast(field.dataType))
    return data.unionByName(ticks.withWatermark("c", "0 seconds"))


def _real_rows() -> F.Column:
    """Counts non-tick rows. Ticks are told apart by this aggregate, not by a grouping key, so
    the optimizer cannot push the final filter below the aggregation and prune the ticks."""
    return F.count(F.when(~F.col("tick"), F.lit(1))).cast("bigint")


def _limit_key(limit: F.Column) -> F.Column:
    """The last instant before ``limit``; its one-day window ends exactly at the limit."""
    return limit - F.expr("INTERVAL 1 MICROSECOND")


def daily_brand_views(clean: DataFrame, product: DataFrame) -> DataFrame:
    """(dt, brd_id, views, viewers) for views arriving within the day's lateness limit."""
    limit_days = 1 + DAY_LATENESS_HOURS // 24
    views = _branded_views(clean, product)
    limit = F.to_timestamp(F.date_add(F.to_date("event_ts"), limit_days))
    counted = views.where(_arrival() < limit).select(
        _limit_key(limit).alias("c"), F.to_date("event_ts").alias("dt"), "brd_id", "pcid")
    rows = with_arrival_clock(counted, clean)
    per_shopper = rows.groupBy(F.window("c", "1 day").alias("w"), "dt", "brd_id", "pcid").agg(
        _real_rows().alias("n"))
    per_brand = per_shopper.groupBy(F.window(F.window_time("w"), "1 day").alias("w2"), "dt", "brd_id").agg(
        F.sum("n").cast("bigint").alias("views"),
        F.count(F.when((F.col("n") > 0) & F.col("pcid").isNotNull(), F.lit(1))).cast("bigint").alias("viewers"))
    return per_brand.where(F.col("views") > 0).select("dt", "brd_id", "views", "viewers")


def weekly_dwell(clean: DataFrame, product: DataFrame) -> DataFrame:
    """(window_start, window_end, pcid, brd_id, dwell_sec, views) over 7-day windows sliding by a
    day; an event counts in a window if it arrives before the window end plus the lateness.

    The windows that start in one week share a state row, with a sum and a count for each. So an event touches one
    or two rows, not seven.
    """
    views = _branded_views(clean.where(F.col("pcid").isNotNull() & F.col("ingest_ts").isNotNull()), product)
    limit_days = WEEK_DAYS + WEEK_LATENESS_HOURS // 24
    # the event counts in the windows that start on the days first to last
    last, arrived = F.unix_date(F.to_date("event_ts")), F.unix_date(F.to_date("ingest_ts"))
    spans = views.select("pcid", "brd_id", "dwell_sec", last.alias("last"),
                         F.greatest(last - (WEEK_DAYS - 1), arrived - (limit_days - 1)).alias("first")).where("first <= last")

    def week(day: str) -> Column:
        return F.floor(F.col(day) / WEEK_DAYS).cast("int")

    counted = spans.withColumn("week", F.explode(F.sequence(week("first"), week("last")))).select(
        _limit_key(F.to_timestamp(F.date_from_unix_date(F.col("week") * WEEK_DAYS + (WEEK_DAYS - 1 + limit_days)))).alias("c"),
        "week", "pcid", "brd_id", "dwell_sec", "first", "last")
    rows = with_arrival_clock(counted, clean)
    days = range(WEEK_DAYS)
    within = [(F.col("week") * WEEK_DAYS + day).between(F.col("first"), F.col("last")) for day in days]
    agg = rows.groupBy(F.window("c", "1 day").alias("w"), "week", "pcid", "brd_id").agg(
        *[F.sum(F.when(within[day], F.col("dwell_sec"))).alias(f"dwell_{day}") for day in days],
        *[F.count(F.when(within[day], F.lit(1))).alias(f"views_{day}") for day in days])
    windows = F.array(*[F.struct(F.date_from_unix_date(F.col("week") * WEEK_DAYS + day).alias("window_start"),
                                 F.col(f"dwell_{day}").alias("dwell_sec"), F.col(f"views_{day}").alias("views")) for day in days])
    return agg.select("pcid", "brd_id", F.explode(windows).alias("v")).where(F.col("v.views") > 0).select(
        "v.window_start", F.date_add("v.window_start", WEEK_DAYS).alias("window_end"), "pcid", "brd_id",
        "v.dwell_sec", "v.views")


def start_changelog(frame: DataFrame, sink: str, checkpoint: str):
    """Update-mode query: each micro-batch's changed rows go to ``<sink>/batch_id=<id>``.

    A replayed batch overwrites its own folder, so restarts never double rows; the latest row per
    key is the current value (see :func:`read_latest`).
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")

    _keep_state_on_disk(frame.sparkSession)
    return (frame.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(write_batch).trigger(availableNow=True).start())


def read_latest(spark: SparkSession, sink: str, schema: str, keys: list[str]) -> DataFrame:
    """Current rows of a changelog: per key, the row from the highest batch id."""
    full = T.StructType.fromDDL(schema).add("batch_id", T.LongType())
    try:
        log = spark.read.schema(full).parquet(sink)
    except AnalysisException:
        return spark.createDataFrame([], T.StructType.fromDDL(schema))
    values = [c for c in T.StructType.fromDDL(schema).fieldNames() if c not in keys]
    # dealt out first, so that one sort serves both halves of the aggregate
    latest = log.repartition(*keys).groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*[F.col(c) if c in keys else F.col("v." + c).alias(c)
                           for c in T.StructType.fromDDL(schema).fieldNames()])


def start_append(frame: DataFrame, sink: str, checkpoint: str):
    _keep_state_on_disk(frame.sparkSession)
    return (frame.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(sink))


def read_sink(spark: SparkSession, sink: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(sink)


def open_brand_views(spark: SparkSession, checkpoint: str) -> DataFrame:
    """(dt, brd_id, views, viewers) of the days that :func:`daily_brand_views` has counted but not yet emitted.

    They are read from the query's state, which stays as it is: after a stop, the stream goes on counting them.
    """
    empty = spark.createDataFrame([], "dt date, brd_id string, views bigint, viewers bigint")
    try:
        operators = spark.read.format("state-metadata").load(checkpoint).select("operatorId").distinct().collect()
    except AnalysisException:  # nothing has been counted yet
        return empty
    for row in operators:
        state = spark.read.format("statestore").option("operatorId", row["operatorId"]).load(checkpoint)
        if "pcid" in state.schema["key"].dataType.fieldNames():
            per_shopper = state.select("key.*", F.col("value.count").alias("n")).where("n > 0")
            return per_shopper.groupBy("dt", "brd_id").agg(F.sum("n").alias("views"), F.count("pcid").alias("viewers"))
    return empty
