"""Continuous event ingestion: dedup within 7 days of arrival, normalise types, quarantine.

The log is read as a file stream. A row is a resent copy when a row with the same ``event_id``
arrived earlier and at most 7 days before it (by ``ingest_ts``), whether that row was kept or not.
Each micro-batch is compared with the ids and arrival times of the last 7 days, which earlier batches
left in a table of their own, so the result does not depend on how the log is cut into batches or on
the order of rows within one.

A batch writes its events and its arrivals to folders of its own (``batch_id=<n>``). A batch that is
replayed after a stop overwrites them, so nothing is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.operators.events import QUARANTINE_REASON, RAW_COLUMNS, event_day, is_clean, normalised_type
from affinity.sources.tables import SHOP_EVENTS

RESEND_WINDOW_DAYS = 7
SINK_SCHEMA = T.StructType(SHOP_EVENTS.fields + [T.StructField("reason", T.StringType()),
                                                  T.StructField("kind", T.StringType()),
                                                  T.StructField("dt", T.StringType()),
                                                  T.StructField("batch_id", T.LongType())])
ARRIVAL_SCHEMA = "event_id bigint, ingest_ts timestamp_ntz, batch_id bigint"
CLEAN_SCHEMA = T.StructType(SHOP_EVENTS.fields + [T.StructField("dt", T.StringType())])


def read_log_stream(spark: SparkSession, source: str, pattern: str = "*.parquet",
                    files_per_batch: int = 1, bytes_per_batch: int | None = None) -> DataFrame:
    """Log files and folders named like ``pattern`` in folder ``source``, oldest first, a few files per batch.

    With ``bytes_per_batch``, a batch takes as many files as that size holds (one at least), however many they are.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if bytes_per_batch is None else ("maxBytesPerTrigger", bytes_per_batch)
    return spark.readStream.schema(SHOP_EVENTS).option(*limit).parquet(f"{source.rstrip('/')}/{pattern}")


def without_copies(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose previous arrival, in ``earlier`` or in the batch, is over a window older.

    ``earlier``: event_id and ingest_ts of what arrived before. Of equal arrivals in the batch, one is kept.
    """
    rest = [c for c in RAW_COLUMNS if c not in ("event_id", "ingest_ts")]
    known = earlier.select("event_id", "ingest_ts", *[F.lit(None).cast(SHOP_EVENTS[c].dataType).alias(c) for c in rest],
                           F.lit(False).alias("_new"))
    order = Window.partitionBy("event_id").orderBy("ingest_ts", "_new", *rest)
    previous = F.lag("ingest_ts").over(order)
    rows = batch.select("event_id", "ingest_ts", *rest, F.lit(True).alias("_new")).unionByName(known)
    fresh = F.col("_previous").isNull() | (F.col("_previous") + F.expr(f"INTERVAL {RESEND_WINDOW_DAYS} DAYS") < F.col("ingest_ts"))
    return rows.withColumn("_previous", previous).where(F.col("_new") & fresh).select(*RAW_COLUMNS)


def classified(events: DataFrame) -> DataFrame:
    """Clean rows get a normalised type; others keep theirs and carry the quarantine reason."""
    clean = is_clean(F.col("event_type"))
    cols = [F.when(clean, normalised_type(F.col(c))).otherwise(F.col(c)).alias(c) if c == "event_type"
            else F.col(c) for c in RAW_COLUMNS]
    return events.select(*cols,
                         F.when(clean, F.lit(None).cast("string")).otherwise(F.lit(QUARANTINE_REASON)).alias("reason"),
                         F.when(clean, F.lit("clean")).otherwise(F.lit("quarantine")).alias("kind"),
                         event_day(F.col("event_ts")).alias("dt"))


def start_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str, pattern: str = "*.parquet",
                 files_per_batch: int = 1, bytes_per_batch: int | None = None):
    """Starts the ingest query, processing what is available now, then stopping."""
    arrivals = f"{sink.rstrip('/')}_arrivals"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        batch.select("event_id", "ingest_ts").write.mode("overwrite").parquet(f"{arrivals}/batch_id={batch_id}")
        seen = own.read.schema(ARRIVAL_SCHEMA).parquet(arrivals)
        oldest = seen.where(F.col("batch_id") == batch_id).agg(F.min("ingest_ts")).first()[0]
        earlier = seen.where((F.col("batch_id") < batch_id) & (
            F.col("ingest_ts") >= F.lit(oldest).cast("timestamp_ntz") - F.expr(f"INTERVAL {RESEND_WINDOW_DAYS} DAYS")))
        # a day's events lie together, else every task would write a small file for every day
        (classified(without_copies(batch, earlier)).hint("rebalance", "kind", "dt").write.mode("overwrite").partitionBy("kind", "dt")
         .parquet(f"{sink.rstrip('/')}/batch_id={batch_id}"))

    return (read_log_stream(spark, source, pattern, files_per_batch, bytes_per_batch).writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_clean(spark: SparkSession, sink: str) -> DataFrame:
    return (spark.read.schema(SINK_SCHEMA).parquet(sink).where(F.col("kind") == "clean")
            .select(*CLEAN_SCHEMA.fieldNames()))


def read_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    return (spark.read.schema(SINK_SCHEMA).parquet(sink).where(F.col("kind") == "quarantine")
            .select(*RAW_COLUMNS, "reason"))


def clean_stream(spark: SparkSession, sink: str) -> DataFrame:
    """The ingest sink read as a stream of clean events; start it when the ingest has stopped."""
    return (spark.readStream.schema(SINK_SCHEMA).parquet(sink).where(F.col("kind") == "clean")
            .select(*CLEAN_SCHEMA.fieldNames()))
