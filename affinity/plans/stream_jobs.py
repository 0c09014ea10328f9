"""Streaming jobs run to completion over what is available, then read back as batch results.

Each job keeps its progress and state in a checkpoint folder under the output root, so running
it again continues where the last run stopped instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from affinity.session import output_root
from affinity.sources.sinks import table_path
from affinity.sources.tables import Tables
from affinity.streaming import ingest as IN
from affinity.streaming import recent as RE
from affinity.streaming import rollups as RO

INGEST_SINK = "stream_events"
BRAND_VIEWS_SINK = "stream_daily_brand_views"
WEEKLY_DWELL_SINK = "stream_dwell_by_week"
RECENT_BRANDS_SINK = "stream_recent_brand_views"
BRAND_VIEWS_SCHEMA = "dt date, brd_id string, views bigint, viewers bigint"
#: Size of the log files that one batch takes: each batch has a fixed cost, so many small files are read together.
BATCH_BYTES = 1 << 30
WEEKLY_SCHEMA = "window_start date, window_end date, pcid string, brd_id string, dwell_sec double, views bigint"


def _paths(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    root = output_root(spark, tables_dir)
    return table_path(root, name), table_path(root, "_streams/" + name)


def run_ingest(spark: SparkSession, tables_dir: str, name: str = INGEST_SINK) -> str:
    """Ingests the log file(s) ``shop_events*.parquet`` of the tables folder as a stream.

    Each job has an ingest ``name`` of its own, because a checkpoint serves one running query.
    """
    sink, checkpoint = _paths(spark, tables_dir, name)
    query = IN.start_ingest(spark, tables_dir, sink, checkpoint, pattern="shop_events*.parquet", bytes_per_batch=BATCH_BYTES)
    query.awaitTermination()
    return sink


def streaming_event_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IN.read_clean(spark, run_ingest(spark, tables_dir))


def streaming_daily_brand_views(spark: SparkSession, tables_dir: str, log_ended: bool = True) -> DataFrame:
    """Daily views and viewers of each brand, one row once a day is final.

    A day is final when arrivals have passed its limit. Once the log has ended, nothing can arrive any more and the days
    still open are final as well; for a log that only pauses, ``log_ended`` is False.
    """
    events = run_ingest(spark, tables_dir, BRAND_VIEWS_SINK + "_events")
    sink, checkpoint = _paths(spark, tables_dir, BRAND_VIEWS_SINK)
    product = Tables(spark, tables_dir).product_master
    RO.start_append(RO.daily_brand_views(IN.clean_stream(spark, events), product), sink, checkpoint).awaitTermination()
    final = RO.read_sink(spark, sink, BRAND_VIEWS_SCHEMA)
    return final.unionByName(RO.open_brand_views(spark, checkpoint)) if log_ended else final


def streaming_weekly_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = run_ingest(spark, tables_dir, WEEKLY_DWELL_SINK + "_events")
    sink, checkpoint = _paths(spark, tables_dir, WEEKLY_DWELL_SINK)
    product = Tables(spark, tables_dir).product_master
    RO.start_changelog(RO.weekly_dwell(IN.clean_stream(spark, events), product), sink, checkpoint).awaitTermination()
    return RO.read_latest(spark, sink, WEEKLY_SCHEMA, ["window_start", "pcid", "brd_id"])


def streaming_recent_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shopper's ten most recently visited brands, as live candidates for reranking."""
    sink, checkpoint = _paths(spark, tables_dir, RECENT_BRANDS_SINK)
    events = IN.read_log_stream(spark, tables_dir, "shop_events*.parquet", bytes_per_batch=BATCH_BYTES)
    RO.start_changelog(RE.recent_brands(events, Tables(spark, tables_dir).product_master), sink, checkpoint).awaitTermination()
    return RE.ranked(RO.read_latest(spark, sink, RE.SCHEMA, ["pcid", "part"]))
