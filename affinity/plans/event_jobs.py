"""Jobs over the raw event log: ingestion, daily rollups, short-term dwell and brand statistics.

Which copy of a resent event counts is decided over the whole log (earliest arrival): a later copy
may carry a different event time than the first. Ingestion decides it for new files only and stores the clean
events by day. All other jobs read that table (see :func:`clean_events`), and jobs limited to a few
days read only the partitions of those days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.operators import events as EV
from affinity.operators.upsert import TotalsTable
from affinity.plans.long_term import DEFAULT_TARGET_DATE, date_window
from affinity.session import output_root, scratch_table
from affinity.sources.sinks import read_table, replace_partitions, table_exists, write_table
from affinity.sources.tables import SHOP_EVENTS, Tables, read_declared

CLEAN_TABLE = "clean_events"
STATE_TABLE = "clean_events_state"
QUARANTINE_TABLE = "quarantined_events"
DEFAULT_RERUN_DAY = DEFAULT_TARGET_DATE.replace("-", "")
MIN_VISITORS = 1000
MIN_BRANDS = 3

CLEAN_SCHEMA = T.StructType(SHOP_EVENTS.fields + [T.StructField("dt", T.StringType())])


#: Stored events also keep the type as it was received, so that copies that arrive later are judged as the log has them.
STORED_SCHEMA = T.StructType(CLEAN_SCHEMA.fields + [T.StructField("received_type", T.StringType())])


def _log_files(spark: SparkSession, path: str) -> dict[str, str]:
    """The log's files with a digest of size and time of each, from the file listing alone."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return dict(files.select("path", F.xxhash64("length", "modificationTime").cast("string")).collect())


def _stored(spark: SparkSession, root: str) -> DataFrame:
    """All events that were ingested, clean or not."""
    tables = [read_table(spark, root, name, "parquet", STORED_SCHEMA) for name in (CLEAN_TABLE, QUARANTINE_TABLE)]
    return tables[0].unionByName(tables[1])


def _as_received(stored: DataFrame) -> DataFrame:
    return stored.select(*[F.col("received_type").alias(c) if c == "event_type" else F.col(c) for c in EV.RAW_COLUMNS])


def _to_store(first: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean and quarantined events by day, each with the type as received."""
    kept = first.withColumns({"received_type": F.col("event_type"), "dt": EV.event_day(F.col("event_ts"))})
    clean = EV.is_clean(F.col("event_type"))
    columns = STORED_SCHEMA.fieldNames()
    return kept.where(clean).withColumn("event_type", EV.normalised_type(F.col("event_type"))).select(*columns), kept.where(~clean).select(*columns)


def refresh_events(spark: SparkSession, tables_dir: str) -> None:
    """Brings the stored events up to date with the log's files.

    New files are compared with the stored copies of the same events, and only the days are written again that an event
    comes to or leaves. If files have changed or gone, all is read anew. Files count as read once everything is written, and
    reading one twice changes nothing, so a stopped run can simply be repeated.
    """
    t, root = Tables(spark, tables_dir), output_root(spark, tables_dir)
    files = _log_files(spark, t.path("shop_events"))
    known = dict(read_table(spark, root, STATE_TABLE, "parquet").collect()) if table_exists(spark, root, STATE_TABLE) else {}
    if known == files:
        return
    grown = bool(known) and known.items() <= files.items()
    new = sorted(files.keys() - known.keys()) if grown else t.path("shop_events")
    first = scratch_table(EV.first_arrivals(read_declared(spark, new, SHOP_EVENTS)), "first_arrivals")
    if grown:
        lowest, highest = first.agg(F.min("event_id"), F.max("event_id")).first()
        stored = _stored(spark, root)
        again = scratch_table(stored.where(F.col("event_id").between(lowest, highest)).join(first.select("event_id"), "event_id", "left_semi"), "known_copies")
        touched = first.select(EV.event_day(F.col("event_ts")).alias("dt")).unionByName(again.select("dt"))
        days = [row["dt"] for row in touched.distinct().collect()]
        rest = stored.where(F.col("dt").isin([day for day in days if day])).join(again.select("event_id"), "event_id", "left_anti")
        first = EV.first_arrivals(first.unionByName(_as_received(again))).unionByName(_as_received(rest))
        for name, events in zip((CLEAN_TABLE, QUARANTINE_TABLE), _to_store(first)):
            replace_partitions(events, root, name, "dt", days)
    else:
        for name, events in zip((CLEAN_TABLE, QUARANTINE_TABLE), _to_store(first)):
            write_table(events.hint("rebalance", "dt"), root, name, "parquet", ["dt"])
    write_table(spark.createDataFrame(list(files.items()), "path string, state string").coalesce(1), root, STATE_TABLE, "parquet")


def clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored clean events, brought up to date first.

    The table is partitioned by ``dt``, so a filter on days reads only those days.
    """
    refresh_events(spark, tables_dir)
    return read_table(spark, output_root(spark, tables_dir), CLEAN_TABLE, "parquet", CLEAN_SCHEMA)


def ingest_shop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict read, dedup, normalise; clean events by day and quarantined rows are both published."""
    return clean_events(spark, tables_dir)


def quarantined_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.quarantined(EV.first_arrivals(Tables(spark, tables_dir).shop_events))


def _rollups(clean: DataFrame, product: DataFrame) -> dict[str, DataFrame]:
    return {
        "daily_user_brand": EV.daily_user_brand(clean, product),
        "daily_user_category": EV.daily_user_category(clean),
        "daily_user_product": EV.daily_user_product(clean),
        "daily_brand": EV.brand_activity(clean, product, ["dt"]),
    }


def _publish_rollup(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    frame = _rollups(clean_events(spark, tables_dir), t.product_master)[name]
    root = output_root(spark, tables_dir)
    write_table(frame.hint("rebalance", "dt"), root, name, "parquet", ["dt"])
    return read_table(spark, root, name, "parquet", frame.schema)


def daily_user_brand_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish_rollup(spark, tables_dir, "daily_user_brand")


def daily_user_category_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish_rollup(spark, tables_dir, "daily_user_category")


def daily_user_product_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish_rollup(spark, tables_dir, "daily_user_product")


def daily_brand_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish_rollup(spark, tables_dir, "daily_brand")


def rerun_day(spark: SparkSession, tables_dir: str, day: str) -> dict[str, DataFrame]:
    """Recomputes every daily rollup for ``day`` from all its events (late ones included) and
    replaces only that day's partition in each published table."""
    t = Tables(spark, tables_dir)
    clean = clean_events(spark, tables_dir).where(F.col("dt") == F.lit(day))
    root = output_root(spark, tables_dir)
    out = {}
    for name, frame in _rollups(clean, t.product_master).items():
        replace_partitions(frame, root, name, "dt", [day])
        out[name] = read_table(spark, root, name, "parquet", frame.schema).where(F.col("dt") == F.lit(day))
    return out


def daily_rollup_day_rerun(spark: SparkSession, tables_dir: str, day: str = DEFAULT_RERUN_DAY) -> DataFrame:
    return rerun_day(spark, tables_dir, day)["daily_user_brand"]


def user_purchase_profile(spark: SparkSession, tables_dir: str, since: str | None = None) -> DataFrame:
    clean = EV.since_day(clean_events(spark, tables_dir), since)
    return EV.user_purchase_profile(clean)


def brand_statistics(spark: SparkSession, tables_dir: str, since: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    clean = EV.since_day(clean_events(spark, tables_dir), since)
    return EV.brand_activity(clean, t.product_master, [])


def _window_clean(t: Tables, target_date: str) -> tuple[DataFrame, str, str]:
    begin, end = date_window(target_date)
    return clean_events(t.spark, t.folder), begin, end


def dwell(t: Tables, target_date: str = DEFAULT_TARGET_DATE) -> DataFrame:
    clean, begin, end = _window_clean(t, target_date)
    return EV.short_term_dwell(clean, t.product_master, begin, end)


def short_term_dwell(spark: SparkSession, tables_dir: str, target_date: str = DEFAULT_TARGET_DATE) -> DataFrame:
    return dwell(Tables(spark, tables_dir), target_date)


def eligible_brands(spark: SparkSession, tables_dir: str, target_date: str = DEFAULT_TARGET_DATE,
                    min_visitors: int = MIN_VISITORS) -> DataFrame:
    return EV.eligible_brands(dwell(Tables(spark, tables_dir), target_date), min_visitors)


def eligible_users(spark: SparkSession, tables_dir: str, target_date: str = DEFAULT_TARGET_DATE,
                   min_brands: int = MIN_BRANDS) -> DataFrame:
    return EV.eligible_users(dwell(Tables(spark, tables_dir), target_date), min_brands)


def matrix(t: Tables, target_date: str = DEFAULT_TARGET_DATE, min_visitors: int = MIN_VISITORS,
           min_brands: int = MIN_BRANDS) -> DataFrame:
    return EV.training_matrix(dwell(t, target_date), min_visitors, min_brands)


def svdpp_training_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matrix(Tables(spark, tables_dir))


def approx_brand_category_visitors(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ visitor estimates per (brand, category) on the same rows as the exact count."""
    t = Tables(spark, tables_dir)
    joined = t.prd_view_daily.select("pcid", "prd_id").join(
        t.product_master.where(F.col("brd_id").isNotNull() & F.col("cate1").isNotNull())
        .select("prd_id", "brd_id", "cate1"), on="prd_id", how="inner")
    return joined.groupBy("brd_id", "cate1").agg(
        F.approx_count_distinct("pcid", rsd).cast("double").alias("visitors_est"))


def approx_eligible_brands(spark: SparkSession, tables_dir: str, target_date: str = DEFAULT_TARGET_DATE,
                           min_visitors: int = MIN_VISITORS) -> DataFrame:
    t = Tables(spark, tables_dir)
    clean, begin, end = _window_clean(t, target_date)
    return EV.approx_eligible_brands(EV.window_views(clean, t.product_master, begin, end), min_visitors)


def approx_dwell_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return EV.dwell_quantiles(clean_events(spark, tables_dir), t.product_master)


def counter_log_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily brand counters against the event log, to find missing days, missing brands and re-delivered rows."""
    t = Tables(spark, tables_dir)
    return EV.counter_log_reconciliation(t.cust_brand_daily, clean_events(spark, tables_dir), t.product_master)


def user_brand_totals_upsert(spark: SparkSession, tables_dir: str, days: list[str] | None = None) -> DataFrame:
    """Merges the given days (default: every day present) into the running totals table."""
    t = Tables(spark, tables_dir)
    activity = t.cust_brand_daily
    if days is None:
        days = sorted(r["dt"] for r in activity.select("dt").distinct().collect())
    table = TotalsTable(spark, output_root(spark, tables_dir))
    return table.apply_days(activity, days)

