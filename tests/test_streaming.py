"""Streaming jobs stopped part-way and restarted give the same result as one uninterrupted run."""

from __future__ import annotations

import os
import shutil

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from affinity.plans import event_jobs, stream_jobs
from affinity.session import output_root
from affinity.sources.sinks import read_table
from affinity.sources.tables import Tables
from affinity.streaming import ingest as IN
from affinity.streaming import recent as RE
from affinity.streaming import rollups as RO

WEEK_KEY = ["window_start", "pcid", "brd_id"]
WEEK_COLS = ["window_start", "window_end", "pcid", "brd_id", "dwell_sec", "views"]


def _log_in_parts(tables: str, folder, parts: int = 4) -> list[str]:
    """The event log cut into ``parts`` files in arrival order, named so they list in that order."""
    table = pq.read_table(os.path.join(tables, "shop_events.parquet")).sort_by("ingest_ts")
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"shop_events_part{i}.parquet"
        pq.write_table(table.slice(i * step, step), str(folder / name))
        names.append(name)
    return names


def _run(spark, source, out, name: str) -> str:
    sink, checkpoint = str(out / name), str(out / f"_cp_{name}")
    IN.start_ingest(spark, str(source), sink, checkpoint, pattern="shop_events*.parquet").awaitTermination()
    return sink


def _weekly(spark, events_sink: str, tables: str, out, name: str):
    sink, checkpoint = str(out / name), str(out / f"_cp_{name}")
    product = Tables(spark, tables).product_master
    RO.start_changelog(RO.weekly_dwell(IN.clean_stream(spark, events_sink), product), sink,
                       checkpoint).awaitTermination()
    return RO.read_latest(spark, sink, "window_start date, window_end date, pcid string, brd_id string, "
                          "dwell_sec double, views bigint", WEEK_KEY)


def _rows(df, cols):
    return sorted(map(tuple, df.select(cols).collect()), key=repr)


def test_ingest_and_weekly_dwell_survive_a_restart(spark, sf0001, tmp_path):
    whole, halves, out = tmp_path / "whole", tmp_path / "halves", tmp_path / "out"
    for folder in (whole, halves, out):
        folder.mkdir()
    names = _log_in_parts(sf0001, whole)
    # One uninterrupted run over all parts.
    one_shot = _run(spark, whole, out, "events_once")
    weekly_once = _weekly(spark, one_shot, sf0001, out, "weekly_once")
    # The same parts arriving in two rounds, with a stop in between.
    for name in names[:2]:
        os.link(whole / name, halves / name)
    restarted = _run(spark, halves, out, "events_twice")
    _weekly(spark, restarted, sf0001, out, "weekly_twice")
    for name in names[2:]:
        os.link(whole / name, halves / name)
    restarted = _run(spark, halves, out, "events_twice")
    weekly_twice = _weekly(spark, restarted, sf0001, out, "weekly_twice")

    cols = ["event_id", "event_type", "ingest_ts", "dt"]
    clean_once, clean_twice = IN.read_clean(spark, one_shot), IN.read_clean(spark, restarted)
    assert _rows(clean_once, cols) == _rows(clean_twice, cols)
    assert clean_twice.count() == clean_twice.select("event_id").distinct().count()
    batch = event_jobs.ingest_shop_events(spark, sf0001)
    assert _rows(clean_twice, cols) == _rows(batch, cols)
    assert _rows(IN.read_quarantine(spark, restarted), ["event_id"]) == \
        _rows(event_jobs.quarantined_events(spark, sf0001), ["event_id"])
    assert weekly_once.count() > 0
    # Dwell sums may differ in the last bits with the order rows were added in.
    rounded = [F.round("dwell_sec", 6).alias("dwell_sec") if c == "dwell_sec" else c for c in WEEK_COLS]
    assert _rows(weekly_once, rounded) == _rows(weekly_twice, rounded)
    assert weekly_twice.groupBy(WEEK_KEY).count().where(F.col("count") > 1).count() == 0


def test_copies_are_judged_by_their_previous_arrival(spark, sf0001, tmp_path):
    """Copies at days 0, 5 and 10 are one event; at days 0 and 8 they are two. Same result in 1 and 4 batches."""
    log = pq.read_table(os.path.join(sf0001, "shop_events.parquet")).slice(0, 1).to_pandas()
    log["event_type"] = "view"
    start = log["ingest_ts"][0]
    rows = [log.assign(event_id=i, ingest_ts=start + pd.Timedelta(days=d)) for i, d in ((1, 0), (2, 0), (1, 5), (2, 8), (1, 10), (3, 10), (3, 10))]
    schema = pq.read_schema(os.path.join(sf0001, "shop_events.parquet"))
    for name, cuts in (("one", [(0, 7)]), ("four", [(0, 2), (2, 3), (3, 5), (5, 7)])):
        folder = tmp_path / name / "shop_events.parquet"  # a table stored as a folder of parts
        folder.mkdir(parents=True)
        for i, (a, b) in enumerate(cuts):
            part = pd.concat(rows[a:b] if name == "four" else rows[::-1])
            pq.write_table(pa.Table.from_pandas(part, schema=schema, preserve_index=False), str(folder / f"part-{i}.parquet"))
            os.utime(folder / f"part-{i}.parquet", (1_000_000 + i, 1_000_000 + i))
        got = IN.read_clean(spark, _run(spark, tmp_path / name, tmp_path, f"events_{name}")).select("event_id", "ingest_ts").collect()
        assert sorted((r.event_id, (r.ingest_ts - start).days) for r in got) == [(1, 0), (2, 0), (2, 8), (3, 10)]


def test_day_rerun_without_events_empties_that_day_only(spark, sf0001, tmp_path):
    tables = str(tmp_path / "tables")
    shutil.copytree(sf0001, tables)
    rollup = event_jobs.daily_user_brand_rollup(spark, tables)
    before = {r.dt: r["count"] for r in rollup.groupBy("dt").count().collect()}
    day = sorted(before)[3]
    path = os.path.join(tables, "shop_events.parquet")
    log = pq.read_table(path).to_pandas()
    schema = pq.read_schema(path)
    kept = log[log["event_ts"].dt.strftime("%Y%m%d") != day]
    os.chmod(path, 0o644)
    pq.write_table(pa.Table.from_pandas(kept, schema=schema, preserve_index=False), path)
    assert event_jobs.daily_rollup_day_rerun(spark, tables, day).count() == 0
    stored = read_table(spark, output_root(spark, tables), "daily_user_brand", "parquet", rollup.schema)
    assert {str(r.dt): r["count"] for r in stored.groupBy("dt").count().collect()} == {d: n for d, n in before.items() if d != day}


def _brand_views(spark, source, tables: str, out, ended: bool):
    """(dt, brand, views, viewers) after draining ``source``, with or without the end of the log."""
    events = _run(spark, source, out, "views_events")
    sink, checkpoint = str(out / "views"), str(out / "_cp_views")
    RO.start_append(RO.daily_brand_views(IN.clean_stream(spark, events), Tables(spark, tables).product_master), sink, checkpoint).awaitTermination()
    final = RO.read_sink(spark, sink, "dt date, brd_id string, views bigint, viewers bigint")
    return sorted(map(tuple, (final.unionByName(RO.open_brand_views(spark, checkpoint)) if ended else final).collect()))


def test_last_days_appear_once_when_the_log_ends(spark, sf0001, tmp_path):
    """The log is cut where days are still open; read to there in one go or with a stop, ending it emits them once."""
    log = pq.read_table(os.path.join(sf0001, "shop_events.parquet")).sort_by("ingest_ts")
    cut, out = tmp_path / "cut", tmp_path / "out"
    for folder in (cut, out):
        folder.mkdir()
    half = log.num_rows // 2
    pq.write_table(log.slice(0, half // 2), str(cut / "shop_events_0.parquet"))
    paused = _brand_views(spark, cut, sf0001, out, ended=False)
    pq.write_table(log.slice(half // 2, half - half // 2), str(cut / "shop_events_1.parquet"))
    ended = _brand_views(spark, cut, sf0001, out, ended=True)
    assert set(paused) < set(ended) and _brand_views(spark, cut, sf0001, out, ended=True) == ended
    views = log.slice(0, half).to_pandas().drop_duplicates("event_id")
    views = views[views["event_type"].str.strip(" \t").str.lower() == "view"].merge(
        pq.read_table(os.path.join(sf0001, "product_master.parquet")).to_pandas().dropna(subset=["brd_id"])[["prd_id", "brd_id"]], on="prd_id")
    day = views["event_ts"].dt.floor("D")
    counted = views[views["ingest_ts"] < day + pd.Timedelta(days=3)].assign(dt=day.dt.date)
    want = counted.groupby(["dt", "brd_id"]).agg(views=("event_id", "size"), viewers=("pcid", "nunique")).reset_index()
    assert ended == sorted(map(tuple, want.itertuples(index=False)))


def test_recent_brands_do_not_depend_on_order_or_repeats(spark, sf0001, tmp_path):
    log = pq.read_table(os.path.join(sf0001, "shop_events.parquet"))
    product = Tables(spark, sf0001).product_master
    results = []
    for name, order, parts in (("once", "ascending", 1), ("backward", "descending", 3)):
        folder = tmp_path / name
        folder.mkdir()
        rows = log.sort_by([("event_ts", order)])
        for i in range(parts):
            pq.write_table(rows.slice(i * rows.num_rows // parts), str(folder / f"shop_events_{i}.parquet"))  # later parts repeat earlier rows
            sink = str(tmp_path / f"{name}_lists")
            RO.start_changelog(RE.recent_brands(IN.read_log_stream(spark, str(folder)), product), sink, str(tmp_path / f"_cp_{name}")).awaitTermination()
        results.append(sorted(map(tuple, RE.ranked(RO.read_latest(spark, sink, RE.SCHEMA, ["pcid", "part"])).collect())))
    assert results[0] == results[1] and len(results[0]) > 100


def test_many_small_log_files_make_one_batch_with_few_files_a_day(spark, sf0001, tmp_path, monkeypatch):
    tables = tmp_path / "tables"
    tables.mkdir()
    names = _log_in_parts(sf0001, tables, parts=5)
    sink = stream_jobs.run_ingest(spark, str(tables), "small_files").removeprefix("file:")
    assert [name for name in os.listdir(sink) if name.startswith("batch_id=")] == ["batch_id=0"]
    days = [files for folder, _, files in os.walk(sink) if "dt=" in os.path.basename(folder)]
    assert days and max(sum(f.endswith(".parquet") for f in files) for files in days) == 1
    # A batch that holds less than two files takes one at a time, with the same result.
    monkeypatch.setattr(stream_jobs, "BATCH_BYTES", 1)
    single = stream_jobs.run_ingest(spark, str(tables), "single_files").removeprefix("file:")
    assert len([name for name in os.listdir(single) if name.startswith("batch_id=")]) == len(names)
    assert _rows(IN.read_clean(spark, single), ["event_id"]) == _rows(IN.read_clean(spark, sink), ["event_id"])


def test_weekly_dwell_keeps_one_state_row_a_week(spark, sf0001, tmp_path):
    """Windows that start in one week share a row, so that state is far smaller than the result; late events count where they may."""
    events = _run(spark, sf0001, tmp_path, "events")
    got = _weekly(spark, events, sf0001, tmp_path, "weekly")
    state = spark.read.format("statestore").option("batchId", 0).load(str(tmp_path / "_cp_weekly"))
    assert 0 < state.where("key.pcid IS NOT NULL").count() < got.count() / 2
    views = IN.read_clean(spark, events).where("event_type = 'view' AND pcid IS NOT NULL").join(
        Tables(spark, sf0001).product_master.where("brd_id IS NOT NULL").select("prd_id", "brd_id"), "prd_id")
    each = views.withColumn("window_start", F.explode(F.expr("transform(sequence(0, 6), d -> date_sub(to_date(event_ts), d))")))
    want = each.where("ingest_ts < cast(date_add(window_start, 8) as timestamp_ntz)").groupBy(WEEK_KEY).agg(
        F.date_add("window_start", 7).alias("window_end"), F.round(F.sum("dwell_sec"), 6).alias("dwell_sec"), F.count("*").alias("views"))
    rounded = [F.round("dwell_sec", 6).alias("dwell_sec") if c == "dwell_sec" else c for c in WEEK_COLS]
    assert _rows(got, rounded) == _rows(want, WEEK_COLS)


def test_recent_brands_are_kept_without_a_python_call_for_each_shopper(spark, sf0001):
    events = IN.read_log_stream(spark, sf0001, "shop_events*.parquet")
    plan = RE.recent_brands(events, Tables(spark, sf0001).product_master)._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Pandas" not in plan
