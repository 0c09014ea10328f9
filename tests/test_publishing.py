"""Published tables are replaced without disturbing their readers, and ingestion takes up new log files only."""

from __future__ import annotations

import os
import shutil
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from affinity.operators import events as EV
from affinity.plans import event_jobs, stream_jobs
from affinity.session import output_root
from affinity.sources.sinks import new_version, read_table, replace_partitions, table_exists, write_table
from tests.compare import rows_of


@pytest.fixture()
def tables(tmp_path, sf0001):
    """A copy of the tables whose event log is a folder with one file."""
    folder = shutil.copytree(sf0001, tmp_path / "tables", copy_function=shutil.copyfile)
    folder.chmod(0o755)
    log = pq.read_table(folder / "shop_events.parquet")
    os.remove(folder / "shop_events.parquet")
    (folder / "shop_events.parquet").mkdir()
    pq.write_table(log, folder / "shop_events.parquet" / "part-0.parquet")
    return folder


def test_versions(spark, tmp_path):
    root, schema = str(tmp_path), "k int, dt string"

    def frame(*rows):
        return spark.createDataFrame(rows, schema)

    assert not table_exists(spark, root, "t")
    with pytest.raises(FileNotFoundError):
        read_table(spark, root, "t")
    write_table(frame((1, "a"), (2, "b"), (3, None)), root, "t", "parquet", ["dt"])
    first = read_table(spark, root, "t", "parquet", frame().schema)
    replace_partitions(frame((4, "b"), (5, "c")), root, "t", "dt", ["b"])
    replace_partitions(frame((6, "a")), root, "t", "dt", [None, "c"])
    frame((9, "a")).write.parquet(new_version(root, "t"))  # a write that did not end
    assert rows_of(read_table(spark, root, "t", "parquet", frame().schema)) == {(1, "a"): 1, (4, "b"): 1}
    write_table(frame((7, "a")), root, "t", "parquet", ["dt"])
    assert rows_of(read_table(spark, root, "t", "parquet", frame().schema)) == {(7, "a"): 1}
    assert rows_of(first) == {(1, "a"): 1, (2, "b"): 1, (3, None): 1}


def test_results_outlast_a_new_ingest(spark, tables):
    clean, brands = event_jobs.ingest_shop_events(spark, str(tables)), event_jobs.eligible_brands(spark, str(tables), min_visitors=1)
    part = tables / "shop_events.parquet" / "part-0.parquet"
    log = pq.read_table(part)
    before = log.num_rows
    pq.write_table(log.slice(0, before // 2), part)  # a changed file has all of the log read again
    assert event_jobs.ingest_shop_events(spark, str(tables)).count() < clean.count()
    assert brands.count() > 0


def test_new_files_give_what_a_full_run_gives(spark, tables, tmp_path):
    """A second file with new events, earlier and later copies of known ones, one of them moved to another day."""
    first = event_jobs.ingest_shop_events(spark, str(tables))
    folder = tables / "shop_events.parquet"
    log = pq.read_table(folder / "part-0.parquet")
    known = log.slice(0, 40).to_pandas()
    earlier, later = known[:20].copy(), known[20:].copy()
    earlier["ingest_ts"] -= pd.Timedelta(days=90)
    earlier.loc[earlier.index[0], "event_ts"] += pd.Timedelta(days=3)
    later["ingest_ts"] += pd.Timedelta(days=90)
    new = known[:10].copy()
    new["event_id"] += 10 ** 12
    for i, rows in enumerate((earlier, later, new), 1):
        pq.write_table(pa.Table.from_pandas(rows, schema=log.schema, preserve_index=False), folder / f"part-{i}.parquet")
    grown = rows_of(event_jobs.ingest_shop_events(spark, str(tables)))
    first_rows = EV.first_arrivals(spark.read.parquet(str(folder)))
    assert grown == rows_of(EV.clean(first_rows))
    assert grown != rows_of(first)
    versions = os.listdir(os.path.join(output_root(spark, str(tables)).removeprefix("file:"), event_jobs.CLEAN_TABLE))
    assert len(versions) == 2
    event_jobs.ingest_shop_events(spark, str(tables))  # nothing is new
    assert len(os.listdir(os.path.join(output_root(spark, str(tables)).removeprefix("file:"), event_jobs.CLEAN_TABLE))) == 2


def test_jobs_run_side_by_side(spark, tables):
    jobs = [event_jobs.ingest_shop_events, event_jobs.eligible_users, event_jobs.daily_brand_rollup,
            stream_jobs.streaming_weekly_dwell, stream_jobs.streaming_event_ingest]
    with ThreadPoolExecutor(len(jobs)) as pool:
        counts = list(pool.map(lambda job: job(spark, str(tables)).count(), jobs))
    assert all(counts[i] > 0 for i in (0, 2, 3, 4))
    assert counts[0] == counts[4]
