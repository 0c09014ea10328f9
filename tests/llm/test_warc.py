"""Archives read back by ranges of any size. All pages are made up for the test."""

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from affinity.llm import warc

BIG, OTHER = "<p>déjà vu</p>" * 200, "".join(f"<p>{i * i}</p>" for i in range(3000))
ROWS = [(1, "http://a.example/x y\n", BIG), (2, None, BIG), (5, "http://c.example", BIG), (5, "http://c.example", BIG), (3, "u", "small"), (4, "u", "small"),
        (6, "u", None), (7, "u", ""), (8, "u", OTHER), (None, "u", OTHER), (9, "u", "WARC/1.1 \x1f\x08\r\n\r\n" * 100)]


@pytest.mark.parametrize("range_bytes", [8 << 20, 100])
def test_round_trip(spark, range_bytes):
    df = spark.createDataFrame(ROWS, "page_id long, url string, html string").withColumnRenamed("url", "digest")
    folder = warc.archive_folder(df)
    files = warc.write_archives(df.repartition(2), folder, url_col="digest")
    got = warc.read_archives(files, range_bytes).collect()
    assert len(got) == len(ROWS) == sum(r.records for r in files.collect())
    revisits = {1: 5, 2: 5, None: 8}
    texts = {i: (h or "").encode() for i, _, h in ROWS}
    for r in got:
        assert (r.record_type, r.refers_to) == (("revisit", revisits[r.page_id]) if r.page_id in revisits else ("response", None))
        assert r.payload_bytes == len(texts[r.page_id]) and r.payload_digest == hashlib.sha1(texts[r.page_id]).hexdigest()
        assert r.payload is None if r.refers_to else r.payload == texts[r.page_id]
    path = files.first().path.removeprefix("file:")
    assert gzip.open(path).read().count(b"WARC/1.1\r\nWARC-Type: ") == files.first().records


def test_empty_table(spark):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(df, warc.archive_folder(df))).collect() == []


def test_false_starts_are_passed_over(tmp_path):
    from pyarrow.fs import LocalFileSystem

    noise = warc.MAGIC * 5 + gzip.compress(b"no header") + warc.MAGIC
    data = noise + warc.record(1, None, b"x" * 3_000_000) + noise + warc.record(2, None, b"y") + warc.MAGIC[:2]
    (tmp_path / "a.gz").write_bytes(data)
    with LocalFileSystem().open_input_file(str(tmp_path / "a.gz")) as file:
        for step in (len(data), 37, 1):
            ids = [warc.parse(raw)[1] for at in range(0, min(len(data), 40_000), step) for raw in warc._members(file, at, at + step, len(data))]
            assert ids == [1, 2]


def test_ranges_are_read_by_many_tasks(spark):
    pages = spark.range(300).select(F.col("id").alias("page_id"), F.lit("http://a.example/").alias("url"), F.sha2(F.col("id").cast("string"), 512).alias("html"))
    records = warc.read_archives(warc.write_archives(pages.coalesce(1), warc.archive_folder(pages)), range_bytes=2000)
    tasks = records.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 300 and len(tasks) >= spark.sparkContext.defaultParallelism
