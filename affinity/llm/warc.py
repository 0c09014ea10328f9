"""WARC archives: written by tasks, read back by byte range.

An archive is a row of gzip members, one for each record. To read archives, tasks take fixed ranges
of bytes: a task looks for the first bytes of a gzip member in its range, decodes the candidate's
beginning, and accepts it if a WARC header stands there. It owns every record that starts inside its
range and reads past the end of the range to finish the last one.

Of records with the same payload one is a response, the others are revisits that name it and keep
only its HTTP header. Files are reached through Arrow's file systems, so a folder may be local to all
machines or in a store. A task that runs twice leaves two files; only the one that its result names
is read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.session import ensure_checkpoint_dir, scratch_table

MAGIC = b"\x1f\x8b\x08"
#: Payloads of fewer bytes are always written out.
LEAST_REVISIT = 1000
#: About the most bytes of archives that one task reads.
TASK_BYTES = 256 << 20
#: Bytes that are read at once.
_PIECE = 1 << 20
#: Bytes of a candidate that are decoded to look for a header.
_PROBE = 512
_CONTROL = re.compile(r"[\x00-\x20\x7f]")

FILES = "path string, bytes long, records long"
RECORDS = ("record_type string, page_id long, refers_to long, url string, payload_digest string, payload_bytes long, "
           "payload binary")


def _store(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^file:/(?=[^/])", "file:///", uri))


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None,
           date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One record as a gzip member: a response, or a revisit of the page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    block = http if refers_to is not None else http + payload
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def parse(raw: bytes) -> tuple:
    """The columns of ``RECORDS`` from an unpacked record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    revisit = warc["warc-type"] == "revisit"
    number = {k: int(m[1]) if (m := re.search(r"urn:page:(-?\d+)>", warc.get(k, ""))) else None for k in ("warc-record-id", "warc-refers-to")}
    digest = base64.b32decode(warc["warc-payload-digest"].partition(":")[2]).hex() if revisit else hashlib.sha1(payload).hexdigest()
    size = int(_headers(http)["content-length"]) if revisit else len(payload)
    return (warc["warc-type"], number["warc-record-id"], number["warc-refers-to"], warc.get("warc-target-uri"), digest, size,
            None if revisit else payload)


def _writer(folder: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(folder)
        path, out, size, count = f"{root}/part-{uuid.uuid4().hex}.warc.gz", None, 0, 0
        try:
            for batch in batches:
                out = out or store.open_output_stream(path, compression=None)
                for page_id, url, html, refers_to in batch.itertuples(index=False):
                    refers = None if pd.isna(refers_to) else int(refers_to)
                    data = record(None if pd.isna(page_id) else int(page_id), url, (html or "").encode(), refers)
                    out.write(data)
                    size, count = size + len(data), count + 1
        finally:
            if out:
                out.close()
        if out:
            yield pd.DataFrame({"path": [f"{folder.rstrip('/')}/{path.rpartition('/')[2]}"], "bytes": [size], "records": [count]})

    return write


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Writes one record for each page into archives in ``folder``; (path, bytes, records) of each archive.

    Among pages with equal payloads of at least 1000 bytes, the one with the largest id is the
    response and the others revisit it; repeated rows of that id are responses too. Null pages are
    empty, rows without an id are never revisited. The folder must exist.
    """
    own = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    digest = F.when(F.octet_length("html") >= LEAST_REVISIT, F.sha1("html"))
    shared = scratch_table(own.select("page_id", digest.alias("digest")).where("digest IS NOT NULL").groupBy("digest")
                           .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared_payloads")
    # small pages share nothing; keys of their own spread them over all tasks of the join
    key = F.coalesce(digest, F.concat(F.lit("-"), F.xxhash64("page_id", "url").cast("string")))
    marked = own.withColumn("digest", key).join(shared, "digest", "left")
    other = ~F.col("page_id").eqNullSafe(F.col("first"))
    records = marked.select("page_id", "url", "html", F.when(other, F.col("first")).alias("refers_to"))
    return scratch_table(records.mapInPandas(_writer(folder), FILES), "archives")


def _members(file, start: int, end: int, size: int) -> Iterator[bytes]:
    """Unpacked records whose gzip member starts in [start, end)."""
    at, window, base = start, b"", start
    while at < end:
        if at + len(MAGIC) > base + len(window) or at < base:
            window, base = file.read_at(min(_PIECE, size - at), at), at
        found = window.find(MAGIC, at - base)
        if found < 0:
            at = max(at + 1, base + len(window) - len(MAGIC) + 1)
            if at >= size - len(MAGIC):
                return
            continue
        at = base + found
        if at >= end:
            return
        try:
            probe = zlib.decompressobj(31).decompress(file.read_at(min(_PROBE, size - at), at), _PROBE)
        except zlib.error:
            probe = b""
        if not probe.startswith(b"WARC/"):
            at += 1
            continue
        unpacker, parts, next_byte = zlib.decompressobj(31), [], at
        while not unpacker.eof:
            if not (piece := file.read_at(min(_PIECE if next_byte > at else _PIECE // 16, size - next_byte), next_byte)):
                raise ValueError(f"the record at byte {at} is cut off")
            parts.append(unpacker.decompress(piece))
            next_byte += len(piece)
        at = next_byte - len(unpacker.unused_data)
        yield b"".join(parts)


def _reader(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    for batch in batches:
        for path, start, end, size in batch.itertuples(index=False):
            store, own = _store(path)
            rows, held = [], 0
            with store.open_input_file(own) as file:
                for raw in _members(file, start, end, size):
                    rows.append(parse(raw))
                    held += len(raw)
                    if held > 16 * _PIECE:
                        yield frame(rows)
                        rows, held = [], 0
            yield frame(rows)


def read_archives(archives: DataFrame, range_bytes: int = 8 << 20) -> DataFrame:
    """All records of archives, given as rows with their ``path`` and size in ``bytes``.

    A revisit has no payload; its digest and size are those of the payload it stands for. Ranges are dealt to as many
    tasks as the session runs at once, four times over, and to more where that leaves over ``TASK_BYTES`` for each.
    """
    ranges = archives.where("bytes > 0").select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long")))
                                                .alias("start"), "bytes")
    ranges = ranges.select("path", "start", F.least(F.col("start") + range_bytes, "bytes").alias("end"), "bytes")
    n, size = ranges.agg(F.count("*"), F.coalesce(F.sum(F.col("end") - F.col("start")), F.lit(0))).first()
    tasks = max(1, min(n, 4 * ranges.sparkSession.sparkContext.defaultParallelism), size // TASK_BYTES)
    return ranges.repartition(tasks).mapInPandas(_reader, RECORDS)


def archive_folder(df: DataFrame) -> str:
    """A new folder for archives under the checkpoint folder, which all machines share."""
    folder = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/warc-{uuid.uuid4().hex}"
    store, path = _store(folder)
    store.create_dir(path)
    return folder
