"""SimHash near-duplicates, found by anchor points of a covering code.

A fingerprint has 64 bits, cut into three blocks of 21, 21 and 22 bits. If two fingerprints differ in
at most 4 bits, then in some pair of blocks they differ in at most 2 bits, because each bit lies in two
of the three pairs. In each block the codewords of the binary Golay code serve as anchors: every value
lies within 3 bits of exactly one of them. A pair of blocks thus has 2^24 anchors, so an anchor stays
small even for billions of fingerprints.

Between two values that differ in at most 2 bits lies one that is at most one bit away from either. Its
nearest anchor is within 3 bits of it in both blocks. A fingerprint is therefore copied to every anchor
within 3 bits in both blocks, or within 3 + 1 in one of them: about 30 copies in all, however large the
table is. Comparison happens per anchor only, never between all fingerprints.

Equal fingerprints are one class from the start. An anchor with many classes is cut into a grid of
cells of bounded size; each cell reports a spanning forest of its links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.llm.components import connected_components
from affinity.session import scratch_table

#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b101011100011
#: First bit and number of bits of each block.
BLOCKS = ((0, 21), (21, 21), (42, 22))
MAX_BITS = 4
#: Most shingles whose bits are counted at once.
_SLICE = 1 << 16
#: Cells of up to this many rows are only looked into if they hold a near pair.
_SMALL_CELL = 32


def fingerprint_of(text: str | None, shingle_words: int = 4) -> int:
    """Signed 64-bit SimHash of the XXH64 values (seed 42) of a text's word shingles.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer words is one shingle;
    one without words, or null, has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    counts, digest = np.zeros(64, np.int64), xxhash.xxh64_digest
    for at in range(0, n, _SLICE):
        hashes = b"".join([digest(joined[s:e], 42) for s, e in zip(starts[at:at + _SLICE], ends[at:at + _SLICE])])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """:func:`fingerprint_of` as a column expression."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


@lru_cache(maxsize=1)
def _golay_errors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndrome of each single bit; per syndrome its errors of at most 4 bits, lightest first, and their number."""
    bits = []
    for i in range(23):
        rest = 1 << i
        for at in range(i, 10, -1):
            rest ^= (GOLAY << (at - 11)) if rest >> at & 1 else 0
        bits.append(rest)
    errors: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for places in combinations(range(23), weight):
            syndrome = 0
            for i in places:
                syndrome ^= bits[i]
            errors[syndrome].append(sum(1 << i for i in places))
    sizes = np.array([len(e) for e in errors])
    table = np.zeros((2048, sizes.max()), np.int64)
    for s, found in enumerate(errors):
        table[s, :len(found)] = found
    return np.array(bits, np.int64), table, sizes


def anchors_of(values: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(index of the value, anchor, whether it is the nearest) for uint64 fingerprints: all anchors within 4 bits."""
    first, length = BLOCKS[block]
    part = ((values >> np.uint64(first)) & np.uint64((1 << length) - 1)).astype(np.int64)
    bits, table, sizes = _golay_errors()
    syndrome = np.zeros(len(part), np.int64)
    for i in range(length):
        syndrome ^= np.where(part >> i & 1, bits[i], 0)
    index = np.repeat(np.arange(len(part)), sizes[syndrome])
    place = np.arange(len(index)) - np.repeat(np.cumsum(sizes[syndrome]) - sizes[syndrome], sizes[syndrome])
    return index, part[index] ^ table[syndrome[index], place], place == 0


def _visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        fps = batch["fp"].to_numpy(np.int64)
        found = [anchors_of(fps.view(np.uint64), block) for block in range(len(BLOCKS))]
        for pair, (one, other) in enumerate(combinations(found, 2)):
            nearest = [anchor[near] for _, anchor, near in (one, other)]
            away = ~other[2]
            index = np.concatenate((one[0], other[0][away]))
            left = np.concatenate((one[1], nearest[0][other[0][away]]))
            right = np.concatenate((nearest[1][one[0]], other[1][away]))
            yield pd.DataFrame({"anchor": (pair << 46) | (left << 23) | right, "fp": fps[index]})


def _forest(fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is within ``max_bits``, directly or over others: fewer than there are fingerprints."""
    near = np.bitwise_count(fps[:, None] ^ fps[None, :]) <= max_bits
    linked = near.sum(axis=1) > 1  # every fingerprint is near itself
    fps, near = fps[linked], near[np.ix_(linked, linked)]
    label = np.arange(len(fps))
    while len(fps):
        new = np.where(near, label, len(fps)).min(axis=1)
        if (new == label).all():
            break
        label = new
    joined = label != np.arange(len(fps))
    return fps[joined], fps[label[joined]]


def _near_earlier(key: np.ndarray, fp: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether a row is near one of the few rows before it in its cell; small cells are thus judged all at once."""
    near = np.zeros(len(key), bool)
    for apart in range(1, _SMALL_CELL):
        same = key[apart:] == key[:-apart]
        if not same.any():
            break
        near[apart:] |= same & (np.bitwise_count(fp[apart:] ^ fp[:-apart]) <= max_bits)
    return near


def _compare(max_bits: int):
    """Compares the fingerprints of each cell with each other; the rows come sorted by cell."""
    def cells(key: np.ndarray, fp: np.ndarray) -> pd.DataFrame:
        starts = np.concatenate(([0], np.flatnonzero(np.diff(key)) + 1))
        sizes = np.diff(np.append(starts, len(key)))
        worth = np.logical_or.reduceat(_near_earlier(key, fp, max_bits), starts) | (sizes > _SMALL_CELL)
        found = [_forest(np.unique(fp[s:s + n]), max_bits) for s, n in zip(starts[worth].tolist(), sizes[worth].tolist())]
        a, b = (np.concatenate([f[i] for f in found]) if found else np.array([], np.uint64) for i in (0, 1))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: tuple[np.ndarray, ...] | None = None
        for batch in batches:
            new = (batch["cell"].to_numpy(np.int64), batch["fp"].to_numpy(np.int64).view(np.uint64))
            rows = tuple(map(np.concatenate, zip(held, new))) if held else new
            if not len(rows[0]):
                continue
            changes = np.flatnonzero(np.diff(rows[0]))
            cut = int(changes[-1]) + 1 if len(changes) else 0  # the last cell may go on in the next batch
            if cut:
                yield cells(*(r[:cut] for r in rows))
            held = tuple(r[cut:] for r in rows)
        if held and len(held[0]):
            yield cells(*held)

    return run


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, cell_rows: int = 1000) -> DataFrame:
    """(a, b): links that connect all distinct values of ``fp`` which differ in 1 to ``max_bits`` bits.

    Not every close pair is named, but both its ends are always connected. A cell of a crowded anchor
    compares about twice ``cell_rows`` fingerprints with each other.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the anchors cover differences of up to {MAX_BITS} bits, not {max_bits}")
    visits = fingerprints.select("fp").mapInPandas(_visits, "anchor long, fp long")
    crowded = (visits.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > cell_rows)
               .select("anchor", F.ceil(F.col("n") / cell_rows).cast("int").alias("sides")))
    placed = visits.join(crowded, "anchor", "left").withColumn("sides", F.coalesce("sides", F.lit(1)))
    # part i of an anchor meets each part j, itself included, in the cell of the two
    own = F.pmod(F.xxhash64("fp"), F.col("sides")).cast("int")
    placed = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
    cells = placed.select(F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "fp")
    return (cells.repartition("cell").sortWithinPartitions("cell")
            .mapInPandas(_compare(max_bits), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint``: 16 hexadecimal digits. ``component_id``: the smallest id that can be reached
    over fingerprints that differ in at most ``max_bits`` bits. Null and empty texts share
    fingerprint zero. Repeated rows each get their row. A row without an id gets the component of
    its fingerprint but never names one, so its component is null if no other row has an id. Other
    columns of ``docs`` are not read.
    """
    own = scratch_table(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")),
                        "fingerprints")
    classes = own.groupBy("fp").agg(F.min("id").alias("first_id"))
    parts = connected_components(near_links(classes, max_bits))
    members = parts.join(classes, parts["node"] == classes["fp"]).select("fp", "root", "first_id")
    least = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = members.join(least, "root").select("fp", "component_id")
    named = classes.join(linked, "fp", "left").select("fp", F.coalesce("component_id", "first_id").alias("component_id"))
    return own.join(named, "fp").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                                        "component_id")
