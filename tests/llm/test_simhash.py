"""SimHash groups against a brute-force comparison of all fingerprints."""

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from affinity.llm import simhash
from affinity.llm.components import connected_components


def brute_components(fps, ids, max_bits=4):
    """Smallest id reachable from each row, by repeated comparison of all rows with all rows."""
    fps, label = np.array(fps, np.int64).view(np.uint64), np.array(ids)
    near = np.bitwise_count(fps[:, None] ^ fps[None, :]) <= max_bits
    while True:
        new = np.where(near, label[None, :], label.max()).min(axis=1)
        if (new == label).all():
            return label.tolist()
        label = new


def test_every_block_value_has_one_home_within_three_bits_and_all_anchors_within_four():
    values = np.random.default_rng(1).integers(0, 2**63, 200).astype(np.uint64)
    anchors = {a for i in range(4000) for a in simhash.anchors_of(np.array([i * 2097], np.uint64), 0)[1][:1].tolist()}
    index, anchor, home = simhash.anchors_of(values, 0)
    part = (values & np.uint64(2**21 - 1)).astype(np.int64)
    apart = np.bitwise_count(anchor ^ part[index])
    assert home.sum() == len(values) and apart[home].max() <= 3 and apart.max() == 4
    for i, v in enumerate(part.tolist()):
        close = {a for a in anchors if (a ^ v).bit_count() <= 4}
        assert close <= set(anchor[index == i].tolist())


def test_near_fingerprints_share_an_anchor_and_copies_stay_few():
    rng = random.Random(5)
    one = [rng.getrandbits(64) for _ in range(3000)]
    other = [x ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 4, 4, 4]))) for x in one]

    def anchors(values):
        fps = np.array(values, np.uint64).view(np.int64)
        visits = pd.concat(simhash._visits(iter([pd.DataFrame({"fp": fps})])))
        assert len(visits) < 35 * len(values) and not visits.duplicated().any()
        return visits.groupby("fp")["anchor"].agg(set).loc[fps]

    assert all(a & b for a, b in zip(anchors(one), anchors(other)))


def test_fingerprint_matches_the_engine_hash(spark):
    text = "Alpha beta  Gamma\tdelta\nÄpsilon zeta"
    words = "alpha beta gamma delta Äpsilon zeta".split()
    shingles = [" ".join(words[i:i + 4]) for i in range(3)]
    hashes = [r[0] & (2**64 - 1) for r in spark.createDataFrame([(s,) for s in shingles], "s string")
              .select(F.xxhash64("s")).collect()]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.fingerprint_of(text) & (2**64 - 1) == want
    assert simhash.fingerprint_of(None) == simhash.fingerprint_of(" \n") == 0


def test_links_connect_the_same_fingerprints_as_brute_force(spark):
    rng = random.Random(3)
    fps = []
    for _ in range(60):
        x = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 12])):
            fps.append(x)
            for b in rng.sample(range(64), rng.choice([1, 3, 4, 5])):
                x ^= 1 << b
    fps = sorted({f - 2**64 if f >= 2**63 else f for f in fps})
    df = spark.createDataFrame(pd.DataFrame({"fp": fps}))
    want = brute_components(fps, list(range(len(fps))))
    for cell_rows in (2000, 3):  # with 3, almost every shared anchor is cut into a grid
        found = {r.node: r.root for r in connected_components(simhash.near_links(df, cell_rows=cell_rows)).collect()}
        groups = {}
        for i, f in enumerate(fps):
            groups.setdefault(found.get(f, f), []).append(i)
        got = {i: min(g) for g in groups.values() for i in g}
        assert [got[i] for i in range(len(fps))] == want


def test_documents_with_nulls_repeats_and_clashing_columns(spark):
    base = " ".join(f"word{i}" for i in range(300))
    rows = [(5, base, 1), (3, base.replace("word150 ", "other "), 1), (9, "quite another text here today", 1),
            (2, None, 1), (7, " \n ", 1), (9, "quite another text here today", 1), (None, base, 1),
            (None, "a text without id stands alone", 1), (11, base.upper(), 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fp int")
    got = sorted((r.doc_id or -1, r.fingerprint, r.component_id) for r in simhash.near_duplicates(df).collect())
    assert len(got) == len(rows)
    by_id = {i: c for i, _, c in got if i > 0}
    fps = [simhash.fingerprint_of(t) for i, t, _ in rows if i]
    ids = [i for i, _, _ in rows if i]
    assert by_id == dict(zip(ids, brute_components(fps, ids)))
    assert by_id[2] == by_id[7] == 2 and by_id[11] == by_id[5]
    assert {c for i, _, c in got if i == -1} == {None, by_id[5]}
    assert simhash.near_duplicates(df.limit(0)).collect() == []
