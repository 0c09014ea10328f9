"""Capped water-filling against its round-by-round definition, and the words that a mix takes."""

import random
from collections import defaultdict

import pytest

from affinity.llm import mixing


def by_rounds(rows, budget):
    """Clamps and shares again until no source is above its cap."""
    target, free = {}, {k for k, w, *_ in rows if w > 0}
    while free:
        left = budget - sum(target.values())
        weights = sum(w for k, w, *_ in rows if k in free)
        over = {k: cap for k, w, _, cap in rows if k in free and left * w / weights > cap}
        if not over:
            return target | {k: left * w / weights for k, w, *_ in rows if k in free}
        target |= over
        free -= over.keys()
    return target


@pytest.mark.parametrize("seed", range(4))
def test_water_fill_matches_rounds(spark, seed):
    rng = random.Random(seed)
    rows = [(i, rng.choice([0.0, 1.0, 2.0, 5.0]), s := rng.choice([0, 3, 50, 1000]), 3.0 * s) for i in range(12)]
    budget = sum(r[2] for r in rows)
    got = {r.k: r.target for r in mixing.water_fill(spark.createDataFrame(rows, "k int, weight double, size long, cap double")).collect()}
    want = by_rounds(rows, budget)
    assert got == {k: pytest.approx(want.get(k, 0.0)) for k, *_ in rows}


def test_sources_give_their_target_within_one_document(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.choice([1, 7, 30, 200])), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    rows += [(900, None, "d"), (901, "", "d"), (5, "w w w", "b"), (5, "w w w", "b"), (None, "w w", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).select("doc_id", "source", "mix.*").collect()
    assert len(got) == len(rows)
    taken, largest = defaultdict(int), defaultdict(int)
    for r in got:
        taken[r.source] += r.size * r.copies
        largest[r.source] = max(largest[r.source], r.size)
        assert r.copies <= 3 and r.target <= 3 * r.source_size
    targets = {r.source: r.target for r in got}
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in targets)
    assert sum(targets.values()) == pytest.approx(sum(r.size for r in got))
    again = mixing.mix_sources(docs.repartition(5)).select("doc_id", "source", "mix.*").collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    assert mixing.mix_sources(docs.limit(0)).collect() == []


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 5, 6, 7)], "doc_id long, text string, source string, _source int, _cut int, mix_source int")
    row = mixing.mix_sources(docs).first()
    assert (row["_source"], row["_cut"], row["mix_source"], row["mix"]["copies"]) == (5, 6, 7, 1)
