"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import pytest

from affinity.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_hand(items, docs, k):
    bags = [(doc, Counter(t.translate(LOWER) for t in TERM.findall(text or ""))) for doc, text in docs]
    bags = [(doc, bag) for doc, bag in bags if bag]
    n_docs, n_terms = len(bags), sum(sum(bag.values()) for _, bag in bags)
    holders = Counter(t for _, bag in bags for t in bag)
    out = []
    for item, text in items:
        found = []
        for doc, bag in bags:
            m = 10 + 90 * sum(bag.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10 ** 9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in {t.translate(LOWER) for t in TERM.findall(text or "")} if bag[t])
            if score > 0:
                found.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=repr)


def found(spark, items, docs, k=10):
    got = lexical.search(spark.createDataFrame(items, "item_id long, text string, doc_id string"),
                         spark.createDataFrame(docs, "doc_id long, text string, item_id int"), k)
    return sorted(map(tuple, got.collect()), key=repr)


@pytest.mark.parametrize("cells", [lexical.CELLS, 1])
def test_many_documents(spark, monkeypatch, cells):
    """Made-up words of very different frequency; small trees and large ones."""
    monkeypatch.setattr(lexical, "CELLS", cells)
    docs = [(i, " ".join(f"w{(i * 31 + j * j) % (5 + j * 7)}" for j in range(i % 40))) for i in range(700)]
    items = [(i, " ".join(f"W{(i * 13 + j) % 90}," for j in range(i % 25))) for i in range(60)]
    assert found(spark, [(*i, "x") for i in items], [(*d, 1) for d in docs]) == by_hand(items, docs, 10)


def test_odd_rows(spark):
    docs = [(5, "Same words"), (3, "same WORDS"), (3, "same words"), (None, "same words"), (9, None), (8, ""), (7, "?!"), (6, "Été été 7"), (4, "a " * 100_000 + "same")]
    items = [(1, "same same words"), (2, None), (3, ""), (4, "été"), (None, "WORDS\0a"), (6, "unknown")]
    assert found(spark, [(*i, "x") for i in items], [(*d, 1) for d in docs], 3) == by_hand(items, docs, 3)


def test_rows_of_one_item_count_together(spark):
    assert found(spark, [(1, "red", ""), (1, "blue", "")], [(1, "red", 0), (2, "blue", 0), (3, "green", 0)]) == \
        by_hand([(1, "red blue")], [(1, "red"), (2, "blue"), (3, "green")], 10)


def test_blocks_of_items(spark, monkeypatch):
    monkeypatch.setattr(lexical, "ITEM_BYTES", 10)
    items, docs = [(i, f"w{i} w{i + 1}") for i in range(8)], [(i, f"w{i} w{i * 2 % 9}") for i in range(12)]
    assert found(spark, [(*i, "x") for i in items], [(*d, 1) for d in docs]) == by_hand(items, docs, 10)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a", 0)]) == []
    assert found(spark, [(1, "a", "")], []) == []
