"""Repairs against trying all edits. The conversations are made up for the tests."""

import re
from itertools import product

import pytest

from affinity.llm import queries, repair

WELL_FORMED = re.compile(r"(s?(ua)+)?")


def all_repairs(letters: str):
    """(cost, audit) of every repair with at most two turns inserted at each place."""
    gaps = ["", "u", "a", "ua", "au"]
    for inserted in product(gaps, repeat=len(letters) + 1):
        for edits in product("DRK", repeat=len(letters)):
            if any(edit != "D" and letter in repair.GONE for edit, letter in zip(edits, letters)):
                continue
            for roles in product("ua", repeat=edits.count("R")):
                new, said, audit, cost = iter(roles), "", "", 0
                for gap, edit, letter in zip(inserted, [*edits, ""], [*letters, ""]):
                    said, audit, cost = said + gap, audit + "I" * len(gap), cost + 5 * len(gap)
                    said += "" if edit in ("D", "") else next(new) if edit == "R" else letter.lower()
                    audit += edit
                    cost += {"": 0, "D": 2, "R": 1, "K": 0}[edit] + (5 if edit in ("R", "K") and letter in repair.CUT else 0)
                if WELL_FORMED.fullmatch(said):
                    yield cost, audit


def own_repair(letters: str):
    steps = [repair.step(letter) for letter in letters] + [repair.END]
    states = repair.crossings(steps, repair.START, repair.ASSISTANT)
    ways = [one[at][after] for one, at, after in zip(steps, states, [*states[1:], repair.ASSISTANT])]
    return sum(way[0] for way in ways), "".join(way[1] for way in ways)


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_cheapest_and_first(length):
    letters = "suaoSUA1" if length < 3 else "suaUA1"
    for chosen in map("".join, product(letters, repeat=length)):
        assert own_repair(chosen) == min(all_repairs(chosen)), chosen


TURNS = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 4, "assistant", "Hello"), (1, 5, "assistant", "Hello."),
         (2, None, None, "Who?"), (2, 3, "tool", None), (2, 3, "user", ""), (3, 1, "assistant", "Yes! \n"), (None, 1, "user", "Me."), (None, 2, "assistant", "You.")] + \
        [(4, i, "user" if i % 5 else "assistant", f"Turn {i // 3}" + ".!?, "[i % 5]) for i in range(200)]
SCHEMA = "conv_id long, turn long, role string, text string, place string"


def repairs(spark, turns, ids=()):
    rows = spark.createDataFrame([(*t, "x") for t in turns], SCHEMA)
    known = rows.select("conv_id").unionByName(spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    return {r.conv_id: r for r in queries.conversation_repairs(rows, known).collect()}


def test_conversations(spark):
    got = repairs(spark, TURNS, [9])
    assert got[1][1:8] == (2, 0, 1, 1, 2, 4, "KKDDK")
    assert got[2][1:8] == (0, 2, 0, 0, 2, 6, "DDD")
    assert got[3][1:8] == (0, 0, 0, 0, 0, 2, "D")
    assert got[None][1:8] == (0, 0, 0, 0, 0, 0, "KK")
    assert got[9][1:8] == (0, 0, 0, 0, 0, 0, "")
    assert got[9].repaired_sha256 == got[2].repaired_sha256


def test_segments_do_not_matter(spark, monkeypatch):
    whole = repairs(spark, TURNS)
    monkeypatch.setattr(repair, "SEGMENT_ROWS", 2)
    assert repairs(spark, TURNS) == whole


def test_repaired_turns(spark):
    rows = spark.createDataFrame([(7, 1, "system", "Rule.", ""), (7, 2, "user", "One?", ""), (7, 3, "user", "Two?", ""), (7, 4, "user", "Three?", "")], SCHEMA)
    turns = repair.repaired_turns(repair.repair(rows)[1]).orderBy("place", "i").select("role", "text").collect()
    assert list(map(tuple, turns)) == [("system", "Rule."), ("user", "Two?"), ("assistant", "Three?")]


def test_no_turns(spark):
    assert repairs(spark, []) == {}
