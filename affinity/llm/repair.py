"""The cheapest repair of a conversation's structure, found by divide and conquer.

A repaired conversation is empty, or an optional system turn and then user and assistant turns in turn.
Each turn is kept, given another role or deleted, and turns without text may be inserted. Of the
cheapest repairs, the one whose audit (the initials of its edits in order) comes first is taken.

What a repair has to know of the turns before a place is which of four states it is in: at the start,
after a system, a user or an assistant turn. Forward costs of the turns before a middle place and backward
costs of those after it tell the state in which the best repair passes it; then both halves are solved
alone. So only four numbers a place are ever held, not a table of all choices.

Conversations are cut into segments of bounded length, which are first treated like single turns: a
segment is known by its costs from each state to each. So one huge conversation is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.session import scratch_table

#: Rows of a segment, at most.
SEGMENT_ROWS = 1 << 16
START, SYSTEM, USER, ASSISTANT = range(4)
ROLE = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
INSERT, DELETE, REROLE, TRUNCATED = 5, 2, 1, 5
#: A row as one letter: its role's initial (o: any other), and whether it is whole, truncated, or blank or a duplicate.
WHOLE, CUT, GONE = "suao", "SUAO", "1234"
#: Initials of two turns that may follow each other.
NEIGHBOURS = {"su", "ua", "au"}

#: From each state to each that can follow: the cost and what orders equal costs.
Step = dict[int, dict[int, tuple]]


def _spoken(state: int) -> int:
    """The state after a user or assistant turn, whichever is due."""
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=None)
def step(letter: str) -> Step:
    """A row's edits from state to state: the cheapest, and of those the first by their initials."""
    kind = next(kind for kind in (WHOLE, CUT, GONE) if letter in kind)
    initial, penalty = WHOLE[kind.index(letter)], TRUNCATED if kind is CUT else 0
    out: Step = {}
    for state, inserted in product(range(4), range(3)):  # more inserted turns only lead in circles
        at = state
        for _ in range(inserted):
            at = _spoken(at)
        edits = [(DELETE, "D", at)]
        if kind is not GONE:
            edits.append((REROLE + penalty, "R", _spoken(at)))
            if initial == "s" and at == START:
                edits.append((penalty, "K", SYSTEM))
            elif initial == "ua"[_spoken(at) == ASSISTANT]:
                edits.append((penalty, "K", _spoken(at)))
        for cost, edit, after in edits:
            choice = (INSERT * inserted + cost, "I" * inserted + edit)
            ways = out.setdefault(state, {})
            ways[after] = min(choice, ways.get(after, choice))
    return out


#: After the last row, an unfinished exchange is completed; all repairs end in one state.
END: Step = {START: {ASSISTANT: (0, "")}, ASSISTANT: {ASSISTANT: (0, "")}, USER: {ASSISTANT: (INSERT, "I")},
             SYSTEM: {ASSISTANT: (2 * INSERT, "II")}}


def forward(steps: Sequence[Step], start: int) -> dict[int, tuple[int, int]]:
    """For each state that the steps reach from ``start``: the least cost, and the rank of its audit among the states'.

    Audits of the same rows never begin with each other, so the order of two is settled before what follows them.
    """
    reached = {start: (0, 0)}
    for one in steps:
        best: dict[int, tuple] = {}
        for state, (cost, rank) in reached.items():
            for after, (more, edits) in one.get(state, {}).items():
                choice = (cost + more, rank, edits)
                if after not in best or choice < best[after]:
                    best[after] = choice
        order = {audit: i for i, audit in enumerate(sorted({choice[1:] for choice in best.values()}))}
        reached = {state: (choice[0], order[choice[1:]]) for state, choice in best.items()}
    return reached


def backward(steps: Sequence[Step], end: int) -> dict[int, int]:
    """The least cost from each state, through the steps, to ``end``."""
    left = {end: 0}
    for one in reversed(steps):
        left = {state: min(costs) for state, ways in one.items() if (costs := [way[0] + left[after] for after, way in ways.items() if after in left])}
    return left


def crossings(steps: Sequence[Step], start: int, end: int) -> list[int]:
    """The states before each step of the best repair from ``start`` to ``end``."""
    if len(steps) < 2:
        return [start] * len(steps)
    middle = len(steps) // 2
    before, after = forward(steps[:middle], start), backward(steps[middle:], end)
    _, _, crossing = min((cost + after[state], rank, state) for state, (cost, rank) in before.items() if state in after)
    return crossings(steps[:middle], start, crossing) + crossings(steps[middle:], crossing, end)


@lru_cache(maxsize=10_000)
def _solve(letters: str, start: int, end: int) -> list[tuple[str, list[str | None]]]:
    """Each row's edits and, for each of them, the role of the turn that it leaves (none: as it was, or none at all)."""
    steps = [step(letter) for letter in letters]
    states = [*crossings(steps, start, end), end]
    out = []
    for one, at, after in zip(steps, states, states[1:]):
        edits, roles = one[at][after][1], []
        for edit in edits:
            at = _spoken(at) if edit in "IR" else at
            roles.append(ROLE[at] if edit in "IR" else None)
        out.append((edits, roles))
    return out


@lru_cache(maxsize=10_000)
def _measure(letters: str) -> tuple[list[int], int]:
    """A segment's costs and ranks from each state to each, -1 where there is no way, and its illegal neighbours."""
    steps = [step(letter) for letter in letters]
    ways = [forward(steps, start) for start in range(4)]
    return [x for way in ways for after in range(4) for x in way.get(after, (-1, -1))], illegal_neighbours(letters)


def illegal_neighbours(letters: str) -> int:
    initials = letters.translate(str.maketrans(CUT + GONE, WHOLE * 2))
    return sum(pair not in NEIGHBOURS for pair in map("".join, zip(initials, initials[1:])))


def _measured(letters: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_measure(x) for x in letters], columns=["ways", "illegal"])


def _joined(segments: pd.Series) -> pd.DataFrame:
    """The states between a conversation's segments, and what is inserted after the last."""
    rows = []
    for parts in segments:
        steps = [{start: {after: (ways[8 * start + 2 * after], ways[8 * start + 2 * after + 1]) for after in range(4) if ways[8 * start + 2 * after] >= 0}
                  for start in range(4)} for ways in (part["ways"] for part in parts)] + [END]
        states = crossings(steps, START, ASSISTANT)
        between = sum(illegal_neighbours(a["last"] + b["first"]) for a, b in zip(parts, parts[1:]))
        rows.append((forward(steps, START)[ASSISTANT][0], between + sum(part["illegal"] for part in parts), states, END[states[-1]][ASSISTANT][1]))
    return pd.DataFrame(rows, columns=["cost", "illegal", "states", "last"])


def _edited(letters: pd.Series, start: pd.Series, end: pd.Series, last: pd.Series) -> pd.Series:
    """Each row's edits in a segment; those after the conversation's end stand with its last row."""
    out = []
    for solution, at, more in zip(map(_solve, letters, start, end), end, last):
        rows = [{"edits": edits, "roles": roles} for edits, roles in solution]
        if more:
            rows[-1] = {"edits": rows[-1]["edits"] + more, "roles": rows[-1]["roles"] + [ROLE[USER], ROLE[ASSISTANT]][-len(more):]}
        out.append(rows)
    return pd.Series(out)


def _fault(first_place: Column) -> Column:
    """The first fault of a row: blank, duplicate (role and text stand earlier) or truncated; null for none."""
    return (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("place") > first_place, "duplicate")
            .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conversations with their repairs, and their rows with the edits of each.

    ``turns``: conv_id, turn (whole numbers), role, text; further columns are ignored. Rows of a conversation stand
    by turn, nulls first, then role and text. Null roles and texts count as one space, so such texts are blank. Null
    conv_ids form one conversation. Blank rows and duplicates are always deleted. No rows: two empty tables.

    First table: conv_id, cost, illegal (neighbours whose roles may not follow each other). Second: conv_id, place
    (ascending along each conversation), turn, role, text, fault, edits (initials of Insert, Delete, Rerole and Keep, in order), roles
    (for each edit the role of the turn that it inserts or alters, else null).
    """
    measured = F.pandas_udf(_measured, "ways array<long>, illegal long")
    joined = F.pandas_udf(_joined, "cost long, illegal long, states array<int>, last string")
    edited_rows = F.pandas_udf(_edited, "array<struct<edits string, roles array<string>>>")
    key = ["conv_id", "turn", "role", "text"]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    # ranges cut even one huge conversation into many parts; numbers that ascend over all of them keep the order
    placed = scratch_table(rows.repartitionByRange(*key).sortWithinPartitions(*key).withColumn("place", F.monotonically_increasing_id()), "turns")
    said = F.md5(F.to_json(F.struct("conv_id", "role", "text")))
    repeated = placed.groupBy(said.alias("said")).agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").select("said", "first")
    judged = placed.join(repeated, said == F.col("said"), "left").withColumn("fault", _fault(F.col("first")))
    kind = F.when(F.col("fault").isNull(), WHOLE).when(F.col("fault") == "truncated", CUT).otherwise(GONE)
    role = F.col("role")
    at = F.when(role.startswith("s"), 1).when(role.startswith("u"), 2).when(role.startswith("a"), 3).otherwise(4)
    judged = scratch_table(judged.select("conv_id", "place", "fault", F.substring(kind, at, F.lit(1)).alias("letter")), "faults")

    segments = judged.groupBy("conv_id", F.floor(F.col("place") / SEGMENT_ROWS).alias("part")).agg(
        F.min("place").alias("segment"), F.array_sort(F.collect_list(F.struct("place", "letter"))).alias("rows"))
    segments = scratch_table(segments.select("conv_id", "segment", F.array_join("rows.letter", "").alias("letters")).withColumn("m", measured("letters")), "segments")
    part = F.struct("segment", "m.ways", "m.illegal", F.substring("letters", 1, 1).alias("first"), F.substring("letters", -1, 1).alias("last"))
    whole = scratch_table(segments.groupBy("conv_id").agg(F.array_sort(F.collect_list(part)).alias("parts"))
                          .select("conv_id", F.col("parts.segment").alias("segments"), joined("parts").alias("r")), "repairs")

    states, last = F.col("r.states"), F.col("i") == F.size("segments") - 1
    ways = whole.select("segments", "r", F.posexplode("segments").alias("i", "segment")).select(
        "segment", states[F.col("i")].alias("start"), states[F.col("i") + 1].alias("end"), F.when(last, F.col("r.last")).otherwise("").alias("more"))
    edits = segments.join(ways, "segment").select("segment", F.posexplode(edited_rows("letters", "start", "end", "more")).alias("i", "e"))
    edited = edits.select((F.col("segment") + F.col("i")).alias("place"), "e.edits", "e.roles")
    return (whole.select("conv_id", "r.cost", "r.illegal"),
            placed.join(judged.select("place", "fault"), "place").join(edited, "place").select("conv_id", "place", "turn", "role", "text", "fault", "edits", "roles"))


def repaired_turns(edited: DataFrame) -> DataFrame:
    """(conv_id, place, i, role, text): the turns that the edits leave, in the order of place and i."""
    each = edited.select("conv_id", "place", "role", "text", "edits", F.posexplode("roles").alias("i", "new"))
    edit = F.substring("edits", F.col("i") + 1, F.lit(1))
    return each.where(edit != "D").select("conv_id", "place", "i", F.coalesce("new", "role").alias("role"),
                                          F.when(edit == "I", "").otherwise(F.col("text")).alias("text"))
