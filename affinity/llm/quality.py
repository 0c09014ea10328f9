"""Quality rules whose cut-offs come with a guarantee on good documents.

Each rule rejects a document when one measure of its text exceeds a cut-off. The cut-offs are chosen
per stratum (language) on labelled documents, among those for which an exact binomial test shows
that at most a stated share of good documents is rejected by any rule. The rules are tested together,
in one sequence from mild to strict cut-offs whose order depends on bad documents only. The first
failure ends it, so the sequence needs no correction; the error level is divided among the strata
alone. A stratum with too few labels to prove anything gets no cut-off.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.session import scratch_table

#: Characters that stand for markup and table debris rather than prose.
SYMBOLS = "#*$%&|<>"
_SPACE = " \t\n\v\f\r"
WINDOW = 5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Measure of each rule, from the measures above; each lies in 0 to 1 and high values are bad.
RULES = {
    "symbol_share": lambda m: F.least(m["n_symbols"] / F.greatest(m["n_words"], F.lit(1)), F.lit(1.0)),
    "repeat_share": lambda m: m["n_repeat_words"] / F.greatest(m["n_words"], F.lit(1)),
    "dup_line_share": lambda m: F.least(10 * m["n_dup_lines"] / F.greatest(m["n_words"], F.lit(1)), F.lit(1.0)),
}
#: Cut-offs that are tried lie this far apart.
STEPS = 50


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a window of five words found at least twice in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    own = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = own[:n].copy()
    for i in range(1, WINDOW):  # equal windows have equal sums; the others are told apart below
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + own[i:n + i]
    order = np.argsort(mixed, kind="stable")
    same = np.diff(mixed[order]) == 0
    if not same.any():
        return 0
    maybe = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
    windows = [tuple(words[i:i + WINDOW]) for i in maybe.tolist()]
    often = Counter(windows)
    edge = np.zeros(len(words) + 1, np.int64)
    starts = np.array([i for i, w in zip(maybe.tolist(), windows) if often[w] > 1], np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + WINDOW, -1)
    return int((np.cumsum(edge) > 0).sum())


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and repeated words of a whole text."""
    text = text or ""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(_SPACE)] if "\n" in text else []
    return (len(words), len(text) - sum(map(text.count, _SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def measures(text: Column) -> Column:
    """:func:`measure` as a struct column."""
    @F.pandas_udf(", ".join(f"{name} long" for name in MEASURES))
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=list(MEASURES), dtype="int64")

    return measured(text)


def base_failed(m: Column) -> Column:
    """Too short, or more than a fifth of the words in repeated windows."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def binomial_tail(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` hits in ``n`` draws of probability ``p``."""
    if k >= n:
        return 1.0
    i = np.arange(k + 1)
    steps = np.log((n - i[1:] + 1) / i[1:]) + math.log(p / (1 - p)) if k else np.array([])
    logs = n * math.log1p(-p) + np.concatenate(([0.0], np.cumsum(steps)))
    return float(min(1.0, np.exp(logs).sum()))


def _strictest_proven(cells: np.ndarray, good: np.ndarray, bad: np.ndarray, max_rejected: float, level: float) -> np.ndarray:
    """The strictest cut-offs of all rules, in steps, that lose at most ``max_rejected`` of the good documents.

    ``cells`` has a row for each combination of measures and a column for each rule; ``good`` and
    ``bad`` count its documents. Each move lowers the cut-off that catches most new bad documents a step.
    """
    at = np.full(cells.shape[1], STEPS)
    while (left := bad * (cells <= at).all(axis=1)).any():
        moves = []
        for rule in range(len(at)):
            caught = np.cumsum(np.bincount(cells[:, rule], left, STEPS + 1)[::-1])[::-1]  # in a cell or above it
            moves += [(caught[cell + 1] / (at[rule] - cell), rule, cell) for cell in range(at[rule])]
        rate, rule, cell = max(moves)
        if not rate:  # what is left has the lowest value of every measure
            break
        after = at.copy()
        after[rule] = cell
        lost = int(good[(cells > after).any(axis=1)].sum())
        if binomial_tail(lost, int(good.sum()), max_rejected) > level:
            break
        at = after
    return at


def choose_cutoffs(labelled: DataFrame, max_rejected: float = 0.02, error: float = 0.05) -> DataFrame:
    """(stratum, rule, cutoff): cut-offs that are proven on good documents, at most one a rule and stratum.

    ``labelled``: stratum, good (boolean) and one column for each rule. With probability
    1 - ``error``, no stratum loses more than the share ``max_rejected`` of its good documents to
    all rules together. Cut-offs milder than proven ones are proven, too. Of these, each rule takes the
    one that rejects most bad documents beyond the good ones it costs; a rule that costs more than it
    catches gets none.
    """
    cells = labelled.select("stratum", "good", *[F.ceil(F.col(r) * STEPS).cast("int").alias(r) for r in RULES])
    counts = scratch_table(cells.groupBy("stratum", *RULES).agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")), "rule_counts")
    level = error / max(1, counts.select("stratum").distinct().count())

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        cells, good, bad = rows[list(RULES)].to_numpy(), rows["good"].to_numpy(), rows["bad"].to_numpy()
        found = []
        for i, (rule, strictest) in enumerate(zip(RULES, _strictest_proven(cells, good, bad, max_rejected, level))):
            gains = [(int((bad - good)[cells[:, i] > cell].sum()), cell) for cell in range(strictest, STEPS)]
            gain, cell = max(gains, default=(0, 0))
            if gain > 0:
                found.append((rows["stratum"].iloc[0], rule, cell / STEPS))
        return pd.DataFrame(found, columns=["stratum", "rule", "cutoff"]).astype({"cutoff": "float64"})

    return counts.groupBy("stratum").applyInPandas(best, "stratum string, rule string, cutoff double")


def quality_verdicts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     stratum_col: str = "lang", max_rejected: float = 0.02, error: float = 0.05,
                     result_col: str = "quality") -> DataFrame:
    """``docs`` with a struct column: the five measures, ``base_failed``, ``failed_rules`` and ``kept``.

    ``labels``: the id and ``quality``, 1 for good documents and 0 for bad ones; null proves
    nothing. A document whose id is labelled several times counts once for each label. Null texts
    have no words and fail the base rules. Null and empty strata are one stratum. A column of
    ``docs`` named ``result_col`` is replaced. Without labels only the base rules reject.
    """
    stratum = F.coalesce(F.col(stratum_col).cast("string"), F.lit(""))
    marks = labels.where("quality IN (0, 1)").select(F.col(id_col).alias("id"), (F.col("quality") == 1).alias("good"))
    own = docs.select(F.col(id_col).alias("id"), stratum.alias("stratum"), measures(F.col(text_col)).alias("m"))
    proof = own.join(marks, "id").where(~base_failed(F.col("m"))).select(
        "stratum", "good", *[rule(F.col("m")).alias(name) for name, rule in RULES.items()])
    cutoffs: dict[str, list[Column]] = {name: [] for name in RULES}
    for r in choose_cutoffs(proof, max_rejected, error).collect():  # at most one row for each rule and stratum
        cutoffs[r.rule] += [F.lit(r.stratum), F.lit(r.cutoff)]
    m = F.col(result_col)
    failed = F.array_compact(F.array(F.lit(None).cast("string"), *[
        F.when(rule(m) > F.try_element_at(F.create_map(*cutoffs[name]), stratum), F.lit(name))
        for name, rule in RULES.items() if cutoffs[name]]))
    return docs.withColumn(result_col, measures(F.col(text_col))).withColumn(result_col, F.struct(
        *[m[name].alias(name) for name in MEASURES], base_failed(m).alias("base_failed"), failed.alias("failed_rules"),
        (~base_failed(m) & (F.size(failed) == 0)).alias("kept")))
