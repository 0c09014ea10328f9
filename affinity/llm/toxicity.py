"""Toxicity by a weighted lexicon, matched after folding disguises away.

Folding maps look-alike letters of other scripts, accents, digits and signs used as letters to one
plain skeleton, in which i, l and 1 are the same. The lexicon is learned from labelled documents: it
holds whole words and word beginnings that toxic documents have far more often than others, each
with its log odds as weight. An Aho-Corasick automaton finds all entries in one pass over a whole
text; each word counts once, by its heaviest entry, and not at all inside an exception phrase. The
sum, normalised by the text's length, goes through a logistic curve fitted on the same documents.
"""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_right
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.session import scratch_table

#: Letters of other scripts that look like Latin ones.
HOMOGLYPHS = str.maketrans("авекмнорстухіјѕԁһԛԝгαβεικνορτυχγℓ", "abekmhopctyxijsdhqwrabeikvoptuxyl")
#: Digits and signs that stand for letters inside a word.
LEET = str.maketrans("0134578@$!|", "oleastbasll")
_LEET = re.compile(r"[0134578@$!|]+(?=[a-z])|(?<=[a-z])[0134578@$](?![\w@$%&*#])")
_OTHER = re.compile(r"[^\w]+|[\d_]+")
#: Harmless phrases that contain words of abuse.
EXCEPTIONS = ("clown fish", "class clown", "trash can", "trash bin", "trash bag", "take out the trash")
#: Lengths of the word beginnings that may enter the lexicon.
STEMS = (5, 6, 7, 8, 9, 10)


def fold(text: str | None) -> str:
    """Words of a text in skeleton form, each with one space before it, and one at the end."""
    text = (text or "").lower()
    if not text.isascii():
        text = "".join(c for c in unicodedata.normalize("NFKD", text.translate(HOMOGLYPHS)) if not unicodedata.combining(c))
    text = _LEET.sub(lambda m: m[0].translate(LEET), text)
    return f" {_OTHER.sub(' ', text).strip()} ".replace("l", "i").replace("  ", " ")


@dataclass(frozen=True)
class Model:
    """Weights by folded entry (a word has a space on both sides, a beginning only before it) and the curve."""

    lexicon: tuple[tuple[str, float], ...]
    slope: float = 1.0
    offset: float = 0.0
    exceptions: tuple[str, ...] = field(default=EXCEPTIONS)

    def score(self, text: str | None) -> float:
        return self.curve(density(self, text))

    def curve(self, x: float) -> float:
        return 1 / (1 + math.exp(-max(-60.0, min(60.0, self.slope * x + self.offset))))


@lru_cache(maxsize=4)
def _automaton(lexicon: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for entry, weight in lexicon:
        found.add_word(entry, (len(entry), weight))
    for phrase in exceptions:
        found.add_word(folded := fold(phrase), (len(folded), 0.0))
    found.make_automaton()
    return found


def density(model: Model, text: str | None) -> float:
    """Log of the weight found for each 100 words, short texts counting as 20 words; the least is log 0.01."""
    folded = fold(text)
    weights: dict[int, float] = {}
    safe: list[tuple[int, int]] = []
    for end, (length, weight) in _automaton(model.lexicon, model.exceptions).iter(folded):
        start = end + 1 - length
        if weight:
            weights[start] = max(weights.get(start, 0.0), weight)
        else:
            safe.append((start, end))
    if safe:
        starts = [s for s, _ in safe]
        weights = {at: w for at, w in weights.items() if not ((i := bisect_right(starts, at)) and at < safe[i - 1][1])}
    return math.log(0.01 + 100 * sum(weights.values()) / max(20, folded.count(" ") - 1))


def score(text: Column, model: Model) -> Column:
    """Score of each whole text, from 0 to 1; null and empty texts get that of a text without findings."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return scored(text)


def _family(text: Column) -> Column:
    """The least hash of a text's word triples: the same for most near copies, another for other texts."""
    def least(text: str | None) -> int:
        words = fold(text).split()
        return min(xxhash.xxh64_intdigest(" ".join(words[i:i + 3])) for i in range(max(1, len(words) - 2))) >> 1

    return F.pandas_udf(lambda texts: pd.Series([least(t) for t in texts], dtype="int64"), "long")(text)


def _terms(text: Column) -> Column:
    """Distinct words and word beginnings of each text.

    Python only folds: the terms take many times the text's memory, so Spark makes them row by row.
    """
    folded = F.pandas_udf(lambda texts: pd.Series([fold(t) for t in texts], dtype="object"), "string")(text)
    words = F.array_distinct(F.filter(F.split(folded, " "), lambda w: w != ""))

    def beginnings(n: int) -> Column:
        return F.transform(F.filter(words, lambda w: F.length(w) >= n), lambda w: F.concat(F.lit(" "), F.substring(w, 1, n)))

    return F.concat(F.transform(words, lambda w: F.concat(F.lit(" "), w, F.lit(" "))),
                    F.array_distinct(F.concat(*map(beginnings, STEMS))))


def learn(labelled: DataFrame, sample_rows: int = 12_000, min_docs: int = 3,
          exceptions: tuple[str, ...] = EXCEPTIONS) -> Model:
    """A model from rows of ``text`` and ``toxic`` (1 or 0; others are left out).

    At most about ``sample_rows`` rows are used, chosen by a hash of the text; copies and near copies
    count once. An entry needs ``min_docs`` toxic documents, odds at least 20 times those of other
    documents, and more evidence than the best of so many terms would show by chance. Without toxic
    or without other rows the lexicon is empty and every score is low.
    """
    known = labelled.where("toxic IN (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), "toxic")
    share = min(1.0, sample_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    one = F.max(F.struct("toxic", "text"))
    sample = scratch_table(chosen.groupBy(_family(F.col("text")).alias("family")).agg(one.alias("doc")).select("doc.*"),
                           "toxic_sample")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return Model((), 1.0, math.log(0.01), exceptions)
    found = scratch_table(sample.select("toxic", F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("p"), F.sum(1 - F.col("toxic")).alias("n")).where(F.col("p") >= min_docs), "toxic_terms")
    p, n, rate = F.col("p"), F.col("n"), bad / (bad + good)
    odds = F.log((p + 0.5) / (bad + 1)) - F.log((n + 0.5) / (good + 1))
    evidence = p * F.log(p / (p + n) / rate) + F.when(n > 0, n * F.log(n / (p + n) / (1 - rate))).otherwise(0.0)
    best = (found.withColumn("weight", odds)
            .where((F.col("weight") >= math.log(20)) & (evidence >= math.log(max(1, found.count()))))
            .select("term", "weight").collect())
    model = Model(tuple(sorted((r.term, r.weight) for r in best)), 1.0, 0.0, exceptions)

    measure = F.pandas_udf(lambda texts: pd.Series([density(model, t) for t in texts], dtype="float64"), "double")
    points = sample.select((F.round(measure("text") * 20) / 20).alias("x"), "toxic").groupBy("x", "toxic").count().toPandas()
    slope, offset = fit_curve(points["x"].to_numpy(), points["toxic"].to_numpy(), points["count"].to_numpy())
    return Model(model.lexicon, slope, offset, exceptions)


def fit_curve(x: np.ndarray, y: np.ndarray, count: np.ndarray, penalty: float = 1.0) -> tuple[float, float]:
    """Slope and offset of a logistic curve through counted points, by Newton steps; the slope is never negative."""
    design, theta = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        slope = design.T @ (count * (p - y)) + penalty * theta * [1, 0]
        step = np.linalg.solve(design.T @ (design * (count * p * (1 - p))[:, None]) + np.diag([penalty, 1e-6]), slope)
        theta = theta - np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return (float(theta[0]), float(theta[1])) if theta[0] > 0 else (0.0, float(np.log((count @ y + 0.5) / (count @ (1 - y) + 0.5))))
