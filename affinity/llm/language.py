"""The language of a text: first its family, then linear separators between the languages of that family.

Languages of one family share many letter sequences, so what tells them apart is learned on them alone.
A linear support vector machine stands between each two languages of a family, and the language that wins
most of its comparisons is taken; families are told apart likewise. Texts are seen as the frequencies of their sequences of one to three letters.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: About the most texts of each language that the model is fitted on, drawn at random.
TEXTS_PER_LANGUAGE = 1_000
#: Letter sequences are hashed to so many places.
WIDTH = 1 << 14
#: Passes over the texts when a separator is fitted, and how much a text on the wrong side is put up with.
PASSES, SOFTNESS = 20, 0.1
#: Answer for texts without a letter.
UNKNOWN = "und"
#: Families of languages (ISO 639-1 codes). A language that stands in none is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "semitic": ("am", "ar", "he", "mt"),
    "malayic": ("id", "jv", "ms", "su"),
}


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), "?", 0x110000)


def sequences(text: str | None) -> np.ndarray:
    """Places of the text's sequences of one to three letters, with repeats; what is no letter counts as one space."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), "<u4")
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, "i8")
    kept = letter | np.append(True, letter[:-1])
    codes = np.concatenate([[32], np.where(letter, codes, 32)[kept], [32]]).astype("u4")
    one, two, three = codes[2:], codes[1:-1], codes[:-2]
    mixed = np.concatenate([one, one * 31 + two * 7919 + 1, one * 31 + two * 7919 + three * 104729 + 2])
    return (mixed * np.uint32(2654435761) >> 18).astype("i8")


@dataclass
class Model:
    """Languages by family, and what separates each two families and each two languages of one family.

    Separators are the columns of ``weights``: first those of the families, then those of each family's languages.
    """

    families: list[list[str]]
    weights: np.ndarray
    offsets: np.ndarray

    def identify(self, text: str | None) -> tuple[str, float]:
        places = sequences(text)
        if not len(places) or not self.families:
            return UNKNOWN, 0.0
        counts = np.bincount(places, minlength=WIDTH)
        margins = (counts @ self.weights / np.linalg.norm(counts) + self.offsets).tolist()
        family, sure = _winner(len(self.families), margins)
        first = sum(math.comb(n, 2) for n in [len(self.families), *map(len, self.families[:family])])
        language, certain = _winner(len(self.families[family]), margins[first:])
        return self.families[family][language], sure * certain


def _winner(contestants: int, margins: list[float]) -> tuple[int, float]:
    """Who wins most of the comparisons of each two, then by the largest sum, and how sure that is, from 0 to 1."""
    won: list[list[float]] = [[] for _ in range(contestants)]
    for (a, b), margin in zip(combinations(range(contestants), 2), margins):
        won[a].append(margin)
        won[b].append(-margin)
    best = max(range(contestants), key=lambda i: (sum(m > 0 for m in won[i]), sum(won[i])))
    return best, 1 / (1 + math.exp(-3 * min(won[best], default=math.inf)))


def learn(docs: DataFrame) -> Model:
    """Fits a model on ``docs``: text, lang. Rows without a language or a letter teach nothing.

    Of each language about ``TEXTS_PER_LANGUAGE`` texts are read, drawn row by row, so repeated texts do not add to it.
    Each separator is fitted in a task of its own.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    of_family = {language: family for family, members in FAMILIES.items() for language in members}
    families: dict[str, list[str]] = {}
    for language in sorted(counts):
        families.setdefault(of_family.get(language, language), []).append(language)
    groups = list(families.values())
    duels = [*combinations(groups, 2), *(([a], [b]) for group in groups for a, b in combinations(group, 2))]
    weights, offsets = np.zeros((WIDTH, len(duels))), np.zeros(len(duels))
    if duels:
        share = F.create_map(*[F.lit(x) for language, n in counts.items() for x in (language, min(1.0, TEXTS_PER_LANGUAGE / n))])
        roles = F.create_map(*[x for language in counts for x in (F.lit(language), F.array(*[
            F.struct(F.lit(i).alias("duel"), F.lit(1.0 if language in a else -1.0).alias("side")) for i, (a, b) in enumerate(duels) if language in a + b]))])
        drawn = known.where(F.rand(13) < share[F.col("lang")]).select("text", F.explode(roles[F.col("lang")]).alias("r")).select("text", "r.*")
        for row in drawn.groupBy("duel").applyInPandas(_separator, "duel int, weights array<double>, offset double").toLocalIterator():
            weights[:, row["duel"]], offsets[row["duel"]] = row["weights"], row["offset"]
    return Model(groups, weights, offsets)


def _separator(rows: pd.DataFrame) -> pd.DataFrame:
    """A linear support vector machine between the texts of two sides, by steps along one text's multiplier at a time."""
    texts = [(*np.unique(places, return_counts=True), side) for places, side in zip(map(sequences, rows["text"]), rows["side"]) if len(places)]
    texts = [(places, times / np.linalg.norm(times), side) for places, times, side in texts]
    weights, offset, multipliers = np.zeros(WIDTH), 0.0, np.zeros(len(texts))
    order = np.random.default_rng(13)
    for _ in range(PASSES):
        for i in order.permutation(len(texts)):
            places, values, side = texts[i]
            slope = side * (weights[places] @ values + offset) - 1 + multipliers[i] * SOFTNESS
            step = max(-multipliers[i], -slope / (2 + SOFTNESS))  # a text has length 1, and so has its offset
            multipliers[i] += step
            weights[places] += step * side * values
            offset += step * side
    return pd.DataFrame({"duel": rows["duel"].iloc[:1].astype("int32"), "weights": [weights], "offset": [offset]})


def identify(text: Column, model: Model) -> Column:
    """(lang, score) of each text: a language of the model, ``und`` without a letter, and a confidence from 0 to 1."""
    @F.pandas_udf("lang string, score double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.identify(text) for text in texts], columns=["lang", "score"])

    return identified(text)
