"""Languages of held-out texts. All words are made up for the tests from typical syllables."""

import random

import pytest

from affinity.llm import language
from pyspark.sql import functions as F

SYLLABLES = {"en": "the wh ing th ed ly sh and ou ow", "de": "sch ung ein ich ver ge keit ß ü der", "fr": "eau eux que ai ou é ç tion les un",
             "es": "ción los ñ que ado ó ll el con y", "fi": "kk ää nen ssa yö ll aa inen tt uu"}


def text(code: str, seed: int, words: int) -> str:
    own = random.Random(f"{code}{seed}")
    return " ".join("".join(own.choices(SYLLABLES[code].split(), k=own.randint(1, 3))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text(code, i, 5 + i), code, "x") for code in SYLLABLES for i in range(30)] + [("no language", None, "x"), (None, "en", "x"), ("?!", "de", "x"), ("", "fr", "x")]
    return language.learn(spark.createDataFrame(rows, "text string, lang string, features string"))


def test_held_out_texts(spark, model):
    assert model.families == [["de", "en"], ["es", "fr"], ["fi"]]
    rows = [(text(code, i, 12), code) for code in SYLLABLES for i in range(1000, 1040)]
    got = spark.createDataFrame(rows, "text string, lang string").select("lang", language.identify(F.col("text"), model).alias("l")).collect()
    assert sum(r.lang == r.l.lang for r in got) >= 0.97 * len(got)
    assert all(0 < r.l.score <= 1 for r in got)


def test_odd_texts(model):
    assert [model.identify(t) for t in (None, "", " \n", "12 %!", "\U0001F600")] == [(language.UNKNOWN, 0.0)] * 5
    assert model.identify("SCHEINUNG!! VERKEIT!!")[0] == "de"
    assert model.identify(text("fr", 1, 300_000))[0] == "fr"


def test_few_languages(spark):
    rows = spark.createDataFrame([("un mot", "fr")], "text string, lang string")
    assert language.learn(rows.limit(0)).identify("un mot") == (language.UNKNOWN, 0.0)
    assert language.learn(rows).identify("un mot") == ("fr", 1.0)
