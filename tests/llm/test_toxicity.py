"""Folding of disguises, exceptions, and a lexicon learned from a planted signal. The abuse is made up for the test."""

import random

import pytest

from affinity.llm import toxicity

MODEL = toxicity.Model(((" idiot ", 5.0), (" ciown ", 4.0), (" grumpf", 6.0)), 2.0, -1.0)


@pytest.mark.parametrize("text", ["You idiot", "1d10t!", "ID1OT", "іdіоt", "ïdíöt", "x\nidiot.", "$$$ idi0t &&&", "Grümpfling", "idio7"])
def test_disguises_are_found(text):
    assert MODEL.score(text) > 0.9


@pytest.mark.parametrize("text", [None, "", " \n", "idiotic", "a clown fish", "the CLOWN  fish swims", "year 1010", "ungrumpf", "漢字"])
def test_harmless_texts(text):
    assert MODEL.score(text) < 0.1


def test_an_exception_excuses_only_its_own_words():
    assert MODEL.score("a clown fish, you clown") > 0.9
    assert MODEL.score("word " * 100_000 + "idiot") < MODEL.score("word " * 100 + "idiot")


def test_learned_lexicon_on_held_out_rows(spark):
    rng = random.Random(1)
    words = ["".join(rng.choice("bdfgmnprst") + rng.choice("aeou") for _ in range(rng.choice([2, 3, 4]))) for _ in range(3000)]
    rows = []
    for i in range(1600):
        text = rng.choices(words, k=rng.choice([15, 60, 300]))
        toxic = int(i % 6 == 0)
        for _ in range(toxic * (1 + len(text) // 40)):
            text[rng.randrange(len(text))] = rng.choice(["vexxor", "zumpkin", "kwarkol" + rng.choice(words)])
        rows.append((" ".join(text), toxic))
    rows += [(None, 0), ("", None), (rows[0][0], 1)]
    train = spark.createDataFrame(rows[:1200] + rows[1600:], "text string, toxic int")
    model = toxicity.learn(train)
    right = [(model.score(t) >= 0.3) == bool(y) for t, y in rows[1200:1600]]
    assert sum(right) >= 0.98 * len(right)
    assert toxicity.learn(train.limit(0)).score("vexxor") < 0.3
    got = train.select(toxicity.score(train["text"], model).alias("s")).collect()
    assert len(got) == len(rows) - 400 and all(0 <= r.s <= 1 for r in got)
