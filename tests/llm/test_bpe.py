"""Ids and decoded texts against the public tokenizers library."""

import hashlib
import itertools
import json
import os
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from affinity.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PUBLIC = Tokenizer.from_file(PATH)
OWN = bpe.Codec(bpe.read_vocabulary(PATH))


def same(text):
    ids = PUBLIC.encode(text, add_special_tokens=False).ids
    got = OWN.encode(text)
    assert np.frombuffer(got, "<u4").tolist() == ids
    assert OWN.decode(got) == PUBLIC.decode(ids, skip_special_tokens=False)


@settings(max_examples=600, deadline=None)
@given(st.text(st.sampled_from(list("aeinthsor '!.,1²½\n\t  é漢😀<|") + ["\x1c", "\x85", " "]), max_size=60))
def test_any_text(text):
    same(text)


@pytest.mark.parametrize("text", ["", " ", "a  \n b", "<|endoftext|>", "x <|endoftext|> y<|endoftext|><|endoftext|", "I'll don't 's",
                                  "undeinheitberein übekeit ciónjallez", "a" * 5000, "=" * 700 + "ab" * 400, "\0\x7f\xa0\xad", "漢字かな" * 50])
def test_chosen_texts(text):
    same(text)


@pytest.mark.parametrize("text", ["a ", "a  ", " \n ", "x\t \t ", "one  <|endoftext|> two \n "])
def test_white_space_at_the_end(text):
    same(text)


def test_pairs_are_judged_as_merging_does():
    tokens = sorted(OWN.ids, key=hash_of)[:700]
    for a, b in zip(tokens, tokens[1:] + tokens[:1]):
        apart = OWN._joined(OWN.ids[a] + 1, OWN.ids[b] + 1) == bpe._NEVER
        assert apart == (OWN.merge(a + b) == [a, b])


def hash_of(token):
    return hashlib.md5(token).digest()


def test_vocabulary_with_merges_out_of_order():
    """A made-up vocabulary in which a late merge makes part of an early one."""
    vocab = {c: i for i, c in enumerate(["a", "b", "c", "ab", "abc", "bc"])}
    spec = {"model": {"vocab": vocab, "merges": ["ab c", "b c", "a b"]}, "added_tokens": []}
    own = bpe.Codec(json.dumps(spec))
    for word in map("".join, itertools.product("abc", repeat=5)):
        assert own.decode(own.encode(word)) == word
        assert [own.bytes_of[i] for i in np.frombuffer(own.encode(word), "<u4")] == own.merge(word.encode())


def test_time_grows_with_length_only():
    start = time.process_time()
    same("abcdefghij" * 40_000)
    assert time.process_time() - start < 20


def test_columns(spark):
    rows = [("two words", 1), (None, 2), ("", 3), ("two words", 1)]
    df = spark.createDataFrame(rows, "text string, ids int")
    spec = bpe.read_vocabulary(PATH)
    got = df.select("text", bpe.encode(F.col("text"), spec).alias("own")).withColumn("back", bpe.decode(F.col("own"), spec)).collect()
    assert [r.back for r in got] == ["two words", "", "", "two words"]
    assert [r.d.n_tokens for r in df.select(bpe.round_trip(F.col("text"), spec).alias("d")).collect()] == [2, 0, 0, 2]
