"""Quality measures against plain definitions, and the guarantee of chosen cut-offs."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from affinity.llm import quality


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(covered))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "ab", " ", " ", " ", "\n", "\n\n", "é", " ", "\x1c", "#", "|", "\t"]), max_size=80))
def test_measures_match_their_definition(parts):
    text = "".join(parts)
    assert quality.measure(text) == plain(text)
    assert quality.measure(None) == (0, 0, 0, 0, 0)


@pytest.mark.parametrize(("k", "n", "p"), [(0, 10, 0.3), (3, 20, 0.1), (20, 20, 0.5), (7, 400, 0.02)])
def test_binomial_tail(k, n, p):
    assert quality.binomial_tail(k, n, p) == pytest.approx(
        sum(math.comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1)))


def test_a_rule_acts_only_where_labels_prove_it(spark):
    clean, junk = " ".join(f"word{i}" for i in range(30)), " ".join(f"word{i}%%%" for i in range(30))
    rows = [(i, junk if i % 10 == 0 else clean, "en") for i in range(2000)]
    rows += [(5000 + i, junk if i % 10 == 0 else clean, "rare") for i in range(40)]
    rows += [(9000, None, "en"), (9001, "", None), (9002, clean, None), (3, clean, "en"), (None, clean, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 0 if i % 10 == 0 else 1) for i, *_ in rows if i and i < 9000] + [(7, None)],
                                   "doc_id long, quality int")
    got = quality.quality_verdicts(docs, labels).select("doc_id", "lang", "quality.*").collect()
    assert len(got) == len(rows)
    for r in got:
        bad = r.doc_id is not None and r.doc_id % 10 == 0
        assert r.kept == (r.n_words == 30 and not (bad and r.lang == "en"))
        assert r.failed_rules == (["symbol_share"] if bad and r.lang == "en" and r.n_words else [])
    # nothing is proven without labels
    assert all(r[0] for r in quality.quality_verdicts(docs.where("doc_id < 5000"), labels.limit(0))
               .select("quality.kept").collect())
    assert quality.quality_verdicts(docs.limit(0), labels).collect() == []


def test_few_labels_prove_cutoffs_of_all_rules_together(spark):
    rows = [(lang, i >= 40, 0.9 if i < 30 else 0.0, 0.1 * (i % 2), 0.7 if 20 <= i < 40 else 0.0)
            for lang, n in (("a", 300), ("b", 300), ("c", 300), ("d", 200)) for i in range(n)]
    labelled = spark.createDataFrame(rows, "stratum string, good boolean, symbol_share double, repeat_share double, dup_line_share double")
    got = {(r.stratum, r.rule) for r in quality.choose_cutoffs(labelled).collect()}
    assert got == {(lang, rule) for lang in "abc" for rule in ("symbol_share", "dup_line_share")}
