"""Reranks run from what an earlier day saved, without the view history."""

from __future__ import annotations

import os
import shutil

import pytest

from affinity.operators.metrics import exact_auc
from affinity.plans import reranking
from affinity.session import output_root
from affinity.sources.sinks import current_version


@pytest.fixture()
def tables(tmp_path, sf0001):
    return shutil.copytree(sf0001, tmp_path / "tables", copy_function=shutil.copyfile)


def test_missing_part_fails(spark, tables):
    reranking.rerank_from_saved_bundle(spark, str(tables))
    bundle = current_version(spark, output_root(spark, str(tables)), "reference_bundle_20241020")
    shutil.rmtree(f"{bundle}/brand_features".removeprefix("file:"))
    with pytest.raises(FileNotFoundError):
        reranking.rerank_from_saved_bundle(spark, str(tables))


def test_auc_counts_ties_half_and_takes_odd_scores(spark):
    nan, inf = float("nan"), float("inf")
    for scores in ([0.1, 0.2, 0.2, 0.9, 5.0, -3.0], [1.0, 1.0], [None, 0.5, 0.1, 0.5], [nan, 1.0, 0.0, 2.0], [-inf, inf, 0.0, 1.0], [0.3, inf, 0.2]):
        rows = [(s, i % 2) for i, s in enumerate(scores)]
        place = lambda s: (0, 0.0) if s is None else (2, 0.0) if s != s else (1, s)
        pairs = [(place(a), place(b)) for a, x in rows if x for b, y in rows if not y]
        want = sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs)
        assert exact_auc(spark.createDataFrame(rows, "s double, label int"), "s").first().auc == pytest.approx(want)
