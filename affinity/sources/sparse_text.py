"""Sparse example files: one ``[label] i:v i:v ...`` line per example, zero-based indices.

Spark's libsvm reader expects one-based indices and a label on every line, so these files are
read with the text source and parsed with column expressions instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators.examples import example_lines


def write_examples(examples: DataFrame, path: str) -> str:
    """One text folder per split (``split=train`` etc.), in a new folder."""
    lines = example_lines(examples)
    writer = lines.write
    if "split" in lines.columns:
        writer = writer.partitionBy("split")
    writer.text(path)
    return path


def parse_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """(label int, features map<int,double>); label is NULL when the first token has no ':'."""
    tokens = F.filter(F.split(F.col(column), " "), lambda t: t != F.lit(""))
    has_label = ~F.element_at(tokens, 1).contains(":")
    label = F.when(has_label, F.element_at(tokens, 1).cast("int"))
    pairs = F.when(has_label, F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))).otherwise(tokens)
    features = F.map_from_entries(F.transform(pairs, lambda t: F.struct(
        F.split(t, ":").getItem(0).cast("int").alias("key"),
        F.split(t, ":").getItem(1).cast("double").alias("value"))))
    return lines.select(label.alias("label"), features.alias("features"))


def read_examples(spark: SparkSession, path: str) -> DataFrame:
    return parse_lines(spark.read.text(path))


def encode_map(features: F.Column, match_index: int | None = None) -> F.Column:
    """Re-encodes a parsed map in ascending index order (``i:v``, value as shortest decimal).

    Shares print as doubles (``1.0``) while the match flag prints as ``1``; give ``match_index``
    to reproduce the flag's token exactly.
    """
    entries = F.sort_array(F.map_entries(features))

    def value(e: F.Column) -> F.Column:
        text = e["value"].cast("string")
        if match_index is None:
            return text
        return F.when(e["key"] == F.lit(match_index), F.lit("1")).otherwise(text)

    return F.array_join(F.transform(entries, lambda e: F.concat(e["key"].cast("string"), F.lit(":"), value(e))), " ")
