"""Sparse feature text: ``index:value`` tokens joined by single spaces, zero-based, ascending.

Inside the job features stay typed (arrays of ``(pos, share)`` structs); text is produced only
where a table or file publishes it, and parsed back with column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A category counts as dominant for a profile when its share reaches this value.
DOMINANT_SHARE = 0.1
# Dominant categories are published as position + 2, on both the user and the brand side.
DOMINANT_SHIFT = 2


def encode_entries(entries: Column, offset: int | Column = 0) -> Column:
    """``pos+offset:share`` tokens of an array of (pos, share) structs, in array order."""
    off = offset if isinstance(offset, Column) else F.lit(offset)
    return F.array_join(
        F.transform(entries, lambda e: F.concat((e["pos"] + off).cast("string"), F.lit(":"),
                                                e["share"].cast("string"))),
        " ")


def dominant_positions(entries: Column, threshold: float = DOMINANT_SHARE,
                       shift: int = DOMINANT_SHIFT) -> Column:
    """Positions (plus ``shift``) whose share is at least ``threshold``, as array<bigint>."""
    return F.transform(F.filter(entries, lambda e: e["share"] >= F.lit(threshold)),
                       lambda e: (e["pos"] + F.lit(shift)).cast("bigint"))


def join_features(user_feat: Column, brand_feat: Column, ismatch: Column, match_index: int) -> Column:
    """User tokens, a space, brand tokens, then `` M:1`` when the profiles share a category."""
    base = F.concat(user_feat, F.lit(" "), brand_feat)
    return F.when(ismatch == 1, F.concat(base, F.lit(f" {match_index}:1"))).otherwise(base)


def parse_tokens(features: Column) -> Column:
    """array<struct<idx:int, txt:string>> of the ``i:v`` tokens, values kept as their text."""
    tokens = F.filter(F.split(features, " "), lambda t: t != F.lit(""))
    return F.transform(tokens, lambda t: F.struct(
        F.split(t, ":").getItem(0).cast("int").alias("idx"),
        F.split(t, ":").getItem(1).alias("txt")))


def parse_features(features: Column) -> Column:
    """map<int, double> of a sparse feature text."""
    return F.map_from_entries(F.transform(parse_tokens(features), lambda e: F.struct(
        e["idx"].alias("key"), e["txt"].cast("double").alias("value"))))


def dense_features(features: Column, width: int) -> Column:
    """array<double> of length ``width`` with zeros for absent indices.

    Tokens are in ascending index order, so the array is the concatenation, per token, of the
    zeros since the previous index and the token's value, padded with zeros to ``width``. The
    work is linear in the width; an index at or past ``width`` yields a longer array, which the
    model rejects.
    """
    entries = parse_tokens(features)
    previous = F.concat(F.array(F.lit(-1)), F.transform(entries, lambda e: e["idx"]))
    pieces = F.zip_with(entries, previous, lambda e, p: F.when(e.isNotNull(), F.concat(
        F.array_repeat(F.lit(0.0), e["idx"] - p - 1), F.array(e["txt"].cast("double")))))
    head = F.flatten(F.filter(pieces, lambda piece: piece.isNotNull()))
    return F.concat(head, F.array_repeat(F.lit(0.0), F.greatest(F.lit(width) - F.size(head), F.lit(0))))
