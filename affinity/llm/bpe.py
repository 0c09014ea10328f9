"""Byte-pair encoding by dynamic programming over prefixes, exact to the id, and decoding.

A sequence of tokens is what BPE makes of a word if and only if each adjacent pair is what BPE makes
of the two tokens' bytes. So each prefix of a word has one encoding, which is known by its last
token: an automaton names all tokens that end at a byte, and the right one is compatible with the
last token of the prefix before it. The ids follow from the back-pointers.

The vocabulary file is read once on the driver and travels with the task; files need not exist on
the executors.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How byte-level BPE splits a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Only where a space stands behind white space, and before more of it or the end, can a word's start depend on more than the word.
_SPACES = re.compile(r"\s (?:\s|\Z)")
#: About the most entries of each cache; a full one starts anew.
CACHE = 300_000
#: Parts the words that pass through the automaton together; bytes end at 255.
_GAP = chr(256)
#: Stands for a word's start where a last token is asked for, and the base in which two tokens make one number.
_START, _PAIR = (1 << 32) - 1, 1 << 32
#: Rank of a merge that never comes.
_NEVER = 1 << 60


@lru_cache(maxsize=1)
def _byte_of() -> dict[str, int]:
    """The printable character that vocabulary files write for each byte."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec:
    """Encodes and decodes texts with the vocabulary and merges of a byte-level BPE file (its JSON text).

    A smaller ``cache`` (entries of each cache) saves memory and costs time.
    """

    def __init__(self, spec: str, cache: int = CACHE):
        self.cache = cache
        tables = json.loads(spec)

        def to_bytes(token: str) -> bytes:
            return bytes(map(_byte_of().__getitem__, token))

        self.ids = {to_bytes(token): i for token, i in tables["model"]["vocab"].items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in tables["model"]["merges"]]
        self.ranks = {(to_bytes(a), to_bytes(b)): rank for rank, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in tables["added_tokens"]}
        self.marks = re.compile("(" + "|".join(sorted(map(re.escape, self.special), key=len, reverse=True)) + ")") if self.special else None
        self.bytes_of = {i: token for token, i in self.ids.items()} | {i: s.encode() for s, i in self.special.items()}
        self._trace_merges()
        self.tokens = ahocorasick.Automaton()
        # the automaton looks for a byte in the order in which bytes were added, so the commonest come first
        common = Counter(token[j:j + 1] for token in self.ids for j in range(len(token)))
        for token, i in sorted(self.ids.items(), key=lambda entry: -common[entry[0]]):
            if i + 1 not in self.never:
                self.tokens.add_word(token.decode("latin-1"), (len(token), i + 1))
        self.tokens.make_automaton()
        self.packed = {i + 1: np.array([i], "<u4").tobytes() for i in self.ids.values()}
        self.lengths = {i + 1: len(token) for token, i in self.ids.items()}
        self.fit: set[int] = set()
        self.unfit: set[int] = set()
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def _trace_merges(self) -> None:
        """For each token, what stands at its left and right edge as it is merged, each with the rank of the merge that ends it.

        ``never`` gets the tokens that other merges always forestall.
        That settles which tokens may stand side by side, if every merge ranks behind those that made its parts and
        no token is made in two ways, as training leaves them. Otherwise nothing is traced, and pairs are merged anew.
        """
        made = {a + b: rank for (a, b), rank in self.ranks.items()}
        self.left, self.right, self.joins, self.never = {}, {}, {}, set()
        if len(made) < len(self.ranks) or any(max(made.get(a, -1), made.get(b, -1)) > rank for (a, b), rank in self.ranks.items()):
            return
        for token, i in self.ids.items():
            if token not in made:
                self.left[i + 1] = self.right[i + 1] = [(i + 1, _NEVER)]
        for (a, b), rank in self.ranks.items():
            x, y, token = (self.ids[part] + 1 for part in (a, b, a + b))
            self.joins[x * _PAIR + y] = rank
            if x in self.never or y in self.never or self._joined(x, y) != rank:
                self.never.add(token)
            self.left[token] = [*self.left[x][:-1], (x, rank), (token, _NEVER)]
            self.right[token] = [*self.right[y][:-1], (y, rank), (token, _NEVER)]

    def _joined(self, x: int, y: int) -> int:
        """Rank of the merge that joins two neighbours while their own merges run. Of equal ranks, the leftmost comes first."""
        joins, left, right = self.joins, iter(self.right[x]), iter(self.left[y])
        (a, end_a), (b, end_b) = next(left), next(right)
        while True:
            rank = joins.get(a * _PAIR + b, _NEVER)
            if rank < end_a and rank <= end_b or end_a == end_b == _NEVER:
                return rank
            if end_a <= end_b:
                a, end_a = next(left)
            else:
                b, end_b = next(right)

    def merge(self, word: bytes) -> list[bytes]:
        """Plain BPE: the merge of lowest rank first, leftmost first. For short words, to test pairs."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, 1 << 60), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _compatible(self, pair: int) -> bool:
        """Whether BPE leaves the bytes of two tokens as these two; a single token counts as after a word's start."""
        before, token = divmod(pair, _PAIR)
        if self.left:
            fits = before == _START or self._joined(before, token) == _NEVER
        else:
            tokens = [self.bytes_of[x - 1] for x in (before, token) if x != _START]
            fits = self.merge(b"".join(tokens)) == tokens
        (self.fit if fits else self.unfit).add(pair)
        return fits

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words of the split, as little-endian unsigned 32-bit integers.

        All words pass through the automaton as one string, parted by a sign that no token has.
        ``last`` holds, for each place, the last token of the word's prefix that ends there, plus one.
        """
        as_bytes = [w.encode().decode("latin-1") for w in words]
        line = _GAP + _GAP.join(as_bytes)
        last = [0] * len(line)
        at, starts = 0, []
        for word in as_bytes:
            starts.append(at)
            last[at] = _START
            at += len(word) + 1
        fit, unfit = self.fit, self.unfit
        for end, (length, token) in self.tokens.iter(line):
            if not last[end] and (before := last[end - length]):
                pair = before * _PAIR + token
                if pair in fit or pair not in unfit and self._compatible(pair):
                    last[end] = token
        packed, lengths, out = self.packed, self.lengths, []
        for start, word in zip(starts, as_bytes):
            end, ids = start + len(word), []
            while end > start:
                token = last[end]
                ids.append(packed[token])
                end -= lengths[token]
            out.append(b"".join(reversed(ids)))
        return out

    def _encode_pieces(self, pieces: list[list[str]]) -> list[bytes]:
        """Ids of texts that are given as words of the split."""
        words = self.words
        new = list({w for piece in pieces for w in piece}.difference(words))
        words.update(zip(new, self.encode_words(new)))
        return [b"".join(map(words.__getitem__, piece)) for piece in pieces]

    def _encode_plain(self, text: str) -> bytes:
        for kept in (self.words, self.chunks, self.fit, self.unfit):
            if len(kept) > self.cache:
                kept.clear()
        if _SPACES.search(text):
            return self._encode_pieces([SPLIT.findall(text)])[0]
        first, *rest = text.split(" ")  # a space belongs to what follows it
        new = set(rest).difference(self.chunks)
        alone = [c for c in new if c.isalpha()]  # one word each, seldom seen again: kept once only
        self.chunks.update(zip(alone, self.encode_words([" " + c for c in alone])))
        mixed = [c for c in new if not c.isalpha()]
        self.chunks.update(zip(mixed, self._encode_pieces([SPLIT.findall(" " + c) for c in mixed])))
        return self._encode_pieces([SPLIT.findall(first)])[0] + b"".join(map(self.chunks.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian unsigned 32-bit integers; special tokens' strings are those tokens."""
        if self.marks is None or not any(map(text.__contains__, self.special)):
            return self._encode_plain(text)
        return b"".join(np.array([self.special[part]], "<u4").tobytes() if part in self.special else self._encode_plain(part)
                        for part in self.marks.split(text) if part)

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec(spec: str, cache: int = CACHE) -> Codec:
    """The codec of a file's text, built once in each worker."""
    return Codec(spec, cache)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(text: Column, vocabulary: str) -> Column:
    """Ids of each text as binary, four bytes an id, little-endian. Null texts are empty."""
    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        own = codec(vocabulary)
        return pd.Series([own.encode(t or "") for t in texts], dtype="object")

    return encoded(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """The text of each binary column of ids; null for null."""
    @F.pandas_udf("string")
    def decoded(column: pd.Series) -> pd.Series:
        own = codec(vocabulary)
        return pd.Series([None if x is None else own.decode(x) for x in column], dtype="object")

    return decoded(ids)


def encode_and_check(text: Column, vocabulary: str, cache: int = CACHE) -> Column:
    """(n_tokens, ids, intact) of each text; ``intact`` says whether the ids decode to the text."""
    @F.pandas_udf("n_tokens long, ids binary, intact boolean")
    def checked(texts: pd.Series) -> pd.DataFrame:
        own, rows = codec(vocabulary, cache), []
        for t in texts:
            ids = own.encode(t or "")
            rows.append((len(ids) // 4, ids, own.decode(ids) == (t or "")))
        return pd.DataFrame(rows, columns=["n_tokens", "ids", "intact"])

    return checked(text)


def round_trip(text: Column, vocabulary: str) -> Column:
    """(n_tokens, ids_sha256, decoded_sha256) of each text: digests of its ids and of what they decode to."""
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        own, rows = codec(vocabulary), []
        for t in texts:
            ids = own.encode(t or "")
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(own.decode(ids).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)
