"""Exact ranked search for short texts (items) among all documents, by trees on both sides.

A document's score for an item sums over their common terms: rare terms weigh more, repeats count less
and less, and long documents need more of them. All of it is whole numbers.

Each task puts its documents into a tree whose nodes hold, for each term, the most that any document
below adds to a score. The items stand in a tree whose nodes hold all terms of the items below. Both are
descended together: a pair of nodes is left out with all that stands below when even the sum of its
maxima is under the weakest k-th score of its items so far. No result is lost by that.

Items are taken in blocks of at most ``ITEM_BYTES`` of text (a longer item stands alone), so that what
travels to the tasks is bounded; each block passes over all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from affinity.session import scratch_table

#: Text of a block of items, in bytes. Its terms and postings are held by the driver and every task.
ITEM_BYTES = 16 << 20
#: Numbers in the lowest level of a task's document tree, about.
CELLS = 1 << 21
#: Documents in a leaf of their tree, items in a leaf of theirs, and children of the nodes above.
LEAF_DOCS, LEAF_ITEMS, FAN = 64, 8, 8
#: Term weights stay under 30,000 and a term adds at most a million times that: so many terms sum exactly in a double.
EXACT_TERMS = 300_000
#: Letters and digits stay, A to Z in lower case, as do all bytes of characters beyond ASCII; the rest parts terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, with repeats."""
    return text.encode().translate(_TERM_BYTES).split() if text else []


def search(items: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of each item, of those that score above 0.

    ``items``: item_id, text. ``docs``: doc_id, text. Further columns are ignored. Null and empty texts have no
    terms. Rows of one item_id count as one item with all their terms. Each row of ``docs`` is a document of its
    own, also if its id repeats. Equal scores rank by ascending doc_id, null ids last. No items, no documents or
    no common terms: no rows.
    """
    sized = items.select("item_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
    blocks = max(1, math.ceil((sized.agg(F.sum("size")).first()[0] or 0) / ITEM_BYTES))
    block_of = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_search_block([(r.item_id, r.text) for r in sized.where(block_of == block).collect()], docs, k, items.schema["item_id"].dataType)
             for block in range(blocks)]
    rows = reduce(DataFrame.unionByName, found)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search_block(items: list[tuple], docs: DataFrame, k: int, id_type: T.DataType) -> DataFrame:
    """The best documents of each task for a block of items."""
    schema = T.StructType([T.StructField("item_id", id_type), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    of_item: dict[object, set[bytes]] = {}
    for item, text in items:
        of_item.setdefault(item, set()).update(terms(text))
    # items that have their longest terms in common stand together
    ids = sorted(of_item, key=lambda item: (sorted(of_item[item], key=lambda t: (-len(t), t)), str(item)))
    vocabulary: dict[bytes, int] = {}
    for item in ids:
        for term in sorted(of_item[item]):
            vocabulary.setdefault(term, len(vocabulary))
    if not vocabulary:
        return docs.sparkSession.createDataFrame([], schema)
    counts = count_terms(docs, vocabulary)
    n_docs, n_terms = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(t, 0) + 1))) for t in range(len(vocabulary))], "i8")
    root = item_tree([np.array(sorted(map(vocabulary.get, of_item[item])), "i8") for item in ids], weights)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Best(len(ids), k)
        for batch in batches:
            for docs_below in document_trees(batch, len(vocabulary), n_docs, n_terms):
                descend(root, docs_below, 0, np.arange(len(docs_below.maxima[0])), found)
        items_at, docs_at, scores = found.rows()
        yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i in items_at], to_arrow_type(id_type)), pa.array(docs_at, mask=docs_at == NO_ID), pa.array(scores)],
                                         ["item_id", "doc_id", "score"])

    return counts.where(F.size("terms") > 0).mapInArrow(best, schema)


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts): each document's number of terms, and those of the vocabulary with their occurrences."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, counts = [], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                known, times = np.unique(np.fromiter(filter(lambda i: i is not None, map(vocabulary.get, words)), "i4"), return_counts=True)
                sizes.append(len(words))
                found.append(known)
                counts.append(times.astype("i4"))
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "n", "terms", "counts"])

    return scratch_table(docs.select("doc_id", "text").mapInArrow(counted, "doc_id long, n long, terms array<int>, counts array<int>"), "term_counts")


@dataclass
class Items:
    """A node of the item tree: all terms of the items below, with their weights."""

    members: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    children: list[Items] = field(default_factory=list)
    #: In a leaf: for each term (row) and item (column), the term's weight if the item has it, else 0.
    table: np.ndarray | None = None


def item_tree(terms_of: list[np.ndarray], weights: np.ndarray) -> Items:
    """The tree over items that are given by their sorted term numbers."""
    nodes = []
    for start in range(0, len(terms_of), LEAF_ITEMS):
        group = terms_of[start:start + LEAF_ITEMS]
        union = np.unique(np.concatenate(group))
        table = np.stack([np.isin(union, own) * weights[union] for own in group], axis=1)
        exact = "f8" if len(union) <= EXACT_TERMS else "i8"  # the product of doubles is many times faster
        nodes.append(Items(start + np.arange(len(group)), union, weights[union].astype("f8"), table=table.astype(exact)))
    while len(nodes) > 1:
        groups = [nodes[i:i + FAN] for i in range(0, len(nodes), FAN)]
        nodes = []
        for group in groups:
            union = np.unique(np.concatenate([node.terms for node in group]))
            nodes.append(Items(np.concatenate([node.members for node in group]), union, weights[union].astype("f8"), group))
    return nodes[0]


@dataclass
class Documents:
    """A tree over documents. ``maxima`` holds, from the root level down, each node's largest gain for each term.

    The postings (row, term, gain) stand in the order of rows; a leaf's are those from ``starts[leaf]`` on.
    """

    maxima: list[np.ndarray]
    ids: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    gains: np.ndarray
    starts: np.ndarray
    place: np.ndarray


#: Stands for a null id, which ranks last among equal scores.
NO_ID = np.iinfo("i8").max


def document_trees(batch: pa.RecordBatch, width: int, n_docs: int, n_terms: int) -> Iterator[Documents]:
    """Trees over the documents of a batch; as many documents to each as keep its maxima within ``CELLS`` numbers."""
    ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
    penalty = 10 + 90 * batch.column(1).to_numpy() * n_docs // n_terms
    lists = batch.column(2)
    sizes = np.diff(lists.offsets.to_numpy())
    terms_at, times = lists.flatten().to_numpy(), batch.column(3).flatten().to_numpy().astype("i8")
    gains = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(penalty, sizes))
    ends = np.cumsum(sizes)
    # documents with the same late term, a rare one as a rule, stand together
    order = np.lexsort((penalty, terms_at[ends - 1]))
    step = LEAF_DOCS * max(1, CELLS // width)
    for first in range(0, len(order), step):
        chosen = order[first:first + step]
        own = sizes[chosen]
        starts = np.concatenate([[0], np.cumsum(own)])
        at = np.repeat(ends[chosen] - own - starts[:-1], own) + np.arange(starts[-1])
        rows = np.repeat(np.arange(len(chosen)), own)
        lowest = np.zeros((-(-len(chosen) // LEAF_DOCS), width))
        np.maximum.at(lowest, (rows // LEAF_DOCS, terms_at[at]), gains[at])
        maxima = [lowest]
        while len(maxima[0]) > 1:
            maxima.insert(0, np.maximum.reduceat(maxima[0], np.arange(0, len(maxima[0]), FAN)))
        yield Documents(maxima, ids[chosen], rows, terms_at[at], gains[at], np.append(starts[:-1:LEAF_DOCS], starts[-1]), np.full(width, -1))


class Best:
    """The best documents of each item so far: ``kth`` is the score that a further one has to reach."""

    def __init__(self, items: int, k: int):
        self.k, self.kth = k, np.ones(items, "i8")
        self.scores = [np.empty(0, "i8") for _ in range(items)]
        self.ids = [np.empty(0, "i8") for _ in range(items)]

    def add(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores[item], scores]), np.concatenate([self.ids[item], ids])
        kept = np.lexsort((ids, -scores))[:self.k]
        self.scores[item], self.ids[item] = scores[kept], ids[kept]
        if len(kept) == self.k:
            self.kth[item] = max(1, scores[kept[-1]])

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = [len(ids) for ids in self.ids]
        return np.repeat(np.arange(len(sizes)), sizes), np.concatenate(self.ids), np.concatenate(self.scores)


def descend(items: Items, docs: Documents, level: int, nodes: np.ndarray, found: Best) -> None:
    """Scores what stands below an item node and document nodes of one level, but for pairs whose bound is too low."""
    if not len(items.terms):
        return
    bounds = docs.maxima[level][np.ix_(nodes, items.terms)] @ items.weights
    promising = bounds * (1 + 1e-9) >= found.kth[items.members].min()
    nodes = nodes[promising][np.argsort(-bounds[promising])]
    lowest = level == len(docs.maxima) - 1
    if not len(nodes):
        return
    if lowest and not items.children:
        return _score(items, docs, nodes, found)
    if not lowest:
        below = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
        nodes, level = below[below < len(docs.maxima[level + 1])], level + 1
    for child in items.children or [items]:
        descend(child, docs, level, nodes, found)


def _score(items: Items, docs: Documents, leaves: np.ndarray, found: Best) -> None:
    """Exact scores of all documents in some leaves for the items of a leaf."""
    docs.place[items.terms] = np.arange(len(items.terms))
    for leaf in leaves:
        part = slice(docs.starts[leaf], docs.starts[leaf + 1])
        place, first = docs.place[docs.terms[part]], leaf * LEAF_DOCS
        own = place >= 0
        gains = np.zeros((min(LEAF_DOCS, len(docs.ids) - first), len(items.terms)), items.table.dtype)
        gains[docs.rows[part][own] - first, place[own]] = docs.gains[part][own]
        scores = (gains @ items.table).astype("i8")
        better = scores >= found.kth[items.members]
        for column in np.flatnonzero(better.any(axis=0)):
            rows = np.flatnonzero(better[:, column])
            found.add(items.members[column], docs.ids[first + rows], scores[rows, column])
    docs.place[items.terms] = -1
