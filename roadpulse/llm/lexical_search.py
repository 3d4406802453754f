"""Ranked search for benchmark items in documents by the terms they share.

Of each document only the terms that some item has are kept, most frequent
first.  Sorted, such term vectors form a tree in which documents share the path
of their common beginning.  Every node knows how often each term occurs at most
in a document below it, and the least length norm there, which bounds the scores
below.  An item walks the tree depth first, best branch first, and leaves out
branches that cannot reach its best documents so far.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.words import DIGITS, LETTERS, pieces, word_bytes
from roadpulse.session import shared_dir

# Documents returned for each item.
TOP = 50

# Items searched for in one pass; their terms travel to all tasks.  More items
# take more passes.
ITEMS_AT_ONCE = 2_000

# Documents in one tree, and below a node that is not split further.
TREE_DOCUMENTS = 16_384
LEAF_DOCUMENTS = 64

# Documents searched first, about; the scores they reach spare the others work.
FIRST_DOCUMENTS = 16_384

VECTOR = "doc_id long, n long, terms array<int>, counts array<int>"
FOUND = "item_id long, doc_id long, score long"


@dataclass
class Node:
    """Documents first to last (excluded) of the sorted ones; their vectors agree
    in the first ``depth`` terms."""

    first: int
    last: int
    depth: int
    children: list[int] = field(default_factory=list)


class DocumentTree:
    """Documents with length norms, and their terms and counts from ``starts`` on.
    Terms are numbered from the most frequent on and in this order."""

    def __init__(self, doc_ids: np.ndarray, norms: np.ndarray, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        self.known, terms = np.unique(terms, return_inverse=True)
        data = terms.astype(">i4").tobytes()
        keys = [data[4 * a:4 * b] for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
        order = np.array(sorted(range(len(keys)), key=keys.__getitem__), np.int64)
        lengths = np.diff(starts)[order]
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        take = np.repeat(starts[:-1][order] - self.starts[:-1], lengths) + np.arange(self.starts[-1])
        self.doc_ids, self.norms, self.terms, self.counts = doc_ids[order], norms[order], terms[take], counts[take]
        self.nodes = [Node(0, len(order), 0)]
        self._grow([keys[i] for i in order])
        self._bound()

    def _grow(self, keys: list[bytes]) -> None:
        """Splits nodes, parents before their children, where the paths part."""
        for node in self.nodes:  # grows meanwhile
            low, high = keys[node.first], keys[node.last - 1]
            if node.last - node.first <= LEAF_DOCUMENTS or low == high:
                continue
            at = 4 * node.depth
            while low[at:at + 4] == high[at:at + 4]:
                at += 4
            heads = [key[at:at + 4] for key in keys[node.first:node.last]]
            cuts = [node.first + i for i in range(1, len(heads)) if heads[i] != heads[i - 1]] + [node.last]
            start = node.first
            for cut, following in zip(cuts, [*cuts[1:], None]):
                # Neighbours with few documents share a child.
                if following is None or following - start > LEAF_DOCUMENTS:
                    node.children.append(len(self.nodes))
                    self.nodes.append(Node(start, cut, at // 4))
                    start = cut

    def _bound(self) -> None:
        """For each node the greatest count of every term and the least norm."""
        self.most = np.zeros((len(self.nodes), len(self.known)), np.int32)
        self.least = np.zeros(len(self.nodes), np.int64)
        for number in reversed(range(len(self.nodes))):  # children before their parent
            node = self.nodes[number]
            if node.children:
                self.most[number] = self.most[node.children].max(0)
            else:
                part = slice(self.starts[node.first], self.starts[node.last])
                np.maximum.at(self.most[number], self.terms[part], self.counts[part])
            self.least[number] = self.norms[node.first:node.last].min()

    def search(self, terms: np.ndarray, weights: np.ndarray, top: int, floor: int) -> list[tuple[int, int]]:
        """The best (score, -doc_id) of at least ``floor``, at most ``top``."""
        here = np.isin(terms, self.known)
        columns, weights = np.searchsorted(self.known, terms[here]), weights[here]
        bounds = (weights * saturated(self.most[:, columns], self.least[:, None])).sum(1)
        weight_of = np.zeros(len(self.known), np.int64)
        weight_of[columns] = weights
        best: list[tuple[int, int]] = []
        stack = [0]
        while stack:
            number = stack.pop()
            node = self.nodes[number]
            if bounds[number] < floor:
                continue
            if node.children:
                stack += sorted(node.children, key=bounds.__getitem__)
                continue
            part = slice(self.starts[node.first], self.starts[node.last])
            wanted = np.flatnonzero(weight_of[self.terms[part]])
            owner = np.searchsorted(self.starts, wanted + part.start, "right") - 1
            parts = weight_of[self.terms[part][wanted]] * saturated(self.counts[part][wanted], self.norms[owner])
            scores = np.zeros(node.last - node.first, np.int64)
            np.add.at(scores, owner - node.first, parts)
            for i in np.flatnonzero(scores >= floor):
                entry = (int(scores[i]), -int(self.doc_ids[node.first + i]))
                if len(best) < top:
                    heapq.heappush(best, entry)
                else:
                    heapq.heappushpop(best, entry)
            if len(best) == top:
                floor = max(floor, best[0][0])
        return best


def saturated(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What a term's occurrences are worth: more for more, less in long documents."""
    counts = counts.astype(np.int64)
    return 1_000_000_000 * counts // np.maximum(1000 * counts + 20 * norms, 1)


def term_vectors(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (terms in the whole text) and, of the terms in the vocabulary,
    their numbers and counts.  Documents without any term are left out."""
    table = word_bytes(LETTERS + DIGITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows = batch.column(1), []
            for row, doc_id in enumerate(batch.column(0).to_pylist()):
                n, counts = 0, Counter()
                for words in pieces(texts[row].as_py(), table):
                    n += len(words)
                    counts.update(filter(vocabulary.__contains__, words))
                if n:
                    rows.append((doc_id, n, [vocabulary[t] for t in counts], list(counts.values())))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())))],
                ["doc_id", "n", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(count, VECTOR)


def item_terms(benchmark: DataFrame) -> dict[int, set[bytes]]:
    """The terms of each item; rows with the same item_id make up one item."""
    table = word_bytes(LETTERS + DIGITS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [list({w for words in pieces(text, table) for w in words}) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.list_(pa.binary()))], ["item_id", "terms"])

    items: dict[int, set[bytes]] = {}
    texts = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string").cast("binary"))
    for row in texts.mapInArrow(cut, "item_id long, terms array<binary>").collect():
        items.setdefault(row.item_id, set()).update(map(bytes, row.terms))
    return items


def search_trees(vectors: DataFrame, order: np.ndarray, documents: int, terms: int,
                 items: list[tuple[int, np.ndarray, np.ndarray]], floors: dict[int, int], top: int) -> DataFrame:
    """item_id, doc_id and score of each tree's best documents for each item that
    reach the item's floor.  ``order`` numbers the terms from the most frequent on;
    items hold such numbers, ascending, and weights."""

    def search(block: pa.Table) -> pa.RecordBatch:
        block = block.combine_chunks()
        lengths = pc.list_value_length(block["terms"]).to_numpy().astype(np.int64)
        starts = np.concatenate([[0], np.cumsum(lengths)])
        flat = lambda name: block[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        numbers = order[flat("terms")]
        sort = np.lexsort((numbers, np.repeat(np.arange(len(lengths)), lengths)))
        norms = 50 + 50 * block["n"].to_numpy() * documents // terms
        tree = DocumentTree(block["doc_id"].to_numpy(), norms, starts, numbers[sort], flat("counts")[sort])
        found = [(item, -doc, score) for item, wanted, weights in items
                 for score, doc in tree.search(wanted, weights, top, max(floors.get(item, 0), 1))]
        columns = list(zip(*found)) or [()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= TREE_DOCUMENTS:
                yield search(pa.Table.from_batches(waiting))
                waiting = []
        if sum(b.num_rows for b in waiting):
            yield search(pa.Table.from_batches(waiting))

    return vectors.mapInArrow(blocks, FOUND)


def best_documents(found: DataFrame, top: int) -> DataFrame:
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)


def rank_documents(documents: DataFrame, benchmark: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents with the highest scores for each item of the benchmark.

    Returns item_id, rank (from 1), doc_id and score, a whole number above 0;
    equal scores rank by doc_id.  A term weighs the more the fewer documents hold
    it, its occurrences count less and less, and less in long documents.

    Null and empty texts have no terms: such items find nothing, such documents
    are never found.  Repeated documents are ranked each; an item's repeated terms
    count once.  Empty tables give no rows.  Other columns are not read.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    passes = -(-benchmark.select("item_id").distinct().count() // ITEMS_AT_ONCE)
    results = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for number in range(passes):
        part = benchmark.filter(F.pmod(F.xxhash64(F.col("item_id").cast("long")), F.lit(passes)) == number)
        results = results.unionByName(_search_items(spark, documents, item_terms(part), top))
    return results


def _search_items(spark: SparkSession, documents: DataFrame, items: dict[int, set[bytes]], top: int) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    vectors = term_vectors(documents, vocabulary).checkpoint()
    size = vectors.agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row.term] = row["count"]
    order = np.empty(len(vocabulary), np.int64)
    order[np.argsort(-holding, kind="stable")] = np.arange(len(vocabulary))
    weight = np.floor(1000 * np.log((2 * size.documents + 2) / (2 * holding + 1))).astype(np.int64)
    wanted = []
    for item, terms in items.items():
        numbers = np.array([vocabulary[t] for t in terms], np.int64)
        numbers = numbers[np.argsort(order[numbers])]
        wanted.append((item, order[numbers], weight[numbers]))

    search = lambda rows, floors: best_documents(
        search_trees(rows, order, size.documents, size.terms or 1, wanted, floors, top), top)
    # What some documents reach, the best of all reach too.
    place = F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5
    first = search(vectors.filter(place * size.documents <= FIRST_DOCUMENTS), {})
    floors = {row.item_id: row.score for row in first.filter(F.col("rank") == top).collect()}
    return search(vectors, floors).select("item_id", "rank", "doc_id", "score")
