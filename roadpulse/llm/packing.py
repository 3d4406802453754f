"""Packing documents into fixed-size token sequences by best-fit decreasing.

Every document is encoded and closed with an end id.  Documents longer than a
sequence are first cut into full sequences; what is left over is placed in
decreasing order of length, each piece into the open sequence with the least
room that still holds it.  A segment tree over the room left finds it.

A task packs the documents it reads, a block of tokens at a time, so texts are
never shuffled and memory is bounded by the block and the longest document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tokens import END_OF_DOCUMENT, encode_texts, read_vocabulary

SEQUENCE_TOKENS = 1024

# Tokens packed together in a task: 8 MB of ids.
BLOCK_TOKENS = 1 << 21

# Sequences handed back to Spark at a time: 4 MB of ids.
SEQUENCES_PER_BATCH = 1024

SEQUENCES = ("sequence_id long, tokens array<int>, "
             "pieces array<struct<doc_id: long, start: long, length: long, offset: long, doc_tokens: long>>")


class OpenSequences:
    """Open sequences by the room they have left, with a segment tree whose
    nodes count the sequences below them."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Removes and returns the tightest sequence with at least ``length``
        left, and its room; None if there is none."""
        node = length + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.open[room].pop(), room


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Places pieces of 1 to ``capacity`` tokens: the sequence and the offset of
    each, and the number of sequences."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, used = OpenSequences(capacity), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = tree.take(length)
        if found is None:
            found, used = (used, capacity), used + 1
        sequence[piece], offset[piece] = found[0], capacity - found[1]
        if found[1] > length:
            tree.put(found[0], found[1] - length)
    return sequence, offset, used


def pack_block(doc_ids: list, documents: list[np.ndarray], capacity: int, first_id: int) -> Iterator[pa.RecordBatch]:
    """Packs the encoded documents of one block; sequence ids count up from
    ``first_id``."""
    doc_tokens = np.array([len(d) for d in documents], np.int64)
    ids = np.concatenate(documents)
    doc_at = np.cumsum(doc_tokens) - doc_tokens
    full, rest = doc_tokens // capacity, doc_tokens % capacity
    # Full sequences, then one remainder for each document that has one.
    whole = np.repeat(np.arange(len(documents)), full)
    nth = np.arange(len(whole)) - np.repeat(np.cumsum(full) - full, full)
    part = np.flatnonzero(rest)
    placed, offset, used = best_fit(rest[part], capacity)
    doc = np.concatenate([whole, part])
    start = np.concatenate([nth * capacity, full[part] * capacity])
    length = np.concatenate([np.full(len(whole), capacity), rest[part]])
    sequence = np.concatenate([np.arange(len(whole)), placed + len(whole)])
    offset = np.concatenate([np.zeros(len(whole), np.int64), offset])

    order = np.lexsort((offset, sequence))
    doc, start, length, sequence, offset = (x[order] for x in (doc, start, length, sequence, offset))
    bounds = np.searchsorted(sequence, np.arange(len(whole) + used + 1))
    id_column = pa.array(doc_ids, pa.int64())
    for low in range(0, len(bounds) - 1, SEQUENCES_PER_BATCH):
        edges = bounds[low:low + SEQUENCES_PER_BATCH + 1]
        own = slice(edges[0], edges[-1])
        source = (doc_at[doc[own]] + start[own]).tolist()
        tokens = np.concatenate([ids[a:a + n] for a, n in zip(source, length[own].tolist())])
        ends = np.concatenate([[0], np.cumsum(length[own])])
        pieces = pa.StructArray.from_arrays(
            [id_column.take(pa.array(doc[own])), pa.array(start[own]), pa.array(length[own]),
             pa.array(offset[own]), pa.array(doc_tokens[doc[own]])],
            ["doc_id", "start", "length", "offset", "doc_tokens"])
        yield pa.RecordBatch.from_arrays(
            [pa.array(first_id + low + np.arange(len(edges) - 1)),
             pa.ListArray.from_arrays(pa.array(ends[edges - edges[0]], pa.int32()), pa.array(tokens)),
             pa.ListArray.from_arrays(pa.array(edges - edges[0], pa.int32()), pieces)],
            ["sequence_id", "tokens", "pieces"])


def pack_batches(batches: Iterator[pa.RecordBatch], ranks: bytes, capacity: int = SEQUENCE_TOKENS,
                 block_tokens: int = BLOCK_TOKENS, next_id: int = 0) -> Iterator[pa.RecordBatch]:
    """Packs documents that come as doc_id and text, one block after the other."""
    doc_ids, block, size = [], [], 0

    def flush():
        nonlocal next_id, doc_ids, block, size
        for batch in pack_block(doc_ids, block, capacity, next_id):
            yield batch
            last = batch.column(0)[-1].as_py()
        next_id, doc_ids, block, size = last + 1, [], [], 0
        # What Arrow keeps for later would stay with the worker when its task has ended.
        pa.default_memory_pool().release_unused()

    for batch in batches:
        for doc_id, ids in zip(batch.column(0).to_pylist(), encode_texts(ranks, batch.column(1), (END_OF_DOCUMENT,))):
            doc_ids.append(doc_id)
            block.append(ids)
            size += len(ids)
            if size >= block_tokens:
                yield from flush()
    if block:
        yield from flush()


def pack_documents(documents: DataFrame, vocabulary: str | None = None,
                   capacity: int = SEQUENCE_TOKENS, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Sequences of at most ``capacity`` tokens that hold every token of every
    document exactly once.

    Returns sequence_id, tokens, and the pieces in it: doc_id, start (tokens of
    the document before the piece), length, offset in the sequence, and
    doc_tokens (length of the whole document, its end id included).

    Null and empty texts are documents of the end id alone.  Repeated rows are
    packed each.  Null ids stay null.  Columns besides doc_id and text are not
    read.  An empty table gives no sequences.
    """
    ranks = read_vocabulary(vocabulary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return pack_batches(batches, ranks, capacity, block_tokens, TaskContext.get().partitionId() << 33)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, SEQUENCES)


def piece_checksums(sequences: DataFrame) -> DataFrame:
    """One row for each piece of packed sequences, with the CRC-32 of its ids
    as little-endian 32-bit numbers, to compare with the source documents."""
    import zlib

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence_id, tokens, pieces = batch.columns
            rows = pieces.flatten()
            per_sequence = np.diff(pieces.offsets.to_numpy())
            doc_id, start, length, offset, doc_tokens = rows.flatten()
            at = np.repeat(tokens.offsets.to_numpy()[:-1], per_sequence) + offset.to_numpy()
            ids = memoryview(np.ascontiguousarray(tokens.values.to_numpy(), "<i4")).cast("B")
            crc = [zlib.crc32(ids[4 * a:4 * (a + n)]) for a, n in zip(at.tolist(), length.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [doc_id, start, length, pa.array(crc, pa.int64()), doc_tokens,
                 pa.array(np.repeat(sequence_id.to_numpy(), per_sequence)), offset],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return sequences.mapInArrow(
        sums, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
