"""Near-duplicate documents by b-bit MinHash.

A document is the set of its five-word shingles.  Documents whose minima agree
in a whole band are candidates.  Of the minima only two mixed bits stay,
packed into a few longs; bit counts of two such signatures, less the agreement
that chance gives, estimate how alike the sets are.  A second signature holds
whether an even or odd number of shingles fell on each of its bits; two sets
differ in at least as many shingles as these signatures do in bits, which rules
out most pairs of short texts just below the threshold.  Pairs that may reach
the threshold are then confirmed on their full sets.

What groups need is to be connected, not every pair in them.  Identical sets
count as one from the start.  In each band's bucket the others are held
against one member first; after that, only pairs from different groups are
looked at, and each of those that may be a link is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.components import connected_components
from roadpulse.session import shared_dir

SHINGLE_WORDS = 5

# Link documents that share at least this percentage of their shingles.
THRESHOLD = 75

# 75 bands of 7 minima: of pairs at the threshold, 2 in 100,000 share no band.
BANDS, ROWS = 75, 7

# Signatures: two bits of the first 512 minima, 32 to a long.
SIGNATURE_LONGS = 16
SLOTS = 32 * SIGNATURE_LONGS
CHANCE = 0.25

# Longs in the signature of even and odd counts.
PARITY_LONGS = 16

# Pairs go on if their estimate is at most this far under the threshold, over
# four standard deviations.
MARGIN = 0.1

# Candidates for each document that are confirmed before groups are known.
FIRST_CHECKS = 2

# Ids are sent to every task up to this number (16 MB); beyond it tables are
# joined by shuffling.
BROADCAST_IDS = 1_000_000

# Bytes of text hashed at once in a task, and minima made at once.
CHUNK_BYTES = 1 << 20
CHUNK_SHINGLES = 4096

# Documents whose minima a task holds at once; packing these takes many times
# their memory.
DOCUMENTS_AT_ONCE = 500

SETS = ("doc_id long, n_shingles long, set_high long, set_low long, bands array<long>, signature array<long>, "
        "parity array<long>")

_random = np.random.default_rng(20_240_601)
_BYTE = _random.integers(1, 1 << 63, 256, np.uint64)
_PLACE = _random.integers(1, 1 << 63, SHINGLE_WORDS, np.uint64) | np.uint64(1)
_FACTOR = _random.integers(1, 1 << 32, BANDS * ROWS, np.uint32) | np.uint32(1)
_SHIFT = _random.integers(0, 1 << 32, BANDS * ROWS, np.uint32)
_BASE = np.uint64(0x9E3779B97F4A7C15)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each word of a UTF-8 text, in order, A to Z in lower case."""
    found, low = [], 0
    while low < len(data):
        high = min(low + CHUNK_BYTES, len(data))
        while high < len(data) and not _SPACE[data[high]]:
            high += 1
        part = data[low:high]
        inside = np.concatenate([[False], ~_SPACE[part], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        if len(starts):
            lengths = ends - starts
            at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            powers = np.cumprod(np.full(lengths.max(), _BASE))
            values = _BYTE[_LOWER[part[inside[1:-1]]]] * powers[at]
            found.append(_mix(np.add.reduceat(values, np.cumsum(lengths) - lengths)))
        low = high
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_set(text: np.ndarray) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.  A text of fewer
    words is one shingle, one without words none."""
    words = word_hashes(text)
    if 0 < len(words) < SHINGLE_WORDS:
        return _mix((words * _PLACE[:len(words)]).sum(keepdims=True) + np.uint64(len(words)))
    count = max(len(words) - SHINGLE_WORDS + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(SHINGLE_WORDS):
        total += words[k:k + count] * _PLACE[k]
    return np.unique(_mix(total))


def _utf8(texts: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each text; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    return (data[a:b] for a, b in zip(bounds[:-1], bounds[1:]))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of every hash function over a set."""
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for low in range(0, len(values), CHUNK_SHINGLES):
        hashed = np.multiply.outer(_FACTOR, values[low:low + CHUNK_SHINGLES]) + _SHIFT[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def parities(shingles: np.ndarray) -> np.ndarray:
    """A bit for each slot: whether an odd number of shingles fell on it."""
    slots = (shingles % np.uint64(64 * PARITY_LONGS)).astype(np.int64)
    odd = np.bincount(slots, minlength=64 * PARITY_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _describe(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    n = len(texts)
    least, sizes, names = np.empty((n, BANDS * ROWS), np.uint32), np.empty(n, np.int64), np.empty((2, n), np.uint64)
    odd = np.empty((n, PARITY_LONGS), np.uint64)
    for i, text in enumerate(_utf8(texts)):
        shingles = shingle_set(text)
        least[i], sizes[i], odd[i] = minima(shingles), len(shingles), parities(shingles)
        names[:, i] = shingles.sum(), _mix(shingles + _BASE).sum()
    place = np.arange(1, ROWS + 1, dtype=np.uint64) * _BASE | np.uint64(1)
    keys = _mix((least.reshape(n, BANDS, ROWS) * place).sum(axis=2, dtype=np.uint64)
                + np.arange(BANDS, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    # The low bits of a minimum follow from those of its shingle, in every
    # slot alike; mixed, they agree by chance in each slot anew.
    bits = (_mix(least[:, :SLOTS].astype(np.uint64)) & np.uint64(3)).reshape(n, SIGNATURE_LONGS, 32)
    packed = (bits << (2 * np.arange(32, dtype=np.uint64))).sum(axis=2, dtype=np.uint64)
    lists = [pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * x.shape[1]),
                                      pa.array(x.ravel().view(np.int64))) for x in (keys, packed, odd)]
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(sizes), *(pa.array(x.view(np.int64)) for x in names), *lists],
        ["doc_id", "n_shingles", "set_high", "set_low", "bands", "signature", "parity"])


def describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets of documents that come as doc_id and text, a few at a time."""
    for batch in batches:
        for low in range(0, len(batch), DOCUMENTS_AT_ONCE):
            part = batch.slice(low, DOCUMENTS_AT_ONCE)
            yield _describe(part.column(0), part.column(1))
    # A worker waits for its next task with little memory.
    pa.default_memory_pool().release_unused()


def describe_sets(documents: DataFrame) -> DataFrame:
    """For each document the size of its set, two hashes that name the set, the
    keys of its bands and its two signatures."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(describe_batches, SETS)


def agreeing(a: Column, b: Column) -> Column:
    """In how many of their slots two signatures agree."""
    total = F.lit(0)
    for k in range(SIGNATURE_LONGS):
        differ = a[k].bitwiseXOR(b[k])
        total = total + F.bit_count(differ.bitwiseOR(F.shiftrightunsigned(differ, 1)).bitwiseAND(
            F.lit(0x5555555555555555)))
    return F.lit(SLOTS) - total


def differing(a: Column, b: Column) -> Column:
    """The least number of shingles that only one of two sets has."""
    return sum((F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(PARITY_LONGS)), F.lit(0))


def may_link(a: str, b: str, threshold: int) -> Column:
    """Whether sizes and signatures of two sets leave a link possible."""
    least = SLOTS * (CHANCE + (1 - CHANCE) * (threshold / 100 - MARGIN))
    x, y = F.col(f"{a}.n"), F.col(f"{b}.n")
    apart = differing(F.col(f"{a}.parity"), F.col(f"{b}.parity"))
    return ((100 * F.least(x, y) >= threshold * F.greatest(x, y))
            & ((100 + threshold) * apart <= (100 - threshold) * (x + y))
            & (agreeing(F.col(f"{a}.signature"), F.col(f"{b}.signature")) >= int(least)))


def _with_small(large: DataFrame, ids: DataFrame, on: str) -> DataFrame:
    """Joins a large table with ids, which are sent to all tasks if few."""
    return large.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, on)


def confirm(pairs: DataFrame, documents: DataFrame, threshold: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets reach the threshold."""
    pairs = pairs.select("a", "b").checkpoint()
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct().checkpoint()
    texts = _with_small(documents.select("doc_id", "text"), ids, "doc_id").checkpoint()
    joined = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
                   .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
                   .select("a", "b", "text_a", "text_b"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(_utf8(batch.column(2)), _utf8(batch.column(3))):
                x, y = shingle_set(x), shingle_set(y)
                union = len(np.union1d(x, y))
                linked.append(100 * (len(x) + len(y) - union) >= threshold * union)
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return joined.mapInArrow(check, "a long, b long")


def link_documents(documents: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Groups of documents that links of at least ``threshold`` percent connect.

    Returns doc_id, n_shingles (size of its set), component_id (least doc_id of
    its group) and kept (whether it is that document), one row for each row of
    the input.

    Null and empty texts have no shingles and stay alone.  Rows with the same
    doc_id are one document, linked by any of its texts.  Rows without doc_id
    are linked with nothing; their component_id is null and they are kept.
    Columns besides doc_id and text are not read.
    """
    shared_dir(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = describe_sets(documents).checkpoint()
    name = ["set_high", "set_low", "n_shingles"]
    some = sets.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    same = some.groupBy(*name).agg(F.min("doc_id").alias("first"))
    # One document for each distinct set takes part in the search.
    firsts = (some.join(same, name).filter(F.col("doc_id") == F.col("first"))
                  .select("doc_id", F.struct(F.col("n_shingles").alias("n"), "signature", "parity").alias("of"), "bands")
                  .checkpoint())
    rows = firsts.select(F.explode("bands").alias("band"), "doc_id")
    # Each band orders ids in its own way, so that pivots vary.
    masked = F.col("doc_id").bitwiseXOR(F.xxhash64("band"))
    shared = (rows.groupBy("band").agg(F.min(masked).alias("low"), F.max(masked).alias("high")).filter("low != high")
                  .select("band", F.col("low").bitwiseXOR(F.xxhash64("band")).alias("pivot")))
    members = rows.join(shared, "band").checkpoint()

    a, b = (firsts.select(F.col("doc_id").alias(x), F.col("of").alias(f"of_{x}")) for x in ("a", "b"))
    best_first = Window.partitionBy("a").orderBy(F.desc("agree"), "b")
    stars = (members.select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).filter("a != b").distinct()
                    .join(a, "a").join(b, "b").filter(may_link("of_a", "of_b", threshold))
                    .select("a", "b", agreeing(F.col("of_a.signature"), F.col("of_b.signature")).alias("agree"))
                    .withColumn("nth", F.row_number().over(best_first)).checkpoint())

    links = confirm(stars.filter(F.col("nth") <= FIRST_CHECKS), documents, threshold).checkpoint()
    groups = connected_components(links).checkpoint()

    def group_of(pairs: DataFrame, column: str) -> DataFrame:
        known = groups.select(F.col("node").alias(column), F.col("component").alias(f"group_{column}"))
        return pairs.join(known, column, "left").withColumn(f"group_{column}", F.coalesce(f"group_{column}", column))

    apart = F.col("group_a") != F.col("group_b")
    ordered = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    with_pivot = group_of(group_of(stars.filter(F.col("nth") > FIRST_CHECKS).select("a", "b"), "a"), "b").filter(apart)

    # Pairs without a pivot: within a bucket, members outside its largest group
    # against all members of other groups.
    grouped = group_of(members.filter("doc_id != pivot").select("band", F.col("doc_id").alias("a")), "a")
    sizes = grouped.groupBy("band", "group_a").agg(F.count(F.lit(1)).alias("n"))
    largest = (sizes.groupBy("band").agg(F.max(F.struct("n", "group_a")).alias("top"), F.count(F.lit(1)).alias("groups"))
                    .filter("groups > 1").select("band", F.col("top.group_a").alias("main")))
    mixed = grouped.join(largest, "band").join(a, "a").checkpoint()
    other = mixed.select("band", F.col("a").alias("b"), F.col("group_a").alias("group_b"), F.col("of_a").alias("of_b"),
                         (F.col("group_a") == F.col("main")).alias("in_main"))
    left = (mixed.filter(F.col("group_a") != F.col("main"))
                 .join(other, (mixed["band"] == other["band"]) & apart & (F.col("in_main") | (F.col("a") < F.col("b")))
                       & may_link("of_a", "of_b", threshold))
                 .select(*ordered).unionByName(with_pivot.select(*ordered)).distinct())
    tested = stars.filter(F.col("nth") <= FIRST_CHECKS).select(*ordered)
    links = links.unionByName(confirm(left.join(tested, ["a", "b"], "left_anti"), documents, threshold)).checkpoint()
    groups = connected_components(links)

    # From distinct sets back to all documents.
    classes = (same.join(groups.withColumnRenamed("node", "first"), "first", "left")
                   .select(*name, F.coalesce("component", "first").alias("component_id")))
    return _component_rows(sets, classes, name)


def _component_rows(sets: DataFrame, classes: DataFrame, name: list[str]) -> DataFrame:
    joined = sets.select("doc_id", *name).join(classes, name, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def keep_one_of_each(documents: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """The documents, all columns, with one document of each group of near
    copies: the one with the least doc_id.

    Rows that repeat both doc_id and text count as copies too, and one stays.
    Documents without shingles or without doc_id all stay.
    """
    groups = link_documents(documents, threshold).select("doc_id", "kept").checkpoint()
    copies = groups.filter(~F.col("kept")).select("doc_id").distinct().checkpoint()
    repeated = groups.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id").checkpoint()
    rows = documents.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("doc_id"))
    rows = _without(rows, copies)
    once = _with_small(rows, repeated, "doc_id").withColumn("text", F.col("document.text")).dropDuplicates(["doc_id", "text"])
    return _without(rows, repeated).select("document.*").unionByName(once.select("document.*"))


def _without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_anti")
