"""Document fingerprints that add up: a homomorphic multiset hash.

Every paragraph hashes to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors.  So it does not depend on their order, and
adding or taking out a paragraph adds or subtracts its vector, without the
rest of the text.

The vector has two parts.  The exact part sums 32-bit hash words of whole
paragraphs modulo 2^32; equal multisets of paragraphs have equal sums, others
differ but for chance.  The likeness part counts, for each of 64 hash bits,
the clauses that set it.  Read as signs, two such vectors have a product that
grows with the clauses that both documents share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Seeds of the exact part; each gives two 32-bit words, 256 bits in all.
EXACT_SEEDS = (11, 23, 37, 53)
WORD = 1 << 32

# Where a paragraph is cut into clauses.
CLAUSE_END = r"[\n.,;:!?|]+"

# Bit k and bit k + 32 of a hash, counted side by side in one long.
PAIR = (1 << 32) | 1
PAIRS = 32

# Fingerprint: paragraphs, clauses, exact words, bit counts.
HEAD = 2 + 2 * len(EXACT_SEEDS)


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, x: total + x)


def _hashes(texts: Column, seed: int) -> Column:
    return F.transform(texts, lambda text: F.xxhash64(F.lit(seed), text))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text as an array of longs; null counts as empty.

    An empty text has no paragraphs and a fingerprint of zeros.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    paragraphs = F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, "\n"))
    clauses = _hashes(F.filter(F.transform(F.split(text, CLAUSE_END), lambda c: F.trim(c)), lambda c: c != ""), 0)
    exact = []
    for seed in EXACT_SEEDS:
        hashes = _hashes(paragraphs, seed)
        exact += [_total(F.transform(hashes, lambda h: h.bitwiseAND(F.lit(WORD - 1)))) % WORD,
                  _total(F.transform(hashes, lambda h: F.shiftrightunsigned(h, 32))) % WORD]
    # The clause hashes are bound to a variable, so that they are made once.
    counts = F.flatten(F.transform(F.array(clauses), lambda hashes: F.concat(
        F.array(F.size(hashes).cast("long")),
        F.transform(F.sequence(F.lit(0), F.lit(PAIRS - 1)), lambda k: F.aggregate(
            hashes, F.lit(0).cast("long"),
            lambda n, h: n + F.call_function("shiftrightunsigned", h, k).bitwiseAND(F.lit(PAIR)))))))
    return F.concat(F.array(F.size(paragraphs).cast("long")), F.slice(counts, 1, 1), F.array(*exact),
                    F.slice(counts, 2, PAIRS))


def _combine(a: Column, b: Column, sign: int) -> Column:
    exact = lambda i: (i >= 2) & (i < HEAD)
    both = F.zip_with(a, b, lambda x, y: x + sign * y)
    return F.transform(both, lambda x, i: F.when(exact(i), F.pmod(x, F.lit(WORD))).otherwise(x))


def insert(whole: Column, part: Column) -> Column:
    """Fingerprint after the paragraphs of ``part`` are added."""
    return _combine(whole, part, 1)


def delete(whole: Column, part: Column) -> Column:
    """Fingerprint after the paragraphs of ``part``, all present, are taken out."""
    return _combine(whole, part, -1)


def as_text(prints: Column) -> Column:
    """The fingerprint as hexadecimal text."""
    return F.lower(F.array_join(F.transform(prints, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of clauses in common, 0 to 1, from fingerprints alone:
    |A and B| / |A or B|, weighted by repeats.  Equal fingerprints give 1."""

    def signs(n: Column, pair: Column) -> tuple[Column, Column]:
        return 2 * pair.bitwiseAND(F.lit(WORD - 1)) - n, 2 * F.shiftrightunsigned(pair, 32) - n

    def products(x: Column, y: Column) -> Column:
        (x0, x1), (y0, y1) = signs(F.element_at(a, 2), x), signs(F.element_at(b, 2), y)
        both = [F.struct(p.cast("double").alias("p"), q.cast("double").alias("q")) for p, q in ((x0, y0), (x1, y1))]
        return F.struct(reduce(Column.__add__, [s.p * s.q for s in both]).alias("shared"),
                        reduce(Column.__add__, [s.p * s.p + s.q * s.q for s in both]).alias("sum"))

    zero = F.struct(F.lit(0.0).alias("shared"), F.lit(0.0).alias("sum"))
    share = F.aggregate(F.zip_with(F.slice(a, HEAD + 1, PAIRS), F.slice(b, HEAD + 1, PAIRS), products), zero,
                        lambda total, x: F.struct((total.shared + x.shared).alias("shared"),
                                                  (total["sum"] + x["sum"]).alias("sum")),
                        lambda total: total.shared / F.nullif(total["sum"] - total.shared, F.lit(0.0)))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(share, F.lit(0.0)))))


def fingerprint_documents(documents: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """The documents with the fingerprint of a text column, in place of any
    column of that name.  Every row is kept; an empty table stays empty."""
    return documents.withColumn(name, fingerprint(F.col(text)))
