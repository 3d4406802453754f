"""How far the sources of a language differ in the terms they use.

Each partition counts the terms of every source and turns the counts into stripes:
for every language and term, how many documents hold it and how often each source
has it.  Stripes leave the task when they grow large and are merged by term.  From the merged stripes of
the terms that a language uses often enough come two reports: how far each
source is from every other one, and the terms that set a source apart.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.words import LETTERS, pieces, word_bytes
from roadpulse.session import shared_dir

# Documents of its language that must hold a term.
LEAST_DOCUMENTS = 10

# Terms reported for each source.
TOP_TERMS = 10

# Added to every count, so that no share is zero; shares are parts of a billion.
SMOOTHING = 2
WHOLE = 1_000_000_000

# Counts a task keeps, about 100 MB, before it hands its stripes over.
COUNTS_IN_MEMORY = 400_000

# Stands for the document itself; no term is empty.
DOCUMENT = b""

STRIPE = "lang string, term string, docs long, sources array<struct<source: string, n: long>>"


def _stripes_of(lang: str, sources: dict[str, tuple[Counter, Counter]]) -> pa.RecordBatch:
    """The stripes of a language from two counters for each source: documents that
    hold a term and its occurrences, with the same terms in the same order."""
    sizes = [len(docs) for docs, _ in sources.values()]
    terms: dict[bytes, int] = {}
    at = np.fromiter((terms.setdefault(t, len(terms)) for docs, _ in sources.values() for t in docs), np.int64, sum(sizes))
    docs, n = (np.fromiter(chain.from_iterable(pair[k].values() for pair in sources.values()), np.int64, len(at)) for k in (0, 1))
    order = np.argsort(at, kind="stable")
    starts = np.searchsorted(at[order], np.arange(len(terms) + 1))
    names = pa.array(list(sources), pa.string()).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)[order]))
    parts = pa.StructArray.from_arrays([names, pa.array(n[order])], ["source", "n"])
    return pa.RecordBatch.from_arrays(
        [pa.repeat(lang, len(terms)), pa.array(list(terms), pa.binary()).cast(pa.string()),
         pa.array(np.add.reduceat(docs[order], starts[:-1])), pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), parts)],
        ["lang", "term", "docs", "sources"])


def fold_stripes(documents: DataFrame, counts_in_memory: int = COUNTS_IN_MEMORY) -> DataFrame:
    """Stripes of lang, term, docs and sources (how often each source has the
    term), one or more for each term and partition.

    Null text, lang and source are empty.  Every document also counts once for
    the empty term, 0 times, so that sources without any term are known.
    """
    table = word_bytes(LETTERS)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, dict[str, tuple[Counter, Counter]]] = {}
        kept = 0
        for batch in batches:
            texts = batch.column(0)
            for row, (lang, source) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                sources = counters.setdefault(lang, {})
                if source not in sources:
                    sources[source] = Counter(), Counter({DOCUMENT: 0})
                docs, counts = sources[source]
                kept -= len(docs)
                held = {DOCUMENT: None}
                for words in pieces(texts[row].as_py(), table):
                    counts.update(words)
                    held.update(dict.fromkeys(words))
                docs.update(held.keys())
                kept += len(docs)
                if kept >= counts_in_memory:
                    yield from (_stripes_of(*group) for group in counters.items())
                    counters, kept = {}, 0
        yield from (_stripes_of(*group) for group in counters.items())

    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    return documents.select(empty("text").cast("binary").alias("text"), empty("lang"), empty("source")).mapInArrow(fold, STRIPE)


def merge_stripes(stripes: DataFrame) -> DataFrame:
    """One stripe for each language and term.

    Stripes are dealt out by term once; the sums over sources, and then over
    terms, need no further shuffle.
    """
    return (stripes.repartition("lang", "term")
                   .select("lang", "term", "docs", F.posexplode("sources").alias("at", "part"))
                   .groupBy("lang", "term", F.col("part.source").alias("source"))
                   .agg(F.sum("part.n").alias("n"), F.sum(F.when(F.col("at") == 0, F.col("docs")).otherwise(0)).alias("docs"))
                   .groupBy("lang", "term")
                   .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources")))


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a count, in whole parts of a billion, plus one.
    Decimals keep products beyond 64 bits exact."""
    wide = lambda x: x.cast("decimal(20,0)")
    return 1 + F.call_function("div", F.lit(WHOLE).cast("decimal(10,0)") * wide(n + SMOOTHING),
                               wide(total + SMOOTHING * terms))


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def audit_sources(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Divergences of every source of every language.

    Returns lang, source, part, item, value and rank.  Part ``pair``: item is
    each other source of the language, value how far their shares of terms
    differ in all.  Part ``term``: item is a term that the source uses more
    than its language does, value by how much, for the ``top_terms`` largest.
    Equal values are ranked by item.

    Null text, lang and source count as empty, and an empty one is a language
    or source like others.  Repeated documents count each.  A language without
    frequent terms has pairs of value 0; one with a single source has none.
    An empty table gives no rows.  Only text, lang and source are read.
    """
    shared_dir(documents.sparkSession)
    merged = merge_stripes(fold_stripes(documents)).filter((F.col("docs") >= least_documents) | (F.col("term") == "")).checkpoint()
    counts = merged.select("lang", "term", F.explode("sources").alias("part")).select("lang", "term", "part.source", "part.n")
    # One row for each language, with all its sources in order; the reports have a
    # row for each pair of them, so the list is never the largest part.
    groups = (counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
                    .groupBy("lang").agg(F.sum("total").alias("lang_total"),
                                         F.array_sort(F.collect_list(F.struct("source", "total"))).alias("groups"))
                    .join(merged.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("terms")), "lang").checkpoint())
    terms = merged.filter(F.col("term") != "").join(groups, "lang")

    found = terms.withColumn("lang_n", F.aggregate("sources", F.lit(0).cast("long"), lambda total, s: total + s.n))
    found = found.select("lang", "term", "terms", F.map_from_entries("groups").alias("totals"),
                         share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"), F.explode("sources").alias("part"))
    found = (found.filter(F.col("part.n") > 0)
                  .withColumn("p", share(F.col("part.n"), F.element_at("totals", F.col("part.source")), F.col("terms")))
                  .filter(F.col("p") > F.col("q"))
                  .select("lang", "part.source", F.lit("term").alias("part"), F.col("term").alias("item"),
                          divergence(F.col("p"), F.col("q")).alias("value")))

    # Shares of all sources of a term, those without it included, in the order of groups.
    n_of = F.map_from_entries("sources")
    shares = terms.select("lang", F.transform("groups", lambda g: share(
        F.coalesce(F.element_at(n_of, g.source), F.lit(0)), g.total, F.col("terms"))).alias("p"))
    sums = (shares.select("lang", "p", F.posexplode("p").alias("a", "p_a"))
                  .select("lang", "a", "p_a", F.posexplode("p").alias("b", "p_b")).filter(F.col("a") < F.col("b"))
                  .groupBy("lang", "a", "b").agg(F.sum(divergence(F.col("p_a"), F.col("p_b"))).alias("value")))
    both = sums.select("lang", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("ab"),
                       "value").select("lang", "ab.a", "ab.b", "value")
    pairs = (groups.select("lang", F.posexplode("groups").alias("a", "one"), "groups")
                   .select("lang", "a", "one", F.posexplode("groups").alias("b", "other")).filter(F.col("a") != F.col("b"))
                   .join(both, ["lang", "a", "b"], "left")
                   .select("lang", "one.source", F.lit("pair").alias("part"), F.col("other.source").alias("item"),
                           F.coalesce("value", F.lit(0).cast("long")).alias("value")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(found).filter(F.col("rank") <= top_terms).unionByName(ranked(pairs))
