"""Exact token counts for every context limit from one length histogram.

Documents are encoded and counted by encoded length; sums over the lengths from
the longest down then answer totals, quantiles and truncated totals for any
limit without another pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.tokens import encode_texts, read_vocabulary

# Lengths summed together in one task; totals of such spans are summed apart.
SPAN = 4096


def length_histogram(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """n_tokens and n_docs: how many documents encode to each length.

    Tasks hand over one row for each length they met, not one for each text.
    """
    ranks = read_vocabulary(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.fromiter((len(ids) for ids in encode_texts(ranks, batch.column(0))), np.int64)
            values, counts = np.unique(lengths, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], ["n_tokens", "n_docs"])

    return (documents.select(F.col("text").cast("string")).mapInArrow(count, "n_tokens long, n_docs long")
                     .groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit costs, one row for each length that occurs.

    context_limit, n_docs of exactly that length, docs_within and docs_longer,
    tokens_truncated (tokens kept if every document is cut at the limit),
    tokens_lost (those cut off), tokens_within (tokens of the documents that
    fit whole) and quantile (share of documents that fit).  Limits between two
    rows keep the lower row's documents.  An empty histogram gives no rows.
    """
    span = F.floor(F.col("n_tokens") / SPAN)
    rows = histogram.withColumn("_span", span).withColumn("_tokens", F.col("n_docs") * F.col("n_tokens"))
    above = Window.orderBy(F.desc("_span")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(0))
    spans = (rows.groupBy("_span").agg(F.sum("n_docs").alias("_d"), F.sum("_tokens").alias("_t"))
                 .select("_span",
                         F.coalesce(F.sum("_d").over(above), F.lit(0)).alias("_docs_above"),
                         F.coalesce(F.sum("_t").over(above), F.lit(0)).alias("_tokens_above"),
                         F.sum("_d").over(every).alias("_docs"), F.sum("_t").over(every).alias("_all")))
    longer = Window.partitionBy("_span").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(spans, "_span")
                .withColumn("docs_longer", F.col("_docs_above") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0)))
                .withColumn("_longer", F.col("_tokens_above") + F.coalesce(F.sum("_tokens").over(longer), F.lit(0)))
                .withColumn("tokens_lost", F.col("_longer") - F.col("docs_longer") * F.col("n_tokens"))
                .select(F.col("n_tokens").alias("context_limit"), "n_docs",
                        (F.col("_docs") - F.col("docs_longer")).alias("docs_within"), "docs_longer",
                        (F.col("_all") - F.col("tokens_lost")).alias("tokens_truncated"), "tokens_lost",
                        (F.col("_all") - F.col("_longer")).alias("tokens_within"),
                        ((F.col("_docs") - F.col("docs_longer")) / F.col("_docs")).alias("quantile")))


def token_counts(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``context_limits`` of the documents' texts.

    A null text counts as an empty one, of length 0.  Repeated rows count each.
    Only the column text is read.  The histogram is checkpointed, since its rows
    are used twice and the texts should be encoded once.
    """
    return context_limits(length_histogram(documents, vocabulary).checkpoint())
