"""The operators as jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import (decontamination, language_id, lexical_search, licenses, near_dedup, packing, secrets,
                            source_divergence, token_counts, url_filter, vector_search)
from roadpulse.session import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return packing.piece_checksums(packing.pack_documents(read(spark, folder, "documents")))


def counts_by_context_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens kept and lost for every context limit."""
    return token_counts.token_counts(read(spark, folder, "documents"))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, never learned from; ids that are null are."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    filters = language_id.learn_languages(documents.filter(~held_out(F.col("doc_id"))))
    return language_id.identify_languages(documents.select("doc_id", "text"), filters).select(
        "document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"),
        "language.lang_pred", F.col("language.lang_score").alias("score"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return url_filter.judge_urls(read(spark, folder, "pages"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names."""
    return licenses.scan_licenses(read(spark, folder, "documents")).drop("detections")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets and linked credential parts in every document."""
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return secrets.find_secrets(read(spark, folder, "documents").select("doc_id", "text")).select(
        "document.doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secrets.spans_text(F.col("base")), 256).alias("base_sha256"),
        secrets.spans_text(F.array_sort(F.concat("base", "linked"))).alias("spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_dedup.link_documents(read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, and which one."""
    return decontamination.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth of them."""
    return vector_search.search_neighbours(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and in which terms."""
    return source_divergence.audit_sources(read(spark, folder, "documents"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most terms with each benchmark item."""
    return lexical_search.rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
