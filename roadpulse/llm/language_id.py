"""Language identification with n-gram filters that hold a bit per language.

The n-grams common in a language go into that language's Bloom filter.  All
filters lie side by side in one table of bit masks, so looking up an n-gram
gives every language that has it.  The share of a text's n-grams that each
language has, less what its filter would answer for unknown n-grams, decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"

# Documents of each language to learn from, at most.
SAMPLE_PER_LANGUAGE = 1500

# An n-gram belongs to a language if it makes up at least this share of it; a
# language has thus 1 / COMMON_SHARE n-grams at most.
COMMON_SHARE = 1e-4

GRAM_BYTES = 4
FILTER_BITS = 18
MULTIPLIERS = (0x9E3779B1, 0x85EBCA77)

# A text is in none of the languages if its n-grams are found no more often than
# unknown ones are by chance, within so many standard deviations.  Texts with
# fewer n-grams are too short to tell.
CHANCE_DEVIATIONS = 4
LEAST_GRAMS = 30

# Bytes looked up at once in a task.
CHUNK_BYTES = 1 << 21

# Texts whose n-grams a task holds at once.
TEXTS_AT_ONCE = 500


def normalised(texts: pa.Array) -> pa.Array:
    """Lower-case letters, with one space around and between words."""
    letters = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"\P{L}+", " ")
    return pc.binary_join_element_wise("", pc.utf8_trim(letters, " "), "", " ")


def byte_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-gram that starts at each byte of a column, and for each text where
    its n-grams begin and end."""
    texts = texts.cast(pa.large_string())
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8)[bounds[0]:bounds[-1]] if values else np.zeros(0, np.uint8)
    count = max(len(data) - GRAM_BYTES + 1, 0)
    grams = np.zeros(count, np.uint32)
    for k in range(GRAM_BYTES):
        grams |= data[k:k + count].astype(np.uint32) << np.uint32(8 * k)
    begin = np.minimum(bounds[:-1] - bounds[0], count)
    return grams, begin, np.maximum(bounds[1:] - bounds[0] - GRAM_BYTES + 1, begin)


@dataclass(frozen=True)
class LanguageFilters:
    """A table of masks for each 64 languages; bit i is language i's filter."""

    languages: tuple[str, ...]
    tables: tuple[np.ndarray, ...]
    false_positive: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        languages = tuple(sorted(grams))
        tables = tuple(np.zeros(1 << FILTER_BITS, np.uint8 if len(languages) <= 8 else np.uint64)
                       for _ in range(0, len(languages), 64))
        filled = np.zeros(len(languages))
        for i, language in enumerate(languages):
            table = tables[i // 64]
            bit = table.dtype.type(1 << i % 64)
            for slot in cls.slots(grams[language].astype(np.uint32)):
                table[slot] |= bit
            filled[i] = np.count_nonzero(table & bit) / len(table)
        return cls(languages, tables, filled ** len(MULTIPLIERS))

    @staticmethod
    def slots(grams: np.ndarray) -> Iterator[np.ndarray]:
        for multiplier in MULTIPLIERS:
            yield (grams * np.uint32(multiplier)) >> np.uint32(32 - FILTER_BITS)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """For each text and language, the corrected share of n-grams in it.

        A few texts at a time, since their n-grams take many times their memory.
        """
        return np.concatenate([self._shares(texts[i:i + TEXTS_AT_ONCE])
                               for i in range(0, max(len(texts), 1), TEXTS_AT_ONCE)])

    def _shares(self, texts: pa.Array) -> np.ndarray:
        grams, begin, end = byte_grams(texts)
        hits = np.zeros((len(begin), len(self.languages)))
        for low in range(0, len(grams), CHUNK_BYTES):
            part = grams[low:low + CHUNK_BYTES]
            first, last = np.searchsorted(end, low, "right"), np.searchsorted(begin, low + len(part))
            a, b = (np.clip(x[first:last] - low, 0, len(part)) for x in (begin, end))
            for t, table in enumerate(self.tables):
                masks = None
                for slot in self.slots(part):
                    masks = table[slot] if masks is None else masks & table[slot]
                for i in range(64 * t, min(64 * t + 64, len(self.languages))):
                    sums = np.concatenate([[0], np.cumsum((masks >> masks.dtype.type(i % 64)) & masks.dtype.type(1),
                                                          dtype=np.int64)])
                    hits[first:last, i] += sums[b] - sums[a]
        share = hits / np.maximum(end - begin, 1)[:, None]
        return np.clip((share - self.false_positive) / (1 - self.false_positive), 0, 1)


def learn_languages(documents: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageFilters:
    """Filters from documents with text and lang.

    Takes a fixed pseudo-random sample of at most ``sample_per_language``
    documents of each language, counts their n-grams in tasks, and brings only
    the common ones to where the job is planned.  Rows without text or lang
    are not learned from; without any other rows no language is known.
    """
    labelled = documents.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    # Ranked are only those rows of a language whose place in the pseudo-random
    # order, from 0 to 1, makes about twice the sample.  The counts have a row for
    # each language, as the filters do, and the sample has a bound for each; both
    # are sent to all tasks, so that no text moves.
    rows = labelled.select("lang", "doc_id", F.xxhash64("doc_id").alias("_hash"))
    place = F.col("_hash") / F.lit(2.0 ** 64) + 0.5
    by_language = Window.partitionBy("lang").orderBy("_hash", "doc_id")
    chosen = (rows.join(F.broadcast(rows.groupBy("lang").count()), "lang")
                  .filter(place * F.col("count") <= 2 * sample_per_language)
                  .withColumn("_nth", F.row_number().over(by_language))
                  .filter(F.col("_nth") <= sample_per_language).select("lang", "doc_id"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch.column(0)).to_pylist():
                texts = normalised(batch.column(1).filter(pc.equal(batch.column(0), language)))
                grams, begin, end = byte_grams(texts)
                inside = np.zeros(len(grams) + 1, np.int32)
                np.add.at(inside, begin, 1)
                np.add.at(inside, end, -1)
                values, counts = np.unique(grams[np.cumsum(inside[:-1]) > 0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(values), pa.string()), pa.array(values.astype(np.int64)),
                     pa.array(counts.astype(np.int64))], ["lang", "gram", "n"])

    counted = (labelled.select("lang", "doc_id", "text").join(F.broadcast(chosen), ["lang", "doc_id"], "left_semi")
                       .select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
                       .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    total = F.sum("n").over(Window.partitionBy("lang"))
    common = (counted.withColumn("_total", total).filter(F.col("n") >= COMMON_SHARE * F.col("_total"))
                     .select("lang", "gram").toPandas())
    return LanguageFilters.build({lang: part["gram"].to_numpy(np.int64) for lang, part in common.groupby("lang")})


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Every column of the documents, and lang_pred, lang_score and by_chance
    beside them in a struct ``language``.

    lang_pred is ``und`` for a null text or one without any letter, with score
    0, and for every text when the filters know no language.  Otherwise it is
    the language with the largest share, of equal ones the first by name.
    by_chance tells that this share is no more than unknown n-grams would give.
    Only the column text is looked at.
    """

    def identify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            words = normalised(column)
            known = pc.match_substring_regex(words, r"\p{L}").to_numpy(zero_copy_only=False)
            if not filters.languages:
                known = np.zeros(len(words), bool)
                best, score = np.zeros(len(words), np.int64), np.zeros(len(words))
                chance = known
            else:
                shares = filters.shares(words)
                best, score = shares.argmax(1), shares.max(1)
                grams = pc.binary_length(words).to_numpy(zero_copy_only=False) - GRAM_BYTES + 1
                chance = known & (grams >= LEAST_GRAMS) & (
                    score * grams <= CHANCE_DEVIATIONS * np.sqrt(filters.false_positive[best] * np.maximum(grams, 0)))
            names = np.array([*filters.languages, UNDETERMINED], object)[np.where(known, best, -1)]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0)),
                                              pa.array(chance)], ["lang_pred", "lang_score", "by_chance"])

    predict = F.arrow_udf(identify, "lang_pred string, lang_score double, by_chance boolean")
    return documents.select(F.struct("*").alias("document"), predict(F.col("text").cast("string")).alias("language"))


def keep_known_languages(documents: DataFrame) -> DataFrame:
    """The documents, all columns, without those in no known language: null
    texts, texts without any letter, and those that match no language better
    than by chance.

    The languages are learned from the rows that have text and lang.  If there
    are none, every text with a letter stays.
    """
    filters = learn_languages(documents)
    found = identify_languages(documents, filters)
    known = ((F.col("language.lang_pred") != UNDETERMINED) & ~F.col("language.by_chance") if filters.languages
             else F.col("document.text").rlike(r"\p{L}"))
    return found.filter(known).select("document.*")
