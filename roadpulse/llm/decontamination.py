"""Benchmark decontamination by question templates.

Numbers, names and units of a text become typed placeholders.  What is left is
a template, which a question keeps when only its parameters are changed.
Windows of template words are matched by hash join.  Where enough windows of a
benchmark item line up in a document, the slots are compared: every value of
the item must stand for one value of the document throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.session import shared_dir

# Template words in a window, and how many of them must be real words.
WINDOW = 8
LITERAL_WORDS = 4

# Windows that must line up: thirteen words in a row.  Of an item with fewer
# windows to search for, every word is compared.
MIN_WINDOWS = 6

# A window that so many items have is an instruction or a phrase; it does not tell
# that a document holds one of them.
COMMON_TO_ITEMS = 3

# Up to this many benchmark windows or document keys (16 MB) are sent to all
# tasks; beyond it, tables are joined by shuffling.
BROADCAST_ROWS = 1_000_000

# Units of measure and money that a question may swap for others.
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles", "g", "kg", "gram",
         "grams", "kilogram", "kilograms", "lb", "lbs", "pound", "pounds", "ounce", "ounces", "ton", "tons", "l", "ml",
         "liter", "liters", "litre", "litres", "gallon", "gallons", "second", "seconds", "minute", "minutes", "hour",
         "hours", "day", "days", "week", "weeks", "month", "months", "year", "years", "cent", "cents", "dollar",
         "dollars", "euro", "euros", "usd", "eur", "percent", "degree", "degrees", "mph", "kmh")

# Words that open sentences and are no names.
OPENERS = ("a", "about", "after", "all", "also", "although", "an", "and", "another", "are", "as", "at", "because",
           "before", "both", "but", "by", "calculate", "can", "could", "determine", "did", "do", "does", "during", "each",
           "every", "find", "first", "for", "from", "given", "has", "have", "he", "her", "his", "how", "however", "if",
           "in", "is", "it", "its", "later", "let", "many", "most", "my", "next", "no", "not", "now", "of", "on", "once",
           "one", "only", "or", "other", "our", "she", "should", "since", "so", "some", "suppose", "than", "that", "the",
           "their", "then", "there", "these", "they", "this", "those", "to", "today", "two", "under", "until", "was",
           "we", "were", "what", "when", "where", "which", "while", "who", "whose", "why", "with", "would", "yesterday",
           "you", "your")

# Put before a name, so that it still shows in lower case.
NAME_MARK = "\u0001"
# A capitalised word, wherever it stands, so that a question has the same names
# in every surrounding text.
NAME = (r"(?<![\p{L}\p{N}])(?=\p{Lu}\p{Ll})"
        rf"(?!(?:{'|'.join(w.capitalize() for w in OPENERS)})(?![\p{{L}}\p{{N}}]))")
SEPARATORS = rf"[^\p{{L}}\p{{N}}{NAME_MARK}]+"


def text_words(text: Column) -> Column:
    """The words of a text in lower case; names carry a mark, and a number with
    points or commas is one word."""
    whole = F.regexp_replace(text, r"(?<=\d)[.,](?=\d)", "")
    marked = F.regexp_replace(whole, NAME, NAME_MARK)
    return F.filter(F.split(F.lower(marked), SEPARATORS), lambda w: w != "")


def unmarked(word: Column) -> Column:
    return F.translate(word, NAME_MARK, "")


def placeholder(word: Column) -> Column:
    """The type of a parameter; null for a real word."""
    return (F.when(word.startswith(NAME_MARK), "<name>").when((word >= "0") & (word < ":"), "<number>")
             .when(word.isin(*UNITS), "<unit>"))


def window_hashes(words: Column) -> Column:
    """A hash of the template words from each position on, as far as a whole
    window remains."""
    hashes = F.transform(words, lambda w: F.xxhash64(F.coalesce(placeholder(w), w)))
    return F.flatten(F.transform(F.array(hashes), lambda h: F.when(F.size(h) >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(h) - WINDOW + 1), lambda i: F.xxhash64(F.slice(h, i, WINDOW))))
        .otherwise(F.array().cast("array<long>"))))


def runs(words: Column, lengths: list[int]) -> Column:
    """Hashes of all runs of so many words, as they are."""
    of_length = lambda h, n: F.when(F.size(h) >= n, F.transform(
        F.sequence(F.lit(1), F.size(h) - n + 1), lambda i: F.xxhash64(F.slice(h, i, n)))).otherwise(
        F.array().cast("array<long>"))
    hashes = F.array(F.transform(words, lambda w: F.xxhash64(unmarked(w))))
    return F.array_distinct(F.flatten(F.transform(hashes, lambda h: F.concat(*[of_length(h, n) for n in lengths]))))


def _sent(table: DataFrame) -> DataFrame:
    """The table, marked to be sent to all tasks if it is small."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _keyed(documents: DataFrame) -> DataFrame:
    """doc_id, text, and a hash that tells texts with the same id apart."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn(
        "version", F.xxhash64("text"))


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other parameters.

    Returns one row for each document text and item: doc_id, version (hash of
    the text), item_id, windows (how many lined up), item_windows, and
    changed_slots (different values that were replaced; 0 for a plain copy).
    Clean documents give no row.

    Null texts and items hold nothing, nor do items without words.  Items that
    are shorter than a window, or have too few real words in each, are found
    only as they are, in capitals or not.  What several items have in common,
    such as an instruction, does not count as evidence for any.  Repeated rows count once.  Columns
    besides doc_id, item_id and text are not read.
    """
    shared_dir(documents.sparkSession)
    items = (benchmark.select(F.col("item_id").cast("long"), text_words(F.col("text").cast("string")).alias("item_words"))
                      .filter(F.size("item_words") > 0).distinct()
                      .withColumn("item_windows", F.greatest(F.size("item_words") - WINDOW + 1, F.lit(1))).checkpoint())
    literal = F.size(F.filter(F.slice("item_words", F.col("item_at") + 1, WINDOW), lambda w: placeholder(w).isNull()))
    # Names also count as plain words, for copies in capitals or in lower case.
    forms = F.explode(F.array("item_words", F.transform("item_words", unmarked))).alias("form")
    windows = (items.select("item_id", "item_words", "item_windows", forms)
                    .select("item_id", "item_words", "item_windows",
                            F.posexplode(window_hashes(F.col("form"))).alias("item_at", "hash"))
                    .filter(literal >= LITERAL_WORDS).select("item_id", "item_words", "item_windows", "item_at", "hash")
                    .distinct().checkpoint())
    common = windows.groupBy("hash").agg(F.count_distinct("item_words").alias("_n")).filter(F.col("_n") >= COMMON_TO_ITEMS)
    item = ["item_id", "item_words"]
    own = windows.join(common, "hash", "left_anti").withColumn("whole", F.lit(False)).checkpoint()
    # Items of common windows only must be there as a whole.
    telling = own.unionByName(windows.join(own.select(*item), item, "left_anti").withColumn("whole", F.lit(True)))
    kept = telling.groupBy(*item).agg(F.count_distinct("item_at").alias("kept")).checkpoint()
    windows = (telling.join(kept, item).drop("item_words")
                      .withColumn("needed", F.when(F.col("whole"), F.col("kept")).otherwise(F.least(F.lit(MIN_WINDOWS), "kept")))
                      .withColumn("whole", F.col("whole") | (F.col("kept") < MIN_WINDOWS)).checkpoint())
    keyed = _keyed(documents)
    in_line = (keyed.select("doc_id", "version", F.posexplode(window_hashes(text_words(F.col("text")))).alias("at", "hash"))
                    .join(_sent(windows), "hash")
                    .groupBy("doc_id", "version", "item_id", "item_windows", "whole", "needed",
                             (F.col("at") - F.col("item_at")).alias("shift"))
                    .agg(F.collect_set("item_at").alias("matched"))
                    .filter((F.size("matched") >= F.col("needed")) & (~F.col("whole") | (F.col("shift") >= 0))).checkpoint())

    # The words of the documents that are left, to compare the slots.
    suspects = in_line.select("doc_id", "version").distinct().checkpoint()
    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["version"] == b["version"])
    small = _sent(suspects)
    words = (keyed.join(small, same(keyed, small), "left_semi").dropDuplicates(["doc_id", "version"])
                  .select("doc_id", "version", text_words(F.col("text")).alias("words")))
    found = in_line.join(words, same(in_line, words)).select(in_line["*"], "words").join(
        items.select("item_id", "item_words", "item_windows"), ["item_id", "item_windows"])
    whole = F.col("whole")
    first = F.when(whole, 0).otherwise(F.array_min("matched"))
    last = F.when(whole, F.size("item_words")).otherwise(F.array_max("matched") + WINDOW)
    item_part = F.slice("item_words", first + 1, last - first)
    text_part = F.slice("words", first + F.col("shift") + 1, last - first)
    pairs = F.zip_with(item_part, text_part, lambda i, t: F.struct(i.alias("i"), t.alias("t")))
    slots = F.array_distinct(F.transform(F.filter(pairs, lambda s: placeholder(s.i).isNotNull()),
                                         lambda s: F.struct(unmarked(s.i).alias("i"), unmarked(s.t).alias("t"))))
    alike = F.forall(pairs, lambda s: F.coalesce(
        (unmarked(s.i) == unmarked(s.t)) | (placeholder(s.i) == placeholder(s.t)), F.lit(False)))
    leaks = (found.filter(~whole | alike).withColumn("slots", slots)
                  .filter(F.size("slots") == F.size(F.array_distinct("slots.i")))
                  .groupBy("doc_id", "version", "item_id", "item_windows")
                  .agg(F.max(F.struct(F.size("matched").alias("windows"),
                                      (-F.size(F.filter("slots", lambda s: s.i != s.t))).alias("kept"))).alias("best"))
                  .select("doc_id", "version", "item_id", F.col("best.windows").alias("windows"), "item_windows",
                          (-F.col("best.kept")).alias("changed_slots")))
    return leaks.unionByName(_verbatim(keyed, items.join(kept, ["item_id", "item_words"], "left_anti")))


def _verbatim(keyed: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold all words of an item in a row, as they are."""
    items = items.select("item_id", "item_windows", F.size("item_words").alias("n"), F.xxhash64(
        F.transform("item_words", lambda w: F.xxhash64(unmarked(w)))).alias("hash")).checkpoint()
    lengths = [r.n for r in items.select("n").distinct().collect()]
    hashes = runs(text_words(F.col("text")), lengths) if lengths else F.array().cast("array<long>")
    found = (keyed if lengths else keyed.limit(0)).select("doc_id", "version", F.explode(hashes).alias("hash"))
    return found.join(_sent(items), "hash").select(
        "doc_id", "version", "item_id", F.col("item_windows").alias("windows"), "item_windows",
        F.lit(0).alias("changed_slots")).distinct()


def remove_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, without those that hold a benchmark item."""
    leaks = find_leaks(documents, benchmark).select("doc_id", "version").distinct().checkpoint()
    rows = documents.select(F.struct("*").alias("document")).select(
        "document", F.col("document.doc_id").cast("long").alias("doc_id"),
        F.xxhash64(F.col("document.text").cast("string")).alias("version"))
    leaks = _sent(leaks)
    return rows.join(leaks, rows["doc_id"].eqNullSafe(leaks["doc_id"]) & (rows["version"] == leaks["version"]),
                     "left_anti").select("document.*")
