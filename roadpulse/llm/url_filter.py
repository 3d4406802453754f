"""URL filter: host rules first, then a weighted vocabulary.

An Aho-Corasick automaton finds all terms of the vocabulary in one pass over
the whole URL.  A hit counts only where it stands alone between signs that are
neither letters nor digits.  One strict term rejects a page, soft terms do so
when several different ones occur.
"""

from __future__ import annotations

import string
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms that reject a page alone.
STRICT_TERMS = ("bitcoin-doubler", "casino", "escort", "escorts", "fake-id", "hentai", "jackpot", "keylogger",
                "malware", "nude", "nudes", "phishing", "porn", "porno", "slots", "spam", "torrent", "viagra",
                "warez", "xxx")

# Terms that reject a page when at least SOFT_LIMIT different ones occur.
SOFT_TERMS = ("ads", "adult", "bet", "bets", "betting", "bonus", "cam", "cams", "cash", "cheap", "clicks", "crack",
              "dating", "deals", "discount", "farm", "free", "gratis", "hot", "keygen", "loan", "loans", "lottery",
              "meds", "pharmacy", "pills", "poker", "prize", "promo", "serial", "sex", "track", "tracker", "win",
              "winner", "x")
SOFT_LIMIT = 2

# (host, path, verdict): a rule fits its host and all subdomains where the
# URL's path starts with the rule's.
HOST_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
              ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def ascii_lower(column: Column) -> Column:
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    at = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def longest_rule(host: Column, path: Column, rules=HOST_RULES) -> Column:
    """The longest rule that fits, as struct of rule and verdict, or null."""
    fits = [F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(start),
                   F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
            for name, start, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), -len(r[0])))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule: string, verdict: string>")


@lru_cache(maxsize=4)
def automaton(strict: tuple[str, ...], soft: tuple[str, ...]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for is_strict, terms in ((False, soft), (True, strict)):
        for term in terms:
            found.add_word(term, (term, is_strict))
    found.make_automaton()
    return found


def count_terms(text: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """Different strict and soft terms that stand alone in a lower-case text."""
    hits = set()
    for last, (term, is_strict) in automaton(strict, soft).iter(text):
        before, after = text[last - len(term):last - len(term) + 1] if last >= len(term) else "", text[last + 1:last + 2]
        if not before.isalnum() and not after.isalnum():
            hits.add((term, is_strict))
    n_strict = sum(is_strict for _, is_strict in hits)
    return n_strict, len(hits) - n_strict


def judge_urls(pages: DataFrame, rules=HOST_RULES, strict: tuple[str, ...] = STRICT_TERMS,
               soft: tuple[str, ...] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """Verdict ``allow`` or ``block`` for the url of each row.

    Returns page_id, host, path, rule (the host rule that decided, else null),
    verdict, strict_hits and soft_hits (different terms in the URL).
    A null URL or one without ``://`` has empty host and path, so that no host
    rule fits; a null URL is allowed.
    Repeated rows are judged each; other columns are not read.
    """

    @F.pandas_udf("strict int, soft int")
    def hits(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_terms(t, strict, soft) for t in texts], columns=["strict", "soft"])

    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    return (parts.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
                 .withColumn("_hits", hits(F.lower(F.coalesce("url", F.lit("")))))
                 .select("page_id", "host", "path", F.col("_rule.rule").alias("rule"),
                         F.coalesce("_rule.verdict", F.when(
                             (F.col("_hits.strict") > 0) | (F.col("_hits.soft") >= soft_limit), "block")
                             .otherwise("allow")).alias("verdict"),
                         F.col("_hits.strict").alias("strict_hits"), F.col("_hits.soft").alias("soft_hits")))
