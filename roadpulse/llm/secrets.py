"""Secret scan that links the parts of a credential.

Clear secrets are reported wherever they stand.  Parts that mean little alone,
a user name, a random-looking key or an endpoint, are joined by position: one
is reported only if parts that complete it to a credential lie within the same
scope of the text.  An endpoint that holds a password is a whole credential.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A value assigned to a name that speaks of a secret; the value needs 8 signs.
ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_LONG = ASSIGN[:-2] + "{8,})"

# Kinds in the order in which spans with the same start are listed.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
USER = r"""(?i:user(?:_?name)?|login|client_?id|account_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}"""
KEY = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}={0,2}"
# Where copies of a key stand inside a path.
SEGMENT = r"[A-Za-z0-9+_-]{20,}={0,2}"
SCHEME = r"(?i:https?|postgres(?:ql)?|mysql|mongodb|redis|amqps?|ftps?)(?:\+[a-z0-9]+)?://"
ENDPOINT = rf"""{SCHEME}[^\s"'<>]{{4,}}"""
KINDS = ("assign", "access", "hex", "user", "key", "endpoint", "password")

# User, which may be empty, and password inside an endpoint.
LOGIN_USER, LOGIN_PASSWORD = r"""[^\s"'<>/?#:@]*""", r"""[^\s"'<>/?#]+"""
LOGIN = f"{SCHEME}({LOGIN_USER}:{LOGIN_PASSWORD})@"

# Parts belong together when their starts are at most so many characters apart.
SCOPE = 300

MASK = "[SECRET]"
SPANS = "array<struct<start: int, rank: int, end: int, kind: string>>"


# Halving steps for a search in a sorted array; no text has 2^28 spans.
STEPS = [1 << bit for bit in range(27, -1, -1)]


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once, although lambdas refer to it."""
    return F.transform(F.array(value), use)[0]


def _running_totals(numbers: Column) -> Column:
    """The sum up to each place, in as many passes as the size has binary digits.

    Each pass adds the sum that ends where the one at this place begins.
    """
    passes = F.sequence(F.lit(0), F.length(F.bin(F.size(numbers))))
    return F.aggregate(passes, numbers, lambda sums, k: F.transform(
        sums, lambda v, i: v + F.coalesce(F.get(sums, i - F.call_function("shiftleft", F.lit(1), k)), F.lit(0))))


def _last(items: Column, fits: Callable[[Column], Column]) -> Column:
    """The last of the items that fits, where all before it fit as well; else null."""
    at = F.aggregate(F.array(*map(F.lit, STEPS)), F.lit(-1), lambda at, step: F.when(
        F.coalesce(fits(F.get(items, at + step)), F.lit(False)), at + step).otherwise(at))
    return F.get(items, at)


def _spans(text: Column, kind: str, pattern: str, gate: str | None = None, least: int = 0) -> Column:
    """Where a pattern matches, left to right, in characters.

    With ``least``, matches whose first group is shorter are left out, after
    they took part in the search.  The texts between the matches give the
    positions.  ``gate`` matches all texts that have any span.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(1)) if least else found
    steps = F.zip_with(found, F.zip_with(value, F.split(text, pattern, -1), lambda v, gap: F.struct(
        F.length(v).alias("n"), F.length(gap).alias("gap"))), lambda m, s: F.struct(
        F.length(m).alias("length"), s.n.alias("n"), s.gap.alias("gap")))

    def place(steps: Column) -> Column:
        ends = _running_totals(F.transform(steps, lambda s: s.gap + s.length))
        return F.filter(F.zip_with(steps, ends, lambda s, end: F.when(s.n >= least, F.struct(
            (end - s.length).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
            F.lit(kind).alias("kind")))), lambda s: s.isNotNull())

    spans = _bound(F.filter(steps, lambda s: s.length.isNotNull()), place)
    return F.when(text.rlike(gate or pattern), spans).otherwise(F.array().cast(SPANS))


def _near(spans: Column, others: Column) -> Column:
    """The spans that have one of the others, which are in order, in their scope."""
    return _bound(others, lambda others: F.filter(spans, lambda s: F.coalesce(
        _last(others, lambda o: o.start <= s.start + SCOPE).start >= s.start - SCOPE, F.lit(False))))


def _outside(spans: Column, others: Column) -> Column:
    """The spans that start in none of the others, which are in order and apart."""
    return _bound(others, lambda others: F.filter(spans, lambda s: F.coalesce(
        _last(others, lambda o: o.start <= s.start).end <= s.start, F.lit(True))))


def _holding(spans: Column, others: Column) -> Column:
    """The spans in which one of the others, which are in order, starts."""
    return _bound(others, lambda others: F.filter(spans, lambda s: F.coalesce(
        _last(others, lambda o: o.start < s.end).start >= s.start, F.lit(False))))


def _distinct(spans: Column) -> Column:
    """The spans in order, each once."""
    return _bound(F.array_sort(spans), lambda spans: F.filter(
        spans, lambda s, i: ~s.eqNullSafe(F.get(spans, i - 1))))


def _logins(text: Column) -> Column:
    """Users and passwords inside endpoints."""

    def span(start: Column, end: Column, kind: str) -> Column:
        return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"))

    def parts(found: Column, login: Column) -> Column:
        start = found.end - 1 - F.length(login)
        colon = start + F.length(F.substring_index(login, ":", 1))
        return F.array(span(start, colon, "user"), span(colon + 1, found.end - 1, "password"))

    logins = F.zip_with(_spans(text, "endpoint", LOGIN), F.regexp_extract_all(text, F.lit(LOGIN), F.lit(1)), parts)
    return F.filter(F.flatten(logins), lambda s: s.start < s.end)


def find_secrets(documents: DataFrame) -> DataFrame:
    """The documents' columns in a struct ``document``, and ``base`` and
    ``linked``: arrays of spans (start, rank, end, kind) in characters, end
    exclusive, in order of start.

    base holds assigned values, access identifiers and long hexadecimal
    strings.  linked holds weaker parts: a key near a user name, an access
    identifier or an endpoint that it is not part of, a user name near any
    secret value, and an endpoint near such a key or near both a name and a
    value.  User and password inside an endpoint are linked with it.

    A null text has no spans.  Every row is kept, repeated ones too.
    """
    text = F.coalesce(F.col("document.text").cast("string"), F.lit(""))
    parts = documents.select(F.struct("*").alias("document")).select(
        "document", _spans(text, "assign", ASSIGN, ASSIGN_LONG, 8).alias("assign"),
        _spans(text, "access", ACCESS).alias("access"), _spans(text, "hex", HEX).alias("hex"))
    strong = F.size("assign") + F.size("access") + F.size("hex") > 0
    # Weak parts are only looked for where another part can complete them.
    user = F.when(strong | text.rlike(KEY), _spans(text, "user", USER)).otherwise(F.array().cast(SPANS))
    parts = parts.withColumn("user", user)
    named = (F.size("user") > 0) | (F.size("access") > 0) | text.contains("://")
    for kind, pattern in (("key", KEY), ("endpoint", ENDPOINT)):
        parts = parts.withColumn(kind, F.when(named, _spans(text, kind, pattern)).otherwise(F.array().cast(SPANS)))
    logins = F.when(text.contains("://"), _logins(text)).otherwise(F.array().cast(SPANS))
    parts = parts.select("document", F.array_sort(F.concat("assign", "access", "hex")).alias("base"),
                         F.array_sort(F.concat("user", "access")).alias("names"),
                         F.array_sort(F.concat("assign", "hex", "key")).alias("values"),
                         "user", "key", "endpoint", _outside(F.col("key"), F.col("endpoint")).alias("free"),
                         logins.alias("logins"))
    endpoint = F.col("endpoint")
    return parts.select("document", "base", _distinct(F.concat(
        _near(F.col("user"), F.col("values")), _near(F.col("key"), F.col("names")), _near(F.col("free"), endpoint),
        _near(_near(endpoint, F.col("names")), F.col("values")), _near(endpoint, F.col("free")),
        _holding(endpoint, F.col("logins")), "logins")).alias("linked"))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _mask_words(text: Column, words: Column, pattern: str) -> Column:
    """The text with a mask for each match of a pattern that is one of the words, which are sorted."""

    def mask(at: Column) -> Column:
        return F.array_join(F.zip_with(
            F.split(at.text, pattern, -1), F.regexp_extract_all(at.text, F.lit(pattern), F.lit(0)),
            lambda gap, word: F.concat(gap, F.when(_last(at.words, lambda w: w <= word) == word, MASK)
                                       .otherwise(F.coalesce(word, F.lit(""))))), "")

    return _bound(F.struct(text.alias("text"), words.alias("words")), mask)


def mask_secrets(documents: DataFrame) -> DataFrame:
    """The documents with a mask in place of every secret value.

    Assigned values, access identifiers, long hexadecimal strings, linked keys,
    and user and password inside an endpoint go; other names and the rest of
    endpoints stay, as they open nothing alone.  n_chars,
    where present, follows the new text.  Documents without secrets and null
    texts are unchanged.  No row is dropped.
    """
    columns = documents.columns
    found = find_secrets(documents)
    text = F.col("document.text")
    linked = F.filter("linked", lambda s: s.kind == "key")
    words = F.zip_with(_spans(text, "key", KEY), F.regexp_extract_all(text, F.lit(KEY), F.lit(0)),
                       lambda s, word: F.struct(s.start.alias("start"), word.alias("word")))
    keys = _bound(linked, lambda linked: F.transform(F.filter(words, lambda w: F.coalesce(
        _last(linked, lambda s: s.start <= w.start).start == w.start, F.lit(False))), lambda w: w.word))
    value = rf"""({ASSIGN_LONG[:ASSIGN_LONG.rindex('(')]})[A-Za-z0-9+/_.=-]{{8,}}"""
    masked = F.regexp_replace(text, f"({SCHEME}){LOGIN_USER}(?<!/)(?=:{LOGIN_PASSWORD}@)", f"$1{MASK}")
    masked = F.regexp_replace(masked, f"({SCHEME}{LOGIN_USER}:){LOGIN_PASSWORD}@", f"$1{MASK}@")
    masked = F.regexp_replace(F.regexp_replace(masked, value, f"$1{MASK}"), f"{ACCESS}|{HEX}", MASK)
    without_keys = _bound(F.array_sort(keys), lambda keys: _mask_words(_mask_words(masked, keys, KEY), keys, SEGMENT))
    masked = F.when(F.exists("linked", lambda s: s.kind == "key"), without_keys).otherwise(masked)
    clean = F.when(F.size("base") + F.size("linked") > 0, masked).otherwise(text)
    return (found.select("document", clean.alias("text")).select(*[
        F.col("text").alias(c) if c == "text" else
        F.when(F.col("text").eqNullSafe(F.col("document.text")), F.col("document.n_chars"))
         .otherwise(F.length("text")).cast(dict(documents.dtypes)[c]).alias(c) if c == "n_chars" else
        F.col("document")[c].alias(c) for c in columns]))
