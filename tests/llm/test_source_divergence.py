import random
import re
from collections import Counter, defaultdict

from roadpulse.llm.source_divergence import audit_sources, fold_stripes, merge_stripes

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
SCHEMA = "text string, lang string, source string, value int, part int"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(documents, least=10, top=10):
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in documents:
        held[lang or ""].update(set(terms(text)))
        counts[lang or "", source or ""].update(terms(text))
    rows = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= least]
        sources = [s for l, s in counts if l == lang]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + (1000000000 * (count[t] + 2)) // (total + 2 * len(kept)) for t in kept}

        of = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        far = lambda p, q: (p - q) ** 2 // (p + q)
        for s in sources:
            pairs = [(-sum(far(of[s][t], of[o][t]) for t in kept), o) for o in sources if o != s]
            found = [(-far(of[s][t], whole[t]), t) for t in kept if counts[lang, s][t] and of[s][t] > whole[t]]
            for part, ranked in (("pair", pairs), ("term", sorted(found, key=lambda r: (r[0], r[1].encode()))[:top])):
                ranked.sort(key=lambda r: (r[0], r[1].encode()))
                rows |= {(lang, s, part, item, -value, n + 1) for n, (value, item) in enumerate(ranked)}
    return rows


def audit(spark, documents):
    table = spark.createDataFrame([(*d, 1, 2) for d in documents], SCHEMA).repartition(3)
    return {tuple(r) for r in audit_sources(table).collect()}


def test_equals_a_plain_count(spark):
    rng = random.Random(3)
    words = ["the", "The", "été", "ÉTÉ", "a1b", "x-y", "\U0001f600", "zz￿"] + ["w" + chr(97 + i) for i in range(20)]
    documents = [(" ".join(rng.choice(words[:rng.choice((3, 12, 28))]) for _ in range(rng.randint(0, 30))),
                  rng.choice(("en", "de", None)), rng.choice(("a", "b", "c", "é", None, ""))) for _ in range(400)]
    documents += [(None, "en", "silent"), ("", "fr", "one"), ("...", "fr", "two"), ("rare", "es", "only")]
    assert audit(spark, documents) == expected(documents)


def test_empty_table_and_very_long_text(spark):
    assert audit(spark, []) == set()
    documents = [("ab " * 1_500_000, "en", "long"), ("cd" * 50_000, "en", "word")] + [("ab cd", "en", f"s{i % 2}") for i in range(12)]
    assert audit(spark, documents) == expected(documents)


def test_stripes_are_the_same_however_often_tasks_hand_them_over(spark):
    documents = spark.createDataFrame([(f"a b{i % 7} a", "en", f"s{i % 3}") for i in range(100)], "text string, lang string, source string")
    stripes = lambda limit: {(r.lang, r.term, r.docs, frozenset(map(tuple, r.sources)))
                             for r in merge_stripes(fold_stripes(documents, limit)).collect()}
    assert stripes(3) == stripes(1_000_000) and ("en", "a", 100, frozenset({("s0", 68), ("s1", 66), ("s2", 66)})) in stripes(3)


def test_a_term_of_several_sources_leaves_a_task_as_one_stripe(spark):
    documents = spark.createDataFrame([("a b a", "en", "x"), ("b", "en", "x"), ("c a", "en", "y"), ("a", "de", "y")],
                                      "text string, lang string, source string").coalesce(1)
    assert sorted((r.lang, r.term, r.docs, sorted(map(tuple, r.sources))) for r in fold_stripes(documents).collect()) == [
        ("de", "", 1, [("y", 0)]), ("de", "a", 1, [("y", 1)]), ("en", "", 3, [("x", 0), ("y", 0)]),
        ("en", "a", 2, [("x", 2), ("y", 1)]), ("en", "b", 2, [("x", 2)]), ("en", "c", 1, [("y", 1)])]
