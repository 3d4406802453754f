import math
import random
import re
from collections import Counter

from roadpulse.llm import lexical_search
from roadpulse.llm.lexical_search import rank_documents

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(documents, items, top=50):
    """Every document scored for every item."""
    counts = [(d, Counter(terms(t))) for d, t in documents if terms(t)]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    rows = set()
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 100 - 50 + (50 * sum(c.values()) * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * ((1000000000 * c[t]) // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            scores += [(-score, doc)] if score > 0 else []
        rows |= {(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top])}
    return rows


def search(spark, documents, items):
    docs = spark.createDataFrame([(d, t, 1) for d, t in documents], "doc_id long, text string, score int").repartition(3)
    return {tuple(r) for r in rank_documents(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}


def made_up(seed):
    """Texts of two made-up languages, with many copies of a few."""
    rng = random.Random(seed)
    words = [["".join(rng.choice(letters) for _ in range(rng.randint(1, 3))) for _ in range(300)] for letters in ("abcdE1", "vwxyzé")]
    text = lambda k, n: " ".join(rng.choice(words[k][:rng.choice((5, 40, 300))]) for _ in range(n))
    documents = [(i, text(i % 2, rng.choice((1, 5, 60, 200)))) for i in range(900)]
    documents += [(1000 + i, documents[i % 3][1]) for i in range(300)]
    items = [(i, text(i % 2, 25)) for i in range(12)]
    return documents, items


def test_equals_scoring_every_document(spark, monkeypatch):
    documents, items = made_up(1)
    true = expected(documents, items)
    assert search(spark, documents, items) == true
    # Small trees and nodes, few documents searched first, several passes.
    for name, value in (("TREE_DOCUMENTS", 100), ("LEAF_DOCUMENTS", 4), ("FIRST_DOCUMENTS", 200), ("ITEMS_AT_ONCE", 5)):
        monkeypatch.setattr(lexical_search, name, value)
    assert search(spark, documents, items) == true


def test_odd_texts(spark):
    documents = [(1, None), (2, ""), (3, "..."), (4, "Été x"), (5, "x " * 700_000 + "rare"), (6, "y"), (6, "y"), (7, "x" * 100_000)]
    items = [(1, None), (2, "?"), (3, "rare été X x"), (4, "nothing here"), (5, "Y y"), (5, "x")]
    whole = [(1, None), (2, "?"), (3, "rare été X x"), (4, "nothing here"), (5, "Y y x")]
    found = search(spark, documents, items)
    assert found == expected(documents, whole) and {r[0] for r in found} == {3, 5}
    assert search(spark, [], items) == set() == search(spark, documents, [])
