import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from roadpulse.llm.near_dedup import describe_batches, link_documents, parities


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected(rows):
    """Components found by comparing every pair."""
    sets = [shingles(text) for _, text in rows]
    component = {doc_id: doc_id for doc_id, _ in rows}
    for i, (a, _) in enumerate(rows):
        for j, (b, _) in enumerate(rows[:i]):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {k: low if v == high else v for k, v in component.items()}
    return {(doc_id, len(s), component[doc_id], component[doc_id] == doc_id) for (doc_id, _), s in zip(rows, sets)}


def families(seed):
    """Made-up texts: copies edited more and more, so that links form chains."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    texts = []
    for size in (1, 2, 3, 40, 60):
        base = [word() for _ in range(rng.choice((4, 30, 150)))]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randint(0, max(len(base) // 25, 1))):
                copy[rng.randrange(len(copy))] = word()
            if rng.random() < 0.3:
                base = copy
            texts.append(" ".join(copy))
    return texts


ODD = ["", None, " \n\t", "one", "ONE", "one two", "a b c d", "a b c d e", "a b c d e f", "x " * 30_000, "x " * 40]


def test_groups_match_a_comparison_of_all_pairs(spark):
    texts = families(1) + families(2) + ODD
    rows = list(zip(random.Random(3).sample(range(10_000), len(texts)), texts))
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    assert {tuple(r) for r in link_documents(documents.repartition(5)).collect()} == expected(rows)


def test_short_texts_at_the_threshold_are_linked(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(n)) for i in range(1000) for n in (7, 8)]
    rows = link_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 for i in range(len(texts))}


def test_repeated_and_missing_ids(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (None, None)]
    found = link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in found if r.doc_id) == [(3, 2, 3, True), (5, 2, 3, False), (5, 2, 3, False)]
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)] * 2


def test_empty_table(spark):
    assert link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_parities_never_differ_in_more_bits_than_the_sets_do():
    rng = np.random.default_rng(5)
    for size in (0, 1, 150, 5_000):
        base = rng.integers(0, 1 << 63, size, np.uint64)
        for changed in (0, size // 7, size):
            other = np.concatenate([base[changed:], rng.integers(0, 1 << 63, changed, np.uint64)])
            bits = np.bitwise_count(parities(base) ^ parities(other)).sum()
            assert bits <= len(np.setxor1d(base, other))
            assert changed == 0 or bits > 0


def test_memory_of_a_task_does_not_grow_with_the_rows_of_a_batch():
    def peak(rows):
        batch = pa.record_batch({"doc_id": range(rows), "text": [f"one two three four five w{i}" for i in range(rows)]})
        tracemalloc.start()
        found = sum(len(part) for part in describe_batches([batch]))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert found == rows
        return most

    assert peak(4000) < 1.5 * peak(500)
