import numpy as np
from pyspark.sql import functions as F

from roadpulse.llm import vector_search
from roadpulse.llm.vector_search import search_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string"


def search(spark, rows, **options):
    table = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x")
                                   for i, v in rows], SCHEMA)
    found = search_neighbours(table, F.col("vec_id") % 20 == 0, **options).orderBy("query_id", "rank").collect()
    return {q: [(r.rank, r.vec_id, r.score) for r in found if r.query_id == q] for q in {r.query_id for r in found}}


def expected(rows, nearest=20):
    """All vectors compared with each query."""
    ids, vectors = zip(*dict(rows).items())
    vectors = np.array(vectors, np.float32).astype(float)
    result = {}
    for i, query in zip(ids, vectors):
        if i % 20 == 0:
            scores = (vectors * query).sum(1)
            order = [k for k in sorted(range(len(ids)), key=lambda k: (-scores[k], ids[k])) if ids[k] != i][:nearest]
            result[i] = [(n + 1, ids[k], scores[k]) for n, k in enumerate(order)]
    return result


def test_finds_nearly_all_neighbours_of_clustered_vectors(spark):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(12, 10)) * rng.uniform(0.5, 3, (12, 1))
    rows = [(i, middles[i % 12] + 0.4 * rng.normal(size=10)) for i in range(3000)]
    found, true = search(spark, rows), expected(rows)
    assert found.keys() == true.keys() and all(len(f) == 20 for f in found.values())
    hits = [len({i for _, i, _ in found[q]} & {i for _, i, _ in true[q]}) for q in true]
    assert np.mean(hits) >= 0.9 * 20
    scores = {q: {i: s for _, i, s in expected(rows, 3000)[q]} for q in list(true)[:5]}
    assert all(abs(scores[q][i] - s) < 1e-12 for q in scores for _, i, s in found[q])


def test_equal_vectors_tie_by_id_and_odd_ones_take_no_part(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 16)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 4)
    rng = np.random.default_rng(6)
    good = [(i, [0.1, 0.7, 0.3]) for i in range(200)] + [(i, rng.normal(size=3).round(1) + 2) for i in range(200, 300)]
    nan, inf = float("nan"), float("inf")
    odd = [(400, None), (420, [0, 0, 0]), (440, [nan, 1, 1]), (460, [1, inf, 1]), (480, [1, None, 1]), (500, [1, 2]), (520, [])]
    found = search(spark, good + good[:50] + odd, recall=1.0)
    assert found == expected(good)


def test_few_and_no_rows(spark):
    assert search(spark, []) == {} == search(spark, [(20, None)]) == search(spark, [(20, [1, 2])])
    assert search(spark, [(0, [1]), (20, [2]), (3, [-1])]) == {0: [(1, 20, 2.0), (2, 3, -1.0)], 20: [(1, 0, 2.0), (2, 3, -2.0)]}
