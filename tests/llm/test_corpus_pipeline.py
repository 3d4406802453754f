import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from corpus_pipeline import STAGES, run

CLEAN = "The river bends twice before the old mill and then it runs straight to the harbour of the town"
ITEM = "A farmer sells 12 baskets of apples for 3 dollars each and then he buys 12 more for 5 dollars"
# Made-up documents; the token is not a real one.
DOCUMENTS = [
    (1, CLEAN, "en", None, 94), (2, CLEAN + " again", "en", None, 100), (1, CLEAN, "en", None, 94),
    (3, f"See here. {ITEM}. Done.", "en", None, 1), (4, "12 34 !!", "en", None, 8), (5, None, None, None, None),
    (6, "My token = 0123456789abcdef0123 is here", None, None, 39), (7, "Le moulin est vieux", "fr", None, 19),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean"


def folder(spark, scratch, rows):
    spark.createDataFrame([(*r, True) for r in rows], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_each_stage_takes_effect(spark, scratch):
    path = folder(spark, scratch, DOCUMENTS)
    docs, left = spark.read.parquet(f"{path}/documents.parquet"), []
    for _, stage in STAGES[:-1]:
        columns = docs.columns
        docs = spark.createDataFrame(stage(spark, docs, path).collect(), SCHEMA)
        assert docs.columns == columns
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[1, 1, 2, 3, 6, 7], [1, 3, 6, 7], [1, 6, 7], [1, 6, 7]]
    assert docs.filter("doc_id = 6").first().text == "My token = [SECRET] is here"


def test_whole_run(spark, scratch):
    packed = run(spark, folder(spark, scratch, DOCUMENTS)).collect()
    assert sorted(i for r in packed for i in r.doc_ids) == [1, 6, 7]


def test_no_documents(spark, scratch):
    assert run(spark, folder(spark, scratch, [])).count() == 0
