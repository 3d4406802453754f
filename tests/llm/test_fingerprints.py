from pyspark.sql import functions as F

from roadpulse.llm.fingerprints import as_text, delete, fingerprint, fingerprint_documents, insert, likeness


def prints(spark, *texts):
    rows = fingerprint_documents(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                                       "id int, text string, fingerprint string"))
    return [r.fingerprint for r in rows.orderBy("id").collect()]


def test_order_does_not_matter_but_repeats_do(spark):
    a, b, c, d, e, empty, null = prints(spark, "one\ntwo, three\ntwo", "two\none\ntwo, three", "one\ntwo, three",
                                        "two, three\none\ntwo", "one\ntwo three\ntwo", "", None)
    assert a == b == d and a != c and a != e
    assert empty == null == [0] * len(a)


def test_paragraphs_can_be_added_and_taken_out(spark):
    texts = spark.createDataFrame([("é one\ntwo", "three. four")], "a string, b string")
    a, b, both = fingerprint(F.col("a")), fingerprint(F.col("b")), fingerprint(F.concat_ws("\n", "a", "b"))
    row = texts.select(insert(a, b).alias("sum"), both.alias("both"), delete(both, b).alias("rest"), a.alias("a"),
                       as_text(a).alias("text")).first()
    assert row["sum"] == row["both"] and row["rest"] == row["a"]
    assert len(row["text"]) == 16 * len(row["a"])


def test_likeness_follows_the_clauses_in_common(spark):
    clauses = [f"clause {i}" for i in range(300)]
    texts = {share: ". ".join(clauses[:int(300 * share)] + [f"other {i}" for i in range(300 - int(300 * share))])
             for share in (0.0, 0.5, 0.9, 1.0)}
    frame = spark.createDataFrame([(s, t, ". ".join(clauses)) for s, t in texts.items()] + [(-1.0, "", "a"), (-2.0, "", None)],
                                  "share double, a string, b string")
    near = {r.share: r.near for r in frame.select(
        "share", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near")).collect()}
    for share in texts:
        assert abs(near[share] - share / (2 - share)) < 0.25
    assert near[1.0] == 1 and near[-1.0] == 0 and near[-2.0] == 1


def test_empty_table(spark):
    assert fingerprint_documents(spark.createDataFrame([], "text string")).count() == 0
