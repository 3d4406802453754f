import pytest
from pyspark.sql import functions as F

from roadpulse.operators.components import connected_components


def test_long_chain_and_stars(spark):
    chain = [(i, i + 1) for i in range(500)]
    star = [(1000, 1000 + i) for i in range(1, 50)]
    edges = spark.createDataFrame(chain + star + [(7, 7), (3, 2), (2000, 2000)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(501)} | {1000 + i: 1000 for i in range(50)}


@pytest.mark.parametrize("rows", [[], [(1, 1)]])
def test_no_edges(spark, rows):
    assert connected_components(spark.createDataFrame(rows, "a long, b long")).count() == 0


def test_struct_nodes(spark):
    edges = spark.createDataFrame([("x", 1, 2), ("y", 2, 3)], "k string, a int, b int").select(
        F.struct("k", F.col("a").alias("n")).alias("a"), F.struct("k", F.col("b").alias("n")).alias("b"))
    assert {(*r.node, *r.component) for r in connected_components(edges).collect()} == {
        ("x", 1, "x", 1), ("x", 2, "x", 1), ("y", 2, "y", 2), ("y", 3, "y", 2)}
