"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.session import shared_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """node and component for every node of an edge; the component is named by
    its least node.

    Nodes may be of any type with an order, structs included.  Alternating
    large-star and small-star steps tie each node to ever smaller neighbours
    until every component is one star.  The number of rounds grows with the
    logarithm of the longest chain, and rounds end only when nothing changes.
    Each is written to the session's checkpoint folder, so a lost executor
    costs one round at most.
    """

    shared_dir(edges.sparkSession)

    def written(stars: DataFrame) -> tuple[DataFrame, tuple]:
        stars = stars.distinct().checkpoint()
        return stars, tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())

    stars, state = written(edges.filter(F.col(a) != F.col(b))
                                .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")))
    while state[0]:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars, after = written(small.unionByName(low.withColumnRenamed("m", "v")))
        if after == state:
            break
        state = after
    return (stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
                 .unionByName(stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
