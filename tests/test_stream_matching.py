"""Matching on a stream."""

from roadpulse.operators import matching


def test_streams_do_not_broadcast_the_catalogue(spark, scratch, capsys):
    spark.createDataFrame([(52.0, 4.0), (10.0, 4.0), (None, 4.0)], "latitude double, longitude double").write.parquet(f"{scratch}/in")
    segments = spark.createDataFrame([("a", 1, 52.001, 4.0), ("b", 2, 52.003, 4.0)], "segment_id string, ord bigint, lat double, lon double")
    pings = spark.readStream.schema("latitude double, longitude double").parquet(f"{scratch}/in")
    query = (matching.nearest_segment(pings, segments).writeStream.format("memory").queryName("matched")
                     .trigger(availableNow=True).start())
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan
    assert sorted(r.segment_id for r in spark.table("matched").collect()) == ["a", "unknown", "unknown"]
