"""Tasks over pings handle a bounded number of them, however large the table."""

from roadpulse.operators import cleaning
from roadpulse.plans import pings


def test_large_partitions_are_spread_over_more_tasks(spark):
    rows = spark.range(10 * cleaning.ROWS_PER_TASK, numPartitions=4)
    assert cleaning.spread(rows).rdd.getNumPartitions() == 10
    small = spark.range(1000, numPartitions=5)
    assert cleaning.spread(small).rdd.getNumPartitions() == 5


def test_vehicles_of_windows_are_counted_in_tasks_by_the_number_of_pings(spark, data_dir, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 200)
    found = pings.distinct_vehicles_window(spark, f"{data_dir}/sf0.001")
    assert found.rdd.getNumPartitions() >= 10
