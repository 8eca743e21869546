"""Spreading: a frame with few partitions for the cores is spread evenly over them
with its rows intact; one with enough partitions is left without a shuffle."""

from __future__ import annotations

from tollgate.operators.partitioning import spread


def test_few_partitions_are_spread_and_rows_kept(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(0, 1000, numPartitions=1)
    spread_out = spread(narrow)
    assert spread_out.rdd.getNumPartitions() == cores
    assert sorted(r.id for r in spread_out.collect()) == list(range(1000))


def test_enough_partitions_are_left_alone(spark):
    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, numPartitions=cores * 2)
    assert spread(wide) is wide


def test_no_core_waits_for_one_partition_too_many(spark):
    cores = spark.sparkContext.defaultParallelism
    uneven = spark.range(0, 1000, numPartitions=cores + 1)
    sizes = spread(uneven).rdd.glom().map(len).collect()
    assert len(sizes) == cores and sum(sizes) == 1000
    assert max(sizes) - min(sizes) <= cores + 1
