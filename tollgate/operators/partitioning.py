"""Spreading a small-partitioned input over the cluster before heavy work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Spread ``df`` evenly over the cluster unless it has two partitions or more
    per core, so CPU-heavy parsing is not left to a few tasks.

    A feed landed as one large file with a single row group scans as one
    partition, and so does a micro-batch of one file. With a few partitions more
    than cores, most cores wait while the last ones are parsed. Such inputs are
    small relative to the cluster and are round-robin repartitioned; an input of
    many partitions keeps every core busy and is returned as it is, without a
    shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < 2 * parallelism:
        return df.repartition(parallelism)
    return df
