"""Groups of linked rows: connected components of a graph held in DataFrames."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame, work: str) -> DataFrame:
    """The group of every node of ``links`` (columns ``a`` and ``b`` of one
    orderable type, without nulls): ``node`` and ``first``, the least node that
    can be reached from it.

    In each round every node hands its larger neighbours, and then its smaller
    ones, over to the least node next to it. Distances shrink quickly, so a chain
    of any length takes few rounds, and a node with very many neighbours never
    has them gathered in one place. Each round is written to the shared folder
    ``work`` (new, or empty), which also cuts the lineage.
    """
    directed = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before, turn = _settled(directed, work, 0), None, 0
    while (state := edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before, turn = state, turn + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
        smaller = _to_least(larger.where("a <> b").distinct())
        moved = smaller.select(F.col("b").alias("a"), F.col("_least").alias("b")).where("a <> b")
        edges = _settled(moved.unionByName(smaller.select("a", F.col("_least").alias("b"))), work, turn)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("first"))


def _to_least(edges: DataFrame) -> DataFrame:
    """``edges`` with the least of ``a`` and all its neighbours as ``_least``."""
    least = edges.groupBy("a").agg(F.min("b").alias("_b"))
    return edges.join(least, "a").withColumn("_least", F.least("a", "_b"))


def _settled(edges: DataFrame, work: str, turn: int) -> DataFrame:
    path = os.path.join(work, f"round-{turn}")
    edges.distinct().write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)
