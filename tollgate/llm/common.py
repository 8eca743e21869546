"""Helpers shared by the corpus operators: settled tables, text access and
connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.session import new_work_dir


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back.

    This cuts the lineage in a place that every executor can read, so a lost
    executor costs only its own tasks, and it keeps later passes from
    computing the rows again.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def bound_batches(spark: SparkSession, rows: int = 500) -> None:
    """Keep the batches that Python workers get small: texts can be long.

    Lowers ``spark.sql.execution.arrow.maxRecordsPerBatch`` for the session
    and leaves a setting that is already lower as it is.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key, "10000")) <= rows:
        spark.conf.set(key, str(rows))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected ``edges`` (``a``, ``b`` long).

    Returns ``node`` and ``root``, the smallest node that it reaches, for every
    node that has an edge to another one. Rounds of star contraction run until
    the edges stop changing; each round moves a node's neighbours to its
    smallest neighbour with joins and minimums, so no neighbourhood is ever
    gathered in one place.
    """
    edges = settle(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    seen = None
    while (state := _fingerprint(edges)) != seen:
        seen = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        outer = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = outer.groupBy("a").agg(F.min("b").alias("low"))
        inner = outer.join(lowest, "a")
        edges = settle(
            inner.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", F.col("low").alias("b"))).distinct(),
            "links",
        )
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return tuple(row)
