"""Appending validated messages to the valid and failure tables.

One assessed, routed frame feeds both writes. It is kept for the two appends,
so each message is parsed once. Each write owns one
``_batch`` partition, so writing the same batch again (after a crash between
the two appends, or a replayed micro-batch) replaces its rows instead of
adding copies.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.operators.rules import LISTING_RULES, RuleSet
from tollgate.plans import quality as Q
from tollgate.session import new_work_dir
from tollgate.sinks import tables as T


def append_routed(
    rows: DataFrame, valid_table: str, failure_table: str, token: str, cache: bool = True
) -> None:
    """Write ``table_rows`` output to the two existing tables under ``token``.

    The rows are kept for the two appends, so each message is parsed once. With
    ``cache`` they stay with the executors (in memory, spilling to local disk).
    Without it they are written to a fresh folder below ``spark.checkpoint.dir``,
    for one-off loads larger than the executors' disks. Both ways route and stamp
    every row the same.
    """
    spark = rows.sparkSession
    T.require_tables(spark, valid_table, failure_table)
    source = rows.persist(StorageLevel.MEMORY_AND_DISK) if cache else _written(rows)
    try:
        valid, failed = Q.split_table_rows(source)
        T.write_valid(valid, valid_table, token)
        T.write_failures(failed, failure_table, token)
    finally:
        if cache:
            source.unpersist()


def _written(rows: DataFrame) -> DataFrame:
    """``rows``, computed once into a fresh shared folder and read from there."""
    path = os.path.join(new_work_dir(rows.sparkSession, "routed"), "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def validate_to_tables(
    messages: DataFrame,
    valid_table: str,
    failure_table: str,
    clock: Column | None = None,
    token: str | None = None,
    rules: RuleSet = LISTING_RULES,
    cache: bool = False,
) -> str:
    """Validate ``messages`` (a ``value`` column of bodies) once and append
    each row to exactly one of the two tables. Both tables must exist; nothing
    is written when either is missing. Returns the batch token. By default the
    checked rows pass through the shared working folder, so a load may be larger
    than the executors' disks; ``cache``: see ``append_routed``."""
    T.require_tables(messages.sparkSession, valid_table, failure_table)
    token = token or T.new_batch_token()
    stamp = Q.run_clock() if clock is None else clock
    routed = Q.table_rows(Q.assess(messages, stamp, rules))
    append_routed(routed, valid_table, failure_table, token, cache)
    return token


def gained_rows(spark, valid_table: str, failure_table: str, tokens: list[str] | None = None) -> DataFrame:
    """The rows of the given writes (all rows when ``tokens`` is None), with
    ``target`` naming the table and the 15 failure-table columns."""
    valid = T.read_table(spark, valid_table, tokens).withColumn("target", F.lit(T.VALID_TABLE))
    failed = T.read_table(spark, failure_table, tokens).withColumn(
        "target", F.lit(T.FAILURE_TABLE)
    )
    merged = valid.unionByName(failed, allowMissingColumns=True)
    return merged.select("target", *Q.FAILURE_COLUMNS)
