"""The continuous validation job: one message stream, two table sinks.

Each micro-batch is stamped inside the streaming plan, so its processing
timestamp is the batch time recorded in the checkpoint and a replayed batch
gets the same value. ``foreachBatch`` then spreads the batch over the cores
(a batch of one landed file scans as one partition), parses and checks it,
and appends it to both tables under a token made of the checkpoint's query id
and the batch id: a batch replayed after a crash (even one between the two
appends) replaces its own rows, and a fresh checkpoint can never overwrite
rows of an older one.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollgate.operators import messages as M
from tollgate.operators.partitioning import spread
from tollgate.operators.rules import LISTING_RULES, RuleSet
from tollgate.plans import quality as Q
from tollgate.plans.feeder import assess_elements, feed_elements
from tollgate.plans.loading import append_routed
from tollgate.schemas import PROCESSING_TIMESTAMP
from tollgate.sinks import tables as T

DEFAULT_INTERVAL = "3600 seconds"


def checkpoint_query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id a streaming query keeps in its checkpoint across restarts."""
    line = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
    return json.loads(line)["id"]


def batch_token(query_id: str, batch_id: int) -> str:
    """The ``_batch`` value owned by one micro-batch of one query."""
    return f"{query_id}-{batch_id}"


def start(writer, trigger: str | None, available_now: bool):
    """Set the trigger: every ``trigger`` (default hourly), or one bounded run
    over everything available when ``available_now``."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or DEFAULT_INTERVAL)


def _as_is(batch: DataFrame) -> DataFrame:
    return batch


class _TableWriter:
    """``foreachBatch`` callback appending routed rows to the two tables;
    ``prepare`` turns the spread micro-batch into ``table_rows`` output."""

    def __init__(
        self,
        checkpoint: str,
        valid_table: str,
        failure_table: str,
        prepare: Callable[[DataFrame], DataFrame] = _as_is,
    ):
        self.checkpoint = checkpoint
        self.valid_table = valid_table
        self.failure_table = failure_table
        self.prepare = prepare
        self.query_id: str | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.query_id is None:
            self.query_id = checkpoint_query_id(batch.sparkSession, self.checkpoint)
        token = batch_token(self.query_id, batch_id)
        rows = self.prepare(spread(batch))
        append_routed(rows, self.valid_table, self.failure_table, token)


def stream_table_rows(
    stream: DataFrame,
    valid_table: str,
    failure_table: str,
    checkpoint: str,
    trigger: str | None = None,
    available_now: bool = False,
    name: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] = _as_is,
) -> StreamingQuery:
    """Append a stream to the two existing tables: each micro-batch, spread
    over the cores, is turned into ``table_rows`` output by ``prepare`` (by
    default it already is that output)."""
    T.require_tables(stream.sparkSession, valid_table, failure_table)
    writer = (
        stream.writeStream.foreachBatch(
            _TableWriter(checkpoint, valid_table, failure_table, prepare)
        )
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if name:
        writer = writer.queryName(name)
    return start(writer, trigger, available_now).start()


def run_quality_stream(
    source: DataFrame,
    valid_table: str,
    failure_table: str,
    checkpoint: str,
    trigger: str | None = None,
    available_now: bool = False,
    clock: Column | None = None,
    rules: RuleSet = LISTING_RULES,
) -> StreamingQuery:
    """Validate a stream of messages (``value`` bodies, e.g. from
    ``stream_messages``) and append each to the valid or the failure table.

    Both tables must exist; the query fails to start when one is missing.
    Restarting with the same ``checkpoint`` resumes where it stopped.
    """

    def prepare(batch: DataFrame) -> DataFrame:
        return Q.table_rows(Q.assess(batch, F.col(PROCESSING_TIMESTAMP), rules))

    stamped = M.stamp_processing_time(source, clock)
    return stream_table_rows(
        stamped, valid_table, failure_table, checkpoint, trigger, available_now,
        prepare=prepare,
    )


def deduplicated_stream(
    source: DataFrame,
    valid_table: str,
    failure_table: str,
    checkpoint: str,
    trigger: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """``run_quality_stream`` that writes each ``message_id`` of ``source`` once,
    however often and however late the bus delivers it.

    The ids seen so far are kept for good. They lie in RocksDB on the executors'
    disks, with changes saved to the checkpoint, so they need little memory and
    survive restarts.
    """
    spark = source.sparkSession
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    # A query keeps the setting that it was started with.
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return run_quality_stream(
            source.dropDuplicates(["message_id"]), valid_table, failure_table, checkpoint, trigger, available_now
        )
    finally:
        spark.conf.set(provider, before)


def snapshots_to_tables_stream(
    source: DataFrame,
    valid_table: str,
    failure_table: str,
    checkpoint: str,
    trigger: str | None = None,
    available_now: bool = False,
    rules: RuleSet = LISTING_RULES,
) -> StreamingQuery:
    """Split each newly landed response of ``source`` (from
    ``stream_snapshots``) into records, validate them and append each to the
    valid or the failure table; rejected responses are skipped."""

    def prepare(batch: DataFrame) -> DataFrame:
        elements = feed_elements(batch, (PROCESSING_TIMESTAMP,))
        return Q.table_rows(assess_elements(elements, F.col(PROCESSING_TIMESTAMP), rules))

    stamped = M.stamp_processing_time(source)
    return stream_table_rows(
        stamped, valid_table, failure_table, checkpoint, trigger, available_now,
        prepare=prepare,
    )
