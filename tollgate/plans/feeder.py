"""The feeder: landed poll responses to one bus message per listing record.

A response is accepted or skipped whole (see ``snapshot_acceptance``); each
element of an accepted array becomes one message whose body is the element's
compact UTF-8 JSON. Every poll republishes its whole listing, with no diffing
against earlier polls.

Besides the messages, the feeder reports the exchange and element count of
each accepted response. Both outputs of one run (or one micro-batch) are
written under one ``_batch`` folder that the write replaces as a whole, so a
retried or replayed write publishes its messages once.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions import json as J
from tollgate.operators import messages as M
from tollgate.operators import snapshots as S
from tollgate.operators import validate as V
from tollgate.operators.rules import LISTING_RULES, RuleSet
from tollgate.schemas import BATCH_COLUMN
from tollgate.sinks import bus

MESSAGE_ATTRIBUTES = ("snapshot_id", "exchange", "position")


def feed_elements(snapshots: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Accepted responses split into ``snapshot_id, exchange, fetched_at,
    position, element`` rows (after any ``extra`` columns of the response),
    one per array element of any JSON type."""
    keep = ["snapshot_id", "exchange", "fetched_at", *extra]
    return S.explode_elements(S.accepted_snapshots(snapshots, keep), keep)


def feed_messages(snapshots: DataFrame) -> DataFrame:
    """``snapshot_id, exchange, position, value``: the message of each element."""
    return S.encode_elements(feed_elements(snapshots)).select(*MESSAGE_ATTRIBUTES, "value")


def assess_elements(elements: DataFrame, clock: Column | None, rules: RuleSet = LISTING_RULES) -> DataFrame:
    """Judge each element as the message its JSON text would be.

    The element is already parsed, so it is checked directly instead of being
    serialized and parsed again; a JSON object parses back to itself, so the
    outcome is the same. ``original_payload`` is the element's JSON text.
    """
    documents = M.parse_documents(elements, F.col("element"), J.json_text(F.col("element")))
    return M.stamp_processing_time(V.annotate(documents, rules), clock)


def _batch_path(root: str, token: str) -> str:
    return os.path.join(root, f"{BATCH_COLUMN}={token}")


def publish_feed(
    snapshots: DataFrame,
    sink: str | None,
    counts_path: str,
    token: str,
    fmt: str = "parquet",
    options: dict | None = None,
) -> None:
    """Publish the messages of ``snapshots`` and write the per-response counts.

    File sinks get the messages in ``<sink>/_batch=<token>``, ``parquet`` with
    their ``snapshot_id``, ``exchange`` and ``position`` attributes; the counts
    land in ``<counts_path>/_batch=<token>``. Rewriting a token replaces its
    folders. A topic (``kafka``, without ``sink``) only ever grows, so a batch
    that is published again is delivered again. A failed write fails the job.
    """
    columns = ["snapshot_id", "exchange", "fetched_at"]
    accepted = S.accepted_snapshots(snapshots, columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = accepted.select("snapshot_id", "exchange", "record_count")
        counts.write.mode("overwrite").parquet(_batch_path(counts_path, token))
        published = S.encode_elements(S.explode_elements(accepted, columns))
        if fmt == "kafka":
            bus.publish_messages(published, sink, fmt, (), options)
        else:
            attributes = MESSAGE_ATTRIBUTES if fmt == "parquet" else ()
            target = _batch_path(sink, token)
            bus.publish_messages(published, target, fmt, attributes, options, mode="overwrite")
    finally:
        accepted.unpersist()


def read_feed(spark: SparkSession, sink: str) -> DataFrame:
    """Messages published to a ``parquet`` feed folder, bookkeeping dropped."""
    return spark.read.parquet(sink).drop(BATCH_COLUMN)


def read_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The per-response counts the feeder reported."""
    return spark.read.parquet(counts_path).drop(BATCH_COLUMN)
