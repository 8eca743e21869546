"""The poll-driven feeder as a stream: each newly landed response is published.

The file source hands every landed response to exactly one micro-batch per
checkpoint. Each micro-batch is published with ``publish_feed`` under a token
made of the checkpoint's query id and the batch id, so a replayed batch
rewrites its own folder and no response is published twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tollgate.operators.partitioning import spread
from tollgate.plans.feeder import publish_feed
from tollgate.streaming.quality import batch_token, checkpoint_query_id, start


class _FeedWriter:
    def __init__(self, checkpoint: str, sink: str | None, counts_path: str, fmt: str, options):
        self.checkpoint = checkpoint
        self.sink = sink
        self.counts_path = counts_path
        self.fmt = fmt
        self.options = options
        self.query_id: str | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.query_id is None:
            self.query_id = checkpoint_query_id(batch.sparkSession, self.checkpoint)
        token = batch_token(self.query_id, batch_id)
        publish_feed(spread(batch), self.sink, self.counts_path, token, self.fmt, self.options)


def feeder_stream(
    source: DataFrame,
    sink: str | None,
    counts_path: str,
    checkpoint: str,
    trigger: str | None = None,
    available_now: bool = False,
    fmt: str = "parquet",
    options: dict | None = None,
) -> StreamingQuery:
    """Publish the records of each response landing in ``source`` (a stream
    from ``stream_snapshots``); the trigger defaults to hourly."""
    writer = (
        source.writeStream.foreachBatch(_FeedWriter(checkpoint, sink, counts_path, fmt, options))
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, trigger, available_now).start()
