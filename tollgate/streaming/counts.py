"""Running outcome counts over the message stream.

A streaming aggregation keeps one count per outcome in the checkpointed state
store; each trigger adds its micro-batch (pre-aggregated in every task before
the shuffle) and rewrites the whole, small result, so the output always holds
the counts over everything read so far and a restart never counts a row twice.

The parse runs inside the streaming plan, ahead of the stateful aggregation,
so a micro-batch of one landed file would be parsed by one task; ``spread_to``
round-robins the raw rows of every micro-batch over that many partitions
first. Leave it unset for a feed whose batches already span many files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollgate.plans import quality as Q
from tollgate.streaming.quality import start


def _as_is(batch: DataFrame) -> DataFrame:
    return batch


class View:
    """The whole result of a running aggregation, written anew after every trigger.

    Each trigger writes a version of its own and then announces it, so readers
    see one complete version, never a half-written one. Versions before the
    latest can be deleted once no reader uses them. ``finish`` turns the
    aggregation's rows into the result.
    """

    def __init__(self, output: str, finish: Callable[[DataFrame], DataFrame] = _as_is):
        self.output, self.finish = output.rstrip("/"), finish

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            self.finish(batch).write.mode("overwrite").parquet(f"{self.output}/version={batch_id}")
            done = batch.sparkSession.range(batch_id, batch_id + 1, 1, 1)
            done.write.mode("append").parquet(f"{self.output}/complete")
        finally:
            batch.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """The latest complete version."""
        latest = spark.read.schema("id long").parquet(f"{self.output}/complete").agg(F.max("id")).first()[0]
        return spark.read.parquet(f"{self.output}/version={latest}")


def outcome_counts(messages: DataFrame) -> DataFrame:
    """``outcome, messages``: rows per outcome (batch or stream)."""
    assessed = Q.assess(messages, F.lit(None).cast("timestamp"))
    return assessed.groupBy("outcome").agg(F.count(F.lit(1)).alias("messages"))


def stream_dimension_counts(
    source: DataFrame,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
    available_now: bool = False,
    spread_to: int | None = None,
) -> StreamingQuery:
    """Keep ``outcome_counts`` of the stream ``source`` up to date in the
    folder ``output`` (see ``read_counts``), renewed after every trigger; ``spread_to``
    spreads each micro-batch over that many partitions before parsing."""
    if spread_to:
        source = source.repartition(spread_to)
    writer = (
        outcome_counts(source)
        .writeStream.outputMode("complete")
        .foreachBatch(View(output))
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, trigger, available_now).start()


def read_counts(spark: SparkSession, output: str) -> DataFrame:
    return View(output).read(spark)
