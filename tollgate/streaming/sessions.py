"""Live views built on session windows: bursts of failures and silent exchanges.

Both keep one small row per session in the checkpointed state store: a late row
extends a session or joins two, and nothing is ever too late. After every trigger
the whole view is written again (see ``counts.View``), so it always holds what is
true for everything read so far, and a restart neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollgate.operators import snapshots as S
from tollgate.plans import quality as Q
from tollgate.plans.reports import count_if, exchange_group, settled
from tollgate.streaming.counts import View
from tollgate.streaming.quality import start

#: A failure this long after the one before still belongs to its burst.
BURST_GAP_S = 600


def _sessions(points: DataFrame, key: str, ts: str, gap_s: Column, *measures: Column) -> DataFrame:
    """Per ``key``, stretches of ``ts`` with steps of at most ``gap_s`` seconds, with their first and last value."""
    # A session ends its gap after its last row and takes in rows up to that end.
    window = F.session_window(ts, F.concat(gap_s.cast("string"), F.lit(" seconds")))
    return points.groupBy(key, window).agg(F.min(ts).alias("first_at"), F.max(ts).alias("last_at"), *measures)


def failure_bursts(messages: DataFrame, gap_s: int = BURST_GAP_S) -> DataFrame:
    """Bursts of failed messages per exchange group, batch or stream:
    ``exchange``, ``started_at``, ``ended_at``, ``failures`` and ``parsing``."""
    assessed = Q.assess(messages, F.lit(None).cast("timestamp"))
    failed = settled(assessed, ["exchange", "publish_time", "outcome"]).where(F.col("outcome") != Q.OUTCOME_VALID)
    grouped = failed.withColumn("exchange", exchange_group(F.col("exchange")))
    bursts = _sessions(grouped, "exchange", "publish_time", F.lit(gap_s), F.count(F.lit(1)).alias("failures"),
                       count_if(F.col("outcome") == Q.OUTCOME_PARSING).alias("parsing"))
    return bursts.select("exchange", F.col("first_at").alias("started_at"), F.col("last_at").alias("ended_at"),
                         "failures", "parsing")


def stream_failure_bursts(source: DataFrame, output: str, checkpoint: str, trigger: str | None = None,
                          available_now: bool = False, spread_to: int | None = None) -> StreamingQuery:
    """Keep ``failure_bursts`` of a message stream up to date in ``output``; ``spread_to`` as in
    ``stream_dimension_counts``."""
    bursts = failure_bursts(source.repartition(spread_to) if spread_to else source)
    return _keep(bursts, View(output), checkpoint, trigger, available_now)


def _keep(view: DataFrame, writer, checkpoint: str, trigger: str | None, available_now: bool) -> StreamingQuery:
    stream = view.writeStream.outputMode("complete").foreachBatch(writer).option("checkpointLocation", checkpoint)
    return start(stream, trigger, available_now).start()


def poll_runs(snapshots: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Runs of accepted polls of each listed exchange whose steps are at most twice its interval.

    One more run, without an ``exchange``, spans all responses and tells the
    latest time seen. Works on a batch or a stream of responses.
    """
    judged = settled(S.snapshot_acceptance(snapshots), ["exchange", "fetched_at", "accepted"])
    listed = exchanges.select(F.col("exchange_code").alias("_code"), (2 * F.col("poll_interval_s")).alias("_gap"))
    known = judged.join(listed, (F.col("exchange") == F.col("_code")) & F.col("accepted"), "left")
    century = F.lit(3_200_000_000).cast("long")
    clock = F.struct(F.lit(None).cast("string").alias("exchange"), century.alias("gap"))
    poll = F.struct(F.col("_code").alias("exchange"), F.col("_gap").cast("long").alias("gap"))
    both = F.when(F.col("_code").isNull(), F.array(clock)).otherwise(F.array(clock, poll))
    points = known.select("fetched_at", F.inline(both))
    return _sessions(points, "exchange", "fetched_at", F.col("gap")).select("exchange", "first_at", "last_at")


def silences(runs: DataFrame, exchanges: DataFrame) -> DataFrame:
    """The silences between the ``poll_runs`` of each exchange: ``exchange_code``,
    ``silent_from`` and ``resumed_at``, null while nothing has followed.

    An exchange without any poll gives one row with both times null. The runs
    are few, one per silence, so ordering them by exchange is cheap.
    """
    latest = runs.where("exchange IS NULL").select(F.max("last_at").alias("_now"))
    following = F.lead("first_at").over(Window.partitionBy("exchange").orderBy("first_at"))
    ends = runs.where("exchange IS NOT NULL").select("exchange", "last_at", following.alias("resumed_at"))
    # ``latest`` has exactly one row.
    joined = exchanges.select("exchange_code", "poll_interval_s").join(
        ends, F.col("exchange_code") == F.col("exchange"), "left").join(F.broadcast(latest), F.lit(True), "left")
    open_since = F.unix_micros("_now") - F.unix_micros("last_at") > F.col("poll_interval_s").cast("long") * 2_000_000
    silent = F.col("exchange").isNull() | F.col("resumed_at").isNotNull() | open_since
    return joined.where(silent).select("exchange_code", F.col("last_at").alias("silent_from"), "resumed_at")


def stream_silent_exchanges(source: DataFrame, exchanges: DataFrame, output: str, checkpoint: str,
                            trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Keep the ``silences`` of a stream of poll responses up to date in ``output``.

    An alert appears while the silence is still open, as soon as any response
    shows that the time is over; a late poll corrects it.
    """
    view = View(output, lambda runs: silences(runs, exchanges))
    return _keep(poll_runs(source, exchanges), view, checkpoint, trigger, available_now)


def read_view(spark: SparkSession, output: str) -> DataFrame:
    return View(output).read(spark)
