"""Publishing only what is new in a poll, instead of its whole listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.functions import json as J
from tollgate.functions import text as X
from tollgate.operators import snapshots as S


def feeder_changes(snapshots: DataFrame) -> DataFrame:
    """``snapshot_id, position, exchange, value`` of every element that the
    exchange's previous accepted response does not hold.

    Responses follow each other by ``fetched_at``, then ``snapshot_id``. Elements
    are compared as JSON values, and one that a response repeats counts once, at
    its first position. An exchange's first response is news as a whole.

    Only the times of the responses are put in order. Each element then meets its
    equals of the previous response in one aggregation by response and content.
    Responses are dealt out by id before they are split, so their elements stay
    where they are parsed and only digests of them are sent to the next response.
    """
    dealt = snapshots.repartition("snapshot_id")
    accepted = S.accepted_snapshots(dealt, ["snapshot_id", "exchange", "fetched_at"], keys=("snapshot_id",))
    elements = S.encode_elements(S.explode_elements(accepted, ["snapshot_id", "exchange"]))
    content = F.coalesce(J.comparable_text(F.col("element")), F.lit("null"))
    own = elements.select("snapshot_id", "exchange", X.digest(content).alias("content"), "position", "value")

    times = accepted.select(F.col("snapshot_id").alias("_id"), "exchange", "fetched_at")
    following = F.lead("_id").over(Window.partitionBy("exchange").orderBy("fetched_at", "_id"))
    steps = times.select("_id", following.alias("_next")).where(
        "_id IS NOT NULL AND _next IS NOT NULL")
    # A plain equality would filter this side's responses first, and they would be dealt out twice.
    before = own.select("snapshot_id", "content").join(steps, F.col("snapshot_id").eqNullSafe(F.col("_id"))).select(
        F.col("_next").alias("snapshot_id"), "content").repartition("snapshot_id")
    met = own.unionByName(before, allowMissingColumns=True).groupBy("snapshot_id", "content").agg(
        F.min_by(F.struct("exchange", "position", "value"), "position").alias("first"),
        F.count(F.lit(1)).alias("all"), F.count("position").alias("own"))
    return met.where("all = own").select("snapshot_id", "first.position", "first.exchange", "first.value")
