"""Reports over the contents of the feed: listing versions, shared identifiers
and the keys that payloads carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.functions import json as J
from tollgate.functions.time import utc_day
from tollgate.operators import messages as M
from tollgate.operators import validate as V
from tollgate.plans import quality as Q
from tollgate.plans.reports import count_if, valid_messages

_KINDS = ("string", "number", "boolean", "null", "array", "object")


def _runs(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Add ``_run``: numbers the stretches of neighbouring rows with equal fields."""
    ordered = Window.partitionBy(*keys).orderBy(*order)
    content = F.struct(*Q.field_texts())
    marked = rows.withColumn("_new", (~content.eqNullSafe(F.lag(content).over(ordered))).cast("int"))
    return marked.withColumn("_run", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))


def listing_history(assessed: DataFrame) -> DataFrame:
    """Every version of each valid (``symbol``, ``mic``) listing with the
    period in which it held.

    A version is a run of messages, by publish time and id, whose ten field
    texts are equal. Runs are found per UTC day first and joined over the days
    afterwards, so a listing that is published very often is never sorted as a
    whole: one task gets its messages of a day, then one row per run.
    """
    fields = Q.field_texts()
    pair, order = ["symbol", "mic"], ["valid_from", "_first_id"]
    kept = valid_messages(assessed, [*fields, "publish_time", "message_id"])
    dated = kept.withColumn("_day", utc_day(F.col("publish_time")))
    # The fields are equal within a run; as keys they keep the aggregation hashed.
    daily = _runs(dated, [*pair, "_day"], ["publish_time", "message_id"]).groupBy(*fields, "_day", "_run").agg(
        F.min(F.struct("publish_time", "message_id")).alias("_first"),
        F.count(F.lit(1)).alias("records"),
    ).withColumns({"valid_from": F.col("_first.publish_time"), "_first_id": F.col("_first.message_id")})
    versions = _runs(daily.drop("_run", "_first"), pair, order).groupBy(*fields, "_run").agg(
        F.min("valid_from").alias("valid_from"), F.sum("records").alias("records")
    )
    following = F.lead("valid_from").over(Window.partitionBy(*pair).orderBy("_run"))
    return versions.select(
        *fields, F.col("_run").alias("version"), "valid_from", following.alias("valid_to"), "records"
    )


def figi_conflicts(assessed: DataFrame) -> DataFrame:
    """FIGIs that several valid (``symbol``, ``mic``) listings carry, one row
    per FIGI and listing, with the number of such listings.

    Messages are reduced to one row per FIGI and listing first. The listings of
    a FIGI are then counted in an aggregate that combines before the shuffle, so
    a placeholder that very many listings carry is not gathered in one task.
    """
    carried = M.keep_rows(
        assessed,
        (F.col("outcome") == V.VALID) & ~V.missing("figi"),
        ["figi", "symbol", "mic", "publish_time"],
    )
    listings = carried.groupBy("figi", "symbol", "mic").agg(
        F.min("publish_time").alias("first_seen"), F.max("publish_time").alias("last_seen")
    )
    shared = listings.groupBy("figi").agg(F.count(F.lit(1)).alias("listings")).where("listings > 1")
    return listings.join(shared, "figi").select(
        "figi", "symbol", "mic", "listings", "first_seen", "last_seen"
    )


def payload_profile(messages: DataFrame) -> DataFrame:
    """The top-level keys that parseable payloads carry, with the JSON types of
    their values, to expose unknown, misspelled or retyped fields.

    Values are counted per key and distinct text first, so that a key which
    every message has is spread over the tasks.
    """
    parsed = M.filter_parseable(M.parse_messages(messages), [M.RECORD, "publish_time"])
    entries = parsed.select(F.explode(M.RECORD).alias("key", "_value"), "publish_time")
    typed = entries.withColumns({
        "key": J.without_marks(F.col("key")),
        "_kind": F.coalesce(J.json_type(J.json_text(F.col("_value"))), F.lit("null")),
    })
    text = F.when(F.col("_kind") == "string", J.value_text(F.col("_value")))
    per_text = typed.withColumn("_text", text).groupBy("key", "_kind", "_text").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("publish_time").alias("_first"),
        F.max("publish_time").alias("_last"),
    )

    def rows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_rows")).otherwise(0))

    kind = F.col("_kind")
    return per_text.groupBy("key").agg(
        F.sum("_rows").alias("messages"),
        *[rows(kind == k).alias(f"{k}s") for k in _KINDS],
        rows(F.col("_text") == "").alias("empty_strings"),
        count_if(kind == "string").alias("distinct_strings"),
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
    ).select(
        "key", F.col("key").isin(*Q.field_texts()).alias("known"), "messages", "strings", "empty_strings",
        "distinct_strings", "numbers", "booleans", "nulls", "arrays", "objects", "first_seen", "last_seen",
    )
