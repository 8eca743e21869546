"""Reports that follow listing records from their poll response to the bus.

They read the landed responses and a subscription whose messages carry the
``snapshot_id`` and 0-based ``position`` of the record that they were made
from. Records and messages meet in aggregations over their origin and a digest
of what the checks see of them, so only short rows are shuffled and a record
that was delivered very often costs no task more than its distinct contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions import text as X
from tollgate.operators import messages as M
from tollgate.operators import snapshots as S
from tollgate.operators import validate as V
from tollgate.operators.rules import LISTING_RULES, RuleSet
from tollgate.plans import quality as Q
from tollgate.plans.reports import count_if

MISSING = "missing"
ALTERED = "altered"
INTACT = "intact"

ORIGIN = ("snapshot_id", "position")


def _content() -> Column:
    """Digest of whether a parsed row is a record, and of its ten field texts."""
    return X.digest(F.to_json(F.struct("parseable", *Q.field_texts())))


def deliveries(snapshots: DataFrame, traced: DataFrame) -> DataFrame:
    """How each record of each accepted response arrived.

    ``snapshot_id``, ``position``, ``state`` (``intact`` when some message has
    the record's content, ``altered`` when it only has others, ``missing``
    without any) and ``last_published_at``. An empty array gives one row
    without a position; messages that name no such record give a row without
    a state.
    """
    # With the exchange, these are the columns that lost_records reads, so Spark can share the shuffle.
    elements = S.accepted_snapshots(snapshots, ["snapshot_id", "exchange"]).select(
        "snapshot_id", F.posexplode_outer(S.ELEMENTS).alias("position", "element")
    )
    records = M.parse_documents(elements, F.col("element"), F.lit(None).cast("string")).select(
        *ORIGIN, _content().alias("_content"), F.lit(1).alias("_sent"), F.lit(0).alias("_arrived"),
        F.lit(None).cast("timestamp").alias("publish_time"),
    )
    messages = M.parse_messages(traced.where(F.col("snapshot_id").isNotNull())).select(
        *ORIGIN, _content().alias("_content"), F.lit(0).alias("_sent"), F.lit(1).alias("_arrived"),
        "publish_time",
    )
    contents = records.unionByName(messages).groupBy(*ORIGIN, "_content").agg(
        F.max("_sent").alias("_sent"),
        F.max("_arrived").alias("_arrived"),
        F.max("publish_time").alias("publish_time"),
    )
    merged = contents.groupBy(*ORIGIN).agg(
        F.max("_sent").alias("_sent"),
        F.max("_arrived").alias("_arrived"),
        F.max(F.col("_sent") * F.col("_arrived")).alias("_same"),
        F.max("publish_time").alias("last_published_at"),
    )
    state = (
        F.when(F.col("_same") == 1, INTACT).when(F.col("_arrived") == 1, ALTERED).otherwise(MISSING)
    )
    return merged.select(*ORIGIN, F.when(F.col("_sent") == 1, state).alias("state"), "last_published_at")


def lost_records(snapshots: DataFrame, traced: DataFrame) -> DataFrame:
    """The records of accepted responses without an intact message, ready to be
    published again: ``snapshot_id``, ``position``, ``exchange``, ``reason``
    (``missing`` or ``altered``) and ``value``.

    The places of a response's lost records are gathered on one row, which is
    never larger than the response itself; only responses that lost something
    are parsed again. Responses are dealt out by id once, for both steps.
    """
    # The join needs ids; filtering for them here keeps both uses of the responses alike.
    dealt = snapshots.where("snapshot_id IS NOT NULL").repartition("snapshot_id")
    lost = deliveries(dealt, traced).where(
        F.col("state").isin(MISSING, ALTERED) & F.col("position").isNotNull()
    )
    places = lost.groupBy("snapshot_id").agg(
        F.collect_list(F.struct("position", F.col("state").alias("reason"))).alias("_lost")
    )
    affected = S.accepted_snapshots(
        dealt.join(places, "snapshot_id"), ["snapshot_id", "exchange", "_lost"]
    )
    picked = F.transform(
        "_lost",
        lambda place: F.struct(
            place["position"].alias("position"),
            place["reason"].alias("reason"),
            F.get(F.col(S.ELEMENTS), place["position"]).alias("element"),
        ),
    )
    elements = affected.select("snapshot_id", "exchange", F.inline(picked))
    return S.encode_elements(elements).select(*ORIGIN, "exchange", "reason", "value")


def reconcile_feed(snapshots: DataFrame, traced: DataFrame) -> DataFrame:
    """Per accepted response, how many of its records arrived intact, altered
    or not at all, and when its last message was published."""
    is_record = F.col("position").isNotNull()
    per_response = deliveries(snapshots, traced).groupBy("snapshot_id").agg(
        count_if(F.col("state").isNotNull()).alias("_accepted"),
        count_if(is_record & F.col("state").isNotNull()).alias("records"),
        *[count_if(is_record & (F.col("state") == s)).alias(s) for s in (INTACT, ALTERED, MISSING)],
        F.max("last_published_at").alias("last_published_at"),
    )
    about = snapshots.select("snapshot_id", "exchange", "fetched_at")
    return per_response.where(F.col("_accepted") > 0).join(about, "snapshot_id").select(
        "snapshot_id", "exchange", "fetched_at", "records", INTACT, ALTERED, MISSING, "last_published_at"
    )


def trace_failures(snapshots: DataFrame, traced: DataFrame, rules: RuleSet = LISTING_RULES) -> DataFrame:
    """Every failed message with the response and record that it came from.

    ``source_outcome`` is the outcome of the record in the response: ``valid``
    means that the record was damaged on its way. Copies of one message count
    once; failures without a known origin stay. Records are judged where their
    response is parsed, so only their outcomes are shuffled.
    """
    failed = M.keep_rows(
        V.annotate(M.parse_messages(traced), rules).withColumn(
            "error_details",
            F.when(F.col("parseable"), F.col("error_details")).otherwise(F.lit(M.PARSING_DETAILS)),
        ),
        F.col("outcome") != V.VALID,
        ["message_id", "publish_time", *ORIGIN, "outcome", "error_details"],
    ).dropDuplicates(["message_id"])
    elements = S.explode_elements(S.accepted_snapshots(snapshots, ["snapshot_id"]), ["snapshot_id"])
    documents = M.parse_documents(elements, F.col("element"), F.lit(None).cast("string"))
    sources = V.annotate(documents, rules).select(*ORIGIN, F.col("outcome").alias("source_outcome"))
    about = snapshots.select("snapshot_id", "exchange", "fetched_at")
    return (
        failed.join(sources, list(ORIGIN), "left")
        .join(about, "snapshot_id", "left")
        .select(
            "message_id", "publish_time", *ORIGIN, "exchange", "fetched_at", "outcome",
            "error_details", "source_outcome",
        )
    )
