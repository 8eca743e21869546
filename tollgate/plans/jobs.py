"""Ready-to-run jobs over a dataset folder.

A dataset folder holds the landed tables as ``messages.parquet``,
``snapshots.parquet`` and ``exchanges.parquet``. Every function here takes a
session and that folder and returns a DataFrame; jobs that write tables or
sinks do so first, under a fresh folder below ``spark.checkpoint.dir``, and
return what was written, read back.

Message-level jobs use the message's ``publish_time`` as the clock, so their
output is reproducible; the table-loading jobs stamp real processing time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import messages as M
from tollgate.operators import snapshots as S
from tollgate.operators import validate as V
from tollgate.operators.partitioning import spread
from tollgate.plans import changes as CH
from tollgate.plans import dependencies as DP
from tollgate.plans import feeder as FD
from tollgate.plans import history as H
from tollgate.plans import polls as P
from tollgate.plans import quality as Q
from tollgate.plans import replay as RP
from tollgate.plans import reports as R
from tollgate.plans import securities as SE
from tollgate.plans import tracing as TR
from tollgate.plans import trends as TD
from tollgate.plans.loading import append_routed, gained_rows, validate_to_tables
from tollgate.schemas import FAILURE_COLUMNS, VALID_COLUMNS
from tollgate.session import configure, new_work_dir
from tollgate.sinks import bus
from tollgate.sinks import tables as T
from tollgate.sources import messages as SM
from tollgate.sources import snapshots as SS
from tollgate.streaming import counts as SC
from tollgate.streaming import feeder as SF
from tollgate.streaming import quality as SQ
from tollgate.streaming import sessions as SW

MESSAGES = "messages.parquet"
SNAPSHOTS = "snapshots.parquet"
EXCHANGES = "exchanges.parquet"
TRACED_MESSAGES = "traced_messages.parquet"

# The processing stamp of the message jobs, whose clock is the publish time,
# stated in SQL over a ``messages`` view.
STAMP_PROCESSING_TIME_SQL = "SELECT message_id, publish_time AS processing_timestamp FROM messages"


def _path(root: str, name: str) -> str:
    return os.path.join(root, name)


def messages(spark: SparkSession, root: str) -> DataFrame:
    """The landed message feed of a dataset folder, spread for parsing."""
    configure(spark)
    return spread(SM.read_messages(spark, _path(root, MESSAGES)))


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The landed poll responses of a dataset folder."""
    configure(spark)
    return spread(SS.scan_snapshots(spark, _path(root, SNAPSHOTS)))


def traced_messages(spark: SparkSession, root: str) -> DataFrame:
    """The subscription whose messages name the response and record they came from."""
    configure(spark)
    return spread(SM.read_traced_messages(spark, _path(root, TRACED_MESSAGES)))


def exchanges(spark: SparkSession, root: str) -> DataFrame:
    return SS.read_exchanges(spark, _path(root, EXCHANGES))


def assessed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message parsed, checked and stamped with its publish time."""
    return Q.assess(messages(spark, root), F.col("publish_time"))


def fresh_tables(spark: SparkSession, purpose: str) -> tuple[str, str, str]:
    """Declare an empty valid and failure table in a new database and folder;
    returns (valid table, failure table, work folder)."""
    work = new_work_dir(spark, purpose)
    database = f"tollgate_{purpose}_{uuid.uuid4().hex[:12]}"
    valid, failure = T.create_tables(spark, database, os.path.join(work, "tables"))
    return valid, failure, work


# Message decoding, parsing and stamping.


def decode_messages_job(spark: SparkSession, root: str) -> DataFrame:
    decoded = M.decode_messages(messages(spark, root))
    return decoded.select("message_id", "payload", "valid_utf8")


def parse_messages_job(spark: SparkSession, root: str) -> DataFrame:
    parsed = M.parse_messages(messages(spark, root))
    return parsed.select("message_id", "parseable", *Q.field_texts(), "original_payload")


def stamp_processing_time_job(spark: SparkSession, root: str) -> DataFrame:
    stamped = M.stamp_processing_time(messages(spark, root), F.col("publish_time"))
    return stamped.select("message_id", "processing_timestamp")


def filter_parseable_job(spark: SparkSession, root: str) -> DataFrame:
    parsed = M.parse_messages(messages(spark, root))
    return M.filter_parseable(parsed, ["message_id", "original_payload"])


def filter_unparseable_job(spark: SparkSession, root: str) -> DataFrame:
    parsed = M.parse_messages(messages(spark, root))
    return M.filter_unparseable(parsed, ["message_id", "original_payload"])


# Rules and their summaries.


def check_required_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.completeness_findings(assessed_messages(spark, root), ["message_id"])


def check_allowed_values_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.rule_findings(assessed_messages(spark, root), "allowed_values", "currency", ["message_id"])


def check_length_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.rule_findings(assessed_messages(spark, root), "length", "symbol", ["message_id"])


def check_pattern_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.rule_findings(assessed_messages(spark, root), "pattern", "figi", ["message_id"])


def collect_dimension_errors_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.parsed_only(assessed_messages(spark, root), ["message_id", "errors"])


def summarize_errors_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.parsed_only(
        assessed_messages(spark, root), ["message_id", "dq_dimension", "error_details"]
    )


def route_records_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.routes(assessed_messages(spark, root), ["message_id"])


def record_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.outcomes(assessed_messages(spark, root), ["message_id", "publish_time", "exchange"])


def valid_records_job(spark: SparkSession, root: str) -> DataFrame:
    return V.valid_rows(assessed_messages(spark, root), ("message_id",))


def format_parse_failures_job(spark: SparkSession, root: str) -> DataFrame:
    return V.parse_failure_rows(assessed_messages(spark, root), ("message_id",))


def format_validation_failures_job(spark: SparkSession, root: str) -> DataFrame:
    return V.validation_failure_rows(assessed_messages(spark, root), ("message_id",))


def union_failures_job(spark: SparkSession, root: str) -> DataFrame:
    return V.failure_rows(assessed_messages(spark, root), ("message_id",))


# Table loading.


def create_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Declare the two tables, load the feed into them, and declare them again
    (a no-op) and in a second database over the same folders, as a new
    deployment would; returns the rows the second declaration finds."""
    valid, failure, work = fresh_tables(spark, "create_tables")
    location = os.path.join(work, "tables")
    T.create_tables(spark, valid.split(".")[0], location)
    token = validate_to_tables(messages(spark, root), valid, failure)
    database = f"tollgate_create_tables_{uuid.uuid4().hex[:12]}"
    found_valid, found_failure = T.create_tables(spark, database, location)
    return gained_rows(spark, found_valid, found_failure, [token])


def write_valid_job(spark: SparkSession, root: str) -> DataFrame:
    """Append the valid rows to a freshly declared valid table; its content."""
    valid, _, _ = fresh_tables(spark, "write_valid")
    rows = V.valid_rows(assessed_messages(spark, root)).select(*VALID_COLUMNS)
    T.write_valid(rows, valid)
    return T.read_table(spark, valid)


def write_failures_job(spark: SparkSession, root: str) -> DataFrame:
    """Append all failures to a freshly declared failure table; its content."""
    _, failure, _ = fresh_tables(spark, "write_failures")
    rows = V.failure_rows(assessed_messages(spark, root)).select(*FAILURE_COLUMNS)
    T.write_failures(rows, failure)
    return T.read_table(spark, failure)


def quality_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate the whole feed once into fresh tables; the rows they gained."""
    valid, failure, _ = fresh_tables(spark, "quality_batch")
    token = validate_to_tables(messages(spark, root), valid, failure)
    return gained_rows(spark, valid, failure, [token])


def snapshots_to_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Split accepted responses, validate every record into fresh tables and
    return the rows they gained."""
    valid, failure, _ = fresh_tables(spark, "snapshots_to_tables")
    T.require_tables(spark, valid, failure)
    token = T.new_batch_token()
    elements = FD.feed_elements(snapshots(spark, root))
    routed = Q.table_rows(FD.assess_elements(elements, Q.run_clock()))
    append_routed(routed, valid, failure, token)
    return gained_rows(spark, valid, failure, [token])


def replay_failures_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the feed, then allow every currency that an exchange trades in and
    move the failures that now pass; the moved rows."""
    valid, failure, work = fresh_tables(spark, "replay_failures")
    validate_to_tables(messages(spark, root), valid, failure)
    # The list of exchanges is a fixed table of a few dozen rows.
    traded = exchanges(spark, root).where("currency IS NOT NULL").select("currency").distinct().collect()
    rules = RP.with_allowed(sorted(row["currency"] for row in traded))
    moved = RP.replay_failures(spark, valid, failure, rules, os.path.join(work, "replay"))
    return moved.select(*Q.field_texts(), "error_details", "original_payload")


def repair_failures_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the feed, then repair the failures that are only badly formatted; the moved rows."""
    valid, failure, work = fresh_tables(spark, "repair_failures")
    validate_to_tables(messages(spark, root), valid, failure)
    moved = RP.repair_failures(spark, valid, failure, os.path.join(work, "repair"))
    return moved.select(*Q.field_texts(), "error_type", "error_details", "original_payload")


# Poll responses and the feeder.


def scan_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    return snapshots(spark, root)


def snapshot_acceptance_job(spark: SparkSession, root: str) -> DataFrame:
    judged = S.snapshot_acceptance(snapshots(spark, root))
    return judged.select(
        "snapshot_id", "exchange", "fetched_at", "http_status", "accepted", "reason", "record_count"
    )


def guard_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    return S.guard_snapshots(snapshots(spark, root)).select(
        "snapshot_id", "exchange", "fetched_at", "body"
    )


def explode_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    return S.explode_snapshots(snapshots(spark, root))


def encode_messages_job(spark: SparkSession, root: str) -> DataFrame:
    return S.encode_messages(snapshots(spark, root))


def count_snapshot_records_job(spark: SparkSession, root: str) -> DataFrame:
    return S.count_snapshot_records(snapshots(spark, root))


def publish_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the encoded messages to a fresh folder sink; read it back."""
    sink = os.path.join(new_work_dir(spark, "publish_messages"), "messages")
    bus.publish_messages(S.encode_messages(snapshots(spark, root)), sink)
    return bus.read_published(spark, sink).select("value")


def feeder_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the feeder once over every landed response; the published messages."""
    work = new_work_dir(spark, "feeder_batch")
    sink, counts = os.path.join(work, "messages"), os.path.join(work, "counts")
    FD.publish_feed(snapshots(spark, root), sink, counts, T.new_batch_token())
    return FD.read_feed(spark, sink).select(*FD.MESSAGE_ATTRIBUTES[:2], "position", "value")


def feeder_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish only new and changed records of each poll; the published messages."""
    sink = os.path.join(new_work_dir(spark, "feeder_changes"), "messages")
    columns = ("snapshot_id", "position", "exchange")
    bus.publish_messages(CH.feeder_changes(snapshots(spark, root)), sink, attributes=columns)
    return bus.read_published(spark, sink).select(*columns, "value")


def feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Run the feeder over a folder of raw response files; the published messages."""
    configure(spark)
    work = new_work_dir(spark, "feeder_files")
    sink, counts = os.path.join(work, "messages"), os.path.join(work, "counts")
    FD.publish_feed(SS.scan_response_files(spark, path), sink, counts, T.new_batch_token())
    return FD.read_feed(spark, sink).select(*FD.MESSAGE_ATTRIBUTES, "value")


def recover_lost_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the records that the bus lost or damaged again; what was published."""
    sink = os.path.join(new_work_dir(spark, "recover_lost_records"), "messages")
    lost = TR.lost_records(snapshots(spark, root), traced_messages(spark, root))
    bus.publish_messages(lost, sink, attributes=("snapshot_id", "position", "exchange", "reason"))
    return bus.read_published(spark, sink).select("snapshot_id", "position", "exchange", "reason", "value")


# Streams over the landed tables, each run until everything available is read.


def _stream_source(root: str, table: str) -> str:
    """The path of a landed table for a stream, be it one file or a folder of part files.

    A stream source must be a folder or a pattern; the braces make a pattern
    that matches the table's name alone.
    """
    return os.path.join(root, f"{{{table}}}")


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def read_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed into a folder (exactly once per checkpoint); read it back."""
    configure(spark)
    work = new_work_dir(spark, "read_messages")
    stream = SM.stream_messages(spark, _stream_source(root, MESSAGES))
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(work, "checkpoint"))
        .trigger(availableNow=True)
        .start(os.path.join(work, "out"))
    )
    _run(query)
    return spark.read.schema(SM.MESSAGE_SCHEMA).parquet(os.path.join(work, "out"))


def stream_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed responses into a folder; read it back."""
    configure(spark)
    work = new_work_dir(spark, "stream_snapshots")
    stream = SS.stream_snapshots(spark, _stream_source(root, SNAPSHOTS))
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(work, "checkpoint"))
        .trigger(availableNow=True)
        .start(os.path.join(work, "out"))
    )
    _run(query)
    return spark.read.schema(SS.SNAPSHOT_SCHEMA).parquet(os.path.join(work, "out"))


def run_quality_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate the feed as a stream into fresh tables; the rows they gained."""
    configure(spark)
    valid, failure, work = fresh_tables(spark, "run_quality_stream")
    stream = SM.stream_messages(spark, _stream_source(root, MESSAGES))
    query = SQ.run_quality_stream(
        stream, valid, failure, os.path.join(work, "checkpoint"), available_now=True
    )
    _run(query)
    return gained_rows(spark, valid, failure)


def snapshots_to_tables_stream_job(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    valid, failure, work = fresh_tables(spark, "snapshots_to_tables_stream")
    stream = SS.stream_snapshots(spark, _stream_source(root, SNAPSHOTS))
    query = SQ.snapshots_to_tables_stream(
        stream, valid, failure, os.path.join(work, "checkpoint"), available_now=True
    )
    _run(query)
    return gained_rows(spark, valid, failure)


def feeder_stream_job(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    work = new_work_dir(spark, "feeder_stream")
    sink, counts = os.path.join(work, "messages"), os.path.join(work, "counts")
    stream = SS.stream_snapshots(spark, _stream_source(root, SNAPSHOTS))
    query = SF.feeder_stream(
        stream, sink, counts, os.path.join(work, "checkpoint"), available_now=True
    )
    _run(query)
    return FD.read_feed(spark, sink).select("snapshot_id", "exchange", "position", "value")


def stream_dimension_counts_job(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    work = new_work_dir(spark, "stream_dimension_counts")
    output = os.path.join(work, "counts")
    stream = SM.stream_messages(spark, _stream_source(root, MESSAGES))
    # The feed lands as one file, a micro-batch of one partition.
    query = SC.stream_dimension_counts(
        stream, output, os.path.join(work, "checkpoint"), available_now=True,
        spread_to=spark.sparkContext.defaultParallelism,
    )
    _run(query)
    return SC.read_counts(spark, output)


def deduplicated_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate the feed as a stream, each message once; the rows that fresh tables gained."""
    configure(spark)
    valid, failure, work = fresh_tables(spark, "deduplicated_stream")
    stream = SM.stream_messages(spark, _stream_source(root, MESSAGES))
    _run(SQ.deduplicated_stream(stream, valid, failure, os.path.join(work, "checkpoint"), available_now=True))
    return gained_rows(spark, valid, failure)


def failure_bursts_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed and keep the bursts of failures per exchange; the last view."""
    configure(spark)
    work = new_work_dir(spark, "failure_bursts")
    output = os.path.join(work, "bursts")
    stream = SM.stream_messages(spark, _stream_source(root, MESSAGES))
    _run(SW.stream_failure_bursts(
        stream, output, os.path.join(work, "checkpoint"), available_now=True,
        spread_to=spark.sparkContext.defaultParallelism,
    ))
    return SW.read_view(spark, output)


def silent_exchanges_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the poll responses and keep the silences of each exchange; the last view."""
    configure(spark)
    work = new_work_dir(spark, "silent_exchanges")
    output = os.path.join(work, "silences")
    stream = SS.stream_snapshots(spark, _stream_source(root, SNAPSHOTS))
    _run(SW.stream_silent_exchanges(
        stream, exchanges(spark, root), output, os.path.join(work, "checkpoint"), available_now=True))
    return SW.read_view(spark, output)


# Reports over the feed.


def failure_counts_by_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    return R.failure_counts_by_dimension(assessed_messages(spark, root))


def failure_counts_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    return R.failure_counts_hourly(assessed_messages(spark, root))


def exchange_quality_job(spark: SparkSession, root: str) -> DataFrame:
    return R.exchange_quality(assessed_messages(spark, root), exchanges(spark, root))


def exchange_quality_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return R.exchange_quality_daily(assessed_messages(spark, root), exchanges(spark, root))


def valid_share_by_currency_job(spark: SparkSession, root: str) -> DataFrame:
    return R.quality_by_currency(assessed_messages(spark, root))


def failure_reasons_by_exchange_job(spark: SparkSession, root: str) -> DataFrame:
    return R.failure_reasons_by_exchange(assessed_messages(spark, root))


def quality_by_listing_type_job(spark: SparkSession, root: str) -> DataFrame:
    return R.quality_by_listing_type(assessed_messages(spark, root))


def rule_violations_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return R.rule_violations_daily(assessed_messages(spark, root))


def invalid_values_by_rule_job(spark: SparkSession, root: str) -> DataFrame:
    return R.invalid_values_by_rule(assessed_messages(spark, root))


def top_failing_symbols_job(spark: SparkSession, root: str) -> DataFrame:
    return R.top_failing_symbols(assessed_messages(spark, root))


def persistent_failures_job(spark: SparkSession, root: str) -> DataFrame:
    return R.persistent_failures(assessed_messages(spark, root))


def distinct_failing_symbols_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return R.distinct_failing_symbols_approx(assessed_messages(spark, root))


def valid_listings_by_mic_job(spark: SparkSession, root: str) -> DataFrame:
    return R.valid_listings_by_mic(assessed_messages(spark, root))


def latest_valid_listing_job(spark: SparkSession, root: str) -> DataFrame:
    return R.latest_valid_listing(assessed_messages(spark, root))


def redelivery_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return R.redelivery_counts(SM.read_messages(spark, _path(root, MESSAGES)))


def listing_history_job(spark: SparkSession, root: str) -> DataFrame:
    return H.listing_history(assessed_messages(spark, root))


def figi_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return H.figi_conflicts(assessed_messages(spark, root))


def payload_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return H.payload_profile(messages(spark, root))


def link_securities_job(spark: SparkSession, root: str) -> DataFrame:
    return SE.link_securities(assessed_messages(spark, root), new_work_dir(spark, "link_securities"))


def field_dependencies_job(spark: SparkSession, root: str) -> DataFrame:
    return DP.field_dependencies(assessed_messages(spark, root), new_work_dir(spark, "field_dependencies"))


def failure_rate_shifts_job(spark: SparkSession, root: str) -> DataFrame:
    return TD.failure_rate_shifts(assessed_messages(spark, root))


def active_symbols_job(spark: SparkSession, root: str) -> DataFrame:
    """Store one summary of valid symbols per day, then count from these alone."""
    path = os.path.join(new_work_dir(spark, "active_symbols"), "summaries")
    TD.symbol_summaries(assessed_messages(spark, root)).write.parquet(path)
    return TD.active_symbols(spark.read.parquet(path))


# Reports over the poll responses and what became of their records.


def trace_failures_job(spark: SparkSession, root: str) -> DataFrame:
    return TR.trace_failures(snapshots(spark, root), traced_messages(spark, root))


def reconcile_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return TR.reconcile_feed(snapshots(spark, root), traced_messages(spark, root))


def poll_health_by_exchange_job(spark: SparkSession, root: str) -> DataFrame:
    return P.poll_health_by_exchange(snapshots(spark, root), exchanges(spark, root))


def poll_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return P.poll_coverage(snapshots(spark, root), exchanges(spark, root))


def listing_churn_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return P.listing_churn_daily(snapshots(spark, root))


def snapshot_size_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return P.snapshot_size_drift(snapshots(spark, root))


def listing_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return P.listing_changes(snapshots(spark, root))


def symbol_flapping_job(spark: SparkSession, root: str) -> DataFrame:
    return P.symbol_flapping(snapshots(spark, root))


def snapshot_quality_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return P.snapshot_quality_summary(snapshots(spark, root))
