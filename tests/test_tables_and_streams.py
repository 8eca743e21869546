"""The two sink tables and the streams that feed them: writes never create a
table, land in table column order, replace a replayed batch, and a restarted
stream neither loses nor repeats rows; stream output equals batch output."""

from __future__ import annotations

import json
import os
import uuid
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tollgate.plans import feeder as FD
from tollgate.plans import quality as Q
from tollgate.operators.messages import evaluate_once
from tollgate.plans.loading import append_routed, validate_to_tables
from tollgate.schemas import FAILURE_COLUMNS, MESSAGE_SCHEMA, RECORD_FIELDS, VALID_COLUMNS
from tollgate.sinks import tables as T
from tollgate.sources import messages as SM
from tollgate.sources import snapshots as SS
from tollgate.streaming import counts as SC
from tollgate.streaming import feeder as SF
from tollgate.streaming import quality as SQ

STAMP = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
GOOD = {"currency": "USD", "description": "D", "symbol": "S", "type": "Common Stock"}


def _tables(spark, tmp_path):
    database = f"t_{uuid.uuid4().hex[:10]}"
    return T.create_tables(spark, database, str(tmp_path / "tables"))


def _bodies(spark, bodies, first_id=0):
    rows = [(first_id + i, STAMP, "US", body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_writers_never_create_a_table(spark, tmp_path):
    rows = Q.table_rows(Q.assess(_bodies(spark, [json.dumps(GOOD).encode()])))
    valid, failed = Q.split_table_rows(rows)
    with pytest.raises(T.MissingTableError):
        T.write_valid(valid, "no_such_db.symbols")
    with pytest.raises(T.MissingTableError):
        validate_to_tables(_bodies(spark, [b"{}"]), "no_such_db.a", "no_such_db.b")
    assert not spark.catalog.databaseExists("no_such_db")


def test_append_in_table_order_and_replace_on_replay(spark, tmp_path):
    valid_table, failure_table = _tables(spark, tmp_path)
    rows = Q.table_rows(Q.assess(_bodies(spark, [json.dumps(GOOD).encode(), b"nope"]), F.lit(STAMP)))
    valid, failed = Q.split_table_rows(rows)
    shuffled = valid.select(*reversed(valid.columns))
    token = T.write_valid(shuffled, valid_table)
    T.write_valid(shuffled, valid_table, token)
    T.write_failures(failed, failure_table, token)
    T.write_failures(failed, failure_table, token)
    kept = T.read_table(spark, valid_table)
    assert kept.columns == list(VALID_COLUMNS)
    assert [tuple(r) for r in kept.collect()] == [
        (*(GOOD.get(name) for name in RECORD_FIELDS), STAMP.replace(tzinfo=None))
    ]
    failures = T.read_table(spark, failure_table)
    assert failures.columns == list(FAILURE_COLUMNS)
    assert [r["original_payload"] for r in failures.collect()] == ["nope"]
    T.write_valid(shuffled, valid_table)
    assert T.read_table(spark, valid_table).count() == 2


def test_null_processing_time_fails_the_write(spark, tmp_path):
    valid_table, _ = _tables(spark, tmp_path)
    rows = Q.table_rows(Q.assess(_bodies(spark, [json.dumps(GOOD).encode()]), F.lit(None).cast("timestamp")))
    valid, _ = Q.split_table_rows(rows)
    with pytest.raises(Exception):
        T.write_valid(valid, valid_table)
    assert T.read_table(spark, valid_table).count() == 0


def _land(folder, bodies, name, first_id=0):
    """Land one feed file the way an upstream writer would: whole, at once."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table(
        {
            "message_id": pa.array(range(first_id, first_id + len(bodies)), pa.int64()),
            "publish_time": pa.array([STAMP] * len(bodies), pa.timestamp("us", tz="UTC")),
            "exchange": pa.array(["US"] * len(bodies), pa.string()),
            "value": pa.array(bodies, pa.binary()),
        }
    )
    pq.write_table(table, os.path.join(folder, f".{name}.tmp"))
    os.rename(os.path.join(folder, f".{name}.tmp"), os.path.join(folder, f"{name}.parquet"))


def _bag(df, columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_stream_restart_loses_and_repeats_nothing(spark, tmp_path):
    source = str(tmp_path / "landing")
    first = [json.dumps({**GOOD, "symbol": f"S{i}"}).encode() for i in range(20)] + [b"[]"]
    second = [json.dumps({**GOOD, "currency": "usd"}).encode(), b"", json.dumps(GOOD).encode()]
    _land(source, first, "part-1")
    valid_table, failure_table = _tables(spark, tmp_path)
    checkpoint = str(tmp_path / "checkpoint")

    def run():
        stream = SM.stream_messages(spark, source, glob="*.parquet")
        query = SQ.run_quality_stream(stream, valid_table, failure_table, checkpoint, available_now=True)
        query.awaitTermination()
        assert query.exception() is None

    run()
    run()
    assert T.read_table(spark, valid_table).count() == 20
    _land(source, second, "part-2", first_id=100)
    run()
    streamed_valid = T.read_table(spark, valid_table)
    streamed_failed = T.read_table(spark, failure_table)
    assert streamed_valid.count() == 21
    assert streamed_failed.count() == 3

    batch_valid, batch_failure = _tables(spark, tmp_path / "batch")
    validate_to_tables(_bodies(spark, first + second), batch_valid, batch_failure)
    compared = [*RECORD_FIELDS]
    assert _bag(streamed_valid, compared) == _bag(T.read_table(spark, batch_valid), compared)
    compared = [*RECORD_FIELDS, "error_type", "dq_dimension", "error_details", "original_payload"]
    assert _bag(streamed_failed, compared) == _bag(T.read_table(spark, batch_failure), compared)


def test_stream_into_missing_tables_does_not_start(spark, tmp_path):
    source = str(tmp_path / "landing")
    _land(source, [b"{}"], "part-1")
    stream = SM.stream_messages(spark, source, glob="*.parquet")
    with pytest.raises(T.MissingTableError):
        SQ.run_quality_stream(stream, "no_db.a", "no_db.b", str(tmp_path / "cp"), available_now=True)


def test_feeder_stream_equals_feeder_batch(spark, small, tmp_path):
    path = os.path.join(small, "snapshots.parquet")
    sink, counts = str(tmp_path / "bus"), str(tmp_path / "counts")
    query = SF.feeder_stream(
        SS.stream_snapshots(spark, small, glob="snapshots.parquet"),
        sink, counts, str(tmp_path / "cp"), available_now=True,
    )
    query.awaitTermination()
    assert query.exception() is None
    streamed = FD.read_feed(spark, sink).select("snapshot_id", "position", "value")
    batch = FD.feed_messages(SS.scan_snapshots(spark, path)).select("snapshot_id", "position", "value")
    columns = ["snapshot_id", "position", "value"]
    assert _bag(streamed, columns) == _bag(batch, columns)
    assert streamed.count() > 0


def test_each_micro_batch_has_one_processing_time_in_both_tables(spark, tmp_path):
    source = str(tmp_path / "landing")
    good = [json.dumps({**GOOD, "symbol": f"S{i}"}).encode() for i in range(30)]
    _land(source, good + [b"{", b"null"], "part-1")
    _land(source, good[:5] + [json.dumps({**GOOD, "currency": "usd"}).encode()], "part-2", 100)
    valid_table, failure_table = _tables(spark, tmp_path)
    stream = SM.stream_messages(spark, source, glob="*.parquet", max_files_per_trigger=1)
    query = SQ.run_quality_stream(
        stream, valid_table, failure_table, str(tmp_path / "cp"), available_now=True
    )
    query.awaitTermination()
    assert query.exception() is None
    both = spark.table(valid_table).select(T.BATCH_COLUMN, "processing_timestamp").unionByName(
        spark.table(failure_table).select(T.BATCH_COLUMN, "processing_timestamp")
    )
    stamps = both.groupBy(T.BATCH_COLUMN).agg(
        F.countDistinct("processing_timestamp").alias("stamps"), F.count(F.lit(1)).alias("rows")
    )
    assert sorted((r["stamps"], r["rows"]) for r in stamps.collect()) == [(1, 6), (1, 32)]


def test_snapshot_stream_equals_snapshot_batch(spark, small, tmp_path):
    streamed_tables = _tables(spark, tmp_path / "stream")
    query = SQ.snapshots_to_tables_stream(
        SS.stream_snapshots(spark, small, glob="snapshots.parquet"),
        *streamed_tables, str(tmp_path / "cp"), available_now=True,
    )
    query.awaitTermination()
    assert query.exception() is None
    batch_tables = _tables(spark, tmp_path / "batch")
    snapshots = SS.scan_snapshots(spark, os.path.join(small, "snapshots.parquet"))
    elements = FD.feed_elements(snapshots)
    routed = evaluate_once(Q.table_rows(FD.assess_elements(elements, F.lit(STAMP))))
    append_routed(routed, *batch_tables, T.new_batch_token())
    compared = [*RECORD_FIELDS, "error_type", "dq_dimension", "error_details", "original_payload"]
    for streamed, batch in zip(streamed_tables, batch_tables):
        got = T.read_table(spark, streamed)
        assert got.where(F.col("processing_timestamp").isNull()).count() == 0
        columns = [c for c in compared if c in got.columns]
        assert _bag(got, columns) == _bag(T.read_table(spark, batch), columns)
    assert T.read_table(spark, streamed_tables[0]).count() > 0


def test_declaring_tables_again_keeps_and_finds_their_rows(spark, tmp_path):
    location = str(tmp_path / "tables")
    database = f"t_{uuid.uuid4().hex[:10]}"
    valid_table, failure_table = T.create_tables(spark, database, location)
    token = validate_to_tables(
        _bodies(spark, [json.dumps(GOOD).encode(), b"nope", b"{}"]), valid_table, failure_table
    )
    assert T.create_tables(spark, database, location) == (valid_table, failure_table)
    assert T.read_table(spark, valid_table).count() == 1
    elsewhere = T.create_tables(spark, f"t_{uuid.uuid4().hex[:10]}", location)
    assert T.read_table(spark, elsewhere[0]).columns == list(VALID_COLUMNS)
    assert T.read_table(spark, elsewhere[1]).columns == list(FAILURE_COLUMNS)
    assert T.read_table(spark, elsewhere[0], [token]).count() == 1
    assert T.read_table(spark, elsewhere[1], [token]).count() == 2
    empty = T.create_tables(spark, f"t_{uuid.uuid4().hex[:10]}", str(tmp_path / "other"))
    assert [T.read_table(spark, t).count() for t in empty] == [0, 0]


@pytest.mark.parametrize("spread_to", [None, 4])
def test_running_counts_resume_without_counting_twice(spark, tmp_path, spread_to):
    source = str(tmp_path / "landing")
    first = [json.dumps(GOOD).encode(), b"{", json.dumps({**GOOD, "currency": "usd"}).encode()]
    second = [json.dumps(GOOD).encode(), b"{}", b"null"]
    output, checkpoint = str(tmp_path / "counts"), str(tmp_path / "cp")

    def run():
        stream = SM.stream_messages(spark, source, glob="*.parquet", max_files_per_trigger=1)
        query = SC.stream_dimension_counts(
            stream, output, checkpoint, available_now=True, spread_to=spread_to
        )
        query.awaitTermination()
        assert query.exception() is None
        return {r["outcome"]: r["messages"] for r in SC.read_counts(spark, output).collect()}

    def batch(bodies):
        counted = SC.outcome_counts(_bodies(spark, bodies)).collect()
        return {r["outcome"]: r["messages"] for r in counted}

    _land(source, first, "part-1")
    assert run() == batch(first)
    assert run() == batch(first)
    _land(source, second, "part-2", first_id=100)
    assert run() == batch(first + second)
    assert run() == {"valid": 2, "Parsing": 2, "Validity": 1, "Completeness": 1}


def test_load_without_cache_writes_the_same_rows(spark, odd, tmp_path):
    messages = SM.read_messages(spark, os.path.join(odd, "messages.parquet"))
    clock = F.lit(STAMP).cast("timestamp")
    kept = _tables(spark, tmp_path / "kept")
    recomputed = _tables(spark, tmp_path / "recomputed")
    validate_to_tables(messages, *kept, clock=clock)
    validate_to_tables(messages, *recomputed, clock=clock, cache=False)
    for a, b, columns in ((kept[0], recomputed[0], VALID_COLUMNS), (kept[1], recomputed[1], FAILURE_COLUMNS)):
        assert _bag(T.read_table(spark, a), columns) == _bag(T.read_table(spark, b), columns)
    total = T.read_table(spark, recomputed[0]).count() + T.read_table(spark, recomputed[1]).count()
    assert total == messages.count()


def test_a_load_computes_each_message_once(spark, tmp_path):
    messages = _bodies(spark, [b"{}", b"no object", b'{"symbol": "A"}'] * 5)
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    tables = _tables(spark, tmp_path)
    validate_to_tables(messages.select("value").mapInPandas(counted, "value binary"), *tables)
    assert computed.value == messages.count()
    assert sum(T.read_table(spark, table).count() for table in tables) == computed.value
