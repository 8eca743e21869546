"""Streams that drop repeated deliveries, and live views of bursts and silences, against plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from brute_force import outcome_row
from pyspark.sql import functions as F

from tollgate.plans import jobs
from tollgate.streaming import sessions as SW


def _sorted(rows):
    return sorted(map(tuple, rows), key=repr)


def _runs(times, gap):
    """(first, last) of each stretch of sorted times whose steps are at most ``gap``."""
    runs = []
    for t in sorted(times):
        if runs and t - runs[-1][-1] <= gap:
            runs[-1].append(t)
        else:
            runs.append([t])
    return runs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_message_is_written_once(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    messages = {r["message_id"]: r["value"] for r in jobs.messages(spark, root).collect()}
    expected = Counter()
    for value in messages.values():
        row = outcome_row(value)
        expected[row["outcome"] == "valid", row["symbol"], row["error_details"]] += 1
    rows = jobs.deduplicated_stream_job(spark, root).collect()
    assert Counter((r["target"] == "symbols", r["symbol"], r["error_details"]) for r in rows) == expected
    assert all(r["processing_timestamp"] for r in rows)


def _bursts(messages):
    failed = defaultdict(list)
    for r in messages:
        outcome = outcome_row(r["value"])["outcome"]
        if outcome != "valid":
            failed[r["exchange"] and r["exchange"].strip(" ").upper()].append((r["publish_time"], outcome == "Parsing"))
    return [(exchange, run[0][0], run[-1][0], len(run), sum(p for _, p in run))
            for exchange, rows in failed.items() for run in _runs_of(rows)]


def _runs_of(rows):
    rows, start = sorted(rows), 0
    for i in range(1, len(rows) + 1):
        if i == len(rows) or rows[i][0] - rows[i - 1][0] > timedelta(minutes=10):
            yield rows[start:i]
            start = i


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_failure_bursts(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    expected = _bursts(jobs.messages(spark, root).collect())
    assert expected and _sorted(jobs.failure_bursts_job(spark, root).collect()) == _sorted(expected)


def test_bursts_join_when_a_late_failure_arrives_after_a_restart(spark, tmp_path):
    # Made-up failures, in seconds; the last one lands later and joins two bursts.
    source, output, checkpoint = (str(tmp_path / n) for n in ("in", "out", "cp"))
    schema = "exchange string, publish_time timestamp, value binary"
    seen = []
    for seconds in ([0, 600, 1801], [1200, 2402], []):
        rows = [("us", s, bytearray(b"x")) for s in seconds]
        spark.createDataFrame(rows, "exchange string, s long, value binary").select(
            "exchange", F.timestamp_seconds("s").alias("publish_time"), "value").write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        jobs._run(SW.stream_failure_bursts(stream, output, checkpoint, available_now=True))
        seen.append(sorted((r["started_at"].timestamp(), r["ended_at"].timestamp(), r["failures"])
                           for r in SW.read_view(spark, output).collect()))
    assert seen == [[(0, 600, 2), (1801, 1801, 1)], [(0, 1200, 3), (1801, 1801, 1), (2402, 2402, 1)]] + seen[1:2]


def _silences(snapshots, accepted, exchanges):
    now = max(r["fetched_at"] for r in snapshots)
    polls = defaultdict(set)
    for r in accepted:
        polls[r["exchange"]].add(r["fetched_at"])
    for r in exchanges:
        code, gap = r["exchange_code"], timedelta(seconds=2 * r["poll_interval_s"])
        runs = _runs(polls[code], gap)
        if not runs:
            yield code, None, None
        for run, following in zip(runs, [*runs[1:], None]):
            if following or now - run[-1] > gap:
                yield code, run[-1], following and following[0]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_silent_exchanges(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    judged = jobs.snapshot_acceptance_job(spark, root).collect()
    expected = list(_silences(judged, [r for r in judged if r["accepted"]], jobs.exchanges(spark, root).collect()))
    found = jobs.silent_exchanges_job(spark, root).collect()
    assert found and _sorted(found) == _sorted(expected)
