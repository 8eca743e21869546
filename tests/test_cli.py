"""The command line: declare tables, validate in batch and as a stream (a
second run over the same checkpoint adds nothing), and run the feeder in
batch and as a stream with equal output."""

from __future__ import annotations

import os
import uuid

import pytest

from tollgate import cli
from tollgate.plans import feeder as FD
from tollgate.plans import jobs
from tollgate.sinks import tables as T


def test_tables_and_validation(spark, small, tmp_path):
    database = f"cli_{uuid.uuid4().hex[:10]}"
    cli.main(["create-tables", "--database", database, "--location", str(tmp_path / "tables")])
    valid, failure = f"{database}.symbols", f"{database}.symbols_failures"
    names = ["--valid-table", valid, "--failure-table", failure]
    cli.main(["validate", "--source", os.path.join(small, "messages.parquet"), *names])
    total = jobs.messages(spark, small).count()
    written = T.read_table(spark, valid).count() + T.read_table(spark, failure).count()
    assert written == total

    stream_db = f"cli_{uuid.uuid4().hex[:10]}"
    cli.main(["create-tables", "--database", stream_db, "--location", str(tmp_path / "stream")])
    stream_names = ["--valid-table", f"{stream_db}.symbols", "--failure-table", f"{stream_db}.symbols_failures"]
    run = [
        "validate-stream", "--source", small, "--glob", "messages.parquet", *stream_names,
        "--checkpoint", str(tmp_path / "cp"), "--available-now",
    ]
    cli.main(run)
    cli.main(run)
    assert T.read_table(spark, f"{stream_db}.symbols").count() == T.read_table(spark, valid).count()
    assert T.read_table(spark, f"{stream_db}.symbols_failures").count() == T.read_table(spark, failure).count()


def test_feeder_batch_and_stream(spark, small, tmp_path):
    cli.main([
        "feed", "--snapshots", os.path.join(small, "snapshots.parquet"),
        "--sink", str(tmp_path / "bus"), "--counts", str(tmp_path / "counts"),
    ])
    cli.main([
        "feed-stream", "--snapshots", small, "--glob", "snapshots.parquet",
        "--sink", str(tmp_path / "bus2"), "--counts", str(tmp_path / "counts2"),
        "--checkpoint", str(tmp_path / "cp"), "--available-now",
    ])
    columns = ["snapshot_id", "position", "value"]
    batch = FD.read_feed(spark, str(tmp_path / "bus")).select(*columns)
    streamed = FD.read_feed(spark, str(tmp_path / "bus2")).select(*columns)
    assert batch.count() > 0
    assert batch.exceptAll(streamed).count() == 0 and streamed.exceptAll(batch).count() == 0


def test_source_is_required_for_file_formats():
    with pytest.raises(SystemExit):
        cli.main(["validate", "--valid-table", "a.b", "--failure-table", "a.c"])
    with pytest.raises(SystemExit):
        cli.main(["validate", "--source", "x", "--option", "novalue", "--valid-table", "a.b", "--failure-table", "a.c"])
