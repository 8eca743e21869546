"""Streams read a landed table whole, be it one file or a folder of part files,
and publishing a batch again adds nothing to a file sink."""

from __future__ import annotations

import os

import pytest

from tollgate.plans import jobs
from tollgate.plans.feeder import publish_feed
from tollgate.sinks import bus

STREAMS = {
    "read_messages": jobs.read_messages_job,
    "stream_snapshots": jobs.stream_snapshots_job,
    "run_quality_stream": jobs.run_quality_stream_job,
    "snapshots_to_tables_stream": jobs.snapshots_to_tables_stream_job,
    "feeder_stream": jobs.feeder_stream_job,
    "stream_dimension_counts": jobs.stream_dimension_counts_job,
}


@pytest.fixture(scope="module")
def parted(spark, small, tmp_path_factory):
    """The small tables, each as a folder of several part files."""
    root = str(tmp_path_factory.mktemp("landing"))
    for table in ("messages", "snapshots"):
        spark.read.parquet(os.path.join(small, f"{table}.parquet")).repartition(3).write.parquet(
            os.path.join(root, f"{table}.parquet"))
    return root


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_reads_part_files(spark, small, parted, name):
    one, many = (STREAMS[name](spark, root).drop("processing_timestamp") for root in (small, parted))
    assert one.count() > 0
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_text_batch_published_twice_stands_once(spark, small, tmp_path):
    snapshots = spark.read.parquet(os.path.join(small, "snapshots.parquet"))
    sink, counts = str(tmp_path / "bus"), str(tmp_path / "counts")
    publish_feed(snapshots, sink, counts, "t1", "text")
    once = bus.read_published(spark, sink, "text").count()
    publish_feed(snapshots, sink, counts, "t1", "text")
    assert bus.read_published(spark, sink, "text").count() == once > 0
