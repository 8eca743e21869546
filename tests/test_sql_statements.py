"""Queries whose result SQL can state exactly, compared with DuckDB running
that SQL over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
import pytest

from tollgate.plans import jobs
from tollgate.plans.reports import REDELIVERY_COUNTS_SQL
from tollgate.sources.messages import READ_MESSAGES_SQL
from tollgate.sources.snapshots import SCAN_SNAPSHOTS_SQL

CASES = [
    (jobs.read_messages_job, READ_MESSAGES_SQL),
    (jobs.scan_snapshots_job, SCAN_SNAPSHOTS_SQL),
    (jobs.stream_snapshots_job, SCAN_SNAPSHOTS_SQL),
    (jobs.redelivery_counts_job, REDELIVERY_COUNTS_SQL),
    (jobs.stamp_processing_time_job, jobs.STAMP_PROCESSING_TIME_SQL),
]


def _normal(value):
    if value is None or (not isinstance(value, (bytes, bytearray, str)) and pd.isna(value)):
        return None
    if isinstance(value, pd.Timestamp) or hasattr(value, "tzinfo"):
        ts = pd.Timestamp(value)
        return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    return value


def _bag(rows):
    return sorted((tuple(_normal(v) for v in row) for row in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_query_equals_its_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("messages", "snapshots", "exchanges"):
        con.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(root, table)}.parquet')"
        )
    expected = con.execute(sql)
    columns = [d[0] for d in expected.description]
    expected_rows = expected.fetchall()
    got = job(spark, root)
    assert got.columns == columns
    assert _bag(got.collect()) == _bag(expected_rows)
