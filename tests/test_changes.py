"""Publishing only what changed since the previous poll, against plain Python."""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from tollgate.plans import jobs
from tollgate.plans.changes import feeder_changes


def _comparable(value):
    """A hashable stand-in that tells true from 1."""
    if isinstance(value, dict):
        return "object", frozenset((k, _comparable(v)) for k, v in value.items())
    if isinstance(value, list):
        return "array", tuple(map(_comparable, value))
    return isinstance(value, Decimal), value if not isinstance(value, bool) else str(value)


def _load(text):
    return json.loads(text, parse_int=Decimal, parse_float=Decimal)


def _expected(snapshots):
    by_exchange = defaultdict(list)
    for r in snapshots:
        by_exchange[r["exchange"]].append(r)
    for rows in by_exchange.values():
        before = set()
        for r in sorted(rows, key=lambda r: (r["fetched_at"], r["snapshot_id"])):
            seen = set()
            for position, element in enumerate(_load(r["body"])):
                content = _comparable(element)
                if content not in before | seen:
                    yield r["snapshot_id"], position, r["exchange"], content
                seen.add(content)
            before = seen


def _found(rows):
    return sorted(((r["snapshot_id"], r["position"], r["exchange"], _comparable(_load(bytes(r["value"])))) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_only_news_is_published(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    accepted = jobs.guard_snapshots_job(spark, root).collect()
    expected = sorted(_expected(accepted), key=repr)
    found = _found(jobs.feeder_changes_job(spark, root).collect())
    assert found and [f[:3] for f in found] == [e[:3] for e in expected]
    assert {f[:2]: f[3] for f in found} == {e[:2]: e[3] for e in expected}


def test_equal_values_written_in_other_ways(spark):
    # Made-up polls of one exchange; each pair of neighbours holds equal values.
    bodies = [
        '[{"a": 1, "b": [0.10, -0.0, "1.0"]}, 100, true, null, "x", 12345678901234567890123456789012345678901234567890]',
        '[ {"b": [1e-1, 0, "1.0"], "a": 7, "a": 1.00}, 1e2, true, null, "\\u0078", 1.234567890123456789012345678901234567890123456789E49]',
        '[{"a": 1, "b": [0.10, -0.0, "1"]}, 101, 1, "null", "X", 1.0, 1.234567890123456789012345678901234567890123456788E49]',
        "[]",
        '[100, 100.0, "100"]',
    ]
    rows = spark.createDataFrame([(i, "US", 200, b) for i, b in enumerate(bodies)],
                                 "snapshot_id long, exchange string, http_status int, body string")
    found = feeder_changes(rows.selectExpr("*", "timestamp_seconds(1700000000 + snapshot_id DIV 2) AS fetched_at"))
    positions = defaultdict(list)
    for r in found.orderBy("snapshot_id", "position").collect():
        positions[r["snapshot_id"]].append(r["position"])
    assert positions == {0: [0, 1, 2, 3, 4, 5], 2: [0, 1, 2, 3, 4, 6], 4: [0, 2]}


def test_responses_without_an_id_or_with_a_repeated_one(spark):
    # Made-up polls of one exchange, in order; the last one landed twice.
    polls = [(1, "[1, 2]"), (None, "[1, 2, 2]"), (3, "[1, 3]"), (4, "[]"), (5, "[3, 3, 4]"), (6, "[4, 5]"), (6, "[4, 5]")]
    rows = spark.createDataFrame([(i, n, "US", 200, b) for n, (i, b) in enumerate(polls)],
                                 "snapshot_id long, n int, exchange string, http_status int, body string")
    found = feeder_changes(rows.selectExpr("*", "timestamp_seconds(1700000000 + n) AS fetched_at")).collect()
    assert sorted((r["snapshot_id"] or 0, r["position"]) for r in found) == [
        (0, 0), (0, 1), (1, 0), (1, 1), (3, 0), (3, 1), (5, 0), (5, 2)]


def test_elements_stay_where_they_are_parsed(spark, small):
    changes = feeder_changes(jobs.snapshots(spark, small))
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(snapshot_id#\w+, \d+\)", plan)
    assert not re.search(r"hashpartitioning\(snapshot_id#\w+, content", plan)
