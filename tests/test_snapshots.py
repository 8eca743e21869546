"""Poll-response guard, split, encoding and counts, against the standard
``json`` module on hand-made responses and on the landed ones."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from tollgate.operators import snapshots as S
from tollgate.plans import jobs
from tollgate.schemas import SNAPSHOT_SCHEMA

FETCHED = datetime(2024, 1, 2, 3, 4, 5, tzinfo=timezone.utc)

# (http_status, body, expected reason)
RESPONSES = [
    (200, '[{"symbol":"A","currency":"USD"},{"symbol":"B","extra":null}]', "accepted"),
    (200, "[]", "accepted"),
    (200, '[1, "x", null, [2], {"k": {"n": 1.5}}, true]', "accepted"),
    (200, '{"error":"quota"}', "not_array"),
    (200, '[{"symbol":"A"}', "not_json"),
    (200, "[1] junk", "not_json"),
    (200, "[NaN]", "not_json"),
    (200, "", "not_json"),
    (500, "[]", "http_error"),
    (429, '[{"symbol":"A"}]', "http_error"),
    (None, None, "no_response"),
    (200, None, "no_response"),
]


def _snapshots(spark):
    rows = [(i, "US", FETCHED, status, body) for i, (status, body, _) in enumerate(RESPONSES)]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def test_acceptance_reasons_and_counts(spark):
    got = {r["snapshot_id"]: r for r in S.snapshot_acceptance(_snapshots(spark)).collect()}
    for i, (_, body, reason) in enumerate(RESPONSES):
        assert got[i]["reason"] == reason, body
        assert got[i]["accepted"] == (reason == "accepted")
        expected_count = len(json.loads(body)) if reason == "accepted" else None
        assert got[i]["record_count"] == expected_count


def test_guard_keeps_accepted_whole(spark):
    kept = S.guard_snapshots(_snapshots(spark))
    assert kept.columns == [f.name for f in SNAPSHOT_SCHEMA.fields]
    assert sorted(r["snapshot_id"] for r in kept.collect()) == [0, 1, 2]


def test_explode_and_encode_keep_every_element(spark):
    exploded = S.explode_snapshots(_snapshots(spark)).collect()
    got = sorted((r["snapshot_id"], r["position"], json.loads(r["element_json"])) for r in exploded
                 if r["snapshot_id"] == 0)
    assert got == [
        (0, 0, {"symbol": "A", "currency": "USD"}),
        (0, 1, {"symbol": "B", "extra": None}),
    ]
    types = [r["element_type"] for r in sorted(exploded, key=lambda r: (r["snapshot_id"], r["position"]))
             if r["snapshot_id"] == 2]
    assert types == ["number", "string", "null", "array", "object", "boolean"]
    encoded = S.encode_messages(_snapshots(spark)).collect()
    values = {(r["snapshot_id"], r["position"]): json.loads(r["value"].decode("utf-8")) for r in encoded}
    assert values[(2, 4)] == {"k": {"n": 1.5}}
    assert values[(0, 1)] == {"symbol": "B", "extra": None}
    assert len(encoded) == 2 + 6


def test_count_snapshot_records(spark):
    got = sorted((r["snapshot_id"], r["record_count"]) for r in
                 S.count_snapshot_records(_snapshots(spark)).collect())
    assert got == [(0, 2), (1, 0), (2, 6)]


def _plain_accepted(status, body):
    if status is None or body is None or status >= 400:
        return None
    try:
        value = json.loads(body, parse_constant=lambda name: (_ for _ in ()).throw(ValueError(name)))
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def test_landed_responses_match_plain_json(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = os.path.join(data_dir, folder)
        raw = jobs.snapshots(spark, root).collect()
        expected = {}
        for r in raw:
            elements = _plain_accepted(r["http_status"], r["body"])
            if elements is not None:
                expected[r["snapshot_id"]] = elements
        encoded = S.encode_messages(jobs.snapshots(spark, root)).collect()
        got = {}
        for r in encoded:
            got.setdefault(r["snapshot_id"], {})[r["position"]] = json.loads(r["value"].decode("utf-8"))
        assert set(got) == {k for k, v in expected.items() if v}
        for key, elements in expected.items():
            assert [got.get(key, {})[i] for i in range(len(elements))] == elements
        counts = {r["snapshot_id"]: r["record_count"] for r in
                  S.count_snapshot_records(jobs.snapshots(spark, root)).collect()}
        assert counts == {k: len(v) for k, v in expected.items()}


def test_scan_filters_exchanges_in_the_scan(spark, small):
    df = jobs.SS.scan_snapshots(spark, os.path.join(small, "snapshots.parquet"), ["US"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(exchange" in plan or "EqualTo(exchange,US)" in plan
    assert df.where(F.col("exchange") != "US").count() == 0
