"""Listing versions, shared FIGIs and payload keys, compared with plain Python."""

from __future__ import annotations

import json
from collections import defaultdict
from itertools import groupby

from brute_force import FIELDS, is_missing, outcome_row, parse_object

from tollgate.plans import jobs


def _valid(spark, root):
    for r in jobs.messages(spark, root).collect():
        row = outcome_row(r["value"])
        if row["outcome"] == "valid":
            yield r["publish_time"], r["message_id"], tuple(row[f] for f in FIELDS), parse_object(r["value"])[0]


def _sorted(rows):
    return sorted(map(tuple, rows), key=repr)


def test_listing_history(spark, odd):
    listings = defaultdict(list)
    for time, number, fields, _ in _valid(spark, odd):
        listings[fields[7], fields[5]].append((time, number, fields))
    expected = []
    for rows in listings.values():
        runs = [(fields, list(run)) for fields, run in
                groupby(sorted(rows, key=lambda r: r[:2]), key=lambda r: r[2])]
        starts = [run[0][0] for _, run in runs] + [None]
        expected += [(*fields, i + 1, starts[i], starts[i + 1], len(run)) for i, (fields, run) in enumerate(runs)]
    assert any(row[10] > 1 for row in expected)
    assert _sorted(jobs.listing_history_job(spark, odd).collect()) == _sorted(expected)


def test_versions_follow_the_first_message_of_each_run(spark):
    from tollgate.plans import quality as Q
    from tollgate.plans.history import listing_history

    # Made-up messages: the second version starts with a large id and goes on with the smallest one.
    bodies = [(3, "new", 0), (5, "old", 0), (1, "old", 1)]
    rows = [(i, s, bytearray(json.dumps({"symbol": "A", "description": d, "currency": "USD", "type": "x"}).encode()))
            for i, d, s in bodies]
    feed = spark.createDataFrame(rows, "message_id long, s long, value binary").selectExpr(
        "*", "timestamp_seconds(1767600000 + s) AS publish_time")
    found = listing_history(Q.assess(feed)).orderBy("version").collect()
    assert [(r["description"], r["records"]) for r in found] == [("new", 1), ("old", 2)]


def test_figi_conflicts(spark, odd):
    carried = defaultdict(lambda: defaultdict(list))
    for time, _, fields, record in _valid(spark, odd):
        if not is_missing(record.get("figi")):
            carried[fields[3]][fields[7], fields[5]].append(time)
    expected = [(figi, *listing, len(listings), min(times), max(times))
                for figi, listings in carried.items() if len(listings) > 1 for listing, times in listings.items()]
    assert expected
    assert _sorted(jobs.figi_conflicts_job(spark, odd).collect()) == _sorted(expected)


def test_payload_profile(spark, odd):
    values = defaultdict(list)
    for r in jobs.messages(spark, odd).collect():
        for key, value in (parse_object(r["value"])[0] or {}).items():
            values[key].append((value, r["publish_time"]))
    kinds = {str: "strings", int: "numbers", float: "numbers", bool: "booleans", type(None): "nulls",
             list: "arrays", dict: "objects"}
    expected = {}
    for key, found in values.items():
        counts = dict.fromkeys(kinds.values(), 0)
        for value, _ in found:
            counts[kinds[type(value)]] += 1
        texts = [v for v, _ in found if isinstance(v, str)]
        times = [t for _, t in found]
        expected[key] = counts | {
            "key": key, "known": key in FIELDS, "messages": len(found), "empty_strings": texts.count(""),
            "distinct_strings": len(set(texts)), "first_seen": min(times), "last_seen": max(times)}
    got = {r["key"]: r.asDict() for r in jobs.payload_profile_job(spark, odd).collect()}
    assert got == expected


def test_payload_profile_of_unusual_keys(spark):
    from tollgate.plans.history import payload_profile

    # Made-up payloads: an empty key, a repeated key and nested keys.
    bodies = ['{"": 1, "a": "x", "a": null}', '{"a": {"b": 1}}', "{}", json.dumps({"A": [1], "a": ""})]
    rows = spark.createDataFrame([(bytearray(b.encode()),) for b in bodies], "value binary")
    found = payload_profile(rows.selectExpr("timestamp'2026-01-05' AS publish_time", "value")).collect()
    got = {r["key"]: (r["messages"], r["strings"], r["nulls"], r["objects"], r["arrays"]) for r in found}
    assert got == {"": (1, 0, 0, 0, 0), "a": (3, 1, 1, 1, 0), "A": (1, 0, 0, 0, 1)}
