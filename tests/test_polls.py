"""Poll reports on hand-made responses that span several UTC days, repeat a
poll time, hold empty arrays, non-object elements and NULL symbols, checked
against a plain-Python version; and on the landed responses."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

from tollgate.plans import jobs
from tollgate.plans import polls as P
from tollgate.schemas import EXCHANGE_SCHEMA, SNAPSHOT_SCHEMA

T0 = datetime(2024, 3, 1, 22, 0, tzinfo=timezone.utc)


def _body(*symbols):
    return json.dumps([{"symbol": s} if s != "raw" else 7 for s in symbols])


# (exchange, hours after T0, status, body)
POLLS = [
    ("US", 0, 200, _body("A", "B")),
    ("US", 1, 200, _body("A", "C")),
    ("US", 1, 200, _body("D")),          # same poll time: one poll listing A, C, D
    ("US", 2, 500, _body("Z")),          # rejected: not a poll
    ("US", 3, 200, "[]"),                # empty listing, the next UTC day
    ("US", 30, 200, _body("A", None, "raw")),
    ("us", 0, 200, _body("A")),          # another exchange value
    ("us", 5, 200, _body("B")),
    ("L", 4, 200, "not json"),
    ("L", 4, None, None),
    ("L", 6, 200, '{"a":1}'),
]


# One exchange polled every seven hours over several UTC days, its symbols
# coming and going by a fixed rule (the k-th symbol stays away k + 1 polls
# at a time), with a rejected poll that is no poll.
FLAPPING = [
    ("X", 7 * i, 200, _body(*[s for k, s in enumerate("abcdef") if (i // (k + 1)) % 3 != 0]))
    for i in range(24)
] + [("X", 71, 503, _body("a"))]


def _snapshots(spark, polls=POLLS):
    rows = [
        (i, ex, T0 + timedelta(hours=h), status, body)
        for i, (ex, h, status, body) in enumerate(polls)
    ]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def _exchanges(spark):
    rows = [
        ("US", "XNYS", "US exchanges", "America/New_York", "USD", ["XNYS", "XNAS"], 3600),
        ("L", "XLON", "London", "Europe/London", "GBP", ["XLON"], 1800),
        ("T", "XTKS", "Tokyo", "Asia/Tokyo", "JPY", [], 3600),
    ]
    return spark.createDataFrame(rows, EXCHANGE_SCHEMA)


def _naive(dt):
    return dt.replace(tzinfo=None)


def _plain_polls(polls=POLLS):
    """exchange -> sorted [(time, set of symbols)] of accepted polls."""
    by_exchange = {}
    for ex, h, status, body in polls:
        if status is None or body is None or status >= 400:
            continue
        try:
            value = json.loads(body)
        except ValueError:
            continue
        if not isinstance(value, list):
            continue
        at = T0 + timedelta(hours=h)
        listing = by_exchange.setdefault(ex, {}).setdefault(at, set())
        listing.update(e["symbol"] for e in value if isinstance(e, dict) and e.get("symbol") is not None)
    return {ex: sorted(polls.items()) for ex, polls in by_exchange.items()}


def test_listing_changes(spark):
    expected = set()
    for ex, polls in _plain_polls().items():
        for (_, before), (at, now) in zip(polls, polls[1:]):
            expected |= {(ex, _naive(at), s, "added") for s in now - before}
            expected |= {(ex, _naive(at), s, "removed") for s in before - now}
    got = P.listing_changes(_snapshots(spark)).collect()
    assert len(got) == len(expected)
    assert {(r["exchange"], r["fetched_at"], r["symbol"], r["change"]) for r in got} == expected


def _plain_flaps(polls, within):
    """(exchange, symbol, removed_at, relisted_at, polls_absent) of every
    symbol listed again at most ``within`` polls after it was removed."""
    flaps = set()
    for ex, seq in polls.items():
        for i in range(1, len(seq)):
            for symbol in seq[i][1] - seq[i - 1][1]:
                earlier = [j for j in range(i) if symbol in seq[j][1]]
                if earlier and i - earlier[-1] - 1 <= within:
                    j = earlier[-1]
                    flaps.add((ex, symbol, _naive(seq[j + 1][0]), _naive(seq[i][0]), i - j - 1))
    return flaps


def test_symbol_flapping(spark):
    for polls in (POLLS, FLAPPING):
        plain = _plain_polls(polls)
        frame = _snapshots(spark, polls)
        ordinals = {(r["exchange"], r["fetched_at"]): r["ordinal"] for r in P.poll_listings(frame).collect()}
        assert ordinals == {
            (ex, _naive(at)): n for ex, seq in plain.items() for n, (at, _) in enumerate(seq, start=1)
        }
        for within in (1, 2, 3, 30):
            expected = _plain_flaps(plain, within)
            got = P.symbol_flapping(frame, within).collect()
            assert len(got) == len(expected)
            assert {tuple(r) for r in got} == expected
    assert len(_plain_flaps(_plain_polls(FLAPPING), 1)) > 0
    assert _plain_flaps(_plain_polls(FLAPPING), 1) != _plain_flaps(_plain_polls(FLAPPING), 3)


def test_poll_coverage(spark):
    polls = _plain_polls()
    got = {r["exchange_code"]: r for r in P.poll_coverage(_snapshots(spark), _exchanges(spark)).collect()}
    assert set(got) == {"US", "L", "T"}
    us = got["US"]
    times = [t for t, _ in polls["US"]]
    gaps = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
    assert (us["polls"], us["accepted"]) == (6, 5)
    assert us["max_gap_s"] == max(gaps)
    assert us["late_gaps"] == sum(g > 7200 for g in gaps)
    assert us["last_accepted_at"] == _naive(times[-1])
    assert (got["L"]["polls"], got["L"]["accepted"], got["L"]["max_gap_s"], got["L"]["late_gaps"]) == (3, 0, None, 0)
    assert (got["T"]["polls"], got["T"]["accepted"], got["T"]["last_accepted_at"]) == (0, 0, None)


def test_poll_health_by_exchange(spark):
    got = {r["exchange"]: r for r in P.poll_health_by_exchange(_snapshots(spark), _exchanges(spark)).collect()}
    assert set(got) == {"US", "us", "L"}
    us = got["US"]
    assert (us["name"], us["polls"], us["accepted"], us["empty"], us["http_errors"], us["records"]) == (
        "US exchanges", 6, 5, 1, 1, 2 + 2 + 1 + 0 + 3
    )
    lon = got["L"]
    assert (lon["not_json"], lon["no_response"], lon["not_array"], lon["records"]) == (1, 1, 1, 0)
    assert got["us"]["name"] is None
    for r in got.values():
        assert r["polls"] == r["accepted"] + r["http_errors"] + r["no_response"] + r["not_json"] + r["not_array"]


def test_landed_poll_reports_hold_their_laws(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = os.path.join(data_dir, folder)
        health = jobs.poll_health_by_exchange_job(spark, root).collect()
        total = jobs.snapshots(spark, root).count()
        assert sum(r["polls"] for r in health) == total
        for r in health:
            assert r["polls"] == r["accepted"] + r["http_errors"] + r["no_response"] + r["not_json"] + r["not_array"]
        coverage = jobs.poll_coverage_job(spark, root).collect()
        assert len(coverage) == jobs.exchanges(spark, root).count()
        summary = jobs.snapshot_quality_summary_job(spark, root).collect()
        for r in summary:
            assert r["records"] == r["valid"] + r["completeness"] + r["validity"] + r["both"] + r["parsing"]


def _plain_record_counts():
    """exchange -> sorted [(time, records)] of accepted polls, elements of any
    JSON type counted."""
    counts = {}
    for ex, h, status, body in POLLS:
        if status is None or body is None or status >= 400:
            continue
        try:
            value = json.loads(body)
        except ValueError:
            continue
        if isinstance(value, list):
            at = T0 + timedelta(hours=h)
            by_time = counts.setdefault(ex, {})
            by_time[at] = by_time.get(at, 0) + len(value)
    return {ex: sorted(by_time.items()) for ex, by_time in counts.items()}


def test_snapshot_size_drift(spark):
    for threshold in (0.1, 0.6):
        expected = set()
        for ex, polls in _plain_record_counts().items():
            for (before_at, before), (at, now) in zip(polls, polls[1:]):
                share = (now - before) / before if before else None
                if (share is None and now > 0) or (share is not None and abs(share) > threshold):
                    expected.add((ex, _naive(at), _naive(before_at), now, before, now - before, share))
        got = P.snapshot_size_drift(_snapshots(spark), threshold).collect()
        assert len(got) == len(expected)
        assert {tuple(r) for r in got} == expected
    assert len(expected) == 2


def test_listing_churn_daily(spark):
    expected = {}
    for ex, polls in _plain_polls().items():
        previous = None
        for at, now in polls:
            day = at.date()
            row = expected.setdefault((ex, day), {"polls": 0, "added": 0, "removed": 0})
            row["polls"] += 1
            if previous is not None:
                row["added"] += len(now - previous)
                row["removed"] += len(previous - now)
            row.setdefault("first_listed", len(now))
            row["last_listed"] = len(now)
            previous = now
    got = P.listing_churn_daily(_snapshots(spark)).collect()
    assert {(r["exchange"], r["day"]): {k: r[k] for k in ("polls", "added", "removed", "first_listed", "last_listed")}
            for r in got} == expected
    assert len(got) == len(expected)


def test_landed_churn_and_drift_agree_with_their_sources(spark, data_dir):
    checked_drift = checked_changes = 0
    for folder in ("sf0.001", "odd", "sf0.1"):
        root = os.path.join(data_dir, folder)
        changes = jobs.listing_changes_job(spark, root).groupBy("exchange", "change").count().collect()
        by_change = {(r["exchange"], r["change"]): r["count"] for r in changes}
        churn = jobs.listing_churn_daily_job(spark, root).collect()
        for ex in {r["exchange"] for r in churn}:
            rows = [r for r in churn if r["exchange"] == ex]
            assert sum(r["added"] for r in rows) == by_change.get((ex, P.ADDED), 0)
            assert sum(r["removed"] for r in rows) == by_change.get((ex, P.REMOVED), 0)
        counts = {}
        for r in jobs.snapshot_acceptance_job(spark, root).where("accepted").collect():
            key = (r["exchange"], r["fetched_at"])
            counts[key] = counts.get(key, 0) + r["record_count"]
        polls = {}
        for ex, at in sorted(counts):
            polls.setdefault(ex, []).append(at)
        assert sum(r["polls"] for r in churn) == len(counts)
        expected = set()
        for ex, times in polls.items():
            for before_at, at in zip(times, times[1:]):
                now, before = counts[(ex, at)], counts[(ex, before_at)]
                if (before == 0 and now > 0) or (before > 0 and abs(now - before) / before > 0.1):
                    expected.add((ex, at, before_at, now, before))
        got = {
            (r["exchange"], r["fetched_at"], r["previous_fetched_at"], r["records"], r["previous_records"])
            for r in jobs.snapshot_size_drift_job(spark, root).collect()
        }
        assert got == expected
        checked_drift += len(got)
        checked_changes += sum(by_change.values())
    assert checked_drift > 0 and checked_changes > 0
