"""Each message job's own output, compared with plain Python on a feed with
NULLs, bad bytes and repeated rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from brute_force import FIELDS, field_text, is_missing, judge, outcome_row, parse_object

from tollgate.operators import validate as V
from tollgate.plans import jobs


@pytest.fixture(scope="module")
def feed(spark, odd):
    return jobs.messages(spark, odd).collect()


def _same(frame, expected):
    got = Counter(repr(tuple(row)) for row in frame.collect())
    assert got == Counter(repr(tuple(row)) for row in expected)


def _failures(feed, kinds):
    for r in feed:
        row = outcome_row(r["value"])
        if row["error_type"] in kinds:
            yield (r["message_id"], *[row[f] for f in FIELDS], r["publish_time"], row["error_type"],
                   row["dq_dimension"], row["error_details"], row["original_payload"])


def test_decoding_flags_bad_bytes(spark, odd, feed):
    def decoded(value):
        if value is None:
            return None, None
        text = bytes(value).decode("utf-8", errors="replace")
        return text, text.encode() == bytes(value)

    rows = jobs.decode_messages_job(spark, odd).collect()
    got = Counter((r["message_id"], r["payload"], bool(r["valid_utf8"])) for r in rows)
    expected = [(r["message_id"], *decoded(r["value"])) for r in feed]
    assert got == Counter((i, text, bool(valid)) for i, text, valid in expected)


def test_parseable_and_unparseable_rows(spark, odd, feed):
    parsed = [(r["message_id"], *parse_object(r["value"])) for r in feed]
    _same(jobs.filter_parseable_job(spark, odd), [(i, text) for i, record, text in parsed if record is not None])
    _same(jobs.filter_unparseable_job(spark, odd), [(i, text) for i, record, text in parsed if record is None])


def test_failure_rows(spark, odd, feed):
    both = ("PARSING_ERROR", "VALIDATION_ERROR")
    _same(jobs.format_parse_failures_job(spark, odd), _failures(feed, both[:1]))
    _same(jobs.format_validation_failures_job(spark, odd), _failures(feed, both[1:]))
    _same(jobs.union_failures_job(spark, odd), _failures(feed, both))


def test_merged_failures_keep_every_row(spark, odd, feed):
    assessed = jobs.assessed_messages(spark, odd)
    parts = V.parse_failure_rows(assessed, ("message_id",)), V.validation_failure_rows(assessed, ("message_id",))
    _same(V.union_failures(*parts), _failures(feed, ("PARSING_ERROR", "VALIDATION_ERROR")))


def test_errors_by_dimension_and_routes(spark, odd, feed):
    errors, routes = [], []
    for r in feed:
        record, _ = parse_object(r["value"])
        if record is not None:
            found = list(zip(("Completeness", "Validity"), map(", ".join, judge(record))))
            errors.append((r["message_id"], [e for e in found if e[1]]))
            routes.append((r["message_id"], "invalid" if errors[-1][1] else "valid"))
    rows = jobs.collect_dimension_errors_job(spark, odd).collect()
    got = Counter(repr((r["message_id"], [tuple(e) for e in r["errors"]])) for r in rows)
    assert got == Counter(map(repr, errors))
    _same(jobs.route_records_job(spark, odd), routes)


def test_invalid_values(spark, odd, feed):
    uses = defaultdict(list)
    for r in feed:
        record, _ = parse_object(r["value"])
        if record is not None:
            for message in judge(record)[1]:
                field = message.split()[0].lower()
                assert not is_missing(record[field])
                uses[field, field_text(record[field])].append(r["publish_time"])
    rows = jobs.invalid_values_by_rule_job(spark, odd)
    got = Counter(tuple(r)[1:] for r in rows.collect())
    assert got == Counter((*use, len(times), min(times), max(times)) for use, times in uses.items())
