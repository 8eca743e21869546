"""Feed reports against pandas over the plain-Python judgement of every
message, on the small feed and on the odd one (NULLs, repeated rows and
repeated keys)."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from brute_force import FIELDS, judge, outcome_row, parse_object

from tollgate.operators.rules import LISTING_RULES
from tollgate.plans import jobs

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def judged(spark, data_dir):
    """folder -> one pandas row per delivered message with its outcome."""
    frames = {}
    for folder in FOLDERS:
        raw = jobs.messages(spark, os.path.join(data_dir, folder)).collect()
        rows = []
        for r in raw:
            row = outcome_row(r["value"])
            record, _ = parse_object(r["value"])
            completeness, validity = judge(record) if record is not None else ([], [])
            rows.append(
                {
                    "message_id": r["message_id"],
                    "publish_time": pd.Timestamp(r["publish_time"]),  # naive UTC, as the session zone is UTC
                    "exchange": r["exchange"],
                    "parseable": record is not None,
                    "missing_symbol": any(m.endswith(": symbol") for m in completeness),
                    "currency_bad": any(m.startswith("Currency") for m in validity),
                    "symbol_bad": any(m.startswith("Symbol") for m in validity),
                    "figi_bad": any(m.startswith("FIGI") for m in validity),
                    "missing": len(completeness),
                    "missing_fields": tuple(m.rsplit(": ", 1)[1] for m in completeness),
                    **{k: row[k] for k in ("outcome", *FIELDS)},
                }
            )
        frames[folder] = pd.DataFrame(rows)
    return frames


def _rows(df, columns):
    return sorted((tuple(None if pd.isna(v) else v for v in r) for r in df[columns].itertuples(index=False)), key=repr)


def _spark_rows(df, columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def _naive(ts):
    return None if ts is None or pd.isna(ts) else pd.Timestamp(ts).to_pydatetime()


@pytest.mark.parametrize("folder", FOLDERS)
def test_failure_counts_by_dimension(spark, data_dir, judged, folder):
    frame = judged[folder]
    counts = frame["outcome"].value_counts()
    expected = sorted(
        (o, int(n), n / len(frame)) for o, n in counts.items() if o != "valid"
    )
    got = jobs.failure_counts_by_dimension_job(spark, os.path.join(data_dir, folder)).collect()
    got_rows = sorted((r["dq_dimension"], r["failures"], r["share"]) for r in got)
    assert [row[:2] for row in got_rows] == [row[:2] for row in expected]
    assert [row[2] for row in got_rows] == pytest.approx([row[2] for row in expected])
    for r in got:
        assert r["error_type"] == ("PARSING_ERROR" if r["dq_dimension"] == "Parsing" else "VALIDATION_ERROR")


@pytest.mark.parametrize("folder", FOLDERS)
def test_failure_counts_hourly(spark, data_dir, judged, folder):
    frame = judged[folder].copy()
    frame["hour"] = frame["publish_time"].dt.floor("h")
    names = {"valid": "valid", "completeness": "Completeness", "validity": "Validity",
             "both": "Completeness, Validity", "parsing": "Parsing"}
    expected = []
    for hour, group in frame.groupby("hour"):
        expected.append((_naive(hour), len(group), *[int((group["outcome"] == v).sum()) for v in names.values()]))
    got = jobs.failure_counts_hourly_job(spark, os.path.join(data_dir, folder))
    assert sorted(expected, key=repr) == _spark_rows(got, ["hour", "messages", *names])


@pytest.mark.parametrize("folder", FOLDERS)
def test_exchange_quality(spark, data_dir, judged, folder):
    frame = judged[folder].copy()
    frame["code"] = frame["exchange"].map(lambda e: None if e is None else e.strip().upper())
    expected = []
    for code, group in frame.groupby("code", dropna=False):
        valid = int((group["outcome"] == "valid").sum())
        parsing = int((group["outcome"] == "Parsing").sum())
        code = None if pd.isna(code) else code
        expected.append((code, len(group), valid, len(group) - valid, parsing))
    got = jobs.exchange_quality_job(spark, os.path.join(data_dir, folder))
    assert sorted(expected, key=repr) == _spark_rows(got, ["exchange", "messages", "valid", "failures", "parsing"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_exchange_quality_daily(spark, data_dir, judged, folder):
    frame = judged[folder].copy()
    frame["code"] = frame["exchange"].map(lambda e: None if e is None else e.strip().upper())
    frame["day"] = frame["publish_time"].dt.date
    expected = []
    for (code, day), group in frame.groupby(["code", "day"], dropna=False):
        valid = int((group["outcome"] == "valid").sum())
        parsing = int((group["outcome"] == "Parsing").sum())
        code = None if pd.isna(code) else code
        failures = len(group) - valid
        expected.append((code, day, len(group), valid, failures, parsing, failures / len(group)))
    root = os.path.join(data_dir, folder)
    got = jobs.exchange_quality_daily_job(spark, root)
    columns = ["exchange", "day", "messages", "valid", "failures", "parsing", "failure_rate"]
    assert sorted(expected, key=repr) == _spark_rows(got, columns)
    overall = {r["exchange"]: r for r in jobs.exchange_quality_job(spark, root).collect()}
    for r in got.collect():
        assert r["name"] == overall[r["exchange"]]["name"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "field, job", [("type", jobs.quality_by_listing_type_job), ("currency", jobs.valid_share_by_currency_job)]
)
def test_quality_by_field(spark, data_dir, judged, folder, field, job):
    frame = judged[folder]
    parsed = frame[frame["parseable"]]
    expected = []
    for value, group in parsed.groupby(field, dropna=False):
        value = None if pd.isna(value) else value
        expected.append((value, len(group), *[int((group["outcome"] == v).sum()) for v in
                                              ("valid", "Completeness", "Validity", "Completeness, Validity")]))
    got = job(spark, os.path.join(data_dir, folder))
    assert sorted(expected, key=repr) == _spark_rows(got, [field, "messages", "valid", "completeness", "validity", "both"])
    for r in got.collect():
        assert r["failure_rate"] == pytest.approx((r["messages"] - r["valid"]) / r["messages"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_and_persistent_failures(spark, data_dir, judged, folder):
    frame = judged[folder]
    failing = frame[frame["parseable"] & (frame["outcome"] != "valid")]
    present = failing[~failing["missing_symbol"]]
    counts = present.groupby("symbol").agg(failures=("symbol", "size"), last=("publish_time", "max")).reset_index()
    counts = counts.sort_values(["failures", "symbol"], ascending=[False, True]).head(20)
    expected = [(i + 1, s, int(n), _naive(t)) for i, (s, n, t) in enumerate(counts.itertuples(index=False))]
    root = os.path.join(data_dir, folder)
    got = sorted(jobs.top_failing_symbols_job(spark, root).collect(), key=lambda r: r["rank"])
    assert [(r["rank"], r["symbol"], r["failures"], r["last_failed_at"]) for r in got] == expected

    keyed = failing.assign(day=failing["publish_time"].dt.date)
    expected = []
    for (symbol, mic), group in keyed.groupby(["symbol", "mic"], dropna=False):
        expected.append((None if pd.isna(symbol) else symbol, None if pd.isna(mic) else mic,
                         len(group), group["day"].nunique(),
                         _naive(group["publish_time"].min()), _naive(group["publish_time"].max())))
    got = jobs.persistent_failures_job(spark, root)
    columns = ["symbol", "mic", "failures", "failing_days", "first_failed_at", "last_failed_at"]
    assert sorted(expected, key=repr) == _spark_rows(got, columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_valid_listing_reports(spark, data_dir, judged, folder):
    frame = judged[folder]
    valid = frame[frame["outcome"] == "valid"]
    root = os.path.join(data_dir, folder)
    expected = []
    for mic, group in valid.groupby("mic", dropna=False):
        expected.append((None if pd.isna(mic) else mic, len(group), group["symbol"].nunique(),
                         _naive(group["publish_time"].min()), _naive(group["publish_time"].max())))
    got = jobs.valid_listings_by_mic_job(spark, root)
    columns = ["mic", "valid_rows", "distinct_symbols", "first_seen", "last_seen"]
    assert sorted(expected, key=repr) == _spark_rows(got, columns)

    expected = []
    for (symbol, mic), group in valid.groupby(["symbol", "mic"], dropna=False):
        latest = group.sort_values(["publish_time", "message_id"]).iloc[-1]
        versions = len({tuple(None if pd.isna(v) else v for v in t) for t in group[list(FIELDS)].itertuples(index=False)})
        expected.append((*[None if pd.isna(latest[f]) else latest[f] for f in FIELDS],
                         _naive(group["publish_time"].min()), _naive(latest["publish_time"]), versions))
    got = jobs.latest_valid_listing_job(spark, root)
    columns = [*FIELDS, "first_seen", "last_seen", "versions"]
    assert sorted(expected, key=repr) == _spark_rows(got, columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_redelivery_counts(spark, data_dir, judged, folder):
    sizes = judged[folder].groupby("message_id").size()
    expected = sorted((int(k), int(v)) for k, v in sizes.items() if v > 1)
    got = jobs.redelivery_counts_job(spark, os.path.join(data_dir, folder))
    assert sorted((r["message_id"], r["deliveries"]) for r in got.collect()) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_rule_violations_daily(spark, data_dir, judged, folder):
    frame = judged[folder]
    parsed = frame[frame["parseable"]].assign(day=lambda f: f["publish_time"].dt.date)
    got = {(r["day"], r["rule"], r["field"]): (r["checked"], r["violations"], r["field"], r["dimension"]) for r in
           jobs.rule_violations_daily_job(spark, os.path.join(data_dir, folder)).collect()}
    fields = {r[2] for r in got.values()}
    assert {"currency", "symbol", "figi"} <= fields
    for day, group in parsed.groupby("day"):
        day_rows = {(rule, field): v for (d, rule, field), v in got.items() if d == day}
        assert len(day_rows) == 7
        assert {v[0] for v in day_rows.values()} == {len(group)}
        by_field = {}
        for checked, violations, field, dimension in day_rows.values():
            by_field.setdefault((field, dimension), 0)
            by_field[(field, dimension)] += violations
        assert by_field[("currency", "Validity")] == int(group["currency_bad"].sum())
        assert by_field[("symbol", "Validity")] == int(group["symbol_bad"].sum())
        assert by_field[("figi", "Validity")] == int(group["figi_bad"].sum())
        completeness = sum(v for (f, d), v in by_field.items() if d == "Completeness")
        assert completeness == int(group["missing"].sum())


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_failing_symbols_approx(spark, data_dir, judged, folder):
    frame = judged[folder]
    failing = frame[frame["parseable"] & (frame["outcome"] != "valid") & frame["symbol"].notna()]
    exact = failing.groupby(failing["publish_time"].dt.date)["symbol"].nunique()
    got = {r["day"]: r["distinct_symbols"] for r in
           jobs.distinct_failing_symbols_approx_job(spark, os.path.join(data_dir, folder)).collect()}
    assert set(got) == set(exact.index)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(2, 0.05 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_failure_reasons_by_exchange(spark, data_dir, judged, folder):
    checks = {
        ("allowed_values", "currency"): "currency_bad",
        ("length", "symbol"): "symbol_bad",
        ("pattern", "figi"): "figi_bad",
    }
    expected = {}
    for r in judged[folder].itertuples(index=False):
        group = None if r.exchange is None else r.exchange.strip(" ").upper()
        messages = expected.setdefault(group, {"messages": 0})
        messages["messages"] += 1
        hits = {("parse", None): not r.parseable}
        for rule in LISTING_RULES.rules:
            key = (rule.name, rule.field)
            if rule.name == "required":
                hits[key] = r.parseable and rule.field in r.missing_fields
            else:
                hits[key] = r.parseable and getattr(r, checks[key])
        for key, hit in hits.items():
            messages[key] = messages.get(key, 0) + int(hit)
    got = jobs.failure_reasons_by_exchange_job(spark, os.path.join(data_dir, folder)).collect()
    assert len(got) == len(expected) * (len(LISTING_RULES.rules) + 1)
    for row in got:
        counts = expected[row["exchange"]]
        assert row["messages"] == counts["messages"]
        assert row["violations"] == counts[(row["rule"], row["field"])]
        assert row["share"] == pytest.approx(row["violations"] / row["messages"])
