"""The listing rules and strict parsing on hand-made records.

Each rule case merges a change into one clean base record; each raw case is a
message body as delivered, given as text or as bytes.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tollgate.plans import quality as Q
from tollgate.schemas import MESSAGE_SCHEMA, RECORD_FIELDS

BASE = {
    "currency": "USD",
    "description": "ACME CORP",
    "displaySymbol": "ACME",
    "figi": "BBG000000001",
    "isin": None,
    "mic": "XNYS",
    "shareClassFIGI": "",
    "symbol": "ACME",
    "symbol2": "",
    "type": "Common Stock",
}

MISSING = "Missing required field: {}"
CURRENCY = "Currency '{}' is not in the set of valid currencies."
SYMBOL = "Symbol '{}' length is outside the valid range (1-10 chars)."
FIGI = "FIGI '{}' does not match the expected format."

# (change merged into BASE, expected dq_dimension, expected error_details)
RULE_CASES = [
    ({}, None, None),
    ({"description": " "}, None, None),
    ({"symbol": "ABCDEFGHIJ"}, None, None),
    ({"symbol": "ABCDEFGHI\U0001d400"}, None, None),
    ({"figi": ""}, None, None),
    ({"figi": None, "shareClassFIGI": "bad", "isin": "bad"}, None, None),
    ({"figi": "BBG000000001\n"}, None, None),
    ({"symbol": "0", "type": "false", "description": "null", "figi": 0}, None, None),
    ({"extra": 1, "processing_timestamp": "1999-01-01"}, None, None),
    ({"symbol": 123}, None, None),
    ({"symbol": ""}, "Completeness", "Completeness: " + MISSING.format("symbol")),
    (
        {"type": "", "currency": None},
        "Completeness",
        "Completeness: " + ", ".join([MISSING.format("currency"), MISSING.format("type")]),
    ),
    (
        {"symbol": 0, "description": False, "currency": [], "type": {}},
        "Completeness",
        "Completeness: "
        + ", ".join(MISSING.format(n) for n in ("symbol", "description", "currency", "type")),
    ),
    ({"symbol": None, "Symbol": "ACME"}, "Completeness", "Completeness: " + MISSING.format("symbol")),
    ({"currency": "usd"}, "Validity", "Validity: " + CURRENCY.format("usd")),
    ({"symbol": "ABCDEFGHIJK"}, "Validity", "Validity: " + SYMBOL.format("ABCDEFGHIJK")),
    ({"figi": "bbg000000001"}, "Validity", "Validity: " + FIGI.format("bbg000000001")),
    ({"figi": "BBG0000000012"}, "Validity", "Validity: " + FIGI.format("BBG0000000012")),
    ({"figi": "BBG000000001\r"}, "Validity", "Validity: " + FIGI.format("BBG000000001\r")),
    (
        {"currency": "XXX", "symbol": "ABCDEFGHIJK", "figi": "BAD"},
        "Validity",
        "Validity: "
        + ", ".join([CURRENCY.format("XXX"), SYMBOL.format("ABCDEFGHIJK"), FIGI.format("BAD")]),
    ),
    (
        {"description": "", "currency": "XXX", "error_type": "OTHER"},
        "Completeness, Validity",
        "Completeness: " + MISSING.format("description") + "; Validity: " + CURRENCY.format("XXX"),
    ),
]

ALL_MISSING = "Completeness: " + ", ".join(
    MISSING.format(n) for n in ("symbol", "description", "currency", "type")
)

# (message body as bytes, expected outcome)
RAW_CASES = [
    (b"{}", "Completeness"),
    (b'{"symbol":"","symbol":"A","description":"d","currency":"USD","type":"t"}', "valid"),
    (b"", "Parsing"),
    (b'{"symbol":"A"', "Parsing"),
    (b"{'symbol':'A'}", "Parsing"),
    (b'{"symbol":"A",}', "Parsing"),
    (b'{"symbol":"A"} junk', "Parsing"),
    (b'{"symbol":"A"},0] junk', "Parsing"),
    (b'{"symbol":"A"},{"symbol":"B"}', "Parsing"),
    (bytes.fromhex("EFBBBF7B7D"), "Parsing"),
    (bytes.fromhex("7B2261223A22FF227D"), "Parsing"),
    (b"null", "Parsing"),
    (b'[{"symbol":"A"}]', "Parsing"),
    (b'"{}"', "Parsing"),
    (b'{"mic":NaN}', "Parsing"),
]


def _messages(spark, bodies):
    rows = [(i, None, "US", body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn(
        "publish_time", F.current_timestamp()
    )


def _assessed(spark, bodies):
    rows = Q.table_rows(Q.assess(_messages(spark, bodies)), keep=("message_id", "outcome"))
    return {r["message_id"]: r for r in rows.collect()}


def test_rule_cases(spark):
    bodies = [json.dumps({**BASE, **change}).encode() for change, _, _ in RULE_CASES]
    got = _assessed(spark, bodies)
    for i, (change, dimension, details) in enumerate(RULE_CASES):
        row = got[i]
        assert row["dq_dimension"] == dimension, change
        assert row["error_details"] == details, change
        if dimension is None:
            assert row["target"] == "symbols" and row["error_type"] is None
            assert row["original_payload"] is None
        else:
            assert row["target"] == "symbols_failures"
            assert row["error_type"] == "VALIDATION_ERROR"
            assert json.loads(row["original_payload"]) == {**BASE, **change}


def test_numbers_and_strings_keep_their_text(spark):
    body = json.dumps({**BASE, "symbol": 123, "figi": 0}).encode()
    row = _assessed(spark, [body])[0]
    assert row["symbol"] == "123"
    assert row["figi"] == "0"
    assert row["processing_timestamp"] is not None


def test_raw_cases(spark):
    got = _assessed(spark, [body for body, _ in RAW_CASES])
    for i, (body, outcome) in enumerate(RAW_CASES):
        row = got[i]
        assert row["outcome"] == outcome, body
        if outcome == "Parsing":
            assert row["error_type"] == "PARSING_ERROR"
            assert row["dq_dimension"] == "Parsing"
            assert row["error_details"] == "Message could not be decoded or parsed as JSON."
            assert all(row[name] is None for name in RECORD_FIELDS)
            assert row["original_payload"] == body.decode("utf-8", errors="replace")
    assert got[0]["error_details"] == ALL_MISSING
    assert got[1]["symbol"] == "A"


def test_null_body_is_a_parse_failure(spark):
    row = _assessed(spark, [None])[0]
    assert row["outcome"] == "Parsing"
    assert row["target"] == "symbols_failures"


def test_every_allowed_currency_passes(spark):
    allowed = ["USD", "EUR", "GBP", "JPY", "CAD", "CHF", "AUD", "CNY"]
    got = _assessed(spark, [json.dumps({**BASE, "currency": c}).encode() for c in allowed])
    assert [got[i]["outcome"] for i in range(len(allowed))] == ["valid"] * len(allowed)
