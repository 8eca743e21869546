"""A plain-Python restatement of the listing checks, used only by the tests.

It judges one message at a time with the standard ``json`` module, so the
Spark operators can be compared row by row with an independent version.
"""

from __future__ import annotations

import json
import re

FIELDS = (
    "currency",
    "description",
    "displaySymbol",
    "figi",
    "isin",
    "mic",
    "shareClassFIGI",
    "symbol",
    "symbol2",
    "type",
)
REQUIRED = ("symbol", "description", "currency", "type")
CURRENCIES = {"USD", "EUR", "GBP", "JPY", "CAD", "CHF", "AUD", "CNY"}
FIGI = re.compile(r"[A-Z0-9]{12}\n?")
PARSE_DETAILS = "Message could not be decoded or parsed as JSON."


def _reject_constant(name):
    raise ValueError(name)


def parse_object(raw: bytes | None):
    """(record dict or None, decoded text or None) for one message body."""
    if raw is None:
        return None, None
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return None, raw.decode("utf-8", errors="replace")
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None, text
    if not isinstance(value, dict):
        return None, text
    return value, text


def field_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False, sort_keys=True)


def is_missing(value) -> bool:
    if value is None or value is False or value == "" or value == [] or value == {}:
        return True
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return value == 0
    return False


def judge(record: dict):
    """(completeness messages, validity messages) of a parsed record."""
    completeness = [
        f"Missing required field: {name}"
        for name in REQUIRED
        if is_missing(record.get(name))
    ]
    validity = []
    currency = record.get("currency")
    if not is_missing(currency) and field_text(currency) not in CURRENCIES:
        validity.append(
            f"Currency '{field_text(currency)}' is not in the set of valid currencies."
        )
    symbol = record.get("symbol")
    if not is_missing(symbol) and not 1 <= len(field_text(symbol)) <= 10:
        validity.append(
            f"Symbol '{field_text(symbol)}' length is outside the valid range (1-10 chars)."
        )
    figi = record.get("figi")
    if not is_missing(figi) and not FIGI.fullmatch(field_text(figi)):
        validity.append(f"FIGI '{field_text(figi)}' does not match the expected format.")
    return completeness, validity


def outcome_row(raw: bytes | None) -> dict:
    """Outcome, failure columns and field texts of one message body."""
    record, text = parse_object(raw)
    if record is None:
        return {
            "outcome": "Parsing",
            "error_type": "PARSING_ERROR",
            "dq_dimension": "Parsing",
            "error_details": PARSE_DETAILS,
            "original_payload": text,
            **{name: None for name in FIELDS},
        }
    completeness, validity = judge(record)
    dims, details = [], []
    if completeness:
        dims.append("Completeness")
        details.append("Completeness: " + ", ".join(completeness))
    if validity:
        dims.append("Validity")
        details.append("Validity: " + ", ".join(validity))
    return {
        "outcome": ", ".join(dims) if dims else "valid",
        "error_type": "VALIDATION_ERROR" if dims else None,
        "dq_dimension": ", ".join(dims) if dims else None,
        "error_details": "; ".join(details) if details else None,
        "original_payload": text,
        **{name: field_text(record.get(name)) for name in FIELDS},
    }
