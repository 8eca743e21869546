"""Every message of the small and the odd feeds, judged by Spark and by a
plain-Python restatement of the rules, must agree row by row."""

from __future__ import annotations

import os

import pytest
from brute_force import FIELDS, outcome_row

from tollgate.plans import jobs
from tollgate.plans import quality as Q

COMPARED = ("outcome", "error_type", "dq_dimension", "error_details", "original_payload", *FIELDS)


def _table_row(value: bytes | None) -> dict:
    """The plain-Python outcome as a table row: valid rows keep no payload."""
    row = outcome_row(value)
    if row["outcome"] == "valid":
        row["original_payload"] = None
    return row


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_table_rows_match_plain_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    raw = jobs.messages(spark, root).select("message_id", "value").collect()
    expected = sorted(
        ((r["message_id"], tuple(_table_row(r["value"])[c] for c in COMPARED)) for r in raw),
        key=repr,
    )
    rows = Q.table_rows(jobs.assessed_messages(spark, root), keep=("message_id", "outcome"))
    got = sorted(((r["message_id"], tuple(r[c] for c in COMPARED)) for r in rows.collect()), key=repr)
    assert len(got) == len(expected)
    mismatches = [(e, g) for e, g in zip(expected, got) if e != g]
    assert not mismatches, mismatches[:5]


def test_valid_rows_have_no_error_columns(spark, odd):
    rows = Q.table_rows(jobs.assessed_messages(spark, odd))
    valid, failed = Q.split_table_rows(rows)
    assert set(valid.columns) == set(Q.VALID_COLUMNS)
    assert failed.where("error_type IS NULL OR dq_dimension IS NULL").count() == 0
    assert valid.count() + failed.count() == rows.count()
