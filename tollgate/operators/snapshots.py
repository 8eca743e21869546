"""Poll-response operators: accept, split into elements, encode as messages.

A response is accepted when the request succeeded (status below 400) and the
body is exactly one strict JSON array (see ``tollgate.functions.json``); an
empty array is accepted and holds no records. Rejected responses are skipped
whole and never fail the job.

Each array is parsed once, and only other bodies a second time to tell why they
are rejected. The parsed array rides along in the hidden column
``_elements`` until it is exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions import json as J
from tollgate.operators.messages import keep_rows
from tollgate.session import configure

ELEMENTS = "_elements"

NO_RESPONSE = "no_response"
HTTP_ERROR = "http_error"
NOT_JSON = "not_json"
NOT_ARRAY = "not_array"
ACCEPTED = "accepted"
REASONS = (ACCEPTED, HTTP_ERROR, NO_RESPONSE, NOT_JSON, NOT_ARRAY)


def with_strict_elements(df: DataFrame, text: Column) -> DataFrame:
    """Add ``_elements``: the elements of ``text`` when it is exactly one JSON
    array, else NULL. The text is parsed once."""
    configure(df.sparkSession)
    staged = df.withColumns({"_marker": J.strict_marker(text), "_text": J.with_exact_numbers(text)})
    parsed = staged.withColumn("_arrays", J.strict_arrays(F.col("_text"), F.col("_marker")))
    elements = J.strict_elements(F.col("_arrays"), F.col("_marker"))
    return parsed.withColumn(ELEMENTS, elements).drop("_marker", "_text", "_arrays")


def snapshot_acceptance(df: DataFrame) -> DataFrame:
    """Add ``reason`` (the first that applies of no_response, http_error,
    not_json, not_array, else accepted), ``accepted`` and ``record_count``
    (elements of an accepted array, of any JSON type; NULL when rejected)."""
    arrayed = with_strict_elements(df, F.col("body"))
    reason = (
        F.when(F.col("http_status").isNull() | F.col("body").isNull(), F.lit(NO_RESPONSE))
        .when(F.col("http_status") >= 400, F.lit(HTTP_ERROR))
        .when(F.col(ELEMENTS).isNotNull(), F.lit(ACCEPTED))
        .when(J.strict_json(F.col("body")).isNull(), F.lit(NOT_JSON))
        .otherwise(F.lit(NOT_ARRAY))
    )
    judged = arrayed.withColumn("reason", reason)
    accepted = F.col("reason") == ACCEPTED
    return judged.withColumns(
        {
            "accepted": accepted,
            ELEMENTS: F.when(accepted, F.col(ELEMENTS)),
            "record_count": F.when(accepted, F.size(F.col(ELEMENTS))).cast("int"),
        }
    )


def accepted_snapshots(df: DataFrame, columns: list[str], keys: tuple[str, ...] = ()) -> DataFrame:
    """Accepted responses with ``columns``, ``_elements`` and ``record_count``.

    ``keys`` name those of ``columns`` by which ``df`` is partitioned; the result
    and its elements then count as partitioned by them too."""
    judged = snapshot_acceptance(df)
    return keep_rows(judged, F.col("accepted"), [*columns, ELEMENTS, "record_count"], keys)


def guard_snapshots(df: DataFrame) -> DataFrame:
    """Only the accepted responses, columns unchanged; a response landed
    twice passes twice."""
    columns = [c for c in df.columns]
    return accepted_snapshots(df, columns).drop(ELEMENTS, "record_count")


def explode_elements(accepted: DataFrame, keep: list[str]) -> DataFrame:
    """One row per array element of accepted responses: ``keep`` columns,
    ``position`` (0-based) and ``element`` (VARIANT), in array order."""
    return accepted.select(
        *keep, F.posexplode(F.col(ELEMENTS)).alias("position", "element")
    ).withColumn("position", F.col("position").cast("int"))


def explode_snapshots(df: DataFrame, keep: list[str] = ("snapshot_id",)) -> DataFrame:
    """``keep`` columns, ``position``, ``element_type`` and ``element_json``
    (compact JSON text of the element, unknown keys and nulls kept) for every
    element of every accepted response."""
    keep = list(keep)
    elements = explode_elements(accepted_snapshots(df, keep), keep)
    with_json = elements.withColumn("element_json", J.json_text(F.col("element")))
    return with_json.select(
        *keep,
        "position",
        J.json_type(F.col("element_json")).alias("element_type"),
        "element_json",
    )


def encode_elements(elements: DataFrame) -> DataFrame:
    """Add ``value``: the UTF-8 bytes of each element's compact JSON text."""
    return elements.withColumn(
        "value", F.encode(J.json_text(F.col("element")), "UTF-8")
    )


def encode_messages(df: DataFrame, keep: list[str] = ("snapshot_id",)) -> DataFrame:
    """``keep`` columns, ``position`` and ``value`` (UTF-8 JSON bytes) for
    every element of every accepted response."""
    keep = list(keep)
    elements = explode_elements(accepted_snapshots(df, keep), keep)
    return encode_elements(elements).select(*keep, "position", "value")


def count_snapshot_records(df: DataFrame) -> DataFrame:
    """``snapshot_id``, ``exchange`` and ``record_count`` of each accepted
    response, counted before splitting, so ``[]`` gives 0."""
    return accepted_snapshots(df, ["snapshot_id", "exchange"]).select(
        "snapshot_id", "exchange", "record_count"
    )
