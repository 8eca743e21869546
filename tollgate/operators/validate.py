"""Rule evaluation, error grouping, routing and the two output row shapes.

``annotate`` runs every rule of a ``RuleSet`` on parsed records in one
projection and adds:

- ``_rule_<i>``: the message of rule ``i`` or NULL;
- ``errors``: ``array<struct<dimension, details>>``, one entry per dimension
  with messages, in dimension order, empty for a clean record;
- ``dq_dimension`` / ``error_details``: the errors rendered as text, NULL for
  a clean record;
- ``route``: ``valid`` or ``invalid`` for parseable records;
- ``outcome``: ``Parsing``, the ``dq_dimension`` text, or ``valid``; never NULL.

``valid_rows`` and ``failure_rows`` then split the annotated frame into the
row shapes of the valid and the failure table in a single pass: parse and
validation failures come out of one projection, so no union re-reads the
input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions import json as J
from tollgate.operators import messages as M
from tollgate.operators.rules import LISTING_RULES, RuleSet
from tollgate.schemas import (
    FAILURE_COLUMNS,
    PROCESSING_TIMESTAMP,
    RECORD_FIELDS,
    VALID_COLUMNS,
)

VALIDATION_ERROR = "VALIDATION_ERROR"
VALID = "valid"
INVALID = "invalid"

ERROR_TYPE = "array<struct<dimension:string,details:string>>"


def rule_column(index: int) -> str:
    return f"_rule_{index}"


def _missing_column(name: str) -> str:
    return f"_missing_{name}"


def missing(name: str) -> Column:
    """Whether an annotated record lacks field ``name``, which some rule checks."""
    return F.col(_missing_column(name))


def _details_column(dimension: str) -> str:
    return f"_details_{dimension}"


def _field_text(name: str) -> Column:
    if name in RECORD_FIELDS:
        return F.col(name)
    return J.value_text(J.field(F.col(M.RECORD), name))


def non_null_array(columns: list[Column], element_type: str) -> Column:
    """Array of the non-NULL values of ``columns``, in order; never NULL."""
    empty = F.array().cast(f"array<{element_type}>")
    return F.concat(
        *[F.when(c.isNotNull(), F.array(c)).otherwise(empty) for c in columns]
    )


def apply_rules(df: DataFrame, rules: RuleSet = LISTING_RULES) -> DataFrame:
    """Add one ``_rule_<i>`` message column per rule to a parsed frame."""
    record = F.col(M.RECORD)
    flagged = df.withColumns(
        {
            _missing_column(name): J.is_missing(J.field(record, name))
            for name in rules.fields
        }
    )
    return flagged.withColumns(
        {
            rule_column(i): rule.violation(
                _field_text(rule.field), F.col(_missing_column(rule.field))
            )
            for i, rule in enumerate(rules.rules)
        }
    )


def annotate(df: DataFrame, rules: RuleSet = LISTING_RULES) -> DataFrame:
    """Run ``rules`` on a frame produced by ``parse_messages`` or
    ``parse_documents`` and add the error, route and outcome columns."""
    checked = apply_rules(df, rules)
    dims = rules.dimensions
    detailed = checked.withColumns(
        {
            _details_column(dim): F.concat_ws(
                ", ",
                *[
                    F.col(rule_column(i))
                    for i, rule in enumerate(rules.rules)
                    if rule.dimension == dim
                ],
            )
            for dim in dims
        }
    )
    has = {dim: F.col(_details_column(dim)) != F.lit("") for dim in dims}
    any_error = F.lit(False)
    for dim in dims:
        any_error = any_error | has[dim]
    empty = F.array().cast(ERROR_TYPE)
    errors = F.concat(
        *[
            F.when(
                has[dim],
                F.array(
                    F.struct(
                        F.lit(dim).alias("dimension"),
                        F.col(_details_column(dim)).alias("details"),
                    )
                ),
            ).otherwise(empty)
            for dim in dims
        ]
    )
    dq_dimension = F.when(
        any_error, F.concat_ws(", ", *[F.when(has[d], F.lit(d)) for d in dims])
    )
    error_details = F.when(
        any_error,
        F.concat_ws(
            "; ",
            *[
                F.when(has[d], F.concat(F.lit(f"{d}: "), F.col(_details_column(d))))
                for d in dims
            ],
        ),
    )
    summarized = detailed.withColumns(
        {
            "errors": errors,
            "dq_dimension": dq_dimension,
            "error_details": error_details,
            "route": F.when(any_error, F.lit(INVALID)).otherwise(F.lit(VALID)),
        }
    )
    return summarized.withColumn(
        "outcome",
        F.when(~F.col("parseable"), F.lit(M.PARSING_DIMENSION))
        .when(F.col("route") == INVALID, F.col("dq_dimension"))
        .otherwise(F.lit(VALID)),
    )


def completeness_messages(rules: RuleSet = LISTING_RULES) -> Column:
    """Array of the Completeness messages of a record, in rule order."""
    return non_null_array(
        [
            F.col(rule_column(i))
            for i, rule in enumerate(rules.rules)
            if rule.dimension == "Completeness"
        ],
        "string",
    )


def rule_violation(rule_name: str, rules: RuleSet = LISTING_RULES) -> Column:
    """The message column of the first rule called ``rule_name``."""
    for i, rule in enumerate(rules.rules):
        if rule.name == rule_name:
            return F.col(rule_column(i))
    raise KeyError(rule_name)


def failure_projection() -> dict[str, Column]:
    """The failure-table columns of an annotated, stamped row."""
    parse_failed = ~F.col("parseable")
    fixed = M.parse_failure_columns()
    columns = {
        name: F.when(parse_failed, fixed[name]).otherwise(F.col(name))
        for name in RECORD_FIELDS
    }
    columns[PROCESSING_TIMESTAMP] = F.col(PROCESSING_TIMESTAMP)
    columns["error_type"] = F.when(parse_failed, fixed["error_type"]).otherwise(
        F.lit(VALIDATION_ERROR)
    )
    columns["dq_dimension"] = F.when(parse_failed, fixed["dq_dimension"]).otherwise(
        F.col("dq_dimension")
    )
    columns["error_details"] = F.when(parse_failed, fixed["error_details"]).otherwise(
        F.col("error_details")
    )
    columns["original_payload"] = F.col("original_payload")
    return columns


def failure_rows(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows bound for the failure table (parse and validation failures), with
    the 15 failure columns after any ``keep`` columns."""
    projected = df.select(
        *keep,
        *[c.alias(n) for n, c in failure_projection().items()],
        F.col("outcome"),
    )
    return M.keep_rows(projected, F.col("outcome") != VALID, [*keep, *FAILURE_COLUMNS])


def validation_failure_rows(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parseable rows that break at least one rule, as failure-table rows."""
    projected = df.select(
        *keep,
        *[c.alias(n) for n, c in failure_projection().items()],
        F.col("parseable"),
        F.col("route"),
    )
    return M.keep_rows(
        projected,
        F.col("parseable") & (F.col("route") == INVALID),
        [*keep, *FAILURE_COLUMNS],
    )


def parse_failure_rows(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Unparseable rows as failure-table rows."""
    projected = df.select(
        *keep, *[c.alias(n) for n, c in failure_projection().items()], "parseable"
    )
    return M.keep_rows(projected, ~F.col("parseable"), [*keep, *FAILURE_COLUMNS])


def valid_rows(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows bound for the valid table: the ten fields and processing time."""
    return M.keep_rows(df, F.col("outcome") == VALID, [*keep, *VALID_COLUMNS])


def union_failures(*frames: DataFrame) -> DataFrame:
    """Merge failure frames by column name, duplicates kept. Columns a frame
    lacks (such as the fields of parse failures) become NULL."""
    merged = frames[0]
    for other in frames[1:]:
        merged = merged.unionByName(other, allowMissingColumns=True)
    return merged
