"""The validation plan: from raw message bodies to the rows of the two tables.

``assess`` is the one shared step. It decodes, strictly parses, checks every
rule and stamps the processing time in a single narrow projection (no shuffle,
no Python), carrying every input column through. The functions below it cut
that frame into the shapes callers need: per-rule findings, routes, outcomes
and the valid-table and failure-table rows.

All functions take and return DataFrames, so they serve batch reads and
streaming micro-batches alike.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.operators import messages as M
from tollgate.operators import validate as V
from tollgate.operators.rules import LISTING_RULES, RuleSet
from tollgate.schemas import (
    ERROR_COLUMNS,
    FAILURE_COLUMNS,
    PROCESSING_TIMESTAMP,
    RECORD_FIELDS,
    VALID_COLUMNS,
)
from tollgate.sinks.tables import FAILURE_TABLE, VALID_TABLE

# Outcome labels of a message, besides the dimension texts of failures.
OUTCOME_VALID = V.VALID
OUTCOME_PARSING = M.PARSING_DIMENSION
OUTCOME_COMPLETENESS = "Completeness"
OUTCOME_VALIDITY = "Validity"
OUTCOME_BOTH = "Completeness, Validity"
OUTCOMES = (OUTCOME_VALID, OUTCOME_COMPLETENESS, OUTCOME_VALIDITY, OUTCOME_BOTH, OUTCOME_PARSING)


def run_clock() -> Column:
    """One fixed timestamp for a whole batch run, taken now on the driver.

    ``current_timestamp()`` is evaluated once per query, and a run that writes
    two tables executes two queries, so a literal keeps both writes (and any
    recomputation of a cached input) on the same value.
    """
    return F.lit(datetime.now(timezone.utc)).cast("timestamp")


def assess(
    messages: DataFrame,
    clock: Column | None = None,
    rules: RuleSet = LISTING_RULES,
    value: str = "value",
) -> DataFrame:
    """Parse, check and stamp every message; see ``annotate`` for the columns.

    ``clock`` defaults to the query's processing time, which in a stream is the
    micro-batch time kept in the checkpoint.
    """
    parsed = M.parse_messages(messages, value)
    return M.stamp_processing_time(V.annotate(parsed, rules), clock)


def parsed_only(assessed: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the parseable rows, each computed once."""
    return M.keep_rows(assessed, F.col("parseable"), columns)


def completeness_findings(assessed: DataFrame, keep: list[str]) -> DataFrame:
    """Parseable rows with ``completeness_messages``: the missing-field messages
    in rule order, an empty array when nothing is missing."""
    staged = assessed.withColumn("completeness_messages", V.completeness_messages())
    return parsed_only(staged, [*keep, "completeness_messages"])


def rule_findings(assessed: DataFrame, rule_name: str, field: str, keep: list[str]) -> DataFrame:
    """Parseable rows with the rule's field text and its ``violation``."""
    staged = assessed.withColumn("violation", V.rule_violation(rule_name))
    return parsed_only(staged, [*keep, field, "violation"])


def routes(assessed: DataFrame, keep: list[str]) -> DataFrame:
    """Parseable rows with ``route``: valid or invalid, never NULL."""
    return parsed_only(assessed, [*keep, "route"])


def outcomes(assessed: DataFrame, keep: list[str]) -> DataFrame:
    """Every row with ``outcome``: valid, Parsing or the failed dimensions."""
    return assessed.select(*keep, "outcome")


def table_rows(assessed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each message as the row it adds to a table: ``target`` names the table
    (``symbols`` or ``symbols_failures``) and the 15 failure-table columns
    follow; valid rows have NULL error columns and NULL ``original_payload``.
    Each row is judged once, whatever is selected from the result."""
    failure = V.failure_projection()
    is_valid = F.col("outcome") == OUTCOME_VALID
    columns = {
        "target": F.when(is_valid, F.lit(VALID_TABLE)).otherwise(F.lit(FAILURE_TABLE))
    }
    for name in FAILURE_COLUMNS:
        if name in ERROR_COLUMNS:
            columns[name] = F.when(~is_valid, failure[name])
        elif name == PROCESSING_TIMESTAMP:
            columns[name] = F.col(PROCESSING_TIMESTAMP)
        else:
            columns[name] = failure[name]
    return M.evaluate_once(assessed.select(*keep, *[c.alias(n) for n, c in columns.items()]))


def split_table_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid-table and failure-table shapes of ``table_rows`` output."""
    valid = rows.where(F.col("target") == VALID_TABLE).select(*VALID_COLUMNS)
    failed = rows.where(F.col("target") == FAILURE_TABLE).select(*FAILURE_COLUMNS)
    return valid, failed


def field_texts() -> list[str]:
    """The ten listing fields, in table order."""
    return list(RECORD_FIELDS)
