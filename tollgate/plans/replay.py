"""Judging the failure table again, after the rules were widened or with formatting faults undone.

``judge_again`` writes the affected part of the failure table, split into rows
that now pass and rows that stay, to a working folder. ``move_passed`` then
changes both tables from that folder. Its writes replace whole ``_batch``
partitions, so after a crash it can simply run again with the same arguments:
no row is lost or added twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import replace
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions import json as J
from tollgate.operators import messages as M
from tollgate.operators import validate as V
from tollgate.operators.rules import LISTING_RULES, AllowedValues, RuleSet
from tollgate.plans import quality as Q
from tollgate.schemas import BATCH_COLUMN, FAILURE_COLUMNS, PROCESSING_TIMESTAMP, RECORD_FIELDS
from tollgate.sinks import tables as T


def with_allowed(values: list[str], field: str = "currency", rules: RuleSet = LISTING_RULES) -> RuleSet:
    """``rules`` with ``values`` allowed for ``field`` besides the present ones."""
    return RuleSet(tuple(
        replace(rule, values=tuple(dict.fromkeys([*rule.values, *values])))
        if isinstance(rule, AllowedValues) and rule.field == field else rule
        for rule in rules.rules
    ))


def by_rules(rules: RuleSet) -> Callable[[DataFrame], DataFrame]:
    """Judges original payloads of validation failures by ``rules``."""

    def judge(failures: DataFrame) -> DataFrame:
        retried = failures.where(F.col("error_type") == V.VALIDATION_ERROR).select(
            "_before", F.encode("original_payload", "UTF-8").alias("value"))
        return Q.assess(retried, F.lit(None).cast("timestamp"), rules)

    return judge


def judge_again(
    spark: SparkSession, failure_table: str, judge: Callable[[DataFrame], DataFrame], work: str
) -> None:
    """Judge the failures of ``failure_table`` once more, from their original payloads.

    ``judge`` gets the failures, with each whole row as ``_before``, and returns
    those that it looks at as annotated records. The verdict must follow from
    the payload and the kind of failure alone. Writes ``<work>/passed`` and, for
    the batches that lose rows, ``<work>/kept``; other batches are not copied.
    """
    spark.catalog.refreshTable(failure_table)
    failures = spark.table(failure_table)
    columns = [*FAILURE_COLUMNS, BATCH_COLUMN]
    judged = judge(failures.select("error_type", "original_payload", F.struct(*columns).alias("_before")))
    passing = M.keep_rows(judged, F.col("outcome") == V.VALID, [*RECORD_FIELDS, "_before"])
    passes = passing.select(*[c if c in RECORD_FIELDS else f"_before.{c}" for c in columns])
    passes.write.mode("overwrite").parquet(os.path.join(work, "passed"))

    passed = spark.read.schema(passes.schema).parquet(os.path.join(work, "passed"))
    kept = rows_that_stay(failures, passed).select(*columns)
    kept.write.mode("overwrite").parquet(os.path.join(work, "kept"))


def rows_that_stay(failures: DataFrame, passed: DataFrame) -> DataFrame:
    """The rows of ``failures`` that did not pass, from the batches that lose rows.

    A batch can hold the whole table, so the batches are sent to the rows: a
    shuffle by batch would gather and sort all of them in one task.
    """
    batches = F.broadcast(passed.select(BATCH_COLUMN).distinct())
    affected = failures.join(batches, BATCH_COLUMN, "left_semi")
    # Equal payloads get equal verdicts, so a failure moved exactly if its payload did.
    same = ["error_type", "original_payload"]
    return affected.join(passed.select(*same).distinct(), same, "left_anti")


def move_passed(
    spark: SparkSession, valid_table: str, failure_table: str, work: str, token: str, clock: Column | None = None
) -> DataFrame:
    """Move the rows that ``judge_again`` found to pass and return them, with the
    fields that passed and the errors that they had.

    They are added to ``valid_table`` as the write ``token`` before they leave
    ``failure_table``, so a reader in between sees them twice, never not at all.
    """
    schema = spark.table(failure_table).schema
    passed = spark.read.schema(schema).parquet(os.path.join(work, "passed"))
    kept = spark.read.schema(schema).parquet(os.path.join(work, "kept"))
    stamped = passed.withColumn(PROCESSING_TIMESTAMP, Q.run_clock() if clock is None else clock)
    T.write_valid(stamped, valid_table, token)
    T.replace_failures(kept, failure_table, passed.select(BATCH_COLUMN).distinct())
    return passed.drop(BATCH_COLUMN)


def replay_failures(
    spark: SparkSession, valid_table: str, failure_table: str, rules: RuleSet, work: str, token: str | None = None
) -> DataFrame:
    """Both steps in one; returns the moved rows. A second replay by the same
    rules moves nothing."""
    T.require_tables(spark, valid_table, failure_table)
    judge_again(spark, failure_table, by_rules(rules), work)
    return move_passed(spark, valid_table, failure_table, work, token or T.new_batch_token())


_BYTE_ORDER_MARK = "\ufeff"
_REPLACED = "\ufffd"
#: Text fields whose surrounding blanks and letter case carry no meaning.
_CODES = ("currency", "figi")


def without_formatting_faults(failures: DataFrame) -> DataFrame:
    """Judges failures by what their payloads say once harmless formatting is undone.

    A leading byte-order mark is dropped, an array of one object counts as that
    object, and ``currency`` and ``figi`` texts lose surrounding blanks and are
    upper-cased (a to z). Payloads with bytes that were not UTF-8 are left out.
    """
    text = F.regexp_replace("original_payload", f"^{_BYTE_ORDER_MARK}", "")
    whole = ~F.contains("original_payload", F.lit(_REPLACED))
    parsed = M.with_strict_json(failures, text, "_document", whole)
    elements = F.col("_document").try_cast("array<variant>")
    only = F.when(F.size(elements) == 1, F.get(elements, 0))
    document = F.when(J.as_object(only).isNotNull(), only).otherwise(F.col("_document"))
    records = M.parse_documents(parsed, document, F.col("original_payload"))

    def tidy(value: Column) -> Column:
        return F.translate(F.btrim(J.value_text(value), F.lit(" \t\r\n")), ascii_lowercase, ascii_uppercase)

    is_code = lambda name, value: name.isin(*_CODES) & (J.json_type(J.json_text(value)) == "string")
    tidied = records.withColumn(M.RECORD, F.transform_values(
        M.RECORD, lambda name, value: F.when(is_code(name, value), tidy(value).cast("variant")).otherwise(value)))
    return V.annotate(tidied.withColumns({c: J.value_text(J.field(F.col(M.RECORD), c)) for c in _CODES}))


def repair_failures(
    spark: SparkSession, valid_table: str, failure_table: str, work: str, token: str | None = None
) -> DataFrame:
    """Move the failures whose only fault is harmless formatting to the valid
    table, repaired (see ``without_formatting_faults``); returns them. A second
    repair moves nothing."""
    T.require_tables(spark, valid_table, failure_table)
    judge_again(spark, failure_table, without_formatting_faults, work)
    return move_passed(spark, valid_table, failure_table, work, token or T.new_batch_token())
