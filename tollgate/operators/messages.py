"""Per-message operators: decode, strict parse, field extraction and stamping.

Each function takes a DataFrame and returns it with columns added, carrying
every input column through, so batch and streaming inputs are treated alike.
Everything is built from native expressions: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions import json as J
from tollgate.functions import text as X
from tollgate.schemas import PROCESSING_TIMESTAMP, RECORD_FIELDS
from tollgate.session import configure

# Hidden working column holding the parsed record as MAP<STRING, VARIANT>.
RECORD = "_record"

PARSING_ERROR = "PARSING_ERROR"
PARSING_DIMENSION = "Parsing"
PARSING_DETAILS = "Message could not be decoded or parsed as JSON."


def decode_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``payload`` (the body decoded as UTF-8, ill-formed bytes replaced by
    U+FFFD) and ``valid_utf8`` (whether the bytes were well-formed)."""
    return df.withColumns(
        {
            "valid_utf8": X.is_utf8(F.col(value)),
            "payload": X.decode_utf8(F.col(value)),
        }
    )


def parse_documents(df: DataFrame, document: Column, payload: Column) -> DataFrame:
    """Add ``parseable``, the ten field texts and ``original_payload`` from an
    already parsed JSON value ``document`` (VARIANT; NULL when unparseable).

    A record is parseable when the document is a JSON object. Each field text
    is the string itself for a JSON string, NULL for an absent key or JSON
    null, and the compact JSON text of any other value.
    """
    with_record = df.withColumns(
        {RECORD: J.as_object(document), "original_payload": payload}
    )
    record = F.col(RECORD)
    return with_record.withColumns(
        {
            "parseable": record.isNotNull(),
            **{name: J.value_text(J.field(record, name)) for name in RECORD_FIELDS},
        }
    )


def parse_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Strictly parse each message body as one JSON object.

    Adds ``payload`` and ``valid_utf8`` (see ``decode_messages``), then
    ``parseable``, the ten field texts and ``original_payload``. A body is
    parseable when it is well-formed UTF-8 and exactly one RFC 8259 JSON
    object; NULL bodies, bad bytes, truncated or lenient JSON and JSON values
    other than objects are not.
    """
    configure(df.sparkSession)
    decoded = with_strict_json(
        decode_messages(df, value), F.col("payload"), "_document", F.col("valid_utf8")
    )
    return parse_documents(decoded, F.col("_document"), F.col("payload"))


def with_strict_json(
    df: DataFrame, text: Column, output: str, accept: Column | None = None
) -> DataFrame:
    """Add column ``output``: the VARIANT of ``text`` when it is exactly one
    JSON value (and ``accept`` holds), else NULL. The text is parsed once."""
    configure(df.sparkSession)
    marker = J.strict_marker(text)
    staged = df.withColumns({"_marker": marker, "_text": J.with_exact_numbers(text)})
    paired = staged.withColumn("_pair", J.strict_pair(F.col("_text"), F.col("_marker")))
    value = J.strict_value(F.col("_pair"), F.col("_marker"))
    if accept is not None:
        value = F.when(accept, value)
    return paired.withColumn(output, value).drop("_marker", "_text", "_pair")


def stamp_processing_time(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Set ``processing_timestamp`` to ``clock``, by default the processing
    time of the query (in a stream, of the micro-batch, which is kept in the
    checkpoint so a replayed batch gets the same value). Any
    ``processing_timestamp`` key inside the payload is ignored."""
    stamp = F.current_timestamp() if clock is None else clock
    return df.withColumn(PROCESSING_TIMESTAMP, stamp)


def evaluate_once(df: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Return ``df`` unchanged, but fenced so the optimizer cannot copy its
    computed columns into filters placed on top of it.

    Without the fence a filter on a derived column such as ``parseable`` is
    pushed below the projection with the whole parse inlined into it, and the
    parse then runs once for the filter and again for the output.

    ``keys`` name input columns that stay outside the fence, so Spark still knows
    when the rows are partitioned by them and need no further shuffle.
    """
    fenced = F.struct(*[F.col(c) for c in df.columns if c not in keys])
    return df.select(*keys, F.inline(F.array(fenced))).select(*df.columns)


def keep_rows(
    df: DataFrame, condition: Column, columns: list[str], keys: tuple[str, ...] = ()
) -> DataFrame:
    """Select ``columns`` of the rows where ``condition`` holds, computing each
    column once however the condition is built; ``keys``: see ``evaluate_once``."""
    fenced = evaluate_once(df.select(*columns, condition.alias("__keep")), keys)
    return fenced.where(F.col("__keep")).drop("__keep")


def filter_parseable(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that parsed as one JSON object, ``{}`` included."""
    return keep_rows(df, F.col("parseable"), columns)


def filter_unparseable(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that could not be parsed as one JSON object."""
    return keep_rows(df, ~F.col("parseable"), columns)


def parse_failure_columns() -> dict[str, Column]:
    """The fixed error columns of a parse failure; its field columns are NULL."""
    return {
        **{name: F.lit(None).cast("string") for name in RECORD_FIELDS},
        "error_type": F.lit(PARSING_ERROR),
        "dq_dimension": F.lit(PARSING_DIMENSION),
        "error_details": F.lit(PARSING_DETAILS),
    }
