"""Schemas of the listing feed, its landed inputs and the two output tables.

Every source is read with one of these declared schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten string fields of a listing record, in table column order.
RECORD_FIELDS = (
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

PROCESSING_TIMESTAMP = "processing_timestamp"

# Columns that only the failure table carries, after the valid-table columns.
ERROR_COLUMNS = ("error_type", "dq_dimension", "error_details", "original_payload")

VALID_COLUMNS = RECORD_FIELDS + (PROCESSING_TIMESTAMP,)
FAILURE_COLUMNS = VALID_COLUMNS + ERROR_COLUMNS

# Result column that says which table a row went to, in the job reports.
TARGET = "target"

VALID_TABLE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in RECORD_FIELDS]
    + [T.StructField(PROCESSING_TIMESTAMP, T.TimestampType(), False)]
)

FAILURE_TABLE_SCHEMA = T.StructType(
    VALID_TABLE_SCHEMA.fields
    + [T.StructField(name, T.StringType(), True) for name in ERROR_COLUMNS]
)

# One row per delivered bus message.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType(), True),
        T.StructField("publish_time", T.TimestampType(), True),
        T.StructField("exchange", T.StringType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

# One row per message of a subscription that names each message's origin: the
# poll response and the 0-based position of the record in it.
TRACED_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType(), True),
        T.StructField("publish_time", T.TimestampType(), True),
        T.StructField("snapshot_id", T.LongType(), True),
        T.StructField("position", T.IntegerType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

# One row per landed poll response.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType(), True),
        T.StructField("exchange", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# Reference list of exchanges and their polling plan.
EXCHANGE_SCHEMA = T.StructType(
    [
        T.StructField("exchange_code", T.StringType(), True),
        T.StructField("mic", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("timezone", T.StringType(), True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("operating_mics", T.ArrayType(T.StringType()), True),
        T.StructField("poll_interval_s", T.IntegerType(), True),
    ]
)

# Bookkeeping partition column of both output tables. Each write owns one
# value, so a replayed write replaces its own rows instead of adding copies.
BATCH_COLUMN = "_batch"
