"""Readers of the message feed, in batch or as a stream, with a declared schema.

The feed's rows are ``message_id BIGINT, publish_time TIMESTAMP, exchange
STRING, value BINARY``. Bodies are kept as bytes: nothing is decoded, repaired
or dropped at read time, so malformed messages reach the failure table.

Formats:

- ``parquet`` (default): landed feed files with the declared schema. This is
  the only format that carries raw bytes, newlines included, safely.
- ``text``: one message per line; only ``value`` is known.
- ``kafka``: ``value`` as sent, ``timestamp`` as publish time and the offset
  as id. Needs the Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.schemas import MESSAGE_SCHEMA, TRACED_MESSAGE_SCHEMA

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

# What reading the whole feed returns, stated in SQL over a ``messages`` view:
# every row unchanged, bytes and repeats included.
READ_MESSAGES_SQL = "SELECT message_id, publish_time, exchange, value FROM messages"


def _shape(df: DataFrame, fmt: str) -> DataFrame:
    """Bring a source's own columns to the declared message schema."""
    if fmt == "parquet":
        return df.select(*MESSAGE_COLUMNS)
    if fmt == "text":
        return df.select(
            F.lit(None).cast("bigint").alias("message_id"),
            F.lit(None).cast("timestamp").alias("publish_time"),
            F.lit(None).cast("string").alias("exchange"),
            F.col("value").cast("binary").alias("value"),
        )
    if fmt == "kafka":
        return df.select(
            # Offsets repeat in every partition of a topic.
            (F.shiftleft(F.col("partition").cast("bigint"), 48) + F.col("offset")).alias("message_id"),
            F.col("timestamp").cast("timestamp").alias("publish_time"),
            F.lit(None).cast("string").alias("exchange"),
            F.col("value").cast("binary").alias("value"),
        )
    raise ValueError(f"unsupported message format: {fmt}")


def _reader(reader, fmt: str, glob: str | None, options: dict | None):
    reader = reader.format(fmt)
    if fmt == "parquet":
        reader = reader.schema(MESSAGE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.options(**(options or {}))


def read_messages(
    spark: SparkSession,
    path: str | None,
    fmt: str = "parquet",
    glob: str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Read the feed once, as a batch. ``path`` may be a file or a folder."""
    reader = _reader(spark.read, fmt, glob, options)
    return _shape(reader.load(path) if path else reader.load(), fmt)


def read_traced_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read landed messages that carry the response and position they came from."""
    return spark.read.schema(TRACED_MESSAGE_SCHEMA).parquet(path)


def stream_messages(
    spark: SparkSession,
    path: str | None,
    fmt: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Read the feed as an unbounded stream of messages.

    For file formats ``path`` is the folder new files land in (``glob``
    picks the feed's files among others); each file is read exactly once per
    checkpoint. ``max_files_per_trigger`` bounds the size of a micro-batch.
    """
    opts = dict(options or {})
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    reader = _reader(spark.readStream, fmt, glob, opts)
    return _shape(reader.load(path) if path else reader.load(), fmt)
