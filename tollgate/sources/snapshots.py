"""Readers of landed poll responses (snapshots) and of the exchange list.

A snapshot row is one response of the vendor endpoint for one exchange:
``snapshot_id, exchange, fetched_at, http_status, body``. Bodies are read as
landed text; whether they hold a listing array is decided later by
``tollgate.operators.snapshots``.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.schemas import EXCHANGE_SCHEMA, SNAPSHOT_SCHEMA

SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]

# What scanning (or streaming to the end) all landed responses returns, stated
# in SQL over a ``snapshots`` view: every row unchanged.
SCAN_SNAPSHOTS_SQL = "SELECT snapshot_id, exchange, fetched_at, http_status, body FROM snapshots"


def scan_snapshots(
    spark: SparkSession,
    path: str,
    exchanges: Iterable[str] | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Read landed responses, optionally only those polled for ``exchanges``.

    The exchange filter is an exact, case-sensitive match. It is pushed into
    the Parquet scan, and prunes whole folders when responses land
    partitioned by ``exchange``.
    """
    reader = spark.read.schema(SNAPSHOT_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.parquet(path).select(*SNAPSHOT_COLUMNS)
    if exchanges is not None:
        df = df.where(F.col("exchange").isin(list(exchanges)))
    return df


def stream_snapshots(
    spark: SparkSession,
    path: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read responses as a stream: each newly landed file is delivered once
    per checkpoint, in full, with no diffing against earlier polls."""
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select(*SNAPSHOT_COLUMNS)


def scan_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw response bodies, one text file each, as landed responses.

    Files lie in ``exchange=<code>`` folders, the code escaped as Spark and Hive
    escape partition values, and carry their ``snapshot_id`` as the last number
    of their name. A body is the whole text of its file, line breaks included.
    Only responses that arrived are kept as files, so ``http_status`` is 200;
    ``fetched_at`` is the time at which the file was written.
    """
    files = spark.read.schema("value string, exchange string").text(path, wholetext=True)
    number = F.regexp_extract(F.col("_metadata.file_name"), r"(\d+)\D*$", 1)
    return files.select(
        number.try_cast("bigint").alias("snapshot_id"),
        "exchange",
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )


def read_exchanges(spark: SparkSession, path: str) -> DataFrame:
    """The exchange reference list: a few dozen rows, one per exchange code."""
    return spark.read.schema(EXCHANGE_SCHEMA).parquet(path)
