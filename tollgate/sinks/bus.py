"""The message sink: one message per row of ``value`` bytes.

Formats:

- ``parquet`` (default): a folder of messages; ``value`` stays binary, so
  bodies with any bytes round-trip, and attribute columns may ride along.
- ``text``: one message per line (bodies must not contain raw newlines).
- ``kafka``: a topic; needs the Kafka connector on the classpath. Options
  such as servers and credentials are passed through and never logged.

A failed write fails the Spark job, and Spark retries failed tasks; no
message is skipped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_messages(
    df: DataFrame,
    path: str | None,
    fmt: str = "parquet",
    attributes: tuple[str, ...] = (),
    options: dict | None = None,
    mode: str = "append",
) -> None:
    """Write each row's ``value`` as one message to the sink."""
    if fmt == "parquet":
        out = df.select(*attributes, F.col("value").cast("binary").alias("value"))
    elif fmt == "text":
        out = df.select(F.col("value").cast("string").alias("value"))
    elif fmt == "kafka":
        out = df.select(F.col("value").cast("binary").alias("value"))
    else:
        raise ValueError(f"unsupported message sink format: {fmt}")
    writer = out.write.format(fmt).mode(mode).options(**(options or {}))
    if path is None:
        writer.save()
    else:
        writer.save(path)


def read_published(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a folder sink back as ``value`` bytes (and any attributes)."""
    if fmt == "text":
        return spark.read.text(path).select(F.col("value").cast("binary").alias("value"))
    return spark.read.parquet(path)
