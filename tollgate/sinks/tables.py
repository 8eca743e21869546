"""The valid and failure tables: declaration, replay-safe appends, reading.

Both tables are Parquet catalog tables whose contract columns come first, in
order, followed by one bookkeeping partition column ``_batch``. Every write
owns one ``_batch`` value and replaces that partition with a static
``INSERT OVERWRITE``: a batch that is written again after a crash, or a
micro-batch that a stream replays, replaces its own rows instead of adding
copies, while every other partition is left untouched. Readers drop the
column (see ``read_table``).

Writers never create a table. A missing table is an error raised before any
write, and a NULL ``processing_timestamp`` fails the write.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.schemas import (
    BATCH_COLUMN,
    FAILURE_COLUMNS,
    FAILURE_TABLE_SCHEMA,
    PROCESSING_TIMESTAMP,
    VALID_COLUMNS,
    VALID_TABLE_SCHEMA,
)

VALID_TABLE = "symbols"
FAILURE_TABLE = "symbols_failures"

_TOKEN = re.compile(r"[A-Za-z0-9_\-]+")


class MissingTableError(RuntimeError):
    """A sink table does not exist; nothing was written."""


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_tables(
    spark: SparkSession,
    database: str,
    location: str | None = None,
    valid_table: str = VALID_TABLE,
    failure_table: str = FAILURE_TABLE,
) -> tuple[str, str]:
    """Declare ``database`` and the two tables if they do not exist yet.

    With ``location`` the tables live in ``<location>/<table>``; declaring
    them again over existing files picks up the rows already there. Returns
    the qualified table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for table, schema in ((valid_table, VALID_TABLE_SCHEMA), (failure_table, FAILURE_TABLE_SCHEMA)):
        name = f"`{database}`.`{table}`"
        where = f" LOCATION '{location.rstrip('/')}/{table}'" if location else ""
        existed = spark.catalog.tableExists(f"{database}.{table}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}, `{BATCH_COLUMN}` string) "
            f"USING parquet PARTITIONED BY (`{BATCH_COLUMN}`){where}"
        )
        if location and not existed:
            _recover_partitions(spark, name)
        names.append(f"{database}.{table}")
    return names[0], names[1]


def _recover_partitions(spark: SparkSession, name: str) -> None:
    """Register partitions already present under a new table's folder; a
    folder that does not exist yet simply holds none."""
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    except Exception as error:
        if "FileNotFound" not in str(error) and "does not exist" not in str(error):
            raise


def require_tables(spark: SparkSession, *tables: str) -> None:
    """Raise ``MissingTableError`` unless every table exists."""
    missing = [t for t in tables if not spark.catalog.tableExists(t)]
    if missing:
        raise MissingTableError(f"sink table does not exist: {', '.join(missing)}")


def new_batch_token() -> str:
    """A fresh ``_batch`` value for a one-off batch write."""
    return uuid.uuid4().hex


def _append(df: DataFrame, table: str, columns: tuple[str, ...], token: str) -> None:
    spark = df.sparkSession
    require_tables(spark, table)
    if not _TOKEN.fullmatch(token):
        raise ValueError(f"batch token must match {_TOKEN.pattern}: {token!r}")
    guarded = df.select(
        *[
            F.coalesce(
                F.col(c), F.raise_error(F.lit(f"{PROCESSING_TIMESTAMP} must not be null"))
            ).alias(c)
            if c == PROCESSING_TIMESTAMP
            else F.col(c)
            for c in columns
        ]
    )
    view = f"tollgate_rows_{uuid.uuid4().hex}"
    guarded.createOrReplaceTempView(view)
    try:
        column_list = ", ".join(f"`{c}`" for c in columns)
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (`{BATCH_COLUMN}` = '{token}') "
            f"SELECT {column_list} FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)


def write_valid(df: DataFrame, table: str, token: str | None = None) -> str:
    """Append valid-table rows (the ten fields and ``processing_timestamp``,
    matched by name, written in table order) to the existing ``table``.

    Writing the same ``token`` again replaces that write's rows. Returns the
    token used.
    """
    token = token or new_batch_token()
    _append(df, table, VALID_COLUMNS, token)
    return token


def write_failures(df: DataFrame, table: str, token: str | None = None) -> str:
    """Append failure-table rows (15 columns) to the existing ``table``; see
    ``write_valid``."""
    token = token or new_batch_token()
    _append(df, table, FAILURE_COLUMNS, token)
    return token


def replace_failures(rows: DataFrame, table: str, batches: DataFrame) -> None:
    """Replace the writes named in ``batches`` (a ``_batch`` column) by ``rows``,
    the failure-table rows that stay, with their ``_batch``."""
    spark = rows.sparkSession
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        rows.select(*FAILURE_COLUMNS, BATCH_COLUMN).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(mode, before)
    # A dynamic overwrite leaves writes without any remaining row untouched.
    emptied = batches.join(rows.select(BATCH_COLUMN).distinct(), BATCH_COLUMN, "left_anti")
    for row in emptied.toLocalIterator():
        _append(rows.where(F.lit(False)), table, FAILURE_COLUMNS, row[BATCH_COLUMN])


def read_table(spark: SparkSession, table: str, tokens: list[str] | None = None) -> DataFrame:
    """The contract columns of a sink table, optionally of some writes only."""
    spark.catalog.refreshTable(table)
    df = spark.table(table)
    if tokens is not None:
        df = df.where(F.col(BATCH_COLUMN).isin(tokens))
    return df.drop(BATCH_COLUMN)
