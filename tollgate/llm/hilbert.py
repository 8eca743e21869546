"""Sharding in Hilbert-curve order.

Several metadata columns are quantised to a grid, the documents are sorted by
the position of their cell on a Hilbert curve, and the order is cut into equal
runs. Neighbours on the curve are neighbours in every dimension, so each shard
covers a small range of all of them and readers can skip most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tollgate.llm.common import free_name, settle, text_of

#: Bits per dimension of the grid.
GRID_BITS = 5


def with_curve_index(df: DataFrame, cells: list[Column], name: str, bits: int = GRID_BITS) -> DataFrame:
    """Add the Hilbert-curve position of each row's grid cell as ``name``.

    ``cells`` holds one integer column from 0 to ``2**bits - 1`` per dimension.
    Works plane by plane from the highest bit: reflect or swap axes, take the
    Gray code, and interleave the bits.
    """
    last = len(cells) - 1
    planes = [1 << b for b in range(bits - 1, 0, -1)]
    steps = F.array(*[F.struct(F.lit(q).alias("q"), F.lit(i).alias("i")) for q in planes for i in range(last + 1)])
    places = F.array(*[F.struct(F.lit(b).alias("b"), F.lit(i).alias("i"))
                       for b in range(bits - 1, -1, -1) for i in range(last + 1)])
    return (
        df.withColumn("_x", F.array(*[c.cast("int") for c in cells]))
        .withColumn("_steps", steps).withColumn("_places", places)
        .withColumn("_x", F.expr("""
            aggregate(_steps, _x, (x, s) -> transform(x, (v, j) -> CASE
                WHEN (x[s.i] & s.q) <> 0 THEN IF(j = 0, v ^ (s.q - 1), v)
                WHEN j = 0 OR j = s.i THEN v ^ ((x[0] ^ x[s.i]) & (s.q - 1))
                ELSE v END))"""))
        .withColumn("_x", F.expr("transform(_x, (v, j) -> aggregate(slice(_x, 1, j + 1), 0, (a, b) -> a ^ b))"))
        .withColumn("_t", F.expr(
            f"aggregate(_steps, 0, (t, s) -> IF(s.i = 0 AND (_x[{last}] & s.q) <> 0, t ^ (s.q - 1), t))"))
        .withColumn(name, F.expr(
            "aggregate(_places, 0L, (d, p) -> d * 2 + (shiftright(_x[p.i] ^ _t, p.b) & 1))"))
        .drop("_x", "_steps", "_places", "_t")
    )


def value_cells(docs: DataFrame, column: str, bits: int = GRID_BITS) -> Column:
    """Cut the sorted values of a text column into ranges, as a grid coordinate.

    Neighbouring values share a cell or have neighbouring ones, so a shard covers
    a short range of them. Null shares a cell with the empty string. Spark cuts
    the distinct values into ranges; only the first value of each reaches the driver.
    """
    value, steps = F.coalesce(F.col(column).cast("string"), F.lit("")), 1 << bits
    ranges = docs.select(value.alias("value")).distinct().repartitionByRange(steps, "value")
    firsts = sorted(r["first"] for r in ranges.groupBy(F.spark_partition_id()).agg(F.min("value").alias("first")).collect())
    bounds = sorted({firsts[i * len(firsts) // steps] for i in range(steps)} - {firsts[0]}) if firsts else []
    return sum((F.when(value >= bound, 1).otherwise(0) for bound in bounds), F.lit(0))


def default_cells(docs: DataFrame, bits: int = GRID_BITS) -> list[Column]:
    """Language, source and text length (by powers of two) as grid coordinates."""
    length = F.least(F.floor(F.log2(F.octet_length(text_of()) + F.lit(1))), F.lit((1 << bits) - 1))
    return [value_cells(docs, "lang", bits), value_cells(docs, "source", bits), length]


def assign_shards(docs: DataFrame, shards: int = 16, cells: list[Column] | None = None) -> DataFrame:
    """Cut the documents, in Hilbert order, into ``shards`` runs of equal row counts.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes plus 1),
    ``text_crc32``, ``curve``, ``shard`` (from 0) and ``slot`` (from 0 within
    the shard, without gaps). Counts of two shards differ by one row at most;
    with fewer rows than shards, some shards stay empty. Within a cell, equal
    texts stand together and the id decides last, so a hot source, language or
    text is cut wherever a run ends. Null texts count as empty; rows that
    repeat an id each get a slot of their own.
    """
    cells = cells or default_cells(docs)
    keyed = settle(with_curve_index(
        docs.select("doc_id", (F.octet_length(text_of()) + 1).cast("long").alias("size"),
                    F.crc32(text_of().cast("binary")).alias("text_crc32"),
                    *[c.alias(f"_cell{i}") for i, c in enumerate(cells)]),
        [F.col(f"_cell{i}") for i in range(len(cells))], "curve",
    ).select("doc_id", "size", "text_crc32", "curve"), "shard-keys")
    order = ["curve", "text_crc32", "doc_id"]
    runs = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.monotonically_increasing_id()
    placed = settle(
        keyed.repartitionByRange(runs, *order).sortWithinPartitions(*order)
        .withColumn("run", F.shiftright(place, 33)).withColumn("place", place.bitwiseAND(F.lit((1 << 33) - 1))),
        "shard-order")
    # One row per sorted run, so the running total is as small as the number of partitions.
    starts = placed.groupBy("run").count().select(
        "run", (F.sum("count").over(Window.orderBy("run")) - F.col("count")).alias("start"),
        F.sum("count").over(Window.partitionBy()).alias("total"))
    rank = F.col("start") + F.col("place")
    shard = F.expr(f"(start + place) * {shards} div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return (placed.join(F.broadcast(starts), "run").withColumn("shard", shard)
            .select("doc_id", "size", "text_crc32", "curve", F.col("shard").cast("int").alias("shard"),
                    (rank - first).alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Write ``docs`` under ``path``, one folder per shard, each sorted along the curve.

    All rows and columns are kept, also where ids repeat or are missing. The
    folders are named by ``shard``, with underscores added if ``docs`` has such a
    column. Each row is sent to its shard's writer once; files of a shard hold a
    contiguous stretch of its slots.
    """
    number, folder, slot = (free_name(docs, name) for name in ("_row", "shard", "_slot"))
    rows = settle(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-rows")
    placed = assign_shards(rows.withColumn("doc_id", F.struct("doc_id", F.col(number).alias("row"))), shards).select(
        F.col("doc_id.row").alias(number), F.col("shard").alias(folder), F.col("slot").alias(slot))
    (rows.join(placed, number).drop(number)
     .repartitionByRange(folder, slot).sortWithinPartitions(folder, slot)
     .drop(slot).write.partitionBy(folder).parquet(path))
