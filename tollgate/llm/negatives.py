"""Hard negatives for contrastive training, found through segment summaries.

For every anchor, the most similar rows of its own label are its positives, and
rows of other labels that score nearly as high as a positive are that positive's
hard negatives. Scores are inner products of whole numbers, so they are exact.

Every vector is stored with the mean and the deviation of each of its segments.
Within a segment of n places, an inner product differs from n times the product
of the means by at most n times the product of the deviations. That bounds a
score from both sides: long segments rule out most rows that cannot matter,
short ones more of the rest, and only what is left is scored.

Anchors and rows meet in blocks of bounded size, so no task depends on how many
rows share a label or a vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.llm.common import settle

#: Places per segment, from coarse to fine; each divides the one before.
SEGMENTS = (32, 8)
#: Rows and anchors that a task compares at once, at most about.
BLOCK_ROWS = 32_768
BLOCK_ANCHORS = 4_096

_PACKED = "vec_id long, label long, vector binary, summary binary"
_FOUND = "anchor long, slot int, partner long, vec_id long, score long"


def _summary(vectors: np.ndarray) -> np.ndarray:
    """Means, then deviations, of each level's segments, times the root of their length."""
    parts = []
    for places in SEGMENTS:
        cut = vectors.reshape(len(vectors), -1, places).astype(np.float64)
        parts += [cut.mean(2) * places**0.5, cut.std(2) * places**0.5]
    return np.hstack(parts)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn lists of whole numbers into bytes, filled up with zeros to full segments, and summarise them."""
    for batch in batches:
        lists = batch.column("vector")
        sizes = np.diff(lists.offsets.to_numpy())
        width = max(1, -(-int(sizes.max(initial=0)) // SEGMENTS[0])) * SEGMENTS[0]
        vectors = np.zeros((len(sizes), width), dtype="<i8")
        vectors[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
        columns = [pa.array([row.tobytes() for row in table], pa.binary()) for table in (vectors, _summary(vectors))]
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *columns],
                                         ["vec_id", "label", "vector", "summary"])


class _Rows:
    """A block of stored rows, unpacked to a common width."""

    def __init__(self, table: pa.Table, width: int):
        self.row, self.vec_id, self.label = (table.column(c).to_numpy() for c in ("_row", "vec_id", "label"))
        packed = [v.ljust(8 * width, b"\0") for v in table.column("vector").to_pylist()]
        self.vectors = np.frombuffer(b"".join(packed), "<i8").reshape(len(packed), width)
        self.levels = []
        stored = [np.frombuffer(s) for s in table.column("summary").to_pylist()]
        if len({len(s) for s in stored}) > 1 or stored and len(stored[0]) != sum(2 * width // p for p in SEGMENTS):
            summary = _summary(self.vectors)  # filled up further than when it was stored
        else:
            summary = np.array(stored).reshape(len(packed), -1)
        start = 0
        for places in SEGMENTS:
            n = width // places
            self.levels.append((summary[:, start : start + n], summary[:, start + n : start + 2 * n]))
            start += 2 * n


def _unpacked(*tables: pa.Table) -> list[_Rows]:
    width = max(len(v) // 8 for t in tables for v in t.column("vector").to_pylist())
    blocks = [_Rows(t, width) for t in tables]
    largest = [int(np.abs(b.vectors).max(initial=0)) for b in blocks]
    if largest[0] * largest[1] * width < 1 << 53:  # exact as doubles, which multiply much faster
        for block in blocks:
            block.vectors = block.vectors.astype(np.float64)
    return blocks


def _bounded(anchors: _Rows, a: int, rows: _Rows, chosen: np.ndarray, low: float, high: float, best: int) -> np.ndarray:
    """Those of the ``chosen`` rows whose score with anchor ``a`` may lie from
    ``low`` to ``high`` and, with ``best``, among that many highest ones."""
    for (mean, deviation), (means, deviations) in zip(anchors.levels, rows.levels):
        if not len(chosen):
            break
        middle, reach = means[chosen] @ mean[a], deviations[chosen] @ deviation[a]
        upper, lower = middle + reach, middle - reach
        slack = 0.5 + 1e-12 * np.abs(upper).max()
        if len(chosen) > best > 0:
            low = max(low, np.partition(lower, -best)[-best])
        chosen = chosen[(upper >= low - slack) & (lower <= high + slack)]
    return chosen


def _highest(scores: np.ndarray, ids: np.ndarray, rows: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores; of equal ones those with the smallest id."""
    places = np.arange(len(scores))
    if len(scores) > most:
        places = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
    return places[np.lexsort((rows[places], ids[places], -scores[places]))][:most]


def _found(parts: list[tuple]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0)] * 5
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
    return pa.Table.from_arrays([pa.array(c.astype(np.int64)).cast(k) for c, k in zip(columns, kinds)],
                                ["anchor", "slot", "partner", "vec_id", "score"])


def _near(most: int):
    """Finds the highest rows with each anchor's own label in a block."""

    def find(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = []
        if len(left) and len(right):
            anchors, rows = _unpacked(left, right)
            for a, label in enumerate(anchors.label):
                own = np.flatnonzero((rows.label == label) & (rows.row != anchors.row[a]))
                own = _bounded(anchors, a, rows, own, -np.inf, np.inf, most)
                scores = (rows.vectors[own] @ anchors.vectors[a]).astype(np.int64)
                top = _highest(scores, rows.vec_id[own], rows.row[own], most)
                n = len(top)
                parts.append((np.full(n, anchors.row[a]), np.zeros(n), rows.row[own][top], rows.vec_id[own][top], scores[top]))
        return _found(parts)

    return find


def _hard(most: int, least: int, highest: int):
    """Finds, for each positive of each anchor, the highest rows of other labels within its range in a block."""

    def find(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = []
        if len(left) and len(right):
            anchors, rows = _unpacked(left, right)
            for a, positives in enumerate(left.column("scores").to_pylist()):
                ranges = [(least * p, highest * p) for p in positives]
                low, high = min(r[0] for r in ranges) / 100, max(r[1] for r in ranges) / 100
                other = _bounded(anchors, a, rows, np.flatnonzero(rows.label != anchors.label[a]), low, high, 0)
                scores = (rows.vectors[other] @ anchors.vectors[a]).astype(np.int64)
                for slot, (low, high) in enumerate(ranges):
                    fits = np.flatnonzero((100 * scores >= low) & (100 * scores <= high))
                    top = other[fits][kept := _highest(scores[fits], rows.vec_id[other[fits]], rows.row[other[fits]], most)]
                    parts.append((np.full(len(top), anchors.row[a]), np.full(len(top), slot), rows.row[top],
                                  rows.vec_id[top], scores[fits][kept]))
        return _found(parts)

    return find


def _compare(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], find, most: int) -> DataFrame:
    """Run ``find`` on every pair of blocks and keep the ``most`` best partners per anchor and slot, with their ``rank``."""
    many_anchors, many_rows = blocks
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("_a", F.pmod(F.xxhash64("_row"), F.lit(many_anchors)).cast("int")).withColumn(
        "_b", every(many_rows))
    right = rows.withColumn("_b", F.pmod(F.xxhash64("_row"), F.lit(many_rows)).cast("int")).withColumn(
        "_a", every(many_anchors))
    found = left.groupBy("_a", "_b").cogroup(right.groupBy("_a", "_b")).applyInArrow(find, _FOUND)
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id", "partner")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   least: int = 80, highest: int = 100, scale: int = 256) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (``vec_id``, ``label``, ``embedding``) for which ``anchors`` holds.

    A component x counts as floor(``scale`` * x). An anchor's positives are the
    ``positives`` other rows of its label with the highest scores; a positive's
    negatives are the ``negatives`` highest rows of other labels that score
    ``least`` to ``highest`` percent of it. Of equal scores the smaller ``vec_id``
    comes first. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without a label or vector, or with a null or non-finite component, take
    no part. Shorter vectors count as if zeros followed. Rows with equal ids or
    vectors are rows of their own; other columns are ignored, and an empty table
    gives no rows.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    known = vectors.where("label IS NOT NULL AND embedding IS NOT NULL").where(finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"))
    stored = known.mapInArrow(_pack, _PACKED).withColumn("_row", F.monotonically_increasing_id())
    rows = settle(stored, "vectors")
    asked = settle(rows.where(anchors), "anchors")
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = -(-asked.count() // BLOCK_ANCHORS) or 1, max(cores, -(-rows.count() // BLOCK_ROWS))

    near = settle(_compare(asked, rows, blocks, _near(positives), positives), "positives")
    # At most ``positives`` rows per anchor.
    ranked = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("_near"))
    joined = asked.join(ranked, F.col("_row") == F.col("anchor")).select(
        *asked.columns, F.col("_near.score").alias("scores"))
    hard = _compare(joined, rows, blocks, _hard(negatives, least, highest), negatives)
    pairs = near.select("anchor", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    named = pairs.join(asked.select(F.col("_row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
    return hard.join(named, ["anchor", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
