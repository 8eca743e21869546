"""Packing documents into training sequences of a fixed number of tokens.

How many pieces there are of each length decides the packing, so it is planned
on that histogram alone. Patterns of a few lengths that fill a sequence are
enumerated over length classes, and non-negative least squares find how often each
must repeat to use up the histogram. Patterns repeat, at most that often, for as
long as real lengths leave no gap in them; all other pieces go where they fit best.

The plan is small however many documents there are. Spark sorts the pieces by
length, and each piece finds its sequence from its place in that order.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.bpe import encode_column
from tollgate.llm.common import bound_batches, settle, text_of

#: Length classes that patterns are made of, and the most pieces in a pattern.
CLASSES = 64
PATTERN_PIECES = 4

#: Pieces in a sequence as (length, times).
Items = tuple[tuple[int, int], ...]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end: int = 1) -> DataFrame:
    """The token ids of every whole text, followed by ``end``, in pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers).
    Only the last piece of a document is shorter than ``capacity``. Null and empty
    texts give one piece that holds ``end`` alone; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    last = F.lit(bytearray(end.to_bytes(4, "little")))
    ids = docs.select("doc_id", encode_column(text_of(), spec).alias("_ids")).select(
        "doc_id", F.concat("_ids", last).alias("_ids"))
    pieces = F.sequence(F.lit(0), F.floor((F.octet_length("_ids") - 1) / (4 * capacity)).cast("int"))
    cut = ids.select("doc_id", F.explode(pieces).alias("piece"), "_ids")
    part = F.substring("_ids", F.col("piece") * (4 * capacity) + 1, F.lit(4 * capacity))
    return cut.select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"), part.alias("ids")).select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each stands.

    ``length`` must lie between 1 and ``capacity``, else the job fails. Offsets
    in a sequence have no gaps. All other columns stay as they are, but for
    earlier ones called ``sequence_id`` or ``offset``. Equal rows get places of
    their own, and an empty table stays empty.
    """
    kept = [F.col(c) for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    checked = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(
        F.raise_error(F.lit(f"lengths must be from 1 to {capacity}")))
    rows = settle(pieces.select(F.struct(*kept).alias("_piece"), checked.cast("int").alias("_length")), "pieces")
    # The second key spreads pieces of one length.
    spread = rows.withColumn("_spread", F.xxhash64(F.monotonically_increasing_id()))
    ordered = spread.repartitionByRange("_length", "_spread").sortWithinPartitions("_length").drop("_spread")
    ranked = settle(ordered.withColumn("_row", F.monotonically_increasing_id()), "pieces")

    # At most one number per partition, and one per length.
    parts = ranked.groupBy(F.shiftright("_row", 33).alias("part")).count().orderBy("part").collect()
    lengths = {r["_length"]: r["count"] for r in ranked.groupBy("_length").count().collect()}
    before = np.zeros(max((r["part"] for r in parts), default=0) + 1, dtype=np.int64)
    before[[r["part"] for r in parts]] = np.cumsum([0, *[r["count"] for r in parts]])[:-1]
    table = ranked.sparkSession.sparkContext.broadcast((before, *places(plan(lengths, capacity), lengths)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        before, starts, sequences, offsets, sizes, times = table.value
        for rows in batches:
            number = rows.to_numpy()
            rank = before[number >> 33] + (number & ((1 << 33) - 1))
            i = np.searchsorted(starts, rank, "right") - 1
            nth = rank - starts[i]
            yield pd.DataFrame({"sequence_id": sequences[i] + nth // times[i],
                                "offset": offsets[i] + nth % times[i] * sizes[i]})

    return ranked.withColumn("_place", place("_row")).select("_piece.*", "_place.*")


def plan(lengths: dict[int, int], capacity: int) -> list[tuple[Items, int]]:
    """Sequences for ``lengths`` (length to count), as their pieces and how often they repeat."""
    left = dict(lengths)
    bins = _Bins(capacity)
    for pattern, repeats in _patterns(left, capacity):
        _fill(bins, left, pattern, repeats, capacity)
    for length in sorted(left, reverse=True):
        bins.add(length, left[length])
    return bins.all()


def places(sequences: list[tuple[Items, int]], lengths: dict[int, int]) -> tuple[np.ndarray, ...]:
    """The plan as stretches of the pieces in order of length: first piece, its
    sequence, offset and length, and how many pieces of the stretch share a sequence."""
    following, total = {}, 0
    for length in sorted(lengths):
        following[length] = total
        total += lengths[length]
    rows, sequence = [], 0
    for items, repeats in sequences:
        offset = 0
        for length, times in items:
            rows.append((following[length], sequence, offset, length, times))
            following[length] += repeats * times
            offset += length * times
        sequence += repeats
    return tuple(np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T)


class _Bins:
    """Open sequences by the room that they have left."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.rooms: list[int] = []
        self.by_room: dict[int, list[tuple[Items, int]]] = {}

    def put(self, items: Items, room: int, repeats: int) -> None:
        if room not in self.by_room:
            self.by_room[room] = []
            insort(self.rooms, room)
        self.by_room[room].append((items, repeats))

    def add(self, length: int, count: int) -> None:
        """Place ``count`` pieces where the least room is left over."""
        while count:
            i = bisect_left(self.rooms, length)
            if i == len(self.rooms):
                break
            room = self.rooms[i]
            items, repeats = self.by_room[room].pop()
            if not self.by_room[room]:
                del self.by_room[room], self.rooms[i]
            times = min(room // length, -(-count // repeats))
            used = min(repeats, count // times)
            if used < repeats:
                self.put(items, room, repeats - used)
            self.put((*items, (length, times)), room - times * length, used)
            count -= used * times
        times = self.capacity // length
        for repeats, each in ((count // times, times), (1, count % times)):
            if repeats and each:
                self.put(((length, each),), self.capacity - each * length, repeats)

    def all(self) -> list[tuple[Items, int]]:
        return [run for room in self.rooms for run in self.by_room[room]]


def _fill(bins: _Bins, left: dict[int, int], pattern: tuple[int, ...], repeats: int, capacity: int) -> None:
    """Repeat a pattern with real lengths of its classes for as long as they fill the sequence to the last token."""
    width = capacity / min(CLASSES, capacity)
    while repeats > 0:
        items, room, most = [], capacity, repeats
        taken: dict[int, int] = {}
        for n, kind in enumerate(pattern):
            longest = room if n == len(pattern) - 1 else int(kind * width)
            length = next((x for x in range(longest, int((kind - 1) * width), -1)
                           if left.get(x, 0) > taken.get(x, 0)), None)
            if length is None:
                return
            taken[length] = taken.get(length, 0) + 1
            items.append((length, 1))
            room -= length
        if room:
            return
        most = min(most, *(left[x] // n for x, n in taken.items()))
        for x, n in taken.items():
            left[x] -= most * n
        bins.put(tuple(items), room, most)
        repeats -= most


def _patterns(lengths: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of length classes that fill a sequence, with their repeats, those of long pieces first."""
    classes = min(CLASSES, capacity)
    histogram = np.zeros(classes)
    for length, count in lengths.items():
        histogram[-(-length * classes // capacity) - 1] += count
    present = [int(k) + 1 for k in np.flatnonzero(histogram)]
    patterns = []

    def extend(pattern: tuple[int, ...], room: int) -> None:
        if not room:
            patterns.append(pattern)
        elif len(pattern) < PATTERN_PIECES:
            for kind in present:
                if kind <= min(room, pattern[-1] if pattern else room):
                    extend((*pattern, kind), room - kind)

    extend((), classes)
    if not patterns:
        return []
    uses = np.zeros((classes, len(patterns)))
    for j, pattern in enumerate(patterns):
        np.add.at(uses[:, j], np.array(pattern) - 1, 1)
    repeats = np.floor(non_negative_least_squares(uses, histogram)).astype(int)
    return sorted(((p, int(r)) for p, r in zip(patterns, repeats) if r), key=lambda x: x[0], reverse=True)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 for which ``a @ x`` is nearest to ``b``, by growing the set of positive entries."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    tolerance = 1e-9 * max(1.0, np.abs(b).max())
    for _ in range(10 * a.shape[0]):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= tolerance:
            break
        active[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            negative = active & (best <= 0)
            if not negative.any():
                break
            step = (x[negative] / (x[negative] - best[negative] + 1e-300)).min()
            x += step * (best - x)
            active &= x > tolerance * 1e-3
            x[~active] = 0
        x = best
    return x
