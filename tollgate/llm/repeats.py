"""Removal of long repeated passages with run-length compressed suffix indexes.

A passage repeats when a string of ``LENGTH`` bytes starts at two places, in one
document or in two. Texts are first reduced to where that can happen: each
string of that length has an anchor, the piece of it with the lowest hash, so
equal strings have equal anchors. Strings with the same anchor that lie next to
each other form one stretch of text. An anchor that occurs once rules out its
whole stretch, and stretches that are equal as a whole are repeated as a whole.

What remains are stretches that share an anchor and differ somewhere. They are
sent to tasks by anchor, and each task builds the Burrows-Wheeler transform of
its stretches. The transform is kept as runs, and suffixes are sampled at both
ends of each run: only there the longest match with a neighbour is measured.
Between samples it falls by one per byte, so one pass over the text streams the
matching statistics, and places with a match of ``LENGTH`` bytes are marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.common import bound_batches, settle, text_of

#: Bytes that a repeated string has at least, and bytes of an anchor.
LENGTH = 400
ANCHOR = 128
#: Stretches that one anchor may bring into a task. Those of a more frequent
#: anchor are cut into shorter ones with longer common parts until they fit.
CROWD = 4096
#: Text under one index, and places of a document looked at together.
_INDEXED = 1 << 17
_SECTION = 1 << 20
_BASE = 0x9E3779B97F4A7C15

_STRETCH = "doc long, mate int, start int, size int, key long, same long, at int"


class Anchors:
    """Finds the stretches of a text by rolling hashes."""

    def __init__(self, length: int = LENGTH, anchor: int = ANCHOR):
        self.length, self.anchor = length, anchor
        size = _SECTION + length + 1
        self.power = np.ones(size, dtype=np.uint64)
        self.power[1:] = np.uint64(_BASE)
        np.cumprod(self.power, out=self.power)
        self.inverse = np.ones(size, dtype=np.uint64)
        self.inverse[1:] = np.uint64(pow(_BASE, -1, 1 << 64))
        np.cumprod(self.inverse, out=self.inverse)
        self.codes = np.random.default_rng(9).integers(1, 1 << 63, 256, dtype=np.uint64)

    def stretches(self, text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
        """First byte, size, anchor hash and anchor place of each stretch, in bounded sections."""
        for begin in range(0, len(text) - self.length + 1, _SECTION):
            data = np.frombuffer(text, dtype=np.uint8, offset=begin, count=min(len(text) - begin, _SECTION + self.length - 1))
            yield from self._section(data, begin)

    def _section(self, data: np.ndarray, begin: int) -> Iterator[tuple[np.ndarray, ...]]:
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.codes[data] * self.power[: len(data)], out=total[1:])
        hashes = (total[self.anchor :] - total[: -self.anchor]) * self.inverse[: len(data) - self.anchor + 1]
        hashes ^= hashes >> np.uint64(31)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(29)
        width, lowest, covered = self.length - self.anchor + 1, hashes, 1
        while 2 * covered <= width:
            lowest = np.minimum(lowest[:-covered], lowest[covered:])
            covered *= 2
        if rest := width - covered:
            lowest = np.minimum(lowest[:-rest], lowest[rest:])
        first = np.concatenate([[0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1])
        last = np.concatenate([first[1:], [len(lowest)]]) - 1
        parts = []
        for a, b, key in zip(first.tolist(), last.tolist(), lowest[first]):
            places = np.flatnonzero(hashes[a : b + width] == key) + a
            if len(places) == 1:
                parts.append(((a,), (b,), places, (key,)))
                continue
            # Repetitive text: a string's anchor is the last of equal ones in it.
            starts = np.maximum(places - width + 1, a)
            keep = np.append(starts[1:] > starts[:-1], True)
            starts, places = starts[keep], places[keep]
            parts.append((starts, np.append(starts[1:] - 1, b), places, np.full(len(starts), key)))
        first, last, places, keys = (np.concatenate(c) for c in zip(*parts))
        yield ((first + begin).astype(np.int32), (last - first + self.length).astype(np.int32),
               keys.astype(np.uint64).astype(np.int64), (places - first).astype(np.int32))


def repeated_starts(texts: list[bytes], length: int = LENGTH) -> np.ndarray:
    """For the joined ``texts``, whether the string of ``length`` bytes at each place starts elsewhere too.

    Strings do not reach over the end of a text. Suffixes are sorted by
    doubling the compared length; the order of each step is kept to measure
    matches by halving it again.
    """
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    count = len(data)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(count)
    packed = np.zeros(count, dtype=np.int64)
    for k in range(_FIRST):
        symbol = np.zeros(count, dtype=np.int64)
        symbol[: count - k] = data[k:].astype(np.int64) + 1
        packed = packed * 257 + np.where(left > k, symbol, 0)
    ranks, size = [_ranked(packed)], _FIRST
    while size < sizes.max() and ranks[-1].max() + 1 < count:
        after = np.zeros(count, dtype=np.int64)
        after[: count - size] = ranks[-1][size:] + 1
        ranks.append(_ranked(ranks[-1].astype(np.int64) * (count + 1) + np.where(left > size, after, 0)))
        size *= 2
    order = np.argsort(ranks[-1].astype(np.int64) * count + np.arange(count))
    # The transform: the byte before each suffix. A text's first byte has none and never continues a run.
    before = np.where(left[order - 1] == 1, -1 - np.arange(count), data[order - 1].astype(np.int64))
    border = np.flatnonzero(before[1:] != before[:-1])
    upper, lower = order[border], order[border + 1]
    matched = _common(upper, lower, ranks, left, data)
    reach = np.zeros((2, count), dtype=np.int64)
    reach[0, lower] = lower + matched
    reach[1, upper] = upper + matched
    longest = np.maximum.accumulate(reach, axis=1).max(axis=0) - np.arange(count)
    return np.minimum(longest, left) >= length


_FIRST = 7


def _ranked(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), dtype=np.int32)
    ranks[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
    return ranks


def _common(a: np.ndarray, b: np.ndarray, ranks: list[np.ndarray], left: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Length of the common start of the suffixes at ``a`` and ``b``."""
    done, most = np.zeros(len(a), dtype=np.int64), np.minimum(left[a], left[b])
    last = len(data) - 1
    for level in range(len(ranks) - 1, -1, -1):
        size = _FIRST << level
        for _ in range(2 if level == len(ranks) - 1 else 1):
            i, j = np.minimum(a + done, last), np.minimum(b + done, last)
            done += size * ((done + size <= most) & (ranks[level][i] == ranks[level][j]))
    going = np.ones(len(a), dtype=bool)
    for _ in range(_FIRST - 1):
        i, j = np.minimum(a + done, last), np.minimum(b + done, last)
        going &= (done < most) & (data[i] == data[j])
        done += going
    return done


def _spans(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of marks."""
    edges = np.diff(np.concatenate([[0], marked.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


def _find_stretches(texts: DataFrame) -> DataFrame:
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = Anchors()
        for batch in batches:
            parts = []
            for doc, mate, text in zip(batch["doc"], batch["mate"], batch["text"]):
                for start, size, key, at in anchors.stretches(text):
                    same = np.array([xxhash.xxh3_64_intdigest(text[a : a + n], p) for a, n, p in
                                     zip(start.tolist(), size.tolist(), at.tolist())], dtype=np.uint64).astype(np.int64)
                    parts.append((np.full(len(start), doc), np.full(len(start), mate), start, size, key, same, at))
            if parts:
                names = [c.split()[0] for c in _STRETCH.split(", ")]
                yield pd.DataFrame({n: np.concatenate(c) for n, c in zip(names, zip(*parts))})

    return texts.mapInPandas(scan, _STRETCH)


def _cut_shorter(crowded: DataFrame, step: int) -> DataFrame:
    """Cut stretches where their distance to the anchor passes a multiple of ``step``.

    The key becomes a hash of what all strings of the piece have in common, so
    pieces that differ there part ways.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                # A string that starts at s has its anchor at distance at - s.
                last = len(r.text) - LENGTH
                for cell in range((r.at - last) // step, r.at // step + 1):
                    a, b = max(0, r.at - cell * step - step + 1), min(last, r.at - cell * step)
                    common = r.text[r.at - cell * step : r.at - cell * step - step + 1 + LENGTH]
                    part, at = r.text[a : b + LENGTH], r.at - a
                    key = xxhash.xxh3_64_intdigest(common + r.key.to_bytes(8, "little", signed=True), cell)
                    same = xxhash.xxh3_64_intdigest(part, at)
                    rows.append((r.doc, r.mate, r.start + a, len(part), *(v - (1 << 64) if v >> 63 else v for v in (key, same)),
                                 at, part))
            yield pd.DataFrame(rows, columns=["doc", "mate", "start", "size", "key", "same", "at", "text"])

    return crowded.mapInPandas(cut, _STRETCH + ", text binary")


def _index_matches(shared: DataFrame) -> DataFrame:
    """Repeated spans within stretches that share keys, one index per block of keys."""
    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for row in zip(batch["key"], batch["doc"], batch["mate"], batch["start"], batch["text"]):
                if size > _INDEXED and row[0] != held[-1][0]:
                    yield _matched(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        if held:
            yield _matched(held)

    parted = shared.select("key", "doc", "mate", "start", "text").repartition("key").sortWithinPartitions("key")
    return parted.mapInPandas(match, "doc long, mate int, low int, high int")


def _matched(rows: list[tuple]) -> pd.DataFrame:
    texts = [r[4] for r in rows]
    first, last = _spans(repeated_starts(texts))
    begins = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    owner = np.searchsorted(begins, first, side="right") - 1
    shift = np.array([r[3] for r in rows])[owner] - begins[owner]
    return pd.DataFrame({"doc": np.array([r[1] for r in rows])[owner], "mate": np.array([r[2] for r in rows])[owner],
                         "low": first + shift, "high": last + shift + LENGTH})


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``doc, mate, low, high``: byte ranges covered by repeated strings; ranges may overlap.

    ``texts`` has ``doc`` and ``mate``, two hashes that name a document, and its
    ``text`` as binary.
    """
    stretches = settle(_find_stretches(texts), "stretches")
    whole = (F.col("start").alias("low"), (F.col("start") + F.col("size")).alias("high"))
    found, step = [], 256
    while True:
        # One row per different stretch, then one per anchor, so that frequent ones shrink before they meet.
        kinds = settle(stretches.groupBy("key", "same").agg(
            F.count("*").alias("n"), F.min(F.struct("doc", "mate", "start", "size", "at")).alias("one")), "stretch-kinds")
        equal = kinds.where("n > 1").select("key", "same")
        found.append(stretches.join(equal, ["key", "same"], "left_semi").select("doc", "mate", *whole))
        keys = kinds.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1")
        open_ = kinds.join(keys, "key").select("key", "same", "kinds", "one.*")
        if "text" in stretches.columns:
            open_ = open_.join(stretches.select("key", "same", "doc", "mate", "start", "text").dropDuplicates(
                ["key", "same", "doc", "mate", "start"]), ["key", "same", "doc", "mate", "start"])
        else:
            places = open_.groupBy("doc", "mate").agg(F.collect_list(
                F.struct("start", "size", "key", "same", "at", "kinds")).alias("places"))
            open_ = texts.dropDuplicates(["doc", "mate"]).join(places, ["doc", "mate"]).select(
                "doc", "mate", "text", F.explode("places").alias("p")).select(
                "doc", "mate", "p.*", F.expr("substring(text, p.start + 1, p.size)").alias("text"))
        open_ = settle(open_, "shared-stretches")
        found.append(_index_matches(open_.where(F.col("kinds") <= CROWD)))
        crowded = open_.where(F.col("kinds") > CROWD)
        if step < 1 or crowded.isEmpty():
            break
        stretches = settle(_cut_shorter(crowded.drop("kinds"), step), "shorter-stretches")
        step //= 4
    spans = found[0]
    for more in found[1:]:
        spans = spans.unionByName(more)
    return spans


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte that a repeated string of ``LENGTH`` bytes covers.

    Takes ``doc_id`` and ``text`` and ignores other columns. Returns one row
    per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (cut
    runs) and ``kept``, the bytes that remain. All copies of a passage go, the
    first one too. Null and short texts lose nothing. Rows that repeat an id
    with an equal text are copies of each other, so both are cut.
    """
    bound_batches(docs.sparkSession)
    names = [F.xxhash64("doc_id", "text").alias("doc"), F.hash("text", "doc_id").alias("mate")]
    texts = docs.select("doc_id", text_of().alias("text")).select("doc_id", *names, F.col("text").cast("binary").alias("text"))
    spans = repeated_spans(texts.select("doc", "mate", "text")).groupBy("doc", "mate").agg(
        F.sort_array(F.collect_set(F.struct("low", "high"))).alias("spans"))
    # Overlapping and touching ranges become one.
    merged = F.expr("""
        aggregate(spans, cast(array() as array<struct<low:int,high:int>>), (done, s) ->
            IF(size(done) > 0 AND s.low <= done[size(done) - 1].high,
               concat(slice(done, 1, size(done) - 1),
                      array(struct(done[size(done) - 1].low AS low, greatest(done[size(done) - 1].high, s.high) AS high))),
               concat(done, array(s))))""")
    cuts = spans.select("doc", "mate", merged.alias("spans"))

    @F.pandas_udf("binary")
    def keep(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, cut in zip(texts, spans):
            at, parts = 0, []
            for span in cut if cut is not None else ():
                parts.append(text[at : span["low"]])
                at = span["high"]
            out.append(b"".join([*parts, text[at:]]))
        return pd.Series(out)

    joined = texts.join(cuts, ["doc", "mate"], "left")
    removed = F.aggregate(F.coalesce("spans", F.expr("cast(array() as array<struct<low:int,high:int>>)")),
                          F.lit(0).cast("long"), lambda n, s: n + s["high"] - s["low"])
    return joined.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.when(F.col("spans").isNull(), F.col("text")).otherwise(keep("text", "spans")).alias("kept"))
