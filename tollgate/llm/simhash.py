"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A 64-bit fingerprint is cut into three segments, and each is read as a word of
the perfect binary Golay code, which has a codeword within three bits of every
word. Two words one bit apart always share a codeword: the one nearest to
either lies within four bits of the other. Fingerprints that differ in at most
four bits have

* two segments that differ by one bit at most: they meet on a pair of codeword
  indices, the nearest on one side and one of the nearby ones on the other; or
* two bits in each of two segments: then the third is equal and is their key.

Rows that meet on a key are verified by their bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.common import bound_batches, components, free_name, settle, text_of

#: The keys guarantee to find every pair up to this many differing bits.
MAX_BITS = 4
SHINGLE = 4

#: Rows of a key from which on its fingerprints are no longer compared pair by pair.
CROWD = 256

#: Generator polynomial of the [23,12] Golay code, and the segments of a
#: fingerprint as (lowest bit, width).
_GENERATOR = 0b110001110101
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def fingerprint_bytes(text: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of one text as a signed 64-bit integer.

    Words are separated by ASCII white space and compared without the case of
    A-Z. Every shingle counts as often as it stands; a text with fewer words is
    one shingle, and a text without words has the fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle, len(words)) - 1:].tolist()
    starts = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], 42) for a, b in zip(starts, last)]), dtype=np.uint8)
    # In blocks, as every hash unpacks to 64 bytes.
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)]).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(last)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    @F.pandas_udf("bigint")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_bytes(t, shingle) for t in texts], dtype="int64")

    return simhash(text.cast("binary"))


def golay_errors() -> np.ndarray:
    """For each of the 2,048 remainders, the pattern of up to three bits that causes it."""
    errors = np.zeros(2048, dtype=np.int64)
    bits = [1 << i for i in range(23)]
    patterns = [0, *bits, *(a | b for a in bits for b in bits if a < b),
                *(a | b | c for a in bits for b in bits if a < b for c in bits if b < c)]
    words = np.array(patterns, dtype=np.int64)
    errors[_remainder(words)] = words
    return errors


def _remainder(words: np.ndarray) -> np.ndarray:
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (_GENERATOR << (bit - 11))
    return rest


def nearest_codeword(words: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword within three bits of each word."""
    return (words ^ errors[_remainder(words)]) >> 11


def link_keys(prints: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of each fingerprint: positions, keys and sides.

    Rows of side 0 meet rows of side 1 with the same key; every pair within
    four bits meets at least once, in both directions.
    """
    unsigned = prints.astype(np.uint64)
    parts = [((unsigned >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in _SEGMENTS]
    nearest = [nearest_codeword(p, errors) for p in parts]
    nearby = []
    for p, own in zip(parts, nearest):
        around = np.sort(np.stack([own, *(nearest_codeword(p ^ (1 << i), errors) for i in range(23))], axis=1), axis=1)
        fresh = np.ones(around.shape, dtype=bool)
        fresh[:, 1:] = around[:, 1:] != around[:, :-1]
        row, column = np.nonzero(fresh)
        nearby.append((row, around[row, column]))
    rows, keys, sides = [], [], []
    every = np.arange(len(prints))
    for n, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
        row, code = nearby[a]
        rows.append(row), keys.append((n << 24) | (code << 12) | nearest[b][row]), sides.append(np.zeros(len(row), np.int8))
        row, code = nearby[b]
        rows.append(row), keys.append((n << 24) | (nearest[a][row] << 12) | code), sides.append(np.ones(len(row), np.int8))
    for n, p in enumerate(parts):
        for side in (0, 1):
            rows.append(every), keys.append(((n + 3) << 24) | p), sides.append(np.full(len(p), side, np.int8))
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(sides)


def _with_keys(prints: DataFrame) -> DataFrame:
    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        errors = golay_errors()
        for batch in batches:
            values = batch["print"].to_numpy()
            row, key, side = link_keys(values, errors)
            yield pd.DataFrame({"print": values[row], "key": key.astype(np.int32), "side": side})

    return prints.select("print").mapInPandas(expand, "print bigint, key int, side tinyint")


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def link_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``node`` and ``root`` for every distinct fingerprint that has a link.

    Within most keys, all rows of one side are compared with all of the other.
    A key that more than ``CROWD`` rows share never yields all its pairs: each
    of its fingerprints is compared with one representative, the links found so
    far are contracted, and as the rest runs between different components, only
    the fingerprints outside the key's most frequent component are compared
    with all others.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the keys cover up to {MAX_BITS} differing bits")
    keyed = settle(_with_keys(prints.distinct()), "fingerprint-keys")
    crowds = settle(keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("print").alias("b"))
                    .where(F.col("n") > CROWD).select("key", "b"), "fingerprint-crowds")
    near = (_distance("a", "b") <= max_bits) & (F.col("a") != F.col("b"))
    few = keyed.join(crowds, "key", "left_anti")
    links = few.where("side = 0").select("key", F.col("print").alias("a")).join(
        few.where("side = 1").select("key", F.col("print").alias("b")), "key").where(near).select("a", "b")
    if crowds.isEmpty():
        return components(links)
    many = keyed.withColumnRenamed("print", "a").join(crowds, "key")
    links = settle(links.union(many.where(near).select("a", "b")).distinct(), "fingerprint-links")
    many = many.select("key", "side", "a").join(components(links), F.col("a") == F.col("node"), "left").select(
        "key", "side", "a", F.coalesce("root", "a").alias("root"))
    main = (many.groupBy("key", "root").agg(F.count("*").alias("n")).groupBy("key")
            .agg(F.max(F.struct("n", "root")).alias("main"), F.count("*").alias("roots"))
            .where("roots > 1").select("key", F.col("main.root").alias("main")))
    many = settle(many.join(main, "key"), "fingerprint-rest")
    outside = many.where("root <> main").select("key", "a", F.col("side").alias("s"), F.col("root").alias("other"))
    across = outside.join(many.withColumnRenamed("a", "b"), "key").where(
        near & (F.col("s") != F.col("side")) & (F.col("other") != F.col("root")))
    return components(links.union(across.select("a", "b")))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Takes ``doc_id`` and ``text`` and ignores other columns. Two documents are
    linked when their fingerprints differ in ``max_bits`` bits or fewer.
    Returns one row per input row: ``doc_id``, ``print`` (the fingerprint as a
    signed long) and ``component_id``, the smallest id that links lead to. Null
    and empty texts all have the fingerprint zero. A row without an id is in a
    group but never names it, unless no row of the group has an id.
    """
    bound_batches(docs.sparkSession)
    prints = settle(docs.select("doc_id", fingerprint(text_of(), shingle).alias("print")), "fingerprints")
    names = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    linked = link_prints(prints.select("print"), max_bits)
    rooted = names.join(linked, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    rooted = settle(rooted, "fingerprint-groups")
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(groups, "root").select(F.col("print").alias("_print"), "component_id")
    return prints.join(named, F.col("print") == F.col("_print")).select("doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with all columns, keeping the document of each group with the smallest id.

    Exactly one row of each group stays, also where ids repeat; one without an
    id only if its whole group has none. The rows are written once with a
    number of their own, as ids need not tell them apart.
    """
    number = free_name(docs, "_row")
    rows = settle(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-rows")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(number).alias("row"))
    groups = near_duplicates(rows.select(order.alias("doc_id"), "text"), shingle, max_bits)
    kept = groups.where("doc_id.row = component_id.row").select(F.col("doc_id.row").alias(number))
    return rows.join(kept, number, "left_semi").drop(number)
