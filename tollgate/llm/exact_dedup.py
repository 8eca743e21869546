"""Exact deduplication of documents with a two-pass Bloom filter.

Two texts are equal when they are identical after deleting blanks, tabs and
line breaks. The first pass hashes every text and counts how often each slot
of a Bloom filter is hit. The second pass tests every row against the slots
hit at least twice: a row that misses one of its slots has no twin and passes
straight through, and only the rest is grouped by its full digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.common import settle, text_of

#: Slots of the filter. Its table has at most one 16-byte row per 64 slots
#: (16 MB), which bounds the broadcast at every input size. With far more rows
#: than slots more of them take the grouped path; results stay the same.
FILTER_SLOTS = 1 << 26


def text_digest(column: str = "text") -> Column:
    """SHA-256 of the text without ``[\\x20\\x09-\\x0D]``, as lowercase hex."""
    return F.sha2(F.regexp_replace(text_of(column), r"[\x20\x09-\x0D]+", ""), 256)


def mark_copies(docs: DataFrame, slots: int = FILTER_SLOTS) -> DataFrame:
    """For every document, the document of its group of equal texts that stays.

    Takes ``doc_id`` and ``text`` and ignores other columns. Returns one row
    per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. The longest original text of a group stays, then the
    smallest ``doc_id``. A null text counts as empty, and empty texts form a
    group like any other. A row without an id stays only if its whole group
    has none. Rows that repeat an id with an equal text share its verdict.
    """
    digests = settle(
        docs.select("doc_id", text_digest().alias("text_sha256"), F.char_length(text_of()).alias("chars")),
        "text-digests",
    )
    tested = _maybe_repeated(digests, slots)
    single = tested.where(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    repeated = tested.where("maybe")
    # Written first, so that the join deals out its rows anew and a large group can be split.
    keepers = settle(_keepers(repeated), "kept-copies")
    marked = repeated.join(keepers, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    return single.unionByName(marked)


def drop_copies(docs: DataFrame, slots: int = FILTER_SLOTS) -> DataFrame:
    """``docs`` with all columns, keeping one document per group of equal texts.

    Texts without a possible twin are never shuffled; the others are joined to
    the id that stays in their group. See ``mark_copies`` for the rules.
    """
    columns = docs.columns
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")
    rows = docs.select(row, F.col("doc_id"), text_digest().alias("text_sha256"))
    digests = settle(
        docs.select("doc_id", text_digest().alias("text_sha256"), F.char_length(text_of()).alias("chars")),
        "text-digests",
    )
    words = _repeated_slots(digests, slots)
    keepers = settle(_keepers(_test(digests, words, slots).where("maybe")), "kept-copies")
    tested = _test(rows, words, slots)
    kept = tested.where("maybe").join(
        keepers.select(F.col("text_sha256").alias("group"), "keep_id"),
        (F.col("text_sha256") == F.col("group")) & F.col("doc_id").eqNullSafe(F.col("keep_id")), "left_semi")
    return tested.where(~F.col("maybe")).select("row").union(kept.select("row")).select("row.*")


def _keepers(rows: DataFrame) -> DataFrame:
    order = F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("no_id"), "doc_id")
    return rows.groupBy("text_sha256").agg(F.min(order).alias("first"), F.count("*").alias("group_size")).select(
        "text_sha256", F.col("first.doc_id").alias("keep_id"), "group_size")


def _slots(slots: int) -> list[Column]:
    """Two slots per text, one in each half of the filter."""
    half, value = slots // 2, F.xxhash64("text_sha256")
    return [F.pmod(value, F.lit(half)), F.pmod(F.shiftright(value, 32), F.lit(half)) + half]


def _repeated_slots(digests: DataFrame, slots: int) -> DataFrame:
    """The slots hit more than once, packed as 64-bit words."""
    hits = digests.select(F.explode(F.array(*_slots(slots))).alias("slot")).groupBy("slot").count().where("count > 1")
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    return hits.groupBy(F.expr("slot div 64").alias("word")).agg(F.bit_or(bit).alias("bits"))


def _test(rows: DataFrame, words: DataFrame, slots: int) -> DataFrame:
    maybe = F.lit(True)
    for i, slot in enumerate(_slots(slots)):
        table = F.broadcast(words.select(F.col("word").alias(f"_word{i}"), F.col("bits").alias(f"_bits{i}")))
        rows = rows.withColumn(f"_slot{i}", slot).join(table, F.expr(f"_slot{i} div 64 = _word{i}"), "left")
        maybe = maybe & F.coalesce(F.expr(f"getbit(_bits{i}, cast(_slot{i} % 64 as int)) = 1"), F.lit(False))
    return rows.withColumn("maybe", maybe).drop(*[f"_{c}{i}" for c in ("word", "bits", "slot") for i in (0, 1)])


def _maybe_repeated(digests: DataFrame, slots: int) -> DataFrame:
    return _test(digests, _repeated_slots(digests, slots), slots)
