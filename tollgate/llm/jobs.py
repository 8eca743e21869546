"""Ready-made corpus jobs over a folder of tables.

Each function takes a session and a folder that holds ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet``, runs one
operator over the whole table, and returns a compact result per row: ids,
counts and digests instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm import bpe, decontamination, exact_dedup, hilbert, licenses, packing, quality, repeats, simhash, toxicity, warc


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.mark_copies(read_table(spark, folder, "documents"))


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def license_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices per document, with the places of the phrases."""
    found = licenses.scan_licenses(read_table(spark, folder, "documents"))
    phrases = F.filter("spans", lambda s: s["exact"])
    starts = F.transform(phrases, lambda s: s["first_word"])

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"))


def tokenize_job(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count, and digests of the ids and of the text decoded from them.

    ``tokenizer`` is a tokenizer description; by default ``word_bpe_49k.json``
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = bpe.tokenize(read_table(spark, folder, "documents"), tokenizer)
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_job(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document stands in training sequences of 4096 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), tokenizer)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def shard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of equal row counts in Hilbert-curve order."""
    placed = hilbert.assign_shards(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and edits."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


#: A row counts as predicted 1 from this score on.
DECISION = 0.3


def _fold(parts: int):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Learns from three quarters of the labelled documents; the rest is held out."""
    return toxicity.fit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), _fold(4) != 2)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of toxicity of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.with_toxicity(docs, toxicity_model(spark, folder), "score")
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= DECISION).cast("int").alias("predicted"))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of good quality of every document; a fifth of the labels is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit(docs, read_table(spark, folder, "labels"), _fold(5) != 0)
    scored = quality.with_quality(docs, model, "score")
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= DECISION).cast("int").alias("predicted"))


def archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from normalised WARC archives."""
    archives = warc.archive_pages(spark, read_table(spark, folder, "pages"))
    return warc.read_archives(archives, payloads=False).drop("payload", "url")


def repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its long repeated passages."""
    cut = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
