"""Licence scans by diagonal voting.

Every rolling three-word gram of every document is joined to the positions
where licence templates have the same gram. Hits of one occurrence share a
diagonal, the document position minus the template position. Votes are counted
per diagonal, neighbouring diagonals (a word more or less in between) are
merged, and a merged span counts when it covers enough of its template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tollgate.llm.common import text_of

GRAM = 3

#: Phrases that name a licence; only their exact words in a row count.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

#: Licence notices that are recognised with small changes too.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in "
                 "compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation"),
    ("gpl", "licensed under the gnu general public license version"),
    ("cc-by-nc", "licensed under the creative commons attribution noncommercial license"),
    ("cc-by", "licensed under the creative commons attribution license"),
]

#: Share of a notice's grams that a span must cover, and how many words apart
#: two diagonals of one span may lie.
COVERAGE = 0.8
DRIFT = 3


def license_words(column: str = "text") -> Column:
    """Lower-cased ASCII letters, digits and non-ASCII characters, as words."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.filter(F.split(F.translate(text_of(column), upper, lower), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
                    lambda w: w != "")


def _grams(words: Column) -> Column:
    """One hash per place where ``GRAM`` words start."""
    starts = F.sequence(F.lit(0), F.size(words) - GRAM)
    return F.when(F.size(words) >= GRAM, F.transform(
        starts, lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(GRAM)]))).otherwise(F.array().cast("array<bigint>"))


def template_grams(spark, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """``template``, ``label``, ``exact``, ``grams`` (their number), ``at`` and ``gram``.

    The table holds the templates alone, some hundred rows, so it is safe to broadcast.
    """
    rows = [(i, label, i < len(phrases), text) for i, (label, text) in enumerate([*phrases, *notices])]
    words = spark.createDataFrame(rows, "template int, label string, exact boolean, text string").withColumn(
        "words", license_words())
    return words.select("template", "label", "exact", (F.size("words") - GRAM + 1).alias("grams"),
                        F.posexplode(_grams(F.col("words"))).alias("at", "gram"))


def scan_licenses(docs: DataFrame, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """Find licence phrases and notices in whole texts.

    Takes ``doc_id`` and ``text`` and ignores other columns. Returns one row
    per input row, repeated ids included: ``doc_id``, ``n_words`` and
    ``spans``, an array of ``label, exact, first_word, words, coverage`` in
    order of place. Null and empty texts have no words and no spans.
    """
    templates = template_grams(docs.sparkSession, phrases, notices)
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), license_words().alias("words"))
    # A first entry without a gram keeps each document in the result.
    grams = words.select("doc_id", "row", F.size("words").alias("n_words"), F.posexplode(
        F.concat(F.array(F.lit(None).cast("bigint")), _grams(F.col("words")))).alias("place", "gram"))
    marker = docs.sparkSession.range(1).select(
        F.lit(-1).alias("template"), F.lit("").alias("label"), F.lit(True).alias("exact"), F.lit(1).alias("grams"),
        F.lit(0).alias("at"), F.lit(None).cast("bigint").alias("gram"))
    table = F.broadcast(templates.unionByName(marker).withColumnRenamed("gram", "known"))
    hits = grams.join(table, F.col("gram").eqNullSafe(F.col("known")))
    key = ["doc_id", "row", "n_words", "template", "label", "exact", "grams"]
    diagonals = hits.groupBy(*key, (F.col("place") - 1 - F.col("at")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.min("place").alias("low"), F.max("place").alias("high"))
    # Neighbouring diagonals of a notice are one span while their hits follow each other.
    order = Window.partitionBy("row", "template").orderBy("low", "diagonal")
    apart = (F.abs(F.col("diagonal") - F.lag("diagonal").over(order)) > DRIFT) | (
        F.col("low") - F.lag("high").over(order) > F.col("grams"))
    spans = (
        diagonals.withColumn("new", (F.col("exact") | F.coalesce(apart, F.lit(True))).cast("int"))
        .withColumn("span", F.sum("new").over(order))
        .groupBy(*key, "span")
        .agg(F.sum("votes").alias("votes"), F.min("low").alias("low"), F.max("high").alias("high"))
        .withColumn("coverage", F.least(F.lit(1.0), F.col("votes") / F.greatest("grams", F.expr("high - low + 1 - 2 * grams"))))
    )
    found = (F.col("template") >= 0) & F.when(F.col("exact"), F.col("votes") == F.col("grams")).otherwise(
        F.col("coverage") >= COVERAGE)
    span = F.when(found, F.struct(
        (F.col("low") - 1).cast("long").alias("first_word"), "label", "exact",
        (F.col("high") - F.col("low") + GRAM).cast("long").alias("words"), "coverage"))
    return spans.groupBy("row", "doc_id", "n_words").agg(F.sort_array(F.collect_list(span)).alias("spans")).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), "spans")
