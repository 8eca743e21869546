"""Held-out accuracy of the classifiers, and their behaviour on odd rows."""

import os
from random import Random

import pytest
from pyspark.sql import functions as F

from tollgate.llm import quality, toxicity


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")]


@pytest.mark.parametrize("module, score, label, least", [
    (toxicity, toxicity.with_toxicity, "toxic", 0.85), (quality, quality.with_quality, "quality", 0.97)])
def test_held_out_labels(tables, make_docs, module, score, label, least):
    docs, labels = tables
    held_out = F.col("doc_id") % 4 == 0
    model = module.fit(docs, labels, ~held_out)
    rows = score(docs.join(labels.where(held_out), "doc_id"), model, "p").select("p", label).collect()
    hits = sum(r["p"] >= 0.3 and r[label] == 1 for r in rows)
    assert 2 * hits / (sum(r["p"] >= 0.3 for r in rows) + sum(r[label] == 1 for r in rows)) > least
    odd = make_docs([(1, None), (2, ""), (None, "a"), (4, "x" * 300_000), (5, "one two " * 60_000)])
    scores = score(odd, model, "p")
    assert all(0 <= r["p"] <= 1 for r in scores.collect())
    assert set(scores.columns) == {*odd.columns, "p"}
    assert score(odd.limit(0), model, "p").count() == 0


def test_toxicity_of_other_languages_and_of_long_texts(tables):
    docs, labels = tables
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scorer = toxicity.fit(docs, labels, ~held_out).scorer()
    rows = docs.join(labels.where(held_out).where("toxic IS NOT NULL"), "doc_id").select("text", "lang", "toxic").collect()
    found = scorer.score([(r["text"] or "").encode() for r in rows]) >= 0.3
    toxic = [bool(r["toxic"]) for r in rows]
    hits = sum(f and t for f, t in zip(found, toxic))
    assert hits >= 0.8 * sum(toxic) and hits >= 0.9 * sum(found)
    other = [f for f, r in zip(found, rows) if r["toxic"] and r["lang"] != "en"]
    assert sum(other) >= 0.8 * len(other) > 0

    ordinary = [(r["text"] or "").encode() for r in rows if not r["toxic"]]
    for size in (5, 20):
        joined = [b"\n".join(Random(i).choices(ordinary, k=size)) for i in range(100)]
        assert (scorer.score(joined) >= 0.3).mean() <= 0.05


def test_training_without_labels():
    assert toxicity.train([]).scorer().score([b"a"]).shape == (1,)
    assert quality.train([]).score([b"a", b""]).tolist() == [0.5, 0.5]
