"""Bounded samples of labelled texts for fitting the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.common import text_of

#: Longest text, in bytes, that enters a training sample.
MAX_BYTES = 1 << 16


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, positive: int, negative: int,
                    allowed: Column | None = None) -> list[tuple[bytes, int]]:
    """Texts with a 0/1 label: at most ``positive`` ones and ``negative`` zeros.

    The rows are those with the lowest hashes of ``doc_id``, so a sample stays
    the same between runs. ``allowed`` may rule out rows of ``labels``. The
    driver holds ``MAX_BYTES`` per row at most; longer texts are left out.
    """
    known = labels if allowed is None else labels.where(allowed)
    chosen = None
    for value, most in ((1, positive), (0, negative)):
        part = known.where(F.col(label) == value).select(F.col("doc_id").alias("_id"), F.col(label).alias("_label"))
        part = part.orderBy(F.xxhash64("_id"), "_id").limit(most)
        chosen = part if chosen is None else chosen.union(part)
    rows = docs.select("doc_id", text_of().cast("binary").alias("text")).where(F.octet_length("text") <= MAX_BYTES)
    found = rows.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("_id", "_label", "text").collect()
    return [(bytes(r["text"]), r["_label"]) for r in sorted(found, key=lambda r: (r["_id"], bytes(r["text"])))]


def logistic_fit(features, labels, rounds: int = 30):
    """Weights of a logistic regression by Newton steps; the last one is the constant."""
    import numpy as np

    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - 1e-3 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(weights)), slope)
    return weights
