"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tollgate.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score int, _a int"


def _expected(rows, step):
    known = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for n, (anchor, label, vector) in enumerate(known):
        if anchor % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, kind == label)
                        for m, (i, kind, other) in enumerate(known) if m != n)
        for score, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [(s, i) for s, i, own in scored if not own and -80 * score <= -100 * s <= -100 * score]
            out += [(anchor, positive, r + 1, i, -score, -s) for r, (s, i) in enumerate(fits[:5])]
    return sorted(out)


def _rows(case):
    draw = np.random.default_rng(3)
    size = {"short": 3, "long": 70}.get(case, 40)
    centres = draw.normal(size=(4, size))
    rows = [(i, int(i % 4), (centres[draw.integers(4)] + draw.normal(size=size) / 2).tolist()) for i in range(400)]
    if case == "odd":
        rows += [(500, None, [1.0]), (600, 1, None), (700, 1, [None, 1.0]), (800, 1, [math.nan]), (900, 1, [math.inf]),
                 (1000, 1, []), (1010, 2, [5.0]), (1020, 3, [2.0] * 90), (10, 2, rows[10][2])]
    if case == "ties":
        rows = [(i, i % 3, [1.0, float(i % 2)]) for i in range(300)]
    if case == "large":
        rows = [(i, label, [x * 1e5 for x in v[:5]]) for i, label, v in rows]
    return rows


@pytest.mark.parametrize("case", ["plain", "short", "long", "odd", "ties", "large"])
def test_all_pairs_agree(spark, monkeypatch, case):
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 16)
    rows = _rows(case)
    vectors = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA)
    found = negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert found and sorted(map(tuple, found)) == _expected(rows, 10)


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_rule_rows_out():
    draw = np.random.default_rng(4)
    vectors = np.repeat(draw.integers(-99, 99, (300, 8)), 8, axis=1) + draw.integers(-3, 3, (300, 64))
    rows = negatives._Rows.__new__(negatives._Rows)
    summary = negatives._summary(vectors)
    rows.levels = [(summary[:, :2], summary[:, 2:4]), (summary[:, 4:12], summary[:, 12:])]
    left = negatives._bounded(rows, 0, rows, np.arange(1, 300), -np.inf, np.inf, 5)
    best = np.argsort(-(vectors[1:] @ vectors[0]))[:5] + 1
    assert set(best) <= set(left) and len(left) < 30
