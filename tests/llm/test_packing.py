"""Packing into sequences: token pieces against the tokenizers library, and how full the sequences are."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tollgate.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _check_places(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_pieces_hold_the_ids_of_whole_texts(spark, make_docs):
    texts = [None, "", " \n", "One two.", "One two.", "Über 12 naïve façades " * 40, "a b c d e f g h"]
    library = Tokenizer.from_file(TOKENIZER)
    expected = Counter()
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        for n, start in enumerate(range(0, len(ids), 8)):
            part = ids[start : start + 8]
            expected[i, n, start, len(part), zlib.crc32(np.array(part, dtype="<u4").tobytes())] += 1
    pieces = packing.token_pieces(make_docs(texts), TOKENIZER, capacity=8)
    rows = packing.pack(pieces.withColumn("crc", F.crc32("ids")).drop("ids"), capacity=8).collect()
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["crc"]) for r in rows) == expected
    total = sum(r["length"] for r in rows)
    assert -(-total // 8) == _check_places(rows, 8)


def test_columns_stay_and_equal_rows_get_their_own_places(spark):
    rows = [(None, 3, "x", 1)] * 500 + [(1, n % 10 + 1, "y", n) for n in range(500)]
    pieces = spark.createDataFrame(rows, "doc_id long, length int, _piece string, offset int")
    packed = packing.pack(pieces, capacity=10)
    found = packed.collect()
    assert packed.columns == ["doc_id", "length", "_piece", "sequence_id", "offset"]
    assert Counter(r[:3] for r in found) == Counter(r[:3] for r in rows)
    assert _check_places(found, 10) <= 450  # best fit alone takes 442
    assert packing.pack(pieces.limit(0), capacity=10).count() == 0
    with pytest.raises(Exception, match="lengths must be"):
        packing.pack(pieces, capacity=9).collect()


@pytest.mark.parametrize("seed", range(6))
def test_plans_use_every_piece_and_few_sequences(seed):
    draw = np.random.default_rng(seed)
    lengths = np.clip(draw.lognormal(6 + seed / 4, 1.2, 20_000).astype(int), 1, 4096)
    counts = Counter(lengths.tolist())
    used, sequences = Counter(), 0
    for items, repeats in packing.plan(counts, 4096):
        assert sum(length * times for length, times in items) <= 4096
        for length, times in items:
            used[length] += times * repeats
        sequences += repeats
    assert used == counts
    # Two pieces of over half a sequence never share one.
    assert sequences <= 1.01 * max(lengths.sum() / 4096, (lengths > 2048).sum()) + 1


def test_least_squares_against_a_grid():
    draw = np.random.default_rng(1)
    a, b = draw.integers(0, 3, (4, 3)).astype(float), draw.integers(-2, 6, 4).astype(float)
    x = packing.non_negative_least_squares(a, b)
    grid = np.stack(np.meshgrid(*[np.linspace(0, 6, 61)] * 3), -1).reshape(-1, 3)
    assert (x >= 0).all() and np.linalg.norm(a @ x - b) <= np.linalg.norm(grid @ a.T - b, axis=1).min() + 1e-9


def test_best_fit_counts():
    for _ in range(200):
        draw = Random(_)
        counts = {draw.randint(1, 20): draw.randint(1, 50) for _ in range(5)}
        sequences = packing.plan(counts, 20)
        used = Counter()
        for items, repeats in sequences:
            for length, times in items:
                used[length] += times * repeats
        assert used == counts
