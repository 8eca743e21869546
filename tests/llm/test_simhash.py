import random

import numpy as np
import pytest
import xxhash

from tollgate.llm import simhash


def test_fingerprint_counts_every_shingle():
    text = "The cat sat on the mat and the cat sat on the mat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint_bytes(text.encode()) % (1 << 64) == bits
    assert simhash.fingerprint_bytes(b" \n") == 0
    assert simhash.fingerprint_bytes(b"Two words") % (1 << 64) == xxhash.xxh64_intdigest("two words", 42)


def test_every_pair_within_four_bits_shares_a_key():
    rng = random.Random(3)
    errors = simhash.golay_errors()
    for bits in range(5):
        a = [rng.getrandbits(64) for _ in range(400)]
        b = [x ^ sum(1 << i for i in rng.sample(range(64), bits)) for x in a]
        sides = []
        for values in (a, b):
            row, key, side = simhash.link_keys(np.array(values, dtype=np.uint64).astype(np.int64), errors)
            found = [(set(), set()) for _ in values]
            for r, k, s in zip(row.tolist(), key.tolist(), side.tolist()):
                found[r][s].add(k)
            sides.append(found)
        assert all(x[0] & y[1] and x[1] & y[0] for x, y in zip(*sides))


@pytest.mark.parametrize("crowd", [256, 2])
def test_groups_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(crowd)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(240):  # chains and dense clusters
        prints.append(rng.choice(prints) ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 5))))
    signed = np.array(sorted(set(prints)), dtype=np.uint64).astype(np.int64).tolist()
    root = {p: p for p in signed}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in signed:
        for b in signed:
            if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    linked = {p: min(q for q in signed if find(q) == find(p)) for p in signed}
    got = {r["node"]: r["root"] for r in simhash.link_prints(
        spark.createDataFrame([(p,) for p in signed], "print long")).collect()}
    assert {p: got.get(p, p) for p in signed} == linked


def test_documents_with_odd_rows(make_docs):
    docs = make_docs([(3, "one two three four five"), (1, "ONE two  three four five"), (2, None), (5, ""), (None, "x")])
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert got == {3: 1, 1: 1, 2: 2, 5: 2, None: None}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {1, 2, None}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_stays_of_each_group_whatever_the_ids(make_docs):
    docs = make_docs([(None, "one two three four five"), (None, "one two three four five"), (None, "quite another text"),
                      (7, "same id and text"), (7, "same id and text"), (7, "same id with its own text")])
    docs = docs.selectExpr("*", "5 AS _row")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["text"] for r in kept.collect()) == sorted({r["text"] for r in docs.collect()})
