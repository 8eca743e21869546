import random
from collections import Counter

import pytest

from tollgate.llm import repeats


def brute_force(texts, length=repeats.LENGTH):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        cut = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                cut[i : i + length] = b"\1" * length
        runs = sum(b and (not i or not cut[i - 1]) for i, b in enumerate(cut))
        out.append((len(t), sum(cut), runs, bytes(b for b, c in zip(t, cut) if not c)))
    return out


def texts_of(rng):
    """Random words with shared passages around the minimum length, copies and runs of one letter."""
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = text(200)
    texts = [text(rng.randint(0, 150)) for _ in range(12)]
    for size in (397, 398, 399, 400, 401, 450, 700):
        at = rng.randint(0, 100)
        texts.append(text(20) + "|" + shared[at : at + size] + "|" + text(30))
    return [*texts, texts[3], texts[-1], "z" * 1500, "ab" * 700, "z" * 420, None, "", "x"]


@pytest.mark.parametrize("crowd", [4096, 2])
def test_equals_brute_force(make_docs, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    texts = texts_of(random.Random(crowd))
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
           for r in repeats.remove_repeats(make_docs(texts)).collect()}
    want = brute_force([(t or "").encode() for t in texts])
    assert got == dict(enumerate(want))


def test_index_marks_matches_across_and_within_texts():
    rng = random.Random(5)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randint(1, 90))) for _ in range(40)]
    seen = Counter(t[i : i + 9] for t in texts for i in range(len(t) - 8))
    want = [i + 9 <= len(t) and seen[t[i : i + 9]] > 1 for t in texts for i in range(len(t))]
    assert repeats.repeated_starts(texts, 9).tolist() == want


def test_empty_table(make_docs):
    assert repeats.remove_repeats(make_docs(["a"]).limit(0)).count() == 0
