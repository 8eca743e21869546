import hashlib
import re

from tollgate.llm.exact_dedup import drop_copies, mark_copies

# Texts made up for the test.
ROWS = [(1, "a b"), (2, "ab"), (3, "a\tb\n"), (4, None), (5, ""), (6, " "), (7, "c"), (8, "a b "), (9, "x" * 100_000)]


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    return {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(k.encode()).hexdigest())
            for k, g in groups.items() for _, i in g}


def test_longest_text_then_smallest_id_stays(make_docs):
    for slots in (1 << 26, 128):  # a tiny filter sends every row to the grouped path
        got = {r[0]: tuple(r[1:]) for r in mark_copies(make_docs(ROWS), slots).collect()}
        assert got == expected(ROWS)


def test_dropping_keeps_all_columns(make_docs):
    docs = make_docs(ROWS)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, v in expected(ROWS).items() if v[2])


def test_empty_table_repeated_rows_and_missing_ids(make_docs):
    assert mark_copies(make_docs([(1, "a")]).limit(0)).count() == 0
    rows = mark_copies(make_docs([(1, "a"), (1, "a"), (None, "a"), (None, "b")])).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["kept"]) for r in rows) == [
        (0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True)]
