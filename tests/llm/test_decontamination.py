import random

from tollgate.llm.decontamination import MAX_EDITS, ItemIndex, drop_leaking, find_leaks

RNG = random.Random(2)
# Words and items made up for the test.
WORDS = ["".join(RNG.choice("abcdefgh") for _ in range(RNG.randint(2, 8))) for _ in range(3000)] + ["the", "of", "and"] * 300
TEXT = lambda n: " ".join(RNG.choice(WORDS) for _ in range(n))
ITEMS = [TEXT(RNG.randint(15, 60)) for _ in range(60)]


def changed(text, share):
    words = text.split()
    for _ in range(int(len(words) * share)):
        at = RNG.randrange(len(words))
        words[at : at + RNG.choice([0, 1, 1])] = RNG.choice([[], ["new"], ["new"]])
    return " ".join(words)


def test_recall_of_changed_passages():
    index = ItemIndex([(i, t.encode()) for i, t in enumerate(ITEMS)])
    for share, least in ((0, 1.0), (0.1, 0.95)):
        texts = [f"{TEXT(80)} {changed(item, share)} {TEXT(80)}".encode() for item in ITEMS * 4]
        found = {(text, item) for text, item, *_ in index.find(texts)}
        right = {(n, n % len(ITEMS)) for n in range(len(texts))}
        assert len(found & right) >= least * len(right)
        assert not found - right


def test_short_items_are_always_found():
    items = [TEXT(n) for n in range(5, 16) for _ in range(20)]
    index = ItemIndex([(i, t.encode()) for i, t in enumerate(items)])
    for share in (0, MAX_EDITS):
        texts = [f"{TEXT(80)} {changed(item, share)} {TEXT(80)}".encode() for item in items]
        found = {(text, item) for text, item, *_ in index.find(texts)}
        assert found >= {(n, n) for n in range(len(items))}


def test_documents_with_odd_rows(spark, make_docs):
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*ITEMS[:5], None, "too short"])],
                                      "item_id long, text string, doc_id string")
    docs = make_docs([(1, TEXT(50)), (2, "A " + ITEMS[2].upper() + "\n"), (3, None), (4, ""), (None, ITEMS[3]),
                      (6, TEXT(20_000) + " " + ITEMS[0]), (7, "too short")])
    got = {(r["doc_id"], r["item_id"], r["edits"]) for r in find_leaks(docs, benchmark).collect()}
    assert got == {(2, 2, 0), (None, 3, 0), (6, 0, 0)}
    left = drop_leaking(docs, benchmark)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {1, 3, 4, 7}
    alike = make_docs([(None, ITEMS[3]), (None, "clean"), (8, ITEMS[1]), (8, "clean too")])
    assert {r["text"] for r in drop_leaking(alike, benchmark).collect()} == {"clean", "clean too"}
    assert find_leaks(docs, benchmark.limit(0)).count() == 0
    assert find_leaks(docs.limit(0), benchmark).count() == 0


def test_case_of_accented_letters_makes_no_difference(spark, make_docs):
    item = "où était la très grande forêt après l'été à côté"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = make_docs([(1, f"avant {item.upper()} fin"), (2, "ou etait la tres grande foret")])
    assert [(r["doc_id"], r["edits"]) for r in find_leaks(docs, benchmark).collect()] == [(1, 0)]
    assert [r["doc_id"] for r in drop_leaking(docs, benchmark).collect()] == [2]


def test_index_of_a_small_benchmark_is_small():
    index = ItemIndex([(i, t.encode()) for i, t in enumerate(ITEMS)])
    assert sum(marks.nbytes for _, allowed, *_ in index.walks for marks in allowed) < 4 << 20
