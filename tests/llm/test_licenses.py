import re

from pyspark.sql import functions as F

from tollgate.llm.licenses import PHRASES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Texts made up for the test.
TEXTS = ["Released Under the MIT-License, under the mit license", "cc by nc cc by nc", "", None, "MIT", "é under the mit",
         "Apache License, Version 2.0 " * 3, "word " * 30_000 + "CC BY NC"]


def test_phrases_match_a_plain_search(make_docs):
    got = {r["doc_id"]: r for r in scan_licenses(make_docs(TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = sorted((at, label) for label, phrase in PHRASES for at in range(len(words))
                        if words[at : at + len(phrase.split())] == phrase.split())
        assert got[i]["n_words"] == len(words)
        assert sorted((s["first_word"], s["label"]) for s in got[i]["spans"] if s["exact"]) == places


def test_notice_with_changed_words_is_found(make_docs):
    notice = ("Permission is hereby granted, free of charge, to any person getting a copy of this software and associated "
              "documentation files (the Software), to deal in the Software without any restriction")
    spans = scan_licenses(make_docs([notice, "free of charge to any person"])).orderBy("doc_id").collect()
    assert [s["label"] for s in spans[0]["spans"]] == ["mit"]
    assert not spans[1]["spans"]


def test_empty_table_and_repeated_ids(make_docs):
    docs = make_docs([(1, "cc by nc"), (1, "cc by nc"), (None, "cc by nc")])
    assert scan_licenses(docs.limit(0)).count() == 0
    assert scan_licenses(docs).where(F.size("spans") == 1).count() == 3
