import json
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tollgate.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def pair():
    with open(PATH, encoding="utf-8") as f:
        return bpe.WordBPE(json.load(f)), Tokenizer.from_file(PATH)


def check(pair, text):
    own, library = pair
    ids = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(own.encode(text), dtype="<u4").tolist() == ids
    assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=60) | st.text(alphabet="abehinorst '19<|>", max_size=60))
def test_equals_the_library(pair, text):
    check(pair, text)


def test_special_tokens_and_long_words(pair):
    for text in ["a<|endoftext|>b", "ΑΣ Σ", "it's 12½", "thesethose" * 3000, "a" * 5000, "é" + "é"]:
        check(pair, text)


def test_documents_with_odd_rows(make_docs):
    docs = make_docs([(1, "two words"), (2, None), (None, "")])
    got = {r["doc_id"]: (r["n_tokens"], r["decoded"]) for r in bpe.tokenize(docs, PATH).collect()}
    assert got == {1: (2, "two</w> words</w>"), 2: (0, ""), None: (0, "")}
    assert bpe.tokenize(docs.limit(0), PATH).count() == 0


def test_both_word_patterns_agree_on_latin_texts():
    every = "".join(map(chr, range(0x250)))
    texts = [every, *(f"a{c}1{c}{c}'s b{c}'{c}" for c in every)]
    assert not bpe._BEYOND_LATIN.search(every) and bpe._BEYOND_LATIN.search("\u0250")
    assert all(bpe._LATIN_WORD.findall(t) == bpe._WORD.findall(t) for t in texts)


def test_remembered_words_change_nothing(pair, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED", 3)
    for text in ("one two three four five one two six", "six five four three two one", "one seven one eight one nine"):
        check(pair, text)
