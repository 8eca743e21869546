"""Byte-pair encoding by backtracking over longest matches, and decoding.

An Aho-Corasick automaton over the vocabulary lists every token that starts at
each place of a word. The encoder takes the longest one and goes on, as long as
each pair of neighbours is one that the merges would leave apart; otherwise it
takes the next shorter token or steps back. Places already found to lead
nowhere are remembered, so the time is linear in the word, and the result
equals that of applying the merges in order.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.common import bound_batches, text_of

#: Stands for the end-of-word mark inside the automaton: a private character
#: that byte-level text never holds.
_END = "\ue000"
#: Words whose tokens are remembered per Python worker; as many earlier ones stay at hand.
_REMEMBERED = 300_000
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[{1}]+|[{2}]|[^{0}{1}{2}]+"
_WORD = regex.compile(_SPLIT.format(_SPACE, r"\p{L}", r"\p{N}"))
#: The same for texts of Latin letters, where the plain engine can do it, much faster.
_LATIN_WORD = re.compile(_SPLIT.format(_SPACE, "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾"))
_BEYOND_LATIN = re.compile("[^\0-ɏ]")


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte: itself where it prints, else the next from 256 on."""
    printing = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in printing else next(others)) for b in range(256)}


class WordBPE:
    """A vocabulary with merges, for encoding words and decoding ids."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.letters = _byte_letters()
        inner = lambda t: t[: -len(self.suffix)] + _END if t.endswith(self.suffix) and t != self.suffix else t
        self.automaton = ahocorasick.Automaton()
        known = {inner(token): i for token, i in vocab.items()}
        # Of each token, its length and the longest token that it starts with.
        self.length, self.shorter = [0] * (max(vocab.values()) + 1), [-1] * (max(vocab.values()) + 1)
        for token, i in known.items():
            self.automaton.add_word(token, (i, len(token)))
            self.length[i] = len(token)
            self.shorter[i] = next((known[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in known), -1)
        self.automaton.make_automaton()
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.length))]
        # Merges in order of rank: what each pair makes, and what each token was made of.
        self.rank, self.halves = {}, {}
        for r, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            pair = vocab[a], vocab[b]
            self.rank[pair] = r
            self.halves.setdefault(vocab[a + b], (pair, r))
        self._apart: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        # Decoding: the text of each id followed by a blank, in one buffer with offsets.
        texts = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        pieces = [(texts[i] + " ").encode() if i in texts else b"" for i in range(max(texts) + 1)]
        self.offsets = np.cumsum([0, *map(len, pieces)])
        self.buffer = np.frombuffer(b"".join(pieces), dtype=np.uint8)

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging in order of rank leaves ``left`` and ``right`` as two tokens.

        Undoes the latest merge on either side of the border, step by step: a
        pair across the border that merges earlier than the pieces around it
        were made would have been taken first.
        """
        known = self._apart.get((left, right))
        if known is not None:
            return known
        a, b, limit, result = left, right, len(self.rank), None
        while result is None:
            crossing = self.rank.get((a, b))
            if crossing is not None and crossing < limit:
                result = False
                break
            made_a, made_b = self.halves.get(a), self.halves.get(b)
            if made_a is None and made_b is None:
                result = True
            # Of equal ranks the left pair merges first, so a piece on the right made by the same rank came later.
            elif made_b is None or made_a is not None and made_a[1] > made_b[1]:
                a, limit = made_a[0][1], made_a[1]
            else:
                b, limit = made_b[0][0], made_b[1] + 1
        if len(self._apart) > 4 * _REMEMBERED:
            self._apart.clear()
        self._apart[(left, right)] = result
        return result

    def encode_word(self, letters: str) -> list[int]:
        """Token ids of one word, given as byte letters with the end mark."""
        size, length, shorter, known = len(letters), self.length, self.shorter, self._apart
        longest = [-1] * (size + 1)
        for end, (i, n) in self.automaton.iter(letters):
            longest[end + 1 - n] = i  # a place's shorter tokens come first
        dead = bytearray(size + 1)
        tokens: list[int] = []
        place, last, i = 0, -1, longest[0]
        while place < size:
            while i >= 0:
                after = place + length[i]
                if not dead[after]:
                    apart = last < 0 or known.get((last, i))
                    if apart or apart is None and self.stay_apart(last, i):
                        break
                i = shorter[i]
            if i >= 0:
                tokens.append(i)
                place, last, i = after, i, longest[after]
            elif tokens:
                dead[place] = 1
                undone = tokens.pop()
                place -= length[undone]
                last, i = tokens[-1] if tokens else -1, shorter[undone]
            else:
                raise ValueError("the vocabulary lacks a single byte")
        return tokens

    def _ids_of(self, word: str) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            letters = word.encode().decode("latin-1").translate(self.letters) + _END
            ids = b"".join([self.packed[i] for i in self.encode_word(letters)])
        if len(self.words) >= _REMEMBERED:  # words still in use come back from here
            self.earlier, self.words = self.words, {}
        if len(word) < 64:
            self.words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        out, known = [], self.words
        parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text) if any(
            s in text for s in self.special) else [text]
        for part in parts:
            if part in self.special:
                out.append(np.array([self.special[part]], dtype="<u4").tobytes())
                continue
            # Letter by letter, capital sigma has one lower-case form.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            words = (_WORD if _BEYOND_LATIN.search(part) else _LATIN_WORD).findall(part)
            out.extend([known.get(w) or self._ids_of(w) for w in words])
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens' text joined with blanks, read from the offset table."""
        tokens = np.frombuffer(ids, dtype="<u4")
        starts, sizes = self.offsets[tokens], self.offsets[tokens + 1] - self.offsets[tokens]
        # The place in the buffer of every byte of the text: a token's start plus the bytes since then.
        before = np.cumsum(sizes) - sizes
        places = np.repeat(starts - before, sizes) + np.arange(sizes.sum())
        return self.buffer[places].tobytes()[:-1].decode()


@lru_cache(maxsize=2)
def load(spec: str) -> WordBPE:
    """The tokenizer of a JSON description, built once per Python worker."""
    return WordBPE(json.loads(spec))


def encode_column(text: Column, spec) -> Column:
    """Ids of a text column as binary; ``spec`` is a broadcast JSON description."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = load(spec.value)
        for texts in batches:
            yield texts.map(bpe.encode)

    return encode(text)


def decode_column(ids: Column, spec) -> Column:
    """Text of a binary column of ids."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = load(spec.value)
        for series in batches:
            yield series.map(bpe.decode)

    return decode(ids)


def tokenize(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every whole text and decode it again.

    ``tokenizer`` is the path of a tokenizer description. Returns one row per
    input row: ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned
    32-bit integers) and ``decoded``. Null and empty texts have no tokens and
    decode to the empty text; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    ids = docs.select("doc_id", encode_column(text_of(), spec).alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                      decode_column(F.col("ids"), spec).alias("decoded"))
