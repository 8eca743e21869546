"""Benchmark decontamination: find benchmark items inside documents.

Words are the symbols. The CGK embedding walks along a window and, at each
step, writes down the current word and moves on only if a random bit of that
word says so. Two windows at a small edit distance soon walk in step again, so
their embeddings differ in few places: edit distance becomes Hamming distance,
and sampling a few places of the embedding works as a locality-sensitive hash.

Windows start at every word of every document and at several words of every
item. Each repetition draws new random bits and sampled places. A window is
given up at the first sampled word that no item has there, which changes no
result and leaves few windows after the first steps. Windows that agree with an
item in all places of some repetition are verified by exact edit distance.

Short items have too few windows for that. They are cut into runs of words, one
more than the edits they may have, so one run always stands unchanged in a copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.common import bound_batches, text_of

#: Shares of an item's words that may be inserted, deleted or replaced.
MAX_EDITS = 0.2
#: Independent embeddings, and places sampled from each. With these, tests find
#: over 0.95 of passages with a tenth of their words changed.
REPETITIONS = 4
SAMPLES = 4
#: Steps of the walk from which the places are drawn, and how many words apart
#: an item's windows start.
STEPS = 16
STRIDE = 4
#: Items with fewer words are also searched for by their unchanged runs of words.
SHORT = 32
#: Items with fewer words are too short to tell a leak from chance.
MIN_WORDS = 5
#: Item text that one pass over the documents takes to the executors. A larger
#: benchmark is split into blocks, each matched against all documents.
BLOCK_BYTES = 32 << 20


def words_of(text: bytes) -> list[bytes]:
    return text.lower().split()


@dataclass
class Walk:
    """One repetition: which words advance the walk at each step, and the sampled steps."""

    advance: np.ndarray
    samples: list[int]

    def keys(self, words: np.ndarray, starts: np.ndarray, allowed: list[np.ndarray] | None = None):
        """The windows left, their keys, and all windows' keys after each sampled place.

        ``allowed`` marks the low bits of the items' keys after each place; a
        window without a marked key is given up there.
        """
        place, key, seen = starts, np.zeros(len(starts), dtype=np.int64), words[starts]
        prefixes, sample = [], 0
        for step in range(self.samples[-1] + 1):
            if step == self.samples[sample]:
                key = (key ^ seen) * _ODD
                key ^= (key >> 29) & _LOW
                if allowed is None:
                    prefixes.append(key)
                else:
                    marks = allowed[sample]
                    keep = np.flatnonzero(marks[key & (len(marks) - 1)])
                    starts, place, key, seen = starts[keep], place[keep], key[keep], seen[keep]
                sample += 1
            place = place + self.advance[step][seen]
            seen = words[place]
        return starts, key, prefixes


_ODD, _LOW = np.int64(0x2545F4914F6CDD1D), np.int64((1 << 34) - 1)


def _marks(keys: np.ndarray) -> np.ndarray:
    """The low bits of ``keys``, marked in an array of 64 to 128 places per
    different key (a power of two), so few other keys meet a mark by chance."""
    marks = np.zeros(1 << min(22, 6 + len(np.unique(keys)).bit_length()), dtype=bool)
    marks[keys & (len(marks) - 1)] = True
    return marks


class ItemIndex:
    """The items' embeddings, for matching windows of documents."""

    def __init__(self, items: list[tuple[int, bytes]], seed: int = 7):
        self.vocabulary: dict[bytes, int] = {}
        self.items = []
        for item, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            if len(words) >= MIN_WORDS:
                self.items.append((item, np.array(words, dtype=np.int64)))
        self.places = [_places(words) for _, words in self.items]
        self.size = len(self.vocabulary) + 1
        random = np.random.default_rng(seed)
        # Blanks after each item keep walks inside it; no document window matches past its end by chance alone.
        flat, self.owners, starts, at = [], [], [], 0
        for n, (_, words) in enumerate(self.items):
            flat += [words, np.zeros(STEPS + 1, dtype=np.int64)]
            for offset in range(0, max(1, len(words) - STEPS // 2), STRIDE):
                starts.append(at + offset)
                self.owners.append((n, offset))
            at += len(words) + STEPS + 1
        # Every repetition samples the first word of its windows.
        self.first = np.zeros(self.size, dtype=bool)
        self.first[np.concatenate(flat)[starts] if flat else []] = True
        self.walks = []
        self._add_runs()
        for _ in range(REPETITIONS if self.items else 0):
            samples = [0, *sorted(random.choice(np.arange(2, STEPS), SAMPLES - 1, replace=False).tolist())]
            walk = Walk(random.integers(0, 2, (STEPS, self.size)), samples)
            _, keys, prefixes = walk.keys(np.concatenate(flat), np.array(starts))
            self._add(walk, keys, prefixes, self.owners)

    def _add(self, walk: Walk, keys: np.ndarray, prefixes: list[np.ndarray], owners: list[tuple[int, int]]) -> None:
        order = np.argsort(keys, kind="stable")
        self.walks.append((walk, [_marks(p) for p in prefixes], keys[order], [owners[i] for i in order.tolist()]))

    def _add_runs(self) -> None:
        """Cut short items into one run of words more than they may have edits.

        An edit touches one run at most, so one of them stands unchanged. A run
        is a walk that moves on at every step and samples all of them.
        """
        runs: dict[int, list[tuple[int, int]]] = {}
        for n, (_, words) in enumerate(self.items):
            if len(words) < SHORT:
                cuts = np.linspace(0, len(words), int(MAX_EDITS * len(words)) + 2).astype(int).tolist()
                for low, high in zip(cuts, cuts[1:]):
                    runs.setdefault(high - low, []).append((n, low))
        for length, owners in sorted(runs.items()):
            words = np.stack([self.items[n][1][low : low + length] for n, low in owners])
            self.first[words[:, 0]] = True
            walk = Walk(np.ones((length, self.size), dtype=np.int64), list(range(length)))
            flat = np.append(words.ravel(), 0)
            _, keys, prefixes = walk.keys(flat, np.arange(len(owners)) * length)
            self._add(walk, keys, prefixes, owners)

    def find(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int, int]]:
        """Matches as (text, item, first word, words, edits); texts are scanned together."""
        if not self.items:
            return
        known = self.vocabulary.get
        parts, bounds, at = [], [], 0
        gap = np.zeros(STEPS + 1, dtype=np.int64)
        for text in texts:
            words = text.lower().split()
            parts += [np.fromiter([known(w, 0) for w in words], dtype=np.int64, count=len(words)), gap]
            bounds.append((at, at + len(words)))
            at += len(words) + len(gap)
        flat = np.concatenate(parts) if parts else gap
        windows = np.flatnonzero(self.first[flat])
        candidates: set[tuple[int, int]] = set()
        for walk, allowed, keys, owners in self.walks:
            starts, found, _ = walk.keys(flat, windows, allowed)
            low, high = np.searchsorted(keys, found), np.searchsorted(keys, found, side="right")
            for start, a, b in zip(starts.tolist(), low.tolist(), high.tolist()):
                candidates.update((item, start - offset) for item, offset in owners[a:b])
        yield from self._verified(flat, bounds, candidates)

    def _verified(self, flat: np.ndarray, bounds: list[tuple[int, int]], candidates: set[tuple[int, int]]):
        firsts = np.array([low for low, _ in bounds])
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        done: dict[tuple[int, int], int] = {}
        for item, start in sorted(candidates):
            words = self.items[item][1]
            slack = int(MAX_EDITS * len(words))
            text = int(np.searchsorted(firsts, max(start, 0) + slack, side="right")) - 1
            low, high = bounds[text]
            if start + len(words) + slack <= low or done.get((text, item), -1) >= start:
                continue
            begin, end = max(low, start - slack), min(high, start + len(words) + slack)
            region, places = flat[begin:end].tolist(), self.places[item]
            # Words without an edit stand in both.
            if sum(map(places.__contains__, region)) < len(words) - slack:
                continue
            edits, last = _closest(len(words), places, region)
            if edits <= slack:
                found = (edits, begin + last - len(words) + 1 - low, len(words))
                best[text, item] = min(best.get((text, item), found), found)
                # Other windows of the same place say nothing new.
                done[text, item] = begin + last - len(words) + 1 + slack
        for (text, item), (edits, first, length) in best.items():
            yield text, self.items[item][0], max(first, 0), length, edits


def _places(words: np.ndarray) -> dict[int, int]:
    """For each word of an item, the places where it stands, as bits."""
    places: dict[int, int] = {}
    for i, word in enumerate(words.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    return places


def _closest(length: int, places: dict[int, int], text: list[int]) -> tuple[int, int]:
    """Fewest edits from an item to any part of ``text``, and the part's last word.

    One column of the edit-distance table is kept as bits of two integers, one
    for steps up and one for steps down, so a word costs a few operations.
    """
    top, mask = 1 << (length - 1), (1 << length) - 1
    up, down, edits = mask, 0, length
    best = edits, -1
    for place, word in enumerate(text):
        same = places.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right, left = down | (~(diagonal | up) & mask), up & diagonal
        edits += bool(right & top) - bool(left & top)
        right, left = right << 1, left << 1
        up, down = (left | ~(diagonal | right)) & mask, right & diagonal & mask
        if edits < best[0]:
            best = edits, place
    return best


def _lower_bytes() -> Column:
    """The text in lower case, accented letters included, as UTF-8."""
    return F.lower(text_of()).cast("binary")


def _shared_blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark's items as (id, text), in blocks of bounded size."""
    items = benchmark.select("item_id", _lower_bytes().alias("text")).distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        yield benchmark.sparkSession.sparkContext.broadcast([(r["item_id"], bytes(r["text"])) for r in rows])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that stand in documents, whole and nearly unchanged.

    Takes ``doc_id`` and ``text`` of the documents, and ``item_id`` and
    ``text`` of the benchmark; other columns are ignored. Returns one row per
    input row of a document and item found in it: ``doc_id``, ``item_id``,
    ``first_word``, ``n_words`` and ``edits`` of its closest place. Upper and
    lower case and white space make no difference. Null and empty texts match
    nothing, and items of fewer than five words are not searched for.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select("doc_id", _lower_bytes().alias("text"))
    found = None
    for shared in _shared_blocks(benchmark):

        def scan(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            index = ItemIndex(shared.value)
            for batch in batches:
                ids = batch["doc_id"].tolist()
                rows = [(ids[text], *match) for text, *match in index.find(batch["text"].tolist())]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "first_word", "n_words", "edits"]).astype(
                    {"doc_id": "Int64", "item_id": "Int64"})

        part = texts.mapInPandas(scan, "doc_id bigint, item_id bigint, first_word int, n_words int, edits int")
        found = part if found is None else found.union(part)
    return found


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with all columns, without the documents that hold a benchmark item.

    Each row is judged by its own text, so missing and repeated ids do no harm.
    """
    bound_batches(docs.sparkSession)
    for shared in _shared_blocks(benchmark):
        docs = docs.where(~_leaks(shared))
    return docs


def _leaks(shared: Broadcast) -> Column:
    """Whether the row's text holds one of the items."""

    @F.pandas_udf("boolean")
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = ItemIndex(shared.value)
        for texts in batches:
            found = np.zeros(len(texts), dtype=bool)
            found[[text for text, *_ in index.find(texts.tolist())]] = True
            yield pd.Series(found)

    return leaks(_lower_bytes())
