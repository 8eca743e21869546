"""Toxicity by compression distance.

Two zstandard dictionaries hold what ordinary and what toxic texts are made of.
Each window of a document (a word with its blanks) is compressed with both, and the
bytes that the toxic one saves over the ordinary one speak for toxicity. How many
windows save much is judged against what a text of that length has by chance, so a
long text is no likelier to count as toxic than a short one. Weights calibrated on
labelled texts turn this into a probability.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.common import bound_batches, text_of
from tollgate.llm.training import labelled_sample, logistic_fit

#: Labelled texts to learn from, at most.
TOXIC_TEXTS = 3000
ORDINARY_TEXTS = 6000
#: Longer words are cut into windows of this many bytes that overlap by half.
WINDOW = 48
#: Savings in bytes from which windows are counted, one count each.
LEVELS = (4, 6, 8, 10, 13)
#: How far a count may stand out, in standard deviations.
_MOST = 6
#: How much the rate of chance savings differs between ordinary texts.
_VARIATION = 0.3
#: Letters before a place that its code depends on.
_CONTEXT = 4
#: Bytes that a zstandard frame adds to what it holds.
_FRAME = 9
_REMEMBERED = 300_000


def windows_of(text: bytes) -> list[bytes]:
    """The text's words in lower case; longer ones as overlapping pieces."""
    words = text.lower().split()
    if len(max(words, key=len, default=b"")) <= WINDOW:
        return words
    return [part for w in words for part in (
        [w] if len(w) <= WINDOW else [w[a : a + WINDOW] for a in range(0, len(w) - WINDOW // 2, WINDOW // 2)])]


def _coded(words: list[bytes]) -> list[bytes]:
    """Each word between blanks, with two bytes per letter that depend on the letters before it.

    So a match of three places means that seven letters are equal, or the word's
    start: syllables that all words share save nothing, and letters do not
    compress without a dictionary.
    """
    gap = bytes(_CONTEXT)
    blocks = [b" " + w + b" " for w in words]
    letters = np.frombuffer(gap + gap.join(blocks), dtype=np.uint8).astype(np.uint64) + 1
    codes = np.zeros(len(letters) - _CONTEXT, dtype=np.uint64)
    for back in range(_CONTEXT + 1):
        codes = codes * 1_000_003 + letters[back : len(letters) - _CONTEXT + back]
    codes = (codes * 2_654_435_761 >> 17).astype("<u2").tobytes()
    out, start = [], 0
    for block in blocks:
        out.append(codes[2 * start : 2 * (start + len(block))])
        start += len(block) + _CONTEXT
    return out


@dataclass
class ToxicityModel:
    """Both dictionaries, how often ordinary windows reach each level, and the
    calibrated weights; small enough for a task."""

    ordinary: bytes
    toxic: bytes
    rates: list[float]
    weights: list[float]

    def scorer(self) -> Scorer:
        return Scorer(self)


class Scorer:
    """Scores texts with one model and remembers the savings of frequent windows."""

    def __init__(self, model: ToxicityModel):
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=17, chain_log=17, min_match=6, strategy=zstandard.STRATEGY_DFAST,
            write_checksum=False, write_content_size=False, write_dict_id=False)
        self.compressors = []
        for content in (model.ordinary, model.toxic):
            trained = zstandard.ZstdCompressionDict(content or b" " * 16, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=trained, compression_params=settings))
        self.rates, self.weights = np.array(model.rates), np.array(model.weights)
        self.savings: dict[bytes, int] = {}

    def measure(self, windows: list[bytes]) -> None:
        blocks = _coded(windows)
        ordinary, toxic = (c.multi_compress_to_buffer(blocks, threads=1) for c in self.compressors)
        # A window that a dictionary does not fit counts with its plain length.
        for i, window in enumerate(windows):
            plain = len(blocks[i]) + _FRAME
            self.savings[window] = min(len(ordinary[i]), plain) - min(len(toxic[i]), plain)

    def counts(self, texts: Iterable[bytes]) -> np.ndarray:
        """Different windows of each text, and how many of them reach each level."""
        out = []
        for text in texts:
            windows = set(windows_of(text))
            if len(self.savings) > _REMEMBERED:
                self.savings.clear()
            if fresh := [w for w in windows if w not in self.savings]:
                self.measure(fresh)
            high = [s for s in map(self.savings.__getitem__, windows) if s >= LEVELS[0]]
            out.append((len(windows), *[sum(s >= level for s in high) for level in LEVELS]))
        return np.array(out, dtype=float).reshape(-1, 1 + len(LEVELS))

    def features(self, counts: np.ndarray) -> np.ndarray:
        """How far each count lies above what chance gives a text of that length."""
        expected = counts[:, :1] * self.rates
        spread = np.sqrt(expected + 0.3 + (_VARIATION * expected) ** 2)
        return np.clip((counts[:, 1:] - expected) / spread, -_MOST, _MOST)

    def score(self, texts: list[bytes]) -> np.ndarray:
        x = np.column_stack([self.features(self.counts(texts)), np.ones(len(texts))])
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def train(sample: list[tuple[bytes, int]], size: int = 32_768) -> ToxicityModel:
    """Build both dictionaries, of at most ``size`` letters, from three quarters of the sample and calibrate on the rest.

    The toxic dictionary holds the words that toxic texts have far more often,
    the ordinary one the most frequent other words; frequent words come last,
    where matches cost least. Joined texts among the ordinary ones teach what
    long texts have by chance. Without both labels in the sample every score is
    the share of toxic texts.
    """
    toxic, ordinary = [t for t, y in sample if y], [t for t, y in sample if not y]
    if len(toxic) < 6 or len(ordinary) < 6:
        share = (len(toxic) + 0.01) / (len(sample) + 1)
        return ToxicityModel(b"", b"", [1.0] * len(LEVELS), [0.0] * len(LEVELS) + [float(np.log(share / (1 - share)))])
    learn = [toxic[: 3 * len(toxic) // 4], ordinary[: 3 * len(ordinary) // 4]]
    used, common = (Counter(w for t in texts for w in set(windows_of(t))) for texts in learn)
    # Copies of one text repeat its words after the same neighbours; those count once.
    pairs = {pair for t in learn[0] for words in [windows_of(t)] for pair in zip([b"", *words], words)}
    neighbours = Counter(word for _, word in pairs)
    least, rate = max(3, len(learn[0]) // 60), len(learn[0]) / len(learn[1])
    telling = {w: n for w in used if (n := min(used[w], neighbours[w])) >= least and n > 20 * rate * (common[w] + 0.5)}
    frequent = {w: n for w, n in common.most_common(size // 4) if w not in telling}
    toxic_words, ordinary_words = (
        b"".join(_coded(sorted(words, key=lambda w: (words[w], w))))[-2 * size :] for words in (telling, frequent))
    model = ToxicityModel(ordinary_words, toxic_words, [1.0] * len(LEVELS), [0.0] * (len(LEVELS) + 1))

    scorer, draw = model.scorer(), random.Random(1)
    others = ordinary[len(learn[1]) :]
    joined = (b"\n".join(draw.choices(others, k=k)) for k in (5, 20, 80) for _ in range(60))
    positive, negative = scorer.counts(toxic[len(learn[0]) :]), np.vstack([scorer.counts(others), scorer.counts(joined)])
    windows, *reached = negative.sum(axis=0)
    scorer.rates = np.array([(n + 0.1) / (windows + 1) for n in reached])
    truth = np.repeat([1.0, 0.0], [len(positive), len(negative)])
    model.rates = scorer.rates.tolist()
    model.weights = logistic_fit(scorer.features(np.vstack([positive, negative])), truth).tolist()
    return model


def fit(docs: DataFrame, labels: DataFrame, allowed: Column | None = None) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic``) of ``docs``; see ``labelled_sample`` for the bounds."""
    return train(labelled_sample(docs, labels, "toxic", TOXIC_TEXTS, ORDINARY_TEXTS, allowed))


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``docs`` with all columns and the probability of toxicity as ``name``.

    Whole texts are scored; a null or empty text has no window and gets the
    score of a text without any saving.
    """
    bound_batches(docs.sparkSession)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = model.scorer()
        for texts in batches:
            yield pd.Series(scorer.score(texts.tolist()))

    return docs.withColumn(name, score(text_of().cast("binary")))
