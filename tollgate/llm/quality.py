"""Text quality by a small convolutional network over bytes.

Each byte becomes a few planes: its kind (blank, lower or upper case, digit,
punctuation, other), a constant, and an echo that tells how well the bytes
before it repeat an earlier stretch. Learned filters slide over the planes, and
their activity is averaged in overlapping chunks that cover the whole document.
The highest value of each filter over all chunks is combined into one
probability. Everything is plain numpy, forward and backward.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.common import bound_batches, text_of
from tollgate.llm.training import labelled_sample

#: Labelled texts to learn from, at most, of each label.
TEXTS_PER_LABEL = 1500
#: Bytes under a filter, filters, bytes between two places of a filter.
WIDTH, FILTERS, STRIDE = 6, 12, 2
#: A chunk is CHUNK blocks of BLOCK bytes and starts at every block.
BLOCK, CHUNK = 128, 2
#: Distances at which an echo is looked for, and bytes it must last to count fully.
LAGS, LASTS = range(2, 25), 16
#: Bytes that go through the filters at once.
_AT_ONCE = 1 << 19


def _planes() -> np.ndarray:
    table = np.zeros((256, 8), dtype=np.float32)
    for b in range(1, 256):
        c = chr(b)
        kind = (0 if c in " \t\r\n" else 1 if "a" <= c <= "z" else 2 if "A" <= c <= "Z" else 3 if c.isdigit() and b < 128
                else 4 if b < 128 else 5)
        table[b, kind] = 1
        table[b, 6] = 1
    return table


_PLANES = _planes()


def _echo(data: np.ndarray) -> np.ndarray:
    """Share of the last ``LASTS`` bytes that equal those a fixed distance before, at the best distance."""
    best = np.zeros(len(data), dtype=np.uint8)
    for lag in LAGS:
        same = np.zeros(len(data), dtype=np.uint8)
        np.equal(data[lag:], data[:-lag], out=same[lag:].view(bool)) if len(data) > lag else None
        step = 1
        while step < LASTS:
            same[step:] = same[step:] + same[:-step]
            step *= 2
        np.maximum(best, same, out=best)
    return best


def _layout(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts one after the other, each filled up to whole blocks with zeros."""
    blocks = np.array([max(1, -(-len(t) // BLOCK)) for t in texts])
    data = np.zeros(int(blocks.sum()) * BLOCK + WIDTH, dtype=np.uint8)
    starts = np.concatenate([[0], np.cumsum(blocks)[:-1]])
    for text, start in zip(texts, starts.tolist()):
        data[start * BLOCK : start * BLOCK + len(text)] = np.frombuffer(text, dtype=np.uint8)
    return data, starts, blocks


def _patches(data: np.ndarray) -> np.ndarray:
    """What lies under a filter at each of its places."""
    planes = _PLANES[data]
    echo = _echo(data)
    planes[:, 7] = np.where(data > 0, np.maximum(echo.astype(np.float32) / LASTS - 0.5, 0) * 2, 0)
    view = np.lib.stride_tricks.sliding_window_view(planes, WIDTH, axis=0)[: len(data) - WIDTH : STRIDE]
    return np.ascontiguousarray(view).reshape(len(view), -1)


@dataclass
class QualityModel:
    filters: np.ndarray
    weights: np.ndarray
    constant: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is good."""
        out, group, size = [], [], 0
        for text in [*texts, None]:
            if group and (text is None or size + len(text) > _AT_ONCE):
                out.append(self._score(group))
                group, size = [], 0
            if text is not None:
                group.append(text)
                size += len(text) + BLOCK
        return np.concatenate(out) if out else np.zeros(0)

    def _score(self, texts: list[bytes]) -> np.ndarray:
        data, starts, blocks = _layout(texts)
        sums = np.zeros((len(data) // BLOCK, FILTERS), dtype=np.float32)
        step = _AT_ONCE // BLOCK
        for a in range(0, len(sums), step):  # a single long text is taken in parts
            b = min(len(sums), a + step)
            patches = _patches(data[a * BLOCK : b * BLOCK + WIDTH])
            sums[a:b] = np.maximum(patches @ self.filters, 0).reshape(b - a, -1, FILTERS).sum(axis=1)
        pooled, _ = _pool(sums, data, starts, blocks)
        return 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.constant, -30, 30)))


def _pool(sums: np.ndarray, data: np.ndarray, starts: np.ndarray, blocks: np.ndarray):
    """Highest chunk average of each filter and text, and the chunk where it is."""
    size = np.count_nonzero(data[: len(sums) * BLOCK].reshape(len(sums), BLOCK), axis=1).astype(np.float32)
    last = np.repeat(starts + blocks, blocks)
    total, count = sums.copy(), size.copy()
    for k in range(1, CHUNK):
        inside = np.flatnonzero(np.arange(len(sums)) + k < last)
        total[inside] += sums[inside + k]
        count[inside] += size[inside + k]
    # The last chunk of a longer text would be a short rest that the one before covers.
    whole = (np.arange(len(sums)) + CHUNK <= last) | (np.arange(len(sums)) == np.repeat(starts, blocks))
    average = np.where(whole[:, None], total / np.maximum(count, 32)[:, None] * STRIDE, -1)
    pooled = np.maximum.reduceat(average, starts, axis=0)
    return pooled, (average, count)


def train(sample: list[tuple[bytes, int]], rounds: int = 60, seed: int = 3) -> QualityModel:
    """Fit filters and weights by gradient descent (Adam) on a balanced loss.

    Every round sees a random stretch of up to two kilobytes of each text of a
    batch. Without both labels in the sample every score is one half.
    """
    random = np.random.default_rng(seed)
    filters = random.normal(0, 0.3, (8 * WIDTH, FILTERS)).astype(np.float32)
    weights, constant = random.normal(0, 0.3, FILTERS).astype(np.float32), np.zeros(1, dtype=np.float32)
    labels = np.array([y for _, y in sample], dtype=np.float32)
    if len(set(labels.tolist())) < 2:
        return QualityModel(filters, weights * 0, 0.0)
    share = np.where(labels > 0, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    values = [filters, weights, constant]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    batch, step = 128, 0
    for _ in range(rounds):
        chosen = random.permutation(len(sample))[: 4 * batch]
        for part in np.array_split(chosen, max(1, len(chosen) // batch)):
            texts = []
            for i in part.tolist():
                text = sample[i][0]
                # Junk can stand anywhere, so a text that is not good is seen whole as far as possible.
                most = 2048 if labels[i] else 8192
                at = int(random.integers(0, max(1, len(text) - most)))
                texts.append(text[at : at + most])
            data, starts, blocks = _layout(texts)
            patches = _patches(data)
            active = np.maximum(patches @ filters, 0)
            sums = active.reshape(len(data) // BLOCK, -1, FILTERS).sum(axis=1)
            pooled, (average, count) = _pool(sums, data, starts, blocks)
            p = 1 / (1 + np.exp(-np.clip(pooled @ weights + constant, -30, 30)))
            error = (p - labels[part]) * share[part] / len(part)
            # The gradient reaches the blocks of the chunk that gave each maximum.
            chunk = np.zeros_like(sums)
            back = error[:, None] * weights[None, :]
            for n, (a, size) in enumerate(zip(starts.tolist(), blocks.tolist())):
                top = a + average[a : a + size].argmax(axis=0)
                for k in range(CHUNK):
                    ok = top + k < a + size
                    np.add.at(chunk, ((top + k)[ok], np.flatnonzero(ok)),
                              (back[n] / np.maximum(count[top], 32) * STRIDE)[ok])
            rows = np.flatnonzero(chunk.any(axis=1))
            per = BLOCK // STRIDE
            places = (rows[:, None] * per + np.arange(per)).ravel()
            flow = np.repeat(chunk[rows], per, axis=0) * (active[places] > 0)
            slopes = [patches[places].T @ flow, pooled.T @ error + 1e-4 * weights, np.array([error.sum()])]
            step += 1
            for value, slope, (m, v) in zip(values, slopes, moments):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                value -= 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return QualityModel(filters, weights, float(constant[0]))


def fit(docs: DataFrame, labels: DataFrame, allowed: Column | None = None) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality``) of ``docs``; see ``labelled_sample`` for the bounds."""
    return train(labelled_sample(docs, labels, "quality", TEXTS_PER_LABEL, TEXTS_PER_LABEL, allowed))


def with_quality(docs: DataFrame, model: QualityModel, name: str = "quality_score") -> DataFrame:
    """``docs`` with all columns and the probability of good quality as ``name``.

    Whole texts are scored. A null or empty text activates no filter and gets
    the network's constant.
    """
    bound_batches(docs.sparkSession)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts.tolist()), dtype="float64")

    return docs.withColumn(name, score(text_of().cast("binary")))
