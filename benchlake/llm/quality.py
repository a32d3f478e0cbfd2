"""Text quality by a small convolutional network over bytes, written in numpy.

Filters look at WIDTH successive bytes. Each text is covered to its end by overlapping chunks; a
filter's answer for a chunk is its largest one in it, and the means of those answers over all chunks
give the document's probability through one logistic unit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from benchlake.llm.labelled import Sample
from benchlake.llm.text_bytes import text_blocks

WIDTH = 4
CELL = 64  # bytes; a chunk is CELLS cells long and shares its last cell with the next chunk
CELLS = 4
BLOCK = 128 << 10


@dataclass
class _Layout:
    """Texts padded with zero bytes to whole cells, and the cells of each chunk."""

    padded: np.ndarray
    chunks: np.ndarray  # cell numbers, CELLS for each chunk (the last repeats at a text's end)
    rows: np.ndarray  # row of each chunk
    counts: np.ndarray  # chunks of each row


def _layout(data: np.ndarray, offsets: np.ndarray) -> _Layout:
    lengths = np.diff(offsets)
    cells = np.maximum(1, -(-lengths // CELL))
    first = np.cumsum(cells) - cells
    padded = np.zeros(int(cells.sum()) * CELL + WIDTH, np.uint8)
    padded[np.arange(len(data)) + np.repeat(first * CELL - offsets[:-1], lengths)] = data
    counts = np.maximum(1, -(-(cells - 1) // (CELLS - 1)))
    rows = np.repeat(np.arange(len(cells)), counts)
    at = (np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)) * (CELLS - 1)
    chunks = first[rows][:, None] + np.minimum(at[:, None] + np.arange(CELLS), cells[rows][:, None] - 1)
    return _Layout(padded, chunks, rows, counts)


@dataclass
class QualityModel:
    filters: np.ndarray  # WIDTH x 256 x number of filters
    offsets: np.ndarray
    out: np.ndarray
    bias: float

    def answers(self, padded: np.ndarray) -> np.ndarray:
        n = len(padded) - WIDTH
        got = self.filters[0][padded[:n]]
        for k in range(1, WIDTH):
            got += self.filters[k][padded[k : n + k]]
        return got.reshape(-1, CELL, got.shape[1])

    def pooled(self, x: _Layout) -> np.ndarray:
        cells = self.answers(x.padded).max(1)
        chunks = np.maximum(cells[x.chunks].max(1) + self.offsets, 0)
        return np.add.reduceat(chunks, np.cumsum(x.counts) - x.counts) / x.counts[:, None]

    def score(self, texts: pa.Array) -> np.ndarray:
        logits = [self.pooled(_layout(data, offsets)) @ self.out + self.bias for _, data, offsets in text_blocks(texts, BLOCK)]
        return 1 / (1 + np.exp(-np.concatenate(logits).astype(float))) if logits else np.zeros(0)


def train_quality(sample: Sample, filters: int = 12, rounds: int = 4, batch: int = 32, rate: float = 0.01, seed: int = 7) -> QualityModel:
    """Fit the network to the labels by Adam; without labels of both classes it says the only one."""
    rng = np.random.default_rng(seed)
    p = [rng.normal(0, 0.1, (WIDTH, 256, filters)).astype(np.float32), np.zeros(filters, np.float32), rng.normal(0, 0.3, filters).astype(np.float32), np.zeros(1, np.float32)]
    if len(set(sample.labels.tolist())) < 2:
        return QualityModel(p[0], p[1], p[2] * 0, 4.0 if sample.labels.any() else -4.0)
    moments = [(np.zeros_like(a), np.zeros_like(a)) for a in p]
    texts = sample.texts.cast(pa.large_string())
    step = 0
    for _ in range(rounds):
        order = rng.permutation(len(texts))
        for low in range(0, len(order), batch):
            picked = order[low : low + batch]
            grads = [np.zeros_like(a) for a in p]
            model, y, weight = QualityModel(*p[:3], float(p[3][0])), sample.labels[picked], sample.weights[picked] / len(picked)
            for row, data, offsets in text_blocks(texts.take(pa.array(picked)), BLOCK):
                x = _layout(data, offsets)
                answers = model.answers(x.padded)
                where = answers.argmax(1)
                cells = np.take_along_axis(answers, where[:, None], 1)[:, 0]
                best = cells[x.chunks].argmax(1)
                cell = np.take_along_axis(x.chunks, best, 1)
                unit = np.arange(filters)
                chunks = np.maximum(cells[cell, unit] + model.offsets, 0)
                features = np.add.reduceat(chunks, np.cumsum(x.counts) - x.counts) / x.counts[:, None]
                rows = slice(row, row + len(x.counts))
                error = (1 / (1 + np.exp(-(features @ model.out + model.bias))) - y[rows]) * weight[rows]
                grads[2] += error @ features
                grads[3] += error.sum()
                back = (error / x.counts)[x.rows][:, None] * model.out * (chunks > 0)
                grads[1] += back.sum(0)
                at = cell * CELL + where[cell, unit]
                for k in range(WIDTH):
                    grads[0][k] += np.bincount((x.padded[at + k].astype(np.int64) * filters + unit).ravel(), back.ravel(), 256 * filters).reshape(256, filters)
            step += 1
            for a, g, (m, v) in zip(p, grads, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                a -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return QualityModel(*p[:3], float(p[3][0]))


def quality(text: Column, model: QualityModel) -> Column:
    """Probability (0 to 1) that a text has label 1. A null text counts as an empty one."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return scored.asNondeterministic()(text)
