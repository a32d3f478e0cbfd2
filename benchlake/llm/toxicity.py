"""Toxicity of documents by multiple-instance learning on their sentences.

Labels say which documents are toxic, not where. Each sentence gets a probability from the words in
it, and a document is toxic if any sentence is: P = 1 - product(1 - p). That noisy-or is trained from
the document labels, and the trained sentence scores then show which sentences offend.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from benchlake.llm.labelled import Sample
from benchlake.llm.text_bytes import LOWER, span_hashes, text_blocks, word_spans

_NO_LETTER = np.ones(256, bool)
_NO_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[list(b".!?\n")] = True
STEMS = (5, 7)  # first bytes of a longer word that count as features beside the word
LONGEST_SENTENCE = 64  # words; longer runs without punctuation count as several sentences

RESULT = "struct<score: double, sentences: array<struct<start: int, text: string, score: double>>>"


@dataclass
class _Sentences:
    features: np.ndarray  # hashes of words and stems
    of: np.ndarray  # sentence of each feature
    spans: np.ndarray  # first and last byte of each sentence
    rows: np.ndarray  # first sentence of each row, and one more


def _sentences(data: np.ndarray, offsets: np.ndarray) -> _Sentences:
    starts, ends, rows = word_spans(data, offsets, _NO_LETTER)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return _Sentences(none.astype(np.uint64), none, none.reshape(0, 2), np.zeros(len(offsets), np.int64))
    word = np.arange(len(starts))
    stops = np.cumsum(_ENDS_SENTENCE[data])[starts]
    begins = np.ones(len(starts), bool)
    begins[1:] = stops[1:] != stops[:-1]
    begins[rows[rows < len(starts)]] = True
    first = np.flatnonzero(begins)
    within = word - np.repeat(first, np.diff(first, append=len(starts)))
    first = np.flatnonzero(begins | (within % LONGEST_SENTENCE == 0))
    last = np.append(first[1:], len(starts)) - 1
    sentence = np.repeat(np.arange(len(first)), last - first + 1)
    longer = [np.flatnonzero(ends - starts > n) for n in STEMS]
    of = np.concatenate([word, *longer])
    ends_of = np.concatenate([ends, *(starts[x] + n for x, n in zip(longer, STEMS, strict=True))])
    features = span_hashes(LOWER[data], starts[of], ends_of)
    return _Sentences(features, sentence[of], np.stack([starts[first], ends[last]], 1), np.searchsorted(first, rows))


@dataclass
class ToxicityModel:
    """Weights of the words and stems that matter (sorted by hash) and the bias of a sentence."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def sentence_logits(self, s: _Sentences) -> np.ndarray:
        if not len(self.features) or not len(s.features):
            return np.full(len(s.spans), self.bias)
        at = np.minimum(np.searchsorted(self.features, s.features), len(self.features) - 1)
        found = np.flatnonzero(self.features[at] == s.features)
        return self.bias + np.bincount(s.of[found], self.weights[at[found]], len(s.spans))

    def score(self, texts: pa.Array) -> pa.Array:
        scores, found = [], []
        for _, data, offsets in text_blocks(texts):
            s = _sentences(data, offsets)
            logits = self.sentence_logits(s)
            total = np.concatenate([[0.0], np.cumsum(np.logaddexp(0, logits))])
            scores.append(-np.expm1(-(total[s.rows[1:]] - total[s.rows[:-1]])))
            own: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
            for k in np.flatnonzero(logits >= 0).tolist():
                row = int(np.searchsorted(s.rows, k, "right")) - 1
                a, b = s.spans[k]
                before = int(((data[offsets[row] : a] & 0xC0) != 0x80).sum())
                own[row].append({"start": before, "text": data[a:b].tobytes().decode("utf-8", "replace"), "score": float(1 / (1 + np.exp(-logits[k])))})
            found += own
        kind = pa.list_(pa.struct([("start", pa.int32()), ("text", pa.string()), ("score", pa.float64())]))
        values = np.concatenate(scores) if scores else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(values), pa.array(found, kind)], ["score", "sentences"])


def train_toxicity(sample: Sample, steps: int = 200, rare: int = 8, sparsity: float = 2e-4, start: float = -9.0) -> ToxicityModel:
    """Fit the noisy-or of sentence probabilities to document labels by proximal gradient steps.

    Words and stems in fewer than `rare` documents get no weight; `sparsity` is the L1 penalty that keeps those
    that go with toxic documents by chance at zero. Without labels of both classes the model says 0.
    """
    parts = []
    for _, data, offsets in text_blocks(sample.texts):
        parts.append(_sentences(data, offsets))
    if not parts or len(set(sample.labels.tolist())) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -50.0)
    rows, sentence = [np.zeros(1, np.int64)], []
    for p in parts:
        sentence.append(p.of + rows[-1][-1])
        rows.append(p.rows[1:] + rows[-1][-1])
    sentence, rows = np.concatenate(sentence), np.concatenate(rows)
    doc_of = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    names, which = np.unique(np.concatenate([p.features for p in parts]), return_inverse=True)
    pairs = np.unique(which * len(rows) + doc_of[sentence])
    common = np.bincount(pairs // len(rows), minlength=len(names)) >= rare
    used = common[which]
    which, sentence, names = (np.cumsum(common) - 1)[which[used]], sentence[used], names[common]

    weights, bias, y = np.zeros(len(names)), start, sample.labels
    share = sample.weights / len(y)
    for penalty in (sparsity, 0.0):
        speed, bias_speed = np.zeros(len(names)), 0.0
        for step in range(1, steps + 1):
            z = bias + np.bincount(sentence, weights[which], len(doc_of))
            total = np.bincount(doc_of, np.logaddexp(0, z), len(y))
            slope = np.where(y == 1, -1 / np.maximum(np.expm1(np.minimum(total, 500)), 1e-6), 1.0) * share
            by_sentence = slope[doc_of] / (1 + np.exp(-z))
            g, g_bias = np.bincount(which, by_sentence[sentence], len(names)), by_sentence.sum()
            speed, bias_speed = 0.95 * speed + 0.05 * g * g, 0.95 * bias_speed + 0.05 * g_bias**2
            rate = 0.2 / np.sqrt(step) / (np.sqrt(speed) + 1e-5)
            weights = weights - rate * g
            weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * penalty, 0)
            bias -= 0.2 / np.sqrt(step) / (np.sqrt(bias_speed) + 1e-5) * g_bias
        # The second round fits the words that the first has left, without the penalty's pull to zero.
        kept = weights != 0
        used = kept[which]
        which, sentence = (np.cumsum(kept) - 1)[which[used]], sentence[used]
        names, weights = names[kept], weights[kept]
    return ToxicityModel(names, weights, float(bias))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct of the document's `score` (0 to 1) and its offending `sentences`.

    A sentence is listed if its own probability is at least one half, with its text, its first
    character's position and its score. A null text, or one without words, scores 0.
    """

    @F.arrow_udf(RESULT)
    def scored(texts: pa.Array) -> pa.Array:
        return model.score(texts)

    return scored.asNondeterministic()(text)  # so that a filter on the score doesn't compute it twice
