"""Likelihood of documents under a lattice of subwords.

The pieces of an existing subword vocabulary split a word in many ways. The probability of a word is
the sum over all of them, by a forward recursion in log space, and that of a document is the product
over its words and its end. The vocabulary's own scores are where the pieces' probabilities start;
expectation-maximisation over the different words of the whole training corpus fits them. A word that
the corpus has can also be one segment, as probable as it is frequent; the lattice of pieces as a whole
weighs as much as new words are expected to, going by the words seen once.

A word's lattice is computed once, however often the word occurs. Frequent words (at most WORDS_AT_HAND,
as each makes up more than that share of the corpus) are looked up inside the tasks; only occurrences of
rarer ones are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benchlake.llm.text_bytes import LOWER, SpanHasher, text_blocks, word_spans
from benchlake.workspace import reliable_checkpoint

WORDS_AT_HAND = 1 << 20
BLOCK = 4 << 20
LATTICE_BLOCK = 256 << 10
FEW_WORDS = 50  # no more words than these go on one by one, as that is faster than a numpy call for each byte
NONE = -1e30


@dataclass
class Pieces:
    """Pieces by length in bytes: sorted hashes, their places in `scores` (log probabilities),
    and which first 16 bits of a hash occur at all.

    A space marks the start of a word. Every single byte is a piece, so every word can be split.
    """

    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    scores: np.ndarray  # the last one is that of the end of a document

    def lattice(self, words: pa.Array) -> Iterator[tuple[int, _Lattice]]:
        marked = pa.array([b" " + w for w in words.cast(pa.binary()).to_pylist()], pa.binary())
        for row, data, offsets in text_blocks(marked, LATTICE_BLOCK):
            yield row, _Lattice(self, data, offsets)


class _Lattice:
    """All pieces inside a block of words, and the sums over all ways to and from each place."""

    def __init__(self, pieces: Pieces, data: np.ndarray, offsets: np.ndarray):
        order = np.argsort(-np.diff(offsets), kind="stable")
        self.starts, self.ends = offsets[:-1][order], offsets[1:][order]
        self.order, self.size = order, len(data)
        self.lengths = sorted(pieces.by_length)
        left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        self.piece = np.full((len(self.lengths), len(data) + 1), -1, np.int32)
        hashed = SpanHasher(data)
        for k, n in enumerate(self.lengths):
            keys, places, seen = pieces.by_length[n]
            at = np.flatnonzero(left >= n)
            hashes = hashed(at, at + n)
            maybe = seen[hashes >> np.uint64(48)]
            at, hashes = at[maybe], hashes[maybe]
            found = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            hit = keys[found] == hashes
            self.piece[k, at[hit]] = places[found[hit]]
        self.scores = np.append(pieces.scores, NONE)  # the last one is for piece -1

    def _sums(self, forward: bool) -> np.ndarray:
        """Log of the summed probability of all splits up to (or from) each place of each word."""
        sums = np.full(self.size + len(self.starts) + 1, NONE)
        self.place = self.starts + self.order  # a word has one place more than bytes
        sizes = self.ends - self.starts
        sums[self.place + (0 if forward else sizes)] = 0.0
        longest = int(sizes[0]) if len(sizes) else 0
        active = np.searchsorted(-sizes, -np.arange(1, longest + 1), "right")
        together = int(np.count_nonzero(active > FEW_WORDS))
        for t, n in enumerate(active[:together].tolist(), 1):
            terms = []
            for k, length in enumerate(self.lengths):
                if length > t:
                    break
                if forward:
                    terms.append(sums[self.place[:n] + t - length] + self.scores[self.piece[k, self.starts[:n] + t - length]])
                else:
                    terms.append(sums[self.place[:n] + sizes[:n] - t + length] + self.scores[self.piece[k, self.ends[:n] - t]])
            terms = np.stack(terms)
            top = terms.max(0)
            sums[self.place[:n] + (t if forward else sizes[:n] - t)] = top + np.log(np.exp(terms - top).sum(0))
        for word in range(int(active[together]) if together < longest else 0):
            own = sums[self.place[word] : self.place[word] + sizes[word] + 1]
            self._go_on(word, own if forward else own[::-1], together, forward)
        return sums

    def _go_on(self, word: int, sums: np.ndarray, done: int, forward: bool) -> None:
        """Fill in a single word's sums after the first `done` bytes (from its end, unless `forward`)."""
        size = len(sums) - 1
        kind, begin = np.nonzero(self.piece[:, self.starts[word] : self.ends[word]] >= 0)
        score = self.scores[self.piece[kind, self.starts[word] + begin]]
        end = begin + np.array(self.lengths)[kind]
        if not forward:
            begin, end = size - end, size - begin
        order = np.argsort(end, kind="stable")
        borders = np.searchsorted(end[order], np.arange(done + 1, size + 2)).tolist()
        begin, score, values = begin[order].tolist(), score[order].tolist(), sums.tolist()
        for t, (a, b) in enumerate(pairwise(borders), done + 1):
            terms = [values[i] + s for i, s in zip(begin[a:b], score[a:b], strict=True)]
            top = max(terms)
            values[t] = top + math.log(sum(math.exp(x - top) for x in terms))
        sums[:] = values

    def totals(self) -> np.ndarray:
        """Log probability of each word."""
        out = np.empty(len(self.starts))
        out[self.order] = self._sums(True)[self.place + self.ends - self.starts]
        return out

    def expected(self, n_pieces: int) -> np.ndarray:
        """How often each piece is expected in the words."""
        there, back = self._sums(True), self._sums(False)
        whole = np.zeros(self.size)
        place = np.zeros(self.size, np.int64)
        sizes = self.ends - self.starts
        at = np.repeat(self.starts - np.cumsum(sizes) + sizes, sizes) + np.arange(self.size)
        whole[at] = np.repeat(-there[self.place + sizes], sizes)
        place[at] = np.repeat(self.order, sizes)
        place += np.arange(self.size)
        total = np.zeros(n_pieces)
        for k, length in enumerate(self.lengths):
            i = np.flatnonzero(self.piece[k, :-1] >= 0)
            share = np.exp(there[place[i]] + self.scores[self.piece[k, i]] + back[place[i] + length] + whole[i])
            total += np.bincount(self.piece[k, i], share, n_pieces)
        return total


def load_pieces(path: str) -> Pieces:
    """Pieces of a SentencePiece model that can occur in words with A-Z in lower case."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    scores: dict[bytes, float] = {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", " ").encode()
        usual = not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        if usual and piece.rfind(b" ") <= 0 and not any(65 <= b <= 90 for b in piece):
            scores[piece] = -float(np.log1p(max(0.0, -model.get_score(i))))
    least = min(scores.values(), default=0.0) - 1
    for b in range(256):
        scores.setdefault(bytes([b]), least)
    names = sorted(scores, key=lambda p: (len(p), p))
    values = np.array([scores[p] for p in names] + [least])
    by_length = {}
    for n in sorted({len(p) for p in names}):
        places = np.array([k for k, p in enumerate(names) if len(p) == n])
        flat = np.frombuffer(b"".join(names[k] for k in places), np.uint8)
        hashes = SpanHasher(flat)(np.arange(len(places)) * n, np.arange(1, len(places) + 1) * n)
        order = np.argsort(hashes)
        seen = np.zeros(1 << 16, bool)
        seen[hashes >> np.uint64(48)] = True
        by_length[n] = (hashes[order], places[order].astype(np.int32), seen)
    return Pieces(by_length, values - np.log(np.exp(values).sum()))


def count_words(docs: DataFrame, text_col: str, learn_col: str) -> DataFrame:
    """Every `word` of the texts and `n`, its occurrences in rows that are learned from (may be 0)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learn = np.asarray(batch.column(1).fill_null(False))
            for row, data, offsets in text_blocks(batch.column(0), BLOCK):
                data = LOWER[data]
                starts, ends, first = word_spans(data, offsets)
                _, one, which = np.unique(SpanHasher(data)(starts, ends), return_index=True, return_inverse=True)
                counts = np.bincount(which, np.repeat(learn[row : row + len(offsets) - 1], np.diff(first)), len(one))
                raw = data.tobytes()
                words = [raw[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(counts.astype(np.int64))], names=["word", "n"])

    return docs.select(F.col(text_col).cast("string"), learn_col).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit_pieces(words: DataFrame, pieces: Pieces, rounds: int = 2) -> Pieces:
    """Fit the pieces' probabilities to the different words by expectation-maximisation."""
    n_pieces = len(pieces.scores)
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], pieces: Pieces = pieces) -> Iterator[pa.RecordBatch]:
            total = np.zeros(n_pieces)
            for batch in batches:
                for _, lattice in pieces.lattice(batch.column(0)):
                    total += lattice.expected(n_pieces)
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["piece", "n"])

        rows = words.select("word").mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        total = np.full(n_pieces, 0.01)
        total[rows.column("piece").to_numpy()] += rows.column("n").to_numpy()
        total[-1] += 1
        pieces = replace(pieces, scores=np.log(total / total.sum()))
    return pieces


def document_likelihoods(docs: DataFrame, model_path: str, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability (`score`) of every whole text, under a model of those for which `learn` is true.

    Words are runs of other than ASCII white space, with A-Z in lower case; the end of a text is a token
    too, so a null or empty text has one. Also returns `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens` (all tokens in training) and `base_score`, the same under whole-word frequencies with
    half a count added. Words are told apart by 64-bit hashes when their scores are fetched.
    """
    docs = docs.select(F.col(id_col).alias("_id"), F.coalesce(learn, F.lit(False)).alias("_learn"), F.col(text_col).alias("_text"))
    words = reliable_checkpoint(count_words(docs, "_text", "_learn"))
    ends = docs.where("_learn").count()
    known, n, once = words.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 1)).first()
    total = n + ends
    scale = np.log10(total + 0.5 * (known + (ends > 0) + 1))
    pieces = fit_pieces(words.where("n > 0"), load_pieces(model_path))
    new = (once + 1) / (total + 2)  # share of tokens that are expected to be new words

    def mixed_score(counts: np.ndarray | int, pieces_score: np.ndarray | float) -> np.ndarray | float:
        with np.errstate(divide="ignore"):
            return np.logaddexp(np.log1p(-new) + np.log(np.divide(counts, max(total, 1))), np.log(new) + pieces_score) / np.log(10)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).cast(pa.large_binary())
            scores = [lattice.totals() for _, lattice in pieces.lattice(batch.column(0))]
            hashes = [SpanHasher(data)(offsets[:-1], offsets[1:]) for _, data, offsets in text_blocks(texts)]
            if scores:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(hashes).view(np.int64)), batch.column(1), pa.array(mixed_score(np.asarray(batch.column(1)), np.concatenate(scores)))], names=["word", "n", "score"])

    weighed = reliable_checkpoint(words.select("word", "n").mapInArrow(weigh, "word long, n long, score double"))
    near = weighed.where(F.col("n") * WORDS_AT_HAND > n).toArrow()
    keys = near.column("word").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, counts, scores = keys[order], near.column("n").to_numpy()[order], near.column("score").to_numpy()[order]
    bases = np.log10(counts + 0.5) - scale
    end = (float(ends > 0), float(np.log10(ends + 0.5) - scale), float(mixed_score(ends, pieces.scores[-1])))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                data = LOWER[data]
                starts, ends_, first = word_spans(data, offsets)
                hashes = SpanHasher(data)(starts, ends_)
                found = np.minimum(np.searchsorted(keys, hashes), max(0, len(keys) - 1))
                hit = keys[found] == hashes if len(keys) else np.zeros(len(hashes), bool)
                rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                size = len(offsets) - 1
                sums = [e + np.bincount(rows[hit], None if v is None else v[found[hit]], size) for e, v in zip(end, (None, bases, scores), strict=True)]
                far = np.concatenate([[0], np.cumsum(~hit)])[first].astype(np.int32)
                rare = pa.ListArray.from_arrays(pa.array(far), pa.array(hashes[~hit].view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, size), pa.array(np.diff(first) + 1), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]), rare], names=[id_col, "n_tokens", "n_known", "base_score", "score", "_rare"])

    kind = docs.schema["_id"].dataType.simpleString()
    parts = docs.select("_id", F.col("_text").cast("string")).mapInArrow(look_up, f"`{id_col}` {kind}, n_tokens long, n_known long, base_score double, score double, _rare array<long>")
    parts = reliable_checkpoint(parts.withColumn("_row", F.monotonically_increasing_id()))
    rare = parts.select("_row", F.explode("_rare").alias("word")).join(weighed, "word").groupBy("_row")
    rare = rare.agg(F.sum((F.col("n") > 0).cast("long")).alias("_known"), F.sum(F.log10(F.col("n") + 0.5) - float(scale)).alias("_base"), F.sum("score").alias("_score"))
    whole = parts.drop("_rare").join(rare, "_row", "left")

    def add(a: str, b: str) -> Column:
        return (F.col(a) + F.coalesce(F.col(b), F.lit(0))).alias(a)

    return whole.select(id_col, "n_tokens", add("n_known", "_known"), F.lit(total).cast("long").alias("train_tokens"), add("base_score", "_base"), add("score", "_score"))
