"""Language identification by cross-parsing.

For each language a suffix automaton of labelled text tells, from any place in another text, how long
a match with that text goes on. A text is parsed into such longest matches; the language that needs
the fewest phrases, weighed by what a phrase costs, is the text's language.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benchlake.llm.text_bytes import text_blocks

STRETCH = 512  # letters; longer texts are parsed in stretches, each of which begins a new phrase
OUTSIDE = 0  # class of whatever is not a letter; runs of it count once
UNKNOWN = "und"


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of each state of the smallest automaton of all substrings; state 0 is its start."""
    following, link, length = [{}], [-1], [0]
    last = 0
    for c in symbols:
        state = len(length)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in following[p]:
            following[p][c] = state
            p = link[p]
        if p >= 0:
            q = following[p][c]
            if length[q] != length[p] + 1:
                copy = len(length)
                following.append(dict(following[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = copy
                while p >= 0 and following[p].get(c) == q:
                    following[p][c] = copy
                    p = link[p]
                q = copy
            link[state] = q
        last = state
    return following


def interleaved(following: list[dict[int, int]], size: int) -> np.ndarray:
    """All transitions in one table, whose rows lie between each other where they leave room.

    A state is the place where its row begins, and no two rows begin at one place. The entry at state +
    symbol holds the state that it belongs to and the next one, 32 bits each; an entry of another state
    means that there is no such transition. The start state is 0. `size` is the number of symbols.
    """
    rng, room = random.Random(0), 2 * sum(map(len, following))
    places, begun, taken = [0] * len(following), {0}, set(following[0])
    for state in sorted(range(1, len(following)), key=lambda s: -len(following[s])):
        place = 0
        while place in begun or any(place + c in taken for c in following[state]):
            place = int(rng.random() * room)
            room += 1  # so that there is always a place in the end
        places[state] = place
        begun.add(place)
        taken.update(place + c for c in following[state])
    table = np.full(max(begun) + size, -1, np.int64)
    for place, steps in zip(places, following, strict=True):
        for c, to in steps.items():
            table[place + c] = place << 32 | places[to]
    return table


@dataclass
class LanguageModel:
    """`steps` holds the interleaved automata of all languages one after the other."""

    languages: list[str]
    classes: np.ndarray  # class of each code point
    steps: np.ndarray
    roots: np.ndarray
    firsts: np.ndarray  # state of each language after a phrase's first symbol
    costs: np.ndarray  # of a phrase

    def symbols(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
        begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        classes = self.classes[points]
        kept = np.ones(len(classes), bool)
        kept[1:] = (classes[1:] != OUTSIDE) | (classes[:-1] != OUTSIDE)
        kept[begins[begins < len(kept)]] = True
        return classes[kept], np.concatenate([[0], np.cumsum(kept)])[begins]

    def phrases(self, symbols: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Number of phrases of each row in each language."""
        lengths = np.diff(begins)
        counts = -(-lengths // STRETCH)
        rows = np.repeat(np.arange(len(lengths)), counts)
        starts = begins[rows] + (np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRETCH
        sizes = np.minimum(begins[rows + 1] - starts, STRETCH)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes, rows = starts[order], sizes[order], rows[order]
        state = np.repeat(self.roots[:, None], len(starts), 1)
        found = np.zeros(state.shape, np.int32)
        active = np.searchsorted(-sizes, -np.arange(int(sizes[0]) if len(sizes) else 0), "left")
        for k, n in enumerate(active.tolist()):
            now = symbols[starts[:n] + k]
            step = self.steps[state[:, :n] + now]
            ended = step >> 32 != state[:, :n]
            found[:, :n] += ended
            state[:, :n] = np.where(ended, self.firsts[:, now], step & 0xFFFFFFFF)
        return np.stack([np.bincount(rows, f + 1, len(lengths)) for f in found], 1)

    def score(self, texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for _, data, offsets in text_blocks(texts):
            symbols, begins = self.symbols(data, offsets)
            letters = np.concatenate([[0], np.cumsum(symbols != OUTSIDE)])[begins]
            written = np.diff(letters) > 0
            if self.languages:
                cost = self.phrases(symbols, begins) * self.costs
                best = cost.argmin(1)
                share = (np.maximum(cost.min(1), 1e-9)[:, None] / np.maximum(cost, 1e-9)) ** 8
                names += [self.languages[b] if w else UNKNOWN for b, w in zip(best.tolist(), written.tolist(), strict=True)]
                scores.append(np.where(written, 1 / share.sum(1), 0.0))
            else:
                names += [UNKNOWN] * len(written)
                scores.append(np.zeros(len(written)))
        values = np.concatenate(scores) if scores else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(values)], ["lang", "score"])


def train_languages(texts: dict[str, list[str]]) -> LanguageModel:
    """Build the automata. Every letter of the texts has a class of its own, all others share one."""
    points = range(0x110000)
    lowered = np.array([ord(c) if len(c := chr(i).lower()) == 1 else i for i in points if i < 0x20000], np.int64)
    is_letter = np.fromiter((chr(i).isalpha() for i in points), bool, 0x110000)
    seen = sorted({c for group in texts.values() for t in group for c in t.lower() if c.isalpha()})
    classes = np.where(is_letter, len(seen) + 1, OUTSIDE).astype(np.int32)
    for k, c in enumerate(seen, 1):
        classes[ord(c)] = k
    classes[: len(lowered)] = classes[lowered]
    size, none = len(seen) + 2, np.zeros(0, np.int64)
    model = LanguageModel(sorted(texts), classes, none, none, np.zeros((0, size), np.int64), none)
    tables, roots, firsts, costs, place = [], [], [], [], 0
    for name in model.languages:
        flat = b"\n".join(t.encode("utf-8", "replace") for t in texts[name])
        symbols, _ = model.symbols(np.frombuffer(flat, np.uint8), np.array([0, len(flat)]))
        table = interleaved(suffix_automaton(symbols.tolist()), size)
        firsts.append(place + np.where(table[:size] >> 32 == 0, table[:size] & 0xFFFFFFFF, 0))
        tables.append(np.where(table >= 0, table + (place << 32 | place), -1))
        roots.append(place)
        costs.append(np.log2(len(symbols) + 2))
        place += len(table)
    if not tables:
        return model
    return LanguageModel(model.languages, classes, np.concatenate(tables), np.array(roots), np.stack(firsts), np.array(costs))


def language_sample(docs: DataFrame, per_language: int = 60, characters: int = 40_000, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> dict[str, list[str]]:
    """Whole texts of each language, about `per_language` of them picked by a hash of the id.

    Texts are taken while a language's total stays within `characters`; the shortest one is always taken.
    Rows without a language, text or id are left out.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    counts = {r[0]: r["count"] for r in known.groupBy(lang_col).count().collect()}
    if not counts:
        return {}
    scale = 1 << 30
    shares = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(scale, per_language * scale // n + 1))))
    picked = known.where(F.pmod(F.xxhash64(id_col), F.lit(scale)) < shares[F.col(lang_col)])
    picked = picked.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    by_length = Window.partitionBy("lang").orderBy(F.length("text"), "text")
    so_far = F.sum(F.length("text")).over(by_length.rowsBetween(Window.unboundedPreceding, 0))
    picked = picked.select("*", so_far.alias("so_far"), F.row_number().over(by_length).alias("place"))
    texts: dict[str, list[str]] = {}
    for row in picked.where((F.col("so_far") <= characters) | (F.col("place") == 1)).orderBy("lang", "place").collect():
        texts.setdefault(row.lang, []).append(row.text)
    return texts


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of the predicted `lang` and a `score` from 0 to 1, higher for clearer cases.

    A null text, or one without letters, gets the language `und` and the score 0.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def scored(texts: pa.Array) -> pa.Array:
        return model.score(texts)

    return scored.asNondeterministic()(text)
