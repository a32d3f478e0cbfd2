"""Benchmark items inside documents: containment search with size-partitioned MinHash sketches.

A short item in a long document has almost no weight in the document's own MinHash signature, so the
items are sketched and the documents are searched. Items are partitioned by their number of shingles;
each partition's sketch keeps as many of an item's smallest shingle hashes as a document may miss,
plus one. A document that contains enough of an item therefore contains part of its sketch: no item is
missed. What meets a sketch is verified by counting the item's shingles in the document exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchlake.llm.text_bytes import mixed, span_hashes, text_blocks, word_spans

_NO_LETTER = np.ones(256, bool)
_NO_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_FILTER_BITS = 22


def _shingles(words: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words within a row, and their first words. `rows`: row of each word."""
    size = max(0, len(words) - n + 1)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total = mixed(total + words[k : k + size])
    inside = np.flatnonzero(rows[:size] == rows[n - 1 :]) if size else np.zeros(0, np.int64)
    return total[inside], inside


class _Sketches:
    """A block of items, their shingles, and the sketch hashes that lead to them."""

    def __init__(self, items: list[tuple], shingle: int, least: float):
        self.ids = [i for i, _ in items]
        self.least = least
        self.shingles: list[set[bytes]] = []
        found: dict[int, dict[int, list[int]]] = {}
        whole: dict[int, list[np.ndarray]] = {}
        for number, (_, text) in enumerate(items):
            data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
            starts, ends, first = word_spans(data, np.array([0, len(data)]), _NO_LETTER)
            n = min(shingle, len(starts))
            if not n:
                self.shingles.append(set())
                continue
            hashes, at = _shingles(span_hashes(data, starts, ends), np.zeros(len(starts), np.int64), n)
            words = [data[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
            self.shingles.append({b" ".join(words[k : k + n]) for k in at.tolist()})
            hashes = np.unique(hashes)
            largest = 2 ** math.ceil(math.log2(len(hashes)))  # of the item's size partition
            sketch = hashes[: largest - math.ceil(least * largest) + 1]
            whole.setdefault(n, []).append(hashes)
            for h in sketch.tolist():
                found.setdefault(n, {}).setdefault(h, []).append(number)
        self.by_length = {}
        for n, items_of in found.items():
            seen = np.zeros(1 << _FILTER_BITS, bool)
            keys = np.array(sorted(items_of), np.uint64)
            seen[keys >> np.uint64(64 - _FILTER_BITS)] = True
            self.by_length[n] = (seen, keys, [items_of[k] for k in keys.tolist()], np.unique(np.concatenate(whole[n])))

    def search(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Row, item number and number of shared shingles of every pair that reaches the threshold."""
        starts, ends, first = word_spans(data, offsets, _NO_LETTER)
        if not len(starts):
            return
        words, rows = span_hashes(data, starts, ends), np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        for n, (seen, keys, items_of, whole) in self.by_length.items():
            hashes, at = _shingles(words, rows, n)
            maybe = np.flatnonzero(seen[hashes >> np.uint64(64 - _FILTER_BITS)])
            place = np.minimum(np.searchsorted(keys, hashes[maybe]), len(keys) - 1)
            hit = keys[place] == hashes[maybe]
            pairs = {(row, item) for row, k in zip(rows[at[maybe[hit]]].tolist(), place[hit].tolist(), strict=True) for item in items_of[k]}
            of_row: dict[int, list[int]] = {}
            for row, item in sorted(pairs):
                of_row.setdefault(row, []).append(item)
            for row, items in of_row.items():
                low, high = np.searchsorted(at, (first[row], first[row + 1]))
                known = low + np.flatnonzero(whole[np.minimum(np.searchsorted(whole, hashes[low:high]), len(whole) - 1)] == hashes[low:high])
                present = {b" ".join(data[starts[w] : ends[w]].tobytes() for w in range(k, k + n)) for k in at[known].tolist()}
                for item in items:
                    shared = len(self.shingles[item] & present)
                    if shared >= self.least * len(self.shingles[item]) - 1e-9:
                        yield row, item, shared


def _blocks(items: DataFrame, rows: int, size: int) -> Iterator[list[tuple]]:
    block, used = [], 0
    for row in items.toLocalIterator():
        if block and (len(block) == rows or used + len(row[1] or "") > size):
            yield block
            block, used = [], 0
        block.append((row[0], row[1]))
        used += len(row[1] or "")
    if block:
        yield block


def contained_items(docs: DataFrame, items: DataFrame, shingle: int = 5, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", items_at_once: int = 50_000, characters_at_once: int = 16_000_000) -> DataFrame:
    """Pairs of a document and an item of which it holds at least the share `least` of all shingles.

    Shingles are runs of `shingle` words (letters and digits, in lower case); an item with fewer words
    is one shingle, and one without words is in no document. Returns the id columns, `n_shingles` of
    the item, `n_shared` and `containment`. Every document is searched whole. Items go to the tasks in
    blocks of at most `items_at_once` and `characters_at_once`, one pass over the documents for each,
    so what a task holds doesn't grow with the benchmark. Repeated rows give repeated pairs.
    """
    rows = docs.select(F.col(id_col), F.lower(F.col(text_col).cast("string")).alias("text"))
    listed = items.select(F.col(item_id_col), F.lower(F.col(item_text_col).cast("string")))
    kind = listed.schema[0].dataType
    columns = f"`{id_col}` {rows.schema[0].dataType.simpleString()}, `{item_id_col}` {kind.simpleString()}, n_shingles long, n_shared long, containment double"

    def found_in(block: list[tuple]) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sketches = _Sketches(block, shingle, least)
            for batch in batches:
                for row, data, offsets in text_blocks(batch.column(1)):
                    found = list(sketches.search(data, offsets))
                    if found:
                        which, item, shared = map(list, zip(*found, strict=True))
                        total = [len(sketches.shingles[i]) for i in item]
                        values = [batch.column(0).take(pa.array([row + r for r in which])), pa.array([sketches.ids[i] for i in item]), pa.array(total, pa.int64()), pa.array(shared, pa.int64()), pa.array([s / t for s, t in zip(shared, total, strict=True)])]
                        yield pa.RecordBatch.from_arrays(values, names=[id_col, item_id_col, "n_shingles", "n_shared", "containment"])

        return rows.mapInArrow(search, columns)

    found = [found_in(block) for block in _blocks(listed, items_at_once, characters_at_once)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], columns)
