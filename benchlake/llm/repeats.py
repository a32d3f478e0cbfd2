"""Removal of long byte strings that stand earlier in the corpus, with suffix arrays of shards.

A string can only repeat where its smallest short substring (its anchor) repeats. So documents are cut into
stretches by anchor, and the stretches whose anchor occurs elsewhere meet in shards by anchor: two equal
strings always meet in the same shard. Each shard joins its different stretches to one text, sorts its
suffixes by induced sorting, and the common prefixes of neighbours tell which strings are equal. The
earliest of them stays; in all others' places it is a repeat.

Stretches with the same bytes, such as those of copied documents, are reduced to the earliest before they
are sent and again in the shard; documents know by themselves that all others of that anchor are repeats.

An anchor in a very common line has too many different stretches for one shard. Those stretches are cut into
single strings instead, and the earliest of each is found by an aggregation that no task holds whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benchlake.llm.suffix_array import permuted_common_prefixes, suffix_array
from benchlake.llm.text_bytes import SpanHasher, give_memory_back, mixed, text_blocks
from benchlake.workspace import reliable_checkpoint

ANCHOR = 20  # bytes
SHARD_STRETCHES = 20_000
COMMON = 20_000  # stretches of one anchor that a shard takes at most
BLOCK = 2 << 20
BETWEEN = b"\xff"  # in no UTF-8 text
NO_ID = 2**63 - 1


@dataclass
class _Stretches:
    """Runs of places where a string of the full length can start and has the same anchor."""

    anchor: np.ndarray
    start: np.ndarray
    stop: np.ndarray  # of the places; the bytes go on for length - 1 more
    row: np.ndarray


def _short_strings(hashed: SpanHasher) -> np.ndarray:
    """Hashes of all strings of ANCHOR bytes."""
    sums = hashed.sums
    return mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * hashed.down[: max(0, len(sums) - ANCHOR)])


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int, short: np.ndarray) -> _Stretches:
    width, places = length - ANCHOR + 1, len(data) - length + 1
    if places <= 0:
        none = np.zeros(0, np.int64)
        return _Stretches(none.astype(np.uint64), none, none, none)
    # The minimum of a window is that of the end of one block and the beginning of the next.
    padded = np.full(-(-len(short) // width) * width, 2**64 - 1, np.uint64)
    padded[: len(short)] = short
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()[width - 1 : len(short)]
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()[:places]
    anchor = np.minimum(ahead, behind)
    inside = np.arange(places) + length <= np.repeat(offsets[1:], np.diff(offsets))[:places]
    begins = np.ones(places, bool)
    begins[1:] = anchor[1:] != anchor[:-1]
    begins[offsets[:-1][offsets[:-1] < places]] = True
    edges = np.flatnonzero(begins | ~inside)
    kept = inside[edges]
    start, stop = edges[kept], np.append(edges[1:], places)[kept]
    return _Stretches(anchor[start], start, stop, np.searchsorted(offsets, start, "right") - 1)


def _repeats_inside(s: _Stretches, short: np.ndarray, length: int) -> np.ndarray:
    """Whether a stretch has its anchor more than once, as one that repeats a short period does."""
    width, out = length - ANCHOR + 1, []
    windows = np.lib.stride_tricks.sliding_window_view(short, width) if len(s.start) else None
    for low in range(0, len(s.start), 10_000):
        part = slice(low, low + 10_000)
        first = (windows[s.start[part]] == s.anchor[part, None]).argmax(1) + s.start[part]
        last = s.stop[part] + width - 2 - (windows[s.stop[part] - 1] == s.anchor[part, None])[:, ::-1].argmax(1)
        out.append(np.flatnonzero(first != last) + low)
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def _in_row(anchor: np.ndarray, row: np.ndarray) -> np.ndarray:
    return mixed(anchor + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _marked(s: _Stretches, marks: pa.ListArray) -> _Stretches:
    """Those stretches whose anchor is among the marks of their row."""
    sizes = marks.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    known = np.unique(_in_row(marks.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(sizes)), sizes)))
    if not len(known) or not len(s.anchor):
        return _Stretches(*(a[:0] for a in (s.anchor, s.start, s.stop, s.row)))
    asked = _in_row(s.anchor, s.row)
    kept = known[np.minimum(np.searchsorted(known, asked), len(known) - 1)] == asked
    return _Stretches(s.anchor[kept], s.start[kept], s.stop[kept], s.row[kept])


def _single(s: _Stretches) -> _Stretches:
    """Each place of the stretches as a stretch of its own."""
    sizes = s.stop - s.start
    start = np.repeat(s.start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return _Stretches(np.repeat(s.anchor, sizes), start, start + 1, np.repeat(s.row, sizes))


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    total = np.cumsum(sizes)
    return data[np.repeat(starts - total + sizes, sizes) + np.arange(total[-1] if len(total) else 0)]


def _documents(ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Rank of each row's document: by id, then by key."""
    order = np.lexsort((keys, ids))
    new = np.zeros(len(order), np.int64)
    new[1:] = (ids[order[1:]] != ids[order[:-1]]) | (keys[order[1:]] != keys[order[:-1]])
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(new)
    return rank


def _earliest(hashes: np.ndarray, documents: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The earliest of each group of equal hashes."""
    order = np.lexsort((starts, documents, hashes))
    new = np.ones(len(order), bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    return order[new]


def _repeats_in_shard(documents: np.ndarray, starts: np.ndarray, sizes: np.ndarray, data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each stretch, the places at which a string starts that also starts earlier."""
    begins = np.cumsum(sizes + 1) - sizes - 1
    text = np.full(int((sizes + 1).sum()), BETWEEN[0], np.uint8)
    text[np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(len(data))] = data
    order = suffix_array(text)
    shared = permuted_common_prefixes(text, order)
    stretch = np.repeat(np.arange(len(sizes)), sizes + 1)
    at = np.arange(len(text)) - begins[stretch]
    # Rank of each place in the corpus: by document, then by start.
    rank = (documents[stretch] << 40) + starts[stretch] + at
    group = np.cumsum(shared[order] < length)
    whole = (at + length <= sizes[stretch])[order]
    order, group = order[whole], group[whole]
    if not len(order):
        return
    first = np.flatnonzero(np.diff(group, prepend=-1))
    earliest = np.repeat(np.minimum.reduceat(rank[order], first), np.diff(first, append=len(order)))
    repeated = np.sort(order[rank[order] > earliest])
    edges = np.searchsorted(repeated, np.append(begins, len(text)))
    for k in range(len(sizes)):
        yield k, at[repeated[edges[k] : edges[k + 1]]]


def _runs(places: np.ndarray) -> np.ndarray:
    """First and last of each run of successive numbers, one after the other."""
    if not len(places):
        return places
    gaps = np.flatnonzero(np.diff(places) > 1)
    return np.stack([places[np.append(0, gaps + 1)], places[np.append(gaps, len(places) - 1)]], 1).ravel()


def repeated_strings(docs: DataFrame, length: int = 100, as_text: bool = False, id_col: str = "doc_id", text_col: str = "text", others: Sequence[str] = ()) -> DataFrame:
    """Remove each byte of a UTF-8 text that a string of `length` bytes covers which starts earlier too.

    Earlier is in a document of smaller id, or before in the same one; strings overlap, never cross
    documents, and are judged on the texts as given. Returns the id (an integer), `n_bytes`, the removed
    `spans` (start and length in bytes, runs that touch are one) and `kept`, the bytes left, or with
    `as_text` the text left, without characters of which a part was removed. A null text
    is an empty one; a null id comes after all others. Rows with the same id and text are one document,
    whose equal strings at the same place are no repeats; rows that share an id but not their text are
    different documents, in an order that depends on their texts alone. Each row's columns `others` come
    back in a struct `others`.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), *([F.struct(*others).alias("others")] if others else []))
    carried = ["id", "others"] if others else ["id"]
    texts = texts.select(F.xxhash64("id", "text").alias("key"), "text", *carried)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1), BLOCK):
                short = _short_strings(SpanHasher(data))
                s = _stretches(data, offsets, length, short)
                each = np.append(np.arange(len(s.row)), _repeats_inside(s, short, length))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(s.row[each] + row)), pa.array(s.anchor[each].view(np.int64))], names=["key", "anchor"])

    found = texts.mapInArrow(anchors, "key long, anchor long").withColumn("n", F.count("*").over(Window.partitionBy("anchor"))).where("n > 1")
    sets = [F.collect_set(F.when(c, F.col("anchor"))) for c in (F.col("n") <= COMMON, F.col("n") > COMMON)]
    marks = reliable_checkpoint(found.groupBy("key").agg(sets[0].alias("marks"), sets[1].alias("common")))
    in_shards, in_common = (n or 0 for n in marks.agg(F.sum(F.size("marks")), F.sum(F.size("common"))).first())
    shards = max(1, in_shards // SHARD_STRETCHES)
    # Both branches below take all rows and columns of this join, so Spark shuffles the texts only once.
    marked = texts.join(marks, "key", "left").select("key", "text", "marks", "common", *carried)

    def with_some(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Rows that have marks in `column`, with their keys and the place of their document among all."""
        for batch in batches:
            batch = batch.filter(pc.greater(pc.fill_null(pc.list_value_length(batch.column(column)), 0), 0))
            if batch.num_rows:
                yield batch, batch.column(0).to_numpy(), batch.column(4).fill_null(NO_ID).to_numpy(zero_copy_only=False)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = zstandard.ZstdCompressor(level=1)
        for batch, keys, ids in with_some(batches, 2):
            documents = _documents(ids, keys)
            for row, data, offsets in text_blocks(batch.column(1), BLOCK):
                hashed = SpanHasher(data)
                s = _marked(_stretches(data, offsets, length, _short_strings(hashed)), batch.column(2).slice(row, len(offsets) - 1))
                of, start, size = s.row + row, s.start - offsets[s.row], s.stop - s.start + length - 1
                hashes = hashed(s.start, s.start + size)
                one = _earliest(hashes, documents[of], start)
                shard = (s.anchor[one] % np.uint64(shards)).astype(np.int64)
                one, shard = one[np.argsort(shard, kind="stable")], np.sort(shard)
                edges = np.append(np.flatnonzero(np.diff(shard, prepend=-1)), len(shard)).tolist()
                blobs = []
                for a, b in zip(edges, edges[1:], strict=False):
                    k = one[a:b]
                    parts = [hashes[k], ids[of[k]], keys[of[k]], start[k].astype(np.int64), size[k].astype(np.int64), _gather(data, s.start[k], size[k])]
                    blobs.append(packed.compress(np.int64(len(k)).tobytes() + b"".join(p.tobytes() for p in parts)))
                yield pa.RecordBatch.from_arrays([pa.array(shard[edges[:-1]]), pa.array(blobs, pa.binary())], names=["shard", "stretches"])

    def send_single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, keys, ids in with_some(batches, 3):
            documents = _documents(ids, keys)
            for row, data, offsets in text_blocks(batch.column(1), BLOCK):
                hashed = SpanHasher(data)
                s = _single(_marked(_stretches(data, offsets, length, _short_strings(hashed)), batch.column(3).slice(row, len(offsets) - 1)))
                of, start, hashes = s.row + row, s.start - offsets[s.row], hashed(s.start, s.start + length)
                one = _earliest(hashes, documents[of], start)
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in (hashes[one].view(np.int64), ids[of[one]], keys[of[one]], start[one])], names=["hash", "place", "key", "start"])

    def compare(table: pa.Table) -> pa.Table:
        unpacked, columns = zstandard.ZstdDecompressor(), [[], [], [], [], [], []]
        for blob in table.column("stretches"):
            raw = unpacked.decompress(blob.as_py())
            n = int(np.frombuffer(raw, np.int64, 1)[0])
            for k, kind in enumerate((np.uint64, np.int64, np.int64, np.int64, np.int64)):
                columns[k].append(np.frombuffer(raw, kind, n, 8 + 8 * n * k))
            columns[5].append(np.frombuffer(raw, np.uint8, offset=8 + 40 * n))
        hashes, ids, keys, starts, sizes, data = map(np.concatenate, columns)
        documents = _documents(ids, keys)
        one = _earliest(hashes, documents, starts)
        data = _gather(data, (np.cumsum(sizes) - sizes)[one], sizes[one])
        documents, keys, starts, sizes = documents[one], keys[one], starts[one], sizes[one]
        runs = [np.zeros(0, np.int64)] * len(one)
        for k, places in _repeats_in_shard(documents, starts, sizes, data, length):
            runs[k] = _runs(places)
        give_memory_back()
        edges = np.cumsum([0, *map(len, runs)]).astype(np.int32)
        return pa.table([pa.array(keys), pa.array(starts), pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(runs) if runs else np.zeros(0, np.int64)))], ["key", "start", "runs"])

    sent = marked.mapInArrow(send, "shard long, stretches binary")
    firsts = sent.groupBy("shard").applyInArrow(compare, "key long, start long, runs array<long>")
    if in_common:
        single = marked.mapInArrow(send_single, "hash long, place long, key long, start long")
        single = single.groupBy("hash").agg(F.min(F.struct("place", "key", "start")).alias("first"))
        firsts = firsts.unionByName(single.select("first.key", "first.start", F.array().cast("array<long>").alias("runs")))
    firsts = firsts.groupBy("key").agg(F.collect_list(F.struct("start", "runs")).alias("firsts"))

    @F.arrow_udf(f"struct<n_bytes: long, spans: array<struct<start: long, length: long>>, kept: {'string' if as_text else 'binary'}>")
    def remove(texts: pa.Array, marks: pa.Array, common: pa.Array, firsts: pa.Array) -> pa.Array:
        parts = []
        for row, data, offsets in text_blocks(texts, BLOCK):
            s = _stretches(data, offsets, length, _short_strings(SpanHasher(data)))
            parts_of = _marked(s, marks.slice(row, len(offsets) - 1)), _single(_marked(s, common.slice(row, len(offsets) - 1)))
            starts, stops = (np.concatenate([getattr(p, side) for p in parts_of]) for side in ("start", "stop"))
            own = firsts.slice(row, len(offsets) - 1)
            counts = own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            own = own.flatten()
            begins = own.field("start").to_numpy() + np.repeat(offsets[:-1], counts)
            runs, sizes = own.field("runs").flatten().to_numpy(), own.field("runs").value_lengths().to_numpy()
            # Stretches that aren't the earliest with their bytes are repeats from end to end.
            later = ~np.isin(starts, begins)
            low, high = (runs[k::2] + np.repeat(begins, sizes // 2) for k in (0, 1))
            low, high = np.concatenate([starts[later], low]), np.concatenate([stops[later], high + 1]) + length - 1
            cover = np.cumsum(np.bincount(low, minlength=len(data) + 1) - np.bincount(high, minlength=len(data) + 1))[: len(data)] > 0
            edge = np.diff(cover, prepend=False) & cover
            edge[offsets[:-1][offsets[:-1] < len(data)]] |= cover[offsets[:-1][offsets[:-1] < len(data)]]
            last = np.diff(cover, append=False) & cover
            last[offsets[1:][offsets[1:] > 0] - 1] |= cover[offsets[1:][offsets[1:] > 0] - 1]
            from_, to = np.flatnonzero(edge), np.flatnonzero(last) + 1
            spans = pa.StructArray.from_arrays([pa.array(from_ - offsets[np.searchsorted(offsets, from_, "right") - 1]), pa.array(to - from_)], ["start", "length"])
            left = np.concatenate([[0], np.cumsum(~cover)])[offsets]
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[~cover])]).cast(pa.binary())
            if as_text:
                kept = pa.array([k.decode("utf-8", "ignore") for k in kept.to_pylist()], pa.string())
            parts.append(pa.StructArray.from_arrays([pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(np.searchsorted(from_, offsets).astype(np.int32)), spans), kept], ["n_bytes", "spans", "kept"]))
        return pa.concat_arrays(parts)

    cleaned = marked.join(firsts, "key", "left").select(*carried, remove.asNondeterministic()("text", "marks", "common", "firsts").alias("r"))
    return cleaned.select(F.col("id").alias(id_col), "r.*", *carried[1:])

