"""How the tokens of two tokenizers line up, counted over a corpus with inverted bitmaps.

Both tokenizers cut the same bytes. Wherever tokens of both end together, a group of tokens closes, and
every token of the one in a group is linked to every token of the other. Each pair of ids is filed under
blocks of documents: a bitmap tells which documents of the block hold the pair, and further bitmaps
(planes) hold the binary digits of how often beyond once. Or-merged and counted, the first planes give in
how many documents of the corpus a pair is linked; sent back along the same bitmaps, that number scores
every link of every document, and no table of pairs by document is ever built.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchlake.llm.packing import _UNSURE, ByteBpe
from benchlake.llm.text_bytes import give_memory_back, span_hashes, text_blocks
from benchlake.workspace import stored_table

KNOWN_PARTS = 500_000
BLOCK_DOCUMENTS = 1 << 16
BLOCK_PAIRS = 4_000_000  # entries of pair and document that a block gathers before it closes
SIDE = 1 << 16  # a pair is first id * SIDE + second id


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each start, `count` of them, one after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of the values between each two successive edges."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[edges])


def _distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different ids of each group and how often they occur, in order of the groups."""
    keys, counts = np.unique(group * SIDE + ids, return_counts=True)
    return keys // SIDE, keys % SIDE, counts


class PartAligner:
    """Aligned tokens of text parts, each different part worked out once.

    No token of either tokenizer reaches over the border of a part, so a text's alignment is that of its
    parts side by side. `first` is a byte-level BPE file in the JSON format of `tokenizers`, `second` a
    `sentencepiece` model that leaves texts as they are and has no piece with a space after another
    character.
    """

    def __init__(self, first: str, second: str):
        from sentencepiece import SentencePieceProcessor

        self.first = ByteBpe(first, added_tokens=False)
        self.second = SentencePieceProcessor(model_file=second)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.bytes_of = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes = np.fromiter(map(len, self.bytes_of), np.int64, len(pieces))
        digits = np.arange(max(len(pieces), len(self.first.sizes))).astype("S5")
        self.digits = digits.view(np.uint8).reshape(-1, 5)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        # Of each part: whether it reads back, tokens of both sides, groups, start and size of its text and its pairs.
        self.facts = np.zeros((0, 8), np.int64)
        self.text = np.zeros(0, np.uint8)
        self.pairs = np.zeros((2, 0), np.int64)

    def _written(self, group: np.ndarray, ids: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids in order of group and side as text (`a1,a2|b1;a3|b2;`), and the size that each takes."""
        last = np.append((group[1:] != group[:-1]) | (side[1:] != side[:-1]), True)
        letters = np.empty((len(ids), 6), np.uint8)
        letters[:, :5] = self.digits[ids]
        letters[:, 5] = np.where(last, np.where(side == 0, ord("|"), ord(";")), ord(","))
        return letters[letters > 0], (letters > 0).sum(1)

    def _learn(self, hashes: np.ndarray, parts: list[bytes]) -> None:
        a, a_counts, order = self.first.encode_parts(parts)
        a, parts, hashes = a.astype(np.int64), [parts[k] for k in order.tolist()], hashes[order]
        # A line break before a part keeps the space that the model puts first apart; both come off again.
        found = [ids[2:] for ids in self.second.encode(["\n" + p.decode() for p in parts], num_threads=1)]
        whole = np.fromiter((b"".join(map(self.bytes_of.__getitem__, ids)) == p for ids, p in zip(found, parts, strict=True)), bool, len(parts))
        a, a_counts = a[np.repeat(whole, a_counts)], np.where(whole, a_counts, 0)
        found = [ids if good else [] for ids, good in zip(found, whole.tolist(), strict=True)]
        b_counts = np.fromiter(map(len, found), np.int64, len(found))
        b = np.fromiter(chain.from_iterable(found), np.int64, b_counts.sum())

        a_ends, b_ends = np.cumsum(self.first.sizes[a]), np.cumsum(self.sizes[b])
        borders = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(borders, a_ends), np.searchsorted(borders, b_ends)
        part_ends = np.cumsum(np.where(whole, np.fromiter(map(len, parts), np.int64, len(parts)), 0))
        groups = np.diff(np.searchsorted(borders, part_ends, "right"), prepend=0)
        group_edges = np.concatenate([[0], np.cumsum(groups)])

        group, side = np.concatenate([a_group, b_group]), np.repeat([0, 1], [len(a), len(b)])
        row = np.lexsort((side, group))
        text, sizes = self._written(group[row], np.concatenate([a, b])[row], side[row])
        text_sizes = _sums(sizes, np.concatenate([[0], np.cumsum(a_counts + b_counts)]))

        # Ids that repeat within a group are counted first, so that a long group stays small.
        ag, ai, an = _distinct(a_group, a)
        bg, bi, bn = _distinct(b_group, b)
        b_edges = np.searchsorted(bg, np.arange(len(borders) + 1))
        partners = np.diff(b_edges)[ag]
        left, right = np.repeat(np.arange(len(ag)), partners), _spread(b_edges[ag], partners)
        pairs = np.stack([ai[left] * SIDE + bi[right], an[left] * bn[right]])
        pair_sizes = np.diff(np.searchsorted(ag[left], group_edges))

        facts = np.stack([whole, a_counts, b_counts, groups, len(self.text) + np.cumsum(text_sizes) - text_sizes, text_sizes, self.pairs.shape[1] + np.cumsum(pair_sizes) - pair_sizes, pair_sizes], 1)
        self.text, self.pairs = np.concatenate([self.text, text]), np.concatenate([self.pairs, pairs], 1)
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.known, self.facts = np.insert(self.known, at, hashes[order]), np.insert(self.facts, at, facts[order], 0)

    def align(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The facts of all parts in the rows, one after the other, and where each row's parts begin."""
        if not len(data):
            return self.facts[:0], np.zeros(len(offsets), np.int64)
        cut = np.zeros(len(data) + 1, bool)
        sure = ~_UNSURE[data]
        cut[1 : len(data) - 1] = (data[1:-1] == 32) & (data[:-2] != 32) & sure[2:]
        lines = np.flatnonzero((data[1:-1] == 10) & sure[2:] & sure[:-2]) + 1
        cut[lines] = cut[lines + 1] = True
        ends = offsets[1:][offsets[1:] > 0]
        cut[ends[data[ends - 1] == 32] - 1] = False  # white space at the end of a row stays together
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        hashes, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_PARTS:
            self._forget()
        new = np.flatnonzero(~np.isin(hashes, self.known, assume_unique=True))
        if len(new):
            raw = data.tobytes()
            self._learn(hashes[new], [raw[s:e] for s, e in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)])
        return self.facts[np.searchsorted(self.known, hashes)[which]], np.searchsorted(starts, offsets)


def packed_bitmaps(slots: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Compress sets of numbers below 65536, given one after the other in ascending order.

    A set is stored as its numbers (two bytes each) or as a bitmap, whichever is shorter. A bitmap has an
    odd number of bytes.
    """
    counts, slots = np.diff(edges), slots.astype("<u2")
    size = slots[edges[1:] - 1].astype(np.int64) // 8 + 1
    size += size % 2 == 0
    dense = np.flatnonzero(size < 2 * counts)
    sizes = 2 * counts
    sizes[dense] = size[dense]
    ends = np.cumsum(sizes)
    out = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    kept = np.ones(len(counts), bool)
    kept[dense] = False
    out[_spread((ends - sizes)[kept], sizes[kept])] = slots[np.repeat(kept, counts)].view(np.uint8)
    for k in dense.tolist():
        bits = np.zeros(8 * size[k], bool)
        bits[slots[edges[k] : edges[k + 1]]] = True
        out[ends[k] - size[k] : ends[k]] = np.packbits(bits, bitorder="little")
    return pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(out)])


def unpacked_bitmaps(bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all sets, and for each number the set it is from."""
    bitmaps = bitmaps.cast(pa.large_binary())
    _, offsets, values = bitmaps.buffers()
    offsets = np.frombuffer(offsets, np.int64)[bitmaps.offset : bitmaps.offset + len(bitmaps) + 1]
    data, sizes = np.frombuffer(values, np.uint8), np.diff(offsets)
    listed = np.flatnonzero(sizes % 2 == 0)
    slots = [data[_spread(offsets[listed], sizes[listed])].view("<u2").astype(np.int64)]
    of = [np.repeat(listed, sizes[listed] // 2)]
    for k in np.flatnonzero(sizes % 2).tolist():
        slots.append(np.flatnonzero(np.unpackbits(data[offsets[k] : offsets[k + 1]], bitorder="little")))
        of.append(np.full(len(slots[-1]), k))
    return np.concatenate(slots), np.concatenate(of)


def _planes(entries: list[np.ndarray]) -> Iterator[tuple[np.ndarray, int, pa.Array]]:
    """Pairs and their bitmaps, plane by plane, from rows of pair, slot and number of links."""
    pair, slot, links = np.concatenate(entries, 1)
    keys = pair * BLOCK_DOCUMENTS + slot
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    keys, beyond = keys[first], np.add.reduceat(links[order], first) - 1
    plane, held = 0, np.ones(len(keys), bool)
    while held.any() or beyond.any():
        pair = keys[held] // BLOCK_DOCUMENTS
        edges = np.flatnonzero(np.diff(pair, prepend=-1))
        if len(edges):
            yield pair[edges], plane, packed_bitmaps(keys[held] % BLOCK_DOCUMENTS, np.append(edges, len(pair)))
        held, beyond, plane = beyond % 2 == 1, beyond // 2, plane + 1


def aligned_tokens(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of two tokenizers in each document and score its links over all documents.

    `first` is a byte-level BPE file that gets a space and the text, `second` a `sentencepiece` model that
    puts the space itself; special tokens in a text are plain text. Returns one row per document: the id,
    `n_a` and `n_b` (tokens), `n_groups`, `n_links`, `n_best` (links whose pair is linked in at least as many
    documents as any other pair with the same first id), `count_sum` (that number of documents, summed over
    all links) and `groups_sha256`, the SHA-256 of the groups written as `a1,a2|b1;a3|b2,b3`. A text has no
    tokens, only zeros and an empty string, if it is null or empty, or if either side's tokens don't read
    back to it. Repeated rows are documents of their own. Both files are sent to every executor.
    """
    spark = docs.sparkSession
    for path in (first, second):
        spark.sparkContext.addFile(path)
    names = [path.rstrip("/").rsplit("/", 1)[-1] for path in (first, second)]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    document = [("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups_sha256", pa.string())]
    posting = [("pair", pa.int64()), ("plane", pa.int32()), ("documents", pa.binary())]

    def file_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, task = PartAligner(*map(SparkFiles.get, names)), TaskContext.get().partitionId()
        block, slot, gathered, entries = task << 24, 0, 0, []

        def batch_of(n: int, block: int, schema: pa.Schema, **columns) -> pa.RecordBatch:
            columns["block"] = pa.array(np.full(n, block))
            return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([("block", pa.int64()), ("slot", pa.int32()), ("id", batch.schema.field(0).type), *document, *posting])
            for row, data, offsets in text_blocks(batch.column(1)):
                some = np.diff(offsets) > 0
                spaced = np.insert(data, offsets[:-1][some], 32)
                facts, edges = aligner.align(spaced, offsets + np.append(0, np.cumsum(some)))
                good = _sums(1 - facts[:, 0], edges) == 0
                facts = facts * np.repeat(good, np.diff(edges))[:, None]
                n_a, n_b, n_groups = (_sums(facts[:, k], edges) for k in (1, 2, 3))
                text = aligner.text[_spread(facts[:, 4], facts[:, 5])]
                ends = np.append(0, np.cumsum(facts[:, 5]))[edges].tolist()
                view = memoryview(text)
                digests = [hashlib.sha256(view[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(ends, ends[1:], strict=False)]
                if slot + len(some) > BLOCK_DOCUMENTS or gathered > BLOCK_PAIRS:
                    for pairs, plane, bitmaps in _planes(entries):
                        yield batch_of(len(pairs), block, schema, pair=pa.array(pairs), plane=pa.array(np.full(len(pairs), plane, np.int32)), documents=bitmaps)
                    block, slot, gathered, entries = block + 1, 0, 0, []
                pairs = aligner.pairs[:, _spread(facts[:, 6], facts[:, 7])]
                at = np.repeat(np.repeat(np.arange(len(some)), np.diff(edges)), facts[:, 7]) + slot
                entries.append(np.stack([pairs[0], at, pairs[1]]))
                gathered += len(at)
                slots = pa.array(np.arange(slot, slot + len(some)).astype(np.int32))
                slot += len(some)
                yield batch_of(len(some), block, schema, slot=slots, id=batch.column(0).slice(row, len(some)), n_a=pa.array(n_a), n_b=pa.array(n_b), n_groups=pa.array(n_groups), groups_sha256=pa.array(digests))
        if gathered:
            for pairs, plane, bitmaps in _planes(entries):
                yield batch_of(len(pairs), block, schema, pair=pa.array(pairs), plane=pa.array(np.full(len(pairs), plane, np.int32)), documents=bitmaps)
        give_memory_back()

    columns = f"block long, slot int, id {rows.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, groups_sha256 string, pair long, plane int, documents binary"
    filed = stored_table(rows.mapInArrow(file_pairs, columns), "alignment")
    postings = filed.where("pair is not null").select("block", "pair", "plane", "documents")

    held = F.when(F.length("documents") % 2 == 0, F.length("documents") / 2).otherwise(F.bitmap_count("documents")).cast("long")
    counts = postings.where("plane = 0").groupBy("pair").agg(F.sum(held).alias("count"))
    highest = counts.groupBy(F.floor(F.col("pair") / SIDE).alias("a")).agg(F.max("count").alias("highest"))
    scores = counts.join(highest, F.floor(F.col("pair") / SIDE) == F.col("a")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    # The first plane stands for one link, the following ones for 1, 2, 4, ... more.
    links = F.pow(F.lit(2), F.greatest(F.col("plane") - 1, F.lit(0))).cast("long")
    weighted = postings.join(scores, "pair").select("block", "documents", links.alias("links"), (links * F.col("best").cast("long")).alias("best"), (links * F.col("count")).alias("count"))

    def scored(table: pa.Table) -> pa.Table:
        slots, of = unpacked_bitmaps(table.column("documents").combine_chunks())
        sums = np.zeros((3, slots.max() + 1), np.int64)
        for out, name in zip(sums, ("links", "best", "count"), strict=True):
            np.add.at(out, slots, table.column(name).to_numpy()[of])
        some = np.flatnonzero(sums[0])
        block = np.full(len(some), table.column("block")[0].as_py())
        return pa.table([pa.array(a) for a in (block, some.astype(np.int32), *sums[:, some])], ["block", "slot", "n_links", "n_best", "count_sum"])

    sums = weighted.groupBy("block").applyInArrow(scored, "block long, slot int, n_links long, n_best long, count_sum long")
    found = filed.where("pair is null").join(sums, ["block", "slot"], "left")
    totals = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]
    return found.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", *totals, "groups_sha256")
