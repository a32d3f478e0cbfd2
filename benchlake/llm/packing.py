"""Best-fit packing of tokenised documents into training sequences of a fixed length.

Documents are cut into pieces of at most one sequence. Which pieces share a sequence depends on
their lengths alone, so the packing is solved on the histogram of lengths (one number for each
possible length, however many documents there are), and pieces take their places by their rank among
the pieces of equal length. No task ever holds the pieces of a whole table.

Large pieces (over a third of a sequence) meet at most twice in a sequence: each takes the largest
large piece that still fits. Smaller pieces then go, largest first, into the tightest gap left.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benchlake.llm.text_bytes import span_hashes, text_blocks
from benchlake.workspace import reliable_checkpoint

WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes after which, or before which, a cut may not be safe: ASCII white space and controls, and the
# first bytes of characters among which Unicode has white space.
_UNSURE = np.zeros(256, bool)
_UNSURE[[*range(33), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = True

KNOWN_PARTS = 1_000_000
# In runs of white space beyond LONG bytes, `tiktoken` may run out of room to look back.
WHITE_RUN = re.compile(rb"(?:\s|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\xaf]|\xe2\x81\x9f|\xe3\x80\x80)+")
LONG = 20_000
PIECES = "piece int, start long, length long, ids_crc32 long"


class ByteBpe:
    """Token ids of many texts, each different word encoded once.

    The file is a byte-level BPE vocabulary in the JSON format of the `tokenizers` library whose ids
    follow the order of its merges; texts are split at the file's added tokens, then by WORD_PATTERN.
    Parts between which no token can reach are looked up by a 64-bit hash among those seen before. Without
    `added_tokens`, their strings are plain text.
    """

    def __init__(self, path: str, added_tokens: bool = True):
        import tiktoken
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        added = {token.content.encode(): i for i, token in tokenizer.get_added_tokens_decoder().items()}
        self.added = added if added_tokens else {}
        self.any_added = re.compile(b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or b"(?!)")
        # The alphabet writes printable Latin-1 bytes as themselves and the others as U+0100 onwards.
        letters = set(pre_tokenizers.ByteLevel.alphabet())
        plain = [b for b in range(256) if chr(b) in letters]
        byte_of = {chr(b): b for b in plain}
        byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(plain))}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if set(token) <= letters}
        ranks = {token: i for token, i in ranks.items() if token not in added}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        ranks |= self.added
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.place = np.zeros((0, 2), np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _encoded(self, part: bytes) -> np.ndarray:
        if part in self.added:
            return np.array([self.added[part]], np.uint32)
        if len(part) >= LONG and max(map(len, WHITE_RUN.findall(part)), default=0) >= LONG:
            return np.array(self.tokenizer.encode(part.decode(), add_special_tokens=False).ids, np.uint32)
        return self.encoding.encode_to_numpy(part.decode())

    def encode_parts(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of parts one after the other, the number of ids of each, and the order in which they come."""
        # A space before a sure byte always begins a token, so such parts are encoded in one call.
        spaced = np.fromiter((1 < len(p) < LONG and p[0] == 32 and not _UNSURE[p[1]] and p not in self.added for p in parts), bool, len(parts))
        order = np.concatenate([np.flatnonzero(spaced), np.flatnonzero(~spaced)])
        together = b"".join(parts[k] for k in order[: spaced.sum()].tolist())
        ids = [self.encoding.encode_to_numpy(together.decode())]
        ids += [self._encoded(parts[k]) for k in order[spaced.sum() :].tolist()]
        ids = np.concatenate(ids)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))[order]
        edges = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(sizes)) + 1
        return ids, np.diff(edges, prepend=0), order

    def _learn(self, hashes: np.ndarray, parts: list[bytes]) -> None:
        ids, counts, order = self.encode_parts(parts)
        new = np.stack([len(self.pool) + np.cumsum(counts) - counts, counts], 1)
        self.pool = np.concatenate([self.pool, ids.astype(np.uint32, copy=False)])
        self.known, self.place = np.concatenate([self.known, hashes[order]]), np.concatenate([self.place, new])
        order = np.argsort(self.known, kind="stable")
        self.known, self.place = self.known[order], self.place[order]

    def _added_places(self, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        """Start and end of each added token in the rows, one after the other."""
        if not self.any_added.search(raw):
            return np.zeros(0, np.int64)
        rows = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
        return np.array([at for a, b in rows for found in self.any_added.finditer(raw, a, b) for at in found.span()], np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows one after the other, and where each row's ids begin."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        cut = np.zeros(len(data) + 1, bool)
        sure = ~_UNSURE[data]
        cut[1 : len(data) - 1] = (data[1:-1] == 32) & sure[2:]
        lines = np.flatnonzero((data[1:-1] == 10) & sure[2:] & sure[:-2]) + 1
        cut[lines] = cut[lines + 1] = True
        raw = data.tobytes()
        added = self._added_places(raw, offsets)
        # White space at the end of a row or before an added token stays together, and so does an added token.
        ends = np.concatenate([offsets[1:], added[::2]])
        ends = ends[ends > 0]
        cut[ends[data[ends - 1] == 32] - 1] = False
        for start, end in added.reshape(-1, 2).tolist():
            cut[start:end] = False
        cut[offsets] = cut[added] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        hashes, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, hashes)
        new = np.flatnonzero((at == len(self.known)) | (self.known[np.minimum(at, len(self.known) - 1)] != hashes) if len(self.known) else np.ones(len(hashes), bool))
        if len(new):
            if len(self.known) > KNOWN_PARTS:
                self._forget()
                new = np.arange(len(hashes))
            self._learn(hashes[new], [raw[s:e] for s, e in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)])
            at = np.searchsorted(self.known, hashes)
        begin, count = self.place[at[which]].T
        total = np.concatenate([[0], np.cumsum(count)])
        ids = self.pool[np.repeat(begin - total[:-1], count) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]


def _pieces_of(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    bpe = ByteBpe(path)
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column(1)):
            ids, begins = bpe.encode(data, offsets)
            lengths = np.diff(begins) + 1
            pieces = -(-lengths // capacity)
            which = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            # Only the first piece may be shorter than a sequence.
            stop = lengths[which] - (pieces[which] - 1 - piece) * capacity
            start = np.maximum(stop - capacity, 0)
            raw, last = memoryview(ids.astype("<u4", copy=False)).cast("B"), end_id.to_bytes(4, "little")
            sums = []
            for a, b, ends in zip((4 * (begins[which] + start)).tolist(), (4 * (begins[which] + stop)).tolist(), (stop == lengths[which]).tolist(), strict=True):
                sums.append(zlib.crc32(last, zlib.crc32(raw[a : b - 4])) if ends else zlib.crc32(raw[a:b]))
            keys = batch.column(0).take(pa.array(which + row))
            yield pa.RecordBatch.from_arrays([keys, pa.array(piece, pa.int32()), pa.array(start), pa.array(stop - start), pa.array(sums, pa.int64())], schema=schema)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut each document's ids into pieces of at most `capacity`.

    `end_id` ends every document; a null or empty text is that id alone. Of a longer document the
    first piece may be shorter, all others are full. Returns the id column, `piece` from 0, `start`
    (the document's ids before the piece), `length` and `ids_crc32`, the CRC-32 of the piece's ids as
    little-endian unsigned 32-bit numbers. Repeated rows are packed as often as they occur. The
    tokenizer's file is sent to every executor.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rstrip("/").rsplit("/", 1)[-1]
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    columns = ", ".join([f"`{id_col}` {rows.schema[0].dataType.simpleString()}", PIECES])

    def pieces(batches):
        first = next(batches, None)
        if first is None:
            return
        fields = [pa.field(id_col, first.schema.field(0).type), pa.field("piece", pa.int32())]
        fields += [pa.field(x, pa.int64()) for x in ("start", "length", "ids_crc32")]
        yield from _pieces_of((b for part in ([first], batches) for b in part), SparkFiles.get(name), capacity, end_id, pa.schema(fields))

    return rows.mapInArrow(pieces, columns)


@dataclass(frozen=True)
class Slots:
    """Where pieces of one length go: those of rank `rank` and up, `each` to a sequence from `sequence` on."""

    length: int
    rank: int
    sequence: int
    each: int
    offset: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> tuple[list[Slots], int]:
    """Pack pieces given as counts by length; returns the slots and the number of sequences.

    The work depends on the number of different lengths, not on that of pieces.
    """
    left = {n: c for n, c in histogram.items() if c > 0}
    if any(n < 1 or n > capacity for n in left):
        raise ValueError("a piece is empty or longer than a sequence")
    taken = dict.fromkeys(left, 0)
    slots: list[Slots] = []
    gaps: list[tuple[int, int, int]] = []  # gap, first sequence, number of sequences
    sequences = 0

    def place(length: int, sequence: int, count: int, each: int, gap: int) -> None:
        slots.append(Slots(length, taken[length], sequence, each, capacity - gap))
        taken[length] += count
        left[length] -= count

    def keep(gap: int, sequence: int, count: int) -> None:
        if gap and count:
            insort(gaps, (gap, sequence, count))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        a = large[-1]
        fits = [b for b in large if b <= capacity - a and (b != a or left[a] > 1)]
        b = fits[-1] if fits else None
        count = left[a] if b is None else left[a] // 2 if a == b else min(left[a], left[b])
        place(a, sequences, count, 1, capacity)
        if b is not None:
            place(b, sequences, count, 1, capacity - a)
        keep(capacity - a - (b or 0), sequences, count)
        sequences += count
        large = [n for n in large if left[n]]
    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            at = bisect_left(gaps, (n,))
            if at == len(gaps):
                new = -(-left[n] // (capacity // n))
                keep(capacity, sequences, new)
                sequences += new
                continue
            gap, first, count = gaps.pop(at)
            each = min(gap // n, left[n])
            full = min(count, left[n] // each)
            place(n, first, full * each, each, gap)
            keep(gap - each * n, first, full)
            keep(gap, first + full, count - full)
    return slots, sequences


RANKED_TOGETHER = 50_000


def pack_pieces(pieces: DataFrame, capacity: int = 1024, id_col: str = "doc_id") -> DataFrame:
    """Add `sequence_id` and `offset` to pieces, so that sequences hold at most `capacity` ids without gaps.

    A piece's rank among those of its length is its rank in a bucket of bounded size plus the sizes
    of the buckets before, so even a length that most pieces share is ranked in parallel.
    """
    buckets = max(1, -(-pieces.count() // RANKED_TOGETHER))
    keyed = pieces.withColumn("_bucket", F.pmod(F.xxhash64(id_col, "piece"), F.lit(buckets)).cast("int"))
    sizes = keyed.groupBy("length", "_bucket").count()
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).toLocalIterator()}
    slots, _ = plan_packing(histogram, capacity)
    slots = sorted(slots, key=lambda s: (s.length, s.rank))
    keys = np.array([(s.length << 48) + s.rank for s in slots], np.int64)
    table = np.array([(s.rank, s.sequence, s.each, s.offset) for s in slots], np.int64).reshape(-1, 4)

    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    within = Window.partitionBy("length", "_bucket").orderBy(id_col, "piece", "ids_crc32")
    ranked = keyed.withColumn("_rank", F.row_number().over(within) - 1).join(sizes, ["length", "_bucket"])

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = np.asarray(length), np.asarray(rank)
        first, sequence, each, offset = table[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
        k = rank - first
        return pa.StructArray.from_arrays([pa.array(sequence + k // each), pa.array(offset + k % each * length)], ["sequence_id", "offset"])

    placed = ranked.withColumn("_slot", slot(F.col("length"), F.col("_rank") + F.col("_before")))
    return placed.select(id_col, "piece", "start", "length", "ids_crc32", "_slot.sequence_id", "_slot.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole documents and pack them into sequences of at most `capacity` ids.

    One row per piece; see `token_pieces` and `pack_pieces`. An empty table gives no rows. Texts are
    tokenised once: the narrow table of pieces is checkpointed before it is packed.
    """
    return pack_pieces(reliable_checkpoint(token_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col)), capacity, id_col)
