"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has a bit for each of 64 majority votes among the hashes of a text's word shingles.
Fingerprints that differ in few bits are found without comparing all: cut into segments, two of them
must agree in one segment up to a small number of bits. So each fingerprint is filed under its
segments, looks up every value in the small Hamming ball around each of its own, and what it meets is
verified over all 64 bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benchlake.llm.components import connected_components
from benchlake.llm.text_bytes import text_blocks
from benchlake.workspace import reliable_checkpoint

SEED = 42
SEGMENTS = 2
SEGMENT_BITS = 64 // SEGMENTS


def _fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    out = []
    for _, data, offsets in text_blocks(texts):
        raw, ends = data.tobytes(), offsets.tolist()
        rows = [raw[a:b].lower().split() for a, b in zip(ends, ends[1:], strict=False)]
        counts = np.fromiter(map(len, rows), np.int64, len(rows))
        flat = b" ".join(b" ".join(r) for r in rows if r)
        spaces = np.flatnonzero(np.frombuffer(flat, np.uint8) == 32)
        starts, stops = np.concatenate([[0], spaces + 1]), np.append(spaces, len(flat))
        shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
        row = np.repeat(np.arange(len(rows)), shingles)
        begins = np.concatenate([[0], np.cumsum(shingles)])
        word = (np.cumsum(counts) - counts)[row] + np.arange(len(row)) - begins[row]
        last = word + np.minimum(counts[row], shingle) - 1
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(flat[a:b], SEED) for a, b in zip(starts[word].tolist(), stops[last].tolist(), strict=True)), np.uint64, len(row))
        values = np.zeros(len(rows), np.uint64)
        if len(row):
            bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            some = np.flatnonzero(shingles)
            votes = np.add.reduceat(bits, begins[some], axis=0, dtype=np.int32)
            values[some] = np.packbits(2 * votes > shingles[some][:, None], axis=1, bitorder="little").view("<u8")[:, 0]
        out.append(values)
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def simhash(text: Column, shingle: int = 3) -> Column:
    """64-bit fingerprint of a text as a long, from XXH64 hashes (seed 42) of its word shingles.

    Words are runs of other than ASCII white space, with A-Z in lower case; repeated shingles vote
    each time. A text with fewer words is one shingle; a null text, or one without words, has the
    fingerprint 0.
    """

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(_fingerprints(texts, shingle).view(np.int64))

    return hashed(text)


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs `a`, `b` of the different values in `fingerprint` that differ in at most `max_bits` bits.

    A pair can come once for each segment in which it meets. Of two fingerprints, only the one with
    the highest of a segment's differing bits set looks up the other.
    """
    ball = [sum(1 << bit for bit in bits) for n in range(max_bits // SEGMENTS + 1) for bits in combinations(range(SEGMENT_BITS), n)]
    low = (1 << SEGMENT_BITS) - 1
    segments = F.array(*(F.shiftrightunsigned("fingerprint", k * SEGMENT_BITS).bitwiseAND(F.lit(low)) for k in range(SEGMENTS)))
    filed = fingerprints.select("fingerprint", F.posexplode(segments).alias("segment", "value"))
    looks = filed.select(F.col("fingerprint").alias("a"), "segment", "value", F.explode(F.array(*(F.struct(F.lit(m).cast("long").alias("mask"), F.lit((1 << m.bit_length()) >> 1).cast("long").alias("top")) for m in ball))).alias("m"))
    looks = looks.where("m.top = 0 or (value & m.top) <> 0").select("a", "segment", F.expr("value ^ m.mask").alias("value"))
    # Spark takes `looks` for as small as the fingerprints it comes from, and would broadcast its many rows.
    met = looks.hint("merge").join(filed.withColumnRenamed("fingerprint", "b"), ["segment", "value"]).where(f"a <> b and bit_count(a ^ b) <= {int(max_bits)}")
    return met.select("a", "b")


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's `fingerprint` (long) and `component_id`, the smallest id it is linked to.

    Fingerprints link at `max_bits` or fewer differing bits, and links carry on. Documents with the
    same fingerprint are one node from the start, so copies are never paired up. A row without an id
    can't be its group's smallest; a group of such rows alone has a null component.
    """
    prints = reliable_checkpoint(docs.select(F.col(id_col), simhash(F.col(text_col).cast("string"), shingle).alias("fingerprint")))
    nodes = prints.groupBy("fingerprint").agg(F.min(id_col).alias("_first"))
    links = fingerprint_links(nodes, max_bits)
    parts = connected_components(links)
    # Components go by fingerprint; the smallest id is taken over each component's fingerprints.
    tops = nodes.join(parts, nodes["fingerprint"] == parts["node"], "left").select("fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_top"))
    first = tops.groupBy("_top").agg(F.min("_first").alias("component_id"))
    named = tops.join(first, "_top").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
