"""Nearest neighbours by inner product with learned binary codes and multi-index hashing.

Vectors get a binary code from a learned rotation. Codes are cut into bytes, and each byte has a table
of the rows by value. If two codes differ in at most `radius` bits, then in some byte they differ in no
more than its share of them (the pigeonhole principle), so probing every table with all values that near
retrieves every code within the radius. Only those are compared as vectors.

Rotation and radius are learned from a bounded sample; all vectors are indexed. Queries meet all vectors
in blocks of bounded size, and each block passes on no more than its own nearest few.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benchlake.workspace import reliable_checkpoint

TABLES = 8  # one for each byte of a code
VECTORS_IN_BLOCK, QUERIES_IN_BLOCK = 8192, 2048
_BITS_OFF = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass
class Codes:
    """A projection to at most 64 bits, the largest norm, and the radius to search."""

    rotation: np.ndarray
    largest: float
    radius: int

    def of(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """One row of TABLES bytes for each vector.

        A further component levels the norms of the vectors searched, so that the largest inner product
        belongs to the smallest angle.
        """
        norms = np.linalg.norm(vectors, axis=1)
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.largest**2 - norms**2, 0))
        bits = np.column_stack([vectors, rest]) @ self.rotation > 0
        return np.packbits(np.pad(bits, ((0, 0), (0, 8 * TABLES - bits.shape[1]))), axis=1)


def learn_codes(sample: np.ndarray, largest: float, neighbours: int, sure: float = 0.97, rounds: int = 30, seed: int = 3) -> Codes:
    """Rotate the sample's principal axes so that its signs lose least, and set the radius.

    The radius takes in the share `sure` of the nearest neighbours within the sample. Those in a larger
    table are nearer, so a search there finds at least as many.
    """
    rest = np.sqrt(np.maximum(largest**2 - (sample**2).sum(1), 0))
    whole = np.column_stack([sample, rest])
    bits = min(8 * TABLES, sample.shape[1])
    axes = np.linalg.eigh(whole.T @ whole)[1][:, ::-1][:, :bits]
    flat, turn = whole @ axes, np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(flat.T @ np.where(flat @ turn > 0, 1.0, -1.0))
        turn = u @ v
    codes = Codes(axes @ turn, largest, 0)
    queries = sample[:400]
    near = queries @ sample.T
    near[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    best = np.argsort(-near, 1)[:, : min(neighbours, len(sample) - 1)]
    off = np.bitwise_count(codes.of(queries, True)[:, None] ^ codes.of(sample)[best]).sum(2)
    codes.radius = int(np.quantile(off, sure, method="higher")) if off.size else 8 * TABLES
    return codes


class _Index:
    """Byte tables over the codes of a block of vectors."""

    def __init__(self, codes: Codes, ids: np.ndarray, vectors: np.ndarray):
        self.codes, self.ids, self.vectors = codes, ids, vectors
        self.bytes = codes.of(vectors)
        self.whole = self.bytes.view(np.uint64)[:, 0]
        self.rows = np.argsort(self.bytes, 0, kind="stable")
        self.first = np.stack([np.searchsorted(self.bytes[self.rows[:, t], t], np.arange(257)) for t in range(TABLES)])
        # Shares with sum(share + 1) > radius: codes within the radius are within the share somewhere.
        share, more = divmod(max(codes.radius - TABLES + 1, 0), TABLES)
        self.shares = [share + (t < more) for t in range(TABLES)]

    def within_radius(self, code: np.ndarray) -> np.ndarray:
        met = np.zeros(len(self.ids), bool)
        for t, share in enumerate(self.shares):
            for value in np.flatnonzero(_BITS_OFF[code[t]] <= share).tolist():
                met[self.rows[self.first[t, value] : self.first[t, value + 1], t]] = True
        rows = np.flatnonzero(met)
        return rows[np.bitwise_count(self.whole[rows] ^ code.view(np.uint64)[0]) <= self.codes.radius]

    def nearest(self, query_id: int, query: np.ndarray, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        rows = self.within_radius(code)
        rows = rows[self.ids[rows] != query_id]
        scores = (self.vectors[rows] * query).sum(1)
        if len(rows) > k:
            # All that tie with the k-th stay until the ids have decided.
            some = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[some], scores[some]
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[order]], scores[order]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, sample: int = 5000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The `k` nearest of `vectors` found for each of `queries`, by inner product in double precision.

    Returns `query_id`, `rank` from 1, `vec_id` and `score`; ties go to the smaller id, and a query is
    not its own neighbour. Vectors that are null, zero, of another length than most or not all finite
    numbers take no part; of rows that repeat an id the smallest vector counts. A query with fewer than
    `k` codes within the radius is compared with all vectors. `sample` bounds the vectors learned from.
    """

    def usable(df: DataFrame) -> DataFrame:
        numbers = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where("id is not null")
        fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
        return numbers.where(fine).groupBy("id").agg(F.min("v").alias("v"))

    vectors, queries = reliable_checkpoint(usable(vectors)), usable(queries)
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sizes = vectors.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return empty
    vectors, queries = vectors.where(F.size("v") == sizes["size"]), queries.where(F.size("v") == sizes["size"])
    queries = reliable_checkpoint(queries)
    largest = vectors.agg(F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).first()[0] ** 0.5
    picked = vectors.orderBy(F.xxhash64("id"), "id").limit(sample).select("v").toArrow()
    codes = learn_codes(_matrix(picked.column("v")), largest, k)
    parts = -(-sizes["count"] // VECTORS_IN_BLOCK), max(1, -(-queries.count() // QUERIES_IN_BLOCK))

    def blocks(df: DataFrame, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        return df.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(own)).alias(names[0]), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long"))).alias(names[1]))

    def search(found_codes: Codes):
        def nearest(block: pa.Table, asked: pa.Table) -> pa.Table:
            out = [[], [], []]
            if len(block) and len(asked):
                index = _Index(found_codes, block.column("id").to_numpy(), _matrix(block.column("v")))
                wanted = _matrix(asked.column("v"))
                for query_id, query, code in zip(asked.column("id").to_pylist(), wanted, found_codes.of(wanted, True), strict=True):
                    ids, scores = index.nearest(query_id, query, code, k)
                    for column, values in zip(out, (np.full(len(ids), query_id), ids, scores), strict=True):
                        column.append(values)
            return pa.table([pa.array(np.concatenate(c) if c else [], t) for c, t in zip(out, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])

        return nearest

    def run(queries: DataFrame, codes: Codes) -> DataFrame:
        left = blocks(vectors, *parts, ("vector_block", "query_block")).groupBy("vector_block", "query_block")
        right = blocks(queries, *parts[::-1], ("query_block", "vector_block")).groupBy("vector_block", "query_block")
        found = left.cogroup(right).applyInArrow(search(codes), "query_id long, vec_id long, score double")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    found = reliable_checkpoint(run(queries, codes))
    enough = found.where(F.col("rank") == min(k, max(1, sizes["count"] - 1))).select(F.col("query_id").alias("id"))
    few = reliable_checkpoint(queries.join(enough, "id", "left_anti"))
    if few.isEmpty():
        return found
    whole = Codes(codes.rotation, codes.largest, 8 * TABLES)
    return found.join(few.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(run(few, whole))
