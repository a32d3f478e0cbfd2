"""The tree of beginnings that conversations share, to see what training on each beginning once would save.

Conversations are sorted by their turns, so that those with a common beginning stand together, and spread
over partitions by range. Within a partition, neighbours are linked by how many first turns they share.
The links are taken deepest first and joined by union-find: whenever two groups of conversations join, the
turn after which they part ways is a branching node. What a partition knows about nodes that reach beyond
its border is contracted to one row each, and these rows are merged across borders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benchlake.workspace import reliable_checkpoint

TURN = 16  # bytes that stand for a turn in a path
TURNS_IN_PART = 200_000
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = [("part", pa.int32()), ("key", pa.binary()), ("parent_key", pa.binary()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), ("ends_sha256", pa.string())]
NODE += [(c, pa.int64()) for c in ("depth", "n_convs", "n_children", "n_leaves", "saved_bytes")]
NODE_SCHEMA = "part int, key binary, parent_key binary, conv_id long, parent_conv_id long, ends_sha256 string, depth long, n_convs long, n_children long, n_leaves long, saved_bytes long"


def _smallest(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


def shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths have in common."""
    most, k = min(len(a), len(b)) // TURN, 0
    if a[: most * TURN] == b[: most * TURN]:
        return most
    while a[k * TURN : (k + 1) * TURN] == b[k * TURN : (k + 1) * TURN]:
        k += 1
    return k


@dataclass
class Group:
    """Paths `low` to `high` that share their first `depth` turns, and the groups they part into."""

    low: int
    high: int
    depth: int
    first: int | None
    parts: int = 0  # branches that begin with a later path than the group's first
    below: list[Group] = field(default_factory=list)


def joined_groups(depths: list[int], shared: list[int], firsts: list[int | None]) -> Group:
    """Join sorted paths to one tree; `shared[k]` is what path k has in common with the one before."""
    groups = [Group(k, k, depth, first) for k, (depth, first) in enumerate(zip(depths, firsts, strict=True))]
    up = list(range(len(groups)))

    def top(k: int) -> int:
        while up[k] != k:
            up[k] = k = up[up[k]]
        return k

    for k in sorted(range(1, len(groups)), key=lambda k: -shared[k]):
        left, right = top(k - 1), top(k)
        a, b = groups[left], groups[right]
        if a.depth > shared[k]:
            a = Group(a.low, a.high, shared[k], a.first, 0, [a])
        same = b.depth == shared[k]
        a.below += b.below if same else [b]
        a.parts += 1 + (b.parts if same else 0)
        a.high, a.first = b.high, _smallest(a.first, b.first)
        up[right], groups[left] = left, a
    return groups[top(0)]


def _nodes_of(table: pa.Table) -> Iterator[tuple]:
    """One row per node of the paths in a partition, in the order of NODE."""
    table = table.sort_by("path")
    part, paths, sizes, firsts, counts, ends = (table.column(c).to_pylist() for c in ("part", "path", "sizes", "first", "n", "ends"))
    before, after = (table.column(c)[0].as_py() for c in ("before", "after"))
    shared = [-1 if before is None else shared_turns(before, paths[0])]
    shared += [shared_turns(a, b) for a, b in zip(paths, paths[1:], strict=False)]
    beyond = -1 if after is None else shared_turns(paths[-1], after)

    upto = []  # bytes of each path's first d turns
    for own in sizes:
        upto.append([0])
        for size in own:
            upto[-1].append(upto[-1][-1] + size)
    # Running sums over the paths: conversations, their bytes, leaves, and bytes of turns no earlier path begins with.
    convs, total, leaves, new = [0], [0], [0], [0]
    for k, own in enumerate(upto):
        follows = shared[k + 1] if k + 1 < len(paths) else beyond
        convs.append(convs[-1] + counts[k])
        total.append(total[-1] + counts[k] * own[-1])
        leaves.append(leaves[-1] + (follows < len(sizes[k])))
        new.append(new[-1] + own[-1] - own[max(shared[k], 0)])

    def keys_of(path: bytes, deepest: int) -> list[bytes]:
        hashed, keys = hashlib.sha256(), []
        for k in range(deepest + 1):
            keys.append(hashed.digest())
            hashed.update(path[k * TURN : (k + 1) * TURN])
        return keys

    left, right = keys_of(paths[0], shared[0]), keys_of(paths[-1], beyond)

    def key(group: Group, depth: int) -> bytes | None:
        """The name of a node that goes on in another partition."""
        if group.low == 0 and depth < len(left):
            return left[depth]
        return right[depth] if group.high == len(paths) - 1 and depth < len(right) else None

    whole = joined_groups(list(map(len, sizes)), shared, firsts)
    waiting: list[tuple[Group, int, int | None, bytes | None]] = [(whole, 0, None, None)]
    while waiting:
        group, depth, parent, parent_key = waiting.pop()
        low, high, own = group.low, group.high + 1, upto[group.low]
        n = convs[high] - convs[low]
        while depth <= group.depth:
            known = max(shared[low], depth - 1, 0)  # of the first path, turns counted elsewhere
            saved = total[high] - total[low] - n * own[max(depth - 1, 0)] - (new[high] - new[low + 1]) - (own[-1] - own[known])
            # A child counts where the first path that goes through it stands.
            children = (len(sizes[low]) > depth and shared[low] <= depth) + (group.parts if depth == group.depth else 0)
            name = key(group, depth)
            ended = ends[low] if len(sizes[low]) == depth else None
            yield part[0], name, parent_key, group.first, parent, ended, depth, n, children, leaves[high] - leaves[low], saved
            parent, parent_key, depth = group.first, name, depth + 1
        waiting += [(b, depth, parent, parent_key) for b in group.below]


def _ends_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's ids, joined by commas; rows come in order of key and id."""
    last, hashed = None, None
    for batch in batches:
        keys, done = batch.column(0).to_pylist(), []
        ids = ["" if i is None else str(i) for i in batch.column(1).to_pylist()]
        begin = 0
        for k in range(1, len(keys) + 1):
            if k < len(keys) and keys[k] == keys[begin]:
                continue
            text = ",".join(ids[begin:k]).encode()
            if keys[begin] == last:
                hashed.update(b"," + text)
            else:
                if last is not None:
                    done.append((last, hashed.hexdigest()))
                last, hashed = keys[begin], hashlib.sha256(text)
            begin = k
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], names=["key", "ends"])
    if last is not None:
        yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([hashed.hexdigest()], pa.string())], names=["key", "ends"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every different beginning of the conversations in `turns` (`conv_id`, `turn`, `role`, `text`).

    Turns stand in the order of `turn` (null first), then of role and text; a null role or text is an empty
    one. `conversations` may name further `conv_id`s, which have no turns. Rows without a `conv_id` are one
    conversation, whose id is never the smallest of several. A node is a sequence of first turns, from the
    root without any. Returns per node `conv_id` (the smallest with that beginning), `depth`,
    `parent_conv_id` (null for the root), `n_convs`, `n_children`, `n_leaves` (nodes without children from
    here on), `saved_bytes` (text that would be saved from here on if each node were kept once) and
    `ends_sha256` (over the ascending ids, joined by commas, of conversations that end here). Without
    conversations there are no nodes.

    A conversation travels as one row of 16 bytes a turn. The ids of equal conversations pass through one
    task to be hashed in order, but are never held together.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    named = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    turn = F.struct("turn", role.alias("role"), F.sha2(named, 256).substr(1, 2 * TURN).alias("name"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    path = F.unhex(F.array_join("t.name", ""))
    whole = reliable_checkpoint(whole.select("conv_id", path.alias("path"), F.col("t.size").alias("sizes"), F.unhex(F.sha2(path, 256)).alias("key")))

    ends = whole.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(_ends_of, "key binary, ends string")
    paths = whole.groupBy("key", "path").agg(F.min("conv_id").alias("first"), F.count("*").alias("n"), F.first("sizes").alias("sizes")).join(ends, "key")
    n_turns = whole.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    ranged = paths.repartitionByRange(max(1, n_turns // TURNS_IN_PART), "path").withColumn("part", F.spark_partition_id())
    ranged = reliable_checkpoint(ranged)

    # One row per partition, so this window is small.
    in_order = Window.orderBy("part")
    borders = ranged.groupBy("part").agg(F.min("path").alias("path"), F.max("path").alias("_last"))
    borders = borders.select("part", "path", F.lag("_last").over(in_order).alias("before"), F.lead("path").over(in_order).alias("after"))
    # A partition's first path carries the paths that stand beside the partition.
    with_borders = ranged.join(borders, ["part", "path"], "left")

    def nodes_of(table: pa.Table) -> pa.Table:
        rows = list(_nodes_of(table))
        return pa.table([pa.array(column, kind) for column, (_, kind) in zip(zip(*rows, strict=True), NODE, strict=True)], [name for name, _ in NODE])

    nodes = reliable_checkpoint(with_borders.groupBy("part").applyInArrow(nodes_of, NODE_SCHEMA))
    crossing = nodes.where("key is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    merged = crossing.groupBy("key").agg(F.min_by(F.struct("part", "parent_key"), "part").alias("at"), F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"), F.first("depth").alias("depth"), *sums)
    # Each partition looks up the merged parents among its own, so that no border node gathers all its children.
    parents = crossing.select("part", "key").join(merged.select("key", F.col("conv_id").alias("_top")), "key").withColumnRenamed("key", "parent_key")
    columns = ["part", "parent_key", "conv_id", "parent_conv_id", "ends_sha256", "depth", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    merged = merged.select("at.*", "conv_id", F.lit(None).cast("long").alias("parent_conv_id"), *columns[4:])
    every = nodes.where("key is null").select(*columns).unionByName(merged).join(parents, ["part", "parent_key"], "left")
    parent = F.when(F.col("parent_key").isNotNull(), F.col("_top")).otherwise(F.col("parent_conv_id"))
    return every.select("conv_id", "depth", parent.alias("parent_conv_id"), *columns[6:], F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
