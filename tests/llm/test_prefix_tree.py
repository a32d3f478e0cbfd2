"""The tree of shared beginnings against a plain dictionary of prefixes, on small made-up chats."""

from __future__ import annotations

import hashlib
import random

import pytest

from benchlake.llm import prefix_tree as P


def plain_tree(chats):
    """All nodes from a dictionary of prefixes; `chats` maps ids to lists of (role, text)."""
    members = {}
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, ids in members.items():
        below = [m for m in members if m[: len(node)] == node]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        leaves = sum(not any(len(k) == len(m) + 1 and k[: len(m)] == m for k in below) for m in below)
        ends = ",".join(str(c) for c in sorted(ids) if len(chats[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(m) == len(node) + 1 for m in below)
        out.append((min(ids), len(node), parent, len(ids), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def chats_like(rng, n):
    line = [("user", "hi"), ("assistant", "hello — ü"), ("user", ""), ("assistant", "hi")]
    return {c * 3: [rng.choice(line) for _ in range(rng.choice([0, 1, 2, 3, 5]))] for c in range(n)}


@pytest.mark.parametrize("turns_in_part", [P.TURNS_IN_PART, 40])
def test_nodes_match_a_dictionary_of_prefixes(spark, monkeypatch, turns_in_part):
    """Also with many small partitions, whose border nodes are merged."""
    monkeypatch.setattr(P, "TURNS_IN_PART", turns_in_part)
    chats = chats_like(random.Random(2), 150)
    rows = [(c, k, role, text, "clash") for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = P.prefix_tree(turns, ids)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    assert sorted(map(tuple, got.collect()), key=repr) == plain_tree(chats)


def test_odd_rows(spark):
    """Null turns come first, null roles and texts are empty, and rows without an id are one conversation."""
    rows = [(5, 1, "user", "b"), (5, None, None, "a"), (4, 0, "", "a"), (4, 0, "user", None), (None, 1, "", "a"), (None, 2, "x", "y" * 2_000_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {(r.depth, r.conv_id): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes) for r in P.prefix_tree(turns).collect()}
    assert got == {(0, 4): (None, 3, 1, 3, 2), (1, 4): (4, 3, 3, 3, 2), (2, 4): (4, 1, 0, 1, 0), (2, 5): (4, 1, 0, 1, 0), (2, None): (4, 1, 0, 1, 0)}
    assert P.prefix_tree(turns.where("turn > 9")).count() == 0


def test_a_long_chat_that_many_share(spark):
    long = [("user", f"turn {k}") for k in range(3000)]
    chats = {c: long[: 3000 - c % 2] for c in range(30)}
    turns = spark.createDataFrame([(c, k, r, t) for c, turns in chats.items() for k, (r, t) in enumerate(turns)], "conv_id long, turn int, role string, text string")
    rows = P.prefix_tree(turns).collect()
    assert len(rows) == 3001 and {r.n_convs for r in rows} == {30, 15}
    assert max(r.saved_bytes for r in rows) == sum(29 * len(t) for _, t in long[:-1]) + 14 * len(long[-1][1])
