"""Suffix arrays of byte strings by induced sorting, vectorised in numpy.

Suffixes are classed as larger or smaller than their right neighbour. The leftmost smaller ones cut the
string into short substrings; these are sorted, named by rank, and the string of names is sorted in turn.
From the order of those few suffixes one scan up and one down the buckets of first bytes induces all
others. A scan takes a bucket at a time: all suffixes that a bucket induces are placed at once.
"""

from __future__ import annotations

import numpy as np

from benchlake.llm.text_bytes import SpanHasher


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the empty suffix is the smallest."""
    n = len(text)
    if not n:
        return np.zeros(0, bool)
    change = np.empty(n, bool)
    change[:-1], change[-1] = text[:-1] != text[1:], True
    rises = np.append(text[:-1] < text[1:], False)
    at = np.flatnonzero(change)
    return np.repeat(rises[at], np.diff(at, prepend=-1))


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order (or only by first byte)."""
    n = len(text)
    counts = np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    starts = ends - counts
    order = np.empty(n, np.int32)
    firsts = text[leftmost]
    groups = np.searchsorted(firsts, np.arange(257))

    def put(found: list[np.ndarray], edge: np.ndarray, up: bool) -> None:
        """File suffixes under their first bytes, in the order found, from the free edge of each bucket."""
        if not found:
            return
        new = np.concatenate(found)
        byte = text[new]
        by_byte = np.argsort(byte, kind="stable")
        new, sizes = new[by_byte], np.bincount(byte, minlength=256)
        within = np.arange(len(new)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        order[np.repeat(edge, sizes) + within if up else np.repeat(edge, sizes) - 1 - within] = new
        edge += sizes if up else -sizes

    head = starts.copy()
    if not smaller[n - 1]:
        put([np.array([n - 1], np.int32)], head, True)
    for c in np.flatnonzero(counts).tolist():
        found, low = [], starts[c]
        while low < head[c]:  # larger suffixes with the same first byte come one after the other
            wave = order[low : head[c]]
            low = head[c]
            before = wave[wave > 0] - 1
            before = before[~smaller[before]]
            same = text[before] == c
            more = before[same]
            order[low : low + len(more)] = more
            head[c] += len(more)
            found.append(before[~same])
        before = leftmost[groups[c] : groups[c + 1]]
        found.append(before[before > 0] - 1)
        put(found, head, True)
    tail = ends.copy()
    for c in np.flatnonzero(counts)[::-1].tolist():
        found, high = [], ends[c]
        while high > tail[c]:
            wave = order[tail[c] : high][::-1]
            high = tail[c]
            before = wave[wave > 0] - 1
            before = before[smaller[before]]
            same = text[before] == c
            more = before[same]
            order[high - len(more) : high] = more[::-1]
            tail[c] -= len(more)
            found.append(before[~same])
        before = order[starts[c] : head[c]][::-1]
        before = before[before > 0] - 1
        found.append(before[smaller[before]])
        put(found, tail, False)
    return order


def _order_of_names(names: np.ndarray) -> np.ndarray:
    """Suffixes of a string of names in order, by recursion on pairs of names that are still tied."""
    ranks, reach = names.astype(np.int64), 1
    n = len(ranks)
    order = np.argsort(ranks, kind="stable")
    while True:
        ordered = ranks[order]
        new = np.ones(n, bool)
        new[1:] = ordered[1:] != ordered[:-1]
        first = np.flatnonzero(new)
        sizes = np.diff(first, append=n)
        if len(first) == n:
            return order
        # A rank is the place of a group's first suffix, so groups that are settled keep theirs.
        ranks[order] = np.repeat(first, sizes)
        tied = np.flatnonzero(np.repeat(sizes > 1, sizes))
        open_ = order[tied]
        following = np.where(open_ + reach < n, ranks[np.minimum(open_ + reach, n - 1)] + 1, 0)
        by = np.argsort(ranks[open_] * (n + 1) + following, kind="stable")
        open_, following = open_[by], following[by]
        order[tied] = open_
        apart = np.ones(len(open_), bool)
        group = ranks[open_]
        apart[1:] = (group[1:] != group[:-1]) | (following[1:] != following[:-1])
        at = np.flatnonzero(apart)
        ranks[open_] = np.repeat(tied[at], np.diff(at, append=len(open_)))
        reach *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a uint8 array, smallest suffix first."""
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    smaller = _smaller_than_next(text)
    leftmost = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    if len(leftmost):
        by_byte = leftmost[np.argsort(text[leftmost], kind="stable")]
        is_leftmost = np.zeros(n, bool)
        is_leftmost[leftmost] = True
        order = _induce(text, smaller, by_byte)
        order = order[is_leftmost[order]]
        # Substrings from one leftmost suffix to the next are now sorted; equal ones get one name.
        until = np.full(n, n, np.int64)
        until[leftmost[:-1]] = leftmost[1:] + 1
        hashes = SpanHasher(text)(order, until[order])
        names = np.zeros(n, np.int32)
        names[order] = np.cumsum(np.append(False, hashes[1:] != hashes[:-1]))
        leftmost = leftmost[_order_of_names(names[leftmost])]
    return _induce(text, smaller, leftmost)


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, how many bytes it shares with the one before it in the suffix array.

    A value can only be larger than its left neighbour's less one where the bytes before both suffixes
    differ; only there bytes are compared, eight at a time.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    before = np.empty(n, np.int64)
    before[order[1:]], before[order[0]] = order[:-1], -1
    known = np.zeros(n, bool)
    known[1:] = (before[1:] > 0) & (text[:-1] == text[before[1:] - 1])
    at = np.flatnonzero(~known)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.ndarray(n + 1, "<u8", padded, strides=(1,))
    shared = np.zeros(len(at), np.int64)
    left = np.flatnonzero(before[at] >= 0)
    while len(left):
        a, b = at[left] + shared[left], before[at[left]] + shared[left]
        apart = words[np.minimum(a, n)] ^ words[np.minimum(b, n)]
        equal = np.where(apart == 0, 8, np.bitwise_count((apart & (~apart + np.uint64(1))) - np.uint64(1)) >> 3)
        equal = np.minimum(equal, n - np.maximum(a, b))
        shared[left] += equal
        left = left[equal == 8]
    values = np.repeat(shared + at, np.diff(at, append=n)) - np.arange(n)
    return np.maximum(values, 0)
