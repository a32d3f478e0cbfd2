"""Exact duplicates against a plain dictionary of texts, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from benchlake.llm import exact_copies as E


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=repr)


@pytest.mark.parametrize("run_rows", [E.ROWS_IN_RUN, 3])
def test_copies_match_a_dictionary_of_texts(spark, monkeypatch, run_rows):
    """Also with many short runs, which take more and wider rounds."""
    monkeypatch.setattr(E, "ROWS_IN_RUN", run_rows)
    monkeypatch.setattr(E, "WIDEST_MERGE", 3)
    rng = random.Random(3)
    texts = ["", None, " ", "\n\t ", "a b", "a b", "a  b", "a\n b", " a b", "ü" * 9, "x y " * 400_000, " " * 1_200_000 + "end"]
    rows = [(i, rng.choice(texts[:10]) if i % 3 else f"own {i}") for i in range(200)]
    rows += [(500, t) for t in texts] + [(None, "a b"), (None, "only without id"), (None, "only without id"), (7, "twice"), (7, "twice")]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, digest string").repartition(7)
    got = E.exact_copies(docs).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=repr) == expected(rows)
    stay = [r for r in got if r.kept]
    assert len(stay) == len({r.text_sha256 for r in got}) == len({r.text_sha256 for r in stay})
    assert all(r.doc_id == r.keep_id for r in stay)


def test_an_empty_table_has_no_copies(spark):
    assert E.exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
