"""Aligned tokens of two tokenizers against a plain version, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from benchlake.llm import alignment as A

WORDS = "alder Birch's cedar dune2024 ember fjord grøve heath 入江 juniper <s> </s> <|endoftext|> <0x0A> naïve oak, \U0001f332pine".split()
BREAKS = [" "] * 12 + ["  ", "\n", "\n\n", " \n ", "\t", "   ", " ", "　", "\r\n", "-"]


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(8)
    prose = ["".join(rng.choice(WORDS) + rng.choice(BREAKS) for _ in range(rng.randrange(1, 90))) for _ in range(60)]
    odd = [None, "", " ", "\n", "   ", "a", "x" * 3000, "\x00", "a▁b", "▁", "  two  spaces  ", "\t\ttabs\t", "ab " * 700, "=-" * 900 + " " * 3000 + "."]
    return [*prose, *prose[:4], *odd]


def plain_alignment(texts, files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    letters = decoders.ByteLevel()
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(printable))}
    assert letters.decode([chr(288)]) == " " and byte_of[chr(288)] == 32
    rows, documents = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spell_a = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        spell_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or b"".join(spell_a) != (" " + text).encode() or b"".join(spell_b) != (" " + text).encode():
            rows.append(([], [], [], Counter()))
            continue
        ends_a, ends_b = np.cumsum(list(map(len, spell_a))).tolist(), np.cumsum(list(map(len, spell_b))).tolist()
        borders = sorted(set(ends_a) & set(ends_b))
        groups = defaultdict(lambda: ([], []))
        for side, (ids, ends) in enumerate(((a, ends_a), (b, ends_b))):
            for i, end in zip(ids, ends):
                groups[next(e for e in borders if e >= end)][side].append(i)
        ordered = [groups[e] for e in borders]
        links = Counter((x, y) for ga, gb in ordered for x in ga for y in gb)
        documents.update(links.keys())
        rows.append((a, b, ordered, links))
    highest = Counter()
    for (x, _), n in documents.items():
        highest[x] = max(highest[x], n)
    out = []
    for a, b, groups, links in rows:
        written = ";".join(f"{','.join(map(str, ga))}|{','.join(map(str, gb))}" for ga, gb in groups)
        best = sum(n for pair, n in links.items() if documents[pair] == highest[pair[0]])
        total = sum(n * documents[pair] for pair, n in links.items())
        out.append((len(a), len(b), len(groups), sum(links.values()), best, total, hashlib.sha256(written.encode()).hexdigest() if a else ""))
    return out


@pytest.mark.parametrize("block", [(A.BLOCK_DOCUMENTS, A.BLOCK_PAIRS), (1 << 16, 500)])
def test_alignment_matches_a_plain_version(spark, monkeypatch, texts, files, block):
    """Also with many small blocks of documents."""
    monkeypatch.setattr(A, "BLOCK_PAIRS", block[1])
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, slot string").repartition(3)
    got = A.aligned_tokens(docs, *files).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == plain_alignment(texts, files)


def test_bitmaps_read_back():
    rng = np.random.default_rng(4)
    sets = [np.sort(rng.choice(65536, n, replace=False)) for n in (1, 5, 60_000, 3000, 9000)] + [np.arange(17), np.array([65535])]
    packed = A.packed_bitmaps(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    slots, of = A.unpacked_bitmaps(packed)
    assert all(np.array_equal(np.sort(slots[of == k]), s) for k, s in enumerate(sets))
    assert all(len(p.as_py()) <= min(2 * len(s), 8193) for p, s in zip(packed, sets))


def test_a_long_text_and_an_empty_table(spark, files):
    text = "one two\n" * 200_000 + " " * 1_000_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = A.aligned_tokens(docs, *files).first()
    assert row.n_a > 400_000 and row.n_groups > 400_000 and row.n_links >= row.n_groups
    assert A.aligned_tokens(docs.where("doc_id = 2"), *files).count() == 0
