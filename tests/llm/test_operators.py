"""The training-data operators against brute force and exact round trips, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from benchlake.llm import chat, decontamination, language_id, likelihood, nearest, packing, quality, repeats, simhash, toxicity
from benchlake.llm.labelled import Sample
from benchlake.llm.suffix_array import permuted_common_prefixes, suffix_array

WORDS = "alder birch cedar dune ember fjord grove heath inlet juniper kelp lagoon maple nettle oak pine".split()
ODD = [None, "", " ", "a", "é\n\n ü!", "x" * 5000, "one two"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: random words, copies, shared passages, short periods and odd values."""
    rng = random.Random(5)
    prose = [" ".join(rng.choice(WORDS) for _ in range(rng.randrange(5, 120))) for _ in range(40)]
    shared = " ".join(rng.choice(WORDS) for _ in range(30))
    mixed = [f"{p[:50]} {shared} {p[60:]}" for p in prose[:8]]
    return [*prose, *mixed, *prose[:5], "tick tock " * 40, *ODD]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_suffix_array_and_common_prefixes_match_sorting():
    rng = random.Random(1)
    for _ in range(300):
        text = bytes(rng.choice(b"ab\xff\x00c"[: rng.randrange(1, 6)]) for _ in range(rng.randrange(1, 60)))
        order = sorted(range(len(text)), key=lambda i: text[i:])
        data = np.frombuffer(text, np.uint8)
        assert suffix_array(data).tolist() == order
        shared = permuted_common_prefixes(data, np.array(order))
        for before, at in zip(order, order[1:]):
            assert shared[at] == len(os.path.commonprefix([text[before:], text[at:]]))


def without_repeats(texts: list[str | None]) -> dict[int, bytes]:
    """What is left of each text, by a set of all strings of 100 bytes."""
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(raw[k : k + 100])
        expected[i] = bytes(b for b, g in zip(raw, gone) if not g)
    return expected


def test_repeated_strings_match_a_set_of_all_strings(docs, texts, empty):
    expected = without_repeats(texts)
    got = {r.doc_id: bytes(r.kept) for r in repeats.repeated_strings(docs).collect()}
    assert got == expected
    assert sum(map(len, expected.values())) < sum(len((t or "").encode()) for t in texts)
    assert repeats.repeated_strings(empty).count() == 0


def test_shards_take_no_anchor_of_a_very_common_line(spark, monkeypatch):
    """Made-up pages with one footer, some also with a longer passage in common."""
    rng = random.Random(8)
    footer, passage = " All rights to these leaves are reserved by the forest. ", " ".join(rng.choice(WORDS) for _ in range(25))
    pages = [" ".join(rng.choice(WORDS) + str(rng.randrange(999)) for _ in range(30)) for _ in range(60)]
    pages = [p[:100] + footer + (passage if k % 3 else "") + p[100:] for k, p in enumerate(pages)]
    stored = []
    monkeypatch.setattr(repeats, "COMMON", 20, raising=False)
    monkeypatch.setattr(repeats, "reliable_checkpoint", lambda df, store=repeats.reliable_checkpoint: stored.append(store(df)) or stored[-1])
    got = repeats.repeated_strings(spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string").repartition(5))
    assert {r.doc_id: bytes(r.kept) for r in got.collect()} == without_repeats(pages)
    in_shards = Counter(anchor for row in stored[0].collect() for anchor in row.marks)
    assert max(in_shards.values(), default=0) <= 20


def test_texts_that_share_an_id_are_cut_each_by_itself(spark, texts, monkeypatch):
    """Made-up rows without an id, and with an id twice; copies of texts that come before them."""
    rng, first, second = random.Random(4), texts[0] * 2, texts[0][::-1] * 2
    alone = [f"{k} " + " ".join(rng.choice(WORDS) + str(rng.randrange(999)) for _ in range(20 + 30 * k)) for k in range(4)]
    rows = [(1, first), (2, second), (None, alone[0]), (None, alone[1] + first), (7, alone[2]), (7, second + alone[3]), (7, alone[2])]
    for common in (repeats.COMMON, 1):
        monkeypatch.setattr(repeats, "COMMON", common)
        got = repeats.repeated_strings(spark.createDataFrame(rows, "doc_id long, text string"), as_text=True).collect()
        left = sorted((r.doc_id or 0, r.kept) for r in got if r.doc_id not in (1, 2))
        assert left == sorted([(0, alone[0]), (0, alone[1]), (7, alone[2]), (7, alone[3]), (7, alone[2])])


def test_simhash_groups_match_all_pairs(docs, texts, empty):
    prints = []
    for text in texts:
        words = (text or "").lower().encode().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.simhash_groups(docs).collect()}
    assert got == {i: (p, g) for i, (p, g) in enumerate(zip(prints, group))}
    assert simhash.simhash_groups(empty).count() == 0


def test_links_are_found_at_every_pair_of_bits(spark):
    value = 0x0123456789ABCDEF
    near = {value ^ (1 << a) ^ (1 << b) for a in range(63) for b in range(a, 63)} | {value}
    table = spark.createDataFrame([(v,) for v in near], "fingerprint long")
    met = {tuple(sorted(r)) for r in simhash.fingerprint_links(table, 2).collect()}
    assert {p for p in met if value in p} == {tuple(sorted((value, v))) for v in near if v != value}


def test_looked_up_fingerprints_are_never_broadcast(spark):
    """Each fingerprint looks up dozens of values, which together can exceed the memory of Spark's driver."""
    few = spark.range(10).withColumnRenamed("id", "fingerprint")  # a table whose size Spark knows
    plan = simhash.fingerprint_links(few, 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_packed_pieces_fill_sequences_and_equal_the_tokenizer(docs, texts, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_documents(docs, path, capacity=64).collect()
    tokenizer, pieces = Tokenizer.from_file(path), {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append(row)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]] and sum(r.length for r in own) == len(ids)
        assert all(r.length == 64 for r in own[1:])
        assert all(zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) == r.ids_crc32 for r in own)
    places: dict[int, list] = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]] and sum(n for _, n in own) <= 64
    assert packing.pack_documents(empty, path).count() == 0


def test_added_tokens_in_texts_have_their_own_ids():
    """Made-up texts that name the vocabulary's end mark."""
    from tokenizers import Tokenizer

    path, mark = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "<|endoftext|>"
    rows = [f"GPT ends with {mark} and goes on", mark, f"a  {mark}  b{mark}{mark}\n\n{mark}c  ", "<|endof", "text|> \n", f" {mark}", "no mark"]
    tokenizer, raw = Tokenizer.from_file(path), [r.encode() for r in rows]
    ids, begins = packing.ByteBpe(path).encode(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    assert [ids[a:b].tolist() for a, b in zip(begins, begins[1:])] == [tokenizer.encode(r, add_special_tokens=False).ids for r in rows]


def test_contained_items_match_sets_of_shingles(spark, docs, texts):
    items = [(1, " ".join(texts[3].split()[:12])), (2, "Two, alder"), (3, None), (4, "one two"), (5, "never said before in any text")]
    got = {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert (3, 1) in got and (len(texts) - 1, 4) in got
    assert not {i for _, i in got} & {2, 3, 5}


def test_formatted_chats_read_back(spark):
    """Made-up turns that hold the template's own marks."""
    turns = [(1, 0, "user", r"\### x: </turn>" + "\n"), (1, 1, "assistant", r"<\/turn> \\ ###"), (2, None, None, None), (1, 1, "assistant", "again"), (3, 0, "a:b\\", ""), (None, 0, "user", "whose?"), (None, 1, "assistant", "nobody's")]
    got = {r.conv_id: r for r in chat.formatted_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    plain = "".join(f"{r}\n{t}\n" for r, t in [turns[0][2:], *sorted([turns[1][2:], turns[3][2:]])])
    assert got[1].n_turns == 3 and got[1].turns_sha256 == hashlib.sha256(plain.encode()).hexdigest()
    assert got[1].loss_chars == len(turns[1][3]) + len("again") and got[2].n_turns == 1
    assert got[3].turns_sha256 == hashlib.sha256(b"a:b\\\n\n").hexdigest()
    assert set(got) == {1, 2, 3, None} and got[None].n_turns == 2 and got[None].loss_chars == len("nobody's")


def test_best_branch_of_a_reply_tree(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 1.0), (1, 3, 1, "assistant", "good", 5.0), (1, 4, 3, "user", "thanks", 3.0), (2, 1, 2, "user", "circle", 0.0), (2, 2, 1, "user", "circle", 0.0)]
    paths = chat.best_paths(spark.createDataFrame(rows, "tree long, message long, parent long, role string, text string, score double"), branches=2).collect()
    assert [r.text for r in sorted(paths, key=lambda r: (r["rank"], r.position))] == ["q", "good", "thanks", "q", "bad"]


def test_lattice_sums_over_all_splits():
    pieces = likelihood.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    from benchlake.llm.text_bytes import SpanHasher

    scores = {(n, h): pieces.scores[p] for n, (hashes, places, _) in pieces.by_length.items() for h, p in zip(hashes.tolist(), places.tolist())}
    words = [b"the", b"thanin", "é".encode(), b"x" * 30]
    got = np.concatenate([lattice.totals() for _, lattice in pieces.lattice(pa.array(words))])
    for word, value in zip(words, got):
        hashed, sums = SpanHasher(np.frombuffer(b" " + word, np.uint8)), [1.0]
        for end in range(1, len(word) + 2):
            terms = ((n, int(hashed(np.array([end - n]), np.array([end]))[0])) for n in pieces.by_length if n <= end)
            sums.append(sum(sums[end - n] * np.exp(scores[n, h]) for n, h in terms if (n, h) in scores))
        assert value == pytest.approx(np.log(sums[-1]))


def test_words_of_any_length_have_the_same_sums(monkeypatch):
    """Made-up words, among them one of a megabyte, as texts without white space are."""
    pieces = likelihood.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(2)
    words = pa.array(["".join(rng.choices(WORDS, k=k)) for k in (1, 1, 2, 5, 40, 40)] + ["", "é" * 30])

    def sums() -> tuple[np.ndarray, np.ndarray]:
        lattices = [lattice for _, lattice in pieces.lattice(words)]
        return np.concatenate([x.totals() for x in lattices]), sum(x.expected(len(pieces.scores)) for x in lattices)

    one_by_one = sums()
    monkeypatch.setattr(likelihood, "FEW_WORDS", 0)
    for got, expected in zip(one_by_one, sums()):
        assert got == pytest.approx(expected)
    monkeypatch.undo()
    megabyte = pa.array(["林の風" * 116_509])
    assert [np.isfinite(x.totals()).all() for _, x in pieces.lattice(megabyte)] == [True]


def test_document_likelihoods_match_counts(spark, docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokens = [[w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None] for t in texts]
    counts = Counter(t for i, own in enumerate(tokens) if i % 3 for t in own)
    total = sum(counts.values())
    got = {r.doc_id: r for r in likelihood.document_likelihoods(docs, path, learn=F.col("doc_id") % 3 != 0).collect()}
    assert len(got) == len(texts)
    for i, own in enumerate(tokens):
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert got[i].base_score == pytest.approx(sum(np.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own))
        assert np.isfinite(got[i].score) and got[i].score < 0
    assert likelihood.document_likelihoods(empty, path, learn=F.lit(True)).count() == 0


def test_nearest_neighbours_find_most_of_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).collect()
    found = {(r.query_id, r.vec_id) for r in got}
    near = vectors @ vectors.T
    np.fill_diagonal(near, -np.inf)
    wanted = {(q, int(i)) for q in range(0, 600, 20) for i in np.argsort(-near[q])[:10]}
    assert len(found & wanted) >= 0.9 * len(wanted) and len(got) == 300


def test_classifiers_learn_and_bear_odd_texts():
    """Made-up labels: texts with one invented bad word, and texts in capitals."""
    rng = random.Random(3)
    plain = [". ".join(" ".join(rng.choice(WORDS) for _ in range(8)) for _ in range(4)) for _ in range(300)]
    labels = np.array([k % 2 for k in range(300)])
    marked = pa.array([t + ". you grumblewort oak" if y else t for t, y in zip(plain, labels)])
    model = toxicity.train_toxicity(Sample(marked, labels, np.ones(300)))
    scored = model.score(marked)
    assert ((np.array(scored.field("score")) >= 0.5) == labels).all()
    assert "grumblewort" in scored.field("sentences")[1].as_py()[0]["text"]
    loud = pa.array([t if y else t.upper() for t, y in zip(plain, labels)])
    network = quality.train_quality(Sample(loud, labels, np.ones(300)), rounds=8)
    assert ((network.score(loud) >= 0.5) == labels).mean() > 0.95
    odd = pa.array(ODD, pa.string())
    for values in (np.array(model.score(odd).field("score")), network.score(odd)):
        assert len(values) == len(ODD) and ((values >= 0) & (values <= 1)).all()


def test_languages_are_told_apart_by_phrases():
    model = language_id.train_languages({"en": ["the wind and the rain over the hills"], "de": ["der wind und der regen auf den bergen"]})
    got = model.score(pa.array(["the hills and the wind", "den regen und den wind", None, "12!"]))
    assert got.field("lang").to_pylist() == ["en", "de", "und", "und"]


def test_phrases_are_the_longest_matches():
    rng = random.Random(6)
    learned = {k: "".join(rng.choice("abcd") for _ in range(200)) for k in "pq"}
    texts = ["".join(rng.choice("abcde") for _ in range(rng.randrange(1, 90))) for _ in range(40)]
    model = language_id.train_languages({k: [t] for k, t in learned.items()})
    symbols, begins = model.symbols(np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *map(len, texts)]))
    for text, got in zip(texts, model.phrases(symbols, begins).tolist()):
        for sample, number in zip(learned.values(), got):
            phrase, expected = "", 1
            for letter in text:
                expected += phrase + letter not in sample
                phrase = phrase + letter if phrase + letter in sample else letter if letter in sample else ""
            assert number == expected


def test_languages_with_thousands_of_letters():
    """Two made-up languages that write the same 3000 letters, each with words of its own."""
    rng, letters = random.Random(7), [chr(0x4E00 + k) for k in range(3000)]
    words = {lang: ["".join(rng.sample(letters, 2)) for _ in range(4000)] for lang in ("left", "right")}
    said = {lang: ["".join(rng.choice(own) for _ in range(n)) for n in [10_000] + [40] * 50] for lang, own in words.items()}
    model = language_id.train_languages({lang: texts[:1] for lang, texts in said.items()})
    for lang, texts in said.items():
        assert model.score(pa.array(texts[1:])).field("lang").to_pylist() == [lang] * 50


def test_many_languages_fit_one_model():
    """200 made-up languages, each with words of its own."""
    rng = random.Random(9)
    words = {f"l{k:03}": ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(30)] for k in range(200)}
    model = language_id.train_languages({lang: [" ".join(rng.choices(own, k=150))] for lang, own in words.items()})
    assert model.score(pa.array([" ".join(rng.choices(own, k=30)) for own in words.values()])).field("lang").to_pylist() == list(words)


def test_language_sample_is_bounded(spark, empty):
    rows = [(i, "x" * 30, "a") for i in range(20)] + [(90, "y" * 500, "b"), (None, "z", "c"), (91, None, "a"), (92, "w", None)]
    sample = language_id.language_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"), characters=100)
    assert sample == {"a": ["x" * 30] * 3, "b": ["y" * 500]}
    assert language_id.language_sample(empty.selectExpr("*", "text as lang")) == {}


def test_white_space_of_any_length_has_the_tokenizers_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, encoder = Tokenizer.from_file(path), packing.ByteBpe(path)
    for text in (" " * 1_000_000, "one\n" + "\n" * 1_000_000 + " two", "\u3000" * 50_000 + "x", "tick tock " * 150_000):
        data = np.frombuffer(text.encode(), np.uint8)
        assert encoder.encode(data, np.array([0, len(data)]))[0].tolist() == plain.encode(text, add_special_tokens=False).ids
