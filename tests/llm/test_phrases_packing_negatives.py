"""Phrases, sequences and hard negatives against plain Python versions.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import collocations as phrases
from starloom.llm import hard_negatives as mining
from starloom.llm.buffers import BLOCK_BYTES
from starloom.llm.byte_pair import default_vocabulary
from starloom.llm.collocations import collocations
from starloom.llm.hard_negatives import hard_negatives, hilbert_keys, quantized
from starloom.llm.sequence_packing import cut, pack_documents
from tests.llm.test_operators import odd_texts

# Names that the operators use for columns of their own.
CLASH = "phrase string, count long, share int, part int, at long, place long, label2 int"


def plain_collocations(rows, top, least, inside):
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i: i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        dropped = {q[i: i + n] for q, b in frequent.items() for n in range(2, len(q)) for i in range(len(q) - n + 1)
                   if 100 * b >= inside * count[q[i: i + n]]}
        ranked = []
        for p, a in frequent.items():
            if p not in dropped:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(found)


def wordy_rows(seed: int):
    """Texts over few words, so that many phrases repeat and scores tie."""
    rng = random.Random(seed)
    fixed = [" ".join(rng.choice("abcdefgh") * 2 for _ in range(rng.randint(2, 6))) for _ in range(12)]
    texts = []
    for _ in range(300):
        parts = [rng.choice(fixed) if rng.random() < 0.6 else rng.choice(["the", "Of", "né", "x y", "zz"]) for _ in range(12)]
        texts.append("".join(p + rng.choice([" ", "  ", "\t", ", ", ".", "\n", " "]) for p in parts))
    langs = ["en"] * 200 + ["de"] * 60 + [None] * 40
    return list(zip(texts, langs)) + [(None, "en"), ("", "xx"), (" \t.,", None), (texts[0], "en"), (texts[0], "en")]


@pytest.mark.parametrize(("seed", "top", "least"), [(1, 5, 3), (2, 30, 2), (3, 2000, 5)])
def test_collocations_equal_plain_counts(spark, monkeypatch, seed, top, least):
    monkeypatch.setattr(phrases, "FRONTIER_ROWS", 40)
    rows = wordy_rows(seed)
    docs = spark.createDataFrame([(t, g, "p", 1, 2, 3, 4, 5, 6) for t, g in rows], f"text string, lang string, {CLASH}")
    got = sorted(map(tuple, collocations(docs, top=top, least=least, inside=80).collect()))
    assert got == plain_collocations(rows, top, least, 80)
    assert not collocations(docs.limit(0)).collect()


def test_collocations_of_one_long_text(spark):
    rng = random.Random(5)
    text = " ".join(rng.choice(["north", "sea", "wind", "old", "tower", "a", "of"]) for _ in range(2_500_000))
    rows = [(text, "en")]
    got = sorted(map(tuple, collocations(spark.createDataFrame(rows, "text string, lang string"), top=20).collect()))
    assert len(text) > BLOCK_BYTES and got == plain_collocations(rows, 20, 30, 80)


def test_cut_pieces_fill_sequences():
    for capacity in (8, 100, 2048):
        for length in range(capacity):
            pieces = cut(length, capacity)
            assert sum(n for n, _ in pieces) == length
            assert all(0 <= capacity - n * share <= max(capacity // 64, share) for n, share in pieces)


def test_packed_pieces_hold_every_token_once(spark):
    texts = [(i, t) for i, t, _ in odd_texts() if i != 1]
    texts += [(100, "a<|endoftext|>b <|endoftext|>"), (101, " " * 400_000 + "end"), (102, "x" * 50_000), (103, "it's ’s\x1c 1²")]
    docs = spark.createDataFrame([(i, t, "p", 1, 2, 3, 4, 5, 6) for i, t in texts], f"doc_id long, text string, {CLASH}")
    rows = pack_documents(docs.repartition(5), default_vocabulary()).collect()
    library = Tokenizer.from_file(default_vocabulary())
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    assert len(pieces) == len(texts)
    for i, text in texts:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at: at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048
    assert sum(r.length for r in rows) > 0.97 * 2048 * (len(sequences) - 1)
    assert not pack_documents(docs.limit(0), default_vocabulary()).collect()


def test_neighbours_on_the_curve_are_neighbours_in_space():
    points = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = [k.tobytes() for k in hilbert_keys(points, 3)]
    walk = points[sorted(range(len(points)), key=keys.__getitem__)]
    assert len(set(keys)) == len(points) and (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def plain_negatives(rows, wanted, positives, negatives, least):
    found = []
    for a, label, v in rows:
        if a % wanted:
            continue
        others = sorted((-int(np.dot(v, w)), i, other) for i, other, w in rows if i != a and len(w) == len(v))
        for p, i, _ in [o for o in others if o[2] == label][:positives]:
            near = [o for o in others if o[2] != label and least * -p <= -100 * o[0] <= -100 * p][:negatives]
            found += [(a, i, rank, j, -p, -n) for rank, (n, j, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [1, 40])
def test_hard_negatives_equal_full_comparison(spark, monkeypatch, spread):
    for name, size in (("BLOCK", 16), ("GROUP", 8), ("PAGE", 4), ("TILE", 8)):
        monkeypatch.setattr(mining, name, size)
    rng = np.random.default_rng(spread)
    centers = rng.integers(-90, 90, (12, 6))
    rows = [(i, int(rng.integers(0, 4)), (centers[i % 12] + rng.integers(-spread, spread + 1, 6)).tolist()) for i in range(400)]
    rows += [(500 + i, i % 4, rows[5][2]) for i in range(60)]  # one vector many times over
    rows += [(600, 1, [3, 4]), (602, 2, [3, 4]), (604, 1, [4, 4])]
    odd = [(700, None, [1] * 6), (702, 1, None), (704, 1, [1, None, 1, 1, 1, 1]), (706, 2, [float("nan")] + [1.0] * 5),
           (708, 2, [float("inf")] + [1.0] * 5), (710, 1, []), (None, 1, [1] * 6), rows[3]]
    data = [(i, g, None if v is None else [None if x is None else float(x) for x in v], "p", 1, 2, 3, 4, 5, 6)
            for i, g, v in rows + odd]
    table = spark.createDataFrame(data, f"vec_id long, label int, embedding array<double>, {CLASH}")
    got = hard_negatives(table, F.col("vec_id") % 6 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, 6, 5, 5, 80)
    assert not hard_negatives(table.limit(0), F.lit(True)).collect()


def test_search_moves_each_vector_once_however_many_anchor_groups(spark, monkeypatch):
    monkeypatch.setattr(mining, "GROUP", 2)
    table = spark.range(600).selectExpr("id vec_id", "id % 3 label", "array(double(id % 7), double(id % 11)) embedding")
    frame, moved = type(table), []
    original = frame.mapInArrow
    monkeypatch.setattr(frame, "mapInArrow", lambda df, *a, **k: moved.append(df) or original(df, *a, **k))
    assert hard_negatives(table, F.col("vec_id") % 10 == 0).count()
    searched = [df for df in moved if {"page", "vectors"} <= set(df.columns)]
    assert len(searched) == 2
    for df in searched:
        assert df.where("block is not null").agg(F.sum(F.length("ids") / 8)).first()[0] == 600


def test_quantized_rounds_down_and_drops_broken_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, -0.001]), (2, [0.1, None]), (3, None), (4, [float("nan")])], "i int, embedding array<float>")
    assert [r.embedding for r in quantized(table).orderBy("i").collect()] == [[128.0, -1.0], None, None, None]
