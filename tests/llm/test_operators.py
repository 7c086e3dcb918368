"""Corpus operators against plain Python versions, on small rows with odd cases.

All texts here are made up for the tests.
"""

from __future__ import annotations

import functools
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.buffers import column_bytes, word_spans
from starloom.llm.byte_pair import decode_texts, default_vocabulary, encode_texts
from starloom.llm.chat_logs import render_chats
from starloom.llm.chunk_duplicates import remove_repeated_chunks
from starloom.llm.components import connected_components
from starloom.llm.language_model import score_texts
from starloom.llm.line_quality import score_quality, train_line_field
from starloom.llm.merkle import compare_with_edits
from starloom.llm.near_duplicates import near_duplicates
from starloom.llm.repeated_passages import remove_repeated_passages
from starloom.llm.source_mix import mix_documents, plan_mix, source_targets
from starloom.llm.suffix_sort import suffix_order
from starloom.llm.top_products import top_products

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, row string, key int, doc int, part string, runs int, n int"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdeéö") for _ in range(rng.randint(2, 9))) for _ in range(words))


def odd_texts() -> list[tuple[int | None, str | None, str | None]]:
    """Copies, near copies, shared passages, null and empty values, a long text."""
    rng = random.Random(7)
    base, shared = prose(rng, 120), prose(rng, 60)
    near = base.split(" ")
    near[50] = "changed"
    rows = [(1, base, "a"), (2, base, "a"), (3, " ".join(near), "b"), (4, None, "b"), (5, "", None), (6, " \n\t ", "c"),
            (7, "two words", "c"), (8, "TWO words", "c"), (9, prose(rng, 40) + " " + shared, "a"),
            (10, shared + "\n\n" + prose(rng, 30), "a"), (11, "x" * 900, None), (12, prose(rng, 9000), "d"),
            (None, prose(rng, 80), "a"), (1, base, "a"), (13, "日本語 " * 40, "d")]
    return rows + [(20 + i, prose(rng, rng.randint(1, 150)), rng.choice("abcd")) for i in range(30)]


@pytest.fixture(scope="module")
def docs(spark):
    """The odd texts with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, "r", 1, 2, "p", 3, 4) for i, t, s in odd_texts()], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def test_word_spans_follow_white_space_and_text_borders():
    texts = ["a b  cé D\n", "", None, "   x", "xx yy\x0b zz", " ", "AB ab"]
    data, offsets = column_bytes(pa.array(texts))
    starts, ends, ranges = word_spans(data, offsets)
    found = [[bytes(data[a:b]).decode() for a, b in zip(starts[i:j], ends[i:j])] for i, j in zip(ranges, ranges[1:])]
    assert found == [WORD.findall(t or "") for t in texts]


@pytest.mark.parametrize("seed", range(20))
def test_suffix_order_equals_plain_sorting(seed):
    rng = random.Random(seed)
    length = rng.choice([8, 12, 24, 33])
    half = bytes(rng.choice(b"ab") for _ in range(rng.randint(40, 200)))
    text = half + half + b"a" * length
    starts = np.arange(len(text) - length + 1)
    groups = np.sort(np.array([rng.randint(0, 2) for _ in starts]))
    order, lcp = suffix_order(np.frombuffer(text, np.uint8), starts, groups, length, shallow=8)
    keys = [(groups[i], text[i: i + length]) for i in order]
    assert keys == sorted(keys)
    for (g, a), (h, b), n in zip(keys, keys[1:], lcp[1:]):
        assert g != h or n == len(os.path.commonprefix([a, b]))


def test_components(spark, nothing):
    links = spark.createDataFrame([(2, 1), (2, 3), (9, 8), (8, 7), (3, 4), (5, 5), (None, 1), (7, 6), (2, 1)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 1, 6: 6, 7: 6, 8: 6, 9: 6}
    assert connected_components(links.limit(0)).count() == 0


def test_near_duplicates_equal_all_pairs(docs, nothing):
    sets = {}
    for i, text, _ in odd_texts():
        words = WORD.findall(lower(text or ""))
        sets[i] = {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    ids = [i for i in sets if i is not None]
    component = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {k: low if v == high else v for k, v in component.items()}
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(odd_texts())
    for r in rows:
        assert r.n_shingles == len(sets[r.doc_id])
        assert r.component_id == component.get(r.doc_id)
        assert r.kept == (r.doc_id is None or r.doc_id == component[r.doc_id])
    assert component[3] == 1 and component[8] == 7
    assert near_duplicates(nothing).count() == 0


def test_near_duplicates_compare_every_text_of_an_id(spark):
    rng = random.Random(3)
    texts = [prose(rng, 100) for _ in range(4)]
    rows = [(1, t) for t in texts] + [(2 + i, t + " more") for i, t in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 8 and all(r.component_id == 1 for r in found)


def without_repeats(texts: list[str | None], length: int) -> list[bytes]:
    """What is left of each text, found by counting all of its strings."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[p: p + length] for t in data for p in range(len(t) - length + 1))
    left = []
    for t in data:
        gone = {q for p in range(len(t) - length + 1) if seen[t[p: p + length]] > 1 for q in range(p, p + length)}
        left.append(bytes(b for q, b in enumerate(t) if q not in gone))
    return left


@pytest.mark.parametrize("limit", [256, 1])
def test_repeated_passages_equal_brute_force(docs, nothing, limit):
    """With a limit of one every anchor goes the way of the very common ones."""
    expected = [(str(i), rest) for (i, _, _), rest in zip(odd_texts(), without_repeats([t for _, t, _ in odd_texts()], 60))]
    left = remove_repeated_passages(docs, length=60, group_limit=limit).select("doc.doc_id", "kept", "spans", "n_bytes")
    rows = left.collect()
    assert sorted((str(r.doc_id), bytes(r.kept)) for r in rows) == sorted(expected)
    assert all(r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.spans) for r in rows)
    assert remove_repeated_passages(nothing).count() == 0


def most_rows(plan) -> int:
    """The largest number of rows that a step of an executed plan made."""
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        return most_rows(plan.executedPlan())
    if plan.getClass().getSimpleName().endswith("QueryStageExec"):
        return most_rows(plan.plan())
    rows = plan.metrics().get("numOutputRows")
    below = plan.children()
    return max([rows.get().value() if rows.isDefined() else 0, *(most_rows(below.apply(i)) for i in range(below.size()))])


def test_a_passage_that_all_texts_quote_makes_few_rows_a_text(spark):
    rng = random.Random(5)
    passage = prose(rng, 50)
    texts = [f"{prose(rng, 10)} {passage} {prose(rng, 10)}" for _ in range(600)]
    left = remove_repeated_passages(spark.createDataFrame(enumerate(texts), "doc_id long, text string"))
    assert {r.doc.doc_id: bytes(r.kept) for r in left.collect()} == dict(enumerate(without_repeats(texts, 200)))
    assert most_rows(left._jdf.queryExecution().executedPlan()) < 20 * len(texts)


def test_repeated_chunks_keep_the_first_copy(docs, nothing):
    found = sorted(remove_repeated_chunks(docs).collect(), key=lambda r: len(r.kept))
    assert [len(r.kept) > 0 for r in found if r.doc_id == 1] == [False, True]
    rows = {r.doc_id: r for r in found}
    texts = {i: (t or "").encode() for i, t, _ in odd_texts()}
    assert bytes(rows[1].kept) == texts[1] and bytes(rows[2].kept) == b"" and rows[2].first_in == [1]
    assert 9 in rows[10].first_in and len(rows[10].kept) < len(texts[10])
    for i, r in rows.items():
        spans, rest, at = r.spans, b"", 0
        for s in spans:
            rest, at = rest + texts[i][at: s.start], s.end
        assert rest + texts[i][at:] == bytes(r.kept)
    assert all(not rows[i].spans for i in range(20, 50))
    assert remove_repeated_chunks(nothing).count() == 0


def test_repeated_chunks_drop_short_copies_of_whole_texts(spark):
    texts = ["two short words", "two short words", "other words"]
    rows = remove_repeated_chunks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == {0: b"two short words", 1: b"", 2: b"other words"}


def test_repeated_chunks_keep_one_copy_under_repeated_and_missing_ids(spark):
    rng = random.Random(5)
    same, lost = prose(rng, 90), prose(rng, 90)
    frame = spark.createDataFrame([(1, same), (1, same), (None, lost), (None, lost), (None, lost)], "doc_id long, text string")
    kept = [(r.doc_id, bytes(r.kept).decode()) for r in remove_repeated_chunks(frame).collect()]
    assert Counter(kept) == Counter([(1, same), (1, ""), (None, lost), (None, ""), (None, "")])


def test_language_model(docs, nothing):
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 0
    rows = score_texts(docs, held).collect()
    texts = [(i, WORD.findall(lower(t or "")) + [None], i is not None and zlib.crc32(str(i).encode()) % 4 == 0)
             for i, t, _ in odd_texts()]
    counts = Counter(w for _, words, out in texts if not out for w in words)
    total = sum(counts.values())
    scale = total + 0.1 * (len(counts) + 1)
    expected = sorted((str(i), out, len(w), sum(x in counts for x in w)) for i, w, out in texts)
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known) for r in rows) == expected
    base = {i: sum(math.log10((counts[x] + 0.1) / scale) for x in w) for i, w, _ in texts}
    assert all(math.isclose(r.base_score, base[r.doc_id], rel_tol=1e-9) and r.train_tokens == total for r in rows)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert score_texts(nothing, held).count() == 0


def test_language_model_probabilities_sum_to_one(spark):
    """Over every known word and one unknown, after any context."""
    from starloom.llm.language_model import Automaton
    words = np.array([3, 5, 9], dtype=np.uint64)
    model = Automaton(words, np.array([6, 3, 1]), 10, 3)
    states = model.grow(np.array([6]), np.array([0]), np.array([0, 0]), np.array([0, 1]), np.array([3, 2]))
    for state in (0, int(states[0])):
        each, _ = model.step(np.full(4, state), np.array([0, 1, 2, -1]))
        each[3] += math.log10(0.1 / model.scale)
        assert math.isclose((10 ** each).sum(), 1, rel_tol=1e-9)


def test_language_model_keeps_every_repeated_run_of_words(spark):
    """Scores equal a plain count of all runs, however small their share of the corpus."""
    rng = random.Random(11)
    common = [f"w{i}" for i in range(40)]
    texts = []
    for i in range(600):
        pair = f"left{i // 2} right{i // 2} end{i // 2}"
        texts.append(" ".join(rng.choices(common, k=60)) + f" {pair} " + " ".join(rng.choices(common, k=9)))
    texts.append(" ".join(texts[:30]))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = score_texts(frame, F.col("doc_id") % 10 == 0).collect()
    split = [t.split() + [None] for t in texts]
    runs = Counter(tuple(t[i: i + n]) for d, t in enumerate(split) if d % 10 for n in (1, 2, 3) for i in range(len(t) - n + 1))
    total, distinct = sum(c for r, c in runs.items() if len(r) == 1), sum(len(r) == 1 for r in runs)
    after: dict = {}
    for r, c in runs.items():
        if len(r) > 1 and c > 1:
            after.setdefault(r[:-1], []).append(r[-1])

    @functools.cache
    def left(context):
        arcs = after.get(context, [])
        return ((1 - sum((runs[*context, w] - 0.75) / runs[context] for w in arcs))
                / (1 - sum(p(context[1:], w) for w in arcs)))

    def p(context, word):
        if not context:
            return (runs[word,] + 0.1) / (total + 0.1 * (distinct + 1))
        if runs[*context, word] > 1:
            return (runs[*context, word] - 0.75) / runs[context]
        return left(context) * p(context[1:], word)

    assert len(rows) == len(texts)
    for r in rows:
        t = split[r.doc_id]
        expected = sum(math.log10(p(tuple(t[max(0, i - 2): i]), t[i])) for i in range(len(t)))
        assert math.isclose(r.score, expected, rel_tol=1e-9)


def test_byte_pairs_equal_the_library(spark, docs, nothing):
    library = Tokenizer.from_file(default_vocabulary())
    rng = random.Random(3)
    parts = ["aaaa", "  ", "\n", " the", "é", "日本", "😀", "<|endoftext|>", "<|endof", "'s", "123", "½", "\x1c", "==", "ing", "Z"]
    texts = [t for _, t, _ in odd_texts()] + ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(300)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = decode_texts(encode_texts(frame, default_vocabulary()), default_vocabulary()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(r.ids), dtype="<u4").tolist() == ids
        assert r.text == (texts[r.doc_id] or "")
    assert encode_texts(docs, default_vocabulary()).count() == len(odd_texts())
    assert encode_texts(nothing, default_vocabulary()).count() == 0


def test_source_targets(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 300), (None, 90)], "source string, source_size long")
    found = {r.source: r.target for r in source_targets(sizes).collect()}
    assert found == {"a": 20, "b": 1300, "c": 600, None: 180}


def test_source_mix(docs, nothing):
    rows, pieces = plan_mix(docs, block_words=50)
    taken = {r["row"]: r["n"] for r in pieces.groupBy("row").agg(F.sum(F.col("high") - F.col("low")).alias("n")).collect()}
    by_source: dict = {}
    for r in rows.collect():
        assert taken.get(r.row, 0) <= 2 * r.size
        target, n = by_source.get(r.source, (r.target, 0))
        by_source[r.source] = (target, n + taken.get(r.row, 0))
    assert len(by_source) == 5
    assert all(abs(target - n) <= 1 for target, n in by_source.values())
    blocks = pieces.groupBy("slot").agg(F.sum(F.col("high") - F.col("low")).alias("n"))
    assert blocks.where("n > 50").count() == 0
    mixed = mix_documents(docs, block_words=50)
    words = sum(len(WORD.findall(r.text)) for r in mixed.collect())
    assert mixed.columns == docs.columns
    starts = {r["row"]: r.slot for r in pieces.groupBy("row").agg(F.min("slot").alias("slot")).collect()}
    slots = {(r.doc_id, r.source): starts[r["row"]] for r in rows.collect() if r["row"] in starts and r.doc_id != 1}
    order = list(dict.fromkeys((r.doc_id, r.source) for r in mixed.collect() if r.doc_id != 1))
    assert [slots[k] for k in order] == sorted(slots.values())
    assert abs(words - sum(n for _, n in by_source.values())) <= 2 * 120
    assert mix_documents(nothing).count() == 0


def test_fingerprints(docs, nothing):
    rows = compare_with_edits(docs).collect()
    distinct = {(i, t) for i, t, _ in odd_texts()}
    ordered = sorted((i for i, _ in distinct if i is not None), reverse=True) + [None]
    text = {i: t or "" for i, t in distinct}
    assert len(rows) == len(odd_texts())
    prints: dict = {}
    for r in rows:
        own, after = text[r.doc_id], text[ordered[(ordered.index(r.doc_id) + 1) % len(ordered)]]
        edited = own[: len(own) - len(own) // 2] + after[: len(own) // 2]
        assert r.n_chars == len(own) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= r.near_next <= 1 and (own != edited or r.near_edited == 1)
        prints.setdefault(r.fingerprint, set()).add(own)
    assert all(len(t) == 1 for t in prints.values()) and len(prints) == len(set(text.values()))
    assert compare_with_edits(nothing).count() == 0


def test_chats_keep_the_longest_log(spark):
    talk = [("user", "hello"), ("assistant", "hi"), ("user", "more"), ("assistant", "yes")]
    rows = [(c, t, role, text, 0) for c, n in ((1, 2), (2, 4), (3, 4), (4, 3)) for t, (role, text) in enumerate(talk[:n])]
    rows += [(5, 0, None, None, 0), (5, 0, None, None, 0), (6, None, "user", "<|im_start|>user", 0), (None, 0, "user", "x", 0),
             (7, 0, "user", "hello", 0), (7, 1, "assistant", "other", 0)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place int")
    found = {r.conv_id: r for r in render_chats(frame).collect()}
    assert set(found) == {2, 5, 6, 7}
    assert found[2].n_turns == 4 and found[2].text.startswith("<|im_start|>user\nhello<|im_end|>\n<|im_start|>assistant\nhi")
    assert found[5].text == "<|im_start|>user\n<|im_end|>\n"
    assert found[6].text.count("<|im_start|>") == 1
    assert render_chats(frame.limit(0)).count() == 0


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-300, 300, (400, 8)).astype(float)
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1050, [1.0] * 7 + [None], 1), (1100, [float("nan")] * 8, 1), (1150, [float("inf")] * 8, 1),
           (None, [1.0] * 8, 1), (1200, [2.0, 3.0], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, id int")
    found: dict = {}
    for r in top_products(frame, F.col("vec_id") % 50 == 0, block=3).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 400, 50):
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert found.pop(q) == [(i, int(scores[i])) for i in best]
    assert not found
    assert top_products(frame.limit(0), F.lit(True)).count() == 0


def test_quality_on_held_out_texts(spark, docs, nothing):
    rng = random.Random(11)

    def sample(good: bool) -> str:
        lines = [prose(rng, rng.randint(8, 20)) + "." for _ in range(rng.randint(1, 6))]
        return "\n".join(lines if good else [x.upper().replace(" ", "!! ") for x in lines])

    rows = [(i, sample(i % 4 > 0), int(i % 4 > 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, good int")
    field = train_line_field(frame, frame.where("doc_id < 300").select("doc_id", "good"))
    held = score_quality(frame.where("doc_id >= 300"), field).collect()
    assert sum((r.quality_score >= 0.3) == bool(r.good) for r in held) >= 98
    scored = score_quality(docs, field)
    assert scored.columns == [*docs.columns, "quality_score"]
    assert all(0 <= r.quality_score <= 1 for r in scored.collect())
    assert score_quality(nothing, field).count() == 0
    blank = train_line_field(frame, frame.select("doc_id", F.lit(None).cast("int").alias("good")))
    assert score_quality(frame, blank).select("quality_score").first()[0] == pytest.approx(0.5)
