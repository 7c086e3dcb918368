"""Byte-level byte-pair encoding of whole texts, and decoding."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.store import bound_batches
from starloom.sources.tables import read_table

# The split that byte-level vocabularies of this kind are made with.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SLICE_ROWS = 256
CACHED_WORDS = 100_000
CACHED_PAIRS = 200_000
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file: visible
    Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def special_tokens(spec: dict) -> dict[str, int]:
    return {t["content"]: t["id"] for t in spec.get("added_tokens", [])}


def ordinary_tokens(spec: dict) -> dict[int, bytes]:
    letters = byte_letters()
    return {i: bytes(letters[c] for c in name) for name, i in spec["model"]["vocab"].items()
            if all(c in letters for c in name)}


class Vocabulary:
    """Tokens, merges and special tokens of one vocabulary file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        names = spec["model"]["vocab"]
        self.special = special_tokens(spec)
        self.ids = {b: i for i, b in ordinary_tokens(spec).items()}
        self.longest = max(map(len, self.ids))
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b, joined = names[left], names[right], names[left + right]
            self.rank[a, b] = rank
            self.made.setdefault(joined, (rank, a, b))
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.fits: dict[tuple[int, int], bool] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at the left (1) or right (2) edge while ``token`` is
        being merged, first to last, each with the rank of the merge that ends it."""
        known = self.edges.get((token, side))
        if known is not None:
            return known
        whole = token
        edge = [(token, NEVER)]
        while token in self.made:
            step = self.made[token]
            token = step[side]
            edge.append((token, step[0]))
        self.edges[whole, side] = edge[::-1]
        return self.edges[whole, side]

    def adjacent(self, a: int, b: int) -> bool:
        """Whether ``a`` then ``b`` stay apart: no merge across their border comes
        before the merges that complete them."""
        known = self.fits.get((a, b))
        if known is None:
            right, left = self.edge(a, 2), self.edge(b, 1)
            i = j = 0
            known = True
            while True:
                (u, u_ends), (v, v_ends) = right[i], left[j]
                rank = self.rank.get((u, v), NEVER)
                if rank < u_ends and rank <= v_ends and rank < NEVER:
                    known = False
                    break
                if u_ends == v_ends == NEVER:
                    break
                if u_ends <= v_ends:
                    i += 1
                else:
                    j += 1
            self.fits[a, b] = known
        return known

    def encode_words(self, words: list[bytes]) -> Iterator[list[int]]:
        """Token ids of each of the sorted distinct words.

        Sorted words are the depth-first order of their trie.  ``last[n]`` is the
        last token of the encoding of the current path's first n bytes; a word
        keeps the states of the prefix it shares with the word before, so each
        trie node is worked out once.  A token can end a prefix if it fits
        behind the last token of what is before it; most often it is the last
        token of the shorter prefix, grown by a byte.
        """
        last, lengths, before = [0], [0], b""
        get, fits, adjacent, longest = self.ids.get, self.fits.get, self.adjacent, self.longest
        for word in words:
            n, most = 0, min(len(word), len(before))
            while n < most and word[n] == before[n]:
                n += 1
            del last[n + 1:], lengths[n + 1:]
            for end in range(n + 1, len(word) + 1):
                likely = end - 1 - lengths[end - 1]
                token = get(word[likely:end])
                if token is None or likely and not (fits((last[likely], token)) or adjacent(last[likely], token)):
                    for likely in range(max(0, end - longest), end):
                        token = get(word[likely:end])
                        if token is not None and (not likely or adjacent(last[likely], token)):
                            break
                last.append(token)
                lengths.append(end - likely)
            before = word
            ids, end = [], len(word)
            while end:
                ids.append(last[end])
                end -= lengths[end]
            yield ids[::-1]


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts, so that only a few texts at a time are Python objects."""
    for batch in batches:
        for first in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(first, SLICE_ROWS)


def _encode(batches: Iterator[pa.RecordBatch], source: str) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(source)
    find = regex.compile(WORD).findall
    marks = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")") if vocabulary.special else None
    cache: dict[str, bytes] = {}

    def words_of(text: str) -> list[str]:
        if marks is None or not marks.search(text):
            return find(text)
        pieces = marks.split(text)
        return [w for i, piece in enumerate(pieces) for w in ([piece] if i % 2 else find(piece))]

    def encoded(texts: list[str]) -> list[bytes]:
        nonlocal cache
        split = [words_of(t) for t in texts]
        if len(cache) > CACHED_WORDS:
            cache = {}
        if len(vocabulary.fits) > CACHED_PAIRS:
            vocabulary.fits.clear()
        cache.update({s: np.uint32(i).tobytes() for s, i in vocabulary.special.items()})
        fresh = sorted((w.encode(), w) for w in set().union(*split) - cache.keys())
        for (_, word), ids in zip(fresh, vocabulary.encode_words([b for b, _ in fresh])):
            cache[word] = np.array(ids, dtype="<u4").tobytes()
        return [b"".join(map(cache.__getitem__, words)) for words in split]

    for batch in slices(batches):
        ids = encoded([t or "" for t in batch.column(1).to_pylist()])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], source: str) -> Iterator[pa.RecordBatch]:
    spec = json.loads(source)
    token_bytes = ordinary_tokens(spec) | {i: s.encode() for s, i in special_tokens(spec).items()}
    for batch in slices(batches):
        texts = [b"".join(map(token_bytes.__getitem__, np.frombuffer(ids or b"", dtype="<u4").tolist()))
                 .decode("utf-8", "replace") for ids in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())],
                                         ["doc_id", "ids", "text"])


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The vocabulary file's text.  A plain path is the driver's own file; anything
    with a scheme is read by Spark, so any store will do."""
    if "://" not in path:
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)`` per row: the token ids as little-endian unsigned 32-bit
    integers, the layout in which training files hold them.

    ``vocabulary`` is the path of a byte-level BPE file.  The text of a special
    token becomes that token.  Null and empty texts have no tokens.  Repeated
    rows are encoded each; other columns of ``docs`` are not read.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(docs.sparkSession, vocabulary))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(lambda it: _encode(it, shared.value), f"doc_id {kind}, ids binary")


def decode_texts(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add the ``text`` of each row's ``ids``; bytes that are no UTF-8 become U+FFFD."""
    bound_batches(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(encoded.sparkSession, vocabulary))
    rows = encoded.select("doc_id", "ids")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(lambda it: _decode(it, shared.value), f"doc_id {kind}, ids binary, text string")


def encode_and_decode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids, text)`` per row: what ``encode_texts`` and ``decode_texts`` give one
    after the other, worked out in one Python worker a task instead of two."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(docs.sparkSession, vocabulary))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(lambda it: _decode(_encode(it, shared.value), shared.value),
                           f"doc_id {kind}, ids binary, text string")


def encoding_report(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the encoding and of the decoded text of all ``documents``."""
    both = encode_and_decode(read_table(spark, root, "documents"), default_vocabulary())
    return both.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
