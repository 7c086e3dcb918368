"""Documents as token sequences of one length, with little padding."""

from __future__ import annotations

import functools
import json
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.byte_pair import WORD, default_vocabulary, ordinary_tokens, read_vocabulary, slices, special_tokens
from starloom.llm.store import bound_batches, stored
from starloom.sources.tables import read_table

CAPACITY = 2048
END = 1
PIECES = "start long, length long, ids_crc32 long, doc_tokens long, share int, part int, at long"
PLACED = "sequence_id long, offset long"


class Encoder:
    """Token ids of texts under a byte-level vocabulary whose merges are in id order."""

    def __init__(self, source: str):
        self.source = source
        spec = json.loads(source)
        special = special_tokens(spec)
        ranks = {b: i for i, b in ordinary_tokens(spec).items() if i not in set(special.values())}
        self.fast = tiktoken.Encoding("corpus", pat_str=WORD, mergeable_ranks=ranks, special_tokens=special)

    @functools.cached_property
    def slow(self) -> Tokenizer:
        whole = Tokenizer.from_str(self.source)
        whole.no_truncation()
        whole.no_padding()
        return whole

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of white space too long for its pattern
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@functools.cache
def cut(length: int, capacity: int) -> tuple[tuple[int, int], ...]:
    """Cut a text of fewer than ``capacity`` tokens into ``(piece, share)``: ``share``
    pieces of that length fill a sequence but for a 64th of it at most."""
    if not length:
        return ()
    share = capacity // length
    if capacity - share * length <= capacity // 64:
        return ((length, share),)
    piece = capacity // (share + 1)
    return (piece, share + 1), *cut(length - piece, capacity)


def _pieces(batches: Iterator[pa.RecordBatch], source: str, capacity: int, end: int) -> Iterator[pa.RecordBatch]:
    encode = Encoder(source)
    part, at = TaskContext.get().partitionId(), Counter()
    for batch in slices(batches):
        rows = []
        for row, text in enumerate(batch.column(1).to_pylist()):
            ids = np.append(encode(text or ""), end).astype("<u4")
            start = 0
            for length, share in [(capacity, 1)] * (len(ids) // capacity) + list(cut(len(ids) % capacity, capacity)):
                rows.append((row, start, length, zlib.crc32(ids[start: start + length].tobytes()), len(ids), share, part, at[share]))
                at[share] += 1
                start += length
        columns = np.array(rows, dtype=np.int64).reshape(-1, 8).T
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(columns[0])), *map(pa.array, columns[1:5]),
             *(pa.array(c.astype(np.int32)) for c in columns[5:7]), pa.array(columns[7])],
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "share", "part", "at"])


def _first_fit(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Put each piece, longest first, into the first sequence that has room."""
    held = pa.Table.from_batches(list(batches))
    if not len(held):
        return
    held = held.sort_by([("length", "descending")]).combine_chunks()
    used: list[int] = []
    places = []
    for length in held.column("length").to_pylist():
        to = next((i for i, taken in enumerate(used) if taken + length <= capacity), len(used))
        if to == len(used):
            used.append(0)
        places.append((to * (capacity + 1), used[to]))
        used[to] += length
    for i, name in enumerate(("sequence_id", "offset")):
        held = held.append_column(name, pa.array([p[i] for p in places], pa.int64()))
    yield from held.to_batches()


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end: int = END,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset)`` per piece.

    A document is the ids of its text under the byte-level ``vocabulary``, then the id
    ``end``.  It is cut into whole sequences and a rest, and the rest into pieces of
    about ``capacity / share`` tokens.  ``share`` pieces of such a class fill a sequence
    up to a 64th.  Every task cuts its documents and numbers the pieces of each class on
    its own; from the numbers of pieces per task follows the sequence of each.  The
    pieces that fill no sequence, fewer than ``share`` of a class whatever the size of
    the corpus, are put together longest first.

    ``start`` counts the document's ids before the piece, ``offset`` those before it in
    the sequence, and ``ids_crc32`` is taken over the ids as little-endian unsigned
    32-bit integers.  A null or empty text is only its ``end``.  Rows that repeat an id
    are packed each.  Other columns are not read.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(read_vocabulary(spark, vocabulary))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    pieces = stored(spark, rows.mapInArrow(lambda it: _pieces(it, shared.value, capacity, end),
                                           f"doc_id {kind}, {PIECES}"), "pieces")

    counts = pieces.groupBy("part", "share").agg(F.count("*").alias("own"))
    whole = Window.partitionBy("share")
    counts = counts.select("part", "share", F.sum("own").over(whole).alias("total"),
                           (F.sum("own").over(whole.orderBy("part")) - F.col("own")).alias("before"))
    numbered = (pieces.join(counts, ["part", "share"]).withColumn("place", F.col("before") + F.col("at"))
                .withColumn("bin", F.expr("place div share")))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    full = F.col("bin") < F.expr("total div share")
    filled = numbered.where(full).withColumn("sequence_id", F.col("bin") * (capacity + 1) + F.col("share"))
    ahead = F.sum("length").over(Window.partitionBy("sequence_id").orderBy("place")) - F.col("length")
    left = (numbered.where(~full).select(*columns).repartition(1)
            .mapInArrow(lambda it: _first_fit(it, capacity),
                        f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, {PLACED}"))
    return (filled.where("share = 1").withColumn("offset", F.lit(0).cast("long"))
            .unionByName(filled.where("share > 1").withColumn("offset", ahead))
            .select(*columns, "sequence_id", "offset").unionByName(left))


def packing_report(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document of the ``documents`` table goes."""
    return pack_documents(read_table(spark, root, "documents"), default_vocabulary())
