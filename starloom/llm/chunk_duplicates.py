"""Substring removal by content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.buffers import SubstringHash, blocks, random_words
from starloom.llm.store import stored
from starloom.sources.tables import read_table

GEAR = (random_words(256, 71) >> np.uint64(48)).astype(np.uint16)
WINDOW = 16
MOST = 4096
LEAST_REMOVED = 64
NO_ID = (1 << 63) - 1


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ends of the chunks of a block of texts.

    The gear hash ``h = 2 h + g[byte]`` in 16 bits forgets all but the last 16
    bytes.  A chunk ends where its four high bits are zero and no other such
    place lies in the 16 bytes before.  Cuts thus depend on nearby bytes only,
    and an insertion moves no cut beyond its own surroundings.  Stretches without
    a cut are split every ``MOST`` bytes.
    """
    rolled = GEAR[data]
    for reach in (1, 2, 4, 8):
        older = rolled[:-reach] << np.uint16(reach)
        rolled = rolled.copy()
        rolled[reach:] += older
    cuts = np.flatnonzero(rolled < 1 << 12)
    text = np.searchsorted(offsets, cuts, "right") - 1
    cuts = cuts[cuts - offsets[text] >= WINDOW - 1]
    cuts = cuts[np.diff(cuts, prepend=-WINDOW - 1) > WINDOW] + 1
    ends = np.union1d(cuts, offsets[1:])
    ends = ends[ends > 0]
    sizes = np.diff(ends, prepend=0)
    extra = (sizes - 1) // MOST
    if extra.any():
        first = np.repeat(ends - sizes, extra)
        step = np.arange(len(first)) - np.repeat(np.cumsum(extra) - extra, extra) + 1
        ends = np.union1d(ends, first + step * MOST)
    return ends


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Digest, start and end of each chunk, and each text's range in them."""
    ends = chunk_ends(data, offsets)
    starts = np.append(0, ends[:-1]) if len(ends) else ends
    return (SubstringHash(data)(starts, ends).view(np.int64), starts, ends,
            np.searchsorted(starts, offsets))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, rows = batch.column(0).to_numpy(), batch.column(2).to_numpy()
        for at, data, offsets in blocks(batch.column(1)):
            digest, _, _, ranges = chunks(data, offsets)
            owner = np.repeat(np.arange(at, at + len(offsets) - 1), np.diff(ranges))
            yield pa.RecordBatch.from_arrays([pa.array(digest), pa.array(docs[owner]), pa.array(rows[owner])],
                                             ["digest", "doc", "row"])


def _drop(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own_rows = batch.column(3).to_numpy()
        known = batch.column(2).to_pylist()
        sizes, counts, kept, spans, origins = [], [], [], [], []
        for row, data, offsets in blocks(batch.column(1)):
            digest, starts, ends, ranges = chunks(data, offsets)
            for i in range(len(offsets) - 1):
                lo, hi = ranges[i], ranges[i + 1]
                begin, end = int(offsets[i]), int(offsets[i + 1])
                sizes.append(end - begin)
                counts.append(int(hi - lo))
                pieces, own, sources = [], [], set()
                at = begin
                if known[row + i]:
                    first = {k["digest"]: (k["doc"], k["row"]) for k in known[row + i]}
                    seen: set[int] = set()
                    runs: list[list] = []
                    for k, (d, s, e) in enumerate(zip(digest[lo:hi].tolist(), starts[lo:hi].tolist(),
                                                      ends[lo:hi].tolist())):
                        origin = first.get(d)
                        if origin is not None and (origin[1] != own_rows[row + i] or d in seen):
                            if runs and runs[-1][1] == s:
                                runs[-1][1] = e
                                runs[-1][2].add(origin[0])
                            else:
                                runs.append([s, e, {origin[0]}])
                        seen.add(d)
                    for s, e, origin in runs:
                        if e - s >= least or (s, e) == (begin, end):
                            pieces.append(data[at:s].tobytes())
                            own.append({"start": s - begin, "end": e - begin})
                            sources |= origin
                            at = e
                pieces.append(data[at:end].tobytes())
                kept.append(b"".join(pieces))
                spans.append(own)
                origins.append(sorted(sources - {NO_ID}))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()), pa.array(kept, pa.binary()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
             pa.array(origins, pa.list_(pa.int64()))],
            ["doc_id", "n_bytes", "n_chunks", "kept", "spans", "first_in"])


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           least: int = LEAST_REMOVED) -> DataFrame:
    """``(doc_id, n_bytes, n_chunks, kept, spans, first_in)`` per row of ``docs``.

    Of equal chunks the one in the document with the smallest id stays, and of
    several in that document the first.  Neighbouring repeats are removed
    together if they make up ``least`` bytes or the whole text; shorter ones are
    chance.
    ``first_in`` lists the documents that hold the removed passages' first
    copies.

    Null and empty texts have no chunks.  Rows that repeat an id are documents of
    their own, and so are all rows without an id, which come last.  Other columns
    of ``docs`` are not read.
    """
    texts = stored(docs.sparkSession, docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"),
        F.monotonically_increasing_id().alias("row")), "texts")
    found = texts.mapInArrow(_digests, "digest long, doc long, row long")
    repeated = (found.groupBy("digest").agg(F.min(F.struct("doc", "row")).alias("first"), F.count("*").alias("n"))
                .where("n > 1").select("digest", "first"))
    known = (found.select("digest", "row").join(repeated, "digest").groupBy("row")
             .agg(F.collect_set(F.struct("digest", "first.doc", "first.row")).alias("known")))
    return (texts.join(known, "row", "left")
            .select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "text", "known", "row")
            .mapInArrow(lambda it: _drop(it, least),
                        "doc_id long, n_bytes long, n_chunks long, kept binary, "
                        "spans array<struct<start: long, end: long>>, first_in array<long>"))


def repeated_chunk_report(spark: SparkSession, root: str) -> DataFrame:
    """What chunk removal leaves of each of the ``documents``."""
    left = remove_repeated_chunks(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                       "n_chunks", "first_in", "spans")
