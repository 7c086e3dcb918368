"""Exact removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.buffers import U64, SubstringHash, blocks, column_bytes
from starloom.llm.store import bound_batches, stored
from starloom.llm.suffix_sort import suffix_order
from starloom.sources.tables import read_table

LENGTH = 200
GROUP_LIMIT = 256
BLOCKS = 6


def _anchor_size(length: int) -> int:
    return max(1, length * 64 // 200)


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring ``length``-byte windows that share an anchor.

    A window's anchor is its substring of about a third of the length with the
    lowest hash, so equal windows have equal anchors wherever they stand.
    Returns each run's anchor hash, hash of all its bytes, text, start and count
    of windows.
    """
    size = _anchor_size(length)
    if len(data) < length:
        none = np.zeros(0, dtype=np.int64)
        return none.astype(U64), none.astype(U64), none, none, none
    digest = SubstringHash(data)
    at = np.arange(len(data) - size + 1)
    anchors = digest(at, at + size)
    bits = U64(len(data).bit_length())
    lowest = (anchors >> bits << bits) | at.astype(U64)
    span, reach = length - size + 1, 1
    while reach * 2 <= span:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    if reach < span:
        lowest = np.minimum(lowest[: reach - span], lowest[span - reach:])
    anchor = (lowest & ((U64(1) << bits) - U64(1))).astype(np.int64)
    rooms = np.maximum(np.diff(offsets) - length + 1, 0)
    text = np.repeat(np.arange(len(rooms)), rooms)
    start = np.arange(len(text)) + np.repeat(offsets[:-1] - np.cumsum(rooms) + rooms, rooms)
    anchor = anchor[start]
    first = np.ones(len(start), dtype=bool)
    first[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(first)
    count = np.diff(np.append(first, len(start)))
    start, text = start[first], text[first]
    return anchors[anchor[first]], digest(start, start + count - 1 + length), text, start, count


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column(0).to_numpy(zero_copy_only=False)
        for row, data, offsets in blocks(batch.column(1)):
            anchor, content, text, start, count = window_runs(data, offsets, length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(rows[row + text]),
                 pa.array((start - offsets[text])), pa.array(count.astype(np.int32))],
                ["anchor", "content", "row", "start", "count"])


def _cut_out(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted runs of each text."""
    for batch in batches:
        data, offsets = column_bytes(batch.column(1))
        raw, runs = data.tobytes(), batch.column(2)
        row = np.repeat(np.arange(len(batch)), np.asarray(runs.value_lengths()))
        flat = runs.flatten()
        start, count = flat.field("start").to_numpy(), flat.field("count").to_numpy()
        begin = (offsets[row] + start).tolist()
        end = (offsets[row] + start + count - 1 + length).tolist()
        for i in range(0, len(row), 5000):
            part = slice(i, i + 5000)
            yield pa.RecordBatch.from_arrays(
                [flat.field("anchor")[part], batch.column(0).take(pa.array(row[part])), flat.field("start")[part],
                 flat.field("count")[part], flat.field("copies")[part], flat.field("members")[part],
                 pa.array([raw[a:b] for a, b in zip(begin[part], end[part])], pa.binary())],
                ["anchor", "row", "start", "count", "copies", "members", "bytes"])


def _ranges(row: pa.Array, start: np.ndarray, run: np.ndarray, position: np.ndarray) -> pa.RecordBatch:
    """Ranges of neighbouring window starts; ``run`` and ``position`` are in order."""
    fresh = np.ones(len(run), dtype=bool)
    fresh[1:] = (run[1:] != run[:-1]) | (position[1:] != position[:-1] + 1)
    first = np.flatnonzero(fresh)
    count = np.diff(np.append(first, len(run)))
    at = start[run[first]] + position[first]
    return pa.RecordBatch.from_arrays([row.take(pa.array(run[first])), pa.array(at), pa.array(count.astype(np.int32))],
                                      ["row", "start", "count"])


def _windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)


def _sorted_repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of each anchor's runs; neighbours that share ``length``
    bytes are repeats.  Rows come ordered by anchor; one batch's last anchor may
    go on in the next."""
    held: list[pa.RecordBatch] = []

    def solve(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        data, offsets = column_bytes(table.column("bytes"))
        run, position = _windows(table.column("count").to_numpy())
        anchor = table.column("anchor").to_numpy()
        group = np.cumsum(np.diff(anchor, prepend=anchor[0]) != 0)
        order, lcp = suffix_order(data, offsets[run] + position, group[run], length)
        twin = lcp >= length
        twin[:-1] |= twin[1:]
        found = np.sort(order[twin])
        found = found[table.column("copies").to_numpy()[run[found]] == 1]
        return _ranges(table.column("row").combine_chunks(), table.column("start").to_numpy(),
                       run[found], position[found])

    for batch in batches:
        anchor = batch.column(0).to_numpy()
        if not len(anchor):
            continue
        last = int(np.searchsorted(anchor, anchor[-1]))
        if last or (held and held[-1].column(0)[0].as_py() != anchor[0]):
            parts = held + ([batch.slice(0, last)] if last else [])
            yield solve(parts)
            held = []
        held.append(batch.slice(last))
    if held:
        yield solve(held)


def _with_distance(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Add how far each run's anchor lies behind the start of the run."""
    size = _anchor_size(length)
    for batch in batches:
        data, offsets = column_bytes(batch.column("bytes"))
        run, position = _windows(batch.column("count").to_numpy() + length - size)
        at = offsets[run] + position
        hits = np.flatnonzero(SubstringHash(data)(at, at + size).view(np.int64)
                              == batch.column("anchor").to_numpy()[run])
        distance = position[hits[np.searchsorted(run[hits], np.arange(len(batch)))]]
        yield batch.append_column("distance", pa.array(distance))


def _cut_runs(batches: Iterator[pa.RecordBatch], length: int, width: int) -> Iterator[pa.RecordBatch]:
    """Cut runs into blocks of up to ``width`` neighbouring windows, at fixed distances
    from the anchor, so that runs which agree around it also agree in whole blocks.
    A block's new, longer anchor is the part that each of its windows would contain."""
    for batch in batches:
        data, offsets = column_bytes(batch.column("bytes"))
        digest, raw = SubstringHash(data), data.tobytes()
        run, position = _windows(batch.column("count").to_numpy())
        distance = batch.column("distance").to_numpy()[run] - position
        block = distance // width
        fresh = np.ones(len(run), dtype=bool)
        fresh[1:] = (run[1:] != run[:-1]) | (block[1:] != block[:-1])
        first = np.flatnonzero(fresh)
        count = np.diff(np.append(first, len(run)))
        run, position, distance, block = run[first], position[first], distance[first], block[first]
        begin = offsets[run] + position
        end = begin + count - 1 + length
        core = begin + distance - block * width
        rows = pa.array(run)
        yield pa.RecordBatch.from_arrays(
            [pa.array(digest(core, core + length - width + 1).view(np.int64)),
             pa.array(digest(begin, end).view(np.int64)), batch.column("row").take(rows),
             pa.array(batch.column("start").to_numpy()[run] + position), pa.array(count.astype(np.int32)),
             batch.column("copies").take(rows), pa.array(distance),
             pa.array([raw[a:b] for a, b in zip(begin.tolist(), end.tolist())], pa.binary())],
            ["anchor", "content", "row", "start", "count", "copies", "distance", "bytes"])


def _split_crowded(crowded: DataFrame, length: int, width: int) -> tuple[DataFrame, DataFrame]:
    """Blocks of the runs of very common anchors: those that repeat as a whole, and one
    of each different block whose longer anchor others share, with their number."""
    blocks = crowded.repartition("row", "start").mapInArrow(
        lambda it: _cut_runs(it, length, width),
        "anchor long, content long, row long, start long, count int, copies long, distance long, bytes binary")
    strings = stored(crowded.sparkSession, blocks.groupBy("anchor", "content").agg(
        F.count("*").alias("holders"),
        F.min(F.struct("row", "start", "count", "copies", "distance", "bytes")).alias("at")), "blocks")
    whole = (blocks.where("copies = 1").join(strings.where("holders > 1").select("anchor", "content"),
                                             ["anchor", "content"]).select("row", "start", "count"))
    mixed = strings.groupBy("anchor").agg(F.count("*").alias("members")).where("members > 1")
    return whole, strings.join(mixed, "anchor").select(
        "anchor", "at.row", "at.start", "at.count", F.greatest("holders", "at.copies").alias("copies"),
        "members", "at.bytes", "at.distance")


def _strip(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = column_bytes(batch.column(1))
        runs = batch.column(2)
        sizes = np.nan_to_num(np.asarray(runs.value_lengths().to_numpy(zero_copy_only=False), dtype=float)).astype(int)
        ends = np.cumsum(sizes)
        flat = runs.flatten()
        start, count = flat.field("start").to_numpy(), flat.field("count").to_numpy()
        kept, spans = [], []
        for i, (lo, hi) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            text = data[lo:hi]
            a, b = ends[i] - sizes[i], ends[i]
            edge = np.zeros(len(text) + 1, dtype=np.int64)
            np.add.at(edge, start[a:b], 1)
            np.add.at(edge, start[a:b] + count[a:b] - 1 + length, -1)
            gone = np.cumsum(edge[:-1]) > 0
            flips = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
            kept.append(text[~gone].tobytes())
            spans.append([{"start": s, "end": e} for s, e in zip(flips[::2], flips[1::2])])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(offsets)), pa.array(kept, pa.binary()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            ["doc", "n_bytes", "kept", "spans"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = LENGTH, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """``(doc, n_bytes, kept, spans)`` per row of ``docs``: the UTF-8 bytes left after
    removing every byte covered by a ``length``-byte string that also starts
    elsewhere, in any text or the same one, and the removed spans.  ``doc`` holds
    the row's other columns.

    Runs of windows whose anchor occurs once cannot repeat and leave at the
    first count.  Runs that are equal as a whole repeat throughout.  What is
    left, texts that agree only in part around an anchor, is settled by sorting
    suffixes, an anchor at a time.  An anchor with more than ``group_limit``
    different surroundings, such as the edge of a passage that a third of the
    corpus quotes, would fill one task.  Its runs are cut into ``BLOCKS`` blocks with
    longer anchors of their own, for which the same holds: most occur once, repeat as
    a whole or are few enough to be sorted, and only what is left is cut again.

    Null and empty texts keep nothing and have no spans.  Rows are told apart by
    id and text together, so repeated and missing ids do no harm; a repeated row
    repeats all of its strings.  Removing bytes can split a character: ``kept``
    is binary.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    texts = docs.select(F.xxhash64(id_col, text_col).alias("row"), others.alias("doc"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    runs = texts.select("row", "text").mapInArrow(
        lambda it: _runs(it, length), "anchor long, content long, row long, start long, count int")
    again = runs.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = stored(spark, runs.join(again, "anchor"), "runs")

    strings = shared.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "start", "count")).alias("at"))
    strings = stored(spark, strings, "strings")
    whole = (shared.join(strings.where("copies > 1").select("anchor", "content"), ["anchor", "content"])
             .select("row", "start", "count"))
    mixed = strings.groupBy("anchor").agg(F.count("*").alias("members")).where("members > 1")
    wanted = (strings.join(mixed, "anchor").groupBy("at.row")
              .agg(F.collect_list(F.struct("anchor", "at.start", "at.count", "copies", "members")).alias("runs")))
    pieces = stored(spark, texts.select("row", "text").join(wanted, "row").dropDuplicates(["row"])
                    .select("row", "text", "runs").mapInArrow(
        lambda it: _cut_out(it, length),
        "anchor long, row long, start long, count int, copies long, members long, bytes binary"), "pieces")

    few = F.col("members") <= group_limit
    repeats, groups = whole, pieces.where(few)
    crowded = pieces.where(~few).mapInArrow(
        lambda it: _with_distance(it, length), T.StructType(pieces.schema.fields).add("distance", "long"))
    width = length - _anchor_size(length) + 1
    while width > 1:
        width = -(-width // BLOCKS)
        whole, blocks = _split_crowded(crowded, length, width)
        repeats = repeats.unionByName(whole)
        groups = groups.unionByName(blocks.where(few).drop("distance"))
        crowded = blocks.where(~few)
    by_sort = groups.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        lambda it: _sorted_repeats(it, length), "row long, start long, count int")
    found = repeats.unionByName(by_sort).groupBy("row").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    schema = T.StructType([texts.schema["doc"], *T.StructType.fromDDL(
        "n_bytes long, kept binary, spans array<struct<start: long, end: long>>").fields])
    return texts.join(found, "row", "left").select("doc", "text", "runs").mapInArrow(
        lambda it: _strip(it, length), schema)


def repeated_passage_report(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each of the ``documents``: sizes, spans and a digest."""
    left = remove_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    return left.select("doc.doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
