"""Near-duplicate documents: MinHash banding, checked links, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.buffers import U64, blocks, mix, random_words, word_hashes
from starloom.llm.components import connected_components
from starloom.llm.store import bound_batches, stored
from starloom.sources.tables import read_table

WORDS = 5
PERCENT = 75
BANDS = 32
ROWS = 4
STEP = U64(0xD6E8FEB86659FD93)
SLICE = 2048
BLOCK = 512
BLOCK_SHINGLES = 1 << 18
STRIP = 8192


def shingle_sets(column: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingles, as 64-bit hashes.  A text with
    fewer words than a shingle has one shingle, its whole word sequence; a text
    without words has none."""
    for _, data, offsets in blocks(column):
        hashes, ranges = word_hashes(data, offsets)
        n = max(0, len(hashes) - words + 1)
        rolled = np.zeros(n, dtype=U64)
        for i in range(words):
            rolled = rolled * STEP + hashes[i: i + n]
        rolled = mix(rolled)
        for lo, hi in zip(ranges[:-1].tolist(), ranges[1:].tolist()):
            if hi - lo >= words:
                yield np.unique(rolled[lo: hi - words + 1])
            elif hi > lo:
                value = np.zeros(1, dtype=U64)
                for h in hashes[lo:hi]:
                    value = value * STEP + h
                yield mix(value + U64(hi - lo))
            else:
                yield hashes[:0]


def signature(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash ``(a * x + b) >> 32`` over the shingles."""
    lowest = np.full(len(factors), np.iinfo(np.uint64).max, dtype=U64)
    for i in range(0, len(shingles), SLICE):
        part = factors[:, None] * shingles[None, i: i + SLICE]
        part += shifts[:, None]
        np.minimum(lowest, part.min(axis=1), out=lowest)
    return lowest >> U64(32)


def _sketch(batches: Iterator[pa.RecordBatch], words: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    factors = random_words(bands * rows, 101) | U64(1)
    shifts = random_words(bands * rows, 202)
    powers = random_words(rows, 303) | U64(1)
    for batch in batches:
        n, first, second, keys = [], [], [], []
        for s in shingle_sets(batch.column(1), words):
            n.append(len(s))
            first.append(int(mix(s).sum(dtype=U64)) if len(s) else 0)
            second.append(int(mix(s ^ STEP).sum(dtype=U64)) if len(s) else 0)
            if len(s):
                lows = signature(s, factors, shifts).reshape(bands, rows)
                keys.append(mix((lows * powers).sum(axis=1, dtype=U64)).view(np.int64))
            else:
                keys.append(None)
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(n, pa.int64()),
            pa.array(np.array(first, dtype=U64).view(np.int64)),
            pa.array(np.array(second, dtype=U64).view(np.int64)),
            pa.array(keys, pa.list_(pa.int64())), batch.column(2)],
            names=["doc", "n", "set1", "set2", "bands", "body"])


def _linked(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(shingle_sets(batch.column(2), words), shingle_sets(batch.column(3), words)):
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(both > 0 and 100 * both >= percent * (len(a) + len(b) - both))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def checked_links(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose full shingle sets are alike enough."""
    left = texts.select(F.col("doc").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc").alias("b"), F.col("text").alias("text_b"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(lambda it: _linked(it, words, percent), "a long, b long"))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, as products of the sets' membership matrix in strips."""
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, len(values), STRIP):
        at = slice(*np.searchsorted(column, [low, low + STRIP]))
        member = np.zeros((len(sets), min(STRIP, len(values) - low)), dtype=np.float32)
        member[row[at], column[at] - low] = 1
        both += member @ member.T
    return both


def _block_links(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between rows of one unit, whose rows come together.  A pair is tried in
    the first band that it shares, if its documents are not connected yet."""
    held: list[pa.RecordBatch] = []

    def solve(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        doc, part, band, side = (table.column(c).to_numpy() for c in ("doc", "part", "band", "side"))
        bands = table.column("bands").combine_chunks().flatten().to_numpy().reshape(len(doc), -1)
        pair = np.triu(part[:, None] != part[None, :], 1) & ((side[:, None] != side[None, :]) | (side[:, None] == 2))
        for earlier in range(int(band[0])):
            pair &= bands[:, None, earlier] != bands[None, :, earlier]
        if pair.any():
            used = np.flatnonzero(pair.any(axis=0) | pair.any(axis=1))
            pair = pair[np.ix_(used, used)]
            doc = doc[used]
            sets = list(shingle_sets(table.column("text").combine_chunks().take(pa.array(used)), words))
            size = np.array([len(s) for s in sets])
            both = _overlaps(sets)
            pair &= 100 * both >= percent * (size[:, None] + size[None, :] - both)
        a, b = np.nonzero(pair)
        return pa.RecordBatch.from_arrays([pa.array(doc[a]), pa.array(doc[b])], ["a", "b"])

    for batch in batches:
        unit = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(unit)) + 1).tolist(), len(unit)]
        for low, high in zip(cuts[:-1], cuts[1:]):
            if high > low:
                if held and held[-1].column(0)[0].as_py() != unit[low]:
                    yield solve(held)
                    held = []
                held.append(batch.slice(low, high - low))
    if held:
        yield solve(held)


def links_in_open_buckets(shared: DataFrame, found: DataFrame, texts: DataFrame, words: int,
                          percent: int) -> DataFrame:
    """All links inside the buckets that still hold documents of different components.

    A bucket's members are dealt into blocks, and each pair of blocks is a unit of
    work of at most about twice ``BLOCK`` documents or ``BLOCK_SHINGLES`` shingles.  Pairs are compared inside the
    task; only links leave it.
    """
    rows = (shared.join(found.withColumnRenamed("node", "doc"), "doc", "left")
            .select("band", "key", "doc", "n", F.coalesce("component", "doc").alias("part")))
    count = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n") / BLOCK_SHINGLES))
    open_ = (rows.groupBy("band", "key").agg(F.min("part").alias("p"), F.max("part").alias("q"), count.alias("blocks"))
             .where("p < q").select("band", "key", "blocks"))
    own = F.pmod(F.xxhash64("doc"), "blocks")
    units = (rows.join(open_, ["band", "key"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("side", F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") < F.col("other")).cast("int")))
             .select(F.xxhash64("band", "key", F.least("own", "other"), F.greatest("own", "other")).alias("unit"),
                     "doc", "part", "band", "side"))
    return (units.join(texts, "doc").select("unit", "doc", "part", "band", "side", "bands", "text")
            .repartition("unit").sortWithinPartitions("unit")
            .mapInArrow(lambda it: _block_links(it, words, percent), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                    percent: int = PERCENT, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two documents are linked when their sets of ``words``-word shingles share at
    least ``percent`` per cent of their union.  Components are the documents
    that links connect; the smallest id of each is kept.

    Documents with equal sets are taken together first, so a group of thousands
    of copies costs one sketch.  Documents that agree in a band of minima are
    candidates.  Each bucket first tries its members against its smallest one.
    Where that leaves a bucket with several components, the members of different
    ones are compared in blocks.  Every link is confirmed on the full sets.

    An empty or null text has no shingles and is linked with nothing.  A row
    without an id has no component and is kept.  Rows that repeat an id share
    that id's component, also where their texts differ.  Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("body"))
    sketches = stored(spark, docs.mapInArrow(
        lambda it: _sketch(it, words, bands, rows),
        "doc long, n long, set1 long, set2 long, bands array<long>, body long"), "sketches")

    same = ["n", "set1", "set2"]
    full = sketches.where("doc is not null and n > 0").withColumn("node", F.xxhash64(*same))
    sets = stored(spark, full.groupBy("node", "n").agg(F.min(F.struct("doc", "body")).alias("head"),
                                                       F.min_by("bands", "doc").alias("bands")), "sets")
    buckets = sets.select(F.col("node").alias("doc"), "n", F.posexplode("bands").alias("band", "key"))
    shared = (buckets.groupBy("band", "key").agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
              .where("low < high"))
    shared = stored(spark, buckets.join(shared.select("band", "key", "low"), ["band", "key"]), "buckets")

    needed = shared.select("doc").distinct().join(
        sets.select(F.col("node").alias("doc"), "head.body", F.col("head.doc").alias("holder"), "bands"), "doc")
    texts = stored(spark, docs.withColumnRenamed("doc", "holder").join(needed, ["holder", "body"])
                   .dropDuplicates(["doc"]).select("doc", "text", "bands"), "texts")
    alike = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent
    heads = shared.where("doc = low").select("band", "key", F.col("n").alias("m"))
    first = (shared.where("doc > low").join(heads, ["band", "key"]).where(alike)
             .select(F.col("low").alias("a"), F.col("doc").alias("b")).distinct())
    links = stored(spark, checked_links(first, texts.drop("bands"), words, percent), "links")
    found = connected_components(links)
    rest = stored(spark, links_in_open_buckets(shared, found, texts, words, percent), "links")
    one_id = (full.groupBy("doc").agg(F.min("node").alias("a"), F.collect_set("node").alias("nodes"))
              .where(F.size("nodes") > 1).select("a", F.explode("nodes").alias("b")).where("a <> b"))
    found = stored(spark, connected_components(links.unionByName(rest).unionByName(one_id)), "components")

    parts = (sets.select("node", F.col("head.doc").alias("least")).join(found, "node", "left")
             .select("node", "least", F.coalesce("component", "node").alias("part")))
    named = parts.join(parts.groupBy("part").agg(F.min("least").alias("component")), "part").select("node", "component")
    merged = full.select("doc", "node").distinct().join(named, "node").groupBy("doc").agg(F.min("component").alias("component"))
    return (sketches.join(merged, "doc", "left")
            .select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "doc").alias("component_id"),
                    F.coalesce(F.col("component") == F.col("doc"), F.lit(True)).alias("kept")))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Component and verdict of every document of the ``documents`` table."""
    return near_duplicates(read_table(spark, root, "documents"))
