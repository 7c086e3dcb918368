"""Near misses of other labels for training an embedding, found block by block.

Vectors are stored in blocks along a Hilbert curve.  Each block states the least and
the greatest value of every dimension, so interval arithmetic tells, before a block is
read, which scores it can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.store import bound_batches, stored
from starloom.session import default_buckets

BITS = 4
BLOCK = 1024
GROUP = 4096
PAGE = 64 << 20
TILE = 512
CROWD = 32
NONE = -(1 << 62)
FAR = 1 << 54
PACKED_ARROW = pa.schema([(c, pa.binary()) for c in ("ids", "labels", "vectors", "low", "high")]
                         + [("first", pa.int64()), ("last", pa.int64()), ("width", pa.int32())])
PACKED = ("ids binary, labels binary, vectors binary, low binary, high binary, first long, last long, width int")
BEST = "group long, found binary, scores binary"
ASKING = ["group", "ids", "labels", "vectors", "width", "positives", "positive_scores"]
NEGATIVES = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place of each point of a grid of ``2**bits`` steps a side along the Hilbert
    curve, as bytes in order of significance."""
    axes = points.T.astype(np.uint32)
    for level in range(bits - 1, 0, -1):
        lower = np.uint32((1 << level) - 1)
        for axis in axes:
            upper = (axis >> np.uint32(level)) & np.uint32(1) == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & lower).astype(np.uint32)
            axes[0] ^= np.where(upper, lower, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flip = np.zeros_like(axes[-1])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> np.uint32(level)) & np.uint32(1) == 1, np.uint32((1 << level) - 1), np.uint32(0))
    axes ^= flip
    levels = [(axes >> np.uint32(level)) & np.uint32(1) for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(levels).astype(np.uint8).T, axis=1)


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _with_keys(batches: Iterator[pa.RecordBatch], reach: float) -> Iterator[pa.RecordBatch]:
    """Add to each row its width and its place on the curve within ``-reach .. reach``."""
    for batch in batches:
        widths = batch.column(2).value_lengths().to_numpy()
        for width in np.unique(widths).tolist():
            rows = batch.take(pa.array(np.flatnonzero(widths == width)))
            steps = (_vectors(rows.column(2), width) + reach) * ((1 << BITS) / (2 * reach + 1))
            keys = hilbert_keys(steps.astype(np.int64))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.full(len(rows), width, np.int32)),
                                              pa.array([k.tobytes() for k in keys], pa.binary())],
                                             ["id", "label", "v", "width", "place"])


def _packed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        widths = batch.column(3).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(widths)) + 1).tolist(), len(batch)]
        rows = []
        for start, end in zip(cuts[:-1], cuts[1:]):
            for at in range(start, end, size):
                part = batch.slice(at, min(size, end - at))
                vectors = _vectors(part.column(2), int(widths[at])).astype(np.int32)
                labels = part.column(1).to_numpy()
                rows.append({"ids": part.column(0).to_numpy().tobytes(), "labels": labels.tobytes(),
                             "vectors": vectors.tobytes(), "low": vectors.min(axis=0).tobytes(),
                             "high": vectors.max(axis=0).tobytes(), "first": labels.min(), "last": labels.max(),
                             "width": widths[at]})
        yield from pa.Table.from_pylist(rows, PACKED_ARROW).to_batches()


def packed_blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows ``(id, label, v, width, place)`` as stored blocks of up to ``size`` neighbours."""
    order = ["width", "label", "place", "id"]
    blocks = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(lambda it: _packed(it, size), PACKED)
    return stored(rows.sparkSession, blocks.withColumn("block", F.monotonically_increasing_id()), name)


class Block:
    """Neighbouring rows with the bounds of their values and labels."""

    def __init__(self, row: dict):
        self.ids, self.labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels"))
        self.vectors, self.low, self.high = (np.frombuffer(row[c], np.int32) for c in ("vectors", "low", "high"))
        self.vectors = self.vectors.reshape(len(self.ids), -1)
        self.first, self.last, self.width = row["first"], row["last"], row["width"]
        self.norm = np.square(self.vectors.astype(float)).sum(axis=1).max() ** 0.5


class Anchors:
    """A group of anchors, each with as many windows of scores, and the best rows so far
    of every window.

    The window of a positive takes scores from ``least`` per cent of the positive's up to
    it.  Anchors without positives have one window that is open."""

    def __init__(self, row: dict, same: bool, k: int, least: int):
        self.same, self.k = same, k
        self.ids, self.labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels"))
        count = len(self.ids)
        self.vectors = np.frombuffer(row["vectors"], np.int32).reshape(count, -1).astype(float)
        self.norm = np.square(self.vectors).sum(axis=1).max() ** 0.5
        if row["positives"] is None:
            self.floor, self.high = np.full((count, 1), -FAR), np.full((count, 1), FAR)
        else:
            high = np.frombuffer(row["positive_scores"], np.int64).reshape(count, -1)
            known = np.where(high > NONE, high, 0)
            floor = -(-known * least // 100)
            usable = (high > NONE) & (floor <= high)
            self.floor, self.high = np.where(usable, floor, FAR), np.where(usable, high, -FAR)
        self.scores = np.full((self.floor.size, k), NONE)
        self.found = np.zeros((self.floor.size, k), dtype=np.int64)

    def search(self, blocks: list[Block]) -> None:
        """Compare with the blocks, the most promising first, as far as their bounds and
        the scores found so far leave a chance."""
        low, high = (np.stack([getattr(b, c) for b in blocks]).astype(float) for c in ("low", "high"))
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        most, least = up @ high.T + down @ low.T, up @ low.T + down @ high.T
        # sums below 2**24 are exact in single precision, whatever the order of addition
        small = self.norm * max(b.norm for b in blocks) < 1 << 24
        kind = np.float32 if small else np.float64
        points = self.vectors.astype(kind)
        for i in np.argsort(-most.max(axis=0)):
            block = blocks[i]
            one = block.first == block.last
            fits = ((block.first <= self.labels) & (self.labels <= block.last) if self.same
                    else ~(one & (self.labels == block.first)))
            asks = np.flatnonzero(fits & (most[:, i] >= self.floor.min(axis=1)) & (least[:, i] <= self.high.max(axis=1)))
            vectors = block.vectors.astype(kind)
            for at in range(0, len(asks), TILE):
                tile = asks[at: at + TILE]
                self._read(tile, points[tile] @ vectors.T, block)

    def _read(self, tile: np.ndarray, scores: np.ndarray, block: Block) -> None:
        low, high = self.floor[tile].min(axis=1), self.high[tile].max(axis=1)
        near = scores >= low.astype(scores.dtype)[:, None]
        if high.min() < FAR:
            near &= scores <= high.astype(scores.dtype)[:, None]
        at = np.flatnonzero(near)
        if len(at) > CROWD * len(tile):
            at = np.flatnonzero(self._leaders(tile, scores, block))
        anchor, row = np.divmod(at, len(block.ids))
        score, anchor = scores.ravel()[at].astype(np.int64), tile[anchor]
        fits = (self.labels[anchor] == block.labels[row]) == self.same
        fits &= self.ids[anchor] != block.ids[row]
        score, anchor, found = score[fits], anchor[fits], block.ids[row[fits]]
        slots = self.floor.shape[1]
        for slot in range(slots):
            inside = (self.floor[anchor, slot] <= score) & (score <= self.high[anchor, slot])
            self.add(anchor[inside] * slots + slot, score[inside], found[inside])

    def _leaders(self, tile: np.ndarray, scores: np.ndarray, block: Block) -> np.ndarray:
        """The ``k`` best rows of a block for each window, equal scores by id, where many fit."""
        count = len(block.ids)
        place = np.empty(count, dtype=np.int64)
        place[np.argsort(-block.ids)] = np.arange(count)
        fits = (self.labels[tile, None] == block.labels) == self.same
        fits &= self.ids[tile, None] != block.ids
        whole = scores.astype(np.int64)
        keys, lowest = whole * count + place, np.iinfo(np.int64).min
        leaders = np.zeros(scores.shape, dtype=bool)
        for low, high in zip(self.floor[tile].T, self.high[tile].T):
            inside = np.where(fits & (whole >= low[:, None]) & (whole <= high[:, None]), keys, lowest)
            if count > self.k:
                inside[inside < np.partition(inside, -self.k, axis=1)[:, -self.k, None]] = lowest
            leaders |= inside > lowest
        return leaders

    def add(self, window: np.ndarray, score: np.ndarray, found: np.ndarray) -> None:
        """Take rows into the best of their windows."""
        if not len(window):
            return
        order = np.lexsort((found, -score, window))
        touched, start, counts = np.unique(window[order], return_index=True, return_counts=True)
        place = np.arange(len(order)) - np.repeat(start, counts)
        line, used = np.repeat(np.arange(len(touched)), counts)[place < self.k], order[place < self.k]
        scores = np.full((len(touched), self.k), NONE)
        ids = np.zeros_like(scores)
        scores[line, place[place < self.k]], ids[line, place[place < self.k]] = score[used], found[used]
        self.merge(touched, scores, ids)

    def merge(self, windows: np.ndarray, scores: np.ndarray, found: np.ndarray) -> None:
        """Take ``k`` rows for each of the windows, of which some may be missing."""
        scores, found = np.hstack([self.scores[windows], scores]), np.hstack([self.found[windows], found])
        order = np.lexsort((found, -scores), axis=1)[:, :self.k]
        self.scores[windows], self.found[windows] = (np.take_along_axis(c, order, axis=1) for c in (scores, found))
        self.floor.ravel()[windows] = np.maximum(self.floor.ravel()[windows], self.scores[windows, -1])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _best(group: int, anchors: Anchors) -> pa.RecordBatch:
    values = ([group], [anchors.found.tobytes()], [anchors.scores.tobytes()])
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, (pa.int64(), pa.binary(), pa.binary()))],
                                      ["group", "found", "scores"])


def _search(batches: Iterator[pa.RecordBatch], same: bool, k: int, least: int) -> Iterator[pa.RecordBatch]:
    """Hold the blocks of a page, which come first, and compare every group with them."""
    page, blocks = None, []
    for row in _rows(batches):
        if row["page"] != page:
            page, blocks = row["page"], []
        if row["group"] is None:
            blocks.append(Block(row))
            continue
        equal = [b for b in blocks if b.width == row["width"]]
        if equal:
            anchors = Anchors(row, same, k, least)
            anchors.search(equal)
            if (anchors.scores > NONE).any():
                yield _best(row["group"], anchors)


def _merged(batches: Iterator[pa.RecordBatch], same: bool, k: int, least: int) -> Iterator[pa.RecordBatch]:
    """The best rows of each group, which comes first, over what all pages found."""
    group, anchors = None, None
    for row in _rows(batches):
        if row["found"] is None:
            if anchors:
                yield _best(group, anchors)
            group, anchors = row["group"], Anchors(row, same, k, least)
            continue
        scores, found = (np.frombuffer(row[c], np.int64).reshape(-1, k) for c in ("scores", "found"))
        anchors.merge(np.arange(len(scores)), scores, found)
    if anchors:
        yield _best(group, anchors)


def best_in_windows(groups: DataFrame, blocks: DataFrame, same: bool, k: int, least: int = 100) -> DataFrame:
    """``(group, found, scores)``: for every window of the ``groups`` the ``k`` best rows of
    the ``blocks``, of the anchor's own label if ``same``, else of others.

    The blocks stay in pages of about ``PAGE`` bytes and the anchors, which are few, go to
    every page, so that a vector moves once and not once for each group."""
    size, count = blocks.agg(F.sum(F.length("vectors")), F.count(F.lit(1))).first()
    pages = max(1, min(count, max(-(-(size or 0) // PAGE), default_buckets(groups.sparkSession))))
    paged = blocks.withColumn("page", F.pmod(F.xxhash64("block"), F.lit(pages)))
    asking = groups.select(*ASKING, F.explode(F.expr(f"sequence(0L, {pages - 1}L)")).alias("page"))
    parts = (paged.unionByName(asking, allowMissingColumns=True)
             .repartition(pages, "page").sortWithinPartitions("page", F.asc_nulls_first("group"))
             .mapInArrow(lambda it: _search(it, same, k, least), BEST))
    return (groups.select(*ASKING).unionByName(parts, allowMissingColumns=True)
            .repartition("group").sortWithinPartitions("group", F.asc_nulls_first("found"))
            .mapInArrow(lambda it: _merged(it, same, k, least), BEST))


def _listed(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Groups with their positives and negatives as one row per negative."""
    for row in _rows(batches):
        ids, positives, positive_scores, found, scores = (np.frombuffer(row[c], np.int64) for c in (
            "ids", "positives", "positive_scores", "found", "scores"))
        window, rank = np.nonzero(scores.reshape(-1, k) > NONE)
        at = window * k + rank
        columns = (ids[window // (len(positives) // len(ids))], positives[window], rank + 1, found[at],
                   positive_scores[window], scores[at])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "rank" else pa.int64())
                                          for n, c in zip(NEGATIVES, columns)], NEGATIVES)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80,
                   id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    An anchor's positives are the ``positives`` rows of its own label with the largest
    inner products.  The hard negatives of a positive are the ``negatives`` best rows of
    other labels that score at least ``least`` per cent of the positive, and no more
    than it.  Ties go to the smaller id.

    Ids, labels and components must be whole numbers, components of 32 bits and products
    below 2**53.  Rows with a null id, label, vector or component take no part, nor do
    non-finite ones.  A repeated id counts once, with its smallest label and vector.
    Only vectors of equal length are compared.  An anchor without positives, and a
    positive without negatives, has no row.  Other columns are not read.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                           F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
            .where("id is not null and label is not null and size(v) > 0")
            .where(F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
            .groupBy("id").agg(F.min(F.struct("label", "v")).alias("row"), F.max("asks").alias("asks")))
    rows = stored(spark, rows.select("id", "row.label", "row.v", "asks"), "vectors", last_use=True)
    reach = rows.agg(F.max(F.array_max(F.transform("v", F.abs)))).first()[0] or 1.0

    def placed(part: DataFrame) -> DataFrame:
        return part.select("id", "label", "v").mapInArrow(
            lambda it: _with_keys(it, reach), "id long, label long, v array<double>, width int, place binary")

    blocks = packed_blocks(placed(rows), BLOCK, "blocks")
    groups = packed_blocks(placed(rows.where("asks")), GROUP, "anchors").withColumnRenamed("block", "group")
    groups = groups.withColumns({c: F.lit(None).cast("binary") for c in ("positives", "positive_scores")})
    near = best_in_windows(groups, blocks, True, positives)
    asking = stored(spark, groups.drop("positives", "positive_scores").join(near, "group").withColumnsRenamed(
        {"found": "positives", "scores": "positive_scores"}), "positives")
    best = best_in_windows(asking, blocks, False, negatives, least)
    return asking.select("group", "ids", "positives", "positive_scores").join(best, "group").mapInArrow(
        lambda it: _listed(it, negatives), ", ".join(f"{c} {'int' if c == 'rank' else 'long'}" for c in NEGATIVES))


def quantized(vectors: DataFrame, steps: int = 256, vector_col: str = "embedding") -> DataFrame:
    """Components in whole steps of ``1 / steps``, rounded down; vectors with a null or
    non-finite component become null."""
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * steps).cast("double"))
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.withColumn(vector_col, F.when(finite, whole))
