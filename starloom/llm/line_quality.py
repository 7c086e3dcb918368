"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.buffers import SubstringHash, blocks, word_spans
from starloom.llm.store import bound_batches
from starloom.sources.tables import read_table

SAMPLE = 6000
BINS = 8
STEPS = 150
THRESHOLD = 0.3

# Kinds of bytes whose share in a line is a feature.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\x0b\x0c",
         b".,;:?'\"()-", b"!", b"|", b"#$%&*+/<=>@[\\]^_`{}~"]
KIND = np.full(256, len(KINDS), dtype=np.int64)
for number, members in enumerate(KINDS):
    KIND[list(members)] = number
FEATURES = len(KINDS) + 7


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row of features for each line, the lines' lengths, and each text's range in
    them.  A text without a line break, an empty one too, is one line."""
    breaks = np.flatnonzero(data == 10) + 1
    held = np.searchsorted(breaks, offsets, "right")
    ranges = held + np.arange(len(offsets))
    ranges[1:] -= held[0]
    ranges[0] = 0
    starts = np.empty(ranges[-1], dtype=np.int64)
    fresh = np.ones(len(starts), dtype=bool)
    fresh[ranges[:-1]] = False
    starts[ranges[:-1]], starts[fresh] = offsets[:-1], breaks
    ends = np.append(starts[1:], len(data))
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(ranges))
    lengths = ends - starts

    lines, kinds = len(starts), len(KINDS) + 1
    counts = np.bincount(np.repeat(np.arange(lines), lengths) * kinds + KIND[data], minlength=lines * kinds)
    shares = counts.reshape(lines, kinds) / np.maximum(lengths, 1)[:, None]

    word_starts, word_ends, _ = word_spans(data, offsets)
    line = np.searchsorted(starts, word_starts, "right") - 1
    n_words = np.bincount(line, minlength=lines)
    some = np.maximum(n_words, 1)
    digest = SubstringHash(data)
    words = digest(word_starts, word_ends)
    order = np.lexsort((words, line))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (line[order][1:] != line[order][:-1])
    distinct = np.bincount(line[order][new], minlength=lines)
    twice = np.zeros(len(words), dtype=bool)
    twice[1:] = (words[1:] == words[:-1]) & (line[1:] == line[:-1])
    tail = KIND[data[word_ends - 1]] if len(words) else np.zeros(0, np.int64)
    marked = np.bincount(line, weights=tail >= 5, minlength=lines) - np.bincount(
        line, weights=tail == len(KINDS), minlength=lines)
    whole = digest(starts, ends)
    order = np.lexsort((whole, owner))
    again = np.zeros(lines, dtype=bool)
    again[order[1:]] = (whole[order[1:]] == whole[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    more = np.stack([np.log1p(lengths), np.log1p(n_words), lengths / some, distinct / some,
                     np.bincount(line, weights=twice, minlength=lines) / some, marked / some, again], axis=1)
    return np.concatenate([shares[:, :-1], more], axis=1), lengths, ranges


class LineField:
    """Labels good (1) and bad (0) along the lines of a text.

    A line speaks for itself and for its neighbours, through weights for the
    binned features of the line, of the one before and of the one after;
    ``stay`` rewards equal labels of adjoining lines.
    """

    def __init__(self, edges: np.ndarray):
        self.edges = edges
        self.weights = np.zeros((3, FEATURES * (BINS + 1)))
        self.bias = 0.0
        self.stay = np.zeros(2)

    def bins(self, features: np.ndarray) -> np.ndarray:
        found = np.stack([np.searchsorted(self.edges[f], features[:, f], "right") for f in range(FEATURES)], axis=1)
        return found + np.arange(FEATURES) * (BINS + 1)

    def evidence(self, bins: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Log-odds of good for each line before its neighbours' labels are known."""
        own, before, after = (w[bins].sum(axis=1) for w in self.weights)
        odds = own + self.bias
        inner = np.ones(len(bins), dtype=bool)
        inner[ranges[:-1]] = False
        at = np.flatnonzero(inner)
        odds[at] += before[at - 1]
        odds[at - 1] += after[at]
        return odds

    def marginals(self, odds: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over all texts in step: the probability that each line is
        good, and per text the expected numbers of bad and good pairs."""
        lengths = np.diff(ranges)
        order = np.argsort(-lengths, kind="stable")
        first, size = ranges[:-1][order], lengths[order]
        live = len(size) - np.searchsorted(size[::-1], np.arange(lengths.max(initial=0)), "right")
        score = np.stack([np.zeros(len(odds)), odds], axis=1)
        ahead, behind = score.copy(), np.zeros_like(score)

        def pass_on(message: np.ndarray) -> np.ndarray:
            kept = message + self.stay
            return np.logaddexp(kept, message[:, ::-1])

        for t in range(1, len(live)):
            at = first[: live[t]] + t
            ahead[at] += pass_on(ahead[at - 1])
        for t in range(len(live) - 1, 0, -1):
            at = first[: live[t]] + t
            behind[at - 1] = pass_on(behind[at] + score[at])
        joint = ahead + behind
        total = np.logaddexp(joint[:, 0], joint[:, 1])
        good = np.exp(joint[:, 1] - total)
        inner = np.ones(len(odds), dtype=bool)
        inner[ranges[:-1]] = False
        at = np.flatnonzero(inner)
        pairs = np.exp(ahead[at - 1] + self.stay + score[at] + behind[at] - total[at, None])
        return good, pairs.sum(axis=0)

    def fit(self, bins: np.ndarray, ranges: np.ndarray, good: np.ndarray, steps: int = STEPS) -> None:
        """Gradient ascent (Adam) on the likelihood of the labels ``good`` of the lines."""
        sizes = [self.weights.size, 1, 2]
        moment, power = np.zeros(sum(sizes)), np.zeros(sum(sizes))
        inner = np.ones(len(good), dtype=bool)
        inner[ranges[:-1]] = False
        at = np.flatnonzero(inner)
        same = good[at] == good[at - 1]
        stays = np.array([(same & (good[at] == c)).sum() for c in (0, 1)])
        texts = max(1, len(ranges) - 1)
        for step in range(1, steps + 1):
            p, pairs = self.marginals(self.evidence(bins, ranges), ranges)
            miss = good - p
            before, after = np.zeros_like(miss), np.zeros_like(miss)
            before[at - 1], after[at] = miss[at], miss[at - 1]
            tables = [np.bincount(bins.ravel(), weights=np.repeat(m, FEATURES), minlength=self.weights.shape[1])
                      for m in (miss, before, after)]
            slope = np.concatenate([*tables, [miss.sum()], stays - pairs]) / texts
            slope -= 1e-3 * np.concatenate([self.weights.ravel(), [0], self.stay])
            moment = 0.9 * moment + 0.1 * slope
            power = 0.99 * power + 0.01 * slope ** 2
            move = 0.05 * (moment / (1 - 0.9 ** step)) / (np.sqrt(power / (1 - 0.99 ** step)) + 1e-8)
            self.weights += move[: sizes[0]].reshape(self.weights.shape)
            self.bias += move[sizes[0]]
            self.stay += move[-2:]

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Each text's share of good lines, weighted by length."""
        features, lengths, ranges = line_features(data, offsets)
        good, _ = self.marginals(self.evidence(self.bins(features), ranges), ranges)
        weight = lengths + 1.0
        return np.add.reduceat(good * weight, ranges[:-1]) / np.add.reduceat(weight, ranges[:-1])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in blocks(batch.column(1)):
            features, _, ranges = line_features(data, offsets)
            sizes = np.diff(ranges)
            label = batch.column(0).to_numpy()[row: row + len(sizes)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(label), pa.ListArray.from_arrays(pa.array((ranges * FEATURES).astype(np.int32)),
                                                           pa.array(features.astype(np.float32).ravel()))],
                ["good", "features"])


def train_line_field(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LineField:
    """Fit the field on up to ``sample`` labelled documents, picked by checksum of the id.

    ``docs`` has ``(doc_id, text)``, ``labels`` ``(doc_id, good)``.  Every line of a
    document takes the document's label.  Null labels and labels without a
    document are passed over; of labels that repeat an id the lowest counts.
    Without any label the field rates everything 0.5.
    """
    picked = (labels.where("good is not null and doc_id is not null").groupBy("doc_id").agg(F.min("good").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    found = (docs.select("doc_id", "text").join(picked, "doc_id").select(F.col("good").cast("double"), "text")
             .mapInArrow(_features, "good double, features array<float>").toArrow())
    if not len(found):
        return LineField(np.zeros((FEATURES, BINS)))
    column = found.column("features").combine_chunks()
    features = column.flatten().to_numpy().reshape(-1, FEATURES).astype(float)
    sizes = column.value_lengths().to_numpy() // FEATURES
    edges = np.quantile(features, np.arange(1, BINS + 1) / (BINS + 1), axis=0).T
    field = LineField(edges)
    ranges = np.concatenate([[0], np.cumsum(sizes)])
    field.fit(field.bins(features), ranges, np.repeat(found.column("good").to_numpy(), sizes))
    return field


def _score(batches: Iterator[pa.RecordBatch], field: LineField) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [field.scores(data, offsets) for _, data, offsets in blocks(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found or [np.zeros(0)]))],
                                         ["row", "score"])


def score_quality(docs: DataFrame, field: LineField, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` and ``quality_score``, from 0 to 1, higher for better text.

    The score depends on the text alone; a null text scores as an empty one.
    Every row is kept, repeated ones too.  A column of ``docs`` that is called
    ``quality_score`` already is replaced.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(field)
    columns = [c for c in docs.columns if c != "quality_score"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())])
    return (rows.mapInArrow(lambda it: _score(it, shared.value), schema)
            .select("row.*", F.col("score").alias("quality_score")))


def held_out(id_col: str | Column = "doc_id") -> Column:
    """A fifth of all documents, by checksum of the id, that labels are not learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_from_tables(spark: SparkSession, docs: DataFrame, root: str) -> LineField:
    """The field for ``docs``, from the ``labels`` table's documents that are not held out."""
    labels = read_table(spark, root, "labels").where(~held_out())
    return train_line_field(docs, labels.select("doc_id", F.col("quality").alias("good")))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document of the ``documents`` table."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_quality(docs, train_from_tables(spark, docs, root))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))
