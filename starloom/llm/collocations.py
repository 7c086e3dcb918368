"""Phrases whose words keep together more than their own frequencies explain."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.buffers import LOWER, blocks, word_spans
from starloom.llm.store import bound_batches, stored
from starloom.sources.tables import read_table

MOST_WORDS = 4
SCALE = 2_000_000
FRONTIER_ROWS = 1 << 19
BREAKS = np.zeros(256, dtype=bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
GAPS = BREAKS.copy()
GAPS[[0x20, 0x09]] = True
COUNTS = "lang string, phrase string, words int, count long"


class Words:
    """The words of a block of texts as numbers, with the piece and language of each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray):
        data = LOWER[data]
        starts, ends, ranges = word_spans(data, offsets, GAPS)
        row = np.repeat(np.arange(len(ranges) - 1), np.diff(ranges))
        self.piece = np.cumsum(BREAKS[data], dtype=np.int32)[starts] + row if len(starts) else row
        self.lang = langs[row]
        borders = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
        text = pa.Array.from_buffers(pa.large_string(), len(starts), [
            None, pa.py_buffer(borders), pa.py_buffer(np.ascontiguousarray(data[~GAPS[data]]))])
        words = text.dictionary_encode()
        self.names = words.dictionary
        self.code = words.indices.to_numpy().astype(np.int64)

    def joined(self, words: int) -> np.ndarray:
        """For each word, whether it and the next ones are ``words`` words of one piece."""
        whole = np.zeros(len(self.code), dtype=bool)
        if len(whole) >= words:
            whole[: len(whole) - words + 1] = self.piece[: len(whole) - words + 1] == self.piece[words - 1:]
        return whole

    def tally(self, at: np.ndarray, words: int, langs: pa.Array) -> pa.RecordBatch:
        """The different phrases of ``words`` words that start at the places ``at``, counted."""
        key, most = self.lang[at], len(langs)
        for i in range(words):
            if most * len(self.names) >= 1 << 62:
                values, key = np.unique(key, return_inverse=True)
                most = len(values)
            key, most = key * len(self.names) + self.code[at + i], most * len(self.names)
        _, first, count = np.unique(key, return_index=True, return_counts=True)
        first = at[first]
        phrase = pc.binary_join_element_wise(*[self.names.take(pa.array(self.code[first + i])) for i in range(words)],
                                             pa.scalar(" ", pa.large_string()))
        return pa.RecordBatch.from_arrays([langs.take(pa.array(self.lang[first])), phrase.cast(pa.string()),
                                           pa.array(np.full(len(first), words, np.int32)), pa.array(count, pa.int64())],
                                          ["lang", "phrase", "words", "count"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, pa.Array]]:
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        code = langs.indices.to_numpy()
        for row, data, offsets in blocks(batch.column(1)):
            words = Words(data, offsets, code[row: row + len(offsets) - 1].astype(np.int64))
            if len(words.code):
                yield words, langs.dictionary


def _short_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, langs in _blocks(batches):
        yield words.tally(np.arange(len(words.code)), 1, langs)
        yield words.tally(np.flatnonzero(words.joined(2)), 2, langs)


def _grown_phrases(batches: Iterator[pa.RecordBatch], frontier: pa.Table) -> Iterator[pa.RecordBatch]:
    """Count the phrases of three and more words that begin with a pair of the frontier
    marked ``ahead``, or end with one marked ``behind``."""
    for words, langs in _blocks(batches):
        size = len(words.names)
        lang, one, two = (pc.fill_null(pc.index_in(frontier.column(c).combine_chunks(), v), -1).to_numpy().astype(np.int64)
                          for c, v in (("lang", langs), ("one", words.names), ("two", words.names)))
        here = (lang >= 0) & (one >= 0) & (two >= 0)
        pairs = (lang * size + one) * size + two
        own = np.full(len(words.code), -1, dtype=np.int64)
        at = np.flatnonzero(words.joined(2))
        own[at] = (words.lang[at] * size + words.code[at]) * size + words.code[at + 1]
        ahead, behind = (np.isin(own, pairs[here & frontier.column(c).to_numpy()]) for c in ("ahead", "behind"))
        for n in range(3, MOST_WORDS + 1):
            ends = np.zeros(len(own), dtype=bool)
            ends[: max(0, len(own) - n + 2)] = behind[n - 2:]
            found = np.flatnonzero(words.joined(n) & (ahead | ends))
            if len(found):
                yield words.tally(found, n, langs)


def _ratio(count: str, parts: str) -> Column:
    """``floor(SCALE * count / parts)``; the product may need more than 64 bits."""
    return F.expr(f"(cast({count} as decimal(20, 0)) * {SCALE}) div cast({parts} as decimal(20, 0))")


def _summed(counts: DataFrame, least: int = 1) -> DataFrame:
    return (counts.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))
            .where(F.col("count") >= least))


def best_pairs(known: DataFrame) -> DataFrame:
    """Frequent pairs of words with their score, and the most that any longer phrase can
    score that begins (``ahead``) or ends (``behind``) with the pair.

    A longer phrase occurs at most as often as the pair, and so does its other part;
    of the first or last word alone the count is known.
    """
    single = known.where("words = 1").select("lang", "phrase", "count")
    one = single.select("lang", F.col("phrase").alias("one"), F.col("count").alias("l"))
    two = single.select("lang", F.col("phrase").alias("two"), F.col("count").alias("r"))
    pairs = known.where("words = 2").select("lang", F.substring_index("phrase", " ", 1).alias("one"),
                                            F.substring_index("phrase", " ", -1).alias("two"), "count")
    return (pairs.join(one, ["lang", "one"]).join(two, ["lang", "two"])
            .select("lang", "one", "two", F.struct(_ratio("count", "l + r"), "count").alias("own"),
                    F.struct(_ratio("count", "l + count"), "count").alias("ahead"),
                    F.struct(_ratio("count", "r + count"), "count").alias("behind")))


def grow(texts: DataFrame, frontier: DataFrame, least: int) -> DataFrame:
    """Counts of the phrases of three and four words next to the frontier's pairs.

    The pairs go out in parts of at most about ``FRONTIER_ROWS``, one pass over the
    texts for each, so what a task holds does not follow the size of the corpus.
    """
    parts = -(-frontier.count() // FRONTIER_ROWS)
    found = texts.sparkSession.createDataFrame([], COUNTS)
    for part in range(parts):
        own = frontier.where(F.pmod(F.xxhash64("one", "two"), F.lit(parts)) == part).toArrow()
        shared = texts.sparkSession.sparkContext.broadcast(own)
        counts = texts.mapInArrow(lambda it, shared=shared: _grown_phrases(it, shared.value), COUNTS)
        found = found.unionByName(_summed(counts, least))
    return found.distinct() if parts > 1 else found


def scored(known: DataFrame, inside: int) -> DataFrame:
    """Score every phrase of two words or more at its weakest cut, and drop those that
    mostly occur inside a longer one."""
    parts = F.size(F.split("phrase", " "))
    cuts = (known.where("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), parts - 1)))
            .withColumn("one", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("two", F.expr("substring_index(phrase, ' ', k - words)")))
    left = known.select("lang", F.col("phrase").alias("one"), F.col("count").alias("l"))
    right = known.select("lang", F.col("phrase").alias("two"), F.col("count").alias("r"))
    weakest = (cuts.join(left, ["lang", "one"]).join(right, ["lang", "two"])
               .groupBy("lang", "phrase", "words", F.col("count").alias("a"))
               .agg(F.min(F.struct(_ratio("count", "l + r").alias("score"), "k", "l", "r")).alias("cut"),
                    F.count("*").alias("cuts")).where("cuts = words - 1"))
    longer = (known.where("words > 2")
              .withColumn("phrase", F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"),
                                                      F.expr("substring_index(phrase, ' ', 1 - words)"))))
              .groupBy("lang", "phrase").agg(F.max("count").alias("longer")))
    return (weakest.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * inside))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", top: int = 2000, least: int = 30,
                 inside: int = 80) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language.

    Phrases are two to four words of one piece of text, A-Z taken as a-z; pieces end at
    ``. , ; : ! ?`` and line breaks.  A phrase that occurs ``a`` times, at least
    ``least``, is cut in two where that gives the lowest score ``2000000 * a / (l + r)``,
    rounded down; ``l`` and ``r`` count the two parts.  A phrase is dropped if a longer
    one that holds it occurs at least ``inside`` per cent as often.  ``n`` counts all
    words of the language.

    The search is best first.  Words and pairs are counted once.  The pairs then give
    each language a score to reach, and only pairs that a longer phrase of that score
    can begin or end with are grown.  If too few phrases reach the score, it is lowered
    and the search goes on, until ``top`` phrases and all their ties are settled or
    every pair has been grown.

    A null or empty text has no phrases, and a null language is ``und``.  Repeated
    rows count each time.  Ties go to the more frequent phrase, then to the first in
    byte order.  Other columns are not read.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counted = stored(spark, _summed(texts.mapInArrow(_short_phrases, COUNTS))
                     .where((F.col("words") == 1) | (F.col("count") >= least)), "phrases", last_use=True)
    sizes = counted.where("words = 1").groupBy("lang").agg(F.sum("count").alias("n"))
    known = counted.where(F.col("count") >= least)
    pairs = stored(spark, best_pairs(known), "pairs")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    strongest = Window.partitionBy("lang").orderBy(F.desc("own"))
    found, open_, depth = None, pairs.select("lang").distinct(), 2 * top
    while True:
        goals = (pairs.select("lang", "own").withColumn("place", F.row_number().over(strongest))
                 .where(F.col("place") <= depth).where(F.col("place") == depth).select("lang", F.col("own").alias("goal")))
        goals = stored(spark, open_.join(goals, "lang", "left"), "goals")
        reach = [(F.col("goal").isNull() | (F.col(side) >= F.col("goal"))).alias(side) for side in ("ahead", "behind")]
        frontier = stored(spark, pairs.join(goals, "lang").select("lang", "one", "two", *reach)
                          .where("ahead or behind"), "frontier")
        longer = stored(spark, grow(texts, frontier, least), "phrases", last_use=True)
        ranked = (scored(known.unionByName(longer), inside).join(goals, "lang")
                  .where(F.col("goal").isNull() | (F.struct("score", "a") >= F.col("goal")))
                  .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))
        ranked = stored(spark, ranked, "ranked")
        full = ranked.where(F.col("rank") == top).select("lang")
        settled = goals.where("goal is null").select("lang").union(full).distinct()
        done = ranked.join(settled, "lang", "left_semi")
        found = done if found is None else found.unionByName(done)
        open_ = stored(spark, goals.select("lang").join(settled, "lang", "left_anti"), "open")
        if open_.isEmpty():
            break
        depth *= 4
    return found.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of every language of the ``documents`` table."""
    return collocations(read_table(spark, root, "documents"))
