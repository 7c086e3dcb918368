"""Log-probabilities of texts under a weighted backoff automaton trained on the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.buffers import U64, blocks, mix, word_hashes
from starloom.llm.store import bound_batches, stored, stored_by
from starloom.sources.tables import read_table

END = U64(0x5DEECE66D)
STEP = U64(0xA0761D6478BD642F)
ALPHA = 0.1
DISCOUNT = 0.75
LEAST_COUNT = 2
ORDER = 3
PART_TOKENS = 1 << 20
PIECE = 512
PARTS_PER_BUCKET = 8
REQUEST = pa.schema([("part", pa.int64()), ("kind", pa.string()), ("bucket", pa.int32()), ("keys", pa.binary()),
                     ("values", pa.binary())])
ANSWER = "part long, kind string, bucket int, seen long, totals binary"


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and each text's range."""
    hashes, ranges = word_hashes(data, offsets)
    ranges = ranges + np.arange(len(ranges))
    out = np.full(ranges[-1], END, dtype=U64)
    inner = np.ones(len(out), dtype=bool)
    inner[ranges[1:] - 1] = False
    out[inner] = hashes
    return out, ranges


def squeezed(values: np.ndarray) -> bytes:
    """The size and then the compressed bytes of an array, first bytes of all values first."""
    planes = np.ascontiguousarray(values.reshape(-1).view(np.uint8).reshape(-1, values.itemsize).T)
    return planes.nbytes.to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unsqueezed(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).reshape(-1)


def gram(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(context * STEP + word)


def find(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Position of each value in a sorted table, or -1."""
    if not len(table):
        return np.full(len(values), -1, dtype=np.int64)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def failure_weight(share: np.ndarray, lower_share: np.ndarray) -> np.ndarray:
    """Weights of failure arcs, from the sums of the arcs' probabilities in each
    context and in its shorter context."""
    return np.log10(1 - share) - np.log10(np.maximum(1 - lower_share, 1e-12))


class Automaton:
    """States are frequent contexts; each has arcs for the words seen after it and
    one failure arc, with a weight, to the state of its shorter context.

    State 0 is the empty context: every known word leaves it with its smoothed
    share of the corpus.  Each state's probabilities sum to one.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, distinct: int):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        self.scale = total + ALPHA * (distinct + 1)
        self.unigram = np.log10((self.counts + ALPHA) / self.scale) if len(words) else np.zeros(0)
        self.next = np.zeros(len(words), dtype=np.int64)
        self.fail = np.zeros(1, dtype=np.int64)
        self.weight = np.zeros(1)
        self.arcs = np.zeros(0, dtype=np.int64)
        self.logp = np.zeros(0)
        self.target = np.zeros(0, dtype=np.int64)

    def arc(self, state: np.ndarray, word: np.ndarray) -> np.ndarray:
        return find(self.arcs, state * max(1, len(self.words)) + word)

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow one word from each state, by failure arcs where needed.  A word the
        automaton does not know (-1) ends in the empty context and adds only the
        weights of the failure arcs."""
        state = state.copy()
        score, after = np.zeros(len(state)), np.zeros(len(state), dtype=np.int64)
        left = np.arange(len(state))
        while len(left):
            here, w = state[left], word[left]
            at = np.where(w >= 0, self.arc(here, w), -1)
            hit = at >= 0
            score[left[hit]] += self.logp[at[hit]]
            after[left[hit]] = self.target[at[hit]]
            root = ~hit & (here == 0)
            known = root & (w >= 0)
            score[left[known]] += self.unigram[w[known]]
            after[left[known]] = self.next[w[known]]
            left = left[~hit & ~root]
            score[left] += self.weight[state[left]]
            state[left] = self.fail[state[left]]
        return score, after

    def new_states(self, n: int) -> np.ndarray:
        """The numbers that the next ``n`` states will have."""
        return len(self.fail) + np.arange(n)

    def grow(self, context_counts: np.ndarray, suffixes: np.ndarray, context: np.ndarray,
             word: np.ndarray, counts: np.ndarray, weight: np.ndarray | None = None) -> np.ndarray:
        """Add a state for each context of one length and return their numbers.

        ``suffixes`` holds the state of each context without its first word;
        ``context``, ``word`` and ``counts`` list the arcs.  The share that
        discounting frees goes to the failure arc.  Where only some of the arcs
        are listed, ``weight`` gives the failure arcs' weights.
        """
        n = len(context_counts)
        states = self.new_states(n)
        p = (counts - DISCOUNT) / context_counts[context]
        lower, after = self.step(suffixes[context], word)
        if weight is None:
            weight = failure_weight(np.bincount(context, weights=p, minlength=n),
                                    np.bincount(context, weights=10 ** lower, minlength=n))
        self.fail = np.concatenate([self.fail, suffixes])
        self.weight = np.concatenate([self.weight, weight])
        keys = np.concatenate([self.arcs, states[context] * max(1, len(self.words)) + word])
        order = np.argsort(keys)
        self.arcs = keys[order]
        self.logp = np.concatenate([self.logp, np.log10(p)])[order]
        self.target = np.concatenate([self.target, after])[order]
        return states

    def traverse(self, words: np.ndarray, ranges: np.ndarray, order: int = ORDER) -> np.ndarray:
        """One left-to-right pass over each text, all texts of the batch in step.

        Long texts go in pieces.  The ``order - 1`` words before a piece lead from
        the empty context to the state in which it starts.
        """
        texts = np.diff(ranges)
        pieces = -(-texts // PIECE)
        text = np.repeat(np.arange(len(texts)), pieces)
        starts = ranges[text] + PIECE * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        lengths = np.minimum(PIECE, ranges[text + 1] - starts)
        by_length = np.argsort(-lengths, kind="stable")
        text, starts, lengths = text[by_length], starts[by_length], lengths[by_length]
        state, score = np.zeros(len(text), dtype=np.int64), np.zeros(len(text))
        for back in range(order - 1, 0, -1):
            inside = np.flatnonzero(starts - back >= ranges[text])
            state[inside] = self.step(state[inside], words[starts[inside] - back])[1]
        live = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths.max(initial=0)), "right")
        for t, n in enumerate(live.tolist()):
            gain, state[:n] = self.step(state[:n], words[starts[:n] + t])
            score[:n] += gain
        return np.bincount(text, weights=score, minlength=len(texts))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of about ``PART_TOKENS`` tokens: the distinct words, and each token as a position in them."""
    task, made, size = TaskContext.get().partitionId(), 0, 0
    ids, held_out, found, lengths = [], [], [], []

    def flush() -> pa.RecordBatch:
        words, at = np.unique(np.concatenate(found), return_inverse=True)
        columns = [pa.concat_arrays(ids), pa.concat_arrays(held_out), pa.array(np.concatenate(lengths))]
        return pa.RecordBatch.from_arrays(
            [pa.array([(task << 32) + made]), *[pa.ListArray.from_arrays([0, len(c)], c) for c in columns],
             pa.array([squeezed(words)]), pa.array([squeezed(at.astype(np.int32))])],
            ["part", "doc_id", "held_out", "n_tokens", "words", "tokens"])

    for batch in batches:
        for row, data, offsets in blocks(batch.column(2)):
            toks, ranges = tokens(data, offsets)
            ids.append(batch.column(0).slice(row, len(ranges) - 1))
            held_out.append(batch.column(1).slice(row, len(ranges) - 1))
            found.append(toks)
            lengths.append(np.diff(ranges))
            size += len(toks)
            if size >= PART_TOKENS:
                yield flush()
                made, size = made + 1, 0
                ids, held_out, found, lengths = [], [], [], []
    if found:
        yield flush()


def _by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts keys of a bucket together, ascending, and each bucket's range in it."""
    order = np.argsort(keys)
    bucket = (keys[order] % U64(buckets)).astype(np.int32)
    together = np.argsort(bucket, kind="stable")
    return order[together], np.searchsorted(bucket[together], np.arange(buckets + 1))


def _add_up(table: pa.Table) -> pa.Table:
    """Answer each part of a bucket with the totals over all parts for the keys it sent, in its order.

    Counts come back as counts, negative to one of the parts that sent the key: that part
    alone adds the arc's share to its context.  The two shares of a context come back as
    its failure weight.
    """
    keys = [np.cumsum(unsqueezed(k.as_py(), U64)) for k in table["keys"]]
    values = np.concatenate([unsqueezed(v.as_py(), np.float64).reshape(-1, len(k)) for k, v in zip(keys, table["values"])], axis=1)
    sizes = [len(k) for k in keys]
    flat = np.concatenate(keys)
    order = np.argsort(flat)
    ranked = flat[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    totals = np.add.reduceat(values[:, order], first, axis=1)
    total = totals[0] if len(totals) == 1 else failure_weight(*totals)
    answer = np.empty(len(flat))
    answer[order] = np.repeat(total, np.diff(np.append(first, len(flat))))
    if len(totals) == 1:
        answer[order[first]] *= -1
    seen = np.zeros(len(keys), dtype=np.int64)
    seen[0] = np.count_nonzero(totals[0])
    return pa.table({"part": table["part"], "kind": table["kind"], "bucket": table["bucket"], "seen": seen,
                     "totals": pa.array([squeezed(a) for a in np.split(answer, np.cumsum(sizes)[:-1])], pa.binary())})


class Part:
    """The states and arcs that the texts of one part need, with counts of the whole corpus.

    ``totals`` holds what is known of the corpus so far: ``c0`` the counts of the
    part's words, ``c1``, ``c2``... those of its arcs from contexts of one, two...
    words, ``w1``, ``w2``... the weights of these contexts' failure arcs.  What
    is needed next is left in ``asked``: for each kind its keys and this part's
    share of their values.
    """

    def __init__(self, row: dict, answers: list[dict], buckets: int, order: int, total: int = 0, distinct: int = 0):
        self.words = unsqueezed(row["words"], U64)
        self.at = unsqueezed(row["tokens"], np.int32).astype(np.int64)
        self.lengths = np.array(row["n_tokens"], dtype=np.int64)
        self.train = np.repeat(~np.array(row["held_out"], dtype=bool), self.lengths)
        self.buckets, self.order = buckets, order
        self.asked: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self.totals: dict[str, list] = {}
        for a in answers:
            self.totals.setdefault(a["kind"], []).append((a["bucket"], a["totals"]))
        own = np.bincount(self.at, weights=self.train, minlength=len(self.words))
        self.counts = self.ask("c0", self.words, own)
        if self.counts is not None:
            self.counts = abs(self.counts)
            self.model = Automaton(self.words, self.counts, total, distinct)
        self.climb()

    def ask(self, kind: str, keys: np.ndarray, *values: np.ndarray) -> np.ndarray | None:
        if kind not in self.totals:
            self.asked[kind] = (keys, np.stack(values))
            return None
        out = np.empty(len(keys))
        out[_by_bucket(keys, self.buckets)[0]] = np.concatenate(
            [unsqueezed(v, np.float64) for _, v in sorted(self.totals[kind])])
        return out

    def climb(self) -> None:
        """Go through the lengths of contexts until something is not known yet."""
        n = len(self.words)
        inner = self.words != END
        context_at = np.where(inner[self.at], self.at, -1)
        hashes, context_counts, parents = self.words, self.counts, None
        suffixes, origin = np.zeros(n, dtype=np.int64), None
        often = np.ones(len(self.at), dtype=bool)
        for length in range(1, self.order):
            # An arc is as frequent at most as the one from the shorter context.
            here = np.flatnonzero((context_at[:-1] >= 0) & often[1:])
            arcs, which = np.unique(context_at[here] * n + self.at[here + 1], return_inverse=True)
            context, word = arcs // n, arcs % n
            keys = gram(hashes[context], self.words[word])
            own = np.bincount(which, weights=self.train[here], minlength=len(arcs))
            counts = self.ask(f"c{length}", keys, own)
            if counts is None:
                return
            mine, counts = counts < 0, abs(counts)
            kept = counts >= LEAST_COUNT
            context_k, word_k, counts_k = context[kept], word[kept], counts[kept]
            if parents is not None:
                suffixes = self.model.step(*parents)[1]
            mine = mine[kept]
            p = (counts_k - DISCOUNT) / context_counts[context_k]
            lower = 10 ** self.model.step(suffixes[context_k], word_k)[0]
            often = np.zeros(len(self.at), dtype=bool)
            often[here + 1] = kept[which]
            # A context matters where it gives a share, or where a text leaves it by its failure arc.
            fails = context_at[:-1][(context_at[:-1] >= 0) & ~often[1:]]
            matters = np.zeros(len(hashes), dtype=bool)
            matters[fails] = matters[context_k[mine]] = True
            shares = [np.bincount(context_k, weights=mine * x, minlength=len(hashes))[matters] for x in (p, lower)]
            answer = self.ask(f"w{length}", hashes[matters], *shares)
            longer = kept & inner[word]
            if answer is not None:
                weight = np.zeros(len(hashes))
                weight[matters] = answer
                states = self.add_states(context_counts, suffixes, context_k, word_k, counts_k, weight, origin)
                origin = states[context[longer]], word[longer]
            number = np.where(longer, np.cumsum(longer) - 1, -1)
            context_at = np.full(len(self.at), -1)
            context_at[here + 1] = number[which]
            hashes, context_counts = keys[longer], counts[longer]
            parents = suffixes[context[longer]], word[longer]

    def add_states(self, context_counts: np.ndarray, suffixes: np.ndarray, context: np.ndarray, word: np.ndarray,
                   counts: np.ndarray, weight: np.ndarray, origin: tuple[np.ndarray, np.ndarray] | None) -> np.ndarray:
        """Give a state to each context that has arcs anywhere, and return the states of all (0: none).

        ``origin`` tells the arc that leads to each context, for contexts of several words.
        """
        has_arcs = weight != 0
        has_arcs[context] = True
        live = np.flatnonzero(has_arcs)
        states = np.zeros(len(weight), dtype=np.int64)
        states[live] = self.model.new_states(len(live))
        if origin is None:
            self.model.next[live] = states[live]
        else:
            self.model.target[self.model.arc(origin[0][live], origin[1][live])] = states[live]
        self.model.grow(context_counts[live], suffixes[live], (np.cumsum(has_arcs) - 1)[context], word, counts, weight[live])
        return states

    def requests(self, part: int) -> pa.Table:
        """What is asked of each bucket; keys go as steps from one to the next, which take less room."""
        rows = []
        for kind, (keys, values) in self.asked.items():
            order, ends = _by_bucket(keys, self.buckets)
            keys, values = keys[order], values[:, order].astype(np.float64)
            rows += [(part, kind, b, squeezed(np.diff(keys[lo:hi], prepend=U64(0))), squeezed(values[:, lo:hi]))
                     for b, (lo, hi) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())) if lo < hi]
        return pa.Table.from_pylist([dict(zip(REQUEST.names, r)) for r in rows], schema=REQUEST)

    def scores(self, doc_id: pa.Array, held_out: pa.Array) -> pa.Table:
        ends = np.concatenate([[0], np.cumsum(self.lengths)])
        base = np.concatenate([[0.0], np.cumsum(self.model.unigram[self.at])])
        known = np.concatenate([[0], np.cumsum(self.counts[self.at] > 0)])
        return pa.table({"doc_id": doc_id, "held_out": held_out, "n_tokens": self.lengths, "n_known": np.diff(known[ends]),
                         "base_score": np.diff(base[ends]), "score": self.model.traverse(self.at, ends, self.order)})


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                order: int = ORDER) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` per row.

    ``score`` is the log10 probability of the text under an automaton trained on
    the rows that are not held out; ``base_score`` is that of a smoothed word
    count alone.  Tokens are the words, A-Z taken as a-z, and one end token, so
    an empty or null text has one token.  ``n_known`` counts the tokens that
    the training texts hold.

    Every word has an arc, and so has every run of up to ``order`` words that
    occurs ``LEAST_COUNT`` times, however large the corpus is.  No machine holds
    the whole automaton: its counts are added up in buckets by hash, and the
    texts, in parts, get the states and arcs that their own words need.

    A null in ``held_out`` counts as false.  Repeated rows are scored each.
    Without training texts every word has probability one in the base.  Other
    columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    parts = stored_by(spark, rows.mapInArrow(
        _pack, f"part long, doc_id array<{id_type}>, held_out array<boolean>, n_tokens array<long>, "
               "words binary, tokens binary"), "parts", "part")
    trained = F.aggregate(F.arrays_zip("held_out", "n_tokens"), F.lit(0).cast("long"),
                          lambda n, t: n + F.when(t["held_out"], 0).otherwise(t["n_tokens"]))
    n_parts, total = parts.agg(F.count("*"), F.coalesce(F.sum(trained), F.lit(0))).first()
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_parts // PARTS_PER_BUCKET)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from Part(row, [], buckets, order).requests(row["part"]).to_batches()

    def with_answers(use: Callable[[Part, pa.Table], pa.Table], schema: str) -> DataFrame:
        def run(row: pa.Table, known: pa.Table) -> pa.Table:
            return use(Part(row.to_pylist()[0], known.to_pylist(), buckets, order, total, distinct), row)
        return parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(run, schema)

    def answered(asked: DataFrame) -> DataFrame:
        return stored(spark, asked.groupBy("kind", "bucket").applyInArrow(_add_up, ANSWER), "answers", last_use=True)

    asked = "part long, kind string, bucket int, keys binary, values binary"
    answers = answered(parts.mapInArrow(first, asked))
    distinct = answers.where("kind = 'c0'").agg(F.coalesce(F.sum("seen"), F.lit(0))).first()[0]
    for _ in range(1, order):
        answers = answers.unionByName(answered(with_answers(lambda p, row: p.requests(row["part"][0].as_py()), asked)))
    return with_answers(
        lambda p, row: p.scores(row["doc_id"].combine_chunks().flatten(), row["held_out"].combine_chunks().flatten()),
        f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double").select(
            "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
            "base_score", "score")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all ``documents``; a tenth of them, by checksum of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(read_table(spark, root, "documents"), held_out)
