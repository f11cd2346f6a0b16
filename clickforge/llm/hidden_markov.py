"""A hidden Markov language model over words, trained on the whole corpus.

The most frequent words are symbols of the model; all other words fall into classes by their
shape.  Hidden states emit symbols, and Baum-Welch training gathers expected counts from all
partitions in each round, until the likelihood of the training texts stops rising.  The
probability of a word that is not a symbol is that of its class times the share that the word's
own count has in its class.  The forward recursion, scaled at
each step, gives the exact likelihood of a text under the model.

The counts of the frequent words are sent to the tasks, a table of fixed size.  All other words
meet their counts in a packed shuffle (see :mod:`.packed`), so the vocabulary may grow with the
corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm import text as tx
from clickforge.llm.packed import (HITS, HITS_SQL, binary_rows, bucket_count, bucket_slices, by_row,
                                   column_values, findings, key_bucket, of_rows, pack, pack_sorted,
                                   row_bucket, run_starts, unpack, unpack_sorted)
from clickforge.workspace import ensure_checkpoint_dir, ship_package

#: Words that are symbols of their own.
SYMBOLS = 2000
#: Classes of all other words.
CLASSES = 256
#: Words whose counts are sent to the tasks (1 MB).
FREQUENT = 1 << 16
STATES = 6
#: Training ends when the last rounds, so many, have added less than this share of all that was
#: gained over plain word frequencies, or less than ``LEAST_GAIN`` to the log10 of the probability
#: of a word.  A share, since the likelihood rises slowly while the states are still alike.
WATCHED, LEAST_SHARE, LEAST_GAIN = 4, 0.005, 1e-5
#: Words that training handles at once, and words of the pieces that advance together.  They set
#: speed and memory, not the result.
BATCH, PIECE = 1_000_000, 256
#: Pieces whose matrices fit a processor's cache together.
CACHED = 1024
#: Hash of the end of a text, counted as a word.
END = np.uint64(0x6A09E667F3BCC908)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of each word of the texts of a block, each text closed by an end."""
    w = tx.words(data, offsets, lower=True)
    low = tx.LOWER_ASCII[data] if len(data) else np.zeros(1, np.uint8)
    last = np.maximum(w.end - 1, 0)
    shape = (low[last].astype(np.int64) * 31 + low[np.maximum(last - 1, w.start)] * 7
             + np.minimum(w.end - w.start, 12) * 101) % CLASSES
    n = len(w.first) - 1
    first = w.first + np.arange(n + 1)
    key, kind = np.full(first[-1], END), np.zeros(first[-1], np.int64)
    at = np.arange(len(w.hash)) + w.text_of()
    key[at], kind[at] = w.hash, shape
    return key, kind, first


@dataclass
class Vocabulary:
    """Counts of the frequent words by ascending hash, and totals of all words."""

    key: np.ndarray
    count: np.ndarray
    symbol: np.ndarray  # the word's symbol, or -1
    total: int
    distinct: int
    class_log: np.ndarray  # log10 of the total of each class, smoothed

    def look_up(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index among the frequent words, and whether it is one of them."""
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        return at, self.key[at] == key


def count_words(texts: DataFrame) -> DataFrame:
    """``key`` (hash), ``kind`` (class) and ``n`` of every distinct word of ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, kinds, counts, size = [], [], [], 0

        def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            k, c, n = (np.concatenate(x) for x in (keys, kinds, counts))
            order = np.argsort(k)
            at = run_starts(k[order])
            return k[order][at], c[order][at], np.add.reduceat(n[order], at)

        for batch in batches:
            data, offs = tx.text_bytes(batch["text"])
            for a, b in tx.blocks(offs):
                key, kind, _ = tokens(data[offs[a]:offs[b]], offs[a:b + 1] - offs[a])
                if len(key):
                    keys.append(key)
                    kinds.append(kind)
                    counts.append(np.ones(len(key), np.int64))
                    size += len(key)
            if size > 4_000_000:
                keys, kinds, counts = ([x] for x in merged())
                size = len(keys[0])
        if keys:
            k, c, n = merged()
            for i in range(0, len(k), 100_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[i:i + 100_000]) for x in (k.view(np.int64), c, n)],
                    ["key", "kind", "n"])

    return (texts.select("text").mapInArrow(count, "key long, kind long, n long")
            .groupBy("key").agg(F.first("kind").alias("kind"), F.sum("n").alias("n")))


def _vocabulary(counts: DataFrame) -> Vocabulary:
    top = counts.orderBy(F.desc("n"), "key").limit(FREQUENT).toArrow()
    kinds = counts.groupBy("kind").agg(F.sum("n"), F.count("*")).collect()
    key = top["key"].to_numpy().view(np.uint64)
    symbol = np.where(np.arange(len(key)) < SYMBOLS, np.arange(len(key)), -1)
    order = np.argsort(key)
    # words that are symbols don't count in their class
    own = np.bincount(top["kind"].to_numpy()[:SYMBOLS], top["n"].to_numpy()[:SYMBOLS],
                      minlength=CLASSES)
    share = np.ones(CLASSES)
    for kind, n, distinct in kinds:
        share[kind] += n - own[kind] + distinct
    return Vocabulary(key[order], top["n"].to_numpy()[order], symbol[order],
                      sum(n for _, n, _ in kinds), sum(d for _, _, d in kinds), np.log10(share))


@dataclass
class MarkovModel:
    """Start, transition and emission probabilities of the hidden states."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # one row for each symbol

    @classmethod
    def initial(cls, states: int = STATES) -> MarkovModel:
        rng = np.random.default_rng(7)
        # states that differ clearly from the start separate in fewer rounds
        emit = rng.exponential(size=(SYMBOLS + CLASSES, states)) + 0.05
        move = rng.random((states, states)) + 0.5 + np.eye(states)
        return cls(np.full(states, 1 / states), move / move.sum(axis=1, keepdims=True),
                   emit / emit.sum(axis=0))

    def log_likelihood(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """log10 of the probability of each sequence, all of them advanced together."""
        size = np.diff(first)
        order = np.argsort(-size, kind="stable")
        begin, size = first[:-1][order], size[order]
        out = np.zeros(len(size))
        state = np.repeat(self.start[None], len(size), axis=0)
        active = np.searchsorted(-size, -np.arange(1, (size[0] if len(size) else 0) + 1), "right")
        for t, n in enumerate(active.tolist()):
            state = state[:n] if t == 0 else state[:n] @ self.move
            state *= self.emit[symbols[begin[:n] + t]]
            scale = state.sum(axis=1)
            out[:n] += np.log10(scale)
            state /= scale[:, None]
        back = np.empty_like(out)
        back[order] = out
        return back

    def expected_counts(self, symbols: np.ndarray, first: np.ndarray,
                        piece: int = PIECE) -> tuple[np.ndarray, float]:
        """Expected starts, moves and emissions of the sequences, in one array, and the log10 of
        the probability of them all.

        Long sequences are cut into pieces that advance together.  The matrix of a piece tells how
        it turns any state before it into the state after it; these matrices carry the states
        across the cuts, so the counts are those of the whole sequences.
        """
        first = first[np.append(True, np.diff(first) > 0)]
        inner = (np.diff(first) - 1) // piece  # pieces that another one follows
        last = _Passes(self, symbols, first[:-1] + inner * piece, np.diff(first) - inner * piece)
        at = np.cumsum(inner) - inner
        begin = np.repeat(first[:-1] - at * piece, inner) + np.arange(inner.sum()) * piece
        full = _Passes(self, symbols, begin, np.full(len(begin), piece))
        through = self._through(symbols, begin, piece)

        state = np.repeat(self.start[:, None], len(inner), axis=1)
        before = np.empty((len(self.start), len(begin)))
        for k in range(inner.max(initial=0)):
            long = np.flatnonzero(inner > k)
            before[:, at[long] + k] = state[:, long]
            ahead = self.move.T @ np.einsum("jin,in->jn", through[:, :, at[long] + k], state[:, long])
            state[:, long] = ahead / ahead.sum(axis=0)
        last.forward(state)
        full.forward(before)
        last.backward(np.ones_like(state))

        behind = self.move @ last.entry
        after = np.empty_like(before)
        for k in range(inner.max(initial=0)):  # from the last cut of each sequence to its first
            long = np.flatnonzero(inner > k)
            here = at[long] + inner[long] - 1 - k
            after[:, here] = behind[:, long]
            back = self.move @ np.einsum("jin,jn->in", through[:, :, here], behind[:, long])
            behind[:, long] = back / back.sum(axis=0)
        full.backward(after)

        # what follows each inner piece: the next inner one, or the last of its sequence
        follows = np.roll(full.entry, -1, axis=1)
        cut = inner > 0
        follows[:, (at + inner - 1)[cut]] = last.entry[:, cut]
        starts = last.weight[:, ~cut].sum(axis=1) + full.weight[:, at[cut]].sum(axis=1)
        moves = (last.moves + full.moves + full.exit @ follows.T) * self.move
        return (np.concatenate([starts, moves.ravel(), (last.emits + full.emits).ravel()]),
                last.likelihood + full.likelihood)

    def _through(self, symbols: np.ndarray, begin: np.ndarray, piece: int) -> np.ndarray:
        """For each piece, the share that each state before it (second axis) gives to each state
        at its end (first axis), up to a factor for the piece."""
        s, move = len(self.start), np.ascontiguousarray(self.move.T.astype(np.float32))
        emit = np.ascontiguousarray((self.emit / self.emit.max(axis=1, keepdims=True)).T
                                    .astype(np.float32))
        out = np.empty((s, s, len(begin)), np.float32)
        for a in range(0, len(begin), CACHED):
            here = begin[a:a + CACHED]
            state = np.repeat(np.eye(s, dtype=np.float32)[:, :, None], len(here), axis=2)
            for t in range(piece):
                if t:
                    state = (move @ state.reshape(s, -1)).reshape(state.shape)
                state *= np.take(emit, symbols[here + t], axis=1)[:, None]
                if t % 4 == 3:
                    state /= state.max(axis=(0, 1))
            out[:, :, a:a + CACHED] = state
        return out

    def updated(self, counts: np.ndarray) -> MarkovModel:
        """The model that fits the expected counts, with a little mass for everything."""
        s = len(self.start)
        start, move = counts[:s] + 1, counts[s:s + s * s].reshape(s, s) + 1
        emit = counts[s + s * s:].reshape(-1, s) + 0.01
        return MarkovModel(start / start.sum(), move / move.sum(axis=1, keepdims=True),
                           emit / emit.sum(axis=0))


class _Passes:
    """Forward and backward recursion over pieces of sequences, all of them advanced together.

    States are rows and pieces columns, in single precision: sums of expected counts don't need
    more, and half the memory is twice the speed.
    """

    def __init__(self, model: MarkovModel, symbols: np.ndarray, begin: np.ndarray,
                 size: np.ndarray) -> None:
        self.model, self.order = model, np.argsort(-size, kind="stable")
        begin, size = begin[self.order], size[self.order]
        steps = int(size[0]) if len(size) else 0
        self.active = np.searchsorted(-size, -np.arange(1, steps + 1), "right").tolist()
        self.at = np.cumsum([0, *self.active]).tolist()
        self.end = np.array(self.at)[size - 1] + np.arange(len(size))
        self.symbols = np.concatenate([symbols[:0], *(symbols[begin[:n] + t]
                                                      for t, n in enumerate(self.active))])
        self.emit = np.take(np.ascontiguousarray(model.emit.T.astype(np.float32)), self.symbols, axis=1)

    def forward(self, before: np.ndarray) -> None:
        """``before`` has the probabilities of the states at the first word of each piece."""
        move = np.ascontiguousarray(self.model.move.T.astype(np.float32))
        self.ahead, scale = np.empty_like(self.emit), np.empty(len(self.symbols), np.float32)
        state = before[:, self.order].astype(np.float32)
        for t, n in enumerate(self.active):
            now = slice(self.at[t], self.at[t + 1])
            state = (move @ state[:, :n] if t else state) * self.emit[:, now]
            share = np.reciprocal(np.add.reduce(state, axis=0), out=scale[now])
            state *= share
            self.emit[:, now] *= share
            self.ahead[:, now] = state
        self.likelihood = -float(np.log10(scale).sum(dtype=float))
        self.exit = self._given(self.ahead[:, self.end])

    def backward(self, after: np.ndarray) -> None:
        """``after`` has, up to a factor, the probability of all that follows a piece by the state
        at its end."""
        s, move = len(self.model.start), self.model.move.astype(np.float32)
        after = after[:, self.order]
        after = (after / (after * self.ahead[:, self.end]).sum(axis=0)).astype(np.float32)
        self.moves, behind = np.zeros((s, s)), after[:, :0]
        for t in range(len(self.active) - 1, -1, -1):
            now, done = slice(self.at[t], self.at[t + 1]), behind.shape[1]
            if done:
                self.moves += self.ahead[:, now][:, :done] @ follows.T
                behind = move @ follows
            if done < self.active[t]:
                behind = np.concatenate([behind, after[:, done:self.active[t]]], axis=1)
            follows = behind * self.emit[:, now]
            self.ahead[:, now] *= behind
        n = len(self.order)
        self.entry = self._given(follows if n else after)
        self.weight = self._given(self.ahead[:, :n])
        self.emits = np.stack([np.bincount(self.symbols, row, minlength=len(self.model.emit))
                               for row in self.ahead], axis=1)

    def _given(self, sorted_columns: np.ndarray) -> np.ndarray:
        """Columns in the order in which the pieces were given."""
        out = np.empty(sorted_columns.shape)
        out[:, self.order] = sorted_columns
        return out


def _rises(reached: list[float]) -> bool:
    """Whether the likelihoods of the rounds so far still rise; the second is that of plain
    word frequencies."""
    if len(reached) < WATCHED + 2:
        return True
    return reached[-1] - reached[-1 - WATCHED] >= max(
        LEAST_GAIN, LEAST_SHARE * (reached[-1] - reached[1]))


def _train(rows: DataFrame) -> MarkovModel:
    """Baum-Welch on the ``symbols`` of all rows until their likelihood stops rising."""
    model, reached = MarkovModel.initial(), []
    while _rises(reached):
        shared = rows.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch],
                   shared=shared) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                part = np.cumsum(batch["n_tokens"].to_numpy()) // BATCH
                for a, b in pairwise([*run_starts(part).tolist(), len(part)]):
                    texts = [unpack(x.as_buffer(), np.int64) for x in batch["symbols"][a:b]]
                    ends = np.cumsum([0, *map(len, texts)])
                    counts, likelihood = shared.value.expected_counts(np.concatenate(texts), ends)
                    total = total + np.concatenate([counts, [likelihood, ends[-1]]])
            if not isinstance(total, int):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)],
                                                 ["slot", "n"])

        sums = (rows.select("n_tokens", "symbols").mapInArrow(expect, "slot long, n double").groupBy("slot")
                .agg(F.sum("n").alias("n")).orderBy("slot").toArrow())
        if not sums.num_rows:
            break
        counts = sums["n"].to_numpy()
        reached.append(counts[-2] / counts[-1])
        model = model.updated(counts[:-2])
    return model


def score_texts(spark: SparkSession, docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text by a model of those that are not ``held_out``.

    ``docs`` has ``doc_id`` and ``text``; ``held_out`` is a condition on its columns.  Returns
    one row for each input row: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score`` (log10
    probability by smoothed word counts alone) and ``score`` (log10 probability by the model).

    A null or empty text is a single end.  Repeated rows get equal scores.  If all rows are
    held out, all words are unknown and the model stays untrained.
    """
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    counts = count_words(texts.where("not held_out")).checkpoint()
    words = _vocabulary(counts)
    rows = _described(spark, texts, words).checkpoint()
    model = _train(rows.where("not held_out"))
    return _scored(spark, rows, _rare_counts(spark, rows, counts, words), words, model)


def _described(spark: SparkSession, texts: DataFrame, words: Vocabulary) -> DataFrame:
    """Symbols of each text, sums over its frequent words and the hashes of its other words."""
    shared = spark.sparkContext.broadcast(words)
    names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "logs", "classes", "symbols",
             "rare"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        logs = np.log10(v.count + 1)
        for batch in batches:
            data, offs = tx.text_bytes(batch["text"])
            for a, b in tx.blocks(offs):
                key, kind, first = tokens(data[offs[a]:offs[b]], offs[a:b + 1] - offs[a])
                if len(v.key):
                    at, known = v.look_up(key)
                    own = np.where(known, v.symbol[at], -1)
                    part = np.where(known, logs[at], 0)
                else:
                    known, own, part = np.zeros(len(key), bool), np.full(len(key), -1), np.zeros(len(key))
                other = own < 0
                # what a word's class takes from the score; its own count comes back later
                share = np.where(other, part - v.class_log[kind], 0)
                symbols = np.where(other, SYMBOLS + kind, own)
                cut, start = first.tolist(), first[:-1]
                pairs = list(zip(cut[:-1], cut[1:], strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch["row"][a:b], batch["doc_id"][a:b], batch["held_out"][a:b],
                     pa.array(np.diff(first)), pa.array(np.add.reduceat(known, start, dtype=np.int64)),
                     pa.array(np.add.reduceat(part, start)), pa.array(np.add.reduceat(share, start)),
                     pa.array([pack(symbols[i:j].astype(np.uint64)) for i, j in pairs], pa.binary()),
                     pa.array([key[i:j][~known[i:j]].tobytes() for i, j in pairs], pa.binary())],
                    names)

    return texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        describe, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, "
                  "logs double, classes double, symbols binary, rare binary")


def _rare_counts(spark: SparkSession, rows: DataFrame, counts: DataFrame,
                 words: Vocabulary) -> DataFrame:
    """The training count of every rare word of every row, packed by row."""
    buckets = bucket_count(spark)
    sent = pa.schema([("bucket", pa.int32()), ("key", pa.binary()), ("row", pa.binary())])
    frequent = spark.sparkContext.broadcast(words.key)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = [len(x.as_buffer()) // 8 for x in batch["rare"]]
            key = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in batch["rare"]])
            order = np.argsort(key)
            key, row = key[order], np.repeat(batch["row"].to_numpy(), size)[order]
            yield from binary_rows(sent, [(b, pack_sorted(key[i:j]), pack(row[i:j]))
                                          for b, i, j in bucket_slices(key, buckets)])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch["key"].to_numpy().view(np.uint64)
            rare = ~np.isin(key, frequent.value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key_bucket(key[rare], buckets)), pa.array(key[rare].view(np.int64)),
                 pa.array(batch["n"].to_numpy()[rare])], ["bucket", "key", "n"])

    def match(asked: pa.Table, known: pa.Table) -> pa.Table:
        if not asked.num_rows or not known.num_rows:
            return HITS.empty_table()
        key = known["key"].to_numpy().view(np.uint64)
        order = np.argsort(key)
        key, n = key[order], known["n"].to_numpy()[order]
        want = column_values(asked, "key", unpack_sorted)
        at = np.minimum(np.searchsorted(key, want), len(key) - 1)
        hit = key[at] == want
        return pa.Table.from_batches(
            by_row(column_values(asked, "row", dtype=np.int64)[hit], n[at[hit]], buckets), HITS)

    words_of = rows.select("row", "rare").mapInArrow(send, "bucket int, key binary, row binary")
    table = counts.select("key", "n").mapInArrow(spread, "bucket int, key long, n long")
    return words_of.groupBy("bucket").cogroup(table.groupBy("bucket")).applyInArrow(match, HITS_SQL)


def _scored(spark: SparkSession, rows: DataFrame, rare: DataFrame, words: Vocabulary,
            model: MarkovModel) -> DataFrame:
    buckets = bucket_count(spark)
    both = spark.sparkContext.broadcast((words.total, words.distinct, model))
    schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
                        ("n_known", pa.int64()), ("train_tokens", pa.int64()),
                        ("base_score", pa.float64()), ("score", pa.float64())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(row_bucket(batch["row"].to_numpy(), buckets)), *batch.columns],
                ["bucket", *batch.schema.names])

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        total, distinct, model = both.value
        if not texts.num_rows:
            return schema.empty_table()
        row, n = findings(found)
        which, c = of_rows(row, n, texts["row"].to_numpy())
        logs = np.bincount(which, np.log10(c + 1), minlength=texts.num_rows)
        size = texts["n_tokens"].to_numpy()
        symbols = [unpack(x.as_buffer(), np.int64) for x in texts["symbols"]]
        first = np.cumsum([0, *map(len, symbols)])
        chain = model.log_likelihood(np.concatenate(symbols), first)
        return pa.Table.from_arrays(
            [texts["doc_id"], texts["held_out"], texts["n_tokens"],
             pa.array(texts["n_known"].to_numpy() + np.bincount(which, minlength=len(size))),
             pa.array(np.full(len(size), total)),
             pa.array(texts["logs"].to_numpy() + logs - size * np.log10(total + distinct + 1)),
             pa.array(chain + texts["classes"].to_numpy() + logs)], schema=schema)

    wanted = rows.drop("rare")
    keyed = wanted.mapInArrow(place, "bucket int, row long, doc_id long, held_out boolean, "
                                     "n_tokens long, n_known long, logs double, classes double, "
                                     "symbols binary")
    return keyed.groupBy("bucket").cogroup(rare.groupBy("bucket")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document by a model of six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(spark, docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
