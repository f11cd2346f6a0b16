"""Stretches of text that repeat with a period, found by internal pattern matching.

A run is a stretch of consecutive words that are equal ``q`` words apart, for its smallest
period ``q``, and that no neighbouring word extends.  Texts are treated in blocks of whole
texts, each with its words as letters:

1. Suffixes are ordered by prefix doubling.  After ``k`` rounds those that start with the same
   ``2**k`` words are neighbours, so each word sequence of that length is an interval of the order.
2. A run of four periods or more holds a dyadic block, of ``2**k`` words from a place divisible by
   ``2**k``, with ``2**k`` at least the period and less than twice as long.  A copy of the block then
   lies exactly one period after or before it.
3. A wavelet tree over the suffix order gives the next and the previous place of each block in its
   interval.  The distance, one step of the progression of places, is the candidate period.
4. The candidate is extended to both sides as far as words one period apart are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.llm import text as tx
from clickforge.llm.packed import run_starts
from clickforge.workspace import ship_package

#: Fewest words of a run, and fewest periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4


class WaveletTree:
    """Places in some order, for questions on intervals of it (levels as one matrix of bits)."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(len(values) - 1).bit_length())
        self.levels = []
        for bit in range(self.bits - 1, -1, -1):
            one = (values >> bit & 1).astype(bool)
            zeros = np.zeros(len(values) + 1, np.int32)
            np.cumsum(~one, out=zeros[1:])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~one], values[one]])

    def smaller(self, first: np.ndarray, last: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many values of each interval [first, last) are smaller than ``value``."""
        count = np.zeros(len(first), np.int32)
        for bit, zeros in self.levels:
            z, y = zeros[first], zeros[last]
            one = (value >> bit & 1).astype(bool)
            count += np.where(one, y - z, 0)
            first = np.where(one, zeros[-1] + first - z, z)
            last = np.where(one, zeros[-1] + last - y, y)
        return count

    def nth(self, first: np.ndarray, last: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The ``n``-th smallest value (from 0) of each interval."""
        value = np.zeros(len(first), np.int32)
        for bit, zeros in self.levels:
            z, y = zeros[first], zeros[last]
            one = n >= y - z
            n = np.where(one, n - (y - z), n)
            value |= one.astype(np.int32) << bit
            first = np.where(one, zeros[-1] + first - z, z)
            last = np.where(one, zeros[-1] + last - y, y)
        return value


def _blocks_with_copies(letters: np.ndarray, begin: np.ndarray, end: np.ndarray):
    """Dyadic blocks that occur again in their text.

    ``begin`` and ``end`` bound the text of each word.  Returns the places that start a repeated
    pair of words, in suffix order, and for each block its place, length and interval of them.
    """
    order = np.argsort(letters)
    rank = np.empty(len(order), np.int64)
    heads = run_starts(letters[order])
    size = np.diff(np.append(heads, len(order)))
    rank[order] = np.repeat(heads, size)
    active = np.flatnonzero(np.repeat(size > 1, size))
    longest = int((end - begin).max())
    width, pairs, found = 1, None, []
    while len(active) and width * 2 <= longest:
        at = order[active]
        after = at + width
        inside = after < end[at]
        key = rank[at] << 32 | np.where(inside, rank[np.minimum(after, len(rank) - 1)] + 1, 0)
        moved = np.argsort(key)
        key, at = key[moved], at[moved]
        order[active] = at
        heads = run_starts(key)
        size = np.diff(np.append(heads, len(key)))
        first = np.repeat(active[heads], size)
        rank[at] = first
        several = np.repeat(size > 1, size)
        width *= 2
        some = several & ((at - begin[at]) % width == 0)
        found.append(np.stack([at[some], np.full(some.sum(), width), first[some],
                               np.repeat(size, size)[some]]))
        active = active[several]
        if pairs is None:
            pairs = active
    if pairs is None or not len(pairs):
        return None
    place, width, first, size = np.concatenate(found, axis=1)
    first = np.searchsorted(pairs, first)
    return order[pairs], place, width, first, first + size


def _equal_words(hashed, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words are equal from ``a`` and ``b`` on (``step`` 1) or before them (-1)."""
    low, high = np.zeros_like(most), most.copy()
    while True:
        open_ = low < high
        if not open_.any():
            return low
        middle = (low + high + 1) >> 1
        if step > 0:
            same = tx.span_hash(hashed, a, a + middle) == tx.span_hash(hashed, b, b + middle)
        else:
            same = tx.span_hash(hashed, a - middle, a) == tx.span_hash(hashed, b - middle, b)
        low = np.where(open_ & same, middle, low)
        high = np.where(open_ & ~same, middle - 1, high)


def periodic_runs(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs of some texts: rows of text, start, length and period.

    ``hashes`` are those of the words, ``first`` the n + 1 offsets of the texts.  The runs are
    ordered by text, start and period.
    """
    none = np.zeros((0, 4), np.int64)
    count = np.diff(first)
    if not len(hashes) or count.max() < LEAST_WORDS:
        return none
    of = np.repeat(np.arange(len(count)), count)
    begin, end = first[:-1][of], first[1:][of]
    # Letters differ between texts, so no interval has places of two texts.
    letters = tx.mix(hashes ^ tx.mix(of.astype(np.uint64) + np.uint64(1)))
    blocks = _blocks_with_copies(letters, begin, end)
    if blocks is None:
        return none
    places, at, width, low, high = blocks
    known = np.sort(places)
    tree = WaveletTree(np.searchsorted(known, places).astype(np.int32))
    before = tree.smaller(low, high, np.searchsorted(known, at))
    later, earlier = before + 1 < high - low, before > 0
    a = np.concatenate([at[later], known[tree.nth(low[earlier], high[earlier], before[earlier] - 1)]])
    b = np.concatenate([known[tree.nth(low[later], high[later], before[later] + 1)], at[earlier]])
    width = np.concatenate([width[later], width[earlier]])
    period = b - a
    # A pair of words stands for the periods 1 and 2, a longer block for those above its half.
    fits = (period <= width) & ((2 * period > width) | (width == 2))
    a, b, period = a[fits], b[fits], period[fits]
    hashed = tx.running_hash(letters)
    start = a - _equal_words(hashed, a, b, a - begin[a], -1)
    length = b + _equal_words(hashed, a, b, end[b] - b, 1) - start
    long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, length, period = start[long], length[long], period[long]
    runs = np.unique(np.stack([of[start], start - begin[start], period, length], axis=1), axis=0)
    return runs[:, [0, 1, 3, 2]]


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words outside all runs and those of each run's first period, joined by spaces."""
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(edge[:-1]) == 0)
    return b" ".join([words[i] for i in kept.tolist()])


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RUNS_SQL = "array<struct<start: long, length: long, period: long>>"


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every text, and the text with each run reduced to its first period.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one row for each
    input row: ``doc_id``, ``runs`` (``start`` and ``length`` in words and ``period``, by start, then
    period) and ``collapsed``, the remaining words joined by single spaces.

    A null or empty text has no runs and an empty ``collapsed``.  Every row is judged alone, so
    repeated rows have equal results.  An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", "text")
    schema = rows.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offs = tx.text_bytes(batch["text"])
            for i, j in tx.blocks(offs):
                part, cut = data[offs[i]:offs[j]], offs[i:j + 1] - offs[i]
                words = tx.words(part, cut)
                runs = periodic_runs(words.hash, words.first)
                of = np.searchsorted(runs[:, 0], np.arange(j - i + 1))
                flat, collapsed = part.tobytes(), []
                for k, (a, b) in enumerate(zip(cut[:-1].tolist(), cut[1:].tolist(), strict=True)):
                    found = flat[a:b].split()
                    collapsed.append(b" ".join(found) if of[k] == of[k + 1] else
                                     without_repeats(found, runs[of[k]:of[k + 1], 1:]))
                spans = pa.StructArray.from_arrays(
                    [pa.array(np.ascontiguousarray(runs[:, c])) for c in (1, 2, 3)], fields=list(_RUN))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][i:j], pa.ListArray.from_arrays(pa.array(of, pa.int32()), spans),
                     pa.array(collapsed, pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"])

    return rows.mapInArrow(search, f"doc_id {schema}, runs {_RUNS_SQL}, collapsed string")


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest run and digests of all runs and of the collapsed text."""
    found = find_periodic_runs(docs)
    # The greatest length, then the smallest start and period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
