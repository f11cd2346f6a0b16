"""Collocations, mined with the partition algorithm: phrases that occur more often than chance.

A phrase that reaches the support in a language also reaches, in at least one shard of the
documents, the part of the support that is the shard's share of the language's words.  So:

1. Each task mines its shard completely at that lowered support, from single words to longer
   phrases, where a phrase needs frequent beginnings and ends.
2. The locally frequent phrases of all shards are united as marks in a filter of fixed size.
3. All phrases in the filter are counted exactly over all shards.

The filter may let others through; they are counted as well and dropped by their exact count.
Phrases are known by a hash of their language and words until the frequent ones are read out,
each by the first shard that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.llm import text as tx
from clickforge.llm.packed import (binary_rows, bucket_slices, column_values, pack, pack_sorted,
                                   run_starts, unpack_sorted)
from clickforge.workspace import ensure_checkpoint_dir, ship_package

#: Words of the longest phrase.
LONGEST = 5
#: Words of a shard that a task holds at once, and bytes of text that a task should get.
SHARD_WORDS = 2_000_000
TASK_BYTES = 64 << 20
#: Bytes of text for each group of the packed counts.
GROUP_BYTES = 16 << 20
#: Size of the filter of locally frequent phrases (16 MB).
FILTER_BITS = 1 << 27
_PART = 4096  # bytes of a part of the filter, as Spark's bitmaps have

_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_OUTSIDE = _ENDS.copy()
_OUTSIDE[[9, 32]] = True


class Words(NamedTuple):
    """Words of several texts: their hashes with the language, and which follow on the last one."""

    hash: np.ndarray
    follows: np.ndarray
    language: np.ndarray
    start: np.ndarray
    end: np.ndarray


def phrase_words(data: np.ndarray, offsets: np.ndarray, language: np.ndarray,
                 salt: np.ndarray) -> Words:
    """The lower-cased words of the texts of a block; a word follows another of its piece.

    ``language`` numbers the language of each text and ``salt`` has a hash for each language.
    """
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~_OUTSIDE[data]
    start, end = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < n)]
    cuts = cuts[inside[cuts + 1] & inside[cuts]]
    start[cuts] = end[cuts] = True
    s, e = np.flatnonzero(start).astype(np.int32), np.flatnonzero(end).astype(np.int32)
    text = np.searchsorted(offsets, s, "right") - 1
    ends = np.concatenate([[0], np.cumsum(_ENDS[data])])
    follows = np.zeros(len(s), bool)
    follows[1:] = (text[1:] == text[:-1]) & (ends[s[1:]] == ends[e[:-1]])
    hashed = tx.span_hash(tx.prefix_hash(tx.LOWER_ASCII[data]), s, e)
    of = language[text]
    return Words(tx.mix(hashed ^ salt[of]), follows, of, s, e)


def _joined(parts: list[Words]) -> Words:
    """The words of all parts; the list is emptied, so that they are held once."""
    words = Words(*(np.concatenate(x) for x in zip(*parts, strict=True)))
    parts.clear()
    return words


def longer(words: Words, at: np.ndarray, key: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of ``size`` words whose first and last ``size - 1`` words are among those given.

    ``at`` are the places of the given ones, ascending, and ``key`` their hashes.
    """
    if not len(at):
        return at, key
    both = np.flatnonzero((np.diff(at) == 1) & words.follows[np.minimum(at[:-1] + size - 1,
                                                                      len(words.hash) - 1)]
                          & (at[:-1] + size <= len(words.hash)))
    first = at[both]
    return first, tx.mix(key[both] * np.uint64(0x9E3779B97F4A7C15) + words.hash[first + size - 1])


def frequent_phrases(words: Words, least: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of the phrases of each length that occur as often as their language asks."""
    at, key = np.arange(len(words.hash)), words.hash
    for size in range(1, LONGEST + 1):
        if size > 1:
            at, key = longer(words, at, key, size)
        order = np.argsort(key)
        heads = run_starts(key[order])
        count = np.diff(np.append(heads, len(key)))
        enough = count >= least[words.language[at[order[heads]]]]
        yield key[order[heads[enough]]]
        kept = np.zeros(len(key), bool)
        kept[order[np.repeat(enough, count)]] = True
        at, key = at[kept], key[kept]


def marked_phrases(words: Words, marks: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Size, places and hashes of the phrases that a filter has."""
    at, key = np.arange(len(words.hash)), words.hash
    for size in range(1, LONGEST + 1):
        if size > 1:
            at, key = longer(words, at, key, size)
        inside = _inside(key, marks)
        at, key = at[inside], key[inside]
        yield size, at, key


def marked_counts(words: Words, marks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes, ascending, and occurrences of the phrases that a filter has.

    They come one length at a time, so that a task never holds the phrases of all lengths.
    """
    for _, _, key in marked_phrases(words, marks):
        yield np.unique(key, return_counts=True)


def _marks(rows: DataFrame) -> np.ndarray:
    """The filter from its parts, which are at most ``FILTER_BITS / 32768``."""
    out = np.zeros((FILTER_BITS // 8 // _PART, _PART), np.uint8)
    for part, bits in rows.collect():
        out[part] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def _slots(rows: DataFrame, column: str) -> np.ndarray:
    """A filter of the last bits of a column."""
    slot = F.col(column).bitwiseAND(FILTER_BITS - 1)
    return _marks(rows.groupBy(F.shiftright(slot, 15).alias("part"))
                  .agg(F.bitmap_construct_agg(slot.bitwiseAND(_PART * 8 - 1))))


def _inside(key: np.ndarray, marks: np.ndarray) -> np.ndarray:
    slot = (key & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    return (marks[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _owned(key: np.ndarray, shard: np.ndarray | int) -> np.ndarray:
    """Hash of phrases in a shard."""
    return tx.mix(key ^ tx.mix(np.asarray(shard).astype(np.uint64) + np.uint64(1)))


class Collocations:
    """Phrases of 2 to 5 words that occur ``support`` times or more in their language."""

    def __init__(self, support: int = 100):
        self.support = support

    def frequent(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """All frequent phrases, single words included, and the number of words of each language.

        ``docs`` has ``lang`` and ``text``; other columns are ignored.  A null language counts as
        ``und`` and a null text as empty.  Returns ``lang``, ``phrase``, ``size`` and ``a`` (its
        occurrences), and ``lang`` and ``n``.  Repeated rows count each time.  Empty tables give
        empty results.
        """
        spark = docs.sparkSession
        ship_package(spark)
        ensure_checkpoint_dir(spark)
        texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
        sizes = self._sizes(texts).checkpoint()
        # There are as many languages as a corpus has, not as many as it has documents.
        found = sizes.orderBy("lang").collect()
        names, totals = [r.lang for r in found], np.array([r.n for r in found], np.int64)
        total_bytes = sum(r.bytes for r in found)
        if not totals.sum():
            return (spark.createDataFrame([], "lang string, phrase string, size int, a long"),
                    sizes.select("lang", "n"))
        # Small files are read together: a shard's support is the higher, the larger it is.
        cores = spark.sparkContext.defaultParallelism
        texts = texts.coalesce(max(cores, int(total_bytes // TASK_BYTES)))
        local = _marks(self._mined(texts, names, totals).groupBy("part").agg(F.expr("bitmap_or_agg(bits)")))
        groups = int(total_bytes // GROUP_BYTES) + cores
        counts = self._counted(texts, names, local, groups).checkpoint()
        read = self._read_out(texts, names, local, _slots(counts, "owner"), True).checkpoint()
        # A source whose rows come in other shards when it is read again leaves some phrases.
        left = counts.join(read, "key", "left_anti")
        if not left.isEmpty():
            read = read.unionByName(self._read_out(texts, names, local, _slots(left, "key"), False))
        found = counts.join(read.dropDuplicates(["key"]), "key")
        return found.select("lang", "phrase", "size", "a").checkpoint(), sizes.select("lang", "n")

    def _sizes(self, texts: DataFrame) -> DataFrame:
        """Words and bytes of each language."""

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data, offs = tx.text_bytes(batch["text"])
                for i, j in tx.blocks(offs):
                    cut = offs[i:j + 1] - offs[i]
                    inside = ~_OUTSIDE[data[offs[i]:offs[j]]]
                    first = inside.copy()
                    first[1:] &= ~inside[:-1]
                    edge = cut[(cut > 0) & (cut < len(first))]
                    first[edge] = inside[edge]
                    total = np.searchsorted(np.flatnonzero(first), cut)
                    yield pa.RecordBatch.from_arrays(
                        [batch["lang"][i:j], pa.array(np.diff(total)), pa.array(np.diff(cut))],
                        ["lang", "n", "bytes"])

        return (texts.mapInArrow(measure, "lang string, n long, bytes long")
                .groupBy("lang").agg(F.sum("n").alias("n"), F.sum("bytes").alias("bytes")))

    @staticmethod
    def _shards(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple[Words, list, int]]:
        """A task's texts in shards: words, bytes of each block with its first word, and number."""
        index = pa.array(names, pa.string())
        salt = tx.mix(np.arange(1, len(names) + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        parts, blocks, size = [], [], 0
        shard = TaskContext.get().partitionId() << 20
        for batch in batches:
            data, offs = tx.text_bytes(batch["text"])
            language = pa.compute.index_in(batch["lang"], index).to_numpy().astype(np.int16)
            for i, j in tx.blocks(offs):
                part = data[offs[i]:offs[j]]
                words = phrase_words(part, offs[i:j + 1] - offs[i], language[i:j], salt)
                parts.append(words)
                blocks.append((size, part))
                size += len(words.hash)
                if size >= SHARD_WORDS:
                    yield _joined(parts), blocks, shard
                    blocks, size = [], 0
                    shard += 1
        if size:
            yield _joined(parts), blocks, shard

    def _mined(self, texts: DataFrame, names: list[str], totals: np.ndarray) -> DataFrame:
        """Marks of the phrases that are frequent in a shard, as parts of the filter."""
        support, shards = self.support, self._shards

        def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            marks = np.zeros(FILTER_BITS // 8, np.uint8)
            for words, _, _ in shards(batches, names):
                here = np.bincount(words.language, minlength=len(names))
                # Rounded up: a count reaches the share of the support exactly or exceeds it.
                least = np.array([-(-support * int(s) // max(1, int(n)))
                                  for s, n in zip(here, totals, strict=True)])
                for key in frequent_phrases(words, least):
                    slot = key & np.uint64(FILTER_BITS - 1)
                    np.bitwise_or.at(marks, (slot >> np.uint64(3)).astype(np.int64),
                                     np.uint8(1) << (slot & np.uint64(7)).astype(np.uint8))
            parts = marks.reshape(-1, _PART)
            used = np.flatnonzero(parts.any(axis=1))
            for i in range(0, len(used), 512):
                some = used[i:i + 512]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some.astype(np.int32)),
                     pa.array([parts[k].tobytes() for k in some.tolist()], pa.binary())], ["part", "bits"])

        return texts.mapInArrow(mine, "part int, bits binary")

    def _counted(self, texts: DataFrame, names: list[str], marks: np.ndarray, groups: int) -> DataFrame:
        """Exact number of occurrences of the phrases that reach the support."""
        support, shards = self.support, self._shards
        sent = texts.sparkSession.sparkContext.broadcast(marks)
        schema = pa.schema([("bucket", pa.int32()), ("shard", pa.int64()), ("key", pa.binary()),
                            ("count", pa.binary())])

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for words, _, shard in shards(batches, names):
                for key, number in marked_counts(words, sent.value):
                    yield from binary_rows(schema, (
                        (b, shard, pack_sorted(key[i:j]), pack(number[i:j]))
                        for b, i, j in bucket_slices(key, groups)))

        def add_up(table: pa.Table) -> pa.Table:
            keys = [unpack_sorted(x.as_buffer()) for x in table["key"]]
            shard = np.repeat(table["shard"].to_numpy(), [len(k) for k in keys])
            key = np.concatenate(keys)
            number = column_values(table, "count", dtype=np.int64)
            order = np.argsort(key, kind="stable")
            key, number, shard = key[order], number[order], shard[order]
            heads = run_starts(key)
            total, first = np.add.reduceat(number, heads), np.minimum.reduceat(shard, heads)
            enough = total >= support
            key = key[heads][enough]
            return pa.table({"key": key.view(np.int64), "a": total[enough],
                             "owner": _owned(key, first[enough]).view(np.int64)})

        return (texts.mapInArrow(count, "bucket int, shard long, key binary, count binary")
                .groupBy("bucket").applyInArrow(add_up, "key long, a long, owner long"))

    def _read_out(self, texts: DataFrame, names: list[str], marks: np.ndarray, wanted: np.ndarray,
                  owned: bool) -> DataFrame:
        """Language and words of the wanted phrases: from their owner, or once from each shard."""
        shards = self._shards
        sent = texts.sparkSession.sparkContext.broadcast((marks, wanted))

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for words, blocks, shard in shards(batches, names):
                edges = np.array([first for first, _ in blocks])
                for size, at, key in marked_phrases(words, sent.value[0]):
                    some = _inside(_owned(key, shard) if owned else key, sent.value[1])
                    at = at[some]
                    key, once = np.unique(key[some], return_index=True)
                    at = at[once]
                    of = np.searchsorted(edges, at, "right") - 1
                    phrases = [b" ".join(tx.LOWER_ASCII[blocks[b][1][s:e]].tobytes().split())
                               for b, s, e in zip(of.tolist(), words.start[at].tolist(),
                                                  words.end[at + size - 1].tolist(), strict=True)]
                    lang = pa.array(names, pa.string()).take(pa.array(words.language[at]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.view(np.int64)), lang, pa.array(phrases, pa.binary()).cast(pa.string()),
                         pa.array(np.full(len(at), size, np.int32))], ["key", "lang", "phrase", "size"])

        return texts.mapInArrow(read, "key long, lang string, phrase string, size int")

    def scored(self, docs: DataFrame) -> DataFrame:
        """The collocations of each language with their score.

        A phrase is cut in two at every place.  With ``l`` and ``r`` occurrences of its parts, a
        cut scores 1000 times ``a n / (l r)``, rounded down, and the lowest score counts (the
        first of equal ones).  Phrases that always stand within a longer frequent one are left
        out.  Returns ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
        """
        known, sizes = self.frequent(docs)
        phrases = known.where("size > 1").withColumn("words", F.split("phrase", " "))
        text = F.array_join
        inner = (phrases.where("size > 2")
                 .select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("k"))
                 .select("lang", "a", "words", "k",
                         F.explode(F.sequence(F.lit(1), F.col("size") - F.col("k") + 1)).alias("i"))
                 .select("lang", text(F.slice("words", F.col("i"), F.col("k")), " ").alias("phrase"), "a")
                 .groupBy("lang", "phrase").agg(F.max("a").alias("within")))
        free = (phrases.join(inner, ["lang", "phrase"], "left")
                .where("within is null or within < a").drop("within"))
        cuts = free.select(
            "lang", "phrase", "a", "size", "words",
            F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
            "lang", "phrase", "a", "k", text(F.slice("words", F.lit(1), F.col("k")), " ").alias("head"),
            text(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("tail"))
        part = {x: known.select("lang", F.col("phrase").alias(x), F.col("a").alias(c))
                for x, c in (("head", "l"), ("tail", "r"))}
        # 38 digits hold the products, and the division of whole numbers is exact.
        score = F.expr("(cast(a as decimal(19,0)) * cast(n * 1000 as decimal(19,0))) "
                       "div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
        best = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best")
        return (cuts.join(part["head"], ["lang", "head"]).join(part["tail"], ["lang", "tail"])
                .join(sizes, "lang").groupBy("lang", "phrase", "a", "n").agg(best)
                .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score"))


def top_collocations(spark: SparkSession, folder: str, top: int = 2000) -> DataFrame:
    """The collocations with the highest scores of each language, over all documents."""
    found = Collocations().scored(spark.read.parquet(f"{folder}/documents.parquet"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
