"""Packing of tokenized documents into sequences of a fixed capacity, with best-two-fit.

How documents fill sequences depends on their lengths alone, and there are at most as many
lengths as a sequence has places.  So the packing is planned on the number of pieces of each
length, and the same filling is used as often as there are pieces for it:

1. A sequence is filled greedily, each time with the longest piece that fits.
2. Its smallest piece is then replaced by two unpacked ones if they fill the gap that it leaves
   more tightly, until no such pair is left.

The plan stays small however many documents there are.  Spark numbers the pieces of each length
and every piece reads its place from the plan by its number.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.workspace import ensure_checkpoint_dir, ship_package

#: Words whose tokens a task remembers.
KNOWN_WORDS = 500_000


def _best_pair(left: np.ndarray, room: int) -> tuple[int, int]:
    """The two lengths, of those left, that fill ``room`` best: the larger one, then the other."""
    sizes = np.arange(room + 1)
    below = np.maximum.accumulate(np.where(left[:room + 1] > 0, sizes, 0))
    large = np.flatnonzero(left[:room + 1] > 0)
    most = np.minimum(room - large, large - (left[large] < 2))  # a length left once can't be both
    other = np.where(most > 0, below[np.maximum(most, 0)], 0)
    total = np.where(other > 0, large + other, 0)
    if not len(total) or not total.max():
        return 0, 0
    best = int(total.argmax())
    return int(large[best]), int(other[best])


def _filling(left: np.ndarray, capacity: int) -> tuple[dict[int, int], np.ndarray]:
    """Pieces for one sequence, as a number for each length, and the most it used on the way.

    ``left`` has the number of unpacked pieces of each length and is not changed.
    """
    left = left.copy()
    used: dict[int, int] = {}
    start = left.copy()
    gap = capacity
    while gap > 0:
        fitting = np.flatnonzero(left[:gap + 1])
        if not len(fitting):
            break
        size = int(fitting[-1])
        count = min(int(left[size]), gap // size)
        used[size] = used.get(size, 0) + count
        left[size] -= count
        gap -= count * size
    touched = start - left
    while gap > 0 and sum(used.values()) > 1:
        smallest = min(used)
        a, b = _best_pair(left, gap + smallest)
        if a + b <= smallest:
            break
        used[smallest] -= 1
        left[smallest] += 1
        if not used[smallest]:
            del used[smallest]
        for size in (a, b):
            used[size] = used.get(size, 0) + 1
            left[size] -= 1
        gap += smallest - a - b
        touched = np.maximum(touched, start - left)
    return used, touched


@dataclass
class Plan:
    """Where the pieces of each length go; one entry for each length of each filling.

    Pieces ``number`` and up of a length go, ``each`` to a sequence, to the sequences from
    ``sequence`` on, one after the other from ``offset`` on.
    """

    length: np.ndarray
    number: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, by their length and their number among its pieces."""
        order = self.length << 48 | self.number
        at = np.searchsorted(order, length << 48 | number, "right") - 1
        turn, place = np.divmod(number - self.number[at], self.each[at])
        return self.sequence[at] + turn, self.offset[at] + place * length


def plan_packing(counts: np.ndarray, capacity: int) -> Plan:
    """Plan for ``counts[n]`` pieces of each length ``n`` up to ``capacity``."""
    left = counts.astype(np.int64)
    left[0] = 0
    taken = np.zeros_like(left)
    rows, sequences = [], 0
    while left.any():
        used, touched = _filling(left, capacity)
        # The same choices can be made again while each length has as many pieces as they touch.
        often = min(int(left[size] - touched[size]) // count + 1 for size, count in used.items())
        offset = 0
        for size, count in sorted(used.items(), reverse=True):
            rows.append((size, taken[size], count, sequences, offset))
            taken[size] += count * often
            left[size] -= count * often
            offset += count * size
        sequences += often
    rows.sort()
    columns = np.array(rows, np.int64).reshape(-1, 5).T
    return Plan(*columns, sequences)


#: Punctuation that is a token of its own behind a letter or digit.
_CLOSING = ".,;:!?*#$%&|<>()"


def _byte_letters() -> dict[int, int]:
    """The letter that byte-level tokenizers write for each byte that isn't printable."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


class WordTokens(dict):
    """Token ids of words and texts from a lower-case byte-level tokenizer whose tokens never span a space.

    Words recur, so each is tokenized once as long as it is remembered.  Words of Latin letters
    go straight to the tokenizer's model, as no rule before it changes more than their case.
    """

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text
        self.model = self.tokenizer.model
        self.letters = _byte_letters()

    def __missing__(self, word: str) -> list[int]:
        stem = word.rstrip(_CLOSING)
        if stem != word and stem and stem[-1].isalnum():
            ids = self[stem] + self[word[len(stem):]]
        elif word.isalpha() and max(word) < "\u0100":
            spelled = word.lower().encode().decode("latin-1").translate(self.letters)
            ids = [token.id for token in self.model.tokenize(spelled)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = ids
        return ids

    def ids(self, text: str) -> np.ndarray:
        if len(self) > KNOWN_WORDS:
            self.clear()
        words = text.replace("\n", " ").split(" ")
        return np.fromiter(chain.from_iterable(map(self.__getitem__, words)), np.uint32)


@cache
def word_tokens(file: str) -> WordTokens:
    """The tokens of a file, remembered by each worker process for all its tasks."""
    return WordTokens(file)


_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                     ("length", pa.int64()), ("ids_crc32", pa.int64()), ("task", pa.int32()),
                     ("nth", pa.int64())])


def _tokenized(docs: DataFrame, tokenizer: str, end: int, capacity: int) -> DataFrame:
    """The pieces of every document, numbered within each task by their length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task = word_tokens(tokenizer), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(tokens.ids(text.as_py() or ""), np.uint32(end)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    n = len(part)
                    rows.append((doc_id, piece, start, n, zlib.crc32(part.tobytes()), task, seen[n]))
                    seen[n] += 1
            columns = zip(*rows, strict=True) if rows else [[]] * len(_PIECES)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, _PIECES, strict=True)], schema=_PIECES)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long")


def pack_documents(docs: DataFrame, tokenizer: str, end: int, capacity: int = 4096) -> DataFrame:
    """Give every document's tokens a place in sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` (a whole number) and ``text``; other columns are ignored.
    ``tokenizer`` is the path of a tokenizers file with word tokens, readable by every task, and
    ``end`` the id that closes each document.  Only documents of more than ``capacity`` tokens
    are cut, into full pieces and a rest.  Returns one row for each piece: ``doc_id``, ``piece``,
    ``start`` (tokens of its document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset``.

    A null or empty text is its end id alone.  Each repeated row is packed by itself.  An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    # The numbers within a task hold for one run of it, so the pieces are written first.
    pieces = _tokenized(docs, tokenizer, end, capacity).checkpoint()
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    plan = plan_packing(counts, capacity)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0))
                            .alias("before"))
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.places(batch["length"].to_numpy(), batch["number"].to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in names), pa.array(sequence), pa.array(offset)],
                [*names, "sequence_id", "offset"])

    return (pieces.join(before, ["length", "task"])
            .select(*names, (F.col("before") + F.col("nth")).alias("number"))
            .mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                               "sequence_id long, offset long"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 word tokens, each closed by the id 1."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end=1)
