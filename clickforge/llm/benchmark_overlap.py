"""Finding benchmark passages in training documents, also with replaced words.

Windows of words are hashed under fixed masks that ignore some of their positions
(spaced seeds), so a passage in which words were replaced still shares hashes with the
original.  The masks are chosen so that no allowed replacement hides a passage.  The hashes of the benchmark items are looked up for every window of every
document; around each hit the two word sequences are laid over each other and compared.

The benchmark is read in blocks of a bounded number of words.  Only such a block is sent to
the tasks, each of which runs over its documents once for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm import text as tx
from clickforge.workspace import ship_package

#: Most compared words of a mask, and most masks for a length; more of either cost more time.
MASK_WORDS, MASKS = 6, 4
#: Passages with more ways to replace words than this share a run of words as their mask.
PLACEMENTS = 500
#: Words of the items that are looked up at once (about 100 MB in each task).
BLOCK_WORDS = 1_000_000
_FILTER_BITS = 22


@cache
def covering_masks(size: int, percent: int) -> tuple[str, ...]:
    """Masks of which one fits, somewhere, on equal words only, however the words are replaced.

    ``percent`` of the ``size`` words of a passage stay equal.  Compared positions are 1.
    """
    equal = max(1, -(-percent * size // 100))
    places = [sum(1 << k for k in c) for c in combinations(range(size), size - equal)] \
        if comb(size, equal) <= PLACEMENTS else []
    for weight in range(min(MASK_WORDS, equal), 1, -1) if places else ():
        fits = {}
        for span in range(weight, size + 1):
            for inner in combinations(range(1, span - 1), weight - 2):
                mask = 1 | 1 << (span - 1) | sum(1 << k for k in inner)
                fits[f"{mask:b}"[::-1]] = {n for n, gone in enumerate(places) if any(
                    not mask << k & gone for k in range(size - span + 1))}
        left, chosen = set(range(len(places))), []
        while left and len(chosen) < MASKS:
            chosen.append(max(fits, key=lambda m: len(fits[m] & left)))
            left -= fits[chosen[-1]]
        if not left:
            return tuple(chosen)
    # replaced words cut a passage into one more run than they are; the longest has so many words
    return ("1" * max(1, -(-equal // (size - equal + 1))),)


def _seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash of every window under a mask."""
    n = len(hashes) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, len(mask), np.uint64)
    for k, bit in enumerate(mask):
        if bit == "1":
            out *= np.uint64(0x9E3779B97F4A7C15)
            out += hashes[k:k + n]
    return tx.mix(out)


class ItemIndex:
    """The masked windows of a block of benchmark items.

    Items shorter than ``window`` words have masks for their own length; items of fewer than
    ``least`` words identify nothing and are left out.
    """

    def __init__(self, ids: list, texts: list[str | None], window: int = 13,
                 percent: int = 75, least: int = 5) -> None:
        data, offs = tx.text_bytes(pa.array(texts, pa.string()))
        w = tx.words(data, offs, lower=True)
        self.ids, self.words, self.first = ids, w.hash, w.first
        count = np.diff(w.first)
        passage = np.minimum(count, window)
        masks: dict[str, np.ndarray] = {}
        for size in np.unique(passage[count >= least]).tolist():
            for mask in covering_masks(size, percent):
                masks[mask] = masks.get(mask, False) | ((passage == size) & (count >= least))
        self.tables = []
        for mask, chosen in masks.items():
            key = _seeds(w.hash, mask)
            ok = (tx.window_starts(w.first, len(mask)) & chosen[w.text_of()])[:len(key)]
            at = np.flatnonzero(ok)
            if len(at):
                order = np.argsort(key[at])
                key, at = key[at][order], at[order]
                seen = np.zeros(1 << _FILTER_BITS, bool)
                seen[(key >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
                self.tables.append((mask, key, at, seen))

    def hits(self, w: tx.Words) -> tuple[np.ndarray, np.ndarray]:
        """Where items may lie: (first word of the item in the texts, item), each once."""
        starts, items = [], []
        of_item = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        for mask, key, at, seen in self.tables:
            own = _seeds(w.hash, mask)
            near = np.flatnonzero(seen[(own >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
            lo = np.searchsorted(key, own[near], "left")
            count = np.searchsorted(key, own[near], "right") - lo
            total = int(count.sum())
            if total:
                entry = np.arange(total) + np.repeat(lo - np.cumsum(count) + count, count)
                word = at[entry]
                starts.append(np.repeat(near, count) - (word - self.first[of_item[word]]))
                items.append(of_item[word])
        if not starts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        both = np.unique(np.stack([np.concatenate(starts), np.concatenate(items)]), axis=1)
        return both[0], both[1]

    def likely(self, w: tx.Words, starts: np.ndarray, items: np.ndarray, window: int,
               percent: int) -> np.ndarray:
        """Whether the whole item has enough equal words for a passage, for each hit."""
        if not len(items):
            return np.zeros(0, bool)
        size = np.diff(self.first)[items]
        out, ends = np.zeros(len(items), bool), np.cumsum(size)
        cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1], 2_000_000)))
        for a, b in zip(cuts, [*cuts[1:], len(items)], strict=True):
            n = size[a:b]
            hit = np.repeat(np.arange(b - a), n)
            k = np.arange(len(hit)) - np.repeat(np.cumsum(n) - n, n)
            at = starts[a:b][hit] + k
            inside = (at >= 0) & (at < len(w.hash))
            equal = inside & (w.hash[np.where(inside, at, 0)] == self.words[self.first[items[a:b]][hit] + k])
            out[a:b] = 100 * np.bincount(hit, equal, b - a) >= percent * np.minimum(n, window)
        return out

    def overlap(self, w: tx.Words, start: int, item: int, text: int, window: int) -> tuple[int, int]:
        """Equal words in the best window of the item, and the window's length."""
        own = self.words[self.first[item]:self.first[item + 1]]
        lo, hi = max(start, int(w.first[text])), min(start + len(own), int(w.first[text + 1]))
        equal = np.zeros(len(own), np.int64)
        if lo < hi:
            equal[lo - start:hi - start] = w.hash[lo:hi] == own[lo - start:hi - start]
        size = min(window, len(own))
        sums = np.concatenate([[0], np.cumsum(equal)])
        return int((sums[size:] - sums[:-size]).max()), size


def find_benchmark_overlaps(spark: SparkSession, docs: DataFrame, items: DataFrame,
                            window: int = 13, percent: int = 75) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored.  A document holds a passage if ``percent`` of ``window``
    consecutive words of the item (of the whole item, if that is shorter) are in it at the
    same distances, ignoring the case of A-Z.

    Returns one row for each document and item: ``doc_id``, ``item_id``, ``n_equal`` (the
    equal words of the best window) and ``n_window``.  Null and empty texts hold nothing.
    Repeated documents give one row each; an item that is repeated counts as several.
    """
    ship_package(spark)
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("n_equal", pa.int64()),
                        ("n_window", pa.int64())])
    names = "doc_id long, item_id long, n_equal long, n_window long"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def search(index: ItemIndex) -> DataFrame:
        shared = spark.sparkContext.broadcast(index)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                data, offs = tx.text_bytes(batch["text"])
                for a, b in tx.blocks(offs):
                    w = tx.words(data[offs[a]:offs[b]], offs[a:b + 1] - offs[a], lower=True)
                    found += [(a + t, *rest) for t, *rest in _passages(shared.value, w, window,
                                                                       percent)]
                if found:
                    at, *rest = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array(at)),
                         *(pa.array(x, pa.int64()) for x in rest)], schema=schema)

        return texts.mapInArrow(scan, names)

    out = None
    for ids, block in _item_blocks(items):
        part = search(ItemIndex(ids, block, window, percent))
        out = part if out is None else out.unionByName(part)
    return spark.createDataFrame([], names) if out is None else out


def _passages(index: ItemIndex, w: tx.Words, window: int, percent: int) -> Iterator[tuple]:
    """(text, item id, equal words, window) of each text and item with a shared passage."""
    starts, items = index.hits(w)
    likely = index.likely(w, starts, items, window, percent)
    starts, items = starts[likely], items[likely]
    best: dict[tuple[int, int], tuple[int, int]] = {}
    size = np.diff(index.first)[items]
    # a hit lies in the text that holds the middle of the overlap; items may stick out
    for start, item, n in zip(starts.tolist(), items.tolist(), size.tolist(), strict=True):
        lo = int(np.searchsorted(w.first, max(start, 0), "right")) - 1
        hi = int(np.searchsorted(w.first, min(start + n - 1, len(w.hash) - 1), "right")) - 1
        for text in range(lo, hi + 1):
            equal, of = index.overlap(w, start, item, text, window)
            if 100 * equal >= percent * of and best.get((text, item), (0,))[0] < equal:
                best[text, item] = equal, of
    for (text, item), (equal, of) in best.items():
        yield text, index.ids[item], equal, of


def _item_blocks(items: DataFrame) -> Iterator[tuple[list, list]]:
    """The items in blocks of about ``BLOCK_WORDS`` words."""
    ids, texts, size = [], [], 0
    for row in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len((row[1] or "").split())
        if size >= BLOCK_WORDS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def benchmark_passages_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    return find_benchmark_overlaps(spark, spark.read.parquet(f"{folder}/documents.parquet"),
                                   spark.read.parquet(f"{folder}/benchmark.parquet"))
